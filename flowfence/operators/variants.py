"""Variants of the main anomaly detector, each of which changes one detection rule."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, hour, lag

from flowfence.functions.times import interval_sql
from flowfence.operators.detectors import (
    filter_above_fence,
    flag_gaps,
    evaluate_candidates,
    filter_irregular,
)
from flowfence.operators.frequencies import value_counts
from flowfence.operators.history import (
    history_columns,
    sliced_history,
    sliced_series,
    with_changes,
)
from flowfence.operators.quantiles import rounded_fences
from flowfence.plans.slices import SLICE_COL, Sliced
from flowfence.series import IQR_MULTIPLIER, READING_SERIES, Limits, Series


def detect_relatively_rare(
    readings: DataFrame,
    one_in_n: int = 1000,
    limits: Limits = Limits(),
    series: Series = READING_SERIES,
) -> DataFrame:
    """Detect anomalies using a relative rarity threshold.

    A change is rare if it accounts for at most ``1 / one_in_n`` of its series' changes.
    """
    candidates = filter_above_fence(
        sliced_history(readings, series, limits.history), limits.multiplier
    )
    rare = candidates.where(f"occurrences * {one_in_n} <= total")
    return flag_gaps(filter_irregular(rare, limits), limits, series)


def detect_within_segments(
    readings: DataFrame, limits: Limits = Limits(), series: Series = READING_SERIES
) -> DataFrame:
    """Detect anomalies, resetting the history at each gap so no change or trend spans one."""
    sliced = sliced_series(readings, series, limits.history)
    window = sliced.window
    lags, history, no_gap_conditions = {}, {}, []
    later_col = series.time
    for offset, name in enumerate(history_columns(limits.history), start=1):
        earlier_col = "previous_time" if offset == 1 else f"previous_time_{offset}"
        lags[earlier_col] = lag(series.time, offset).over(window)
        lags[name] = lag(series.value, offset).over(window)
        no_gap_conditions.append(
            f"{later_col} - {earlier_col} < {interval_sql(limits.gap_limit)}"
        )
        history[name] = expr(f"IF({' AND '.join(no_gap_conditions)}, {name}, NULL)")
        later_col = earlier_col
    changes = with_changes(sliced.with_columns(lags).with_columns(history), series)
    return evaluate_candidates(
        filter_above_fence(changes, limits.multiplier), limits, series
    )


def detect_by_hour_of_day(
    readings: DataFrame,
    multiplier: float = IQR_MULTIPLIER,
    series: Series = READING_SERIES,
) -> DataFrame:
    """Detect changes above their series' upper fence for that hour of day."""
    changes = sliced_history(readings, series).with_columns(
        {"period": hour(series.time)}
    )
    counts = value_counts(changes.result(), [*series.keys, "period"], "abs_diff")
    return _filter_above_period_fence(changes, counts, multiplier)


def detect_with_trailing_fences(
    readings: DataFrame,
    days: int = 7,
    multiplier: float = IQR_MULTIPLIER,
    series: Series = READING_SERIES,
) -> DataFrame:
    """Detect changes above the upper fence computed from the preceding ``days`` calendar days."""
    changes = sliced_history(readings, series)
    changes = changes.with_columns({"period": expr(f"date({series.time})")})
    daily_counts = value_counts(changes.result(), [*series.keys, "period"], "abs_diff")
    # Replicate each day's value counts, rather than its raw readings, into every baseline they feed.
    baselines = daily_counts.selectExpr(
        "*", f"explode(sequence(1, {days})) AS ahead"
    ).withColumn("period", expr("date_add(period, ahead)"))
    return _filter_above_period_fence(changes, baselines, multiplier)


def _filter_above_period_fence(
    changes: Sliced, counts: DataFrame, multiplier: float
) -> DataFrame:
    """Keep changes above their period's upper fence, joining on series, slice and period.

    Only the few changes above their series' minimum fence are shuffled for the join.
    """
    keys = [*changes.keys, "period"]
    fences = rounded_fences(counts, keys, "abs_diff", multiplier).select(
        *keys, "upper_fence"
    )
    min_fences = fences.groupBy(*changes.keys).agg(F.min("upper_fence").alias("lowest"))
    candidates = (
        changes.attach(min_fences).where("abs_diff > lowest").own_rows().drop("lowest")
    )
    slice_fences = candidates.select(*keys, SLICE_COL).distinct().join(fences, keys)
    joined = candidates.join(slice_fences, [*keys, SLICE_COL])
    return joined.where("abs_diff > upper_fence").drop("period", SLICE_COL)
