"""The four sudden-change detectors and their component checks."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flowfence.functions.fences import (
    lower_fence_sql,
    outlier_label_sql,
    upper_fence_sql,
)
from flowfence.functions.times import to_micros
from flowfence.operators.changes import count_changes, filter_history_outside_fences
from flowfence.operators.frequencies import (
    attach_frequency,
    histogram,
    filter_rare,
    value_counts,
)
from flowfence.operators.history import (
    Rows,
    chunked_series,
    history_columns,
    sliced_history,
    with_time_gap,
    with_history,
    with_trend,
)
from flowfence.operators.quantiles import nearest_rank_fences, rounded_fences
from flowfence.plans.slices import Sliced
from flowfence.series import (
    JUMP_THRESHOLD,
    IQR_MULTIPLIER,
    POINT_SERIES,
    READING_SERIES,
    SIGNED_FREQUENCY_LIMIT,
    Limits,
    Series,
)


def compute_change_fences(
    changes: Sliced, multiplier: float | DataFrame = IQR_MULTIPLIER
) -> DataFrame:
    """Compute the IQR fences of each series' absolute changes using ``rounded_fences``.

    Args:
        multiplier: A global IQR multiplier, or a DataFrame of series keys and ``multiplier``.
    """
    counts = value_counts(changes.result(), changes.keys, "abs_diff")
    return _fences_from_counts(counts, changes.keys, multiplier)


def _fences_from_counts(
    counts: DataFrame, keys: tuple[str, ...], multiplier: float | DataFrame
) -> DataFrame:
    if not isinstance(multiplier, DataFrame):
        return rounded_fences(counts, keys, "abs_diff", multiplier)
    fence_exprs = {
        "lower_fence": expr(lower_fence_sql("multiplier")),
        "upper_fence": expr(upper_fence_sql("multiplier")),
    }
    quartiles = rounded_fences(counts, keys, "abs_diff")
    return (
        quartiles.join(multiplier, list(keys))
        .withColumns(fence_exprs)
        .drop("multiplier")
    )


def build_outlier_profiles(
    changes: Sliced, multiplier: float | DataFrame = IQR_MULTIPLIER
) -> DataFrame:
    """Run ``compute_change_fences`` and keep only the histogram bins above the upper fence."""
    outliers = expr("filter(histogram, bin -> bin.value > upper_fence)")
    return compute_change_fences(changes, multiplier).withColumn("histogram", outliers)


def attach_fences(changes: Sliced, multiplier: float = IQR_MULTIPLIER) -> DataFrame:
    """Join each series' quartiles and fences onto its rows, dropping series that have none."""
    return changes.attach(
        compute_change_fences(changes, multiplier).drop("total", "histogram")
    ).result()


def filter_above_fence(
    changes: Sliced, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Keep rows whose absolute change exceeds the upper fence of their series.

    Each row includes the quartiles and fences, the number of changes in the series (``total``),
    and the frequency of its own change within the series (``occurrences``).
    """
    rows = attach_frequency(
        changes, build_outlier_profiles(changes, multiplier), "abs_diff"
    )
    return rows.result().where("abs_diff > upper_fence")


def filter_irregular(history: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Add trend columns and drop rows whose history is linear, constant or too short."""
    return with_trend(history, limits.history).where(f"r2 < {float(limits.r2_limit)}D")


def flag_gaps(
    history: DataFrame, limits: Limits = Limits(), series: Series = READING_SERIES
) -> DataFrame:
    """Set ``is_potential`` and ``gap_micros`` on rows after a time gap; both are null otherwise."""
    gap_condition = f"gap_micros >= {to_micros(limits.gap_limit)}"
    return with_time_gap(history, series).withColumns(
        {
            "is_potential": expr(f"IF({gap_condition}, true, NULL)"),
            "gap_micros": expr(f"IF({gap_condition}, gap_micros, NULL)"),
        }
    )


def evaluate_candidates(
    candidates: DataFrame, limits: Limits = Limits(), series: Series = READING_SERIES
) -> DataFrame:
    """Apply the frequency, trend and gap checks to rows above the upper fence."""
    rare_changes = candidates.where(f"occurrences < {limits.frequency_limit}")
    return flag_gaps(filter_irregular(rare_changes, limits), limits, series)


def detect_anomalies(
    readings: Rows, limits: Limits = Limits(), series: Series = READING_SERIES
) -> DataFrame:
    """Run the main detector: find large, rare changes not preceded by linear or constant values.

    Fences and frequencies are computed over the whole series, including later readings, so new
    data can change earlier results. The readings are shuffled once.

    Each finding keeps its input columns and adds diagnostics: its history and ``abs_diff``, the
    series' fences, ``occurrences``, the trend's ``r2``, ``is_potential`` and ``gap_micros``.
    """
    changes = sliced_history(readings, series, limits.history)
    return evaluate_candidates(
        filter_above_fence(changes, limits.multiplier), limits, series
    )


def screen_series(
    readings: DataFrame,
    limits: Limits = Limits(),
    multipliers: DataFrame | None = None,
    series: Series = READING_SERIES,
) -> DataFrame:
    """Return the main detector's findings and a marker row per series in one pass over the input.

    ``is_first`` flags one row per series, even if all its timestamps are null, so jobs can track
    which series were processed. The remaining rows match the output of ``detect_anomalies``.

    Args:
        multipliers: Series keys and a per-series ``multiplier`` overriding ``limits.multiplier``.
    """
    # Null the value of rows with no timestamp so they add no change at the end of their series.
    masked_value = expr(f"IF({series.time} IS NULL, NULL, {series.value})")
    rows = readings.withColumn(series.value, masked_value)
    chunked = chunked_series(rows, replace(series, keep_untimed=True), limits.history)
    counts = count_changes(chunked, series, "abs_diff")
    multiplier = limits.multiplier if multipliers is None else multipliers
    with_fences = chunked.attach(
        _fences_from_counts(counts, series.keys, multiplier).drop("histogram"), "left"
    )
    candidates = filter_history_outside_fences(
        with_fences,
        series,
        "abs_diff",
        above="upper_fence",
        depth=limits.history,
        with_first=True,
    )

    profiles = counts.groupBy(*series.keys).agg(histogram("abs_diff"))
    with_occurrences = attach_frequency(
        candidates, profiles, "abs_diff", how="left"
    ).result()
    rare_changes = with_occurrences.where(
        f"is_first OR occurrences < {limits.frequency_limit}"
    )
    fitted = with_trend(rare_changes, limits.history)
    return flag_gaps(
        fitted.where(f"is_first OR r2 < {float(limits.r2_limit)}D"), limits, series
    )


def explain_candidates(
    readings: Rows, limits: Limits = Limits(), series: Series = READING_SERIES
) -> DataFrame:
    """Return every change above the upper fence, labeled with the main detector's ``verdict``."""
    changes = sliced_history(readings, series, limits.history)
    candidates = with_trend(
        filter_above_fence(changes, limits.multiplier), limits.history
    )
    non_null_count = " + ".join(
        f"IF({name} IS NULL, 0, 1)" for name in history_columns(limits.history)
    )
    verdict = f"""CASE
        WHEN occurrences >= {limits.frequency_limit} THEN 'frequent'
        WHEN {non_null_count} < 3 THEN 'short'
        WHEN r2 IS NULL THEN 'flat'
        WHEN r2 >= {float(limits.r2_limit)}D THEN 'trend'
        WHEN is_potential THEN 'potential'
        ELSE 'confirmed'
    END"""
    return flag_gaps(candidates, limits, series).withColumn("verdict", expr(verdict))


def detect_jumps(
    readings: Rows, threshold: int = JUMP_THRESHOLD, series: Series = READING_SERIES
) -> DataFrame:
    """Find increases above ``threshold`` between consecutive readings. Decreases are ignored."""
    return with_history(readings, series).where(f"diff > {threshold}")


def label_outliers(with_fences: DataFrame) -> DataFrame:
    """Add ``label``: POSITIVE if the change is unusually large, NEGATIVE if unusually small."""
    label = outlier_label_sql("abs_diff", "lower_fence", "upper_fence")
    return with_fences.withColumn("label", expr(label))


def detect_outliers(
    readings: Rows, multiplier: float = IQR_MULTIPLIER, series: Series = READING_SERIES
) -> DataFrame:
    """Return absolute changes outside either fence of their series, with their ``label``."""
    with_fences = attach_fences(sliced_history(readings, series), multiplier)
    return label_outliers(with_fences).where("label IS NOT NULL")


def detect_signed(
    points: Rows,
    frequency_limit: int = SIGNED_FREQUENCY_LIMIT,
    multiplier: float = IQR_MULTIPLIER,
    series: Series = POINT_SERIES,
) -> DataFrame:
    """Run the point-store detector: find rare signed changes outside the nearest-rank fences."""
    chunked = chunked_series(points, series, lead_in=1)
    counts = count_changes(chunked, series, "diff")
    with_fences = chunked.attach(
        nearest_rank_fences(counts, series.keys, "diff", multiplier)
    )
    outliers = filter_history_outside_fences(
        with_fences, series, "diff", below="lower_fence", above="upper_fence"
    )
    return filter_rare(outliers, counts, "diff", frequency_limit).result()
