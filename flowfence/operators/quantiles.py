"""Exact percentiles and interquartile (IQR) fences per series, computed from value counts.

Two percentile definitions are supported. The table jobs interpolate and then round half to even;
the point-store job selects an observed value by nearest rank. Both start from the output of
``value_counts``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from flowfence.functions.fences import lower_fence_sql, upper_fence_sql
from flowfence.functions.histogram import count_matching_sql, rounded_percentile_sql
from flowfence.operators.frequencies import histogram
from flowfence.series import IQR_MULTIPLIER

QUARTILES = (25, 75)


def _interpolated_percentiles(column: str, percents: Sequence[int]) -> Column:
    fractions = ", ".join(f"{percent / 100}D" for percent in percents)
    percentile_sql = f"percentile({column}, array({fractions}), occurrences)"
    return expr(f"transform({percentile_sql}, exact -> bigint(rint(exact))) AS picked")


def _nearest_rank_percentiles(
    counts: DataFrame, keys: Sequence[str], column: str, percents: Sequence[int]
) -> DataFrame:
    """Compute nearest-rank percentiles, sorting only distinct values so long series stay cheap."""
    value_window = Window.partitionBy(*keys).orderBy(column)
    full_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = counts.where("occurrences > 0").withColumns(
        {
            "last_rank": F.sum("occurrences").over(value_window),
            "total": F.sum("occurrences").over(full_window),
        }
    )
    percentile_exprs = [
        f"min({column}) FILTER (WHERE (total * {percent} + 50) div 100 BETWEEN 1 AND last_rank)"
        for percent in percents
    ]
    return ranked.groupBy(*keys).agg(
        expr(f"array({', '.join(percentile_exprs)}) AS picked")
    )


def _unpivot_percentiles(
    percentiles: DataFrame, keys: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    pairs = ", ".join(
        f"{percent}, picked[{index}]" for index, percent in enumerate(percents)
    )
    return percentiles.selectExpr(
        *keys, f"stack({len(percents)}, {pairs}) AS (pct, percentile)"
    )


def _with_fences(quartiles: DataFrame, multiplier: float) -> DataFrame:
    return (
        quartiles.selectExpr("* EXCEPT (picked)", "picked[0] AS q1", "picked[1] AS q3")
        .where("q1 IS NOT NULL")
        .selectExpr(
            "*",
            f"{lower_fence_sql(multiplier)} AS lower_fence",
            f"{upper_fence_sql(multiplier)} AS upper_fence",
        )
    )


def rounded_percentiles(
    counts: DataFrame, keys: Sequence[str], column: str, percents: Sequence[int]
) -> DataFrame:
    """Compute the interpolated, rounded ``percentile`` per series and ``pct``.

    The percentile is null for a series with no values.
    """
    percentiles = counts.groupBy(*keys).agg(_interpolated_percentiles(column, percents))
    return _unpivot_percentiles(percentiles, keys, percents)


def nearest_rank_percentiles(
    counts: DataFrame, keys: Sequence[str], column: str, percents: Sequence[int]
) -> DataFrame:
    """Return the value at rank ``floor(n * pct / 100 + 0.5)`` per non-empty series and ``pct``.

    Ranks are 1-based, so ``percentile`` is null when the computed rank is 0.
    """
    return _unpivot_percentiles(
        _nearest_rank_percentiles(counts, keys, column, percents), keys, percents
    )


def rounded_fences(
    counts: DataFrame,
    keys: Sequence[str],
    column: str,
    multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Compute ``total``, ``histogram``, ``q1``, ``q3`` and both fences per non-empty series.

    The quartiles are rounded before the fences are derived from them.
    """
    quartiles = counts.groupBy(*keys).agg(
        F.sum("occurrences").alias("total"),
        histogram(column),
        _interpolated_percentiles(column, QUARTILES),
    )
    return _with_fences(quartiles, multiplier)


def nearest_rank_fences(
    counts: DataFrame,
    keys: Sequence[str],
    column: str,
    multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Compute nearest-rank ``q1``, ``q3`` and both fences per series with at least two values."""
    return _with_fences(
        _nearest_rank_percentiles(counts, keys, column, QUARTILES), multiplier
    )


def with_outlier_counts(fences: DataFrame) -> DataFrame:
    """Add counts of values ``below`` and ``above`` the fences to ``rounded_fences`` output."""
    return fences.selectExpr(
        "*",
        f"{count_matching_sql('histogram', '< lower_fence')} AS below",
        f"{count_matching_sql('histogram', '> upper_fence')} AS above",
    )


def widen_fences(
    fences: DataFrame,
    keys: Sequence[str],
    multipliers: Sequence[float] = tuple(i / 2 for i in range(3, 21)),
    one_in_n: int = 100,
) -> DataFrame:
    """Select, per series, the first multiplier with an outlier rate of at most ``1 / one_in_n``.

    Expects the output of ``rounded_fences``. If no multiplier qualifies, falls back to the last
    one and sets ``reached`` to false.
    """
    fence_sql = upper_fence_sql("m")
    trials_sql = f"""transform(
        array({", ".join(f"{float(m)}D" for m in multipliers)}),
        m -> struct(
            m AS multiplier,
            {fence_sql} AS upper_fence,
            {count_matching_sql("outliers", f"> {fence_sql}")} AS flagged))"""
    outliers_sql = (
        f"filter(histogram, bin -> bin.value > {upper_fence_sql(min(multipliers))})"
    )
    selected_trial_sql = f"""coalesce(
        get(filter(trials, trial -> trial.flagged * {one_in_n} <= total), 0),
        element_at(trials, -1))"""
    return (
        fences.withColumn("outliers", expr(outliers_sql))
        .withColumn("trials", expr(trials_sql))
        .selectExpr(*keys, "total", f"inline(array({selected_trial_sql}))")
        .selectExpr("* EXCEPT (total)", f"flagged * {one_in_n} <= total AS reached")
    )


def trim_fences(
    fences: DataFrame, keys: Sequence[str], multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Iteratively remove values above the upper fence and recompute it until convergence.

    Expects the output of ``rounded_fences`` with the same multiplier. The remaining values are
    always the lowest ``kept`` values of the histogram, so each series iterates within its own row
    with no extra shuffle. Each iteration removes at least one bin, so one per bin is enough.
    """
    q1, q3 = (rounded_percentile_sql("histogram", "kept", p / 100) for p in QUARTILES)
    step_sql = f"""aggregate(
        histogram,
        0L,
        (kept, bin) -> kept + IF(bin.value <= state.upper_fence, bin.occurrences, 0L),
        kept -> IF(
            kept >= state.kept,
            struct(state.rounds, state.upper_fence, state.kept, true AS settled),
            struct(
                state.rounds + 1 AS rounds,
                {upper_fence_sql(multiplier, q1, q3)} AS upper_fence,
                kept AS kept,
                false AS settled)))"""
    final_state_sql = f"""aggregate(
        histogram,
        struct(0 AS rounds, upper_fence, total AS kept, false AS settled),
        (state, unused) -> IF(state.settled, state, {step_sql}))"""
    converged = fences.selectExpr(*keys, "total", f"inline(array({final_state_sql}))")
    return converged.selectExpr(
        *keys, "rounds", "upper_fence", "kept", "total - kept AS removed"
    )
