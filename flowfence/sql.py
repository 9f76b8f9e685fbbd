"""Spark SQL interface: named views, scalar functions and table functions.

Registration materializes everything that does not depend on call arguments. The functions are
plain SQL over those results, so Spark plans calls with a per-row detector or threshold as ordinary
joins. Register again after the readings change.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from flowfence.functions.fences import (
    finite_or_default_sql,
    lower_fence_sql,
    outlier_label_sql,
    upper_fence_sql,
)
from flowfence.functions.histogram import rounded_percentile_sql
from flowfence.functions.times import micros_between_sql, to_micros
from flowfence.functions.trend import LINE_FIT_SQL, regression_sums_sql
from flowfence.operators.detectors import compute_change_fences
from flowfence.operators.frequencies import attach_frequency, value_counts
from flowfence.operators.history import history_columns, sliced_history, with_history
from flowfence.operators.quantiles import rounded_fences
from flowfence.operators.selection import select_series
from flowfence.plans.scratch import materialize
from flowfence.plans.slices import SLICE_COL
from flowfence.series import (
    JUMP_THRESHOLD,
    IQR_MULTIPLIER,
    READING_SERIES,
    IdRange,
    Limits,
    Series,
)

_MULTIPLIER_ARGUMENT = f"multiplier DOUBLE DEFAULT {IQR_MULTIPLIER}"
_MULTIPLIER_EXPR = finite_or_default_sql("multiplier", IQR_MULTIPLIER)
_PART_ARGUMENT = "part INT DEFAULT NULL"
_ROWS_PER_TASK = 2**20
_FENCES_TYPE = "STRUCT<lower_fence: DOUBLE, upper_fence: DOUBLE>"
_PROFILE_TYPE = """STRUCT<
    total: BIGINT,
    histogram: ARRAY<STRUCT<value: BIGINT, occurrences: BIGINT>>,
    q1: BIGINT,
    q3: BIGINT
>"""


def _register_sql_function(
    spark: SparkSession, signature: str, return_type: str, body: str
) -> None:
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS {return_type} RETURN {body}"
    )


def create_previous_values_view(
    readings: DataFrame, view: str = "previous_values", series: Series = READING_SERIES
) -> None:
    """Create or replace a temp view of the readings with ``row_no`` and ``previous_count``."""
    with_history(readings, series, numbered=True).selectExpr(
        *series.keys,
        "row_no",
        series.time,
        series.value,
        "previous_1 AS previous_count",
    ).createOrReplaceTempView(view)


def _register_profile_functions(spark: SparkSession) -> None:
    """Register functions that compute percentiles and fences from a detector's profile."""
    percentile = rounded_percentile_sql("p.histogram", "p.total", "fraction")
    _register_sql_function(
        spark,
        f"flowfence_percentile(p {_PROFILE_TYPE}, fraction DOUBLE)",
        "BIGINT",
        f"IF(fraction BETWEEN 0 AND 1, {percentile}, NULL)",
    )
    lower = lower_fence_sql(_MULTIPLIER_EXPR, "p.q1", "p.q3")
    upper = upper_fence_sql(_MULTIPLIER_EXPR, "p.q1", "p.q3")
    _register_sql_function(
        spark,
        f"flowfence_fences(p {_PROFILE_TYPE}, multiplier DOUBLE)",
        _FENCES_TYPE,
        f"IF(p IS NULL, NULL, struct({lower} AS lower_fence, {upper} AS upper_fence))",
    )


def register_scalar_functions(readings: DataFrame) -> None:
    """Register percentile and fence functions for a detector's counts and absolute changes.

    ``count_percentile(id, fraction)`` and ``diff_percentile(id, fraction)`` are null for a fraction
    outside 0 to 1. ``count_fences(id, multiplier)`` and ``diff_fences(id, multiplier)`` return a
    struct of ``lower_fence`` and ``upper_fence``. All are null for a detector without values.
    """
    spark = readings.sparkSession
    keys = READING_SERIES.keys
    counts = value_counts(readings, keys, "vehicle_count")
    profiles = {
        "count": rounded_fences(counts, keys, "vehicle_count"),
        "diff": compute_change_fences(sliced_history(readings)),
    }
    _register_profile_functions(spark)
    for metric, profile in profiles.items():
        view = f"flowfence_{metric}_profiles"
        materialize(profile).createOrReplaceTempView(view)
        # An aggregate subquery correlated only on the id is planned as an ordinary outer join.
        lookup = f"""(
            SELECT any_value(struct(total, histogram, q1, q3)) FROM {view} WHERE detector_id = id
        )"""
        _register_sql_function(
            spark,
            f"{metric}_percentile(id BIGINT, fraction DOUBLE)",
            "BIGINT",
            f"flowfence_percentile({lookup}, fraction)",
        )
        _register_sql_function(
            spark,
            f"{metric}_fences(id BIGINT, {_MULTIPLIER_ARGUMENT})",
            _FENCES_TYPE,
            f"flowfence_fences({lookup}, multiplier)",
        )


def _repartition_by_row_count(features: DataFrame) -> DataFrame:
    """Repartition materialized features on the join keys (detector and slice), sized by row count.

    Sorted features compress extremely well in a shuffle. AQE sizes partitions by compressed bytes,
    so it would give a single task many millions of rows to sort.
    """
    min_partitions = int(features.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(min_partitions, features.count() // _ROWS_PER_TASK + 1)
    return features.repartition(num_partitions, "detector_id", SLICE_COL)


def register_table_functions(
    readings: DataFrame,
    limits: Limits = Limits(),
    ids: int | Collection[int] | IdRange = IdRange(),
) -> None:
    """Register table functions for features, trend fitting and the three detection methods.

    They are ``analytic_window(id)``, ``trend_fit(newest, middle, oldest)``,
    ``detect_jumps(id, threshold)``, ``detect_outliers(id, multiplier)`` and
    ``detect_anomalies(id, multiplier)``. An omitted or null threshold or multiplier falls back to
    the default.

    Calling a function for each row of a large table results in a join on the id. To avoid skew from
    a high-volume detector, call ``series_parts(id)`` first and pass each ``part`` as an additional
    argument.

    Args:
        ids: Detectors to be queried. Features are materialized only for these detectors.
    """
    spark = readings.sparkSession
    view = "flowfence_features"
    history_cols = history_columns(limits.history)
    changes = sliced_history(
        select_series(readings, ids), READING_SERIES, limits.history
    )
    profiles = compute_change_fences(changes).select(
        "detector_id", "q1", "q3", "histogram"
    )
    # The join leaves each file sorted by detector, so a call for one id skips most pages.
    features = attach_frequency(changes, profiles, "abs_diff", how="left").own_rows()
    diff = "bigint(vehicle_count) - previous_1"
    stored_features = materialize(features.drop("diff", "abs_diff"))
    parts = stored_features.selectExpr(
        "detector_id", f"coalesce({SLICE_COL}, 0) AS part"
    ).distinct()
    parts.createOrReplaceTempView(f"{view}_parts")
    _repartition_by_row_count(stored_features).selectExpr(
        "*",
        f"{diff} AS diff",
        f"abs({diff}) AS abs_diff",
        f"{micros_between_sql('previous_time', 'starttime')} AS gap_micros",
    ).createOrReplaceTempView(view)

    upper = upper_fence_sql(_MULTIPLIER_EXPR)
    lower = lower_fence_sql(_MULTIPLIER_EXPR)
    is_after_gap = f"gap_micros >= {to_micros(limits.gap_limit)}"
    series_filter = f"detector_id = id AND {SLICE_COL} = coalesce(part, {SLICE_COL})"
    # Reference arguments only in WHERE clauses. Using one in a select list would make Spark cross
    # join every reading with every distinct argument before the join. Outliers are therefore
    # labelled relative to the midpoint of the fences, which does not depend on the multiplier.
    midpoint = "(q1 + q3) / 2"
    function_bodies = {
        "series_parts(id BIGINT)": f"SELECT part FROM {view}_parts WHERE detector_id = id",
        f"analytic_window(id BIGINT, {_PART_ARGUMENT})": f"""
            SELECT starttime, vehicle_count, {", ".join(history_cols)}, diff, abs_diff, gap_micros
            FROM {view} WHERE {series_filter}""",
        f"detect_jumps(id BIGINT, threshold INT DEFAULT {JUMP_THRESHOLD}, {_PART_ARGUMENT})": f"""
            SELECT starttime, vehicle_count, diff FROM {view}
            WHERE {series_filter} AND diff > coalesce(threshold, {JUMP_THRESHOLD})""",
        f"detect_outliers(id BIGINT, {_MULTIPLIER_ARGUMENT}, {_PART_ARGUMENT})": f"""
            SELECT starttime, vehicle_count, abs_diff,
                {outlier_label_sql("abs_diff", midpoint, midpoint)} AS label
            FROM {view} WHERE {series_filter} AND (abs_diff > {upper} OR abs_diff <= {lower})""",
        f"detect_anomalies(id BIGINT, {_MULTIPLIER_ARGUMENT}, {_PART_ARGUMENT})": f"""
            SELECT starttime, vehicle_count, abs_diff, {LINE_FIT_SQL["r2"]} AS r2,
                IF({is_after_gap}, true, NULL) AS is_potential,
                IF({is_after_gap}, gap_micros, NULL) AS gap_micros
            FROM (SELECT *, explode(array({regression_sums_sql(history_cols)})) AS sums FROM {view})
            WHERE {series_filter} AND abs_diff > {upper} AND occurrences < {limits.frequency_limit}
                AND {LINE_FIT_SQL["r2"]} < {float(limits.r2_limit)}D""",
        "trend_fit(newest BIGINT, middle BIGINT, oldest BIGINT)": f"""
            SELECT {", ".join(f"{expr} AS {name}" for name, expr in LINE_FIT_SQL.items())}
            FROM (SELECT {regression_sums_sql(["newest", "middle", "oldest"])} AS sums)""",
    }
    for signature, body in function_bodies.items():
        _register_sql_function(spark, signature, "TABLE", body)
