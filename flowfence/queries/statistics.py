"""Percentiles, IQR fences and frequencies of each detector's vehicle counts and differences."""

from pyspark.sql import DataFrame, SparkSession

from flowfence.jobs.alerts import store_outlier_frequencies
from flowfence.operators import quantiles
from flowfence.operators.detectors import compute_change_fences
from flowfence.operators.frequencies import value_counts
from flowfence.operators.history import sliced_history, with_history
from flowfence.operators.sketches import approx_fences
from flowfence.plans.scratch import create_scratch_path
from flowfence.queries.definitions import (
    FINDINGS_CTE,
    HISTORY_CTE,
    fences_cte,
    rounded_percentile_sql,
)
from flowfence.queries.inputs import DETECTOR_KEYS, load, get_table_path

_PERCENTILES = (25, 50, 75)
_FENCE_COLUMNS = ["detector_id", "q1", "q3", "lower_fence", "upper_fence"]


def _compute_count_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = load(spark, data_dir, "traffic").where("detector_id IS NOT NULL")
    return value_counts(readings, DETECTOR_KEYS, "vehicle_count")


def _compute_diff_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_change_fences(sliced_history(load(spark, data_dir, "traffic")))


def _percentiles_sql(table: str, column: str, alias: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT detector_id, {percent} AS pct, {rounded_percentile_sql(column, percent / 100)} AS {alias}
        FROM {table} WHERE detector_id IS NOT NULL GROUP BY detector_id"""
        for percent in _PERCENTILES
    )


def value_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rounded quartiles and median of each detector's raw counts."""
    counts = _compute_count_frequencies(spark, data_dir)
    percentiles = quantiles.rounded_percentiles(
        counts, DETECTOR_KEYS, "vehicle_count", _PERCENTILES
    )
    return percentiles.withColumnRenamed("percentile", "count_at")


VALUE_PERCENTILE_SQL = _percentiles_sql("traffic", "vehicle_count", "count_at")


def value_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the IQR fences of each detector's raw counts and count the outliers on each side."""
    fences = quantiles.rounded_fences(
        _compute_count_frequencies(spark, data_dir), DETECTOR_KEYS, "vehicle_count"
    )
    return quantiles.with_outlier_counts(fences).select(
        *_FENCE_COLUMNS, "below", "above"
    )


VALUE_FENCES_SQL = f"""
WITH {fences_cte("traffic", "vehicle_count")}
SELECT detector_id, q1, q3, lower_fence, upper_fence,
    count(*) FILTER (vehicle_count < lower_fence) AS below,
    count(*) FILTER (vehicle_count > upper_fence) AS above
FROM fences JOIN traffic USING (detector_id) GROUP BY ALL
"""


def diff_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each absolute difference per detector; nulls get a count of 0."""
    return value_counts(
        with_history(load(spark, data_dir, "traffic")), DETECTOR_KEYS, "abs_diff"
    )


DIFF_HISTOGRAM_SQL = f"""
WITH {HISTORY_CTE}
SELECT detector_id, abs_diff, count(abs_diff) AS occurrences FROM history GROUP BY ALL
"""


def diff_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rounded quartiles and median of each detector's absolute differences."""
    counts = diff_histogram(spark, data_dir)
    percentiles = quantiles.rounded_percentiles(
        counts, DETECTOR_KEYS, "abs_diff", _PERCENTILES
    )
    return percentiles.withColumnRenamed("percentile", "abs_diff_at")


DIFF_PERCENTILE_SQL = (
    f"WITH {HISTORY_CTE} {_percentiles_sql('history', 'abs_diff', 'abs_diff_at')}"
)


def abs_diff_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the IQR fences of each detector's absolute differences."""
    return _compute_diff_fences(spark, data_dir).select(*_FENCE_COLUMNS)


ABS_DIFF_FENCES_SQL = f"WITH {FINDINGS_CTE} SELECT * EXCLUDE (n) FROM fences"


def approx_diff_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper fence of each detector's absolute differences."""
    diffs = with_history(load(spark, data_dir, "traffic"))
    return approx_fences(diffs, DETECTOR_KEYS, "abs_diff").withColumnRenamed(
        "total", "diffs"
    )


def outlier_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the frequencies of differences above each detector's upper fence."""
    return store_outlier_frequencies(
        spark, get_table_path(data_dir, "traffic"), create_scratch_path(spark)
    )


OUTLIER_FREQUENCY_SQL = f"""
WITH {FINDINGS_CTE}
SELECT DISTINCT detector_id, abs_diff, occurrences FROM judged WHERE abs_diff > upper_fence
"""


def adaptive_multiplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the smallest IQR multiplier per detector that flags at most 1% of differences."""
    return quantiles.widen_fences(_compute_diff_fences(spark, data_dir), DETECTOR_KEYS)


ADAPTIVE_MULTIPLIER_SQL = f"""
WITH {FINDINGS_CTE},
trials AS (
    SELECT detector_id, n, half / 2 AS multiplier, q3 + half / 2 * (q3 - q1) AS fence,
        count(*) FILTER (abs_diff > q3 + half / 2 * (q3 - q1)) AS flagged
    FROM (SELECT *, unnest(range(3, 21)) AS half FROM judged) GROUP BY ALL
)
SELECT detector_id, multiplier, fence AS upper_fence, flagged, flagged * 100 <= n AS reached
FROM trials WHERE flagged * 100 <= n OR multiplier = 10
QUALIFY row_number() OVER (PARTITION BY detector_id ORDER BY multiplier) = 1
"""


def trimmed_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's upper fence by iteratively removing outliers until it converges."""
    return quantiles.trim_fences(_compute_diff_fences(spark, data_dir), DETECTOR_KEYS)


TRIMMED_FENCES_SQL = f"""
WITH RECURSIVE {FINDINGS_CTE},
steps (detector_id, rounds, upper_fence, kept, n) AS (
    SELECT detector_id, 0, upper_fence, n, n FROM fences
    UNION ALL
    SELECT detector_id, rounds + 1, q3 + 1.5::DOUBLE * (q3 - q1), remaining, n
    FROM (
        SELECT detector_id, rounds, kept, n, count(*) AS remaining,
            {rounded_percentile_sql("abs_diff", 0.25)} AS q1, {rounded_percentile_sql("abs_diff", 0.75)} AS q3
        FROM steps JOIN history USING (detector_id) WHERE abs_diff <= upper_fence GROUP BY ALL
    )
    WHERE remaining < kept
)
SELECT detector_id, rounds, upper_fence, kept, n - kept AS removed FROM steps
QUALIFY row_number() OVER (PARTITION BY detector_id ORDER BY rounds DESC) = 1
"""
