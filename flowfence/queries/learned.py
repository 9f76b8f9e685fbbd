"""Queries for thresholds, scores, forecasts and clusters learned from the readings."""

from pyspark.sql import DataFrame, SparkSession

from flowfence.learning import incidents, next_count, shapes
from flowfence.learning.forecast import forecast_last_day
from flowfence.learning.labels import evaluate_limit_grid
from flowfence.learning.peers import find_nearest_neighbours
from flowfence.learning.surprise import learn_surprise
from flowfence.plans.scratch import create_scratch_path
from flowfence.queries.definitions import FINDINGS_CTE
from flowfence.queries.inputs import load, get_table_path


def learn_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a grid of 12 (multiplier, frequency limit) pairs against the manual labels."""
    labels = load(spark, data_dir, "reading_reviews")
    return evaluate_limit_grid(load(spark, data_dir, "traffic"), labels).drop(
        "r2_percent"
    )


LEARN_THRESHOLDS_SQL = f"""
WITH {FINDINGS_CTE},
verdicts AS (
    SELECT detector_id, starttime, arg_max(is_incident, review_id) AS is_incident
    FROM reading_reviews SEMI JOIN traffic USING (detector_id, starttime)
    WHERE is_incident IS NOT NULL GROUP BY ALL
),
grid AS (
    SELECT *, unnest([10, 100, 1000]) AS frequency_limit
    FROM (SELECT unnest([10, 15, 20, 30]) AS multiplier_tenths)
),
flagged AS (
    SELECT DISTINCT multiplier_tenths, frequency_limit, detector_id, starttime, is_incident
    FROM grid LEFT JOIN (SELECT * FROM judged JOIN verdicts USING (detector_id, starttime))
        ON abs_diff > q3 + multiplier_tenths / 10 * (q3 - q1)
        AND occurrences < frequency_limit AND r2 < 0.9
),
rated AS (
    SELECT multiplier_tenths, frequency_limit,
        count(*) FILTER (is_incident) AS hits, count(*) FILTER (NOT is_incident) AS false_alarms,
        (SELECT count(*) FROM verdicts WHERE is_incident) - count(*) FILTER (is_incident) AS misses
    FROM flagged GROUP BY multiplier_tenths, frequency_limit
)
SELECT *, row_number() OVER (ORDER BY f1 DESC, multiplier_tenths, frequency_limit) = 1 AS is_best
FROM (SELECT *, 2 * hits / greatest(2 * hits + false_alarms + misses, 1) AS f1 FROM rated)
"""


def learn_incident_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest 30% of labelled readings with a model trained on the earlier ones."""
    source_path = get_table_path(data_dir, "traffic")
    labels_path = get_table_path(data_dir, "reading_reviews")
    return incidents.learn_incident_scores(
        spark, source_path, labels_path, create_scratch_path(spark)
    )


def learn_unlabelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score for each reading from its history, time gap and time of day."""
    return learn_surprise(
        spark, get_table_path(data_dir, "traffic"), create_scratch_path(spark)
    )


def learn_next_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a three-lag autoregressive count model per detector and return the persisted coefficients."""
    return next_count.learn_next_count(
        spark, get_table_path(data_dir, "traffic"), create_scratch_path(spark)
    )


def forecast_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last day's hourly actuals alongside forecasts based on earlier days."""
    return forecast_last_day(load(spark, data_dir, "traffic"))


def learn_daily_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each detector to one of at most four clusters based on its daily traffic profile."""
    return shapes.learn_daily_shapes(
        spark, get_table_path(data_dir, "traffic"), create_scratch_path(spark)
    )


def approx_similar_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detector's three approximate nearest neighbours by daily traffic profile."""
    return find_nearest_neighbours(
        shapes.compute_daily_shapes(load(spark, data_dir, "traffic"))
    )
