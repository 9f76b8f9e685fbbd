"""Derive labels from manual verdicts and use them to tune the detection thresholds."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, max_by

from flowfence.operators.evaluation import SETTING_COLUMNS, ParameterGrid
from flowfence.operators.ranking import rank_top_n
from flowfence.plans.joins import find_existing_keys
from flowfence.plans.scratch import materialize

READING_KEY_COLUMNS = ["detector_id", "starttime"]
CANDIDATE_LIMITS = ParameterGrid(multiplier_tenths=(10, 15, 20, 30), r2_percents=(90,))


def get_latest_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return the latest non-null verdict for each reading."""
    decided = verdicts.where("is_incident IS NOT NULL")
    return decided.groupBy(*READING_KEY_COLUMNS).agg(
        max_by("is_incident", "review_id").alias("is_incident")
    )


def get_labelled_readings(verdicts: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the latest verdicts that have a matching reading."""
    labels = materialize(get_latest_verdicts(verdicts))
    return labels.join(
        find_existing_keys(readings, labels, READING_KEY_COLUMNS),
        READING_KEY_COLUMNS,
        "left_semi",
    )


def evaluate_limit_grid(
    readings: DataFrame, verdicts: DataFrame, grid: ParameterGrid = CANDIDATE_LIMITS
) -> DataFrame:
    """Compute the main detector's hits, false alarms, misses and F1 for each grid setting.

    ``is_best`` marks the setting with the highest F1. Ties go to the lowest thresholds.
    """
    labels = materialize(get_labelled_readings(verdicts, readings))
    detection_counts = (
        grid.findings(readings)
        .join(labels, READING_KEY_COLUMNS)
        .select(*SETTING_COLUMNS, *labels.columns)
        .distinct()
        .groupBy(*SETTING_COLUMNS)
        .agg(
            expr("count_if(is_incident) AS hits"),
            expr("count_if(NOT is_incident) AS false_alarms"),
        )
    )
    incident_count = labels.agg(count_if("is_incident")).scalar()
    metrics = (
        grid.settings(readings.sparkSession)
        .join(detection_counts, SETTING_COLUMNS, "left")
        .fillna(0)
        .withColumn("misses", incident_count - col("hits"))
        .selectExpr(
            "*", "IF(hits = 0, 0D, 2 * hits / (2 * hits + false_alarms + misses)) AS f1"
        )
    )
    ranked = rank_top_n(metrics, ["-f1", *SETTING_COLUMNS], len(grid))
    return ranked.selectExpr(*metrics.columns, "place = 1 AS is_best")
