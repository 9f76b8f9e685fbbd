"""Queries for the table-based detection methods and the stages of the main anomaly detection pipeline."""

from pyspark.sql import DataFrame, SparkSession

from flowfence.functions.messages import anomaly_message
from flowfence.jobs.alerts import report_jumps, report_outliers
from flowfence.jobs.detection import run_detection
from flowfence.operators import detectors
from flowfence.operators.history import sliced_history, with_history
from flowfence.plans.scratch import create_scratch_path
from flowfence.queries.definitions import FINDINGS_CTE, HISTORY_CTE
from flowfence.queries.inputs import load, get_table_path
from flowfence.schemas import READINGS_SCHEMA
from flowfence.series import REPORTING_TIMES

_LABEL_EXPR = """CASE
    WHEN abs_diff > upper_fence THEN 'POSITIVE' WHEN abs_diff <= lower_fence THEN 'NEGATIVE'
END"""


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main detection job for all detectors and return the persisted findings."""
    return run_detection(
        spark, get_table_path(data_dir, "traffic"), create_scratch_path(spark)
    ).selectExpr(
        "checked_detector_id AS detector_id",
        "measurement_start_time AS starttime",
        "bigint(traffic_difference) AS abs_diff",
        "r2",
        "is_potential",
        "gap_micros",
    )


DETECT_ANOMALIES_SQL = f"""
WITH {FINDINGS_CTE}
SELECT detector_id, starttime, abs_diff, r2, is_potential,
    CASE WHEN is_potential THEN gap END AS gap_micros
FROM findings
"""


def alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a human-readable alert message for each detected anomaly."""
    anomalies = detectors.detect_anomalies(load(spark, data_dir, "traffic"))
    return anomalies.select(*READINGS_SCHEMA.names, anomaly_message().alias("message"))


ALERT_MESSAGES_SQL = f"""
WITH {FINDINGS_CTE}
SELECT detector_id, starttime, vehicle_count,
    printf('detector %d at %s: change %d, history (%d, %d, %d)',
        detector_id, strftime(starttime, '%Y-%m-%d %H:%M:%S'), abs_diff, p3, p2, p1)
    || CASE WHEN is_potential THEN printf(', potential after %d s', gap // 1000000) ELSE '' END
    AS message
FROM findings
"""


def explain_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each difference above the upper fence with its rejection reason or reported status."""
    candidates = detectors.explain_candidates(load(spark, data_dir, "traffic"))
    return candidates.select(
        *READINGS_SCHEMA.names, "abs_diff", "upper_fence", "occurrences", "verdict"
    )


EXPLAIN_CANDIDATES_SQL = f"""
WITH {FINDINGS_CTE}
SELECT detector_id, starttime, vehicle_count, abs_diff, upper_fence, occurrences,
    CASE WHEN occurrences >= 100 THEN 'frequent'
        WHEN p1 + p2 + p3 IS NULL THEN 'short'
        WHEN p1 = p2 AND p2 = p3 THEN 'flat'
        WHEN r2 >= 0.9 THEN 'trend'
        WHEN gap >= 180000000 THEN 'potential'
        ELSE 'confirmed' END AS verdict
FROM judged WHERE abs_diff > upper_fence
"""


def detect_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the persisted alerts for high and low IQR outliers, without the message column."""
    alerts = report_outliers(
        spark, get_table_path(data_dir, "traffic"), create_scratch_path(spark)
    )
    return alerts.drop("message")


DETECT_IQR_SQL = f"""
WITH {FINDINGS_CTE}
SELECT detector_id, starttime, abs_diff, {_LABEL_EXPR} AS label FROM judged WHERE label IS NOT NULL
"""


def detect_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the persisted alerts for increases of more than five vehicles, without the message column."""
    return report_jumps(
        spark, get_table_path(data_dir, "traffic"), create_scratch_path(spark)
    ).drop("message")


DETECT_JUMPS_SQL = f"""
WITH {HISTORY_CTE} SELECT detector_id, starttime, vehicle_count, diff FROM history WHERE diff > 5
"""


def detect_jumps_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the same check as ``detect_jumps`` to a single unkeyed series."""
    source_path = get_table_path(data_dir, "traffic_extract")
    return report_jumps(
        spark, source_path, create_scratch_path(spark), unkeyed=True
    ).drop("message")


DETECT_JUMPS_SINGLE_SQL = """
SELECT starttime, vehicle_count, vehicle_count::BIGINT - lag(vehicle_count) OVER w AS diff
FROM traffic_extract WHERE starttime IS NOT NULL
WINDOW w AS (ORDER BY starttime, vehicle_count NULLS LAST)
QUALIFY diff > 5
"""


def classify_fence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its detector's IQR fences and a label if its difference is an outlier."""
    with_fences = detectors.attach_fences(
        sliced_history(load(spark, data_dir, "traffic"))
    )
    return detectors.label_outliers(with_fences).select(
        *READINGS_SCHEMA.names, "abs_diff", "lower_fence", "upper_fence", "label"
    )


CLASSIFY_FENCE_SQL = f"""
WITH {FINDINGS_CTE}
SELECT detector_id, starttime, vehicle_count, abs_diff, lower_fence, upper_fence, {_LABEL_EXPR} AS label
FROM judged
"""


def attach_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each absolute difference above the upper fence with its frequency in the series."""
    candidates = detectors.filter_above_fence(
        sliced_history(load(spark, data_dir, "traffic"))
    )
    return candidates.select(*READINGS_SCHEMA.names, "abs_diff", "occurrences")


ATTACH_FREQUENCY_SQL = f"""
WITH {FINDINGS_CTE}
SELECT detector_id, starttime, vehicle_count, abs_diff, occurrences
FROM judged WHERE abs_diff > upper_fence
"""


def trend_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that pass the trend filter: their history is neither linear nor constant."""
    history = with_history(load(spark, data_dir, "traffic"), depth=3)
    return detectors.filter_irregular(history).select(*READINGS_SCHEMA.names, "r2")


TREND_FILTER_SQL = f"""
WITH {HISTORY_CTE} SELECT detector_id, starttime, vehicle_count, r2 FROM history WHERE r2 < 0.9
"""


def gap_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that follow a data gap, where a finding would only be flagged as potential."""
    flagged = detectors.flag_gaps(
        with_history(load(spark, data_dir, "traffic"), REPORTING_TIMES)
    )
    return flagged.where("is_potential").select(
        "detector_id", "starttime", "gap_micros"
    )


GAP_FLAG_SQL = f"""
WITH {HISTORY_CTE} SELECT detector_id, starttime, gap AS gap_micros FROM history WHERE gap >= 180000000
"""
