"""Queries on stored findings: reports, episodes, bursts, detector groups and table maintenance."""

from pyspark.sql import DataFrame, SparkSession

from flowfence.jobs import reports, upkeep
from flowfence.jobs.detection import ResultTables, RunClock, to_findings_rows
from flowfence.operators import findings, links
from flowfence.operators.detectors import detect_anomalies
from flowfence.plans.scratch import create_scratch_path
from flowfence.queries.definitions import (
    FINDINGS_CTE,
    LATEST_MESSAGES_CTE,
    findings_cte,
)
from flowfence.queries.inputs import load, get_table_path, create_writable_copy
from flowfence.series import IdRange


def findings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored findings for detector IDs up to 100."""
    return reports.findings_report(
        spark, get_table_path(data_dir, "past_findings"), IdRange(last_id=100)
    )


FINDINGS_REPORT_SQL = "SELECT * FROM past_findings WHERE checked_detector_id <= 100"


def compact_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a copy of the findings table, removing duplicates left by reruns."""
    return upkeep.compact_findings(
        spark, create_writable_copy(spark, data_dir, "past_findings")
    )


COMPACT_FINDINGS_SQL = """
SELECT *, count(*) OVER (PARTITION BY checked_detector_id, measurement_start_time) AS copies
FROM past_findings
QUALIFY row_number() OVER (
    PARTITION BY checked_detector_id, measurement_start_time
    ORDER BY insert_dt DESC, traffic_difference DESC, r2_fit DESC,
        gap_micros DESC NULLS LAST, is_potential DESC NULLS LAST) = 1
"""


def redetect_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the findings added or removed by a batch of late-arriving and corrected readings."""
    output_path = create_scratch_path(spark)
    baseline_anomalies = detect_anomalies(load(spark, data_dir, "traffic"))
    ResultTables(spark, output_path).findings.append(
        to_findings_rows(baseline_anomalies, RunClock())
    )
    readings_path = create_writable_copy(spark, data_dir, "traffic")
    return upkeep.redetect_changed(
        spark, get_table_path(data_dir, "traffic_feed"), readings_path, output_path
    )


REDETECT_CHANGED_SQL = f"""
WITH {FINDINGS_CTE}, {LATEST_MESSAGES_CTE},
merged AS (
    SELECT * FROM traffic ANTI JOIN latest USING (detector_id, starttime)
    UNION ALL SELECT * FROM latest
),
{findings_cte("merged", "new_")}
SELECT DISTINCT detector_id, starttime, 'added' AS action
FROM new_findings ANTI JOIN findings USING (detector_id, starttime)
UNION ALL
SELECT DISTINCT detector_id, starttime, 'removed'
FROM findings ANTI JOIN new_findings USING (detector_id, starttime)
"""


def finding_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each detector's findings into episodes with a maximum gap of 15 minutes."""
    return findings.group_into_episodes(load(spark, data_dir, "past_findings"))


FINDING_EPISODES_SQL = """
WITH marked AS (
    SELECT *,
        measurement_start_time - lag(measurement_start_time) OVER w > INTERVAL 15 MINUTE AS is_new
    FROM past_findings WHERE measurement_start_time IS NOT NULL
    WINDOW w AS (PARTITION BY checked_detector_id ORDER BY measurement_start_time)
),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER w AS episode FROM marked
    WINDOW w AS (PARTITION BY checked_detector_id ORDER BY measurement_start_time)
)
SELECT checked_detector_id, min(measurement_start_time) AS first_time,
    max(measurement_start_time) AS last_time, count(DISTINCT measurement_start_time) AS findings,
    max(traffic_difference) AS max_difference, bool_or(is_potential IS NOT TRUE) AS is_confirmed
FROM numbered GROUP BY checked_detector_id, episode
"""


def network_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank 15-minute windows by the number of detectors with findings and return the top 100."""
    return findings.find_network_bursts(load(spark, data_dir, "past_findings"))


NETWORK_BURSTS_SQL = """
SELECT row_number() OVER (ORDER BY detectors DESC, findings DESC, window_start)::INT AS place, *
FROM (
    SELECT time_bucket(INTERVAL 15 MINUTE, measurement_start_time) AS window_start,
        count(DISTINCT checked_detector_id) AS detectors,
        count(DISTINCT (checked_detector_id, measurement_start_time)) AS findings
    FROM past_findings WHERE measurement_start_time IS NOT NULL GROUP BY ALL
)
QUALIFY place <= 100
"""


def linked_detector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connected components of detectors that repeatedly have simultaneous confirmed findings."""
    return links.group_linked_detectors(load(spark, data_dir, "past_findings"))


LINKED_DETECTOR_GROUPS_SQL = """
WITH RECURSIVE seen AS (
    SELECT DISTINCT checked_detector_id AS id, measurement_start_time AS instant
    FROM past_findings WHERE is_potential IS NOT TRUE
),
links AS (
    SELECT a.id AS id, b.id AS other FROM seen a JOIN seen b USING (instant)
    GROUP BY ALL HAVING count(*) >= 2
),
reached (checked_detector_id, id) AS (
    SELECT DISTINCT checked_detector_id, checked_detector_id FROM past_findings
    UNION SELECT checked_detector_id, other FROM reached JOIN links USING (id)
)
SELECT checked_detector_id, min(id) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
"""
