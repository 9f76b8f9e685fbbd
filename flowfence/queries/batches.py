"""Queries for resumable batch detection, runs on selected detectors, and the run ledger."""

from pyspark.sql import DataFrame, SparkSession

from flowfence.jobs import detection, reports, upkeep
from flowfence.operators import selection
from flowfence.plans.scratch import create_scratch_path
from flowfence.queries.definitions import (
    FINDINGS_CTE,
    PENDING_DETECTORS_CTE,
    SETTINGS_CTE,
)
from flowfence.queries.inputs import load, get_table_path
from flowfence.series import IdRange


def _copy_previous_results(spark: SparkSession, data_dir: str) -> str:
    """Create a scratch output directory seeded with the findings and ledger of previous runs."""
    output_dir = create_scratch_path(spark)
    results = detection.ResultTables(spark, output_dir)
    results.findings.start_from(get_table_path(data_dir, "past_findings"))
    results.ledger.start_from(get_table_path(data_dir, "run_ledger"))
    return output_dir


def series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the catalog of detector IDs."""
    return detection.store_catalog(
        spark, get_table_path(data_dir, "traffic"), create_scratch_path(spark)
    )


SERIES_CATALOG_SQL = "SELECT DISTINCT detector_id FROM traffic"


def first_n_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detectors selected for the first batch."""
    catalog = selection.build_series_catalog(load(spark, data_dir, "traffic"))
    return selection.select_first_series(catalog, selection.BATCH_SIZE)


FIRST_N_SERIES_SQL = """
SELECT DISTINCT detector_id FROM traffic WHERE detector_id IS NOT NULL
ORDER BY detector_id LIMIT 300
"""


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest processed detector ID, after which the next run resumes."""
    return selection.high_water_mark(load(spark, data_dir, "run_ledger"))


HIGH_WATER_MARK_SQL = (
    "SELECT max(checked_detector_id) AS high_water_mark FROM run_ledger"
)


def pending_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detector's status and, if it is pending, its batch number."""
    return reports.pending_report(
        spark,
        get_table_path(data_dir, "traffic"),
        get_table_path(data_dir, "run_ledger"),
    )


PENDING_SERIES_SQL = f"""
WITH {PENDING_DETECTORS_CTE},
batches AS (
    SELECT detector_id, (row_number() OVER (ORDER BY detector_id) + 299) // 300 AS batch_no
    FROM pending
)
SELECT detector_id,
    CASE WHEN detector_id IN (SELECT checked_detector_id FROM run_ledger) THEN 'done'
        WHEN batch_no IS NOT NULL THEN 'pending' ELSE 'skipped' END AS status,
    batch_no, (SELECT max(checked_detector_id) FROM run_ledger) AS high_water_mark
FROM (SELECT DISTINCT detector_id FROM traffic WHERE detector_id IS NOT NULL)
LEFT JOIN batches USING (detector_id)
"""


def detect_resumable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the next pending batch and count its findings per detector."""
    output_dir = create_scratch_path(spark)
    detection.ResultTables(spark, output_dir).ledger.start_from(
        get_table_path(data_dir, "run_ledger")
    )
    return detection.run_next_batch(
        spark, get_table_path(data_dir, "traffic"), output_dir
    )


DETECT_RESUMABLE_SQL = f"""
WITH {FINDINGS_CTE}, {PENDING_DETECTORS_CTE}
SELECT detector_id, count(starttime) AS findings, count(is_potential) AS potential
FROM (SELECT * FROM pending ORDER BY detector_id LIMIT 300) LEFT JOIN findings USING (detector_id)
GROUP BY detector_id
"""


def detect_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a batch before its ledger write, rerun to completion, and return all findings."""
    source = get_table_path(data_dir, "traffic")
    output_dir = _copy_previous_results(spark, data_dir)
    interrupted = detection.start_next_batch(spark, source, output_dir)
    resumed = detection.start_next_batch(spark, source, output_dir, batch_size=None)
    resumed.finish()
    return resumed.results.findings.read().selectExpr(
        "checked_detector_id AS detector_id",
        "measurement_start_time AS starttime",
        "bigint(traffic_difference) AS abs_diff",
        f"insert_dt IN ({interrupted.clock.insert_dt_sql}, {resumed.clock.insert_dt_sql}) AS is_new",
    )


DETECT_AFTER_STOP_SQL = f"""
WITH {FINDINGS_CTE}, {PENDING_DETECTORS_CTE}
SELECT detector_id, starttime, abs_diff, true AS is_new
FROM findings JOIN pending USING (detector_id)
UNION ALL
SELECT checked_detector_id, measurement_start_time, traffic_difference, false FROM past_findings
"""


def detect_chosen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run detection for configured detectors with their own multipliers and return the findings."""
    source = get_table_path(data_dir, "traffic")
    output_dir = _copy_previous_results(spark, data_dir)
    run = detection.start_run(
        spark, source, output_dir, chosen=get_table_path(data_dir, "detector_settings")
    )
    checked_ids_df = (
        run.finish().where("NOT is_total_duration").select("checked_detector_id")
    )
    return checked_ids_df.join(run.findings, "checked_detector_id", "left").selectExpr(
        "checked_detector_id AS detector_id",
        "measurement_start_time AS starttime",
        "bigint(traffic_difference) AS abs_diff",
        "r2_fit AS r2",
        "is_potential",
        "gap_micros",
    )


DETECT_CHOSEN_SQL = f"""
WITH {FINDINGS_CTE}, {SETTINGS_CTE}
SELECT s.detector_id, starttime, abs_diff, r2::FLOAT AS r2,
    CASE WHEN gap >= 180000000 THEN true END AS is_potential,
    CASE WHEN gap >= 180000000 THEN gap END AS gap_micros
FROM settings s LEFT JOIN judged j ON s.detector_id = j.detector_id
    AND abs_diff > q3 + m * (q3 - q1) AND occurrences < 100 AND r2 < 0.9
"""


def clear_detector_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear configured detectors' results for a rerun, counting removed and remaining rows."""
    settings_path = get_table_path(data_dir, "detector_settings")
    return upkeep.clear_detector_results(
        spark, _copy_previous_results(spark, data_dir), settings_path
    )


CLEAR_DETECTOR_RESULTS_SQL = """
WITH stored AS (
    SELECT checked_detector_id, true AS is_finding FROM past_findings
    UNION ALL SELECT checked_detector_id, false FROM run_ledger
)
SELECT checked_detector_id,
    count(detector_id) FILTER (is_finding) AS findings_removed,
    count(detector_id) FILTER (NOT is_finding) AS ledger_removed,
    count(*) FILTER (is_finding AND detector_id IS NULL) AS findings_left,
    count(*) FILTER (NOT is_finding AND detector_id IS NULL) AS ledger_left
FROM stored LEFT JOIN detector_settings ON checked_detector_id = detector_id
GROUP BY checked_detector_id
"""


def list_ledger_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger rows for detector IDs up to and including 100."""
    return reports.list_ledger_rows(
        spark, get_table_path(data_dir, "run_ledger"), IdRange(last_id=100)
    )


LIST_LEDGER_ROWS_SQL = "SELECT * FROM run_ledger WHERE checked_detector_id <= 100"


def ledger_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detector count and duration statistics for each recorded run."""
    return reports.ledger_report(spark, get_table_path(data_dir, "run_ledger"))


LEDGER_REPORT_SQL = """
SELECT insert_dt, count(DISTINCT checked_detector_id) AS detectors,
    sum(seconds) FILTER (checked_detector_id IS NOT NULL) AS sum_seconds,
    avg(seconds) FILTER (checked_detector_id IS NOT NULL) AS mean_seconds,
    max(seconds) FILTER (checked_detector_id IS NOT NULL) AS max_seconds,
    max(seconds) FILTER (is_total_duration) AS total_seconds
FROM (SELECT *, duration_in_seconds::DOUBLE AS seconds FROM run_ledger) GROUP BY insert_dt
"""


def total_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the recorded durations, in seconds, for each range of 100 detector IDs."""
    return reports.duration_report(spark, get_table_path(data_dir, "run_ledger"))


TOTAL_DURATION_SQL = """
SELECT floor((checked_detector_id - 1) / 100)::BIGINT AS range_no, count(*) AS ledger_rows,
    sum(duration_in_seconds::DOUBLE) AS seconds
FROM run_ledger WHERE checked_detector_id IS NOT NULL GROUP BY ALL
"""
