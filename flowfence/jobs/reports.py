"""Reports on previous runs and a benchmark of the two detection paths."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from flowfence.jobs.detection import ResultTables, run_detection
from flowfence.jobs.points import mark_signed_outliers, migrate_to_points
from flowfence.operators.ledger import seconds_by_id_range, summarize_runs
from flowfence.operators.selection import (
    BATCH_SIZE,
    plan_batches,
    select_series,
    build_series_catalog,
)
from flowfence.schemas import FINDINGS_SCHEMA, LEDGER_SCHEMA
from flowfence.series import IdRange
from flowfence.sources.readings import Columns, read_readings
from flowfence.sources.tables import read_table


def findings_report(
    spark: SparkSession, findings: str, ids: IdRange = IdRange()
) -> DataFrame:
    """Return the stored findings, optionally filtered by detector id range."""
    return select_series(
        read_table(spark, findings, FINDINGS_SCHEMA), ids, "checked_detector_id"
    )


def list_ledger_rows(
    spark: SparkSession, ledger: str, ids: IdRange = IdRange()
) -> DataFrame:
    """Return the ledger rows for a detector id range, or by default all rows including totals."""
    return select_series(
        read_table(spark, ledger, LEDGER_SCHEMA), ids, "checked_detector_id"
    )


def ledger_report(
    spark: SparkSession, ledger: str, ids: IdRange = IdRange()
) -> DataFrame:
    """Summarize the recorded runs. An id range excludes the total rows, whose id is null."""
    return summarize_runs(list_ledger_rows(spark, ledger, ids))


def duration_report(spark: SparkSession, ledger: str, width: int = 100) -> DataFrame:
    """Report the processing time in seconds for each range of ``width`` detector ids."""
    return seconds_by_id_range(read_table(spark, ledger, LEDGER_SCHEMA), width)


def pending_report(
    spark: SparkSession,
    source: str,
    ledger: str,
    batch_size: int = BATCH_SIZE,
    columns: Columns = Columns(),
) -> DataFrame:
    """List the pending batches and the detectors they will skip."""
    catalog_df = build_series_catalog(read_readings(spark, source, columns))
    return plan_batches(
        catalog_df, read_table(spark, ledger, LEDGER_SCHEMA), batch_size
    )


def time_both_paths(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Benchmark the table job and the point-store job on the same readings.

    Each timing covers reading, detection and writing. Loading the point store is a one-off cost, so
    it is reported separately as ``load_seconds``.
    """
    store_path = f"{output}/points"
    start_time = time.monotonic()
    table_findings_df = run_detection(spark, source, output)
    table_end_time = time.monotonic()
    migrate_to_points(spark, source, store_path)
    load_end_time = time.monotonic()
    point_findings_df = mark_signed_outliers(spark, store_path)
    points_end_time = time.monotonic()

    detector_count = ResultTables(spark, output).catalog.read().dropna().count()
    return _build_timing_summary(
        "table", table_findings_df, detector_count, 0.0, table_end_time - start_time
    ).unionByName(
        _build_timing_summary(
            "points",
            point_findings_df,
            detector_count,
            load_end_time - table_end_time,
            points_end_time - load_end_time,
        )
    )


def _build_timing_summary(
    path_name: str,
    findings_df: DataFrame,
    detector_count: int,
    load_seconds: float,
    total_seconds: float,
) -> DataFrame:
    return findings_df.agg(expr("count(*) AS findings")).selectExpr(
        f"'{path_name}' AS path",
        f"{detector_count}L AS detectors",
        "findings",
        f"double({load_seconds}) AS load_seconds",
        f"double({total_seconds}) AS total_seconds",
        f"try_divide(double({total_seconds}), {detector_count}) AS seconds_per_detector",
    )
