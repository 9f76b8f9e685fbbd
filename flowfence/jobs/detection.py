"""The main job: detect anomalies, write the findings and record progress in the ledger."""

import time
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from flowfence.functions.fences import finite_or_default_sql
from flowfence.operators.detectors import detect_anomalies, screen_series
from flowfence.operators.selection import (
    BATCH_SIZE,
    select_first_series,
    high_water_mark,
    select_listed_detectors,
    select_series,
    build_series_catalog,
)
from flowfence.plans.chunks import limit_batches_by_rows
from flowfence.plans.scratch import materialize, release_materialized
from flowfence.schemas import CATALOG_SCHEMA, FINDINGS_SCHEMA, LEDGER_SCHEMA
from flowfence.series import IdRange, Limits
from flowfence.sources.commits import get_version
from flowfence.sources.readings import Columns, read_readings
from flowfence.sources.tables import Table, read_table


class ResultTables:
    """The catalog, findings and ledger tables under one output directory."""

    def __init__(self, spark: SparkSession, output: str):
        self.catalog = Table(spark, f"{output}/catalog", CATALOG_SCHEMA)
        self.findings = Table(spark, f"{output}/findings", FINDINGS_SCHEMA)
        self.ledger = Table(spark, f"{output}/ledger", LEDGER_SCHEMA)


class RunClock:
    """A run's elapsed-time timer and the UTC insert timestamp shared by all its rows."""

    def __init__(self) -> None:
        self.insert_dt_sql = f"TIMESTAMP_NTZ '{datetime.now(UTC):%Y-%m-%d %H:%M:%S.%f}'"
        self._started = time.monotonic()

    def seconds(self) -> float:
        """Return the seconds elapsed since the run started."""
        return time.monotonic() - self._started


@dataclass(frozen=True)
class DetectionRun:
    """A run whose findings are written. Its detectors count as complete only after ``finish``.

    Attributes:
        findings: The rows appended to the findings table, read back from storage.
        precise: The same rows with a full-precision ``r2`` column, if the run retained them.
    """

    results: ResultTables
    clock: RunClock
    detectors: DataFrame
    findings: DataFrame
    precise: DataFrame | None = None

    def finish(self) -> DataFrame:
        """Append one ledger row per detector and a total row in a single commit, and return them.

        Detectors are processed together, so the elapsed time is split evenly among them.
        """
        detector_count = self.detectors.count()
        elapsed_seconds = self.clock.seconds()
        per_detector_df = self.detectors.selectExpr(
            "detector_id",
            f"float({elapsed_seconds / max(detector_count, 1)})",
            self.clock.insert_dt_sql,
            "false",
        )
        total_df = self.detectors.sparkSession.sql(
            f"SELECT NULL, float({elapsed_seconds}), {self.clock.insert_dt_sql}, true"
        )
        entries_df = self.results.ledger.append(
            per_detector_df.union(total_df).toDF(*LEDGER_SCHEMA.names)
        )
        self.results.findings.settle()
        return entries_df

    def summary(self) -> DataFrame:
        """Count the ``findings`` of each detector in the run, and how many are ``potential``."""
        counts_df = self.findings.groupBy(
            expr("checked_detector_id AS detector_id")
        ).agg(expr("count(*) AS findings"), expr("count_if(is_potential) AS potential"))
        return self.detectors.join(counts_df, "detector_id", "left").fillna(0)


def to_findings_rows(
    anomalies_df: DataFrame, clock: RunClock, *extra_columns: str
) -> DataFrame:
    """Project ``detect_anomalies`` output to the findings schema, followed by ``extra_columns``."""
    return anomalies_df.selectExpr(
        "detector_id AS checked_detector_id",
        "starttime AS measurement_start_time",
        "int(abs_diff) AS traffic_difference",
        "float(r2) AS r2_fit",
        "is_potential",
        "gap_micros",
        f"{clock.insert_dt_sql} AS insert_dt",
        *extra_columns,
    )


def store_catalog(
    spark: SparkSession, source: str, output: str, columns: Columns = Columns()
) -> DataFrame:
    """Write the catalog of distinct detector ids, unless it is up to date with the source."""
    catalog = ResultTables(spark, output).catalog
    version = f"{columns.key_column} of {get_version(spark, source)}"
    if catalog.is_made_from(version):
        return catalog.read()
    return catalog.replace(
        build_series_catalog(read_readings(spark, source, columns)), version
    )


def run_detection(
    spark: SparkSession,
    source: str,
    output: str,
    limits: Limits = Limits(),
    ids: int | IdRange = IdRange(),
    chosen: str | None = None,
    columns: Columns = Columns(),
) -> DataFrame:
    """Run detection on all or selected detectors and append their findings and ledger rows.

    Not idempotent: a rerun appends again. A full run also writes the catalog. Batches resume above
    the highest id in the ledger, so after a partial run they skip any lower, unprocessed ids.

    Returns the run's findings with an additional full-precision ``r2`` column.

    Args:
        ids: One id or a range. A single id gets a ledger row even if it has no readings.
        chosen: A table of ``detector_id`` values to process, with or without readings, and an
            optional per-detector ``multiplier``. If a detector has several, the minimum is used.
    """
    run = start_run(spark, source, output, limits, ids, chosen, columns)
    run.finish()
    return run.precise


def start_run(
    spark: SparkSession,
    source: str,
    output: str,
    limits: Limits = Limits(),
    ids: int | IdRange = IdRange(),
    chosen: str | None = None,
    columns: Columns = Columns(),
) -> DetectionRun:
    """Write the findings of ``run_detection`` without updating the ledger yet."""
    clock = RunClock()
    results = ResultTables(spark, output)
    results.findings.require_settled()
    ids = IdRange(ids, ids) if isinstance(ids, int) else ids
    readings_df = read_readings(spark, source, columns, ids)
    selected_df = None
    if chosen:
        selected_df = materialize(
            select_series(
                _get_detector_multipliers(read_table(spark, chosen), limits), ids
            )
        )
        readings_df = select_listed_detectors(readings_df, selected_df)
    screened_df = screen_series(readings_df, limits, multipliers=selected_df)
    with limit_batches_by_rows(spark):
        materialized_df = materialize(
            to_findings_rows(screened_df, clock, "r2", "is_first")
        )

    detectors_df = materialized_df.where("is_first").selectExpr(
        "checked_detector_id AS detector_id"
    )
    if chosen:
        detectors_df = selected_df
    elif ids == IdRange():
        results.catalog.replace(detectors_df)
    elif ids.first_id == ids.last_id:
        detectors_df = spark.sql(f"SELECT bigint({ids.first_id}) AS detector_id")
    findings_df = materialized_df.where("NOT is_first").drop("is_first")
    return DetectionRun(
        results,
        clock,
        detectors_df,
        results.findings.append(findings_df),
        precise=findings_df,
    )


def _get_detector_multipliers(settings_df: DataFrame, limits: Limits) -> DataFrame:
    multiplier_sql = (
        "multiplier" if "multiplier" in settings_df.columns else "double(NULL)"
    )
    by_id = settings_df.where("detector_id IS NOT NULL").groupBy(
        expr("bigint(detector_id)")
    )
    min_multipliers_df = by_id.agg(
        expr(f"min({finite_or_default_sql(multiplier_sql, limits.multiplier)})")
    )
    return min_multipliers_df.toDF("detector_id", "multiplier")


def start_next_batch(
    spark: SparkSession,
    source: str,
    output: str,
    batch_size: int | None = BATCH_SIZE,
    limits: Limits = Limits(),
    columns: Columns = Columns(),
) -> DetectionRun:
    """Write the findings for the next batch of detector ids above the ledger's high-water mark.

    A ``batch_size`` of None processes all remaining detectors.

    The findings are labelled with the high-water mark. If the run stops before ``finish``, the next
    one resumes from the same mark and replaces those findings instead of duplicating them. Until
    then, jobs that would prevent this recovery refuse to run.
    """
    if batch_size is not None and batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    clock = RunClock()
    results = ResultTables(spark, output)
    catalog_df = store_catalog(spark, source, output, columns).dropna()
    max_processed_id = high_water_mark(results.ledger.read()).first()[0]

    # A batch is an id range, so the scan can prune the other detectors without a join.
    batch_range = IdRange(None if max_processed_id is None else max_processed_id + 1)
    if batch_size is None:
        readings_df = read_readings(spark, source, columns, batch_range)
    else:
        batch_ids_df = select_first_series(
            select_series(catalog_df, batch_range), batch_size
        )
        batch_range = IdRange(
            batch_range.first_id, batch_ids_df.agg(F.max("detector_id")).first()[0]
        )
        readings_df = materialize(read_readings(spark, source, columns, batch_range))
    findings_df = to_findings_rows(detect_anomalies(readings_df, limits), clock)
    appended_df = results.findings.append(
        findings_df, label=f"above {max_processed_id}"
    )
    release_materialized(readings_df)
    return DetectionRun(
        results, clock, select_series(catalog_df, batch_range), appended_df
    )


def run_next_batch(
    spark: SparkSession,
    source: str,
    output: str,
    batch_size: int | None = BATCH_SIZE,
    limits: Limits = Limits(),
    columns: Columns = Columns(),
) -> DataFrame:
    """Process the next batch of detectors, mark them complete and return their finding counts."""
    run = start_next_batch(spark, source, output, batch_size, limits, columns)
    run.finish()
    return run.summary()
