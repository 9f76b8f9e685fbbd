"""Maintenance of the readings and findings tables: corrections, reprocessing and compaction."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from flowfence.jobs.detection import ResultTables, RunClock, to_findings_rows
from flowfence.operators.detectors import detect_anomalies
from flowfence.operators.findings import (
    diff_findings,
    preserve_insert_times,
    deduplicate_findings,
)
from flowfence.operators.history import resolve_overwrites
from flowfence.operators.selection import (
    select_listed_detectors,
    select_series,
    build_series_catalog,
)
from flowfence.plans.joins import find_existing_keys, split_upsert_candidates
from flowfence.plans.scratch import materialize, materialized
from flowfence.schemas import (
    CATALOG_SCHEMA,
    FINDINGS_SCHEMA,
    MESSAGES_SCHEMA,
    POINTS_SCHEMA,
    READINGS_SCHEMA,
)
from flowfence.series import MESSAGE_SERIES, Limits
from flowfence.sources.points import PointStore
from flowfence.sources.tables import Table, read_table

_READING_KEY_COLUMNS = ["detector_id", "starttime"]
_CHECKED_ID_COLUMN = "checked_detector_id"


def start_table(spark: SparkSession, source: str, table: str) -> None:
    """Initialize a writable table from Parquet files or a table, leaving the source unchanged."""
    Table(spark, table).start_from(source)


def merge_delivery(
    spark: SparkSession, delivery: str, table: str, quarantine: str
) -> DataFrame:
    """Upsert the latest message for each reading, replacing all existing rows with the same key.

    Messages with a null id or timestamp go to ``quarantine``. Returns the merged table with each
    row's ``action``: inserted, updated or kept.
    """
    existing_df = read_table(spark, table, READINGS_SCHEMA)
    messages_df = read_table(spark, delivery, MESSAGES_SCHEMA)
    invalid_df = messages_df.where("detector_id IS NULL OR starttime IS NULL")
    Table(spark, quarantine, MESSAGES_SCHEMA).upsert(
        invalid_df.distinct(), ["message_id"]
    )

    latest_df = resolve_overwrites(messages_df, MESSAGE_SERIES)
    upserted_df = Table(spark, table, READINGS_SCHEMA).upsert(
        latest_df, _READING_KEY_COLUMNS
    )
    candidates_df, unaffected_df = split_upsert_candidates(
        existing_df, upserted_df, _READING_KEY_COLUMNS
    )
    matched_keys_df = find_existing_keys(
        candidates_df, upserted_df, _READING_KEY_COLUMNS
    ).withColumn("is_known", lit(True))
    changes_df = upserted_df.join(
        matched_keys_df, _READING_KEY_COLUMNS, "left"
    ).selectExpr(
        *READINGS_SCHEMA.names, "IF(is_known, 'updated', 'inserted') AS action"
    )
    unchanged_df = unaffected_df.unionByName(
        candidates_df.join(upserted_df, _READING_KEY_COLUMNS, "left_anti")
    )
    return unchanged_df.withColumn("action", lit("kept")).unionByName(changes_df)


def redetect_changed(
    spark: SparkSession,
    delivery: str,
    table: str,
    output: str,
    limits: Limits = Limits(),
) -> DataFrame:
    """Merge a delivery, then recompute the findings for the affected detectors only.

    Unchanged findings keep their insert timestamps, so the job is idempotent.
    Returns the detector ids and timestamps at which findings were added or removed.
    """
    merge_delivery(spark, delivery, table, f"{output}/quarantine")
    affected_ids_df = materialize(
        build_series_catalog(read_table(spark, delivery, MESSAGES_SCHEMA)).dropna()
    )
    findings_table = ResultTables(spark, output).findings
    key = _CHECKED_ID_COLUMN
    before_df = select_series(findings_table.read(), affected_ids_df.toDF(key), key)
    merged_df = select_listed_detectors(
        read_table(spark, table, READINGS_SCHEMA), affected_ids_df
    )
    with materialized(merged_df, for_sampling=True) as readings_df:
        findings_df = to_findings_rows(
            detect_anomalies(readings_df, limits), RunClock()
        )
        after_df = findings_table.upsert(
            preserve_insert_times(findings_df, before_df),
            [key],
            cleared=affected_ids_df.toDF(key),
        )
    return diff_findings(before_df, after_df)


def clear_detector_results(spark: SparkSession, output: str, chosen: str) -> DataFrame:
    """Delete all findings and ledger rows for the selected detectors so they can be reprocessed.

    Ledger rows are deleted first, so a failure never leaves a detector marked complete without its
    findings. Returns the removed and remaining row counts for each id in either table.

    Args:
        chosen: A table of the ``detector_id`` values to clear.
    """
    results = ResultTables(spark, output)
    results.findings.require_settled()
    ids_df = (
        read_table(spark, chosen, CATALOG_SCHEMA)
        .dropna()
        .distinct()
        .toDF(_CHECKED_ID_COLUMN)
    )
    snapshots = {}
    for name, table in (("ledger", results.ledger), ("findings", results.findings)):
        snapshots[f"{name}_before"] = before_df = table.read()
        table.upsert(before_df.limit(0), [_CHECKED_ID_COLUMN], cleared=ids_df)
        snapshots[f"{name}_left"] = table.read()

    tagged_dfs = [
        df.select(_CHECKED_ID_COLUMN, lit(state).alias("state"))
        for state, df in snapshots.items()
    ]
    count_exprs = [count_if(col("state") == state).alias(state) for state in snapshots]
    per_detector_df = (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy(_CHECKED_ID_COLUMN)
        .agg(*count_exprs)
    )
    removed_exprs = [
        f"{name}_before - {name}_left AS {name}_removed"
        for name in ("findings", "ledger")
    ]
    return per_detector_df.selectExpr(
        _CHECKED_ID_COLUMN, *removed_exprs, "findings_left", "ledger_left"
    )


def compact_findings(spark: SparkSession, table: str) -> DataFrame:
    """Deduplicate a findings table, keeping the latest finding for each reading.

    Returns the retained rows with their original number of ``copies``. Refuses to run between an
    interrupted batch and its restart, which could then no longer roll back that batch's findings.
    """
    findings_table = Table(spark, table, FINDINGS_SCHEMA)
    findings_table.require_settled()
    deduplicated_df = materialize(
        deduplicate_findings(read_table(spark, table, FINDINGS_SCHEMA))
    )
    findings_table.replace(deduplicated_df)
    return deduplicated_df


def compact_table(spark: SparkSession, table: str) -> None:
    """Compact a table or point store into a single part, dropping superseded rows."""
    is_point_store = read_table(spark, table).columns == POINTS_SCHEMA.names
    (PointStore if is_point_store else Table)(spark, table).compact()
