"""Streaming aggregations that do not depend on arrival order."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct, window

from flowfence.functions.times import to_duration_string, interval_sql
from flowfence.plans.scratch import materialized
from flowfence.schemas import MESSAGES_SCHEMA, READINGS_SCHEMA
from flowfence.series import GAP_THRESHOLD
from flowfence.sources.tables import Table
from flowfence.streaming.cells import (
    CELL_COL,
    build_cell_predicate,
    open_cell_table,
    with_cell,
)
from flowfence.streaming.runner import TriggerConfig, read_stream, run_stream

_WINDOWS_SCHEMA = """detector_id BIGINT, window_start TIMESTAMP_NTZ,
    readings BIGINT, count_sum BIGINT, count_max SMALLINT"""
_WINDOW_KEYS = ["detector_id", "window_start", CELL_COL]


def track_latest_readings(
    spark: SparkSession,
    feed: str,
    output: str,
    silence: timedelta = GAP_THRESHOLD,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert each detector's latest reading into ``status``; return the table with ``is_silent``."""
    latest_reading = F.max(
        struct("starttime", "received_at", "message_id", "vehicle_count")
    )
    updates = (
        read_stream(spark, feed, MESSAGES_SCHEMA, pace)
        .where("detector_id IS NOT NULL AND starttime IS NOT NULL")
        .groupBy("detector_id")
        .agg(latest_reading.alias("newest"))
        .select("detector_id", "newest.starttime", "newest.vehicle_count")
    )
    status = Table(spark, f"{output}/status", updates.schema)

    def write_batch(batch: DataFrame, label: str) -> None:
        status.upsert(batch, ["detector_id"], label)

    run_stream(updates, write_batch, [status], f"{output}/checkpoint", pace)
    return with_silence_flag(status.read(), silence)


def with_silence_flag(
    status: DataFrame, silence: timedelta = GAP_THRESHOLD
) -> DataFrame:
    """Add ``is_silent``, true if a detector lags the overall latest reading by ``silence`` or more.

    The flag is computed at read time because no message signals that a detector stopped reporting.
    """
    max_event_time = status.agg(F.max("starttime")).scalar()
    return status.withColumn(
        "is_silent", expr(f"starttime + {interval_sql(silence)}") <= max_event_time
    )


def track_window_volumes(
    spark: SparkSession,
    source: str,
    output: str,
    length: timedelta = timedelta(hours=1),
    slide: timedelta = timedelta(minutes=15),
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each detector's volume over sliding windows in the ``windows`` table.

    Readings can arrive arbitrarily late, so Spark could never evict a window from streaming state.
    The query is stateless instead: each batch is aggregated independently and merged into the
    affected stored windows.
    """
    windows = open_cell_table(spark, f"{output}/windows", _WINDOWS_SCHEMA)
    agg_exprs = [
        F.sum("readings").alias("readings"),
        F.sum("count_sum").alias("count_sum"),
        F.max("count_max").alias("count_max"),
    ]

    def write_batch(batch: DataFrame, label: str) -> None:
        row_metrics = batch.dropna().selectExpr(
            "*",
            "1 AS readings",
            "vehicle_count AS count_sum",
            "vehicle_count AS count_max",
        )
        window_start = window(
            "starttime", to_duration_string(length), to_duration_string(slide)
        ).start
        batch_totals = row_metrics.groupBy(
            "detector_id", window_start.alias("window_start")
        ).agg(*agg_exprs)
        with materialized(with_cell(batch_totals, "window_start")) as deltas:
            existing_df = windows.read(build_cell_predicate(deltas)).join(
                deltas, _WINDOW_KEYS, "left_semi"
            )
            merged_df = (
                existing_df.unionByName(deltas).groupBy(*_WINDOW_KEYS).agg(*agg_exprs)
            )
            windows.upsert(merged_df, _WINDOW_KEYS, label)

    stream = read_stream(spark, source, READINGS_SCHEMA, pace)
    run_stream(stream, write_batch, [windows], f"{output}/checkpoint", pace)
    return windows.read().drop(CELL_COL)
