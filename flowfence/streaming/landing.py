"""Streaming ingestion of the feed into a landing table, and of readings into the point store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType, StructField, StructType

from flowfence.plans.scratch import materialized
from flowfence.schemas import MESSAGES_SCHEMA, READINGS_SCHEMA
from flowfence.series import IdRange
from flowfence.sources.commits import publish, published_folder
from flowfence.sources.points import PointStore
from flowfence.sources.tables import Table, read_table
from flowfence.streaming.runner import TriggerConfig, read_stream, run_stream

_VALIDATED_MESSAGES_SCHEMA = StructType(
    [*MESSAGES_SCHEMA, StructField("status", StringType())]
)
_STATUS_EXPR = """CASE
    WHEN detector_id IS NULL THEN 'no_detector'
    WHEN starttime IS NULL THEN 'no_time'
    WHEN vehicle_count IS NULL THEN 'no_count'
    ELSE 'ok'
END"""


def land_feed(
    spark: SparkSession, feed: str, output: str, pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Deduplicate messages, writing valid ones to ``landed`` and invalid ones to ``quarantine``.

    A message may be redelivered at any time, so no watermark could safely evict an id from
    streaming state. Batches are deduplicated against the tables instead. Returns the union of both
    tables, with each message's ``status``.
    """
    landing_table = Table(spark, f"{output}/landed", _VALIDATED_MESSAGES_SCHEMA)
    quarantine_table = Table(spark, f"{output}/quarantine", _VALIDATED_MESSAGES_SCHEMA)

    def read_stored_messages() -> DataFrame:
        return landing_table.read().unionByName(quarantine_table.read())

    def write_batch(batch_df: DataFrame, label: str) -> None:
        # Ids roughly follow arrival order, so Parquet statistics prune most of the stored data.
        id_range = IdRange(
            *batch_df.agg(F.min("message_id"), F.max("message_id")).first()
        )
        existing_df = read_stored_messages().where(id_range.condition("message_id"))
        new_df = batch_df.distinct().join(existing_df, "message_id", "left_anti")
        with materialized(new_df.withColumn("status", expr(_STATUS_EXPR))) as messages:
            landing_table.append(messages.where("status = 'ok'"), label)
            quarantine_table.append(messages.where("status <> 'ok'"), label)

    stream = read_stream(spark, feed, MESSAGES_SCHEMA, pace)
    run_stream(
        stream,
        write_batch,
        [landing_table, quarantine_table],
        f"{output}/checkpoint",
        pace,
    )
    return read_stored_messages()


def ingest_readings(
    spark: SparkSession,
    source: str,
    store: str,
    checkpoint: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Load readings into the point store, with a bounded number of files per micro-batch.

    Conflicting readings resolve to the highest count, even across batches. Returns the store's points.
    """
    point_store = PointStore(spark, store)
    stream = read_stream(spark, source, READINGS_SCHEMA, pace)
    # Bulk load batches are already large, so merging them would only rewrite all the data.
    is_unbounded = pace.every is not None
    run_stream(
        stream,
        point_store.backfill,
        [point_store.log],
        checkpoint,
        pace,
        merge=is_unbounded,
    )
    return point_store.read()


def split_into_files(
    spark: SparkSession, source: str, target: str, rows_per_file: int
) -> str:
    """Copy a readings table into files of bounded size and return their directory.

    A micro-batch reads at least one whole file, so a table with a few large files must be split
    before it can be ingested incrementally. An existing copy is reused, as restarts depend on it.
    """
    try:
        return published_folder(spark, target)
    except FileNotFoundError:
        writer = read_table(spark, source, READINGS_SCHEMA).write
        return publish(
            spark, target, writer.option("maxRecordsPerFile", rows_per_file).parquet
        )
