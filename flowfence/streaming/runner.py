"""Read a directory as a stream and write its micro-batches with exactly-once semantics."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowfence.functions.times import to_duration_string
from flowfence.sources import files
from flowfence.sources.commits import CommitLog
from flowfence.sources.tables import Table

# Fan-in for tiered compaction: this many batch writes to a table are merged into one at each tier.
MERGE_FACTOR = 8

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a stream.

    Attributes:
        files_per_batch: The maximum number of files per micro-batch.
        every: Poll for new files at this interval indefinitely. By default the job stops after
            processing the files that were available when it started.
    """

    files_per_batch: int = 1000
    every: timedelta | None = None


def read_stream(
    spark: SparkSession, source: str, schema: StructType, pace: TriggerConfig
) -> DataFrame:
    """Stream a single Parquet file, or the Parquet files in a directory, oldest first."""
    if CommitLog(spark, source).latest().number:
        raise ValueError(
            f"{source} also holds replaced files; use split_into_files first"
        )
    if files.is_file(spark, source):
        # The file source requires a directory or a glob pattern.
        parent_dir, file_name = files.qualify_path(spark, source).rsplit("/", 1)
        source = f"{parent_dir}/{{{file_name}}}"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", pace.files_per_batch
    )
    return reader.parquet(source)


def run_stream(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, str], object],
    tables: Sequence[Table],
    checkpoint: str,
    pace: TriggerConfig,
    merge: bool = True,
) -> None:
    """Call ``write_batch(batch_df, label)`` for each micro-batch and await termination.

    ``write_batch`` must tag its writes to ``tables`` with ``label``. Writes from an interrupted
    attempt are rolled back first, so it always sees the tables as of the previous batch. With
    ``merge``, writes from earlier batches are merged as they accumulate. The tables are finalized,
    and may be compacted, once the stream has stopped with its last batch committed to the checkpoint.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query id is tied to the checkpoint's lifetime, so labels are unique to this stream.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        label = f"{query_id or checkpoint}/{batch_id}"
        for table in tables:
            table.discard(label)
            if merge:
                table.merge_recent(MERGE_FACTOR)
        write_batch(batch_df, label)

    trigger = (
        {"processingTime": to_duration_string(pace.every)}
        if pace.every
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _use_disk_state_store(spark):
        query = writer.option("checkpointLocation", checkpoint).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if _get_last_batch_id(spark, f"{checkpoint}/offsets") == _get_last_batch_id(
        spark, f"{checkpoint}/commits"
    ):
        for table in tables:
            table.settle()


def _get_last_batch_id(spark: SparkSession, log: str) -> int:
    return max(
        (int(name) for name in files.list_names(spark, log) if name.isdigit()),
        default=-1,
    )


@contextmanager
def _use_disk_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily use RocksDB so state can exceed the heap, unless a provider is already set."""
    if spark.conf.get(_STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(_STATE_STORE_SETTING, _ON_DISK_STATE_STORE)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)
