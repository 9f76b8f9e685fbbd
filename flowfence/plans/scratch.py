"""Materialize intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import rand

from flowfence.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Largest sampling fraction used for slice boundaries by default: 64 of a slice's 2048 rows.
_SHARE_SET_ASIDE = 1 / 32
_SET_ASIDE = "is_set_aside"

_scratch_dirs: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()
_sample_partitions: WeakKeyDictionary[DataFrame, DataFrame] = WeakKeyDictionary()


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(
        TemporaryFolder(spark, Path(tempfile.gettempdir()).as_uri()).path
    )
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> TemporaryFolder:
    """Create an empty directory on shared storage that is deleted on close or application exit."""
    return TemporaryFolder(spark, _shared_folder(spark))


def create_scratch_path(spark: SparkSession) -> str:
    """Create an empty shared directory that lasts until application exit and return its path."""
    return create_scratch_dir(spark).path


@contextmanager
def enabled(spark: SparkSession, setting: str, value: str = "true") -> Iterator[None]:
    """Temporarily set a session config, restoring its previous value on exit."""
    previous_value = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.set(setting, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete the shuffle files of each write in this context as soon as it finishes.

    Otherwise they accumulate on executor disks until the next JVM garbage collection.
    """
    return enabled(spark, _SHUFFLE_CLEANUP_SETTING)


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a scratch Parquet table and read it back.

    The result survives executor loss. Its size is known, so Spark broadcasts it in a join only if
    it is actually small. The table persists until it is released or the application exits.
    """
    spark = frame.sparkSession
    scratch_dir = create_scratch_dir(spark)
    with eager_shuffle_cleanup(spark):
        frame.write.parquet(f"{scratch_dir.path}/rows")
    stored_df = spark.read.schema(frame.schema).parquet(f"{scratch_dir.path}/rows")
    _scratch_dirs[stored_df] = scratch_dir
    return stored_df


def _materialize_with_sample_partition(frame: DataFrame) -> DataFrame:
    """Materialize ``frame``, writing a random sample of its rows to a separate partition."""
    spark = frame.sparkSession
    scratch_dir = create_scratch_dir(spark)
    flagged_df = frame.withColumn(_SET_ASIDE, rand(seed=2**32) < _SHARE_SET_ASIDE)
    # Concurrent file writers let a task write both partitions without sorting by partition first.
    with eager_shuffle_cleanup(spark), enabled(spark, _OPEN_FILES_SETTING, "3"):
        flagged_df.write.parquet(f"{scratch_dir.path}/rows", partitionBy=_SET_ASIDE)
    df = spark.read.schema(flagged_df.schema).parquet(f"{scratch_dir.path}/rows")
    stored_df = df.drop(_SET_ASIDE)
    _scratch_dirs[stored_df], _sample_partitions[stored_df] = scratch_dir, df.where(
        _SET_ASIDE
    ).drop(_SET_ASIDE)
    return stored_df


def sample_rows(frame: DataFrame, fraction: float) -> DataFrame:
    """Sample a ``fraction`` of rows, reading only the sample partition if it is large enough."""
    if frame in _sample_partitions and fraction <= _SHARE_SET_ASIDE:
        return _sample_partitions[frame].sample(fraction / _SHARE_SET_ASIDE, seed=0)
    return frame.sample(fraction, seed=0)


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing materialized DataFrames. Other DataFrames are ignored."""
    for df in dfs:
        if df in _scratch_dirs:
            _scratch_dirs.pop(df).close()


def replace_materialized(previous_df: DataFrame, frame: DataFrame) -> DataFrame:
    """Materialize ``frame``, then release the previous iteration's table it was derived from."""
    stored_df = materialize(frame)
    release_materialized(previous_df)
    return stored_df


@contextmanager
def materialized(frame: DataFrame, for_sampling: bool = False) -> Iterator[DataFrame]:
    """Materialize ``frame`` and release it when the context exits.

    Args:
        for_sampling: Write a sample partition so that operators can sample without a full scan.
    """
    stored_df = (
        _materialize_with_sample_partition(frame)
        if for_sampling
        else materialize(frame)
    )
    try:
        yield stored_df
    finally:
        release_materialized(stored_df)
