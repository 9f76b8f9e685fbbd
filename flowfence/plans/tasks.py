"""Size tasks by row count for high-cardinality aggregations with about one group per row.

Spark splits files into tasks by byte size. A point in a sorted series takes one or two bytes on
disk but over a hundred in a hash table, so a default-sized partition does not fit in task memory.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from flowfence.plans.cuts import estimate_num_partitions

ROWS_PER_TASK = 2**19

_MIN_SCAN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
# Spark uses this as the minimum split size, and the 4 MB default holds millions of points.
_FILE_OPEN_COST_CONF = "spark.sql.files.openCostInBytes"


@contextmanager
def tasks_by_rows(frame: DataFrame) -> Iterator[None]:
    """Temporarily size scan and shuffle partitions to about ``ROWS_PER_TASK`` source rows each.

    Assumes every source of ``frame`` has as many rows as the largest. Parquet row groups are never
    split. Higher partition counts already configured on the session are preserved.
    """
    spark = frame.sparkSession
    num_tasks = estimate_num_partitions(frame, ROWS_PER_TASK)
    scan_tasks = (
        spark.conf.get(_MIN_SCAN_PARTITIONS_CONF, None)
        or spark.sparkContext.defaultParallelism
    )
    overrides = {
        _MIN_SCAN_PARTITIONS_CONF: max(num_tasks, int(scan_tasks)),
        _SHUFFLE_PARTITIONS_CONF: max(
            num_tasks, int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF))
        ),
        _FILE_OPEN_COST_CONF: ROWS_PER_TASK,
    }
    previous_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
