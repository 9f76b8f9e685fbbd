"""Point store backed by a write log of time series, keyed by measurement and tags."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    create_map,
    desc,
    explode,
    expr,
    lag,
    lit,
    map_entries,
    map_from_arrays,
    map_from_entries,
    max_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    unix_micros,
)

from flowfence.functions.times import to_micros
from flowfence.plans.chunks import Arrays, Block, pack_chunks
from flowfence.plans.slices import split_into_slices
from flowfence.schemas import POINTS_SCHEMA, require_columns
from flowfence.series import SAMPLING_INTERVAL
from flowfence.sources.tables import Table

DETECTOR_TAG = "detector_id"
# Upsert sequence numbers start here. Bulk-loaded and adopted writes use lower values, so the query
# for the maximum sequence number can skip their files using Parquet footer statistics.
_FIRST_UPSERT_SEQ = 2**62
# Unique within one write of up to 2**20 tasks, and far denser than Spark's own row ids.
_ROW_ID_EXPR = (
    "shiftleft(monotonically_increasing_id() & 8589934591, 20) + spark_partition_id()"
)
# Sequence numbers and timestamps increase within a file, so delta encoding saves a lot of space.
_DELTA_ENCODING_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#write_seq": "false",
    "parquet.enable.dictionary#point_time": "false",
}
# Tasks read whole row groups, and a default 128 MB row group would hold tens of millions of points.
POINTS_PER_ROW_GROUP = 2**18


@dataclass(frozen=True)
class PointMapping:
    """Mapping from table columns to a point's timestamp, tags and fields.

    Attributes:
        measurement: Measurement name to store the points under.
        time: Timestamp column.
        tags: Columns that identify the series, stored as strings.
        fields: Pairs of field name and integer source column.
    """

    measurement: str = "traffic"
    time: str = "starttime"
    tags: tuple[str, ...] = (DETECTOR_TAG,)
    fields: tuple[tuple[str, str], ...] = (("count", "vehicle_count"),)

    @property
    def columns(self) -> list[str]:
        """All mapped columns."""
        return [*self.tags, self.time, *(column for _, column in self.fields)]


TRAFFIC_MAPPING = PointMapping()
ANOMALIES_MAPPING = PointMapping(
    "anomalies", time="point_time", fields=(("diff", "diff"),)
)


def filter_complete_rows(
    rows: DataFrame, roles: PointMapping = TRAFFIC_MAPPING
) -> DataFrame:
    """Drop rows with a null in any mapped column. Raises ``SchemaError`` if a column is missing."""
    require_columns(rows, roles.columns)
    return rows.where(" AND ".join(f"{name} IS NOT NULL" for name in roles.columns))


def greatest_per_point(
    rows: DataFrame, roles: PointMapping = TRAFFIC_MAPPING, by_sorting: bool = False
) -> DataFrame:
    """Deduplicate by tags and timestamp, keeping the maximum value of each field.

    Args:
        by_sorting: Force sort-based instead of hash aggregation by taking the maximum of a
            struct. This leaves each partition sorted by series and timestamp.
    """
    max_exprs = [
        (F.max(struct(column))[column] if by_sorting else F.max(column)).alias(column)
        for _, column in roles.fields
    ]
    return (
        filter_complete_rows(rows, roles)
        .groupBy(*roles.tags, roles.time)
        .agg(*max_exprs)
    )


def deduplicate_and_sort_points(
    rows: DataFrame, roles: PointMapping = TRAFFIC_MAPPING
) -> DataFrame:
    """Deduplicate like ``greatest_per_point``, leaving each series contiguous and sorted.

    Long series are split into slices, each contiguous and sorted. A single sort handles both
    deduplication and ordering. Eagerly samples ``rows``.
    """
    rows = filter_complete_rows(rows, roles).select(*roles.columns)
    deduplicate = partial(greatest_per_point, roles=roles)
    sliced = split_into_slices(
        rows, roles.tags, [roles.time], 0, roles.columns, deduplicate
    )
    time_col = roles.time
    field_cols = [column for _, column in roles.fields]

    def deduplicate_block(block: Block) -> Arrays:
        starts = block.run_starts([time_col])
        points = block.take(starts)
        for column in field_cols:
            values = block.rows[column]
            points[column] = pa.array(
                np.maximum.reduceat(values.to_numpy(), starts), values.type
            )
        return points

    return pack_chunks(sliced).map_blocks(deduplicate_block, rows.schema)


def _build_map_column(columns: Iterable[tuple[str, str]], value_type: str) -> Column:
    entries = [(lit(name), col(column).cast(value_type)) for name, column in columns]
    return create_map(*chain(*entries)).cast(f"map<string, {value_type}>")


def to_points(rows: DataFrame, roles: PointMapping = TRAFFIC_MAPPING) -> DataFrame:
    """Convert complete rows to points, dropping unmapped columns."""
    return filter_complete_rows(rows, roles).select(
        lit(roles.measurement).alias("measurement"),
        _build_map_column([(tag, tag) for tag in roles.tags], "string").alias(
            "tag_set"
        ),
        col(roles.time).alias("point_time"),
        _build_map_column(roles.fields, "bigint").alias("field_set"),
    )


def from_points(points: DataFrame, roles: PointMapping = TRAFFIC_MAPPING) -> DataFrame:
    """Flatten one measurement's writes into tag, ``point_time``, field and ``write_seq`` columns."""
    tags = [col("tag_set")[tag].alias(tag) for tag in roles.tags]
    fields = [col("field_set")[name].alias(column) for name, column in roles.fields]
    writes = points.where(col("measurement") == roles.measurement)
    return writes.select(*tags, "point_time", *fields, "write_seq")


def get_tag_values(points: DataFrame, tag: str = DETECTOR_TAG) -> DataFrame:
    """Return the distinct values of a tag across all measurements."""
    values = points.select(
        lit(tag).alias("tag_key"), col("tag_set")[tag].alias("tag_value")
    )
    return values.where("tag_value IS NOT NULL").distinct()


def get_latest_fields(
    writes: DataFrame, tags: Sequence[str] = (DETECTOR_TAG,)
) -> DataFrame:
    """Return the latest non-null value and its ``write_seq`` for each point and field.

    Points are keyed by measurement, the given tags and timestamp. Missing tags are null, and
    fields with only null values are omitted.
    """
    values = writes.select(
        "measurement",
        *[col("tag_set")[tag].alias(tag) for tag in tags],
        "point_time",
        explode("field_set").alias("field_name", "field_value"),
        "write_seq",
    )
    return _get_latest_values(values)


def _get_latest_values(values: DataFrame) -> DataFrame:
    key_cols = values.drop("field_value", "write_seq").columns
    return (
        values.where("field_value IS NOT NULL")
        .groupBy(*key_cols)
        .agg(
            max_by("field_value", "write_seq").alias("field_value"),
            F.max("write_seq").alias("write_seq"),
        )
    )


def _repartition_by_series(values: DataFrame) -> DataFrame:
    """Repartition by series, day and offset within the sampling interval.

    Colocating similar rows improves compression and makes partial aggregation effective for later
    per-series sums. Each ``run`` has at most 960 timestamps, so denser series are still spread
    across partitions.
    """
    micros = unix_micros(col("point_time").cast("timestamp"))
    run_key = (
        micros
        - micros % to_micros(timedelta(days=1))
        + micros % to_micros(SAMPLING_INTERVAL)
    )
    # Without an explicit count, AQE coalesces partitions by compressed size, enlarging the sorts.
    num_partitions = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return values.withColumn("run", run_key).repartition(
        num_partitions, "measurement", "tags", "run"
    )


def _drop_overwritten_values(writes: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest values, one row per measurement, tag set, timestamp and ``extra_keys``.

    Most points are written once, so aggregation would not reduce the data. Instead, the values are
    shuffled and sorted once, and both windows reuse that ordering.
    """
    # Sort by timestamp first, since it resolves most comparisons.
    point_keys = "point_time", "measurement", "tags", "run"
    # A flat array of tag keys followed by tag values takes less sort memory than key-value pairs.
    tag_entries = sort_array(map_entries("tag_set"))
    tag_count = expr("int(size(tags) / 2)")
    values = writes.select(
        "measurement",
        concat(tag_entries["key"], tag_entries["value"]).alias("tags"),
        explode("field_set").alias("field_name", "field_value"),
        "write_seq",
        "point_time",
    )
    order_cols = ("field_name", desc("write_seq"))
    previous_field = lag("field_name")
    latest_values = (
        _repartition_by_series(values.where("field_value IS NOT NULL"))
        .withColumn(
            "before",
            previous_field.over(Window.partitionBy(*point_keys).orderBy(*order_cols)),
        )
        .where("NOT field_name <=> before")
    )
    point_window = Window.partitionBy(*point_keys, *extra_keys).orderBy(*order_cols)
    full_window = point_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    fields = collect_list(struct("field_name", "field_value")).over(full_window)
    points = latest_values.select(
        F.max("write_seq").over(full_window).alias("latest"),
        "measurement",
        map_from_arrays(
            F.slice("tags", 1, tag_count), F.slice("tags", tag_count + 1, tag_count)
        ),
        "point_time",
        map_from_entries(fields),
        previous_field.over(point_window).isNull().alias("is_first"),
    )
    return points.where("is_first").drop("is_first").toDF(*POINTS_SCHEMA.names)


class PointStore:
    """Time series store with one point per measurement, tag set and timestamp.

    Backed by a write ``log`` partitioned by measurement, where the highest ``write_seq`` determines
    each field's current value. Updates are appended, and old values remain until ``compact`` runs.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        options = {
            **_DELTA_ENCODING_OPTIONS,
            "parquet.block.row.count.limit": str(POINTS_PER_ROW_GROUP),
        }
        self.log = Table(
            spark, path, POINTS_SCHEMA, partition_by="measurement", options=options
        )

    def read(self) -> DataFrame:
        """Return one row per point with its latest field values."""
        return _drop_overwritten_values(self.log.read())

    def compact(self) -> None:
        """Rewrite the log without its overwritten values."""
        self.log.require_settled()
        self.log.replace(_drop_overwritten_values(self.log.read(), "write_seq"))

    def rebuild(self, points: DataFrame) -> DataFrame:
        """Overwrite the store with ``points``, which must be unique by series and timestamp."""
        return self.log.replace(
            points.withColumn("write_seq", monotonically_increasing_id())
        )

    def write(self, points: DataFrame) -> DataFrame:
        """Upsert ``points``, which must be unique by series and timestamp. Returns them as stored."""
        upserts = self.log.read(f"write_seq >= {_FIRST_UPSERT_SEQ}")
        next_seq = (upserts.agg(F.max("write_seq")).first()[0] or _FIRST_UPSERT_SEQ) + 1
        return self.log.append(
            points.withColumn("write_seq", expr(f"{next_seq} + {_ROW_ID_EXPR}"))
        )

    def backfill(self, readings: DataFrame, label: str | None = None) -> None:
        """Load readings with lower precedence than all other writes, without reading the store.

        Their ``write_seq`` is negative and increases with the count rather than with time. The
        maximum count per series and timestamp therefore wins regardless of how the readings are
        batched, and corrections are never overwritten. Each file is sorted by series, which
        reduces shuffle size on read.
        """
        points = to_points(greatest_per_point(readings, by_sorting=True))
        backfill_seq = expr(f"field_set['count'] - {2**15}")
        self.log.append(points.withColumn("write_seq", backfill_seq), label)
