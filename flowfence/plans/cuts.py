"""Compute slice boundaries for long series from a bounded sample.

Each boundary is stored as two markers, both sort keys of sampled rows: the start of the lookback
range, followed by the split point. Sampled rows exist in the data, so a lookback range spanning k
of them contains at least k distinct sort keys. Sampling therefore affects balance, never results.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    explode,
    expr,
    get,
    lit,
    size,
    when,
)
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from flowfence.plans.scratch import sample_rows

MIN_SLICE_ROWS_SETTING = "spark.flowfence.minSliceRows"
MIN_SLICE_ROWS = 2048
SLICES_PER_PARTITION = 8
SAMPLES_PER_SLICE = 64
# Caps the sample size, which also bounds the number of splits (65,536) and every broadcast here.
MAX_SAMPLE_ROWS = 2**22
# Approximate Parquet size of one reading, used to estimate row counts without a scan.
_BYTES_PER_ROW = 6
# Resample if the sampling fraction was too low by more than this factor.
_UNDERSAMPLING_FACTOR = 4
# A slice that exceeds its target size by this factor has many rows sharing one sort key.
SKEW_FACTOR = 3

SERIES_NO = "_series_no"
MARKS_PASSED = "_marks_passed"
END = "_marks_end"


@dataclass(frozen=True)
class Ordering:
    """Specifies how rows are grouped into series and sorted.

    Attributes:
        keys: Columns that identify a series. Null is a valid key value.
        order: Sort columns within a series, each ascending with nulls last.
        required: Columns that must be non-null for a row to belong to a series.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    required: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The key columns followed by the sort columns."""
        return [*self.keys, *self.order]

    def usable(self, df: DataFrame) -> DataFrame:
        """Drop rows with a null in any required column."""
        return df.where(
            " AND ".join(f"{name} IS NOT NULL" for name in self.required) or "true"
        )

    def position_sql(self, prefix: str = "") -> str:
        """Return SQL for a nulls-last sort key struct, qualifying each column with ``prefix``."""
        fields = []
        for name in self.order:
            if name not in self.required:
                fields.append(f"{prefix}{name} IS NULL AS no_{name}")
            fields.append(f"{prefix}{name} AS {name}")
        return f"struct({', '.join(fields)})"


@dataclass(frozen=True)
class SliceBoundaries:
    """Slice boundaries for all long series in a table.

    Attributes:
        marks: A single array of the boundary markers of all split series, grouped by series.
        spans: One row per split series, with its 1-based number and start and end marker offsets.
        most_marks: Maximum number of markers in any series.
        lead_in: Minimum number of distinct sort keys in the lookback range before each split.
    """

    ordering: Ordering
    marks: Column
    spans: DataFrame
    most_marks: int
    lead_in: int

    def with_span(self, df: DataFrame) -> DataFrame:
        """Add each row's series number and marker offsets. All are 0 for an unsplit series."""
        keys = self.ordering.keys
        required = self.ordering.required
        if not keys:
            span_cols = {SERIES_NO: lit(1), MARKS_PASSED: lit(0), END: size(self.marks)}
            return df.withColumns(span_cols)
        conditions = [
            f"{key} {'=' if key in required else '<=>'} _cut_{key}" for key in keys
        ]
        joined = df.join(broadcast(self.spans), expr(" AND ".join(conditions)), "left")
        span_cols = {
            name: expr(f"coalesce({name}, 0)")
            for name in (SERIES_NO, MARKS_PASSED, END)
        }
        return joined.withColumns(span_cols).drop(*[f"_cut_{key}" for key in keys])

    def locate(self, df: DataFrame) -> DataFrame:
        """Apply ``with_span``, then advance the offset past all markers at or before each row."""
        sort_key = expr(f"IF({END} > 0, {self.ordering.position_sql()}, NULL)")
        rows = self.with_span(df).withColumn("_position", sort_key)
        # Unroll the binary search so that it stays in generated code.
        for bit in reversed(range(max(1, self.most_marks.bit_length()))):
            candidate = f"{MARKS_PASSED} + {2**bit}"
            marker = get(
                self.marks, expr(f"IF({candidate} <= {END}, {candidate} - 1, NULL)")
            )
            next_offset = when(marker <= expr("_position"), expr(candidate))
            rows = rows.withColumn(MARKS_PASSED, coalesce(next_offset, MARKS_PASSED))
        # Spark traces a join key's lineage by inlining each step into the next, quadrupling the
        # expression size every time. This single-row generator acts as an optimizer barrier.
        return rows.drop("_position").withColumn(
            MARKS_PASSED, explode(array(MARKS_PASSED))
        )


@dataclass(frozen=True)
class Sample:
    """Sort keys sampled from a table, with ``stride`` distinct keys per slice.

    Attributes:
        positions: Distinct series and sort keys in order, with their sample count in ``count_all``.
        fraction: Probability of sampling each row.
    """

    ordering: Ordering
    positions: pa.Table
    fraction: float
    stride: int

    def is_piled(self) -> np.ndarray:
        """Return a mask of the skewed sort keys, which have too many rows for balanced slices."""
        counts = self.positions["count_all"].to_numpy()
        slice_counts = np.add.reduceat(counts, np.arange(0, len(counts), self.stride))
        in_large_slice = np.repeat(
            slice_counts > SKEW_FACTOR * self.stride, self.stride
        )
        return in_large_slice[: len(counts)] & (counts > SKEW_FACTOR)

    def with_tie_breaker(self, name: str, skewed_df: DataFrame) -> "Sample":
        """Add a tie-breaker sort column, resampling the skewed rows and using 0 for the rest."""
        ordering = replace(self.ordering, order=(*self.ordering.order, name))
        unskewed = self.positions.filter(~self.is_piled()).select(self.ordering.columns)
        unskewed = unskewed.append_column(
            name, pa.array(np.zeros(len(unskewed), np.int64))
        )
        samples = [unskewed, _collect_sample(skewed_df, ordering, self.fraction)]
        sort_keys = _count_distinct_keys(
            pa.concat_tables(samples, promote_options="default")
        )
        return replace(self, ordering=ordering, positions=sort_keys)


def sample_sort_keys(df: DataFrame, ordering: Ordering, lead_in: int) -> Sample:
    """Sample sort keys, usually in one scan, sizing slices to a fraction of a shuffle partition."""
    spark = df.sparkSession
    stride = max(SAMPLES_PER_SLICE, 16 * lead_in)
    fraction = stride / _target_rows_per_slice(spark, _estimate_row_count(df), stride)
    sampled = _collect_sample(df, ordering, fraction)

    hit_limit = len(sampled) == MAX_SAMPLE_ROWS
    row_count = df.count() if hit_limit else round(len(sampled) / fraction)
    slice_rows = _target_rows_per_slice(spark, row_count, stride)
    if (
        hit_limit
        or row_count > slice_rows
        and stride / slice_rows > _UNDERSAMPLING_FACTOR * fraction
    ):
        fraction = stride / slice_rows
        sampled = _collect_sample(df, ordering, fraction)
    return Sample(ordering, _count_distinct_keys(sampled), fraction, stride)


def compute_slice_boundaries(
    df: DataFrame, sample: Sample, lead_in: int
) -> SliceBoundaries:
    """Compute boundaries for each series with more sampled sort keys than fit in one slice."""
    ordering = sample.ordering
    sort_keys = sample.positions

    # Every stride-th sort key is a split point, provided the previous one is in the same series.
    starts = np.arange(0, len(sort_keys), sample.stride)
    key_values = [sort_keys[key].take(starts).to_pylist() for key in ordering.keys]
    series_keys = list(zip(*key_values)) if ordering.keys else [()] * len(starts)
    markers: dict[tuple, list[int]] = {}
    for start, previous_key, current_key in zip(
        starts[1:], series_keys, series_keys[1:]
    ):
        if previous_key == current_key:
            markers.setdefault(current_key, []).extend([start - lead_in, start])

    marker_indices = pa.array(
        [i for indices in markers.values() for i in indices], pa.int64()
    )
    marker_counts = {key: len(indices) for key, indices in markers.items()}
    return SliceBoundaries(
        ordering,
        marks=_build_boundaries_subquery(df, ordering, sort_keys.take(marker_indices)),
        spans=_build_spans_df(df, ordering, marker_counts),
        most_marks=max(marker_counts.values(), default=0),
        lead_in=lead_in,
    )


def estimate_num_partitions(df: DataFrame, rows_per_partition: int) -> int:
    """Estimate the number of partitions needed for the largest source of ``df``."""
    return _estimate_row_count(df) // rows_per_partition + 1


def _estimate_row_count(df: DataFrame) -> int:
    """Estimate the row count from the largest source's size, or count if the size is unknown."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    max_bytes = max(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return df.count() if max_bytes >= 2**63 - 1 else max_bytes // _BYTES_PER_ROW


def _target_rows_per_slice(spark: SparkSession, row_count: int, stride: int) -> float:
    """Return the target number of rows per slice."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_slices = min(
        SLICES_PER_PARTITION * num_partitions, MAX_SAMPLE_ROWS // (2 * stride)
    )
    # Below the square root, sorting the sample would cost more than sorting a slice.
    default_min_rows = max(MIN_SLICE_ROWS, math.isqrt(stride * row_count))
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(default_min_rows)))
    return max(row_count / num_slices, min_rows, stride)


def _collect_sample(df: DataFrame, ordering: Ordering, fraction: float) -> pa.Table:
    sampled_df = ordering.usable(sample_rows(df, fraction)).selectExpr(
        *ordering.columns
    )
    return sampled_df.limit(MAX_SAMPLE_ROWS).toArrow()


def _count_distinct_keys(table: pa.Table) -> pa.Table:
    counts = table.group_by(table.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    return counts.sort_by([(name, "ascending") for name in table.column_names])


def _build_boundaries_subquery(
    df: DataFrame, ordering: Ordering, markers: pa.Table
) -> Column:
    """Wrap the markers in a scalar subquery, so they are held once per task instead of per row."""
    fields = [markers[name].combine_chunks() for name in ordering.order]
    structs = pa.StructArray.from_arrays(fields, ordering.order)
    table = pa.table({"marks": pa.ListArray.from_arrays([0, len(markers)], structs)})
    marker_type = StructType([df.schema[name] for name in ordering.order]).toNullable()
    schema = StructType().add("marks", ArrayType(marker_type))
    sort_keys_sql = (
        f"transform(marks, mark -> {ordering.position_sql('mark.')}) AS marks"
    )
    return (
        df.sparkSession.createDataFrame(table, schema)
        .selectExpr(sort_keys_sql)
        .scalar()
    )


def _build_spans_df(
    df: DataFrame, ordering: Ordering, marker_counts: dict[tuple, int]
) -> DataFrame:
    offsets = np.cumsum([0, *marker_counts.values()])
    columns = {
        SERIES_NO: np.arange(1, len(offsets)),
        MARKS_PASSED: offsets[:-1],
        END: offsets[1:],
    }
    schema = StructType([StructField(name, IntegerType()) for name in columns])
    for i, key in enumerate(ordering.keys):
        columns[f"_cut_{key}"] = [series_key[i] for series_key in marker_counts]
        schema.add(f"_cut_{key}", df.schema[key].dataType)
    return df.sparkSession.createDataFrame(pa.table(columns), schema)
