"""Sliced series packed into *chunks*: rows that each store many rows of one slice as arrays.

A reading is only a few bytes, so Spark's per-row overhead dominates shuffles, sorts and windows.
Here Spark shuffles, sorts and joins chunks instead, and each task sorts the rows of its slices
with Arrow. A task holds a few slices in memory at a time, never an entire long series.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import lag, lit
from pyspark.sql.types import ArrayType, StructField, StructType

from flowfence.plans.cuts import END
from flowfence.plans.scratch import enabled
from flowfence.plans.slices import LOOKBACK_COL, SLICE_COL, Sliced

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate bytes a task buffers before packing chunks, and rows it unpacks at a time.
PACK_BYTES = 2**25
BLOCK_ROWS = 2**17
# Maximum rows per chunk, which bounds the size of a batch. Longer slices span multiple chunks.
CHUNK_ROWS = 128
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_ARRAYS = "_arrays"
_OPENS = "_opens_slice"

Arrays = dict[str, pa.Array | pa.ChunkedArray | np.ndarray]


@dataclass(frozen=True)
class Block:
    """A batch of complete slices within a task, each stored contiguously and sorted.

    Attributes:
        slices: One row per slice, with its keys, slice number and attached columns.
        rows: The row-level columns, including lookback rows.
        owner: For each row, the index of its slice in ``slices``.
    """

    slices: pa.Table
    rows: pa.Table
    owner: np.ndarray

    def own_places(self) -> np.ndarray:
        """Return the indices of the non-lookback rows."""
        return np.flatnonzero(~self.rows[LOOKBACK_COL].to_numpy())

    def run_starts(self, names: Iterable[str]) -> np.ndarray:
        """Return the indices where a slice starts or any of the named columns changes.

        The columns must not contain nulls.
        """
        is_start = np.diff(self.owner, prepend=-1) != 0
        for name in names:
            is_start[1:] |= pc.not_equal(
                self.rows[name][1:], self.rows[name][:-1]
            ).to_numpy()
        return np.flatnonzero(is_start)

    def before(self, places: np.ndarray, offset: int = 1) -> pa.Array:
        """Return the indices ``offset`` rows earlier, or null where they fall outside the slice."""
        lagged = places - offset
        out_of_bounds = (lagged < 0) | (
            self.owner[np.maximum(lagged, 0)] != self.owner[places]
        )
        return pa.array(lagged, mask=out_of_bounds)

    def column(self, name: str, places: np.ndarray) -> pa.ChunkedArray:
        """Return a row-level or slice-level column at the given row indices."""
        if name in self.slices.column_names:
            return self.slices[name].take(self.owner[places])
        return self.rows[name].take(places)

    def take(self, places: np.ndarray) -> Arrays:
        """Return all row-level and slice-level columns at the given row indices."""
        names = [*self.slices.column_names, *self.rows.column_names]
        return {name: self.column(name, places) for name in names}


@dataclass(frozen=True)
class Chunked:
    """Sliced rows packed into chunks, as returned by ``pack_chunks``."""

    chunks: Sliced

    @property
    def row_fields(self) -> list[StructField]:
        """The row-level fields, whose values vary within a slice."""
        arrays_type = self.chunks.rows.schema[_ARRAYS].dataType
        return [
            StructField(field.name, field.dataType.elementType) for field in arrays_type
        ]

    @property
    def slice_fields(self) -> list[StructField]:
        """The slice-level fields: keys, slice number and attached columns."""
        return self.chunks.rows.drop(_ARRAYS).schema.fields

    def attach(self, per_series: DataFrame, how: str = "inner") -> "Chunked":
        """Join per-series columns as in ``Sliced.attach``.

        The columns are repeated in every chunk, so keep them small.
        """
        return Chunked(self.chunks.attach(per_series, how))

    def map_blocks(
        self, func: Callable[[Block], Arrays], fields: Iterable[StructField]
    ) -> DataFrame:
        """Apply ``func`` to each block and return a DataFrame with the given ``fields``.

        Calls within one query reuse the shuffle. If ``greatest_first`` is set, each slice is
        deduplicated on its ordering columns, keeping the first row.
        """
        order = self.chunks.cuts.ordering.order
        greatest_first = self.chunks.greatest_first
        schema = StructType(list(fields))

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunks in _rebatch_by_slice(batches):
                result = func(_unpack_chunks(chunks, order, greatest_first))
                yield from pa.table(result).select(schema.names).to_batches()

        slice_window = Window.partitionBy(*self.chunks.keys, SLICE_COL).orderBy(
            SLICE_COL
        )
        is_slice_start = lag(lit(False), 1, True).over(slice_window)
        return self.chunks.rows.withColumn(_OPENS, is_slice_start).mapInArrow(
            map_partition, schema
        )


def pack_chunks(sliced: Sliced) -> Chunked:
    """Pack the rows of each slice into chunks map-side, before any shuffle."""
    group_cols = [*sliced.keys, SLICE_COL]
    df = sliced.rows.drop(END)
    array_fields = [
        StructField(f.name, ArrayType(f.dataType)) for f in df.drop(*group_cols).schema
    ]
    key_fields = df.select(*group_cols).schema
    schema = StructType([*key_fields, StructField(_ARRAYS, StructType(array_fields))])

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches):
            yield from _pack_rows(table, group_cols).to_batches()

    # A join would otherwise add this filter to its own branch only, preventing shuffle reuse.
    keys_not_null = " AND ".join(f"{name} IS NOT NULL" for name in group_cols)
    return Chunked(
        replace(sliced, rows=df.mapInArrow(pack_partition, schema).where(keys_not_null))
    )


def limit_batches_by_rows(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches by row count only, for jobs that pack narrow rows.

    With a byte limit, Spark measures the whole batch after every row, which costs more than
    copying a reading. Spark treats exactly ``2**31 - 1`` as unlimited.
    """
    return enabled(spark, BATCH_BYTES_SETTING, str(2**31 - 1))


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= PACK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _pack_rows(rows: pa.Table, names: list[str]) -> pa.Table:
    indexed = rows.select(names).append_column(_ARRAYS, pa.array(np.arange(len(rows))))
    groups = indexed.group_by(names, use_threads=False).aggregate([(_ARRAYS, "list")])
    indices = groups[f"{_ARRAYS}_list"].combine_chunks()
    values = rows.drop_columns(names).take(indices.values)
    offsets = np.union1d(indices.offsets, np.arange(0, len(rows), CHUNK_ROWS))
    arrays = [
        pa.ListArray.from_arrays(offsets, col.combine_chunks())
        for col in values.columns
    ]
    keys = groups.select(names).take(
        np.searchsorted(indices.offsets, offsets[:-1], "right") - 1
    )
    return keys.append_column(
        _ARRAYS, pa.StructArray.from_arrays(arrays, values.column_names)
    )


def _rebatch_by_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted chunks into tables of about ``BLOCK_ROWS`` rows without splitting a slice."""
    remainder = []
    for batch in batches:
        chunks = pa.Table.from_batches([*remainder, batch])
        slice_starts = np.flatnonzero(chunks[_OPENS].to_numpy())
        block_ids = np.cumsum(_chunk_lengths(chunks))[slice_starts] // BLOCK_ROWS
        block_starts = slice_starts[np.diff(block_ids, prepend=-1) != 0]
        yield from (chunks[start:end] for start, end in pairwise(block_starts))
        remainder = chunks[block_starts[-1] :].to_batches()
    if remainder:
        yield pa.Table.from_batches(remainder)


def _chunk_lengths(chunks: pa.Table) -> np.ndarray:
    return pc.list_value_length(
        pc.struct_field(chunks[_ARRAYS], LOOKBACK_COL)
    ).to_numpy()


def _unpack_chunks(
    chunks: pa.Table, order: Sequence[str], greatest_first: Sequence[str]
) -> Block:
    arrays = chunks[_ARRAYS].combine_chunks()
    rows = pa.table(
        {field.name: arrays.field(field.name).flatten() for field in arrays.type}
    )
    slice_ids = np.repeat(
        np.cumsum(chunks[_OPENS].to_numpy()) - 1, _chunk_lengths(chunks)
    )
    sort_keys = [(name, "ascending") for name in (SLICE_COL, *order)]
    sort_keys += [(name, "descending") for name in greatest_first]
    sort_indices = pc.sort_indices(
        rows.append_column(SLICE_COL, pa.array(slice_ids)), sort_keys
    )
    slices = chunks.drop_columns([_ARRAYS, _OPENS]).filter(chunks[_OPENS])
    block = Block(slices, rows.take(sort_indices), slice_ids)
    if not greatest_first:
        return block
    dedup_indices = block.run_starts(order)
    return Block(slices, block.rows.take(dedup_indices), slice_ids[dedup_indices])
