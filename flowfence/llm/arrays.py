"""NumPy helpers for ragged arrays: variable-length segments stored in one flat array.

Segment ``i`` is ``values[offsets[i]:offsets[i + 1]]``, as in an Arrow list array.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective 64-bit hash with full avalanche."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= _MIX_FIRST
    mixed ^= mixed >> 27
    mixed *= _MIX_SECOND
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each segment, followed by the total length."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for every segment."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. Empty segments give 0, and unsigned sums wrap around."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[offsets]
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def span_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any half-open span."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_hash_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Pack one or more hash arrays into an int64 list array, as Spark has no unsigned types."""
    return to_list_array(
        np.concatenate(arrays).view(np.int64), sizes_to_offsets(list(map(len, arrays)))
    )


def from_list_array(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the values and offsets of an Arrow list array, treating null lists as empty."""
    return lists.flatten(), sizes_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def iter_lists(lists: pa.ListArray) -> Iterator[np.ndarray]:
    """Iterate over the rows of a numeric Arrow list array, treating null lists as empty."""
    values, offsets = from_list_array(lists)
    numpy_values = values.to_numpy()
    return (numpy_values[start:end] for start, end in pairwise(offsets.tolist()))


def append_columns(
    batch: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Return a new record batch with the given columns added."""
    return pa.record_batch(dict(zip(batch.column_names, batch.columns)) | columns)


class SortedHashIndex:
    """Lookup index over a fixed set of distinct, uniformly distributed 64-bit hashes.

    A directory maps each hash prefix to an offset in the sorted keys, avoiding a binary search.
    """

    def __init__(self, keys: np.ndarray):
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.uint64(2**64 - 1))
        self._places = np.append(order, -1).astype(np.int32)
        prefix_bits = len(keys).bit_length() + 2
        self._shift = 64 - prefix_bits
        prefixes = np.arange(2**prefix_bits, dtype=np.uint64) << self._shift
        self._directory = np.searchsorted(self._keys, prefixes).astype(np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each hash in the original ``keys``, or -1 if it is not found."""
        queries = hashes.ravel()
        slots = self._directory.take((queries >> self._shift).view(np.int64)).astype(
            np.int64
        )
        pending = np.flatnonzero(self._keys.take(slots) < queries)
        while len(pending):
            slots[pending] += 1
            pending = pending[self._keys.take(slots[pending]) < queries[pending]]
        indices = np.where(
            self._keys.take(slots) == queries, self._places.take(slots), -1
        )
        return indices.reshape(hashes.shape)
