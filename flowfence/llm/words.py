"""Splitting and hashing the words of many texts at once, inside a task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowfence.llm.arrays import (
    GOLDEN_RATIO_64,
    segment_sums,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
)

# Working arrays are some twenty times as large as their text, and fastest if they fit the cache.
CHUNK_BYTES = 2**19


def code_points(text: str) -> np.ndarray:
    """The characters of a text as numbers."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Consecutive rows holding about ``chunk_bytes`` of text each. No text is cut."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    firsts = run_starts(sizes_to_offsets(sizes)[:-1] // chunk_bytes).tolist()
    return [slice(first, end) for first, end in pairwise([*firsts, len(texts)])]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``chunk_bytes`` in their column ``text``."""
    for batch in batches:
        for rows in chunk_slices(batch["text"], chunk_bytes):
            yield batch[rows]


@dataclass(frozen=True)
class Words:
    """The words of some texts, numbered through all of them.

    Attributes:
        data: The UTF-8 bytes of the texts, each followed by a space.
        starts: Where each word begins in ``data``.
        ends: Where each word ends in ``data``.
        offsets: The number of each text's first word, followed by the number of words.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """The runs of characters other than ASCII white space."""
        data, text_offsets = _to_byte_buffer(texts)
        return cls._split(data, text_offsets, (data != 32) & ((data < 9) | (data > 13)))

    @classmethod
    def normalised(cls, texts: pa.Array) -> "Words":
        """The lower-cased runs of letters, marks and digits; a Han character stands by itself."""
        plain = pc.replace_substring_regex(texts, r"[^\x00-\x7F\p{L}\p{M}\p{N}]", " ")
        spaced = pc.replace_substring_regex(plain, r"\p{Han}", r" \0 ")
        data, text_offsets = _to_byte_buffer(pc.utf8_lower(spaced))
        is_letter = (data >= ord("a")) & (data <= ord("z"))
        is_digit = (data >= ord("0")) & (data <= ord("9"))
        return cls._split(data, text_offsets, is_letter | is_digit | (data >= 128))

    @classmethod
    def _split(
        cls, data: np.ndarray, text_offsets: np.ndarray, in_word: np.ndarray
    ) -> "Words":
        edges = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = edges[::2].copy()
        ends = edges[1::2].copy()
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, taken eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight_from = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def read(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            surplus_bits = 8 * np.maximum(starts + 8 - ends, 0)
            return eight_from[starts] << surplus_bits.view(np.uint64)

        sizes = self.ends - self.starts
        hashes = mix64(read(self.starts, self.ends)) + sizes.view(np.uint64)
        long = np.flatnonzero(sizes > 8)
        further = (sizes[long] - 1) // 8
        word = np.repeat(long, further)
        step = concat_ranges(1, further)
        parts = mix64(read(self.starts[word] + 8 * step, self.ends[word]) + mix64(step))
        hashes[long] += segment_sums(parts, sizes_to_offsets(further))
        return mix64(hashes)

    def excerpts(self, firsts: np.ndarray, counts: np.ndarray) -> pa.Array:
        """The text of ``count`` words, one at least, from each word in ``firsts`` on."""
        starts = self.starts[firsts]
        sizes = self.ends[firsts + counts - 1] - starts
        return _to_string_array(
            self.data[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        )

    def joined(self, keep: np.ndarray) -> pa.Array:
        """For each text, the words to ``keep`` with one space between them."""
        starts = self.starts[keep]
        sizes = self.ends[keep] - starts + 1
        data = self.data[concat_ranges(starts, sizes)]
        word_offsets = sizes_to_offsets(sizes)
        data[word_offsets[1:] - 1] = ord(" ")
        return pc.ascii_rtrim(
            _to_string_array(data, word_offsets[sizes_to_offsets(keep)[self.offsets]]),
            " ",
        )


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each word, a hash of the ``width`` words from there on.

    It means nothing where these run past the end of a text; ``gram_starts`` gives the others.
    """
    grams = hashes.copy()
    for step in range(1, width):
        grams *= GOLDEN_RATIO_64
        grams[:-step] += hashes[step:]
    return mix64(grams)


def ngram_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The words that begin ``width`` words of one text, and how many of them each text has."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return concat_ranges(offsets[:-1], counts), counts


def _to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    spaced = pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    _, offsets, data = spaced.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(spaced) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers).cast(
        pa.string()
    )
