"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from collections import defaultdict
from typing import NamedTuple

import numpy as np

from flowfence.llm.arrays import GOLDEN_RATIO_64, sizes_to_offsets

_GOLDEN_RATIO_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))


class Tile(NamedTuple):
    """A match of ``length`` consecutive tokens between the pattern and the text."""

    pattern_start: int
    text_start: int
    length: int


class _TokenSequence:
    """A token sequence with a mask of marked tokens and prefix sums for hashing any window."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.marked = np.zeros(len(tokens), bool)
        self._sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(
            tokens * np.full(len(tokens), GOLDEN_RATIO_64).cumprod(), out=self._sums[1:]
        )
        self._inverses = np.full(len(tokens), _GOLDEN_RATIO_INVERSE).cumprod()

    def free_windows(self, length: int) -> tuple[list[int], list[int]]:
        """Return the start offsets and hashes of all windows with no marked tokens."""
        marked_prefix_sums = sizes_to_offsets(self.marked)
        starts = np.flatnonzero(
            marked_prefix_sums[length:] == marked_prefix_sums[:-length]
        )
        hashes = (self._sums[starts + length] - self._sums[starts]) * self._inverses[
            starts
        ]
        return starts.tolist(), hashes.tolist()

    def is_free(self, start: int, length: int) -> bool:
        """Return whether the window contains no marked tokens."""
        return not self.marked[start : start + length].any()


def find_greedy_tiles(
    pattern: np.ndarray, text: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked tokens, down to length ``min_match``.

    Tokens are well-mixed 64-bit hashes. Tiles may occur in any order and do not overlap in either
    sequence. Ties in length are broken by the earliest position in the pattern, then in the text.
    """
    pattern_seq = _TokenSequence(pattern)
    text_seq = _TokenSequence(text)
    tiles: list[Tile] = []
    length = min(len(pattern), len(text))
    while (
        length := _longest_match_length(pattern_seq, text_seq, min_match, length)
    ) >= min_match:
        tiles += _mark_matches(pattern_seq, text_seq, length)
        length -= 1
    return tiles


def _longest_match_length(
    pattern: _TokenSequence, text: _TokenSequence, min_length: int, max_length: int
) -> int:
    """Return the greatest length in range with a common unmarked window, or ``min_length - 1``."""
    best_length = min_length - 1
    max_length = min(max_length, int(np.sum(~pattern.marked)))
    # Full copies are the most common case, so start the binary search at the upper bound.
    length = max_length
    while best_length < max_length:
        if set(pattern.free_windows(length)[1]).isdisjoint(
            text.free_windows(length)[1]
        ):
            max_length = length - 1
        else:
            best_length = length
        length = (best_length + max_length + 1) // 2
    return best_length


def _mark_matches(
    pattern: _TokenSequence, text: _TokenSequence, length: int
) -> list[Tile]:
    text_starts_by_hash = defaultdict(list)
    for start, window_hash in reversed(list(zip(*text.free_windows(length)))):
        text_starts_by_hash[window_hash].append(start)
    tiles = []
    for start, window_hash in zip(*pattern.free_windows(length)):
        while text_starts_by_hash[window_hash] and pattern.is_free(start, length):
            text_start = text_starts_by_hash[window_hash].pop()
            pattern_slice = slice(start, start + length)
            text_slice = slice(text_start, text_start + length)
            if (
                text.is_free(text_start, length)
                and (pattern.tokens[pattern_slice] == text.tokens[text_slice]).all()
            ):
                pattern.marked[pattern_slice] = text.marked[text_slice] = True
                tiles.append(Tile(start, text_start, length))
    return tiles
