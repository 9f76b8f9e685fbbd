"""Greedy Lempel-Ziv factorization of the sequences in a reference block against each other."""

import numpy as np

from flowfence.llm.arrays import sizes_to_parent_indices


def find_long_factors(
    symbols: np.ndarray, offsets: np.ndarray, has_duplicate: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sequence, relative start and length of factors of at least ``min_length`` symbols.

    A factor is the longest match at any other position in the block. A standard greedy parse
    resumes at the end of a factor, so it misses a long match that starts inside it. This parse
    instead resumes at the first window that crosses the boundary, so the factors cover every
    repeated window. Parsing is vectorized across sequences.

    Args:
        symbols: The block, as concatenated sequences of non-negative integers.
        offsets: Start offset of each sequence, followed by the end offset of the last.
        has_duplicate: Mask of the sequences that represent several copies and so match in full.
    """
    sizes, ends = np.diff(offsets), offsets[1:]
    positions = np.arange(len(symbols))
    suffix_lengths = np.repeat(ends, sizes) - positions
    match_lengths = np.where(
        np.repeat(has_duplicate, sizes),
        suffix_lengths,
        _longest_match_lengths(symbols, suffix_lengths),
    )
    match_starts = np.append(
        np.where(match_lengths >= min_length, positions, len(symbols)), len(symbols)
    )
    next_match_start = np.minimum.accumulate(match_starts[::-1])[::-1]

    is_factor = np.zeros(len(symbols), bool)
    cursors = next_match_start[offsets[:-1]]
    while (is_active := cursors < ends).any():
        cursors = cursors[is_active]
        ends = ends[is_active]
        is_factor[cursors] = True
        cursors = next_match_start[cursors + match_lengths[cursors] - min_length + 1]
    sequence_indices = sizes_to_parent_indices(sizes)[is_factor]
    return (
        sequence_indices,
        positions[is_factor] - offsets[sequence_indices],
        match_lengths[is_factor],
    )


def _longest_match_lengths(
    symbols: np.ndarray, suffix_lengths: np.ndarray
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with a suffix array neighbour."""
    levels = _compute_prefix_ranks(symbols, suffix_lengths)
    suffix_array = np.argsort(levels[-1])
    left, right = suffix_array[:-1], suffix_array[1:]
    max_lcp = np.minimum(suffix_lengths[left], suffix_lengths[right])
    lcp = np.zeros(len(left), np.int64)
    for level, ranks in reversed(list(enumerate(levels))):
        same_rank = ranks.take(left + lcp, mode="clip") == ranks.take(
            right + lcp, mode="clip"
        )
        lcp += 2**level * (same_rank & (lcp + 2**level <= max_lcp))
    match_lengths = np.zeros(len(symbols), np.int64)
    match_lengths[left] = lcp
    match_lengths[right] = np.maximum(match_lengths[right], lcp)
    return match_lengths


def _compute_prefix_ranks(
    symbols: np.ndarray, suffix_lengths: np.ndarray
) -> list[np.ndarray]:
    """Rank suffixes by prefix doubling: level k uses the first 2**k symbols within the sequence."""
    levels = [symbols.astype(np.int64) + 1]
    while (width := 2 ** (len(levels) - 1)) < suffix_lengths.max(initial=0):
        ranks = levels[-1]
        second_half = np.where(suffix_lengths > width, np.roll(ranks, -width), 0)
        levels.append(np.unique(ranks << 32 | second_half, return_inverse=True)[1] + 1)
    return levels
