"""Array-backed SentencePiece vocabulary with vectorised Viterbi segmentation.

Words of equal length are batched into a matrix and searched together. At each character, the
hashes of all substrings ending there are looked up in the sorted piece index, and an argmax over
the candidates gives each word's backpointer.

For a unigram model, the best path has the highest total score. BPE scores are merge priorities, so
their sum is meaningless. However, a piece sequence is the BPE encoding if and only if every
adjacent pair is unchanged when encoded in isolation. The search allows only those transitions, so
the single remaining path is the encoding.
"""

from collections.abc import Mapping
from itertools import pairwise

import numpy as np

from flowfence.llm.arrays import (
    GOLDEN_RATIO_64,
    SortedHashIndex,
    segment_sums,
    mix64,
    sizes_to_offsets,
)
from flowfence.llm.words import code_points

UNKNOWN = -1
# Subtracted from a unigram model's lowest score to score an out-of-vocabulary character.
_UNKNOWN_PENALTY = 10.0
# Limits the matrix size per search, regardless of the number of words.
_CHARS_PER_SEARCH = 2**16
# A multiple of most short pattern lengths, so chunks of a repetitive word soon hit the cache.
_CHUNK_STRIDE = 240
_MEMO_BITS = 20


class PieceVocabulary:
    """Subword pieces used to segment text, with ids assigned in the order of ``scores``."""

    def __init__(self, scores: Mapping[str, float], by_merges: bool):
        self.sizes = np.array([len(piece) for piece in scores])
        self.longest = int(self.sizes.max())
        self.scores = np.array(
            [*scores.values(), min(scores.values()) - _UNKNOWN_PENALTY]
        )
        self.powers = GOLDEN_RATIO_64 ** np.arange(self.longest + 1, dtype=np.uint64)

        codes = code_points("".join(scores))
        offsets = sizes_to_offsets(self.sizes)
        chars_remaining = np.repeat(offsets[1:], self.sizes) - np.arange(len(codes)) - 1
        self.hashes = segment_sums(
            _hash_chars(codes) * self.powers[chars_remaining], offsets
        )
        self.keys = SortedHashIndex(self.hashes)
        self._bonds = SortedHashIndex(
            np.unique(_hash_char_pairs(codes)[chars_remaining[:-1] > 0])
        )
        self._merges = _BpeMerges(scores, self.longest) if by_merges else None

    def segment(
        self, codes: np.ndarray, word_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Segment the concatenated words in ``codes`` into pieces.

        Returns the start offset and id of each piece, in order. Each character not covered by a
        piece becomes one ``UNKNOWN``.
        """
        # Also split between characters that are not adjacent in any piece, since no piece can span
        # them. This keeps words short in scripts without spaces.
        is_start = np.ones(len(codes) + 1, bool)
        is_start[1:-1] = self._bonds.find(_hash_char_pairs(codes)) < 0
        is_start[word_starts] = True
        bounds = np.flatnonzero(is_start)
        starts, lengths = bounds[:-1], np.diff(bounds)

        chars = _hash_chars(codes)
        is_piece_start = np.zeros(len(codes), bool)
        piece_ids = np.empty(len(codes), np.int32)
        for length in np.unique(lengths).tolist():
            bucket_starts = starts[lengths == length]
            batch_size = max(_CHARS_PER_SEARCH // length, 1)
            for batch_starts in np.split(
                bucket_starts, range(batch_size, len(bucket_starts), batch_size)
            ):
                backpointers = self._search(
                    chars[batch_starts + np.arange(length)[:, None]]
                )
                word_idx = np.arange(len(batch_starts))
                ends = np.full(len(batch_starts), length)
                while len(word_idx):
                    piece = backpointers[ends, word_idx]
                    ends = ends - np.where(piece == UNKNOWN, 1, self.sizes[piece])
                    positions = batch_starts[word_idx] + ends
                    is_piece_start[positions], piece_ids[positions] = True, piece
                    word_idx = word_idx[ends > 0]
                    ends = ends[ends > 0]
        return np.flatnonzero(is_piece_start), piece_ids[is_piece_start]

    def _search(self, chars: np.ndarray) -> np.ndarray:
        """Return the backpointers (each prefix's last piece), one word per column of ``chars``.

        Very long words are almost always a repeated pattern, so the search runs in chunks and
        caches each result by the chunk's characters and incoming state.
        """
        length, n_words = chars.shape
        best_scores = np.zeros((length + 1, n_words))
        backpointers = np.full((length + 1, n_words), UNKNOWN, np.int32)
        cache: dict[tuple[int, bytes], tuple[np.ndarray, np.ndarray]] = {}
        for start in range(0, length, _CHUNK_STRIDE):
            overlap = min(start, self.longest)
            rows = slice(start - overlap, start + _CHUNK_STRIDE + 1)
            best_scores[start - overlap : start + 1] -= best_scores[start].copy()
            chunk = chars[rows], best_scores[rows], backpointers[rows]
            cache_key = overlap, b"".join(part.tobytes() for part in chunk)
            if cache_key not in cache:
                self._advance(*chunk, overlap)
                cache[cache_key] = best_scores[rows].copy(), backpointers[rows]
            best_scores[rows], backpointers[rows] = cache[cache_key]
        return backpointers

    def _advance(
        self,
        chars: np.ndarray,
        best_scores: np.ndarray,
        backpointers: np.ndarray,
        overlap: int,
    ) -> None:
        """Fill in the score and backpointer of each prefix longer than ``overlap`` characters."""
        word_idx = np.arange(chars.shape[1])
        prefix_hashes = np.zeros(best_scores.shape, np.uint64)
        for end in range(1, len(best_scores)):
            prefix_hashes[end] = (
                prefix_hashes[end - 1] * GOLDEN_RATIO_64 + chars[end - 1]
            )
        for end in range(overlap + 1, len(best_scores)):
            max_len = min(end, self.longest)
            starts = slice(end - max_len, end)
            piece_ids = self.keys.find(
                prefix_hashes[end]
                - prefix_hashes[starts] * self.powers[max_len:0:-1, None]
            )
            totals = best_scores[starts] + self._step_scores(
                backpointers[starts], piece_ids
            )
            best_idx = totals.argmax(axis=0)
            best_scores[end], backpointers[end] = (
                totals[best_idx, word_idx],
                piece_ids[best_idx, word_idx],
            )

    def _step_scores(self, prev_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        """Score the transitions from ``prev_ids`` to ``piece_ids``.

        The last row holds the single-character candidates.
        """
        known = piece_ids != UNKNOWN
        if self._merges is None:
            known[-1] = True
            return np.where(known, self.scores[piece_ids], -np.inf)
        # Exactly one transition is valid, so the single-character fallback needs no check.
        known[-1] = False
        is_valid = np.zeros_like(known)
        is_valid[known] = self._merges.stay_apart(
            prev_ids[known], piece_ids[known], self
        )
        is_valid[-1] = ~is_valid.any(axis=0)
        return np.where(is_valid, 0.0, -np.inf)


class _BpeMerges:
    """The sequence of BPE merges that builds each piece from its characters.

    After ``k`` merges within piece ``p``, its outer parts are ``first[p, k]`` and ``last[p, k]``,
    and its next merge has ``priority[p, k]``. The last row represents ``UNKNOWN``.
    """

    def __init__(self, scores: Mapping[str, float], max_piece_len: int):
        piece_to_id = {piece: piece_id for piece_id, piece in enumerate(scores)}
        shape = len(scores) + 1, max_piece_len
        self.first, self.last = np.full((2, *shape), UNKNOWN, np.int32)
        self.priority = np.full(shape, -np.inf, np.float32)
        self.reachable = np.zeros(len(scores) + 1, bool)
        self._memo: np.ndarray | None = None
        for piece_id, piece in enumerate(scores):
            parts = list(piece)
            for step in range(len(piece)):
                self.first[piece_id, step] = piece_to_id.get(parts[0], UNKNOWN)
                self.last[piece_id, step] = piece_to_id.get(parts[-1], UNKNOWN)
                merge_scores = [scores.get(a + b, -np.inf) for a, b in pairwise(parts)]
                self.priority[piece_id, step] = best_score = max(
                    merge_scores, default=-np.inf
                )
                if best_score == -np.inf:
                    break
                idx = merge_scores.index(best_score)
                parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
            self.reachable[piece_id] = len(parts) == 1

    def stay_apart(
        self, left: np.ndarray, right: np.ndarray, vocab: PieceVocabulary
    ) -> np.ndarray:
        """Return whether each pair's concatenated text encodes to the same two pieces."""
        # A few pairs recur often. Each cache slot stores one, with its result in the lowest bit.
        if self._memo is None:
            self._memo = np.full(2**_MEMO_BITS, -1, np.int64)
        pair_keys = (left.astype(np.int64) - UNKNOWN) * len(self.reachable) + right
        slots = (pair_keys.view(np.uint64) * GOLDEN_RATIO_64 >> (64 - _MEMO_BITS)).view(
            np.int64
        )
        entries = self._memo.take(slots)
        if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
            entries[misses] = 2 * pair_keys[misses] + self._replay(
                left[misses], right[misses], vocab
            )
            self._memo[slots[misses]] = entries[misses]
        return entries & 1 == 1

    def _replay(
        self, left: np.ndarray, right: np.ndarray, vocab: PieceVocabulary
    ) -> np.ndarray:
        """Replay both pieces' merges, checking that no cross-boundary merge takes priority."""
        is_valid = self.reachable[right]
        active = np.arange(len(left))
        left_steps, right_steps = np.zeros((2, len(left)), np.int64)
        while len(active):
            left_idx = (left[active], left_steps[active])
            right_idx = (right[active], right_steps[active])
            tail = self.last[left_idx]
            head = self.first[right_idx]
            merged_hashes = (
                vocab.hashes[tail] * vocab.powers[vocab.sizes[head]]
                + vocab.hashes[head]
            )
            merged_ids = vocab.keys.find(merged_hashes)
            can_merge = (merged_ids != UNKNOWN) & (tail != UNKNOWN) & (head != UNKNOWN)
            cross_score = vocab.scores[merged_ids]
            left_score = self.priority[left_idx]
            right_score = self.priority[right_idx]
            # Ties in priority go to the leftmost merge.
            merges_across = (
                can_merge & (cross_score > left_score) & (cross_score >= right_score)
            )
            is_valid[active[merges_across]] = False
            left_steps[active] += left_score >= right_score
            right_steps[active] += left_score < right_score
            active = active[
                ~merges_across & (np.maximum(left_score, right_score) > -np.inf)
            ]
        return is_valid


def _hash_chars(codes: np.ndarray) -> np.ndarray:
    return mix64(codes + 1)


def _hash_char_pairs(codes: np.ndarray) -> np.ndarray:
    return mix64(codes[:-1].astype(np.uint64) << 32 | codes[1:])
