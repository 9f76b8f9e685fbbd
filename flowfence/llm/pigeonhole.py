"""Pigeonhole signatures for set similarity joins: any two similar sets share a signature.

Implements Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity
Joins" (2015). Tokens are hash-partitioned into segments, with more segments in larger size bands.
Two similar sets differ in at most ``h`` tokens. Probing a segment at level 1 finds the sets that
match it exactly in that segment; level 2 also finds those that differ there by one token. If the
levels sum to ``h + 1``, any set not found differs in more than ``h`` tokens. Any choice of segments
is valid, so each set probes those with the shortest posting lists in the inverted index.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from flowfence.llm.arrays import GOLDEN_RATIO_64, mix64

_EMPTY_HASHES = np.zeros(0, np.uint64)


@dataclass(frozen=True)
class Partition:
    """A token set partitioned into segments for one size band.

    Attributes:
        segments: The segment index of each token.
        subsets: For each segment, the signature of its tokens.
        deletions: For each token, the signature of its segment with that token removed.
    """

    segments: np.ndarray
    subsets: np.ndarray
    deletions: np.ndarray

    @classmethod
    def of(cls, tokens: np.ndarray, band: int, threshold: Fraction) -> "Partition":
        """Partition ``tokens`` for a band. Band ``b`` holds sets whose size has ``b`` bits."""
        n_segments = math.floor((2**band - 1) * (1 - threshold) / threshold) + 1
        segments = (mix64(tokens) % n_segments).view(np.int64)
        subsets = mix64(np.arange(n_segments) + (band << 40))
        np.add.at(subsets, segments, tokens)
        return cls(segments, subsets, subsets[segments] - tokens)

    def entries(self) -> np.ndarray:
        """Return the set's index entries. Deletions are tagged so that level 1 probes skip them."""
        return np.concatenate([self.subsets, self.deletions ^ GOLDEN_RATIO_64])

    def lookups(self, levels: np.ndarray | int = 2) -> np.ndarray:
        """Return the signatures to probe, given each segment's level (0 to 2)."""
        levels = np.broadcast_to(levels, self.subsets.shape)
        insertion_probes = self.subsets[levels == 2] ^ GOLDEN_RATIO_64
        deletion_probes = self.deletions[levels[self.segments] == 2]
        return np.concatenate(
            [self.subsets[levels > 0], insertion_probes, deletion_probes]
        )

    def cheapest_levels(self, total: int, costs: np.ndarray) -> np.ndarray:
        """Greedily choose levels that sum to ``total``, given the costs of all ``lookups``.

        Empty subsets are probed only as a last resort. Their posting lists hold unrelated sets from
        across the corpus, whereas the sets in any other long list are mostly connected already.
        """
        n_segments = len(self.subsets)
        level1_costs, insertion_costs, deletion_costs = np.split(
            costs, [n_segments, 2 * n_segments]
        )
        level2_costs = insertion_costs + np.bincount(
            self.segments, deletion_costs, n_segments
        )
        sizes = np.bincount(self.segments, minlength=n_segments)
        level1_costs = np.where(sizes > 0, level1_costs, np.inf)
        level2_costs = np.where(sizes > 1, level2_costs, np.inf)
        order = np.argsort(
            np.concatenate([level1_costs, np.maximum(level1_costs, level2_costs)]),
            kind="stable",
        )
        return np.bincount(order[:total] % n_segments, minlength=n_segments)


@dataclass(frozen=True)
class SignatureGenerator:
    """Generates a set's index and probe signatures. The larger set probes for the smaller.

    Attributes:
        tokens: The set's distinct 64-bit hashes.
        reach: Upper bound on the size of any similar set.
        threshold: Minimum Jaccard similarity at which a pair is guaranteed to be found.
    """

    tokens: np.ndarray
    reach: int
    threshold: Fraction

    def entries(self) -> np.ndarray:
        """Return the set's index entries.

        The result is empty if only smaller sets can be similar, since they never probe for it.
        """
        size = len(self.tokens)
        if self.reach < size:
            return _EMPTY_HASHES
        return Partition.of(self.tokens, size.bit_length(), self.threshold).entries()

    def options(self) -> np.ndarray:
        """Return all candidate probe signatures."""
        return np.concatenate(
            [_EMPTY_HASHES, *(partition.lookups() for partition, _ in self._bands())]
        )

    def probes(self, frequent_signatures: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the cheapest probes that find every similar set of equal or smaller size.

        Args:
            frequent_signatures: The signatures from ``options`` that have long posting lists.
            counts: The posting list length of each frequent signature.
        """
        order = np.argsort(frequent_signatures)
        sorted_signatures = np.append(frequent_signatures[order], ~np.uint64(0))
        counts = np.append(counts[order], 0)
        selected = [_EMPTY_HASHES]
        for partition, max_distance in self._bands():
            candidates = partition.lookups()
            idx = np.searchsorted(sorted_signatures, candidates)
            costs = 1 + np.where(sorted_signatures[idx] == candidates, counts[idx], 0)
            selected.append(
                partition.lookups(partition.cheapest_levels(max_distance + 1, costs))
            )
        return np.concatenate(selected)

    def _bands(self) -> Iterator[tuple[Partition, int]]:
        """Yield the partition and maximum Hamming distance for each band with possible matches."""
        size, threshold = len(self.tokens), self.threshold
        min_size = math.ceil(threshold * size)
        max_size = min(size, self.reach)
        if min_size > max_size:
            return
        for band in range(min_size.bit_length(), max_size.bit_length() + 1):
            combined_size = size + min(max_size, 2**band - 1)
            max_distance = math.floor(combined_size * (1 - threshold) / (1 + threshold))
            yield Partition.of(self.tokens, band, threshold), max_distance
