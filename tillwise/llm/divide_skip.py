"""T-occurrence search over an inverted index using DivideSkip.

Based on Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String Searches"
(2008). A query's posting lists are split into long and short. The short lists are merged with a
heap, and only sets that occur often enough in them are looked up in the long lists by binary search.

With many sets just below the threshold, all lists are long and the merge alone would visit every
set. After a candidate fails verification, the search therefore also skips sets pruned by a bitmap
filter (Sandes, Teodoro and Melo, "Bitmap filter", 2020).
"""

import heapq
import math
from bisect import bisect_left
from fractions import Fraction
from functools import cached_property

import numpy as np
import pandas as pd

from tillwise.llm import arrays

# The paper's estimate of the cost of a binary search probe relative to a merge step.
_PROBE_COST = 0.0085

# Enough bits per shingle that differences between near-duplicates rarely cancel out under XOR.
_BITS_PER_SHINGLE = 8


class InvertedIndex:
    """Index from each shingle to a sorted posting list of the set ids that contain it.

    Near-duplicates share most of their shingles, so many posting lists are identical. These are
    deduplicated, and each is weighted by the number of query shingles that map to it.
    """

    def __init__(self, shingles: np.ndarray, bounds: np.ndarray):
        order = np.argsort(shingles, kind="stable")
        self.sizes = np.diff(bounds)
        self._sets = shingles, bounds
        self._postings = arrays.parent_indices(bounds)[order]
        self._bounds = np.append(
            np.flatnonzero(arrays.run_start_mask(shingles[order])), len(order)
        )
        self._shingles = pd.Index(shingles[order[self._bounds[:-1]]])
        list_hashes = arrays.list_sums(
            arrays.mix64(arrays.mix64(self._postings + 1)), self._bounds
        )
        codes, first_indices = arrays.factorize(list_hashes)
        self._first_equal = first_indices[codes]
        self._lists = {}

    def lists(self, shingles: np.ndarray) -> list[tuple[list[int], int]]:
        """Return the query's distinct posting lists with their weights, longest first."""
        indices = self._shingles.get_indexer(shingles)
        indices, weights = np.unique(
            self._first_equal[indices[indices >= 0]], return_counts=True
        )
        weighted_lists = zip(map(self._list, indices.tolist()), weights.tolist())
        return sorted(weighted_lists, key=lambda entry: -len(entry[0]))

    def overlap_limits(self, shingles: np.ndarray) -> np.ndarray:
        """Return an upper bound on each set's overlap with the query.

        Each differing bitmap bit implies at least one unshared shingle.
        """
        query = _bitmaps(shingles, np.array([0, len(shingles)]), self._bitmaps.shape[1])
        hamming_distances = np.bitwise_count(self._bitmaps ^ query).sum(
            axis=1, dtype=np.int64
        )
        return (self.sizes + len(shingles) - hamming_distances) // 2

    @cached_property
    def _bitmaps(self) -> np.ndarray:
        return _bitmaps(
            *self._sets, math.ceil(self.sizes.mean() * _BITS_PER_SHINGLE / 64)
        )

    def _list(self, list_idx: int) -> list[int]:
        if list_idx not in self._lists:
            start, end = self._bounds[list_idx : list_idx + 2]
            self._lists[list_idx] = self._postings[start:end].tolist()
        return self._lists[list_idx]


class JaccardSearch:
    """Search for indexed sets whose Jaccard similarity to a query is at least ``threshold``."""

    def __init__(self, index: InvertedIndex, shingles: np.ndarray, threshold: Fraction):
        self._index, self._shingles = index, shingles
        self._above, self._below = threshold.as_integer_ratio()
        posting_lists = index.lists(shingles)
        # Lower bound on the overlap of any match, reached when the set is a subset of the query.
        min_overlap = math.ceil(threshold * len(shingles))
        max_len = len(posting_lists[0][0]) if posting_lists else 1
        max_long_weight = min(
            min_overlap / (_PROBE_COST * math.log2(max_len) + 1), min_overlap - 1
        )
        self.long = []
        self.short = []
        self._long_weight = 0
        for postings, weight in posting_lists:
            if self._long_weight + weight <= max_long_weight:
                self.long.append((postings, weight))
                self._long_weight += weight
            else:
                self.short.append((postings, weight))
        self._short_needed = min_overlap - self._long_weight
        self._heap = sorted(
            (postings[0], i) for i, (postings, _) in enumerate(self.short)
        )

    def next_match(self, start: int) -> tuple[int, int] | None:
        """Return ``(set_id, overlap)`` for the first match with an id >= ``start``, or None.

        ``start`` must be greater than the id of the previous match.
        """
        while candidate := self._merge_skip(start):
            set_id, overlap = candidate
            min_overlap = self._required(self._index.sizes.item(set_id))
            overlap = self._probe(set_id, overlap + self._long_weight, min_overlap)
            if overlap >= min_overlap:
                return set_id, overlap
            next_position = bisect_left(self._hopeful, set_id + 1)
            if next_position == len(self._hopeful):
                break
            start = self._hopeful[next_position]
        return None

    def _required(self, sizes: np.ndarray | int) -> np.ndarray | int:
        """Return the minimum overlap for sets of the given sizes to meet the threshold."""
        return -(
            -(len(self._shingles) + sizes) * self._above // (self._above + self._below)
        )

    @cached_property
    def _hopeful(self) -> list[int]:
        max_overlaps = self._index.overlap_limits(self._shingles)
        return np.flatnonzero(
            max_overlaps >= self._required(self._index.sizes)
        ).tolist()

    def _merge_skip(self, start: int) -> tuple[int, int] | None:
        """Return ``(set_id, weight)`` for the next set with enough weight in the short lists."""
        heap, popped = self._heap, []
        while heap and heap[0][0] < start:
            popped.append(heapq.heappop(heap))
        self._advance(popped, start)
        while heap:
            popped, weight = [], 0
            while heap and (weight < self._short_needed or heap[0][0] == popped[-1][0]):
                popped.append(heapq.heappop(heap))
                weight += self.short[popped[-1][1]][1]
            if weight < self._short_needed:
                break
            # No set before the pivot can reach the required weight, so skip ahead to the pivot.
            pivot = popped[-1][0]
            if popped[0][0] == pivot:
                self._advance(popped, pivot + 1)
                return pivot, weight
            self._advance(popped, pivot)
        return None

    def _advance(self, popped: list[tuple[int, int]], target: int) -> None:
        for _, list_idx in popped:
            postings = self.short[list_idx][0]
            position = bisect_left(postings, target)
            if position < len(postings):
                heapq.heappush(self._heap, (postings[position], list_idx))

    def _probe(self, set_id: int, max_overlap: int, min_overlap: int) -> int:
        """Subtract the weight of each long list missing the set, stopping below ``min_overlap``."""
        for postings, weight in self.long:
            if max_overlap < min_overlap:
                break
            position = bisect_left(postings, set_id)
            if position == len(postings) or postings[position] != set_id:
                max_overlap -= weight
        return max_overlap


def _bitmaps(shingles: np.ndarray, bounds: np.ndarray, num_words: int) -> np.ndarray:
    """Build a bitmap of ``num_words`` 64-bit words for each set, toggling one bit per shingle."""
    bitmaps = np.zeros((len(bounds) - 1, num_words), np.uint64)
    indices = arrays.parent_indices(bounds) * num_words + (
        (shingles >> 6) % num_words
    ).view(np.int64)
    np.bitwise_xor.at(bitmaps.ravel(), indices, np.uint64(1) << (shingles & 63))
    return bitmaps
