"""Benchmark decontamination using MinHash containment search.

MinHash estimates Jaccard similarity, which is close to zero between a short benchmark item and a
long document. Following Zhu et al., "LSH Ensemble" (2016), items are therefore partitioned by size.
Each partition splits documents into windows of its own size, converts the containment threshold
to the minimum Jaccard similarity between a match and two adjacent windows, and derives the number
of LSH bands from that. Every candidate is then verified against the full document.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline, pmod, size, xxhash64

from tillwise.llm import arrays
from tillwise.llm.tasks import (
    apply_in_slices,
    estimate_num_partitions,
    sanitized_text,
    store,
)
from tillwise.llm.words import tokenize_normalized

_MATCHES_SCHEMA = (
    "array<struct<item_id: long, item_shingles: long, shared_shingles: long>>"
)


@dataclass(frozen=True)
class ContainmentRule:
    """A document matches an item if it has at least ``threshold`` of the item's distinct shingles.

    Shingles are ``width`` words long, ignoring case and punctuation. For an item that appears
    contiguously, the false negative probability is below ``miss_chance``. The benchmark is indexed
    in shards of about ``part_bytes``, each of which is broadcast for one pass over the documents.
    """

    width: int = 5
    threshold: float = 0.8
    miss_chance: float = 1e-6
    part_bytes: int = 8 << 20

    def __post_init__(self):
        if not (
            self.width > 0 and 0 < self.threshold <= 1 and 0 < self.miss_chance < 1
        ):
            raise ValueError(f"Out of range: {self}")

    def required(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum shingle overlap needed to match items of the given sizes."""
        threshold = Fraction(self.threshold).limit_denominator(10_000)
        return -(-sizes * threshold.numerator // threshold.denominator)


class SizePartition:
    """MinHash signatures for the ``items`` that have at most ``window`` shingles.

    Each band is a single MinHash value: unrelated texts rarely share a shingle, so more rows per
    band would only add hashing cost.
    """

    def __init__(
        self,
        index: "BenchmarkIndex",
        items: np.ndarray,
        window: int,
        rule: ContainmentRule,
    ):
        sizes = np.diff(index.bounds)[items]
        min_overlaps = rule.required(sizes)
        min_jaccard = (min_overlaps / (sizes + 2 * window - min_overlaps)).min()
        num_bands = math.ceil(math.log(rule.miss_chance) / math.log1p(-min_jaccard))
        self.window = window
        self._least_shared = min_overlaps.min()
        self.multipliers = (
            arrays.mix64(np.arange(1, num_bands + 1)).astype(np.uint32) | 1
        )

        minhashes = self._sign(
            index.shingles, index.bounds[items], index.bounds[items + 1]
        ).ravel()
        order = np.argsort(minhashes)
        self._values = minhashes[order]
        self._items = items[order % len(items)]
        # Prefilter on the low bits so that most probes skip the binary search.
        self._low_bits = (1 << min(len(minhashes).bit_length() + 6, 24)) - 1
        self._occupied = np.zeros(self._low_bits + 1, bool)
        self._occupied[minhashes & self._low_bits] = True

    def candidates(
        self, shingles: np.ndarray, bounds: np.ndarray
    ) -> dict[int, np.ndarray]:
        """Map each text with a band collision in any window to the items it collides with."""
        sizes = np.diff(bounds)
        window_counts = np.where(
            sizes >= self._least_shared, -(-sizes // self.window), 0
        )
        text_ids = arrays.parent_indices(arrays.lengths_to_bounds(window_counts))
        starts = bounds[text_ids] + self.window * arrays.ranges(0, window_counts)
        minhashes = self._sign(shingles, starts, bounds[text_ids + 1]).ravel()
        probes = np.flatnonzero(self._occupied.take(minhashes & self._low_bits))
        positions = np.searchsorted(self._values, minhashes[probes])
        is_hit = self._values.take(positions, mode="clip") == minhashes[probes]
        text_ids, positions = np.unique(
            [text_ids[probes[is_hit] % len(text_ids)], positions[is_hit]], axis=1
        )
        counts = (
            np.searchsorted(self._values, self._values[positions], "right") - positions
        )
        hit_bounds = np.append(
            np.flatnonzero(arrays.run_start_mask(text_ids)), len(text_ids)
        )
        return {
            text_ids[hits.start]: np.unique(
                self._items[arrays.ranges(positions[hits], counts[hits])]
            )
            for hits in map(slice, hit_bounds, hit_bounds[1:])
        }

    def _sign(
        self, shingles: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Compute the MinHash of each window, truncated at its limit, with one row per band."""
        positions = np.minimum(starts + np.arange(self.window)[:, None], limits - 1)
        windows = shingles.astype(np.uint32)[positions]
        return np.array(
            [(windows * multiplier).min(axis=0) for multiplier in self.multipliers]
        )


class BenchmarkIndex:
    """Shingle sets and size-partitioned MinHash signatures for benchmark items."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, rule: ContainmentRule):
        words = tokenize_normalized(texts)
        self._item_ids, self._rule = item_ids, rule
        self.shingles, self.bounds = arrays.sorted_unique_per_list(
            *words.shingles(rule.width)
        )
        items = np.flatnonzero(words.counts >= rule.width)
        window_sizes = 1 << np.ceil(np.log2(np.diff(self.bounds)[items])).astype(
            np.int64
        )
        self.partitions = [
            SizePartition(self, items[window_sizes == window], window, rule)
            for window in np.unique(window_sizes).tolist()
        ]

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the list of benchmark items contained in each text."""
        shingles, bounds = tokenize_normalized(texts).shingles(self._rule.width)
        verified = [np.empty((4, 0), np.int64)]
        for partition in self.partitions:
            for text_id, items in partition.candidates(shingles, bounds).items():
                sizes = self.bounds[items + 1] - self.bounds[items]
                item_hashes = self.shingles[arrays.ranges(self.bounds[items], sizes)]
                doc_hashes = np.sort(shingles[bounds[text_id] : bounds[text_id + 1]])
                in_doc = (
                    doc_hashes.take(
                        np.searchsorted(doc_hashes, item_hashes), mode="clip"
                    )
                    == item_hashes
                )
                overlaps = arrays.list_sums(in_doc, arrays.lengths_to_bounds(sizes))
                candidates = np.array(
                    [np.full(len(items), text_id), items, sizes, overlaps]
                )
                verified.append(candidates[:, overlaps >= self._rule.required(sizes)])
        text_ids, items, sizes, overlaps = np.unique(
            np.concatenate(verified, axis=1), axis=1
        )
        matches = arrays.to_struct_array(
            item_id=self._item_ids.take(items),
            item_shingles=sizes,
            shared_shingles=overlaps,
        )
        return arrays.to_list_array(
            matches, np.searchsorted(text_ids, np.arange(len(texts) + 1))
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return one row per match between a row of ``docs`` and a ``benchmark`` item in its text.

    ``benchmark`` has ``item_id`` and ``text``, and the result has ``doc_id, item_id,
    item_shingles, shared_shingles, containment``. Documents are not shuffled. Null or empty texts
    and items shorter than one shingle never match. Benchmark items are deduplicated, and null ids
    are passed through.
    """
    shard_results = [
        store(docs.select("doc_id", inline(matches)), "contamination")
        for matches in _iter_match_columns(benchmark, rule)
    ]
    containment = col("shared_shingles") / col("item_shingles")
    return reduce(DataFrame.unionByName, shard_results).withColumn(
        "containment", containment
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` matches, leaving the rest unchanged."""
    for shard, matches in enumerate(_iter_match_columns(benchmark, rule)):
        docs = (store(docs, "decontaminated") if shard else docs).filter(
            size(matches) == 0
        )
    return docs


def _iter_match_columns(
    benchmark: DataFrame, rule: ContainmentRule
) -> Iterator[Column]:
    """Yield one column per benchmark shard, listing the shard's items found in ``text``."""
    items = benchmark.select(col("item_id").cast("long"), sanitized_text()).distinct()
    num_shards = estimate_num_partitions(benchmark, rule.part_bytes)
    for shard in range(num_shards):
        table = items.filter(
            pmod(xxhash64("item_id", "text"), num_shards) == shard
        ).toArrow()
        index = BenchmarkIndex(
            *(column.combine_chunks() for column in table.columns), rule
        )
        yield apply_in_slices(benchmark.sparkSession, index.search, _MATCHES_SCHEMA)
