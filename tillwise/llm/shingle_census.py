"""Compute shingle document frequencies to find each document's rarest shingles (prefix filtering).

With all shingles sorted by ascending frequency, two similar documents must share a shingle among
the first few of each: their *prefixes*. A document whose prefix shingles are all unique has no
near duplicate, and boilerplate sorts last, so it does not pair up unrelated documents.

Documents are hash-partitioned into shards. Each shard's counts are shuffled to as many buckets as
there are shards, and the buckets return the totals greater than one. However frequent a shingle
is, it costs one entry per shard. Entries are keyed by *tokens*: the bucket plus 32 bits of the
hash. Shingles whose tokens collide are counted together, which can slow down the search but never
changes its result.
"""

from dataclasses import dataclass
from fractions import Fraction
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, xxhash64

from tillwise.llm import arrays
from tillwise.llm.tasks import (
    group_by_partition,
    estimate_num_partitions,
    prepare_workers,
    sanitized_text,
    iter_slices,
    store,
)
from tillwise.llm.words import classify_by_whitespace, tokenize_words

_SHINGLE_COUNTS_SCHEMA = "shard int, bucket int, tokens binary, counts binary"
_PROFILE_SCHEMA = (
    "doc_id long, n_shingles long, n_unique long, digest binary, min_hash long,"
    " prefix array<long>, text string"
)


@dataclass(frozen=True)
class SimilarityRule:
    """Two documents match if the Jaccard similarity of their shingles is at least ``threshold``.

    Text is split on ASCII whitespace, and A to Z are lowercased. A shingle is ``width`` words, or
    all words of a shorter text; a text without words matches nothing. Shingles are compared by
    64-bit hashes. ``shard_bytes`` and ``block_shingles`` control how much data a task holds in
    memory while counting and searching, and do not affect results.
    """

    width: int = 5
    threshold: float = 0.8
    shard_bytes: int = 6 << 20
    block_shingles: int = 1 << 18

    def __post_init__(self):
        if not (self.width > 0 and 0 < self.ratio <= 1):
            raise ValueError(f"Out of range: {self}")

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so rounding cannot drop pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10_000)

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order."""
        words = tokenize_words(pc.ascii_lower(texts), classify_by_whitespace)
        return arrays.sorted_unique_per_list(*words.shingles(self.width))


def profile_documents(docs: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return ``doc_id, n_shingles, n_unique`` per document, with extra fields for match candidates.

    Candidates get a ``digest`` of their shingle set, the ``min_hash`` of their shared shingles,
    the shared tokens of their ``prefix`` and their ``text``. ``doc_id`` must be unique.
    """
    prepare_workers(docs.sparkSession)
    num_shards = estimate_num_partitions(docs, rule.shard_bytes)
    shard_id = pmod(xxhash64("doc_id"), num_shards).cast("int").alias("shard")
    docs_by_shard = group_by_partition(
        docs.select(col("doc_id").cast("long"), sanitized_text(), shard_id), "shard"
    )
    shard_counts_df = docs_by_shard.applyInArrow(
        lambda shard: _count_shard(shard, rule, num_shards), _SHINGLE_COUNTS_SCHEMA
    )
    shared_counts_df = group_by_partition(shard_counts_df, "bucket").applyInArrow(
        _aggregate_bucket_counts, _SHINGLE_COUNTS_SCHEMA
    )
    profiles_df = docs_by_shard.cogroup(
        group_by_partition(shared_counts_df, "shard")
    ).applyInArrow(
        lambda shard, shared_counts: _profile_shard(
            shard, shared_counts, rule, num_shards
        ),
        _PROFILE_SCHEMA,
    )
    return store(profiles_df, "shingle-profiles")


def _to_bucketed_tokens(shingles: np.ndarray, num_buckets: int) -> np.ndarray:
    return ((shingles >> 32) * num_buckets >> 32 << 32 | shingles & 0xFFFFFFFF).view(
        np.int64
    )


def _count_shard(shard: pa.Table, rule: SimilarityRule, num_buckets: int) -> pa.Table:
    texts = shard["text"].combine_chunks()
    token_batches = [
        _to_bucketed_tokens(rule.sets(texts[rows])[0], num_buckets)
        for rows in iter_slices(texts)
    ]
    tokens, counts = np.unique(np.concatenate(token_batches), return_counts=True)
    bucket_starts = np.flatnonzero(arrays.run_start_mask(tokens >> 32))
    bounds = np.append(bucket_starts, len(tokens))
    return pa.table(
        {
            "shard": np.full(len(bucket_starts), shard["shard"][0].as_py(), np.int32),
            "bucket": (tokens[bucket_starts] >> 32).astype(np.int32),
            "tokens": arrays.pack(tokens.astype(np.uint32), bounds),
            "counts": arrays.pack(counts.astype(np.float32), bounds),
        }
    )


def _aggregate_bucket_counts(packets: pa.Table) -> pa.Table:
    tokens, bounds = arrays.unpack(packets["tokens"], np.uint32)
    codes = pd.factorize(tokens)[0]
    totals = np.bincount(codes, arrays.unpack(packets["counts"], np.float32)[0])[codes]
    shared_indices = np.flatnonzero(totals > 1)
    bounds = np.searchsorted(shared_indices, bounds)
    shared_counts = {
        "shard": packets["shard"],
        "bucket": packets["bucket"],
        "tokens": arrays.pack(tokens[shared_indices], bounds),
        "counts": arrays.pack(totals[shared_indices].astype(np.float32), bounds),
    }
    return pa.table(shared_counts).filter(np.diff(bounds) > 0)


def _profile_shard(
    shard: pa.Table, shared_counts: pa.Table, rule: SimilarityRule, num_buckets: int
) -> pa.Table:
    tokens, bounds = arrays.unpack(shared_counts["tokens"], np.uint32)
    high_bits = shared_counts["bucket"].to_numpy().astype(np.int64) << 32
    shared_tokens = pd.Index(np.repeat(high_bits, np.diff(bounds)) | tokens)
    totals = np.append(
        arrays.unpack(shared_counts["counts"], np.float32)[0], np.float32(1)
    )
    texts = shard["text"].combine_chunks()

    def profile_slice(rows: slice) -> pa.Table:
        shingles, bounds = rule.sets(texts[rows])
        tokens = _to_bucketed_tokens(shingles, num_buckets)
        doc_freqs = totals[shared_tokens.get_indexer(tokens)]
        set_sizes = np.diff(bounds)
        unique_counts = arrays.list_sums(doc_freqs == 1, bounds)
        min_overlap = -(-set_sizes * rule.ratio.numerator // rule.ratio.denominator)
        prefix_lengths = np.where(
            set_sizes > 0, set_sizes - min_overlap + 1 - unique_counts, 0
        ).clip(0)
        is_candidate = prefix_lengths > 0

        doc_indices = arrays.parent_indices(bounds)
        shared_indices = np.flatnonzero((doc_freqs > 1) & is_candidate[doc_indices])
        doc_starts = np.searchsorted(shared_indices, bounds[:-1])
        by_frequency = shared_indices[
            np.lexsort(
                (
                    tokens[shared_indices],
                    doc_freqs[shared_indices],
                    doc_indices[shared_indices],
                )
            )
        ]
        min_hash = np.zeros(len(set_sizes), np.int64)
        min_hash[is_candidate] = tokens[shared_indices[doc_starts[is_candidate]]]
        digests = [
            (
                blake2b(shingles[start:end], digest_size=16).digest()
                if needs_digest
                else None
            )
            for start, end, needs_digest in zip(bounds[:-1], bounds[1:], is_candidate)
        ]
        prefix = tokens[by_frequency[arrays.ranges(doc_starts, prefix_lengths)]]
        return pa.table(
            {
                "doc_id": shard["doc_id"][rows],
                "n_shingles": set_sizes,
                "n_unique": unique_counts,
                "digest": pa.array(digests, pa.binary()),
                "min_hash": min_hash,
                "prefix": arrays.to_list_array(
                    prefix, arrays.lengths_to_bounds(prefix_lengths)
                ),
                "text": arrays.null_where_not(is_candidate, texts[rows]),
            }
        )

    return pa.concat_tables(map(profile_slice, iter_slices(texts)))
