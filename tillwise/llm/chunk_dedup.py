"""Passage-level deduplication using content-defined chunking.

Texts are split at local minima of a gear rolling hash. Each cut point depends on only a few dozen
bytes, so a passage produces the same chunks regardless of its position, and an insertion affects
only nearby chunks. Unlike testing the hash against a mask, splitting at local minima gives evenly
sized chunks without depending on the previous cut point.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, isnotnull

from tillwise.functions.aggregates import value_if
from tillwise.llm import arrays
from tillwise.llm.tasks import apply_in_slices, sanitized_text, iter_slices, store
from tillwise.llm.words import byte_to_char_offsets, find_token_spans
from tillwise.operators.joins import skew_safe_lookup

# Each step shifts the hash by one bit, so the window size equals the hash's bit width.
GEAR_WINDOW = 16
GEAR_TABLE = arrays.mix64(np.arange(1, 257)).astype(np.uint16)

_RESULT_SCHEMA = (
    "doc_id long, text string, n_chunks long, removed_chars long,"
    " removed_spans array<struct<start: long, end: long>>, repeated_chars long"
)


@dataclass(frozen=True)
class Chunks:
    """Chunked texts: ``cuts`` holds chunk byte offsets and ``bounds`` groups the chunks by text."""

    data: np.ndarray
    offsets: np.ndarray
    cuts: np.ndarray
    bounds: np.ndarray
    digests: np.ndarray


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR_TABLE[byte]`` at every byte, using recursive doubling."""
    hashes = GEAR_TABLE[data]
    for step in (1, 2, 4, 8):
        hashes[step:] += hashes[:-step] << step
    return hashes


def chunk_texts(texts: pa.Array, radius: int) -> Chunks:
    """Split texts at hash minima within ``radius`` bytes, roughly every ``2 * radius`` bytes.

    Periodic text has no such minima and is split every ``4 * radius`` bytes. Cut points are aligned
    to the next word start if one is within ``radius``, otherwise to a UTF-8 character boundary.
    """
    data, offsets = arrays.unpack(texts, np.uint8)
    hashes = gear_hashes(data)
    rolling_min, window = np.pad(hashes, radius), 1
    while window < radius:
        step = min(window, radius - window)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        window = window + step
    cuts = np.flatnonzero(
        (hashes < rolling_min[: len(data)]) & (hashes <= rolling_min[radius + 1 :])
    )

    # Drop cut points near text boundaries, where they would depend on adjacent texts.
    text_indices = np.searchsorted(offsets, cuts, "right") - 1
    bytes_before = cuts - offsets[text_indices]
    bytes_after = offsets[text_indices + 1] - cuts
    cuts = cuts[(bytes_before >= GEAR_WINDOW + radius) & (bytes_after > radius)]

    edges = np.sort(np.concatenate((cuts, offsets)))
    stride = 4 * radius
    n_forced = ((np.diff(edges) - radius - 1) // stride).clip(0)
    cuts = np.append(
        cuts, np.repeat(edges[:-1], n_forced) + stride * arrays.ranges(1, n_forced)
    )

    whitespace_offsets = np.append(np.flatnonzero(data <= ord(" ")), len(data) + radius)
    word_starts = whitespace_offsets[np.searchsorted(whitespace_offsets, cuts)] + 1
    cuts = np.where(word_starts <= cuts + radius, word_starts, cuts)
    for _ in range(3):
        cuts += data[cuts] & 0xC0 == 0x80

    cuts = np.sort(np.concatenate((cuts, offsets)))
    cuts = cuts[arrays.run_start_mask(cuts)]
    digests = arrays.hash_ranges(data, cuts[:-1], cuts[1:])
    return Chunks(data, offsets, cuts, np.searchsorted(cuts, offsets), digests)


def remove_repeated_passages(
    docs: DataFrame, radius: int = 20, min_bytes: int = 120
) -> DataFrame:
    """Remove duplicate passages within and across documents, keeping the first occurrence.

    Returns ``doc_id, text, n_chunks, removed_chars, removed_spans, repeated_chars`` for every row.

    A chunk is a duplicate if its 64-bit digest occurs earlier in the same text or under a smaller
    ``doc_id``. Runs of duplicates are removed only if they span at least ``min_bytes``, which
    preserves common phrases. A chunk or two at each end of a passage may go undetected because
    they depend on the surrounding text; the defaults detect passages of 50 words. Spans are
    end-exclusive code point offsets into the original text. ``repeated_chars`` also counts
    duplicated passages that are kept as the first occurrence.

    Null texts stay null. Rows sharing a ``doc_id`` are not deduplicated against each other, and a
    row with a null ``doc_id`` is only deduplicated against itself. Digests are pre-aggregated
    before the shuffle, and passages shared by many documents are spread over tasks to avoid skew.
    """
    if radius < 4:
        raise ValueError("The radius must be at least 4 bytes, the longest character")
    input_docs = docs.select(col("doc_id").cast("long"), "text")
    digests = apply_in_slices(
        docs.sparkSession, partial(_distinct_digests, radius), "array<long>"
    )
    docs_with_id = input_docs.where(col("doc_id").isNotNull())
    chunks = store(
        docs_with_id.select("doc_id", explode(digests).alias("digest")), "chunks"
    )
    shared_chunks = (
        chunks.groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .where(col("first_id") < col("last_id"))
        .drop("last_id")
    )
    duplicates = (
        skew_safe_lookup(
            chunks, store(shared_chunks, "shared-chunks"), ["digest"], "inner"
        )
        .groupBy("doc_id")
        .agg(
            collect_set(value_if(col("doc_id") > col("first_id"), "digest")).alias(
                "repeats"
            ),
            collect_set(value_if(col("doc_id") == col("first_id"), "digest")).alias(
                "originals"
            ),
        )
    )
    texts = input_docs.select(
        "doc_id", sanitized_text(), isnotnull("text").alias("present")
    )

    def deduplicate(batches):
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                yield _deduplicate_batch(batch[row_slice], radius, min_bytes)

    return skew_safe_lookup(texts, store(duplicates, "repeats"), ["doc_id"]).mapInArrow(
        deduplicate, _RESULT_SCHEMA
    )


def _distinct_digests(radius: int, texts: pa.Array) -> pa.Array:
    chunks = chunk_texts(texts, radius)
    return arrays.to_list_array(
        *arrays.sorted_unique_per_list(chunks.digests.view(np.int64), chunks.bounds)
    )


def _deduplicate_batch(
    batch: pa.RecordBatch, radius: int, min_bytes: int
) -> pa.RecordBatch:
    """Re-chunk and deduplicate a batch. Re-chunking is cheaper than shuffling chunk offsets."""
    chunks = chunk_texts(batch["text"], radius)
    chunk_keys = _text_scoped_digests(chunks.digests, chunks.bounds)

    def is_in(digests: pa.Array) -> np.ndarray:
        bounds = arrays.lengths_to_bounds(
            digests.value_lengths().fill_null(0).to_numpy()
        )
        return chunk_keys.isin(
            _text_scoped_digests(digests.flatten().to_numpy().view(np.uint64), bounds)
        )

    is_duplicate = chunk_keys.duplicated() | is_in(batch["repeats"])
    has_duplicates = (
        is_duplicate | chunk_keys.duplicated(keep=False) | is_in(batch["originals"])
    )
    removed = _Passages(chunks, is_duplicate, min_bytes)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "text": arrays.null_where_not(batch["present"], removed.rest()),
            "n_chunks": np.diff(chunks.bounds),
            "removed_chars": removed.characters(),
            "removed_spans": removed.spans(),
            "repeated_chars": _Passages(chunks, has_duplicates, min_bytes).characters(),
        }
    )


def _text_scoped_digests(digests: np.ndarray, bounds: np.ndarray) -> pd.Index:
    """Salt digests with their text index so they only match within the same text."""
    return pd.Index(
        digests + arrays.parent_indices(bounds).view(np.uint64) * arrays.GOLDEN_GAMMA
    )


class _Passages:
    """Per-text runs of the chunks selected by ``mask`` that span at least ``min_bytes``."""

    def __init__(self, chunks: Chunks, mask: np.ndarray, min_bytes: int):
        runs = chunks.cuts[np.array(find_token_spans(mask, chunks.bounds))]
        self._chunks = chunks
        self._bytes = runs[:, runs[1] - runs[0] >= min_bytes]
        self._bounds = np.searchsorted(self._bytes[0], chunks.offsets)
        text_starts = chunks.offsets[arrays.parent_indices(self._bounds)]
        char_offsets = byte_to_char_offsets(
            chunks.data, np.vstack((text_starts, self._bytes))
        )
        self._starts, self._ends = char_offsets[1:] - char_offsets[0]

    def characters(self) -> np.ndarray:
        return arrays.list_sums(self._ends - self._starts, self._bounds)

    def spans(self) -> pa.Array:
        records = arrays.to_struct_array(start=self._starts, end=self._ends)
        return arrays.to_list_array(records, self._bounds)

    def rest(self) -> pa.Array:
        """Return the texts with these passages removed."""
        starts, ends = self._bytes
        remaining_bytes = np.delete(
            self._chunks.data, arrays.ranges(starts, ends - starts)
        )
        offsets = (
            self._chunks.offsets - arrays.lengths_to_bounds(ends - starts)[self._bounds]
        )
        return arrays.pack(remaining_bytes, offsets).cast(pa.string())
