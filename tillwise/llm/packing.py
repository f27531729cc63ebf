"""Pack documents into training windows that each follow a target mixture of sources."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    rpad,
    struct,
    when,
)

from tillwise.llm import arrays
from tillwise.llm.round_robin import RoundRobin
from tillwise.llm.tasks import apply_in_slices, iter_slices, store
from tillwise.llm.tokenizing import TextEncoder
from tillwise.operators.ordering import with_running_totals
from tillwise.sources.literals import create_literal_df

_PIECE_SCHEMA = (
    "doc_id long, source string, start long, length long, doc_tokens long, sequence_id long,"
    " offset long, ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = 2048,
    mixture: Mapping[str, float] | None = None,
    eos_id: int = 1,
    windows_per_round: int = 1,
    max_queues: int = 64,
) -> DataFrame:
    """Tokenize documents and split them into pieces that exactly fill every window but the last.

    Each ``source`` is a queue ordered by ``doc_id`` and scheduled by deficit round-robin.
    ``mixture`` maps sources to target token shares, which sum to at most 1. Other sources split
    the remainder in proportion to size; those beyond the ``max_queues`` largest share one queue.
    Every token is packed exactly once, so an exhausted source's share goes to the others. A round
    fills ``windows_per_round`` windows: larger values split documents less often, but meet the
    targets only per round rather than per window.

    Each piece has ``doc_id, source``, its ``start`` and ``length`` within the ``doc_tokens``, its
    ``sequence_id`` and ``offset``, and its ``ids`` as little-endian unsigned 32-bit integers.
    Every document ends with ``eos_id``, the only token of a null or empty text. A null source is
    treated like any other source, and duplicate rows and rows with a null id are packed too.
    """
    mixture = dict(mixture or {})
    if min(mixture.values(), default=0) < 0 or sum(mixture.values()) > 1 + 1e-9:
        raise ValueError(
            "The shares of a mixture must not be negative, nor add up to more than 1"
        )
    encoder = TextEncoder(tokenizer_path, eos_id)
    id_type = encoder.id_type
    token_ids = apply_in_slices(docs.sparkSession, encoder, "binary").alias("ids")
    encoded = docs.select(
        col("doc_id").cast("long"), col("source").cast("string"), token_ids
    )
    token_count = expr(f"octet_length(ids) DIV {id_type.itemsize}")
    with_row_ids = encoded.withColumns(
        {"doc_tokens": token_count, "row": monotonically_increasing_id()}
    )
    encoded = store(with_row_ids, "tokens")

    sources, queue_lengths = _plan_source_queues(encoded, mixture, max_queues)
    schedule = RoundRobin(
        queue_lengths,
        _compute_mixture_weights(sources, queue_lengths, mixture),
        window * windows_per_round,
    )
    queue_lookup = create_literal_df(
        docs.sparkSession, list(enumerate(sources)), "queue int, name string"
    )
    queued = (
        encoded.join(
            broadcast(queue_lookup), col("source").eqNullSafe(col("name")), "left"
        )
        .select("queue", "doc_id", "doc_tokens", "row")
        .fillna({"queue": len(sources)})
    )
    running_totals = with_running_totals(
        queued, ["doc_id", "doc_tokens", "row"], ["doc_tokens"], ["queue"]
    )
    queue_offset = col("running_doc_tokens") - col("doc_tokens")

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for queue_id in pc.unique(batch["queue"]).to_pylist():
                queue_docs = batch.filter(pc.equal(batch["queue"], queue_id))
                for row_slice in iter_slices(queue_docs["ids"]):
                    yield _split_into_pieces(
                        queue_docs[row_slice], queue_id, schedule, window, id_type
                    )

    with_offsets = encoded.join(
        running_totals.select("row", "queue", queue_offset.alias("head")), "row"
    )
    return with_offsets.mapInArrow(split_batches, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate each window's pieces into ``sequence_id, n_tokens, ids``, padded to ``window``.

    A window whose token count is a power of two is not padded.
    """
    windows = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        array_sort(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    token_count = col("n_tokens")
    padded_length = (
        when(bit_count(token_count) == 1, token_count).otherwise(window).cast("int")
    )
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(concatenated, 4 * padded_length, lit(pad_id.to_bytes(4, "little")))
    return windows.select("sequence_id", "n_tokens", padded.alias("ids"))


def _plan_source_queues(
    encoded: DataFrame, mixture: dict, max_queues: int
) -> tuple[list, list[int]]:
    """Return the sources with a dedicated queue and per-queue token counts, shared queue last."""
    in_mixture = coalesce(col("source").isin(list(mixture)), lit(False))
    source_sizes = encoded.groupBy("source").agg(F.sum("doc_tokens").alias("tokens"))
    ranked_sources = source_sizes.orderBy(desc(in_mixture), desc("tokens"), "source")
    token_counts = dict(ranked_sources.limit(len(mixture) + max_queues).collect())
    total_tokens = encoded.agg(F.sum("doc_tokens")).first()[0] or 0
    return list(token_counts), [
        *token_counts.values(),
        total_tokens - sum(token_counts.values()),
    ]


def _compute_mixture_weights(
    sources: list, queue_lengths: list[int], mixture: dict
) -> list[float]:
    targets = [*(mixture.get(source) for source in sources), None]
    unlisted_tokens = sum(
        length for length, target in zip(queue_lengths, targets) if target is None
    )
    weight_per_token = max(1 - sum(mixture.values()), 0) / max(unlisted_tokens, 1)
    return [
        n * weight_per_token if target is None else target
        for n, target in zip(queue_lengths, targets)
    ]


def _split_into_pieces(
    docs: pa.RecordBatch,
    queue_id: int,
    schedule: RoundRobin,
    window: int,
    id_type: np.dtype,
) -> pa.RecordBatch:
    """Split one queue's documents at round-robin turn boundaries and window boundaries."""
    token_ids, bounds = arrays.unpack(docs["ids"], id_type)
    doc_indices, positions, lengths = schedule.stretches(
        queue_id, docs["head"].to_numpy(), np.diff(bounds)
    )
    window_counts = (positions + lengths - 1) // window - positions // window + 1
    sequence_ids = arrays.ranges(positions // window, window_counts)
    piece_starts = np.maximum(
        np.repeat(positions, window_counts), sequence_ids * window
    )
    lengths = (
        np.minimum(
            np.repeat(positions + lengths, window_counts), (sequence_ids + 1) * window
        )
        - piece_starts
    )
    doc_indices = np.repeat(doc_indices, window_counts)
    piece_bounds = arrays.lengths_to_bounds(lengths)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "source": docs["source"].take(doc_indices),
            "start": piece_bounds[:-1] - bounds[doc_indices],
            "length": lengths,
            "doc_tokens": docs["doc_tokens"].take(doc_indices),
            "sequence_id": sequence_ids,
            "offset": piece_starts % window,
            "ids": arrays.pack(token_ids.astype("<u4"), piece_bounds),
        }
    )
