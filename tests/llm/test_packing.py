"""Test packing against a simulated deficit round-robin and verify lossless token round trips."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import sorted_rows
from tillwise.llm.packing import assemble_sequences, pack_documents
from tillwise.llm.queries import default_tokenizer, packed_pieces
from tillwise.llm.round_robin import UNITS_PER_TOKEN, RoundRobin, compute_quanta
from tillwise.llm.tokenizing import CachingTokenizer
from tillwise.sources.literals import create_literal_df

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\r",
    "\x1c",
    "\x85",
    " ",
    "'s",
    "'",
    "<|endoftext|>",
    "a",
    "7",
]
EDGE_CASE_FRAGMENTS += [".", ",", "!?", "e\u0301"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())


@pytest.fixture(scope="module")
def forgetful(tokenizer):
    return CachingTokenizer(tokenizer.to_str(), slots=16)


def make_docs_df(spark, rows):
    return create_literal_df(
        spark, rows, "doc_id long, text string, source string"
    ).coalesce(3)


def encode(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def unpack_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


def simulate_round_robin(lengths, shares, round_tokens):
    """Simulate deficit round-robin and return the queue index of each token in the merged stream."""
    remaining = np.array(lengths)
    deficits = np.zeros(len(lengths), np.int64)
    stream = []
    while remaining.any():
        weights = np.where(remaining > 0, shares, 0)
        deficits += compute_quanta(
            weights if weights.any() else np.where(remaining, lengths, 0), round_tokens
        )
        for queue in range(len(lengths)):
            emitted = min(deficits[queue] // UNITS_PER_TOKEN, remaining[queue])
            deficits[queue] -= emitted * UNITS_PER_TOKEN
            remaining[queue] -= emitted
            stream += [queue] * emitted
    return np.array(stream)


def assert_contiguous(pieces, window_size):
    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(position, window_size)
        assert 0 < piece.length <= window_size - piece.offset
        position += piece.length


@given(
    st.lists(
        st.tuples(st.lists(st.integers(1, 40), max_size=5), st.integers(0, 50)),
        min_size=1,
    ),
    st.integers(1, 30),
)
@settings(deadline=None)
def test_scheduled_positions_match_round_robin_simulation(queues, round_tokens):
    lengths = [sum(sizes) for sizes, _ in queues]
    shares = [share for _, share in queues]
    schedule = RoundRobin(lengths, shares, round_tokens)
    stream = simulate_round_robin(lengths, shares, round_tokens)
    for queue, (sizes, _) in enumerate(queues):
        for offset, size in zip(np.cumsum([0, *sizes]), sizes):
            _, starts, counts = schedule.stretches(
                queue, np.array([offset]), np.array([size])
            )
            positions = [
                start + n for start, count in zip(starts, counts) for n in range(count)
            ]
            assert (
                positions
                == np.flatnonzero(stream == queue)[offset : offset + size].tolist()
            )


@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=5)).map(
            "".join
        ),
        max_size=4,
    )
)
@settings(deadline=None, max_examples=300)
def test_cached_encoding_matches_full_text_encoding(tokenizer, forgetful, texts):
    ids, bounds = forgetful.encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in zip(bounds, bounds[1:])]
    assert actual == [encode(tokenizer, text)[:-1] for text in texts]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    word_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    ids, _ = CachingTokenizer(word_tokenizer.to_str(), slots=16).encode(
        pa.array(["Two  Words", ""])
    )
    assert ids.tolist() == encode(word_tokenizer, "Two  Words")[:-1]


def test_windows_follow_mixture_until_a_source_is_exhausted(spark):
    generator = TextGenerator()
    sources = ["web", "web", "books", "code", "mail", None]
    rows = [(n, generator.text(5 + n % 40), sources[n % 6]) for n in range(300)]
    docs = make_docs_df(spark, rows)
    mixture = {"books": 0.5, "code": 0.003, "web": 0.3}
    pieces = pack_documents(
        docs, default_tokenizer(), 100, mixture, max_queues=1
    ).collect()
    assert_contiguous(pieces, 100)
    window_counts = defaultdict(Counter)
    cumulative_counts = Counter()
    for piece in pieces:
        window_counts[piece.sequence_id][piece.source] += piece.length
    num_book_windows = sum(counts["books"] for counts in window_counts.values()) // 50
    assert num_book_windows > 50
    for sequence_id in range(num_book_windows):
        cumulative_counts += window_counts[sequence_id]
        for source, share in mixture.items():
            assert abs(window_counts[sequence_id][source] - 100 * share) <= 4
            assert abs(cumulative_counts[source] - 100 * share * (sequence_id + 1)) <= 4

    repacked = pack_documents(
        docs.repartition(7), default_tokenizer(), 100, mixture, max_queues=1
    )
    assert sorted_rows(repacked) == sorted_rows(pieces)


def test_packing_preserves_all_tokens_of_edge_case_rows(spark, tokenizer):
    rows = [(n, text, "a" if n % 2 else None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (6, TextGenerator().text(200_000), "b"),
        (None, "no id", "a"),
        *[(9, "twice", "a")] * 2,
    ]
    docs = with_conflicting_columns(make_docs_df(spark, rows))
    pieces = pack_documents(
        docs, default_tokenizer(), mixture={"absent": 0.5}
    ).collect()
    assert_contiguous(pieces, 2048)
    actual = Counter(
        (p.doc_id, *token)
        for p in pieces
        for token in enumerate(unpack_token_ids(p), p.start)
    )
    encoded = [(doc_id, encode(tokenizer, text)) for doc_id, text, _ in rows]
    assert actual == Counter(
        (doc_id, *token) for doc_id, ids in encoded for token in enumerate(ids)
    )
    assert pack_documents(docs.limit(0), default_tokenizer()).collect() == []
    with pytest.raises(ValueError):
        pack_documents(docs, default_tokenizer(), mixture={"a": 0.7, "b": 0.7})


@pytest.mark.parametrize("words, last_size", [(19, 4), (20, 16)])
def test_last_window_is_padded_unless_length_is_power_of_two(
    spark, tokenizer, words, last_size
):
    text = " the" * words
    pieces = pack_documents(
        make_docs_df(spark, [(1, text, "a")]), default_tokenizer(), window=16
    )
    first, last = (
        assemble_sequences(pieces, 16, pad_id=7).orderBy("sequence_id").collect()
    )
    assert (first.n_tokens, last.n_tokens) == (16, words - 15)
    assert (
        unpack_token_ids(first) + unpack_token_ids(last)
        == (encode(tokenizer, text) + [7] * 16)[: 16 + last_size]
    )


def test_manifest_accounts_for_every_token(spark, tokenizer, small_dir):
    expected = {
        row["doc_id"]: encode(tokenizer, row["text"])
        for row in read_parquet_rows(small_dir)
    }
    pieces = sorted(packed_pieces(spark, small_dir).collect())
    token_counts = Counter()
    assert_contiguous(pieces, 2048)
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        assert (start, doc_tokens) == (token_counts[doc_id], len(expected[doc_id]))
        assert checksum == zlib.crc32(
            np.array(expected[doc_id][start : start + length], "<u4")
        )
        token_counts[doc_id] += length
    assert token_counts == {doc_id: len(ids) for doc_id, ids in expected.items()}
