"""Test content-defined chunk deduplication against bytewise and single-pass references."""

from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_doc_id,
    documents,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import sorted_rows
from tillwise.llm.chunk_dedup import (
    GEAR_TABLE,
    chunk_texts,
    gear_hashes,
    remove_repeated_passages,
)
from tillwise.llm.queries import deduplicated_passages


def split_into_chunks(texts, radius=20):
    chunked = chunk_texts(pa.array(texts, pa.string()), radius)
    chunks = [
        chunked.data[start:end].tobytes().decode()
        for start, end in pairwise(chunked.cuts)
    ]
    return [chunks[start:end] for start, end in pairwise(chunked.bounds)]


def reference_deduplicate(texts, min_bytes=120):
    """Yield each text with runs of already seen chunks removed if they reach ``min_bytes``."""
    seen = set()

    def is_duplicate(chunk):
        return chunk in seen or bool(seen.add(chunk))

    for chunks in split_into_chunks(texts):
        runs = [
            (duplicate, "".join(run))
            for duplicate, run in groupby(chunks, is_duplicate)
        ]
        yield "".join(
            run
            for duplicate, run in runs
            if not duplicate or len(run.encode()) < min_bytes
        )


def count_repeated_chars(texts, min_bytes=120):
    """Yield each text's character count in runs of non-unique chunks that reach ``min_bytes``."""
    counts = Counter(chunk for chunks in split_into_chunks(texts) for chunk in chunks)
    for chunks in split_into_chunks(texts):
        runs = [
            "".join(run)
            for repeated, run in groupby(chunks, lambda c: counts[c] > 1)
            if repeated
        ]
        yield sum(len(run) for run in runs if len(run.encode()) >= min_bytes)


def remove_spans(text, spans):
    offsets = [0, *(offset for span in spans for offset in span), len(text)]
    return "".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))


@given(st.binary(max_size=80))
def test_gear_hashes_match_bytewise_rolling_hash(data):
    expected = [0]
    for byte in data:
        expected.append(((expected[-1] << 1) + int(GEAR_TABLE[byte])) % 2**16)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected[1:]


@given(
    st.lists(st.tuples(st.text(), st.integers(1, 30)), max_size=4), st.integers(4, 20)
)
@settings(deadline=None)
def test_chunking_is_lossless_size_bounded_and_batch_independent(repeats, radius):
    texts = [text * times for text, times in repeats]
    batch_chunks = split_into_chunks(texts, radius)
    assert ["".join(chunks) for chunks in batch_chunks] == texts
    assert batch_chunks == [split_into_chunks([text], radius)[0] for text in texts]
    assert all(
        len(chunk.encode()) <= 6 * radius for chunks in batch_chunks for chunk in chunks
    )


def test_insertion_changes_only_nearby_chunks():
    text = TextGenerator("south").text(2000)
    before, after = split_into_chunks([text, f"New! {text[:5000]}x{text[5000:]}"])
    assert len(before) > 250 and len(set(map(len, before))) > 20
    assert len(set(after) - set(before)) <= 5


def test_removes_duplicate_passages_and_keeps_first_occurrence(spark):
    generator = TextGenerator("south")
    passages = [generator.text(51) for _ in range(100)]
    contexts = [
        (generator.text(n % 50), generator.text(n % 7 * 20)) for n in range(200)
    ]
    texts = [
        f"{prefix} {passage} {suffix}"
        for passage, (prefix, suffix) in zip(passages * 2, contexts)
    ]
    actual = collect_by_doc_id(remove_repeated_passages(documents(spark, texts)))
    assert [actual[n].text for n in range(100)] == texts[:100]
    for n in range(100, 200):
        assert actual[n].removed_chars > len(passages[n - 100]) / 2
        assert actual[n - 100].repeated_chars > len(passages[n - 100]) / 2
        assert actual[n].text.startswith(contexts[n][0]) and actual[n].text.endswith(
            contexts[n][1]
        )


def test_returns_all_edge_case_rows(spark):
    generator = TextGenerator()
    long_text = generator.text(300_000)
    duplicate_text = generator.text(80)
    passage = generator.text(80)
    rows = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text,
        (8, duplicate_text),
        (8, duplicate_text),
        (9, "ab" * 50_000),
        (None, duplicate_text),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (10, f"{passage} {passage} {passage}")])
    )
    null_id_row, *actual = remove_repeated_passages(docs).orderBy("doc_id").collect()
    assert [row.text for row in actual[:10]] == [
        *EDGE_CASE_TEXTS,
        long_text,
        "",
        duplicate_text,
        duplicate_text,
    ]
    assert null_id_row.text == duplicate_text
    assert 0 < len(actual[10].text) < 300
    assert actual[11].text.startswith(passage) and len(actual[11].text) < 1.5 * len(
        passage
    )
    assert remove_repeated_passages(docs.limit(0)).collect() == []


def test_query_matches_single_pass_reference_in_doc_id_order(spark, medium_dir):
    ids, texts = zip(
        *sorted((row["doc_id"], row["text"]) for row in read_parquet_rows(medium_dir))
    )
    actual = sorted_rows(deduplicated_passages(spark, medium_dir))
    assert [row[:2] for row in actual] == list(zip(ids, reference_deduplicate(texts)))
    assert any(row[3] for row in actual)
    assert [row[5] for row in actual] == list(count_repeated_chars(texts))
    for text, (_, deduped_text, _, removed_chars, spans, _) in zip(texts, actual):
        assert (deduped_text, removed_chars) == (
            remove_spans(text, spans),
            len(text) - len(deduped_text),
        )
