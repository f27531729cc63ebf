"""Test vectorized tokenization and hashing against pure Python references on arbitrary text."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, shingles
from tillwise.llm import arrays, words
from tillwise.llm.sampling import sample_training_texts
from tillwise.llm.tasks import sanitized_text, iter_slices

TEXTS = st.lists(st.text() | st.text("ab é.\n"), max_size=6)


def split_to_strings(texts, classify):
    tokenized = words.tokenize_words(pa.array(texts, pa.string()), classify)
    tokens = [
        tokenized.data[a:b].tobytes().decode()
        for a, b in zip(tokenized.starts, tokenized.ends)
    ]
    assert (
        len(set(zip(tokens, tokenized.hashes)))
        == len(set(tokens))
        == len(set(tokenized.hashes))
    )
    return [tokens[a:b] for a, b in zip(tokenized.bounds, tokenized.bounds[1:])]


@given(TEXTS)
@settings(deadline=None)
def test_whitespace_tokenization_matches_regex(texts):
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    assert split_to_strings(texts, words.classify_by_whitespace) == expected


def test_separates_letters_from_symbols_in_any_script():
    texts = ["¿Qué? да—抹茶 x2", None, "é😀!"]
    assert split_to_strings(texts, words.classify_letters_and_symbols) == [
        ["¿", "Qué", "?", "да", "—", "抹茶", "x2"],
        [],
        ["é", "😀!"],
    ]


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    tokenized = words.tokenize_words(
        pa.array(texts, pa.string()), words.classify_by_whitespace
    )
    hashes, bounds = arrays.sorted_unique_per_list(*tokenized.shingles(width))
    hash_sets = [set(hashes[a:b]) for a, b in zip(bounds, bounds[1:])]
    shingle_sets = [shingles(text.encode().split(), width) for text in texts]
    for hash_set, shingle_set in zip(hash_sets, shingle_sets, strict=True):
        assert [len(hash_set & other) for other in hash_sets] == [
            len(shingle_set & other) for other in shingle_sets
        ]


@given(st.lists(st.lists(st.integers(0, 2**32 - 1)), min_size=1))
@settings(deadline=None)
def test_packed_lists_round_trip_after_slicing(lists):
    values = np.array(sum(lists, []), np.uint32)
    packed = arrays.pack(
        values, arrays.lengths_to_bounds([len(numbers) for numbers in lists])
    )
    values, bounds = arrays.unpack(packed[1:], np.uint32)
    assert [values[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == lists[1:]


def test_slices_cover_all_rows_without_splitting_texts():
    texts = pa.array(["x" * size for size in (0, 10, 5000, 0, 300, 300, 300, 300, 1)])
    batches = [texts[row_slice].to_pylist() for row_slice in iter_slices(texts, 500)]
    assert sum(batches, []) == texts.to_pylist()
    assert all(len("".join(batch[:-1])) <= 500 for batch in batches)


def test_sanitized_text_replaces_invalid_utf8(spark):
    # The bytes are deliberately corrupted for the test.
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert invalid_df.select(sanitized_text()).first().text == "a�b"


def test_training_sample_is_bounded_balanced_and_deduplicated(spark):
    docs = documents(spark, [f"text {n}" for n in range(1000)])
    docs = docs.selectExpr(
        "*", "IF(doc_id < 100, 'rare', IF(doc_id < 900, 'usual', NULL)) AS kind"
    )
    sample = sample_training_texts(docs, "kind", None, max_texts=80, max_bytes=10_000)
    assert (sample.classes, sample.population.tolist()) == (
        ["rare", "usual"],
        [100, 800],
    )
    assert len(sample.texts) == 80 and 25 < sample.labels.sum() < 55

    duplicated_df = docs.union(docs).repartition(5)
    small_sample = sample_training_texts(
        duplicated_df.drop("kind"), "kind", duplicated_df, max_texts=80, max_bytes=100
    )
    assert 90 < len("".join(small_sample.texts.to_pylist())) <= 100
    assert small_sample.texts == sample.texts[: len(small_sample.texts)]
