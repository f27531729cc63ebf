"""Test the containment search against a brute-force comparison of all items and documents."""

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    normalized_words,
    shingles,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import sorted_rows
from tillwise.llm import words
from tillwise.llm.decontamination import (
    BenchmarkIndex,
    ContainmentRule,
    drop_contaminated,
    find_contamination,
)
from tillwise.llm.queries import benchmark_leaks


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def brute_force_contamination(docs, items, min_percent=80):
    doc_shingles = [
        (doc_id, shingles(normalized_words(text), 5)) for doc_id, text in docs
    ]
    item_shingles = [
        (item_id, shingles(normalized_words(text), 5)) for item_id, text in items
    ]
    return sorted_rows(
        (doc_id, item_id, len(item), len(item & doc), len(item & doc) / len(item))
        for doc_id, doc in doc_shingles
        for item_id, item in item_shingles
        if 100 * len(item & doc) >= min_percent * len(item)
    )


@pytest.mark.parametrize(
    "percent, part_bytes", [(80, 1 << 20), (50, 6000), (100, 1 << 20)]
)
def test_detects_items_of_any_length_at_any_position(spark, percent, part_bytes):
    generator = TextGenerator()
    items = [
        generator.text(size)
        for size in (5, 6, 7, 9, 12, 13, 20, 21, 36, 37, 60, 150, 900)
    ]
    texts = [
        f"{generator.text(prefix_len)} {generator.edited(item, num_edits)} {generator.text(suffix_len)}"
        for item in items
        for num_edits in (0, 1, 2, 5)
        for prefix_len, suffix_len in (
            (0, 0),
            (0, 300),
            (301, 0),
            (generator.random.randrange(999), 500),
        )
    ]
    rule = ContainmentRule(threshold=percent / 100, part_bytes=part_bytes)
    docs = documents(spark, texts)
    benchmark_df = benchmark(spark, items)
    expected = brute_force_contamination(enumerate(texts), enumerate(items), percent)
    assert len(items) * 4 <= len(expected) < len(texts)
    assert sorted_rows(find_contamination(docs, benchmark_df, rule)) == expected
    clean_ids = {
        row.doc_id for row in drop_contaminated(docs, benchmark_df, rule).collect()
    }
    assert clean_ids == set(range(len(texts))) - {doc_id for doc_id, *_ in expected}


def test_threshold_is_inclusive_and_matching_ignores_case_and_punctuation(spark):
    docs = documents(spark, ["x A, b; c\nd É f g h! y", "a b c d é f g y"])
    matches = find_contamination(docs, benchmark(spark, ["a b c d é f g h i"]))
    assert sorted_rows(matches) == [(0, 0, 5, 4, 0.8)]


def test_unrelated_documents_produce_no_candidates():
    generator = TextGenerator()
    items = pa.array([generator.text(size) for size in range(10, 70)])
    index = BenchmarkIndex(pa.array(range(len(items))), items, ContainmentRule())
    clean_shingles = words.tokenize_normalized(
        pa.array([generator.text(500) for _ in range(50)])
    ).shingles(5)
    assert len(index.partitions) > 3
    assert not any(
        partition.candidates(*clean_shingles) for partition in index.partitions
    )


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    generator = TextGenerator()
    item = generator.text(20)
    null_id_item = generator.text(30)
    benchmark_df = benchmark(
        spark, [*EDGE_CASE_TEXTS, (7, item), (7, item), (None, null_id_item)]
    )
    rows = [
        *EDGE_CASE_TEXTS,
        f"{generator.text(300_000)} {item}",
        (None, item),
        (9, null_id_item),
        (9, null_id_item),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    benchmark_df = with_conflicting_columns(benchmark_df)
    matches = find_contamination(docs, benchmark_df).select("doc_id", "item_id")
    assert sorted_rows(matches) == [(6, 7), (9, None), (9, None), (None, 7)]
    assert sorted_rows(drop_contaminated(docs, benchmark_df)) == sorted_rows(
        docs.filter("doc_id < 6")
    )
    assert drop_contaminated(docs, benchmark_df.limit(0)).count() == len(rows)
    assert find_contamination(docs.limit(0), benchmark_df).collect() == []


def test_query_matches_brute_force(spark, medium_dir):
    docs = [(row["doc_id"], row["text"]) for row in read_parquet_rows(medium_dir)]
    items = [
        (row["item_id"], row["text"])
        for row in read_parquet_rows(medium_dir, "benchmark")
    ]
    expected = brute_force_contamination(docs, items)
    assert expected and sorted_rows(benchmark_leaks(spark, medium_dir)) == expected
