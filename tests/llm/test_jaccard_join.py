"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    shingles,
    with_conflicting_columns,
)
from tests.support import sorted_rows
from tillwise.llm import jaccard_join, queries
from tillwise.llm.arrays import lengths_to_bounds
from tillwise.llm.divide_skip import InvertedIndex, JaccardSearch
from tillwise.llm.shingle_census import SimilarityRule
from tillwise.operators.components import connected_components


def brute_force_similar_pairs(texts, rule):
    """Return each text's shingles and the Jaccard similarity of pairs that meet the threshold."""
    shingle_sets = [
        shingles((text or "").encode().lower().split(), rule.width) for text in texts
    ]
    edges = {
        (a, b): len(left & right) / len(left | right)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if left & right and len(left & right) >= rule.ratio * len(left | right)
    }
    return shingle_sets, edges


def expected_groups(texts, rule):
    shingle_sets, edges = brute_force_similar_pairs(texts, rule)
    groups = list(range(len(texts)))
    for a, b in edges:
        low, high = sorted((groups[a], groups[b]))
        if low != high:
            groups = [low if group == high else group for group in groups]
    return list(zip(range(len(texts)), map(len, shingle_sets), groups))


def make_near_duplicate_corpus(seed):
    """Generate duplicates, clustered and chained edits, excerpts and texts sharing boilerplate."""
    generator = TextGenerator(seed=seed)
    base_text = generator.text(80)
    footer = generator.text(60)
    edit_chain = [generator.text(90)]
    for _ in range(25):
        edit_chain.append(
            generator.edited(edit_chain[-1], generator.random.choice([1, 1, 1, 3]))
        )
    texts = [
        *[generator.text(30)] * 40,
        *(
            generator.edited(base_text, generator.random.randint(0, 4))
            for _ in range(90)
        ),
        *edit_chain,
        *(" ".join(base_text.split()[:size]) for size in range(40, 80, 3)),
        *(
            f"{generator.text(generator.random.randint(1, 40))} {footer}"
            for _ in range(50)
        ),
        *(
            " ".join(generator.random.choices("ab", k=generator.random.randint(1, 30)))
            for _ in range(50)
        ),
    ]
    generator.random.shuffle(texts)
    return texts


@pytest.mark.parametrize("threshold", ["1/10", "1/2", "17/20", "1"])
def test_divide_skip_matches_brute_force(threshold):
    rng, threshold = random.Random(1), Fraction(threshold)
    token_sets = [
        {
            *rng.sample(range(12), rng.randint(8, 12)),
            *rng.sample(range(12, 60), rng.randint(0, 4)),
        }
        for _ in range(150)
    ]
    token_arrays = [np.array(sorted(tokens), np.uint64) for tokens in token_sets]
    index = InvertedIndex(
        np.concatenate(token_arrays),
        lengths_to_bounds([len(tokens) for tokens in token_arrays]),
    )
    for query, tokens in zip(token_sets, token_arrays):
        search = JaccardSearch(index, tokens, threshold)
        matches = []
        while match := search.next_match(matches[-1][0] + 1 if matches else 0):
            matches.append(match)
        expected_ids = [
            n
            for n, s in enumerate(token_sets)
            if len(query & s) >= threshold * len(query | s)
        ]
        assert matches == [(n, len(query & token_sets[n])) for n in expected_ids]
        assert search.short and (search.long or threshold < 0.5)


@pytest.mark.parametrize(
    "seed, rule",
    [
        (1, SimilarityRule()),
        (2, SimilarityRule(4, 0.85, shard_bytes=20_000, block_shingles=600)),
        (3, SimilarityRule(3, 0.6, shard_bytes=50_000, block_shingles=2000)),
    ],
)
def test_groups_are_connected_components_of_similarity_graph(spark, seed, rule):
    texts = make_near_duplicate_corpus(seed)
    groups = jaccard_join.near_duplicate_groups(documents(spark, texts), rule)
    assert sorted_rows(groups) == expected_groups(texts, rule)


def test_skips_near_misses_without_probing_each_candidate(monkeypatch):
    generator = TextGenerator()
    rule = SimilarityRule()
    base_text = generator.text(300)
    texts = pa.array([generator.edited(base_text, 6) for _ in range(200)])
    index = InvertedIndex(*rule.sets(texts))
    original_probe = JaccardSearch._probe
    probe_calls = []
    monkeypatch.setattr(
        JaccardSearch,
        "_probe",
        lambda *args: probe_calls.append(args) or original_probe(*args),
    )
    query = rule.sets(texts[-1:])[0]
    assert JaccardSearch(index, query, rule.ratio).next_match(0) == (199, len(query))
    assert len(probe_calls) < 5
    assert (
        JaccardSearch(
            InvertedIndex(*rule.sets(texts[:0])), query, rule.ratio
        ).next_match(0)
        is None
    )


def test_large_cluster_needs_few_edges_when_non_members_share_its_shingles(
    spark, monkeypatch
):
    generator, edge_counts = TextGenerator(), []
    base_words = generator.words(200)
    texts = [generator.edited(" ".join(base_words), 1) for _ in range(1500)]
    texts += [" ".join(base_words[start : start + 5]) for start in range(196)]

    def connected_components_spy(edges):
        edge_counts.append(edges.count())
        return connected_components(edges)

    monkeypatch.setattr(jaccard_join, "connected_components", connected_components_spy)
    rule = SimilarityRule(block_shingles=20_000)
    groups = jaccard_join.near_duplicate_groups(documents(spark, texts), rule)
    assert sorted_rows(groups.select("component_id")) == [(0,)] * 1500 + list(
        zip(range(1500, 1696))
    )
    assert sum(edge_counts) < 3 * 1500


def test_similar_pairs_and_members_match_brute_force(spark):
    texts = make_near_duplicate_corpus(4)
    rule = SimilarityRule(shard_bytes=30_000, block_shingles=1000)
    shingle_sets, expected = brute_force_similar_pairs(texts, rule)
    canonical_ids = [shingle_sets.index(shingle_set) for shingle_set in shingle_sets]
    edges, members = jaccard_join.similar_pairs(documents(spark, texts), rule)
    assert sorted_rows(members) == list(
        zip(range(len(texts)), map(len, shingle_sets), canonical_ids)
    )
    assert sorted_rows(edges) == [
        (*pair, similarity)
        for pair, similarity in expected.items()
        if set(pair) <= set(canonical_ids)
    ]


def test_threshold_is_inclusive_and_normalization_is_ascii_only(spark):
    words = [f"w{n}" for n in range(23)]
    boundary_cases = [words, words[:20], [*words[::-1]], words[:3:-1]]
    texts = [*map(" ".join, boundary_cases), "A\tb\x0b", " a  B", "É", "é", "a b"]
    groups = jaccard_join.near_duplicate_groups(
        documents(spark, texts), SimilarityRule(4, 0.85)
    )
    sizes = [20, 17, 20, 16, 1, 1, 1, 1, 1]
    components = [0, 0, 2, 3, 4, 4, 6, 7, 8]
    assert sorted_rows(groups) == list(zip(range(9), sizes, components))


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    generator = TextGenerator()
    long_text = generator.text(150_000)
    same_prefix_text = f"{long_text[:700_000]} {generator.text(70_000)}"
    rows = [
        *EDGE_CASE_TEXTS,
        long_text,
        same_prefix_text,
        generator.edited(long_text, 500),
        None,
        "",
        (4, "a"),
        (None, "z"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduped_df = jaccard_join.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted_rows(deduped_df) == sorted_rows(docs.filter("doc_id <> 8").distinct())


def test_handles_empty_input_and_rejects_zero_threshold(spark):
    assert jaccard_join.drop_near_duplicates(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        SimilarityRule(threshold=0)


def test_query_matches_duckdb_reference(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW documents AS FROM '{medium_dir}/documents.parquet'"
        )
        expected = connection.sql(queries.NEAR_DUPLICATE_GROUPS_SQL).fetchall()
    assert any(doc_id != component for doc_id, _, component in expected)
    assert sorted_rows(queries.near_duplicate_groups(spark, medium_dir)) == sorted_rows(
        expected
    )
