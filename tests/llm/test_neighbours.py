"""Test vantage-point tree search against brute-force inner product search."""

import math

import numpy as np
import pytest

from tests.llm.corpus import read_parquet_rows, with_conflicting_columns
from tests.support import sorted_rows
from tillwise.llm.neighbours import build_index, nearest_neighbours, recall
from tillwise.llm.queries import embedding_neighbours
from tillwise.llm.vantage_tree import VantagePointTree
from tillwise.sources.literals import create_literal_df


def vectors(spark, rows):
    return create_literal_df(spark, list(rows), "vec_id long, embedding array<float>")


def brute_force_neighbours(rows, every, k):
    ids = np.array([row[0] for row in rows])
    matrix = np.array([row[1] for row in rows], float)
    neighbours = []
    for query_id, query in zip(ids[ids % every == 0], matrix[ids % every == 0]):
        scores = (matrix * query).cumsum(axis=1)[:, -1]
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        neighbours += [
            (query_id, rank, ids[i], scores[i]) for rank, i in enumerate(top_k, start=1)
        ]
    return sorted(neighbours)


def make_clustered_vectors(num_vectors, dimensions):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, dimensions))[rng.integers(12, size=num_vectors)]
    points = centres + rng.normal(0, 0.3, centres.shape)
    return (points * rng.uniform(0.8, 1.2, (num_vectors, 1))).astype(np.float32)


@pytest.mark.parametrize("ties", [False, True])
def test_unrelaxed_search_is_exact_across_shards_and_blocks(spark, ties):
    matrix = make_clustered_vectors(900, 6)
    if ties:
        matrix = np.round(matrix) + 0.5
        matrix[::3] = matrix[0]
    rows = list(zip(range(-450, 450), matrix.tolist()))
    vectors_df = vectors(spark, rows)
    index = build_index(vectors_df, shard_values=1500, leaf_size=4)
    actual = nearest_neighbours(
        index, vectors_df.filter("vec_id % 20 = 0"), 20, 1, block_values=100
    )
    assert index.count() > 3
    assert sorted_rows(actual) == brute_force_neighbours(rows, every=20, k=20)


def test_higher_relaxation_prunes_more_within_approximation_bound():
    points = make_clustered_vectors(5000, 8).astype(float)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    tree = VantagePointTree(np.arange(5000), points, leaf_size=16)
    search_cost = {}
    radius = {}
    for relaxation in (1, 2, 8):
        *_, dot_products, search_cost[relaxation] = tree.search(
            points[:100], 10, relaxation
        )
        radius[relaxation] = np.sqrt(2 - 2 * dot_products.reshape(100, 10)[:, -1])
        assert (radius[relaxation] <= relaxation * radius[1] + 1e-9).all()
    assert search_cost[8] < search_cost[2] < search_cost[1] < 100 * 5000 / 4


@pytest.mark.parametrize("dimensions", [4, 12, 64])
@pytest.mark.parametrize("spread, longest", [(0, 100), (0.5, 1)])
def test_recall_stays_high_with_unequal_vector_norms(dimensions, spread, longest):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(3000, dimensions))
    points *= rng.lognormal(0, spread, (3000, 1)) / np.linalg.norm(
        points, axis=1, keepdims=True
    )
    points[7] *= longest
    tree = VantagePointTree(np.arange(3000), points)
    queries = points[:100]
    top_k_cutoffs = np.sort(queries @ points.T)[:, -20] - 1e-9
    for relaxation, min_recall in [(1, 1), (2, 0.9)]:
        query_indices, _, dot_products, _ = tree.search(queries, 20, relaxation)
        assert (
            len(dot_products) == 2000
            and (dot_products >= top_k_cutoffs[query_indices]).mean() >= min_recall
        )


def test_invalid_vectors_are_excluded(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    valid_rows = [
        (10, [1.0, 0.0]),
        (11, [-2.0, 0.0]),
        (11, [-2.0, 0.0]),
        (12, [0.0, 2.0**100]),
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [9.0, 9.0]),
        (13, [1.0, 1.0, 1.0]),
        *valid_rows,
    ]
    vectors_df = with_conflicting_columns(vectors(spark, rows))
    index = build_index(vectors_df)
    assert sorted_rows(nearest_neighbours(index, vectors_df)) == [
        (10, 1, 12, 0.0),
        (10, 2, 11, -2.0),
        (11, 1, 12, 0.0),
        (11, 2, 10, -2.0),
        (12, 1, 10, 0.0),
        (12, 2, 11, 0.0),
    ]
    assert nearest_neighbours(index, vectors_df.limit(0)).collect() == []
    assert (
        nearest_neighbours(build_index(vectors_df.limit(0)), vectors_df).collect() == []
    )
    with pytest.raises(ValueError):
        nearest_neighbours(index, vectors_df, relaxation=0.5)


def test_query_has_exact_scores_and_high_recall(spark, medium_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_parquet_rows(medium_dir, "embeddings")
    ]
    all_neighbours = brute_force_neighbours(rows, every=20, k=len(rows))
    actual = embedding_neighbours(spark, medium_dir)
    exact = create_literal_df(
        spark, [row for row in all_neighbours if row[1] <= 20], actual.schema.toDDL()
    )
    scores = {
        (query_id, vec_id): score for query_id, _, vec_id, score in all_neighbours
    }
    assert sorted_rows(actual.select("query_id", "rank")) == sorted_rows(
        exact.select("query_id", "rank")
    )
    assert all(
        row.score == scores[row.query_id, row.vec_id] for row in actual.collect()
    )
    assert recall(actual, exact) >= 0.9
    assert recall(exact.filter("rank <= 5"), exact) == 0.25
