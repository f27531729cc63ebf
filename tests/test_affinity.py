"""Test frequent pairs, itemsets and connected components against brute-force results."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import col, lit, sequence

from tests.support import make_df, physical_plan, sorted_rows
from tillwise.operators import affinity
from tillwise.operators.components import connected_components
from tillwise.operators.pairs import frequent_pairs
from tillwise.sources.literals import create_literal_df
from tillwise.sources.workspace import materialize


def random_baskets(seed, num_products, sizes):
    rng = random.Random(seed)
    return [sorted(rng.sample(range(num_products), size)) for size in sizes]


def make_product_baskets(spark, baskets, min_support=Fraction(0)):
    lines = [
        (n, 1, None, None, item) for n, basket in enumerate(baskets) for item in basket
    ]
    return affinity.product_baskets(make_df(spark, "receipt_lines", lines), min_support)


@pytest.mark.parametrize("short_basket, threshold", [(0, 3), (5, 1), (5, 4), (100, 4)])
def test_pair_counts_are_independent_of_basket_size_cutoff(
    spark, short_basket, threshold
):
    baskets = random_baskets(1, 40, [1, 2, 3, 4, 5] * 20 + [12, 15, 20, 25, 30, 40])
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    baskets_df = create_literal_df(
        spark, list(zip(baskets, baskets)), "lefts array<bigint>, rights array<bigint>"
    )
    pairs = frequent_pairs(
        baskets_df, col("left") < col("right"), threshold, short_basket
    )
    assert sorted_rows(pairs) == sorted(
        (*pair, n) for pair, n in counts.items() if n >= threshold
    )


def test_long_baskets_are_never_broadcast(spark):
    catalog = sequence(col("id"), lit(99))
    baskets = materialize(
        spark.range(3).select(catalog, catalog).toDF("lefts", "rights"), "long"
    )
    pairs = frequent_pairs(baskets, col("left") < col("right"), threshold=3)
    assert len(pairs.collect()) == 98 * 97 / 2
    assert "BuildLeft" not in physical_plan(pairs)


def test_mines_itemsets_of_every_size(spark):
    baskets = random_baskets(2, 12, [1, 2, 3, 5, 8] * 8 + [11, 12])
    counts = Counter(
        subset
        for basket in baskets
        for n in range(2, 13)
        for subset in combinations(basket, n)
    )
    itemsets = affinity.mine_itemsets(
        make_product_baskets(spark, baskets, Fraction(1, 12))
    ).collect()
    assert sorted((tuple(items), n) for items, n in itemsets) == sorted(
        (items, n) for items, n in counts.items() if n * 12 >= len(baskets)
    )
    assert max(len(items) for items, _ in itemsets) >= 6


def test_full_catalog_baskets_count_toward_support(spark):
    catalog = list(range(3000))
    triples = [catalog[start : start + 3] for start in range(0, len(catalog), 3)]
    itemsets = affinity.frequent_itemsets(
        make_product_baskets(spark, [catalog, catalog, *triples])
    )
    assert sorted_rows(itemsets.groupBy("set_size", "baskets").count()) == [
        (2, 3, 3000),
        (3, 3, 1000),
    ]


def test_connected_components_handles_long_chains(spark):
    rng = random.Random(3)
    chain = rng.sample(range(1000, 1400), 400)
    edges = [*pairwise(chain), *(rng.sample(range(-100, 100), 2) for _ in range(110))]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    actual = connected_components(create_literal_df(spark, edges, "a bigint, b bigint"))
    assert sorted_rows(actual) == sorted(
        (node, min(component)) for node, component in components.items()
    )
