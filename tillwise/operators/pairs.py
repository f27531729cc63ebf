"""Exact co-occurrence counts for product pairs that meet a minimum support threshold.

Household baskets have few products, so their pairs are expanded without repartitioning. A trade
basket may contain much of the catalog, so it is never expanded into all of its pairs. Instead, it
is pruned to the candidates that can still reach the threshold and spread across tasks by product.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_union,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    isnotnull,
    least,
    size,
    when,
)

from tillwise.functions import ColumnOrName
from tillwise.functions.aggregates import value_if
from tillwise.sources.workspace import materialize

# Maximum number of products per side in a short basket. Affects performance only, not results.
MAX_SHORT_BASKET_SIZE = 32


def two_sided_baskets(lines: DataFrame, is_left: Column, is_right: Column) -> DataFrame:
    """Materialize the distinct left-side and right-side products of each receipt."""
    receipts = (
        lines.filter(isnotnull("receipt_id"))
        .groupBy("receipt_id")
        .agg(
            collect_set(value_if(is_left, "product_id")).alias("lefts"),
            collect_set(value_if(is_right, "product_id")).alias("rights"),
        )
    )
    return materialize(receipts.drop("receipt_id"), "two-sided-baskets")


def intersect_products(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Return the intersection of two arrays. The result is sorted if both inputs are.

    Spark builds a hash set from the second array for every row, so the shorter one is passed there.
    """
    swapped = when(size(first) < size(second), array_intersect(second, first))
    return swapped.otherwise(array_intersect(first, second))


def count_baskets_by_side(baskets: DataFrame, side: str) -> DataFrame:
    """Count baskets per product on one side: ``left, left_baskets`` or ``right, right_baskets``."""
    products = baskets.select(explode(f"{side}s").alias(side))
    return products.groupBy(side).agg(count("*").alias(f"{side}_baskets"))


def frequent_pairs(
    baskets: DataFrame,
    pair_filter: Column,
    threshold: int,
    max_short_size: int = MAX_SHORT_BASKET_SIZE,
) -> DataFrame:
    """Return ``left, right, baskets`` for pairs that occur in at least ``threshold`` baskets.

    ``baskets`` has two arrays of distinct products, ``lefts`` and ``rights``, and is read several
    times, so it should be materialized. ``pair_filter`` is a predicate on ``left`` and ``right``.
    """
    is_short = greatest(size("lefts"), size("rights")) <= max_short_size
    short_counts = materialize(
        _count_pairs(_explode_lefts(baskets.filter(is_short)), pair_filter),
        "short-pairs",
    )
    candidates = _prune_pair_candidates(
        baskets.filter(~is_short), short_counts, threshold
    )
    return (
        short_counts.unionByName(
            _count_pairs(candidates.repartition("left", F.hash("rights")), pair_filter)
        )
        .groupBy("left", "right")
        .agg(F.sum("baskets").alias("baskets"))
        .filter(col("baskets") >= threshold)
    )


def _prune_pair_candidates(
    long_baskets: DataFrame, short_counts: DataFrame, threshold: int
) -> DataFrame:
    """Return each ``left`` of each long basket with the ``rights`` that could form a frequent pair.

    A pair's support in long baskets cannot exceed that of either product. So either both products
    are frequent in long baskets alone (``staples``), or short baskets must cover the shortfall
    (``helped``). Array sizes are bounded by the number of products the baskets were filtered to.
    """
    products = long_baskets.select(
        explode(array_union("lefts", "rights")).alias("product")
    )
    support = products.groupBy("product").count()
    frequent_products = (
        support.filter(col("count") >= threshold).agg(collect_list("product")).scalar()
    )
    left_support = support.toDF("left", "left_reach")
    right_support = support.toDF("right", "right_reach")
    shortfall = threshold - least("left_reach", "right_reach")
    borderline_candidates = (
        short_counts.join(left_support, "left")
        .join(right_support, "right")
        .filter(shortfall.between(1, col("baskets")))
        .groupBy("left")
        .agg(collect_list("right").alias("helped"))
    )
    candidate_lookup = materialize(
        left_support.join(borderline_candidates, "left", "left"), "partners"
    )
    candidate_arrays = array(
        value_if(col("left_reach") >= threshold, "staples"),
        intersect_products("rights", "helped"),
    )
    # Spark's size estimate ignores the explode. An outer join prevents broadcasting the baskets.
    return (
        _explode_lefts(
            long_baskets.withColumn(
                "staples", intersect_products("rights", frequent_products)
            )
        )
        .join(candidate_lookup, "left", "left")
        .select("left", flatten(array_compact(candidate_arrays)).alias("rights"))
    )


def _explode_lefts(baskets: DataFrame) -> DataFrame:
    return baskets.withColumn("left", explode("lefts")).drop("lefts")


def _count_pairs(df: DataFrame, pair_filter: Column) -> DataFrame:
    pairs = df.select("left", explode("rights").alias("right")).filter(pair_filter)
    return pairs.groupBy("left", "right").agg(count("*").alias("baskets"))
