"""Market basket analysis: product pairs, frequent itemsets, bundle rules and affinity groups.

In this module, a basket is the set of distinct products on a receipt. All counts are exact, and
large baskets are never truncated.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_remove,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    isnotnull,
    lit,
    posexplode,
    size,
    sort_array,
)

from tillwise.functions.ratios import lift, ratio
from tillwise.operators.components import symmetrize_edges, connected_components
from tillwise.operators.joins import skew_safe_lookup
from tillwise.operators.lines import product_roles
from tillwise.operators.pairs import (
    intersect_products,
    frequent_pairs,
    count_baskets_by_side,
    two_sided_baskets,
)
from tillwise.sources.workspace import materialize


@dataclass(frozen=True)
class ProductBaskets:
    """Baskets prepared for frequent itemset mining.

    ``rows`` is a materialized table of sorted ``items`` with infrequent products pruned.
    ``total`` is the total basket count, and ``threshold`` is the minimum support count.
    """

    rows: DataFrame
    total: int
    threshold: int

    def product_counts(self) -> DataFrame:
        """Count ``baskets`` per ``product_id``."""
        items = self.rows.select(explode("items").alias("product_id"))
        return items.groupBy("product_id").agg(count("*").alias("baskets"))

    def pairs(self) -> DataFrame:
        """Return the frequent pairs as ``left, right, baskets``, where ``left < right``."""
        sides = self.rows.select(
            col("items").alias("lefts"), col("items").alias("rights")
        )
        return frequent_pairs(sides, col("left") < col("right"), self.threshold)


def product_baskets(
    receipt_lines: DataFrame, min_support: Fraction, min_baskets: int = 3
) -> ProductBaskets:
    """Prepare baskets for mining itemsets that meet both ``min_baskets`` and ``min_support``.

    Products on fewer lines than the threshold cannot be frequent and are pruned up front. This caps
    a basket at (mean lines per basket) / ``min_support`` products, regardless of data volume.
    """
    valid_lines = receipt_lines.filter(
        isnotnull("receipt_id") & isnotnull("product_id")
    )
    total_baskets = valid_lines.select("receipt_id").distinct().count()
    threshold = max(min_baskets, math.ceil(total_baskets * min_support))
    frequent_products = (
        valid_lines.groupBy("product_id").count().filter(col("count") >= threshold)
    )
    baskets = (
        valid_lines.join(
            materialize(frequent_products, "sellers"), "product_id", "semi"
        )
        .groupBy("receipt_id")
        .agg(sort_array(collect_set("product_id")).alias("items"))
    )
    return ProductBaskets(
        materialize(baskets.select("items"), "product-baskets"),
        total_baskets,
        threshold,
    )


def mine_itemsets(baskets: ProductBaskets) -> DataFrame:
    """Return the sorted ``items`` and ``baskets`` count of each frequent itemset of size 2 or more.

    Each pass extends itemsets by one product. A projected basket is a frequent ``prefix`` and the
    ``tail`` of higher product IDs that follow it. Tails are pruned to products that are frequent
    with the prefix, and duplicate rows are aggregated into a ``weight``, so the data shrinks
    quickly and the subsets of a large basket are never enumerated.
    """
    pairs = baskets.pairs().select(array("left"), "right", "baskets")
    levels = [materialize(pairs.toDF("prefix", "item", "baskets"), "itemsets")]
    initial_projection = baskets.rows.select(
        array().cast("array<bigint>").alias("prefix"),
        col("items").alias("tail"),
        lit(1).alias("weight"),
    )
    projected = _extend_prefixes(initial_projection)
    while True:
        pruned = materialize(_trim_tails(projected, levels[-1]), "projected-baskets")
        if pruned.isEmpty():
            break
        projected = _extend_prefixes(pruned)
        level = (
            projected.select("prefix", explode("tail").alias("item"), "weight")
            .groupBy("prefix", "item")
            .agg(F.sum("weight").alias("baskets"))
            .filter(col("baskets") >= baskets.threshold)
        )
        levels.append(materialize(level, "itemsets"))
    itemsets = reduce(DataFrame.unionByName, levels)
    return itemsets.select(
        array_append("prefix", col("item")).alias("items"), "baskets"
    )


def frequent_itemsets(baskets: ProductBaskets) -> DataFrame:
    """Return every frequent itemset of two or more products, with its support."""
    return mine_itemsets(baskets).select(
        _id_list("items").alias("product_ids"),
        size("items").alias("set_size"),
        "baskets",
        ratio("baskets", lit(baskets.total)).alias("support"),
    )


def bundle_rules(
    baskets: ProductBaskets, products: DataFrame, min_confidence: float = 0.1
) -> DataFrame:
    """Mine association rules with an anchor in the antecedent and an add-on as the consequent."""
    itemsets = materialize(mine_itemsets(baskets), "itemsets")
    product_counts = baskets.product_counts()
    support_counts = itemsets.unionByName(
        product_counts.select(array("product_id").alias("items"), "baskets")
    )
    anchor_flag = col("is_anchor").cast("int")
    other_anchors = F.sum(anchor_flag).over(Window.partitionBy("items")) - anchor_flag
    rules = (
        itemsets.withColumn("product_id", explode("items"))
        .join(product_roles(products), "product_id")
        .withColumn("other_anchors", other_anchors)
        .filter(col("is_addon") & (col("other_anchors") > 0))
        .withColumn("given", array_remove("items", col("product_id")))
        .join(support_counts.toDF("given", "given_baskets"), "given")
        .join(product_counts.toDF("product_id", "addon_baskets"), "product_id")
    )
    return rules.select(
        _id_list("given").alias("antecedent"),
        col("product_id").alias("addon_product_id"),
        "baskets",
        ratio("baskets", "given_baskets").alias("confidence"),
        lift("baskets", "given_baskets", "addon_baskets", lit(baskets.total)).alias(
            "lift"
        ),
    ).filter(col("confidence") >= min_confidence)


def affinity_groups(baskets: ProductBaskets, min_overlap: float = 0.1) -> DataFrame:
    """Group products into connected components, each identified by its smallest product ID.

    An edge is a frequent pair that covers at least ``min_overlap`` of each product's baskets. Only
    products retained by :func:`product_baskets` can have edges, so neither node degree nor
    component size grows with data volume.
    """
    product_counts = baskets.product_counts()
    strong_pairs = (
        baskets.pairs()
        .join(product_counts.toDF("left", "left_baskets"), "left")
        .join(product_counts.toDF("right", "right_baskets"), "right")
        .filter(
            ratio("baskets", greatest("left_baskets", "right_baskets")) >= min_overlap
        )
    )
    edges = materialize(strong_pairs.select("left", "right"), "product-links")
    degrees = symmetrize_edges(edges).groupBy("node").agg(count("*").alias("links"))
    return (
        connected_components(edges)
        .join(degrees, "node")
        .select(
            col("node").alias("product_id"),
            col("component").alias("group_id"),
            count("*").over(Window.partitionBy("component")).alias("group_size"),
            "links",
        )
    )


def product_pair_lift(lines: DataFrame, min_receipts: int = 3) -> DataFrame:
    """Compute confidence and lift for (anchor, add-on) product pairs.

    The baseline uses all receipts in ``lines``, so callers should not filter out unknown products.
    """
    baskets = two_sided_baskets(lines, col("is_anchor"), col("is_addon"))
    total_receipts = baskets.agg(count("*")).scalar()
    return (
        frequent_pairs(baskets, col("left") != col("right"), min_receipts)
        .join(count_baskets_by_side(baskets, "left"), "left")
        .join(count_baskets_by_side(baskets, "right"), "right")
        .select(
            col("left").alias("anchor_product_id"),
            col("right").alias("addon_product_id"),
            col("baskets").alias("pair_receipts"),
            col("left_baskets").alias("anchor_receipts"),
            col("right_baskets").alias("addon_receipts"),
            ratio("baskets", "left_baskets").alias("confidence"),
            lift("baskets", "left_baskets", "right_baskets", total_receipts).alias(
                "lift"
            ),
        )
    )


def _extend_prefixes(projected: DataFrame) -> DataFrame:
    """Extend the prefix with each tail product, using the products after it as the new tail."""
    exploded = projected.select("*", posexplode("tail").alias("place", "item"))
    return exploded.filter(col("place") + 1 < size("tail")).select(
        array_append("prefix", col("item")).alias("prefix"),
        F.slice("tail", col("place") + 2, size("tail")).alias("tail"),
        "weight",
    )


def _trim_tails(projected: DataFrame, level: DataFrame) -> DataFrame:
    """Prune each tail to the frequent extensions of its prefix. A larger itemset needs at least two.

    Spark greatly underestimates the size of the projected baskets, so an outer join is used to
    prevent them from being broadcast.
    """
    extensions = level.groupBy("prefix").agg(
        sort_array(collect_list("item")).alias("frequent")
    )
    return (
        skew_safe_lookup(projected.filter(size("tail") > 1), extensions, ["prefix"])
        .withColumn("tail", intersect_products("tail", "frequent"))
        .filter(size("tail") > 1)
        .groupBy("prefix", "tail")
        .agg(F.sum("weight").alias("weight"))
    )


def _id_list(items_col: str) -> Column:
    return array_join(col(items_col).cast("array<string>"), ",")
