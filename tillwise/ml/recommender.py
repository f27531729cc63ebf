"""Personalized add-on recommendations from association rules and member purchase history.

A product's score for a member is its popularity (the share of members who have bought it) plus the
confidence of every rule that recommends it from a product the member has already purchased.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    row_number,
    sequence,
    size,
    struct,
    transform,
)

from tillwise.functions.aggregates import value_if
from tillwise.functions.clock import to_calendar_date
from tillwise.functions.ratios import ratio
from tillwise.operators.joins import skew_safe_lookup
from tillwise.operators.lines import product_roles
from tillwise.operators.ordering import with_rank
from tillwise.operators.pairs import (
    frequent_pairs,
    count_baskets_by_side,
    two_sided_baskets,
)
from tillwise.sources.workspace import materialize

# Sum confidences as fixed-point integers so that scores do not depend on row order.
_SCORE_SCALE = 1_000_000


def member_purchases(
    receipt_lines: DataFrame, products: DataFrame, members: DataFrame
) -> DataFrame:
    """Return members' dated, positive-quantity lines for known products, with ``is_addon``."""
    valid_lines = receipt_lines.filter((col("qty") > 0) & isnotnull("ts"))
    matched_lines = valid_lines.join(product_roles(products), "product_id")
    return skew_safe_lookup(matched_lines, members, ["loyalty_id"], "semi").select(
        "loyalty_id",
        "receipt_id",
        "product_id",
        "is_addon",
        to_calendar_date("ts").alias("date"),
    )


def mine_association_rules(
    history: DataFrame, min_baskets: int = 3, min_confidence: float = 0.05
) -> DataFrame:
    """Mine pairwise association rules from ``owned_id`` to an add-on ``product_id``.

    ``confidence`` is the share of baskets with ``owned_id`` that also contain ``product_id``.
    """
    baskets = two_sided_baskets(history, lit(True), col("is_addon"))
    return (
        frequent_pairs(baskets, col("left") != col("right"), min_baskets)
        .join(count_baskets_by_side(baskets, "left"), "left")
        .select("left", "right", ratio("baskets", "left_baskets"))
        .toDF("owned_id", "product_id", "confidence")
        .filter(col("confidence") >= min_confidence)
    )


def recommend(history: DataFrame, rules: DataFrame, k: int = 10) -> DataFrame:
    """Return each member's top ``k`` add-ons among those that only other members have bought.

    The ranking is exact even though most products are never scored. A product with no matching
    rule scores on popularity alone, so it can qualify only if its popularity rank is at most ``k``
    plus the number of add-ons the member owns. Rows per member are bounded by the catalog size,
    and are not reshuffled as long as the rules are small enough to broadcast.
    """
    owned_products = history.groupBy("loyalty_id").agg(
        collect_set("product_id").alias("owned"),
        collect_set(value_if("is_addon", "product_id")).alias("addons"),
    )
    members = materialize(owned_products, "holdings")
    candidate_lookup = materialize(
        _build_candidate_lookup(rules, _rank_by_popularity(members)), "leads"
    )

    ranks = sequence(lit(1), size("addons") + k)
    join_keys = concat(
        transform("owned", _product_join_key), transform(ranks, _rank_join_key)
    )
    # An explicit count stops AQE from coalescing partitions that are small only before the fan-out.
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    candidates = (
        members.repartition(num_partitions, "loyalty_id")
        .select("loyalty_id", inline(join_keys))
        .join(candidate_lookup, ["cue", "cue_is_place"])
        .groupBy("loyalty_id", "product_id")
        .agg(
            (F.sum("points") / _SCORE_SCALE + F.max("popularity")).alias("score"),
            bool_or(isnull("points")).alias("is_owned"),
        )
        .filter(~col("is_owned"))
    )
    rank_window = Window.partitionBy("loyalty_id").orderBy(desc("score"), "product_id")
    ranked = candidates.withColumn("position", row_number().over(rank_window))
    return ranked.filter(col("position") <= k).select(
        "loyalty_id", "position", "product_id", "score"
    )


def backtest(purchases: DataFrame, cutoff: dt.date, k: int = 10) -> DataFrame:
    """Recommend from purchases before ``cutoff`` and flag the hits as ``bought_later``."""
    purchases = materialize(purchases, "purchases")
    history = purchases.filter(col("date") < cutoff)
    holdout = (
        purchases.filter((col("date") >= cutoff) & col("is_addon"))
        .groupBy("loyalty_id")
        .agg(collect_set("product_id").alias("later"))
    )
    is_hit = coalesce(array_contains("later", col("product_id")), lit(False))
    recommendations = recommend(history, mine_association_rules(history), k).join(
        holdout, "loyalty_id", "left"
    )
    return recommendations.withColumn("bought_later", is_hit).drop("later")


def _rank_by_popularity(members: DataFrame) -> DataFrame:
    """Rank add-ons by buyer count. ``popularity`` is the share of members who bought each one."""
    buyer_counts = (
        members.select(explode("addons").alias("product_id"))
        .groupBy("product_id")
        .count()
    )
    popularity = ratio("count", members.agg(count("*")).scalar()).alias("popularity")
    return with_rank(buyer_counts, [desc("count"), "product_id"]).select(
        "product_id", "rank", popularity
    )


def _build_candidate_lookup(rules: DataFrame, ranked_addons: DataFrame) -> DataFrame:
    """Build a lookup from join keys to candidate products and score contributions (``points``).

    A product key maps to the consequents of its rules, and to itself with null points so that
    owned products are excluded. A rank key maps to the product with that popularity rank.
    """
    scaled_confidence = (col("confidence") * _SCORE_SCALE).cast("bigint")
    by_rule = rules.join(ranked_addons, "product_id").select(
        _product_join_key(col("owned_id")).alias("cue"),
        scaled_confidence.alias("points"),
        *ranked_addons.columns,
    )
    exclusions = ranked_addons.select(
        _product_join_key(col("product_id")), lit(None), "*"
    )
    by_rank = ranked_addons.select(_rank_join_key(col("rank")), lit(0), "*")
    return (
        by_rule.union(exclusions)
        .union(by_rank)
        .select("cue.*", "product_id", "points", "popularity")
    )


def _product_join_key(product_id: Column) -> Column:
    return struct(product_id.alias("cue"), lit(False).alias("cue_is_place"))


def _rank_join_key(place: Column) -> Column:
    return struct(place.cast("bigint").alias("cue"), lit(True).alias("cue_is_place"))
