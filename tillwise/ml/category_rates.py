"""Observed purchase rates of the add-on categories, and recommendations based on them.

``labels`` is the output of :func:`.features.addon_labels`. No model is involved.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    get,
    grouping,
    posexplode,
    sort_array,
    struct,
    when,
)

from tillwise.functions.aggregates import named_map
from tillwise.functions.ratios import ratio
from tillwise.ml.evaluation import evaluate, count_by_score, top_lift
from tillwise.ml.features import category_label_name
from tillwise.rules import ADDON_CATEGORIES, ANCHOR_FAMILIES


def count_by_family_and_category(
    labels: DataFrame, categories: Sequence[str] = ADDON_CATEGORIES
) -> DataFrame:
    """Return ``receipts``, ``holding_receipts`` and ``rate`` per anchor family and category.

    ``holding_receipts`` counts receipts with the category; ``place`` is its index in ``categories``.
    """
    category_counts = named_map(
        {category: F.sum(category_label_name(category)) for category in categories}
    )
    exploded_counts = posexplode("holding").alias(
        "place", "category", "holding_receipts"
    )
    return (
        labels.groupBy("anchor_family")
        .agg(count("*").alias("receipts"), category_counts.alias("holding"))
        .select("anchor_family", "receipts", exploded_counts)
        .withColumn("rate", ratio("holding_receipts", "receipts"))
    )


def category_prevalence(
    labels: DataFrame, categories: Sequence[str] = ADDON_CATEGORIES
) -> DataFrame:
    """Return each category's purchase rate overall and per family, distinguished by ``scope``."""
    receipt_count = F.sum("receipts")
    purchase_count = F.sum("holding_receipts")
    scope = when(grouping("anchor_family") == 1, "overall").otherwise("family")
    return (
        count_by_family_and_category(labels, categories)
        .groupingSets(
            [["category"], ["category", "anchor_family"]], "category", "anchor_family"
        )
        .agg(
            scope.alias("scope"),
            receipt_count.alias("receipts"),
            purchase_count.alias("holding_receipts"),
            ratio(purchase_count, receipt_count).alias("rate"),
        )
        .select(
            "category", "scope", "anchor_family", "receipts", "holding_receipts", "rate"
        )
    )


def attachment_profile(
    labels: DataFrame, family: str, categories: Sequence[str] = ADDON_CATEGORIES
) -> DataFrame:
    """Return receipt counts and the attach rate per category for one anchor family."""
    counts = count_by_family_and_category(
        labels.filter(col("anchor_family") == family), categories
    )
    return counts.select("category", "receipts", "holding_receipts", "rate")


def addon_recommendations(
    labels: DataFrame,
    k: int = 3,
    families: Sequence[str] = ANCHOR_FAMILIES,
    categories: Sequence[str] = ADDON_CATEGORIES,
) -> DataFrame:
    """Return each anchor family's ``k`` most purchased categories as ``top_1, top_1_rate``, etc."""
    sort_key = struct(-col("holding_receipts"), "place", "category", "rate")
    ranked = (
        count_by_family_and_category(
            labels.filter(col("anchor_family").isin(*families)), categories
        )
        .groupBy("anchor_family")
        .agg(sort_array(collect_list(sort_key)).alias("ranking"))
    )
    columns = {}
    for idx in range(k):
        columns[f"top_{idx + 1}"] = get("ranking", idx)["category"]
        columns[f"top_{idx + 1}_rate"] = get("ranking", idx)["rate"]
    return ranked.withColumns(columns).drop("ranking")


def recommendation_report(recommendations: DataFrame) -> DataFrame:
    """Format the top three recommendations for display, with rates as percentages and fractions."""
    first_rate, second_rate, third_rate = (
        F.round(f"top_{rank}_rate", 3) for rank in (1, 2, 3)
    )
    return recommendations.select(
        "anchor_family",
        col("top_1").alias("top_recommendation"),
        F.round(first_rate * 100, 1).alias("attach_rate_pct"),
        col("top_2").alias("second_recommendation"),
        F.round(second_rate * 100, 1).alias("second_rate_pct"),
        col("top_3").alias("third_recommendation"),
        F.round(third_rate * 100, 1).alias("third_rate_pct"),
        first_rate.alias("top_attach_rate"),
        second_rate.alias("second_attach_rate"),
        third_rate.alias("third_attach_rate"),
    )


def select_next_offers(
    receipts: DataFrame, k: int = 3, categories: Sequence[str] = ADDON_CATEGORIES
) -> DataFrame:
    """Select the highest-ranked recommended category not already on each receipt.

    Input rows need the :func:`.features.build_category_flags` and :func:`addon_recommendations`
    columns. ``offer`` is null if the receipt contains all ``k`` categories, or if its anchor family
    has no recommendations.
    """
    category_flags = named_map(
        {category: col(category_label_name(category)) for category in categories}
    )

    def offer_if_not_purchased(rank: int) -> Column:
        category = col(f"top_{rank}")
        rate = col(f"top_{rank}_rate")
        offer = struct(category.alias("offer"), rate.alias("offer_rate"))
        return when(category_flags[category] == 0, offer)

    best_offer = coalesce(*map(offer_if_not_purchased, range(1, k + 1)))
    return receipts.withColumn("best", best_offer).select(
        "receipt_id", "anchor_family", "best.*"
    )


def category_rate_evaluation(
    labels: DataFrame, categories: Sequence[str] = ADDON_CATEGORIES
) -> DataFrame:
    """Evaluate the anchor family's observed purchase rate as a predictor of each category.

    On these receipts, this is an upper bound for any model that uses only the anchor family.
    """
    counts = count_by_family_and_category(labels, categories)
    score_counts = count_by_score(
        counts, "rate", "holding_receipts", ["category"], size="receipts"
    )
    positives = col("tp") + col("fn")
    negatives = col("tn") + col("fp")
    baseline_rate = ratio(positives, positives + negatives)
    return evaluate(score_counts, ["category"]).select(
        "category",
        baseline_rate.alias("baseline_rate"),
        "auc",
        "threshold",
        col("top_cases").alias("top_receipts"),
        top_lift("top_rate", baseline_rate).alias("lift"),
    )
