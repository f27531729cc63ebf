"""Add-on shelf recommendations for each anchor product, and their evaluation on later sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    row_number,
)

from tillwise.functions.ratios import ratio
from tillwise.operators.joins import skew_safe_lookup

_PAIR_KEY = ["anchor_product_id", "addon_product_id"]


def recommend_shelf_addons(pairs: DataFrame, k: int = 3) -> DataFrame:
    """Return each anchor's ``k`` most frequent add-ons from :func:`.affinity.product_pair_lift`.

    Only pairs with a lift above 1 qualify, so a best-seller must exceed its baseline purchase rate.
    """
    anchor_window = Window.partitionBy("anchor_product_id")
    position = row_number().over(
        anchor_window.orderBy(desc("pair_receipts"), "addon_product_id")
    )
    ranked = pairs.filter(col("lift") > 1).withColumn("position", position)
    return ranked.filter(col("position") <= k).select(
        *_PAIR_KEY, "position", "confidence"
    )


def evaluate_shelf_recommendations(
    recommendations: DataFrame, holdout_lines: DataFrame
) -> DataFrame:
    """Add anchor and pair receipt counts and confidence from the later sales in ``holdout_lines``.

    Regardless of its size, a receipt is only checked for the add-ons recommended for its anchors.
    ``recommendations`` is read several times, so it should be materialized.
    """

    def get_receipt_products(role: str) -> DataFrame:
        product_col = f"{role}_product_id"
        role_lines = holdout_lines.filter(col(f"is_{role}") & isnotnull("receipt_id"))
        receipt_products = role_lines.select(
            "receipt_id", col("product_id").alias(product_col)
        )
        return receipt_products.join(recommendations, product_col, "semi").distinct()

    addons_by_anchor = recommendations.groupBy("anchor_product_id").agg(
        collect_list("addon_product_id").alias("ids")
    )
    holdout_counts = (
        skew_safe_lookup(
            get_receipt_products("anchor"), addons_by_anchor, ["anchor_product_id"]
        )
        .withColumn("addon_product_id", explode("ids"))
        .join(
            get_receipt_products("addon").withColumn("held", lit(True)),
            ["receipt_id", "addon_product_id"],
            "left",
        )
        .groupBy(_PAIR_KEY)
        .agg(
            count("*").alias("later_receipts"),
            count("held").alias("later_pair_receipts"),
        )
    )
    evaluated = recommendations.join(holdout_counts, _PAIR_KEY, "left").fillna(0)
    return evaluated.withColumn(
        "later_confidence", ratio("later_pair_receipts", "later_receipts")
    )
