"""Sales metrics for checkout-zone (impulse) products. Lines are classified by family alone."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    hour,
    isnotnull,
    lit,
    size,
)

from tillwise.functions.aggregates import any_row_matches, value_if, total
from tillwise.functions.ratios import percent, grand_total, rounded_ratio
from tillwise.rules import IMPULSE_FAMILIES


def impulse_attach_rates(receipts: DataFrame) -> DataFrame:
    """Compute the share of anchor receipts that contain each impulse family.

    Anchor lines with a null receipt_id count as a single receipt with no impulse families.
    """
    anchor_receipts = receipts.filter("has_anchor").select(
        value_if(isnotnull("receipt_id"), "impulse_families").alias("impulse_families"),
        lit(1).alias("anchors"),
    )
    rates = _compute_family_rates(anchor_receipts).orderBy(
        desc("impulse_receipts"), "family"
    )
    return rates.toDF(
        "impulse_category",
        "receipts_with_impulse",
        "total_anchor_receipts",
        "attach_rate_pct",
    )


def impulse_by_hour(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Compute impulse attach rates by the hour of the anchor purchase.

    The numerator counts receipts. The denominator counts distinct anchor timestamps per receipt.
    """
    anchor_hours = (
        lines.filter(col("is_anchor") & isnotnull("ts"))
        .groupBy("receipt_id", hour("ts").alias("hour_of_day"))
        .agg(count_distinct("ts").alias("anchors"))
    )
    hourly_receipts = anchor_hours.join(receipts, "receipt_id", "left")
    return _compute_family_rates(hourly_receipts, "hour_of_day").orderBy(
        "hour_of_day", "family"
    )


def impulse_items_per_basket(
    lines: DataFrame, families: Sequence[str] = IMPULSE_FAMILIES
) -> DataFrame:
    """Compute the mean number of same-day impulse lines per anchor receipt for each date."""
    receipt_days = lines.groupBy("receipt_id", "date").agg(
        any_row_matches("is_anchor").alias("has_anchor"),
        count_if(col("family").isin(*families)).alias("items"),
    )
    receipt_count = count("receipt_id")
    item_count = total(value_if(isnotnull("receipt_id") & isnotnull("date"), "items"))
    return (
        receipt_days.filter("has_anchor")
        .groupBy("date")
        .agg(
            receipt_count.alias("anchor_receipts"),
            item_count.alias("total_impulse_items"),
            rounded_ratio(item_count, receipt_count, 2).alias("avg_impulse_per_basket"),
        )
        .orderBy("date")
    )


def basket_diversity(receipts: DataFrame, min_families: int = 1) -> DataFrame:
    """Compute the distribution of baskets by number of product families."""
    return (
        receipts.groupBy(size("families").cast("bigint").alias("family_count"))
        .agg(count("*").alias("num_baskets"))
        .filter(col("family_count") >= min_families)
        .withColumn(
            "pct_of_baskets", percent("num_baskets", grand_total("num_baskets"))
        )
        .orderBy("family_count")
    )


def top_impulse_items(
    receipt_lines: DataFrame,
    products: DataFrame,
    families: Sequence[str] = IMPULSE_FAMILIES,
    k: int = 20,
) -> DataFrame:
    """Return the top ``k`` impulse products by units sold, with or without an anchor.

    Sales are aggregated by product_id alone to keep catalog string columns out of the shuffle.
    """
    catalog = products.filter(col("family").isin(*families))
    sales = (
        receipt_lines.join(catalog, "product_id", "semi")
        .groupBy("product_id")
        .agg(
            F.sum("qty").alias("units"), count_distinct("receipt_id").alias("receipts")
        )
    )
    items = (
        sales.join(catalog, "product_id")
        .groupBy("family", "product_id", "sku", "price")
        .agg(
            F.sum("units").alias("total_qty_sold"),
            F.max("receipts").alias("times_purchased"),
        )
    )
    tiebreakers = map(asc_nulls_last, ("product_id", "family", "sku", "price"))
    return items.orderBy(desc_nulls_last("total_qty_sold"), *tiebreakers).limit(k)


def _compute_family_rates(anchor_receipts: DataFrame, *keys: str) -> DataFrame:
    """Compute the rows containing each family as a percentage of total ``anchors``, per key."""
    return (
        anchor_receipts.groupBy(*keys, "impulse_families")
        .agg(count("*").alias("rows"), F.sum("anchors").alias("anchors"))
        .withColumn("anchor_count", F.sum("anchors").over(Window.partitionBy(*keys)))
        .withColumn("family", explode("impulse_families"))
        .groupBy(*keys, "family")
        .agg(
            F.sum("rows").alias("impulse_receipts"),
            F.max("anchor_count").alias("anchor_count"),
        )
        .withColumn("attach_rate_pct", percent("impulse_receipts", "anchor_count"))
    )
