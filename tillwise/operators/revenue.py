"""Revenue and margin breakdowns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hour,
    isnotnull,
    isnull,
    lit,
    nullif,
    zeroifnull,
)

from tillwise.functions.aggregates import any_row_matches, value_if, total
from tillwise.functions.money import allocate_cents, mean_amount, to_amount, to_cents
from tillwise.functions.ratios import percent, grand_total, rounded_ratio
from tillwise.operators.attach import BASKET_KEY
from tillwise.operators.receipts import basket_type, revenue_by_role


def revenue_mix(receipts: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row with anchor, add-on and restaurant revenue.

    ``pct_from_addons`` is a fraction of goods revenue, while ``avg_basket_value`` divides total
    revenue, including restaurant revenue, by the number of receipts.
    """
    totals = receipts.agg(
        F.sum("anchor_cents").alias("anchor"),
        F.sum("addon_cents").alias("addon"),
        count("receipt_id").alias("receipts"),
    ).withColumn("restaurant", orders.agg(F.sum(to_cents("basket_value"))).scalar())
    goods_cents = col("anchor") + col("addon")
    total_cents = goods_cents + col("restaurant")
    return totals.select(
        to_amount("anchor").alias("anchor_revenue"),
        to_amount("addon").alias("addon_revenue"),
        to_amount("restaurant").alias("restaurant_revenue"),
        to_amount(total_cents).alias("total_revenue"),
        rounded_ratio("addon", goods_cents, 3).alias("pct_from_addons"),
        mean_amount(total_cents, "receipts").alias("avg_basket_value"),
    )


def daily_revenue(lines: DataFrame) -> DataFrame:
    """Return anchor and add-on revenue per date."""
    return _role_revenue(lines, "date").drop("line_count").orderBy("date")


def hourly_revenue(lines: DataFrame) -> DataFrame:
    """Return line counts and anchor and add-on revenue per store, date and hour.

    Supports streaming input.
    """
    lines_with_hour = lines.filter(isnotnull("ts")).withColumn(
        "hour_of_day", hour("ts")
    )
    return _role_revenue(lines_with_hour, "store_id", "date", "hour_of_day")


def margin_contribution(lines: DataFrame) -> DataFrame:
    """Return margin, revenue and share of total margin per size class."""
    class_totals = lines.groupBy("size_class").agg(
        F.sum("margin_cents").alias("margin"), F.sum("revenue_cents").alias("revenue")
    )
    return class_totals.select(
        "size_class",
        to_amount("margin").alias("total_margin"),
        to_amount("revenue").alias("total_revenue"),
        percent("margin", grand_total("margin")).alias("pct_of_total_margin"),
    )


def anchor_halo_margin(lines: DataFrame) -> DataFrame:
    """Return each anchor product's own margin and the add-on margin attributed to it.

    A receipt's add-on margin is split evenly among its distinct anchor products, so every cent is
    allocated once. Each receipt is first aggregated to one row per anchor product plus one for all
    its add-ons, so window partitions are bounded by the catalog size.
    """
    receipt_window = Window.partitionBy("receipt_id").orderBy("product_id")
    full_window = receipt_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    addon_cents = zeroifnull(
        F.sum(value_if(isnull("product_id"), "cents")).over(full_window)
    )
    anchor_count = count("product_id")
    anchor_margins = (
        lines.filter(isnotnull("receipt_id") & (col("is_anchor") | col("is_addon")))
        .groupBy("receipt_id", value_if("is_anchor", "product_id").alias("product_id"))
        .agg(total("margin_cents").alias("cents"))
        .withColumns(
            {
                "addons": addon_cents,
                "parts": anchor_count.over(full_window),
                "place": anchor_count.over(receipt_window),
            }
        )
        .filter(isnotnull("product_id"))
    )
    own_cents = F.sum("cents")
    halo_cents = F.sum(allocate_cents("addons", "parts", "place"))
    return anchor_margins.groupBy("product_id").agg(
        count("*").alias("receipts"),
        to_amount(own_cents).alias("own_margin"),
        to_amount(halo_cents).alias("addon_margin"),
        to_amount(own_cents + halo_cents).alias("total_margin"),
        mean_amount(halo_cents, count("*")).alias("addon_margin_per_receipt"),
    )


def basket_type_comparison(receipts: DataFrame) -> DataFrame:
    """Compare mean value and mean distinct product count of anchor and non-anchor baskets.

    Lines with a null receipt_id are treated as a single non-anchor basket.
    """
    return receipts.groupBy(
        basket_type(col("has_anchor") & isnotnull("receipt_id"))
    ).agg(
        count("*").alias("num_baskets"),
        mean_amount(F.sum("value_cents"), count("value_cents")).alias(
            "avg_basket_value"
        ),
        rounded_ratio(F.sum("distinct_products"), count("*"), 1).alias(
            "avg_item_count"
        ),
    )


def revenue_per_receipt(lines: DataFrame, per_line: bool = True) -> DataFrame:
    """Compare average revenue of all receipts and anchor receipts per date with an anchor basket.

    Each anchor basket contributes its entire receipt. To match the dashboard's definition,
    ``anchor_receipts`` counts those receipts' lines, so ``revenue_per_anchor_customer`` is
    actually revenue per line. Pass ``per_line=False`` to count baskets instead.
    """
    receipt_days = (
        lines.groupBy(*BASKET_KEY)
        .agg(
            any_row_matches("is_anchor").alias("is_basket"),
            count("*").alias("lines"),
            F.sum("revenue_cents").alias("cents"),
        )
        .groupBy("receipt_id", "date")
        .agg(
            count_if(col("is_basket") & isnotnull("receipt_id")).alias("baskets"),
            F.sum("lines").alias("lines"),
            F.sum("cents").alias("cents"),
        )
    )
    receipt_window = Window.partitionBy("receipt_id")
    basket_count = nullif(col("baskets"), lit(0))
    weighted = receipt_days.withColumns(
        {
            "anchor_cents": basket_count * F.sum("cents").over(receipt_window),
            "anchor_count": basket_count
            * (F.sum("lines").over(receipt_window) if per_line else 1),
        }
    )
    anchor_count = F.sum("anchor_count")
    receipt_count = count("receipt_id")
    daily = weighted.groupBy("date").agg(
        mean_amount(F.sum("cents"), receipt_count).alias("revenue_per_receipt"),
        mean_amount(F.sum("anchor_cents"), anchor_count).alias(
            "revenue_per_anchor_customer"
        ),
        anchor_count.alias("anchor_receipts"),
        receipt_count.alias("total_receipts"),
    )
    return daily.filter(isnotnull("date") & isnotnull("anchor_receipts")).orderBy(
        "date"
    )


def _role_revenue(lines: DataFrame, *keys: str) -> DataFrame:
    totals = lines.groupBy(*keys).agg(
        count("*").alias("line_count"), *revenue_by_role()
    )
    return totals.select(
        *keys,
        "line_count",
        to_amount("anchor_cents").alias("anchor_revenue"),
        to_amount("addon_cents").alias("addon_revenue"),
    )
