"""Cross-sell reports: lift between anchors and add-ons, and attach rate trends.

``metrics`` is the output of :func:`.metrics.attach_metrics`, and ``lifts`` is the output of
:func:`.metrics.addon_lift`.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    asc,
    asc_nulls_last,
    avg,
    col,
    count,
    current_date,
    date_sub,
    desc,
    desc_nulls_last,
    explode,
    isnotnull,
    isnull,
    lit,
    row_number,
    when,
)

from tillwise.functions.aggregates import value_if
from tillwise.functions.clock import to_week_start
from tillwise.functions.ratios import lift, percent, grand_total


def cross_sell_matrix(receipts: DataFrame) -> DataFrame:
    """Compute lift between anchor and add-on families, using receipt counts for both rates.

    The baseline covers all of ``receipts``, so build it from lines that keep unknown products.
    A null sentinel appended to both family arrays means "any family", so one aggregation yields
    the cell counts, both marginal totals and the grand total.
    """
    pair_counts = (
        receipts.filter(isnotnull("receipt_id"))
        .withColumn("anchor_family", explode(array_append("anchor_families", None)))
        .withColumn("addon_family", explode(array_append("addon_families", None)))
        .groupBy("anchor_family", "addon_family")
        .agg(count("*").alias("addon_receipts"))
    )
    any_anchor = isnull("anchor_family")
    any_addon = isnull("addon_family")

    def get_marginal_total(is_total_row: Column, *keys: str) -> Column:
        return F.max(value_if(is_total_row, "addon_receipts")).over(
            Window.partitionBy(*keys)
        )

    matrix = pair_counts.withColumns(
        {
            "receipts": get_marginal_total(any_anchor & any_addon),
            "anchor_count": get_marginal_total(any_addon, "anchor_family"),
            "addon_count": get_marginal_total(any_anchor, "addon_family"),
        }
    )
    report = matrix.filter(~any_anchor & ~any_addon).select(
        "anchor_family",
        "addon_family",
        "addon_receipts",
        "anchor_count",
        percent("addon_receipts", "anchor_count").alias("attach_rate_pct"),
        percent("addon_count", "receipts").alias("baseline_rate_pct"),
        F.round(
            lift("addon_receipts", "anchor_count", "addon_count", "receipts"), 2
        ).alias("lift"),
    )
    return report.orderBy("anchor_family", desc("lift"), "addon_family")


def top_addons_per_anchor(lifts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` add-on products by lift for each anchor family, rounded for display."""
    rank = row_number().over(
        Window.partitionBy("anchor_family").orderBy(_order_by_lift_desc())
    )
    top_k = lifts.withColumn("place", rank).filter(col("place") <= k)
    return top_k.orderBy("anchor_family", "place").select(
        "anchor_family",
        "addon_family",
        "product_id",
        # Round twice: lift is a product of two quotients, so floating-point error can put an
        # exact half just below the rounding boundary.
        F.round(F.round("lift", 10), 2).alias("lift"),
        percent("addon_receipts", "anchor_receipts").alias("attach_rate_pct"),
    )


def top_addons_for_anchor(lifts: DataFrame, family: str, k: int = 10) -> DataFrame:
    """Return one anchor family's top ``k`` add-ons with unrounded lift and its input shares."""
    top_k = (
        lifts.filter(col("anchor_family") == family)
        .orderBy(_order_by_lift_desc())
        .limit(k)
    )
    return top_k.select(
        "addon_family", "product_id", "lift", "p_addon_given_anchor", "p_addon"
    )


def attach_rate_by_family(metrics: DataFrame) -> DataFrame:
    """Compute each anchor family's attach rate, pooled over all dates."""
    anchor_count = F.sum("anchor_receipts")
    attached_count = F.sum("attached_receipts")
    family_rates = metrics.groupBy("anchor_family").agg(
        anchor_count.alias("total_anchor_receipts"),
        attached_count.alias("total_attached_receipts"),
        percent(attached_count, anchor_count).alias("overall_attach_rate_pct"),
    )
    return family_rates.orderBy(desc("overall_attach_rate_pct"), "anchor_family")


def attach_trend(
    metrics: DataFrame, as_of: dt.date | None = None, days: int = 30
) -> DataFrame:
    """Return daily attach rates from ``days`` days before ``as_of`` (default: today) onwards."""
    start_date = date_sub(lit(as_of) if as_of else current_date(), days)
    recent = metrics.filter(col("date") >= start_date).orderBy("date", "anchor_family")
    return recent.select(
        "date",
        "anchor_family",
        "attach_rate",
        _daily_attach_percent().alias("attach_rate_pct"),
    )


def weekly_attach_trend(metrics: DataFrame) -> DataFrame:
    """Compute the unweighted mean of the trend chart's daily percentages per family and week."""
    return (
        metrics.filter(isnotnull("date"))
        .groupBy("anchor_family", to_week_start("date").alias("week"))
        .agg(avg(_daily_attach_percent()).alias("avg_attach_rate_pct"))
        .orderBy("anchor_family", "week")
    )


def underperforming_anchors(metrics: DataFrame) -> DataFrame:
    """Compare each family's mean daily attach rate with the mean over all families and days.

    Days are not weighted by receipt count. Rates are summed as decimals and the means are rounded
    to 12 places, so that equal means compare as equal regardless of row order.
    """
    family_totals = metrics.groupBy("anchor_family").agg(
        F.sum(col("attach_rate").cast("decimal(19,18)")).alias("rates"),
        count("*").alias("days"),
    )
    means = family_totals.select(
        "anchor_family",
        F.round(col("rates") / col("days"), 12).alias("own"),
        F.round(grand_total("rates") / grand_total("days"), 12).alias("overall"),
    )
    family_mean = col("own")
    overall_mean = col("overall")
    return means.orderBy(family_mean, "anchor_family").select(
        "anchor_family",
        F.round(family_mean * 100, 1).cast("double").alias("attach_rate_pct"),
        F.round(overall_mean * 100, 1).cast("double").alias("avg_attach_rate_pct"),
        when(family_mean < overall_mean, "Below Average")
        .otherwise("Above Average")
        .alias("performance"),
    )


def _order_by_lift_desc() -> list[Column]:
    return [desc_nulls_last("lift"), asc("product_id"), asc_nulls_last("addon_family")]


def _daily_attach_percent() -> Column:
    return percent("attached_receipts", "anchor_receipts")
