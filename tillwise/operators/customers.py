"""Customer-level cross-sell metrics. Rows are always aggregated by loyalty card before joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    expr,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lag,
    lit,
    struct,
    unix_date,
    when,
)

from tillwise.functions.aggregates import (
    any_row_matches,
    collect_distinct_names,
    value_if,
    total,
)
from tillwise.functions.clock import to_week_start
from tillwise.functions.money import mean_amount, to_amount, to_cents
from tillwise.functions.ratios import ratio
from tillwise.operators.ordering import compute_ntile_edges
from tillwise.operators.receipts import revenue_by_role
from tillwise.operators.restaurant import restaurant_day
from tillwise.sources.workspace import materialize

# Segment rules over RFM scores from 1 to 5. A member is assigned the first matching segment.
VALUE_SEGMENTS = {
    "Champion": "recency_score >= 4 AND frequency_score >= 4 AND revenue_score >= 4",
    "At Risk": "recency_score <= 2 AND revenue_score >= 4",
    "Lapsed": "recency_score <= 2",
    "Promising": "recency_score >= 4 AND frequency_score <= 2",
    "Regular": "true",
}


def customer_profile(
    lines: DataFrame, members: DataFrame, orders: DataFrame
) -> DataFrame:
    """Build one row per member summarising their store purchases and restaurant spend."""
    store_totals = (
        lines.groupBy("loyalty_id", "receipt_id")
        .agg(
            any_row_matches("is_anchor").alias("anchor"),
            F.max("date").alias("date"),
            *revenue_by_role(),
        )
        .groupBy("loyalty_id")
        .agg(
            count("receipt_id").alias("receipts"),
            count(value_if("anchor", "receipt_id")).alias("anchor_receipts"),
            to_amount(F.sum("anchor_cents")).alias("anchor_revenue"),
            to_amount(F.sum("addon_cents")).alias("addon_revenue"),
            F.max("date").alias("last_purchase_date"),
        )
    )
    restaurant_totals = (
        restaurant_day(orders)
        .groupBy("loyalty_id")
        .agg(
            count_distinct("date").alias("restaurant_days"),
            to_amount(F.sum(to_cents("basket_value"))).alias("restaurant_revenue"),
        )
    )
    top_addon_families = (
        lines.filter(col("is_addon") & isnotnull("family"))
        .groupBy("loyalty_id", "family")
        .count()
        .groupBy("loyalty_id")
        .agg(F.min(struct(-col("count"), "family"))["family"].alias("top_addon_family"))
    )
    profile = members.select("loyalty_id")
    for summary in (store_totals, restaurant_totals, top_addon_families):
        profile = profile.join(summary, "loyalty_id", "left")
    total_cols = [
        "receipts",
        "anchor_receipts",
        "anchor_revenue",
        "addon_revenue",
        "restaurant_days",
        "restaurant_revenue",
    ]
    return profile.fillna(0, total_cols).select(
        "loyalty_id", *total_cols, "last_purchase_date", "top_addon_family"
    )


def follow_up_addons(lines: DataFrame, days: int = 30) -> DataFrame:
    """Count the customers who return for add-ons and sum their spend, per anchor family.

    Follow-ups are add-on lines dated 1 to ``days`` days after the customer's first anchor of that
    family. The join inputs are pre-aggregated to one row per card and family, and one row per card
    and date.
    """
    valid_lines = lines.filter(isnotnull("loyalty_id") & isnotnull("ts"))
    first_anchors = (
        valid_lines.filter("is_anchor")
        .groupBy(
            col("loyalty_id").alias("customer"), col("family").alias("anchor_family")
        )
        .agg(F.min("date").alias("bought"))
    )
    addon_visits = (
        valid_lines.filter("is_addon")
        .groupBy("loyalty_id", "date")
        .agg(total("revenue_cents").alias("cents"))
    )
    is_follow_up = datediff("date", "bought").between(1, days)
    customer_spend = (
        first_anchors.join(
            addon_visits, (col("customer") == col("loyalty_id")) & is_follow_up, "left"
        )
        .groupBy("customer", "anchor_family")
        .agg(F.sum("cents").alias("cents"))
    )
    return customer_spend.groupBy("anchor_family").agg(
        count("*").alias("customers"),
        count("cents").alias("returning_customers"),
        ratio(count("cents"), count("*")).alias("return_rate"),
        to_amount(total("cents")).alias("follow_up_revenue"),
    )


def assign_rfm_segments(profiles: DataFrame) -> DataFrame:
    """Score and segment shoppers from :func:`customer_profile` by recency, frequency and revenue.

    Each score is the member's exact quintile among members with a purchase, with 5 the best. Tied
    values get the same score.
    """
    rfm_metrics = {
        "recency": unix_date("last_purchase_date"),
        "frequency": col("receipts"),
        "revenue": to_cents("anchor_revenue") + to_cents("addon_revenue"),
    }
    profile_cols = ["loyalty_id", "last_purchase_date", "receipts"]
    shoppers = profiles.filter(isnotnull("last_purchase_date")).withColumns(rfm_metrics)
    shoppers = materialize(shoppers.select(*profile_cols, *rfm_metrics), "shoppers")
    quintile_edges = compute_ntile_edges(shoppers, list(rfm_metrics), tiles=5)

    def score_metric(name: str) -> Column:
        threshold_flags = (
            (col(name) >= edge).cast("int") for edge in quintile_edges[name]
        )
        return sum(threshold_flags, lit(1)).alias(f"{name}_score")

    scored = shoppers.select(
        *profile_cols,
        to_amount("revenue").alias("revenue"),
        *map(score_metric, rfm_metrics),
    )
    segments = (
        when(expr(condition), name) for name, condition in VALUE_SEGMENTS.items()
    )
    return scored.withColumn("segment", coalesce(*segments))


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by the week of their first anchor purchase.

    Each row has the week's active customer count and the cumulative add-on revenue per cohort
    member through that week. Weeks with no active customers are omitted.
    """
    cohort_week = F.min(value_if("anchor", "week")).over(
        Window.partitionBy("loyalty_id")
    )
    week_offset = (datediff("week", "cohort_week") / 7).cast("int")
    weekly_activity = (
        lines.filter(isnotnull("loyalty_id") & isnotnull("ts"))
        .groupBy("loyalty_id", to_week_start("date").alias("week"))
        .agg(any_row_matches("is_anchor").alias("anchor"), *revenue_by_role())
        .withColumn("cohort_week", cohort_week)
        .filter(week_offset >= 0)
        .groupBy("cohort_week", week_offset.alias("weeks_later"))
        .agg(count("*").alias("active_customers"), F.sum("addon_cents").alias("cents"))
    )
    cohort_window = Window.partitionBy("cohort_week").orderBy("weeks_later")
    cohort_size = first("active_customers").over(cohort_window)
    return weekly_activity.select(
        "cohort_week",
        "weeks_later",
        cohort_size.alias("cohort_customers"),
        "active_customers",
        ratio("active_customers", cohort_size).alias("retention_rate"),
        mean_amount(F.sum("cents").over(cohort_window), cohort_size).alias(
            "addon_revenue_per_customer"
        ),
    )


def next_visit_families(
    lines: DataFrame, families: Sequence[str] | None = None
) -> DataFrame:
    """Summarise, per anchor family, the families bought on the customer's next shopping day.

    ``return_visits`` counts all those next visits, and ``visits`` counts the ones that include
    ``next_family``. Passing the catalog's ``families`` makes the aggregation cheaper.
    """
    customer_days = (
        lines.filter(isnotnull("loyalty_id") & isnotnull("ts"))
        .groupBy("loyalty_id", "date")
        .agg(
            collect_distinct_names(value_if("is_anchor", "family"), families).alias(
                "anchors"
            ),
            collect_distinct_names("family", families).alias("bought"),
        )
    )
    customer_window = Window.partitionBy("loyalty_id").orderBy("date")
    lag_cols = {
        "anchors": lag("anchors").over(customer_window),
        "days": datediff("date", lag("date").over(customer_window)),
    }
    # Append a null sentinel to each visit's families; its group gives the total visit count.
    counts = (
        customer_days.withColumns(lag_cols)
        .withColumn("anchor_family", explode("anchors"))
        .withColumn("next_family", explode(array_append("bought", None)))
        .groupBy("anchor_family", "next_family")
        .agg(count("*").alias("visits"), avg("days").alias("avg_days_later"))
    )
    return_visits = F.max("visits").over(Window.partitionBy("anchor_family"))
    shares = counts.withColumns(
        {"return_visits": return_visits, "share": ratio("visits", return_visits)}
    )
    return shares.filter(isnotnull("next_family"))


def customer_reach(lines: DataFrame, precision: int = 15) -> DataFrame:
    """Estimate distinct anchor customers per family and week; a null week marks the overall total.

    Overall totals merge the weekly HyperLogLog sketches, so the lines are scanned once. A sketch
    has ``2 ** precision`` buckets; the default has a standard error of about 0.6%.
    """
    weekly_sketches = (
        lines.filter("is_anchor")
        .filter(isnotnull("family") & isnotnull("loyalty_id") & isnotnull("ts"))
        .groupBy(
            col("family").alias("anchor_family"), to_week_start("date").alias("week")
        )
        .agg(
            count("*").alias("lines"),
            hll_sketch_agg("loyalty_id", precision).alias("sketch"),
        )
    )
    grouping_sets = [["anchor_family", "week"], ["anchor_family"]]
    return weekly_sketches.groupingSets(grouping_sets, "anchor_family", "week").agg(
        F.sum("lines").alias("anchor_lines"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_customers"),
    )
