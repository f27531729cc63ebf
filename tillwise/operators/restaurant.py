"""Restaurant conversion and revenue attribution for anchor purchases.

Orders are joined to purchases on loyalty card and date only, regardless of store. The guest card
is a hot key on both sides, so receipts are never joined directly to orders. At least one side is
first aggregated to one row per customer-day.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    hour,
    inline,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    split,
    struct,
    trim,
    when,
    window,
)

from tillwise.functions.aggregates import named_map, value_if, total
from tillwise.functions.clock import (
    to_clock_seconds,
    to_calendar_date,
    truncate_to_second,
)
from tillwise.functions.money import mean_amount, to_amount, to_cents
from tillwise.functions.ratios import percent, ratio
from tillwise.operators.joins import skew_safe_lookup
from tillwise.sources.workspace import materialize

CUSTOMER_DAY_KEY = ["loyalty_id", "date"]
_IS_CUSTOMER_DAY = "loyalty_id IS NOT NULL AND date IS NOT NULL"


def restaurant_day(orders: DataFrame) -> DataFrame:
    """Return each order row with its calendar date."""
    return orders.select(
        "loyalty_id", to_calendar_date("ts").alias("date"), "order_id", "basket_value"
    )


def dining_days(dated_orders: DataFrame) -> DataFrame:
    """Aggregate orders per customer-day into a row count, priced row count and total cents."""
    cents = to_cents("basket_value")
    return (
        dated_orders.filter(_IS_CUSTOMER_DAY)
        .groupBy(CUSTOMER_DAY_KEY)
        .agg(
            count("*").alias("order_rows"),
            count(cents).alias("priced_rows"),
            F.sum(cents).alias("order_cents"),
        )
    )


def shopping_days(anchors: DataFrame) -> DataFrame:
    """Count the rows in ``anchors`` per customer-day."""
    return (
        anchors.filter(_IS_CUSTOMER_DAY)
        .groupBy(CUSTOMER_DAY_KEY)
        .agg(count("*").alias("anchors"))
    )


def customer_day_conversion(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each anchor customer-day with its restaurant order totals. Supports streaming inputs.

    The inputs are unioned and aggregated rather than joined, so either may arrive first and the
    state is one row per customer-day.
    """
    shopping = lines.filter("is_anchor").select(
        *CUSTOMER_DAY_KEY, lit(True).alias("shopping")
    )
    dining = restaurant_day(orders).withColumn("shopping", lit(False))
    customer_days = (
        shopping.unionByName(dining, allowMissingColumns=True)
        .filter(_IS_CUSTOMER_DAY)
        .groupBy(CUSTOMER_DAY_KEY)
        .agg(
            bool_or("shopping").alias("shopped"),
            count_if(~col("shopping")).alias("order_rows"),
            to_amount(total(to_cents("basket_value"))).alias("restaurant_value"),
        )
    )
    converted = (col("order_rows") > 0).cast("int")
    return (
        customer_days.filter("shopped")
        .drop("shopped")
        .withColumn("converted", converted)
    )


def overall_conversion(anchors: DataFrame, dining_days: DataFrame) -> DataFrame:
    """Return one row with the share of anchor customer-days that include a restaurant order."""
    anchor_days = count("*")
    converted_days = count("order_rows")
    return (
        shopping_days(anchors)
        .join(dining_days, CUSTOMER_DAY_KEY, "left")
        .agg(
            anchor_days.alias("anchor_customer_days"),
            converted_days.alias("restaurant_customer_days"),
            percent(converted_days, anchor_days).alias("conversion_rate_pct"),
        )
    )


def conversion_by_family(
    lines: DataFrame, dining_days: DataFrame, baskets: DataFrame | None = None
) -> DataFrame:
    """Compute the restaurant conversion rate per anchor family.

    A receipt's customer-days count toward each of its anchor families. They are read from the
    anchor ``baskets`` if provided, and from the anchor lines otherwise.
    """
    anchors = lines.filter(col("is_anchor") & isnotnull("receipt_id"))
    # Wrap the family in a struct so that collect_set does not drop nulls.
    family = struct(col("family").alias("anchor_family"))
    receipts = anchors.groupBy("receipt_id").agg(collect_set(family).alias("families"))
    customer_days = (
        skew_safe_lookup(
            anchors if baskets is None else baskets, receipts, ["receipt_id"], "inner"
        )
        .select(*CUSTOMER_DAY_KEY, explode("families").alias("family"))
        .groupBy(CUSTOMER_DAY_KEY)
        .agg(collect_set("family").alias("families"))
    )
    anchor_days = count_if(expr(_IS_CUSTOMER_DAY))
    converted_days = count("order_rows")
    return (
        customer_days.join(dining_days, CUSTOMER_DAY_KEY, "left")
        .select("*", inline("families"))
        .groupBy("anchor_family")
        .agg(
            anchor_days.alias("anchor_customers"),
            converted_days.alias("restaurant_customers"),
            percent(converted_days, anchor_days).alias("conversion_rate_pct"),
        )
        .orderBy(desc("conversion_rate_pct"), "anchor_family")
    )


def conversion_trend(conversion: DataFrame) -> DataFrame:
    """Format :func:`.metrics.restaurant_conversion` as percentages for the trend chart."""
    return conversion.orderBy("date").select(
        "date",
        percent("restaurant_customers", "anchor_customers").alias(
            "conversion_rate_pct"
        ),
        "anchor_customers",
        "restaurant_customers",
        F.round("restaurant_value", 2).alias("total_restaurant_revenue"),
    )


def conversion_series(conversion: DataFrame) -> DataFrame:
    """Return :func:`.metrics.restaurant_conversion` as an unrounded time series."""
    return conversion.select(
        "date", "restaurant_conversion", "restaurant_value"
    ).orderBy("date")


def anchor_restaurant_revenue(
    baskets: DataFrame, dated_orders: DataFrame, once_per_order: bool = False
) -> DataFrame:
    """Return one row of restaurant revenue attributed to anchor baskets on the same customer-day.

    An order is attributed to each of that day's baskets, unless ``once_per_order`` is set.
    """
    attributed = skew_safe_lookup(
        dated_orders, shopping_days(baskets), CUSTOMER_DAY_KEY, "inner"
    )
    # Use decimal because the guest card's baskets times its orders can overflow a 64-bit sum.
    weight = (lit(1) if once_per_order else col("anchors")).cast("decimal(18,0)")
    cents = to_cents("basket_value")
    revenue = F.sum(cents * weight)
    total_weight = F.sum(value_if(cents.isNotNull(), weight))
    return attributed.agg(
        to_amount(revenue).alias("total_restaurant_revenue"),
        count_distinct("order_id").alias("total_orders"),
        mean_amount(revenue, total_weight).alias("avg_order_value"),
    )


def spend_by_customer_type(anchors: DataFrame, orders: DataFrame) -> DataFrame:
    """Compare restaurant spend between customers who bought an anchor on any day and all others."""
    cents = to_cents("basket_value")
    customer_spend = orders.groupBy("loyalty_id").agg(
        count("*").alias("rows"),
        count(cents).alias("priced"),
        F.sum(cents).alias("cents"),
    )
    anchor_customers = (
        anchors.select("loyalty_id").distinct().withColumn("shopped", lit(True))
    )
    customer_type = when(col("shopped"), "Anchor Customer").otherwise("Non-Anchor")
    return (
        customer_spend.join(anchor_customers, "loyalty_id", "left")
        .groupBy(customer_type.alias("customer_type"))
        .agg(
            F.sum("rows").alias("num_orders"),
            mean_amount(F.sum("cents"), F.sum("priced")).alias("avg_order_value"),
            to_amount(F.sum("cents")).alias("total_revenue"),
        )
    )


def restaurant_by_hour(orders: DataFrame) -> DataFrame:
    """Return the order row count and mean order value by hour of day."""
    cents = to_cents("basket_value")
    hourly = orders.groupBy(hour("ts").alias("hour_of_day")).agg(
        count("*").alias("num_orders"),
        mean_amount(F.sum(cents), count(cents)).alias("avg_order_value"),
    )
    return hourly.orderBy("hour_of_day")


def checkout_to_restaurant_gap(
    receipts: DataFrame,
    baskets: DataFrame,
    orders: DataFrame,
    edges: Sequence[int] = (30, 60, 120, 180),
) -> DataFrame:
    """Build a histogram of the time from an anchor checkout to the customer's same-day orders.

    Checkout time is a receipt's first scan, so build ``receipts`` from lines that include unknown
    products.

    Every pair of an anchor receipt and an order row within a customer-day is bucketed by its gap,
    rounded to whole minutes. Pairs are counted without a many-to-many join: each customer-day is
    aggregated to at most one row per second, and range windows give each checkout the cumulative
    order count at every bucket's upper bound.
    """
    visits = (
        baskets.select("receipt_id", *CUSTOMER_DAY_KEY)
        .filter(_IS_CUSTOMER_DAY)
        .distinct()
    )
    first_scans = receipts.select("receipt_id", col("first_scan_ts").alias("ts"))
    checkouts = skew_safe_lookup(visits, first_scans, ["receipt_id"], "inner")
    dated_orders = orders.withColumn("date", to_calendar_date("ts")).filter(
        _IS_CUSTOMER_DAY
    )
    is_checkout = col("checkout")
    timeline = (
        checkouts.select(*CUSTOMER_DAY_KEY, "ts", lit(True).alias("checkout"))
        .unionByName(
            dated_orders.select(*CUSTOMER_DAY_KEY, "ts", lit(False).alias("checkout"))
        )
        .groupBy(*CUSTOMER_DAY_KEY, to_clock_seconds("ts").alias("second"))
        .agg(
            count_if(is_checkout).alias("checkouts"),
            count_if(~is_checkout).alias("meals"),
        )
    )

    # Half a minute rounds away from zero, so a gap of -30 seconds falls in "Before Shopping".
    upper_bounds = {"Before Shopping": -30}
    for previous_edge, edge in pairwise([-1, *edges]):
        upper_bounds[f"{previous_edge + 1}-{edge} min"] = edge * 60 + 29
    upper_bounds[f"Over {edges[-1]} min"] = Window.unboundedFollowing

    day_window = Window.partitionBy(CUSTOMER_DAY_KEY).orderBy("second")
    cumulative_orders = {
        bucket: F.sum("meals").over(
            day_window.rangeBetween(Window.unboundedPreceding, upper_bound)
        )
        for bucket, upper_bound in upper_bounds.items()
    }
    cumulative_pairs = timeline.withColumns(cumulative_orders).agg(
        *(
            total(col("checkouts") * col(bucket)).alias(bucket)
            for bucket in upper_bounds
        )
    )
    running_counts = [col(bucket) for bucket in upper_bounds]
    bucket_counts = [
        upper - lower for lower, upper in pairwise([lit(0), *running_counts])
    ]
    histogram = named_map(dict(zip(upper_bounds, bucket_counts, strict=True)))
    return (
        cumulative_pairs.select(
            explode(histogram).alias("time_bucket", "num_orders"), running_counts[-1]
        )
        .filter(col("num_orders") > 0)
        .withColumn("pct_of_orders", percent("num_orders", running_counts[-1]))
        .drop(running_counts[-1])
    )


def attribute_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Attribute each order row to the customer's latest same-day anchor line at or before it.

    Ties go to the smallest receipt_id. A hot loyalty_id can have any number of distinct timestamps
    in a day, so the as-of join runs at two grains, each with a bounded partition size: first up to
    the start of the order's second, with at most two timestamps per second of the day, and then
    within that second. The latter step has no rows if tills record only whole seconds.
    """
    anchor_lines = lines.filter(col("is_anchor") & isnotnull("receipt_id"))
    anchors = anchor_lines.select("loyalty_id", "ts", "receipt_id")
    windowed = anchors.withColumn("second", window("ts", "1 second").start)
    whole_second_anchors = windowed.filter("ts = second")
    subsecond_anchors = windowed.filter("ts > second")
    # Bitwise NOT reverses the sort order, so max_by breaks ties on the smallest receipt_id.
    latest_receipt = max_by("receipt_id", struct("ts", bitwise_not("receipt_id")))
    latest_per_second = subsecond_anchors.groupBy("loyalty_id", "second").agg(
        F.max("ts").alias("ts"), latest_receipt.alias("receipt_id")
    )

    enriched_orders = orders.withColumn("second", truncate_to_second("ts"))
    truncated_orders = enriched_orders.withColumn("ts", col("second"))
    day_matches = _latest_anchors(
        whole_second_anchors.unionByName(latest_per_second),
        truncated_orders,
        to_calendar_date("ts"),
    )
    subsecond_matches = _latest_anchors(
        subsecond_anchors,
        enriched_orders.filter("ts > second"),
        truncate_to_second("ts"),
    )
    for time_col, matches in (("second", day_matches), ("ts", subsecond_matches)):
        enriched_orders = skew_safe_lookup(
            enriched_orders,
            matches.toDF("loyalty_id", time_col, f"by_{time_col}"),
            ["loyalty_id", time_col],
        )
    attributed = enriched_orders.withColumn("anchor", coalesce("by_ts", "by_second"))
    return attributed.select("order_id", "ts", "loyalty_id", "basket_value", "anchor.*")


def menu_mix(anchors: DataFrame, orders: DataFrame) -> DataFrame:
    """Count servings of each dish for same-day anchor shoppers and for other diners."""
    dated_orders = orders.withColumn("date", to_calendar_date("ts"))
    servings = (
        skew_safe_lookup(dated_orders, shopping_days(anchors), CUSTOMER_DAY_KEY)
        .withColumn("piece", explode(split("menu_items", ";")))
        .filter(trim("piece") != "")
    )
    dishes = servings.groupBy(
        isnotnull("anchors").alias("anchor_shopper"),
        F.lower(trim("piece")).alias("dish"),
    ).agg(count("*").alias("servings"), count_distinct("order_id").alias("orders"))
    dishes = materialize(dishes, "dishes")
    is_anchor_shopper = col("anchor_shopper")
    totals = named_map(
        {
            flag: F.sum(value_if(is_anchor_shopper == flag, "servings"))
            for flag in (True, False)
        }
    )
    segment_servings = dishes.agg(totals).scalar()[is_anchor_shopper]
    return dishes.withColumn("serving_share", ratio("servings", segment_servings))


def _latest_anchors(anchors: DataFrame, orders: DataFrame, period: Column) -> DataFrame:
    """Find the customer's latest ``anchor`` as of each order ``ts``, within the same ``period``."""
    timeline = (
        anchors.select("loyalty_id", "ts", "receipt_id")
        .unionByName(orders.select("loyalty_id", "ts"), allowMissingColumns=True)
        .filter(isnotnull("loyalty_id") & isnotnull("ts"))
        .groupBy("loyalty_id", "ts")
        .agg(
            F.min("receipt_id").alias("receipt"),
            bool_or(isnull("receipt_id")).alias("ate"),
        )
    )
    as_of_window = Window.partitionBy("loyalty_id", "period").orderBy("ts")
    latest_anchor_cols = {
        "receipt_id": last("receipt", ignorenulls=True).over(as_of_window),
        "anchor_ts": F.max(value_if(isnotnull("receipt"), "ts")).over(as_of_window),
    }
    return (
        timeline.withColumn("period", period)
        .withColumns(latest_anchor_cols)
        .filter(col("ate") & isnotnull("receipt_id"))
        .select("loyalty_id", "ts", struct(*latest_anchor_cols).alias("anchor"))
    )
