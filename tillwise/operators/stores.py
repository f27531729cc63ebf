"""Comparisons between stores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    percentile_approx,
    size,
    sqrt,
    unix_date,
    when,
    zeroifnull,
)

from tillwise.functions.aggregates import any_row_matches, named_map
from tillwise.functions.clock import to_calendar_date, to_week_start
from tillwise.functions.money import to_amount
from tillwise.functions.ratios import ratio
from tillwise.operators.joins import skew_safe_lookup
from tillwise.operators.receipts import basket_type
from tillwise.operators.restaurant import CUSTOMER_DAY_KEY
from tillwise.rules import ADDON_CATEGORIES


def store_scorecard(
    receipts: DataFrame, attached: DataFrame, dining_days: DataFrame
) -> DataFrame:
    """Compute attach, impulse and restaurant rates and add-on revenue share per store and week.

    The rates are fractions of anchor receipts. A receipt that spans multiple stores, cards or
    timestamps is assigned the minimum of each.
    """
    enriched_receipts = (
        receipts.filter(isnotnull("receipt_id"))
        .filter(isnotnull("store_id") & isnotnull("checkout_ts"))
        .withColumn("date", to_calendar_date("checkout_ts"))
        .join(attached.withColumn("attached", lit(True)), "receipt_id", "left")
    )

    def anchor_share(condition: Column) -> Column:
        return ratio(count_if(col("has_anchor") & condition), count_if("has_anchor"))

    addon_cents = F.sum("addon_cents")
    return (
        skew_safe_lookup(enriched_receipts, dining_days, CUSTOMER_DAY_KEY)
        .groupBy("store_id", to_week_start("date").alias("week"))
        .agg(
            count("*").alias("receipts"),
            count_if("has_anchor").alias("anchor_receipts"),
            anchor_share(col("attached")).alias("attach_rate"),
            anchor_share(size("impulse_families") > 0).alias("impulse_rate"),
            anchor_share(isnotnull("order_rows")).alias("restaurant_rate"),
            ratio(addon_cents, F.sum("anchor_cents") + addon_cents).alias(
                "addon_revenue_share"
            ),
        )
    )


def attach_rate_alerts(
    receipts: DataFrame,
    attached: DataFrame,
    baseline_days: int = 28,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Build a control chart of each store's daily attach rate against the prior ``baseline_days``.

    ``z_score`` comes from a two-proportion z-test, so a low-volume store needs a larger change to
    trigger an alert. ``alert`` is "drop" or "surge" when the absolute z-score is at least
    ``z_threshold``, and null otherwise.
    """
    daily_counts = (
        receipts.dropna(subset=["receipt_id", "store_id", "anchor_ts"])
        .join(attached.withColumn("attached", lit(True)), "receipt_id", "left")
        .groupBy("store_id", to_calendar_date("anchor_ts").alias("date"))
        .agg(count("*").alias("anchor_receipts"), count("attached").alias("hits"))
    )
    store_window = Window.partitionBy("store_id").orderBy(unix_date("date"))
    baseline_window = store_window.rangeBetween(-baseline_days, -1)
    sample_size = col("anchor_receipts")
    hits = col("hits")
    baseline_size = F.sum(sample_size).over(baseline_window)
    baseline_hits = F.sum(hits).over(baseline_window)
    rate = ratio(hits, sample_size)
    baseline_rate = ratio(baseline_hits, baseline_size)
    pooled_rate = ratio(hits + baseline_hits, sample_size + baseline_size)
    standard_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / sample_size + 1 / baseline_size)
    )
    control_chart = daily_counts.select(
        "store_id",
        "date",
        sample_size,
        rate.alias("attach_rate"),
        zeroifnull(baseline_size).alias("baseline_receipts"),
        baseline_rate.alias("baseline_rate"),
        ratio(rate - baseline_rate, standard_error).alias("z_score"),
    )
    z = col("z_score")
    return control_chart.withColumn(
        "alert", when(z <= -z_threshold, "drop").when(z >= z_threshold, "surge")
    )


def category_benchmark(
    receipts: DataFrame, categories: Sequence[str] = ADDON_CATEGORIES
) -> DataFrame:
    """Compare actual and expected counts of anchor receipts with each add-on category, per store.

    Add-on sales depend on the anchor mix: table sales drive chair sales, for example. Expected
    counts therefore use the chain-wide rate for receipts with the same anchor families. A
    ``selling_index`` below 1 marks a category in which the store underperforms.
    """
    category_counts = {
        name: count_if(array_contains("addon_families", name)) for name in categories
    }
    counts_by_mix = (
        receipts.filter(
            col("has_anchor") & isnotnull("receipt_id") & isnotnull("store_id")
        )
        .groupBy("store_id", "anchor_families")
        .agg(
            count("*").alias("receipts"),
            named_map(category_counts).alias("by_category"),
        )
        .select("*", explode("by_category").alias("category", "holders"))
    )
    chain_window = Window.partitionBy("anchor_families", "category")
    chain_rate = ratio(
        F.sum("holders").over(chain_window), F.sum("receipts").over(chain_window)
    )
    return (
        counts_by_mix.withColumn("expected", col("receipts") * chain_rate)
        .groupBy("store_id", "category")
        .agg(
            F.sum("receipts").alias("anchor_receipts"),
            F.sum("holders").alias("holding_receipts"),
            F.sum("expected").alias("expected_receipts"),
        )
        .withColumn("selling_index", ratio("holding_receipts", "expected_receipts"))
    )


def basket_value_quantiles(
    lines: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 2000
) -> DataFrame:
    """Compute approximate basket value percentiles (``p50`` etc.) per store and basket type.

    Each result is an actual basket value, with a relative rank error of at most ``1 / accuracy``.
    """
    baskets = (
        lines.filter(isnotnull("receipt_id") & isnotnull("store_id"))
        .groupBy("receipt_id", "store_id")
        .agg(
            any_row_matches("is_anchor").alias("has_anchor"),
            F.sum("revenue_cents").alias("cents"),
        )
        .filter(isnotnull("cents"))
    )
    quantiles = baskets.groupBy("store_id", basket_type(col("has_anchor"))).agg(
        count("*").alias("num_baskets"),
        percentile_approx("cents", [p / 100 for p in percentiles], accuracy).alias(
            "cents"
        ),
    )
    percentile_cols = {
        f"p{p}": to_amount(col("cents")[i]) for i, p in enumerate(percentiles)
    }
    return quantiles.withColumns(percentile_cols).drop("cents")
