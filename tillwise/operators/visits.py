"""Sessionize till scans and restaurant orders into visits per loyalty card and store.

Customer-day data shows whether a shopper also used the restaurant. Visits additionally capture the
order of events and the duration of the stay.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    greatest,
    isnotnull,
    isnull,
    lag,
    least,
    when,
)

from tillwise.functions.aggregates import any_row_matches, total
from tillwise.functions.clock import to_clock_seconds
from tillwise.functions.money import mean_amount, to_cents
from tillwise.functions.ratios import percent, grand_total, rounded_ratio

# Session timeout: a longer gap between consecutive events starts a new visit.
VISIT_GAP_MINUTES = 180

_VISITOR_KEY = ["loyalty_id", "store_id"]


def sessionize_visits(
    lines: DataFrame, orders: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES
) -> DataFrame:
    """Return one row per visit, with times in clock seconds and spend in cents.

    Events are pre-aggregated into time slots too short to contain a session timeout. This happens
    before the window sort, so even the guest card (a hot key) has only a few rows per store and day.
    """
    gap_seconds = gap_minutes * 60
    scan_events = lines.select(
        *_VISITOR_KEY,
        col("second").alias("first_scan"),
        col("second").alias("last_scan"),
        col("is_anchor").alias("has_anchor"),
        col("revenue_cents").alias("shop_cents"),
    )
    meal_events = orders.select(
        *_VISITOR_KEY,
        to_clock_seconds("ts").alias("first_meal"),
        to_clock_seconds("ts").alias("last_meal"),
        to_cents("basket_value").alias("meal_cents"),
    )
    slots = (
        scan_events.unionByName(meal_events, allowMissingColumns=True)
        .withColumn("slot", floor(_visit_start() / (gap_seconds + 1)))
        .filter(isnotnull("loyalty_id") & isnotnull("store_id") & isnotnull("slot"))
        .groupBy(*_VISITOR_KEY, "slot")
        .agg(*_visit_aggregates())
    )
    visitor_window = Window.partitionBy(_VISITOR_KEY).orderBy("slot")
    return (
        slots.withColumn(
            "pause", _visit_start() - lag(_visit_end()).over(visitor_window)
        )
        .withColumn("visit", count_if(col("pause") > gap_seconds).over(visitor_window))
        .groupBy(*_VISITOR_KEY, "visit")
        .agg(*_visit_aggregates())
    )


def visit_journeys(visits: DataFrame) -> DataFrame:
    """Aggregate visit count, duration and spend by anchor purchase and timing of the first meal."""
    first_meal = col("first_meal")
    journey = (
        when(first_meal.isNull(), "Shop Only")
        .when(isnull("first_scan"), "Meal Only")
        .when(first_meal < col("first_scan"), "Meal First")
        .when(first_meal < col("last_scan"), "Meal Between")
        .otherwise("Meal After")
    )
    visit_count = count("*")
    journeys = visits.groupBy(journey.alias("journey"), "has_anchor").agg(
        visit_count.alias("visits"),
        rounded_ratio(F.sum(_visit_end() - _visit_start()), visit_count * 60, 1).alias(
            "avg_minutes"
        ),
        mean_amount(F.sum("shop_cents"), visit_count).alias("avg_shop_value"),
        mean_amount(F.sum("meal_cents"), visit_count).alias("avg_restaurant_value"),
    )
    return journeys.withColumn(
        "pct_of_visits", percent("visits", grand_total("visits"))
    )


def _visit_start() -> Column:
    return least("first_scan", "first_meal")


def _visit_end() -> Column:
    return greatest("last_scan", "last_meal")


def _visit_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll up events into slots and slots into visits."""
    agg_funcs = {
        "first_scan": F.min,
        "last_scan": F.max,
        "first_meal": F.min,
        "last_meal": F.max,
        "has_anchor": any_row_matches,
        "shop_cents": total,
        "meal_cents": total,
    }
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
