"""Queries for the restaurant dashboard and restaurant planning."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillwise.ml.forecast import forecast_demand
from tillwise.operators import matching, restaurant, visits
from tillwise.operators.receipts import summarize_receipts
from tillwise.plans.sales import Sales


def overall_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of all anchor customer-days that include a restaurant order."""
    sales = Sales.from_folder(spark, data_dir)
    return restaurant.overall_conversion(sales.anchor_lines, sales.dining_days)


def conversion_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily restaurant conversion percentage and revenue for anchor customers."""
    return restaurant.conversion_trend(Sales.from_folder(spark, data_dir).conversion)


def conversion_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily restaurant conversion rate as an unrounded fraction, with revenue."""
    return restaurant.conversion_series(Sales.from_folder(spark, data_dir).conversion)


def conversion_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute same-day restaurant conversion per anchor family."""
    sales = Sales.from_folder(spark, data_dir)
    return restaurant.conversion_by_family(sales.lines, sales.dining_days)


def anchor_restaurant_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate restaurant conversion uplift per family against matched non-anchor shoppers."""
    sales = Sales.from_folder(spark, data_dir)
    return matching.estimate_anchor_effect(
        sales.lines, sales.members, sales.dining_days, sales.families
    )


def anchor_restaurant_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute restaurant revenue to anchor baskets with the same customer and date."""
    sales = Sales.from_folder(spark, data_dir)
    return restaurant.anchor_restaurant_revenue(sales.baskets, sales.restaurant_day)


def restaurant_order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order to at most one anchor receipt to avoid double counting."""
    sales = Sales.from_folder(spark, data_dir)
    return restaurant.attribute_orders(sales.lines, sales.orders)


def spend_by_customer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare restaurant spend between customers who have ever bought an anchor and all others."""
    sales = Sales.from_folder(spark, data_dir)
    return restaurant.spend_by_customer_type(sales.anchor_lines, sales.orders)


def restaurant_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute restaurant order count and average order value by hour of day."""
    return restaurant.restaurant_by_hour(Sales.from_folder(spark, data_dir).orders)


def checkout_to_restaurant_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time from anchor checkout to restaurant order, for offer timing."""
    sales = Sales.from_folder(spark, data_dir)
    receipts = summarize_receipts(sales.all_lines)
    return restaurant.checkout_to_restaurant_gap(receipts, sales.baskets, sales.orders)


def visit_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize visits and spend by whether customers dine before, between or after purchases."""
    sales = Sales.from_folder(spark, data_dir)
    return visits.visit_journeys(
        visits.sessionize_visits(sales.all_lines, sales.orders)
    )


def menu_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the menu mix of same-day anchor shoppers and other diners, for offer selection."""
    sales = Sales.from_folder(spark, data_dir)
    return restaurant.menu_mix(sales.anchor_lines, sales.orders)


def restaurant_demand_forecast(
    spark: SparkSession, data_dir: str, first_day: dt.date = dt.date(2026, 2, 3)
) -> DataFrame:
    """Return a week of forecast and actual hourly orders per store, for capacity planning."""
    return forecast_demand(Sales.from_folder(spark, data_dir).orders, first_day)
