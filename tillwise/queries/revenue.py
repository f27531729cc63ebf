"""Queries for the revenue dashboard."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import revenue
from tillwise.operators.receipts import summarize_receipts
from tillwise.plans.sales import Sales


def revenue_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total revenue from anchors, add-ons and the restaurant."""
    sales = Sales.from_folder(spark, data_dir)
    return revenue.revenue_mix(summarize_receipts(sales.lines), sales.orders)


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anchor and add-on revenue for each trading day."""
    return revenue.daily_revenue(Sales.from_folder(spark, data_dir).lines)


def margin_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute margin contribution by size class."""
    return revenue.margin_contribution(Sales.from_folder(spark, data_dir).lines)


def basket_type_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the value and diversity of baskets with and without an anchor."""
    lines = Sales.from_folder(spark, data_dir).lines
    return revenue.basket_type_comparison(summarize_receipts(lines))


def revenue_per_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per receipt, and revenue per line for anchor receipts."""
    return revenue.revenue_per_receipt(Sales.from_folder(spark, data_dir).lines)


def anchor_halo_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each anchor product's margin including add-ons, for pricing and stock planning."""
    return revenue.anchor_halo_margin(Sales.from_folder(spark, data_dir).lines)
