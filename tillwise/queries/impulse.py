"""Queries for the impulse dashboard, used for checkout zone merchandising."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import impulse
from tillwise.operators.assortment import select_checkout_assortment
from tillwise.operators.receipts import summarize_receipts
from tillwise.plans.sales import Sales


def impulse_attach_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of anchor receipts containing each impulse family."""
    lines = Sales.from_folder(spark, data_dir).lines
    return impulse.impulse_attach_rates(summarize_receipts(lines))


def impulse_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize impulse purchases by the hour of the anchor purchase."""
    lines = Sales.from_folder(spark, data_dir).lines
    return impulse.impulse_by_hour(lines, summarize_receipts(lines))


def impulse_items_per_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean number of impulse lines per anchor receipt."""
    return impulse.impulse_items_per_basket(Sales.from_folder(spark, data_dir).lines)


def basket_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of baskets by number of distinct product families."""
    return impulse.basket_diversity(Sales.from_folder(spark, data_dir).receipts)


def top_impulse_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 impulse products by units sold."""
    sales = Sales.from_folder(spark, data_dir)
    return impulse.top_impulse_items(sales.receipt_lines, sales.products)


def checkout_zone_assortment(
    spark: SparkSession, data_dir: str, positions: int = 20
) -> DataFrame:
    """Select impulse products for each store's checkout zone to maximize basket coverage."""
    sales = Sales.from_folder(spark, data_dir)
    return select_checkout_assortment(sales.receipt_lines, sales.products, positions)
