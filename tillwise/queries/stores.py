"""Queries that compare performance across stores and over time."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import stores
from tillwise.operators.receipts import summarize_receipts
from tillwise.plans.sales import Sales


def store_kpi_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly store KPIs: attach, impulse and restaurant rates, and add-on revenue share."""
    sales = Sales.from_folder(spark, data_dir)
    receipts = summarize_receipts(sales.lines)
    return stores.store_scorecard(receipts, sales.attached, sales.dining_days)


def store_attach_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's daily attach rate and flag statistically significant changes."""
    sales = Sales.from_folder(spark, data_dir)
    return stores.attach_rate_alerts(summarize_receipts(sales.lines), sales.attached)


def store_category_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each store's underperforming add-on categories, adjusted for its anchor mix."""
    return stores.category_benchmark(Sales.from_folder(spark, data_dir).receipts)


def basket_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and upper percentiles of basket value per store.

    Percentiles are used because trade receipts skew the mean.
    """
    return stores.basket_value_quantiles(Sales.from_folder(spark, data_dir).lines)
