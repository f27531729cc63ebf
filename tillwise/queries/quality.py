"""Data quality checks for an input dataset."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import quality
from tillwise.plans.mart import check_mart
from tillwise.plans.sales import Sales


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the nine data tests on the staging views and attach-rate fact table."""
    return check_mart(Sales.from_folder(spark, data_dir))


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit orphaned keys, split receipts and duplicate orders, which silently distort metrics."""
    sales = Sales.from_folder(spark, data_dir)
    return quality.audit_integrity(
        sales.receipt_lines, sales.products, sales.members, sales.orders
    )


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the receipts, lines and restaurant orders in the dataset."""
    sales = Sales.from_folder(spark, data_dir)
    return quality.dataset_summary(sales.receipt_lines, sales.orders)


def resent_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find receipts duplicated by a later load, with the resulting overstated revenue."""
    return quality.find_resent_receipts(Sales.from_folder(spark, data_dir).all_lines)


def lines_without_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate re-sent receipt lines, preserving legitimate repeated lines."""
    sales = Sales.from_folder(spark, data_dir)
    return quality.drop_resent_lines(
        sales.receipt_lines, quality.find_resent_receipts(sales.all_lines)
    )


def load_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure POS and restaurant load latency in days, to show when a day's data is complete."""
    sales = Sales.from_folder(spark, data_dir)
    feeds = {"receipt_lines": sales.receipt_lines, "restaurant_orders": sales.orders}
    return quality.measure_load_latency(feeds)
