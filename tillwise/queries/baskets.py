"""Line-level and receipt-level datasets for ad hoc analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import attach, receipts
from tillwise.operators.lines import WORKING_COLUMNS
from tillwise.plans.sales import Sales


def enriched_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines for known products, enriched with product attributes, date and basket role."""
    return Sales.from_folder(spark, data_dir).lines.drop("loaded_at", *WORKING_COLUMNS)


def receipt_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per receipt with its value, size, families and checkout time."""
    return receipts.receipt_rollup(Sales.from_folder(spark, data_dir).receipts)


def receipt_anchor_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table between receipts and their anchor families."""
    return receipts.receipt_anchor_families(Sales.from_folder(spark, data_dir).lines)


def addons_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the add-on lines bought within two hours after their receipt's first anchor."""
    return attach.addons_in_window(Sales.from_folder(spark, data_dir).lines)


def attach_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anchor baskets with and without an attached add-on."""
    lines = Sales.from_folder(spark, data_dir).lines
    return attach.attach_distribution(attach.build_attach_baskets(lines))


def cross_receipt_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attachment, including add-ons on the same customer's other receipts."""
    return attach.cross_receipt_attach(Sales.from_folder(spark, data_dir).lines)


def first_anchor_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each receipt's first anchor timestamp, the start of its attach window."""
    return attach.first_anchor_time(Sales.from_folder(spark, data_dir).lines)


def attach_rate_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sensitivity of each anchor family's attach rate to the window length."""
    return attach.attach_rate_by_window(Sales.from_folder(spark, data_dir).lines)
