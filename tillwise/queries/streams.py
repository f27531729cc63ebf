"""Queries that run the streaming jobs over a data folder's current files with new checkpoints."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.plans.bronze import restore_exports
from tillwise.plans.sales import Sales
from tillwise.plans.training import publish_recommendations, train_restaurant_model
from tillwise.sources.lakehouse import open_lakehouse
from tillwise.sources.workspace import create_scratch_folder
from tillwise.streaming.jobs import build_ingest_report
from tillwise.streaming.live import LiveTableLauncher


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest POS files into bronze as they land, and return control totals per file."""
    landing_dir = restore_exports(spark, data_dir, ["receipt_lines"])
    return build_ingest_report(
        _create_tracker(spark, landing_dir).till_records().result()
    )


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate anchor and add-on revenue per store and hour from the receipt line stream."""
    return _create_tracker(spark, data_dir).hourly_revenue().result()


def stream_attach_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each anchor receipt's attach status as lines arrive out of order across batches."""
    return _create_tracker(spark, data_dir).attach_status().result()


def stream_restaurant_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track anchor customers' same-day conversion from the POS and restaurant streams."""
    return _create_tracker(spark, data_dir).restaurant_conversion().result()


def stream_checkout_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the restaurant model, then score streaming baskets for coupon eligibility."""
    examples = Sales.from_folder(spark, data_dir).restaurant_examples
    train_restaurant_model(open_lakehouse(spark), examples)
    return _create_tracker(spark, data_dir).coupon_decisions().result()


def stream_addon_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish add-on recommendations, then select one missing from each basket to offer."""
    publish_recommendations(
        open_lakehouse(spark), Sales.from_folder(spark, data_dir).addon_labels
    )
    return _create_tracker(spark, data_dir).addon_offers().result()


def _create_tracker(spark: SparkSession, data_dir: str) -> LiveTableLauncher:
    return LiveTableLauncher(spark, data_dir, create_scratch_folder(spark, "stream"))
