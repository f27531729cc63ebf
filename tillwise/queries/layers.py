"""Queries that build and publish the lakehouse layers."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.quality import profile_tables
from tillwise.plans.bronze import load_bronze, restore_exports
from tillwise.plans.gold import ViewInputs, publish_gold_view
from tillwise.plans.mart import build_mart
from tillwise.plans.refresh import refresh_lakehouse, refresh_overview
from tillwise.plans.sales import Sales
from tillwise.plans.silver import build_silver
from tillwise.sources.lakehouse import open_lakehouse
from tillwise.sources.tables import get_table_relation


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five CSV exports into bronze, and profile every column of the stored tables."""
    return profile_tables(
        load_bronze(open_lakehouse(spark), restore_exports(spark, data_dir))
    )


def silver_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from the typed tables, and return the anchor baskets with their attach flag."""
    return build_silver(open_lakehouse(spark), Sales.from_folder(spark, data_dir))


def gold_attach_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily attach rates per anchor family, using the two-hour attach window."""
    return _publish(spark, data_dir, "attach_metrics")


def gold_addon_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each add-on product's share of all add-on units, the baseline for its lift."""
    return _publish(spark, data_dir, "addon_baseline")


def gold_addon_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cross-sell lift of every add-on product for every anchor family."""
    return _publish(spark, data_dir, "addon_lift")


def gold_restaurant_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily restaurant conversion rate and spend of anchor customers."""
    return _publish(spark, data_dir, "restaurant_conv")


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all three layers from the CSV exports, and return an overview of the gold views."""
    return refresh_overview(refresh_lakehouse(spark, restore_exports(spark, data_dir)))


def attach_rate_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging views and the validated attach-rate fact table, by anchor line date."""
    sources = (
        get_table_relation(data_dir, name) for name in ("receipt_lines", "products")
    )
    return build_mart(open_lakehouse(spark), *sources)


def _publish(spark: SparkSession, data_dir: str, view: str) -> DataFrame:
    return publish_gold_view(
        open_lakehouse(spark), view, ViewInputs.from_folder(data_dir)
    )
