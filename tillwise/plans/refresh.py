"""Full refresh of the lakehouse, from CSV files to gold views."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import zeroifnull

from tillwise.plans.bronze import load_bronze
from tillwise.plans.gold import GOLD_VIEWS, ViewInputs, publish_gold_view
from tillwise.plans.mart import publish_mart
from tillwise.plans.sales import Sales
from tillwise.plans.silver import build_silver
from tillwise.sources.lakehouse import Lakehouse, open_lakehouse


def refresh_lakehouse(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    namespaces: Sequence[str] | None = None,
) -> Lakehouse:
    """Rebuild the bronze, silver and gold ``namespaces`` from the exports in ``source_dir``.

    Each layer reads the persisted upstream layers, and each step fully overwrites its output. To
    recover from a failure at any point, rerun the refresh.
    """
    lake = open_lakehouse(spark, root, namespaces)
    load_bronze(lake, source_dir)
    build_silver(lake, Sales.from_lakehouse(lake))
    _publish_gold(lake)
    return lake


def restore_catalog(lake: Lakehouse) -> None:
    """Re-register tables and views from earlier sessions when there is no persistent metastore."""
    for layer in (lake.bronze, lake.silver, lake.gold):
        layer.discover()
    if lake.silver.exists("baskets") and not all(map(lake.gold.exists, GOLD_VIEWS)):
        _publish_gold(lake)
        publish_mart(
            lake, lake.bronze.name("receipt_lines"), lake.bronze.name("products")
        )


def refresh_overview(lake: Lakehouse) -> DataFrame:
    """Join the daily attach metrics with conversion by date and the lift row count by family."""
    conversion = lake.gold.read("restaurant_conv").drop("restaurant_conversion")
    lift_counts = lake.gold.read("addon_lift").groupBy("anchor_family").count()
    return (
        lake.gold.read("attach_metrics")
        .join(conversion, "date", "left")
        .join(lift_counts, "anchor_family", "left")
        .withColumn("lifted_products", zeroifnull("count"))
        .drop("count")
    )


def _publish_gold(lake: Lakehouse) -> None:
    for view in GOLD_VIEWS:
        publish_gold_view(lake, view, ViewInputs.from_lakehouse(lake))
