"""Dashboard exports, written as chart files to the lakehouse's ``charts`` folder."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillwise.plans import dashboards, training
from tillwise.plans.bronze import restore_exports
from tillwise.plans.refresh import refresh_lakehouse
from tillwise.plans.sales import Sales
from tillwise.queries.cross_sell import REPORTING_DAY
from tillwise.sources.lakehouse import open_lakehouse


def dashboard_refresh(
    spark: SparkSession, data_dir: str, as_of: dt.date = REPORTING_DAY
) -> DataFrame:
    """Export the 22 reports of the four business dashboards and return a manifest."""
    sales = Sales.from_folder(spark, data_dir)
    return dashboards.build_manifest(
        _export(spark, dashboards.build_business_dashboards(sales, as_of))
    )


def stored_layer_dashboards(
    spark: SparkSession, data_dir: str, as_of: dt.date = REPORTING_DAY
) -> DataFrame:
    """Refresh the lakehouse from CSV, export its business dashboards and return control totals."""
    lake = refresh_lakehouse(spark, restore_exports(spark, data_dir))
    return dashboards.compute_control_totals(
        _export(spark, dashboards.build_dashboards_from_layers(lake, as_of))
    )


def model_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train all models, export the 11 model quality reports and return a manifest."""
    lake = open_lakehouse(spark)
    sales = Sales.from_folder(spark, data_dir)
    training.train_all(lake, sales)
    return dashboards.build_manifest(
        _export(spark, dashboards.build_model_dashboard(lake, sales))
    )


def _export(
    spark: SparkSession, dashboard_reports: dashboards.Dashboards
) -> dashboards.Dashboards:
    return dashboards.export_dashboards(
        spark, dashboard_reports, f"{open_lakehouse(spark).root}/charts"
    )
