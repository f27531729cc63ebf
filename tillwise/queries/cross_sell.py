"""Queries for the cross-sell dashboard."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import campaigns, cross_sell
from tillwise.plans.sales import Sales

# Default as-of date for trend lookback windows.
REPORTING_DAY = dt.date(2026, 2, 10)


def cross_sell_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift between anchor families and add-on families for the heatmap."""
    return cross_sell.cross_sell_matrix(Sales.from_folder(spark, data_dir).all_receipts)


def top_addons_per_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten add-on products by lift for each anchor family."""
    return cross_sell.top_addons_per_anchor(
        Sales.from_folder(spark, data_dir).addon_lift
    )


def top_addons_for_anchor(
    spark: SparkSession, data_dir: str, family: str = "SOFAS"
) -> DataFrame:
    """Return one anchor family's top ten add-ons, with the probabilities used to compute lift."""
    return cross_sell.top_addons_for_anchor(
        Sales.from_folder(spark, data_dir).addon_lift, family
    )


def attach_rate_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each anchor family's attach rate over the whole period."""
    return cross_sell.attach_rate_by_family(
        Sales.from_folder(spark, data_dir).attach_metrics
    )


def attach_trend(
    spark: SparkSession, data_dir: str, as_of: dt.date = REPORTING_DAY
) -> DataFrame:
    """Return daily attach rates per anchor family, starting 30 days before ``as_of``."""
    return cross_sell.attach_trend(
        Sales.from_folder(spark, data_dir).attach_metrics, as_of
    )


def weekly_attach_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each anchor family's daily attach percentages by week."""
    return cross_sell.weekly_attach_trend(
        Sales.from_folder(spark, data_dir).attach_metrics
    )


def underperforming_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify anchor families with a below-average attach rate."""
    return cross_sell.underperforming_anchors(
        Sales.from_folder(spark, data_dir).attach_metrics
    )


def campaign_attach_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the share of anchor receipts with a promoted family during and outside campaigns."""
    sales = Sales.from_folder(spark, data_dir)
    return campaigns.campaign_attach_effect(sales.receipts, sales.campaigns)


def campaign_sales_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's unit uplift, using its family's prior share as the baseline."""
    sales = Sales.from_folder(spark, data_dir)
    return campaigns.campaign_sales_uplift(sales.lines, sales.campaigns)
