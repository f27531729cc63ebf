"""Compute the dashboard reports in a single run and export them as chart files."""

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, explode, isnull, lit, struct
from pyspark.sql.types import NumericType, StructField

from tillwise.functions.aggregates import named_map
from tillwise.ml import runs, score_reports
from tillwise.ml.category_forests import category_model_report
from tillwise.ml.category_rates import recommendation_report
from tillwise.ml.propensity import MODEL_NAME, importance_report
from tillwise.operators import cross_sell, impulse, restaurant, revenue
from tillwise.plans import training
from tillwise.plans.refresh import restore_catalog
from tillwise.plans.sales import Sales
from tillwise.session import run_concurrently
from tillwise.sources.charts import read_chart, write_chart
from tillwise.sources.lakehouse import Lakehouse

# Dashboard name -> report name -> report DataFrame.
Dashboards = Mapping[str, Mapping[str, DataFrame]]

# Reports that are also exported as TSV.
TSV_REPORTS = ("impulse_by_hour", "conversion_by_family")

# Columns of the receipt summary that no business dashboard reads.
_EXCLUDED_COLUMNS = ("store_id", "loyalty_id", "checkout_ts", "anchor_ts", "units")


def build_business_dashboards(sales: Sales, as_of: dt.date | None = None) -> Dashboards:
    """Build the four business dashboards.

    Three intermediate results are materialized so that most reports avoid rescanning the lines.
    """
    sales = sales.by_receipt()
    sales.all_receipts = sales.all_receipts.drop(*_EXCLUDED_COLUMNS)
    sales.store("all_receipts", "anchor_lines")
    sales.store("attach_metrics")
    lines = sales.lines
    anchors = sales.anchor_lines
    orders = sales.orders
    receipts, baskets = sales.receipts, sales.baskets
    return {
        "revenue": {
            "revenue_mix": revenue.revenue_mix(receipts, orders),
            "daily_revenue": revenue.daily_revenue(lines),
            "margin_contribution": revenue.margin_contribution(lines),
            "basket_type_comparison": revenue.basket_type_comparison(receipts),
            "revenue_per_receipt": revenue.revenue_per_receipt(lines),
        },
        "cross_sell": {
            "cross_sell_matrix": cross_sell.cross_sell_matrix(sales.all_receipts),
            "top_addons_per_anchor": cross_sell.top_addons_per_anchor(sales.addon_lift),
            "attach_rate_by_family": cross_sell.attach_rate_by_family(
                sales.attach_metrics
            ),
            "attach_trend": cross_sell.attach_trend(sales.attach_metrics, as_of),
            "underperforming_anchors": cross_sell.underperforming_anchors(
                sales.attach_metrics
            ),
        },
        "impulse": {
            "impulse_attach_rates": impulse.impulse_attach_rates(receipts),
            "impulse_by_hour": impulse.impulse_by_hour(anchors, receipts),
            "impulse_items_per_basket": impulse.impulse_items_per_basket(lines),
            "basket_diversity": impulse.basket_diversity(receipts),
            "top_impulse_items": impulse.top_impulse_items(
                sales.receipt_lines, sales.products
            ),
        },
        "restaurant": {
            "overall_conversion": restaurant.overall_conversion(
                baskets, sales.dining_days
            ),
            "anchor_restaurant_revenue": restaurant.anchor_restaurant_revenue(
                baskets, sales.restaurant_day
            ),
            "conversion_trend": restaurant.conversion_trend(sales.conversion),
            "conversion_by_family": restaurant.conversion_by_family(
                anchors, sales.dining_days, baskets
            ),
            "spend_by_customer_type": restaurant.spend_by_customer_type(
                baskets, sales.restaurant_day
            ),
            "restaurant_by_hour": restaurant.restaurant_by_hour(orders),
            "checkout_to_restaurant_gap": restaurant.checkout_to_restaurant_gap(
                sales.all_receipts.filter("has_anchor"), baskets, orders
            ),
        },
    }


def build_dashboards_from_layers(
    lake: Lakehouse, as_of: dt.date | None = None
) -> Dashboards:
    """Build the business dashboards from layers refreshed in this or an earlier session."""
    restore_catalog(lake)
    return build_business_dashboards(Sales.from_layers(lake), as_of)


def build_model_dashboard(lake: Lakehouse, sales: Sales) -> Dashboards:
    """Build the model dashboard from the latest output of :func:`.training.train_all`."""
    scores = lake.gold.read(training.SCORES_TABLE)
    performance = lake.gold.read(training.PERFORMANCE_TABLE)
    recommendations = lake.gold.read(training.RECOMMENDATIONS_TABLE)
    model = runs.load_latest_model(lake, MODEL_NAME)
    return {
        "models": {
            "score_summary": score_reports.score_summary(scores),
            "score_histogram": score_reports.score_histogram(scores),
            "decile_lift": score_reports.decile_lift(scores),
            "top_fifth_performance": score_reports.top_percent_performance(scores),
            "score_calibration": score_reports.score_calibration(scores),
            "coupon_thresholds": score_reports.coupon_thresholds(scores),
            "revenue_impact": score_reports.revenue_impact(
                scores, sales.receipt_lines, sales.dining_days
            ),
            "feature_importance": importance_report(lake.spark, model),
            "category_model_report": category_model_report(performance),
            "recommendation_report": recommendation_report(recommendations),
            "model_run_summary": training.summarize_latest_runs(lake),
        }
    }


def export_dashboards(
    spark: SparkSession, dashboards: Dashboards, export_dir: str
) -> Dashboards:
    """Overwrite each report's files in ``export_dir/DASHBOARD/REPORT`` and read them back."""

    def export_report(report_key: tuple[str, str]) -> DataFrame:
        dashboard, name = report_key
        folder = f"{export_dir}/{dashboard}/{name}"
        report = dashboards[dashboard][name]
        write_chart(report, folder)
        exported = read_chart(spark, folder, report.schema)
        if name in TSV_REPORTS:
            write_chart(exported, f"{folder}_tsv", separator="\t")
        return exported

    report_keys = [
        (dashboard, name) for dashboard in dashboards for name in dashboards[dashboard]
    ]
    exports = dict(
        zip(
            report_keys,
            run_concurrently(spark, export_report, report_keys),
            strict=True,
        )
    )
    return {
        dashboard: {name: exports[dashboard, name] for name in dashboards[dashboard]}
        for dashboard in dashboards
    }


def build_manifest(dashboards: Dashboards) -> DataFrame:
    """Return one row per report with its dashboard, row count and null cell count."""
    report_stats = [
        report.agg(
            lit(name).alias("report"),
            lit(dashboard).alias("dashboard"),
            count("*").alias("row_count"),
            sum(count_if(isnull(column)) for column in report.columns).alias(
                "null_cells"
            ),
        )
        for dashboard, reports in dashboards.items()
        for name, report in reports.items()
    ]
    return reduce(DataFrame.unionByName, report_stats)


def compute_control_totals(dashboards: Dashboards) -> DataFrame:
    """Return the row count, null count and, if numeric, the ``total`` of every report column."""

    def build_column_stats(field: StructField) -> Column:
        total = (
            F.sum(field.name) if isinstance(field.dataType, NumericType) else lit(None)
        )
        return struct(
            count("*").alias("row_count"),
            count_if(isnull(field.name)).alias("null_count"),
            total.cast("double").alias("total"),
        )

    report_stats = [
        report.agg(
            lit(name).alias("report"),
            named_map(
                {field.name: build_column_stats(field) for field in report.schema}
            ).alias("columns"),
        )
        for reports in dashboards.values()
        for name, report in reports.items()
    ]
    return (
        reduce(DataFrame.unionByName, report_stats)
        .select("report", explode("columns").alias("column_name", "figures"))
        .select("report", "column_name", "figures.*")
    )
