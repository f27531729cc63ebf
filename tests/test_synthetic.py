"""Tests that the synthetic retail data matches its profile and the metrics recover its patterns."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count_distinct, desc, hour

from tests.support import sorted_rows
from tests.synthetic.tables import DemoRetailer
from tillwise.operators import campaigns, cross_sell, quality, restaurant
from tillwise.plans.mart import check_mart
from tillwise.plans.sales import Sales
from tillwise.sources.workspace import materialize


@pytest.fixture(scope="module")
def retailer(spark):
    return DemoRetailer(spark, dt.date(2025, 8, 2))


@pytest.fixture(scope="module")
def sales(spark, retailer):
    return Sales(
        spark,
        {name: materialize(df, name) for name, df in retailer.tables().items()}.get,
    )


def test_tables_pass_quality_checks_and_have_expected_row_counts(sales):
    products, members = sales.products, sales.members
    assert (products.count(), members.count(), sales.campaigns.count()) == (
        500,
        6000,
        16,
    )
    summary = quality.dataset_summary(sales.receipt_lines, sales.orders).first()
    assert summary[:2] == pytest.approx((43_000, 135_000), rel=0.1)
    audit = quality.audit_integrity(
        sales.receipt_lines, products, members, sales.orders
    )
    assert not any(
        row.failures for row in audit.collect() + check_mart(sales).collect()
    )
    assert (
        campaigns.campaign_periods(sales.campaigns).select("family").distinct().count()
        == 4
    )


def test_generated_values_match_profile(sales):
    means = sales.members.agg(avg("home_distance_km"), avg("household_size")).first()
    assert means == pytest.approx((10, 2.4), rel=0.04)
    hour_bounds = F.min(hour("ts")), F.max(hour("ts"))
    assert sales.lines.agg(*hour_bounds, count_distinct("date")).first() == (10, 19, 60)
    assert sales.products.filter("margin / price NOT BETWEEN 0.199 AND 0.601").isEmpty()
    assert sales.products.orderBy("product_id").first()[:4] == (
        1001,
        "SOFAS",
        "LARGE",
        "SOF-001",
    )


def test_metrics_recover_injected_patterns(sales):
    attach = cross_sell.attach_rate_by_family(sales.attach_metrics).collect()
    assert [row.overall_attach_rate_pct for row in attach] == pytest.approx(
        [92] * 4, abs=1.5
    )
    conversion = restaurant.conversion_by_family(
        sales.lines, sales.dining_days
    ).collect()
    assert [row.conversion_rate_pct for row in conversion] == pytest.approx(
        [47.5] * 4, abs=3
    )
    top_pair = (
        cross_sell.cross_sell_matrix(sales.all_receipts).orderBy(desc("lift")).first()
    )
    assert (*top_pair[:2], top_pair.lift) == (
        "WARDROBES",
        "STORAGE",
        pytest.approx(2.18, abs=0.1),
    )


def test_generated_rows_depend_on_seed_not_partitioning(retailer, configure):
    small_retailer = replace(retailer, days=2, stores=2)
    baseline = sorted_rows(small_retailer.restaurant_orders())
    configure({"spark.sql.leafNodeDefaultParallelism": "1"})
    assert sorted_rows(small_retailer.restaurant_orders()) == baseline
    assert sorted_rows(replace(small_retailer, seed=1).restaurant_orders()) != baseline
    assert {row[1] for row in baseline} == {1101, 1102}
