"""Tests for receipt line bucketing, which lets dashboards group by receipt without a shuffle."""

from tests.support import assert_same_rows, at, physical_plan, write_data_dir
from tillwise.operators import receipts
from tillwise.plans.dashboards import build_business_dashboards
from tillwise.plans.sales import Sales


def test_dashboards_do_not_reshuffle_by_receipt_id(spark, odd_dir):
    tables_before = spark.catalog.listTables("default")
    reports_by_dashboard = build_business_dashboards(Sales.from_folder(spark, odd_dir))
    assert spark.catalog.listTables("default") == tables_before
    for dashboard, name in [
        ("revenue", "revenue_per_receipt"),
        ("cross_sell", "top_addons_per_anchor"),
        ("impulse", "impulse_by_hour"),
        ("impulse", "impulse_items_per_basket"),
        ("impulse", "top_impulse_items"),
    ]:
        plan_nodes = physical_plan(reports_by_dashboard[dashboard][name]).splitlines()
        assert not [
            node
            for node in plan_nodes
            if "hashpartitioning" in node and "receipt_id" in node
        ]


def test_bucket_count_scales_with_line_count(spark, monkeypatch):
    monkeypatch.setattr(receipts, "LINES_PER_BUCKET", 100)
    assert receipts.choose_bucket_count(spark.range(50_000).toDF("receipt_id")) == 500


def test_bucketing_is_skipped_when_receipt_id_is_skewed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(receipts, "LINES_PER_BUCKET", 10)
    lines = [(n if n % 2 else None, 1, at("2026-01-05"), 7, 1, 1) for n in range(200)]
    data_dir = write_data_dir(
        tmp_path, products=[(1, "BEDS", "LARGE")], receipt_lines=lines
    )
    sales = Sales.from_folder(spark, data_dir)
    sales_by_receipt = sales.by_receipt()
    assert (
        sales_by_receipt.receipt_lines.inputFiles() == sales.receipt_lines.inputFiles()
    )
    sales_by_receipt.store("baskets")
    assert_same_rows(sales_by_receipt.baskets, sales.baskets)
