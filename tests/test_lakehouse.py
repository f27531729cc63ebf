"""Tests for lakehouse layers, the full refresh from CSV, and publishing job outputs."""

import logging
import os

import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    physical_plan,
    write_data_dir,
)
from tillwise.plans import bronze, dashboards, refresh
from tillwise.plans.dashboards import (
    TSV_REPORTS,
    build_business_dashboards,
    export_dashboards,
)
from tillwise.plans.gold import GOLD_VIEWS
from tillwise.plans.mart import build_mart
from tillwise.plans.sales import Sales
from tillwise.plans.silver import build_silver
from tillwise.queries.cross_sell import REPORTING_DAY
from tillwise.queries.dashboards import stored_layer_dashboards
from tillwise.queries.sql import load_expected_sql
from tillwise.sources.charts import read_chart
from tillwise.sources.exports import parse_archive, read_archive
from tillwise.sources.lakehouse import open_lakehouse
from tillwise.sources.literals import create_literal_df
from tillwise.sources.schemas import RECORD_SCHEMAS
from tillwise.sources.tables import get_table_relation


def get_table_types(layer):
    tables = layer.spark.catalog.listTables(layer.namespace)
    return {table.name: table.tableType for table in tables}


def reset_catalog(lake):
    """Drop the lakehouse's catalog entries to simulate a new session without a metastore."""
    layers = lake.gold, lake.silver, lake.bronze
    for layer, table_types in [(layer, get_table_types(layer)) for layer in layers]:
        for name, table_type in table_types.items():
            lake.spark.sql(
                f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {layer.name(name)}"
            )


def test_replace_rows_keeps_existing_columns_and_adds_new_ones(spark, lake):
    lake.gold.replace("t", create_literal_df(spark, [("a", 1)], "name string, old int"))
    new_df = create_literal_df(spark, [("b", 2.0)], "name string, new double")
    stored_df = lake.gold.replace_rows("t", new_df)
    assert [row.asDict() for row in stored_df.collect()] == [
        {"name": "b", "new": 2.0, "old": None}
    ]


def test_replace_fails_when_table_dir_contains_unrelated_files(spark, lake, tmp_path):
    df = spark.range(4).selectExpr("id", "CAST(id % 2 AS INT) AS parity")
    lake.gold.replace("t", df.limit(1), partition_by=["parity"])
    lake.gold.replace("t", df, partition_by=["parity"])
    notes_path = tmp_path / "lake" / lake.gold.namespace / "t" / ".notes"
    notes_path.write_text("keep")
    with pytest.raises(FileExistsError, match="notes"):
        lake.gold.replace("t", df.limit(1))
    assert notes_path.exists()
    assert_same_rows(lake.gold.read("t"), df)


def test_tables_missing_from_catalog_are_recovered_from_storage(spark, lake):
    df = spark.range(4).selectExpr("id", "CAST(id % 2 AS INT) AS parity")
    lake.gold.append("log", df)
    lake.gold.replace("split", df, partition_by=["parity"])
    for table in ("log", "split"):
        spark.sql(f"DROP TABLE {lake.gold.name(table)}")
    lake.gold.append("log", df)
    assert lake.gold.read("log").count() == 8
    assert_same_rows(lake.gold.read("split"), df)
    with pytest.raises(LookupError):
        lake.gold.read("missing")


@pytest.mark.parametrize("count", [0, 2])
def test_column_types_are_preserved_with_empty_or_null_partitions(spark, lake, count):
    null_date_df = spark.range(count).selectExpr("DATE(NULL) AS date", "id")
    assert (
        lake.silver.replace("t", null_date_df, partition_by=["date"]).columns
        == null_date_df.columns
    )
    reset_catalog(lake)
    assert dict(lake.silver.read("t").dtypes) == dict(null_date_df.dtypes)
    assert lake.silver.read("t").count() == count


def test_relative_root_resolves_to_absolute_uri(spark, lake, tmp_path, namespaces):
    assert lake.root.startswith("file:/")
    assert open_lakehouse(spark, os.path.relpath(tmp_path / "lake"), namespaces) == lake


def test_lakehouses_with_different_roots_are_isolated(
    spark, lake, tmp_path, namespaces
):
    lake.gold.append("log", spark.range(3))
    with pytest.raises(ValueError, match="choose other namespaces"):
        open_lakehouse(spark, str(tmp_path / "other"), namespaces)
    other_lake = open_lakehouse(
        spark, str(tmp_path / "other"), [f"{name}_b" for name in namespaces]
    )
    assert not other_lake.gold.exists("log")
    other_lake.gold.append("log", spark.range(1))
    assert (lake.gold.read("log").count(), other_lake.gold.read("log").count()) == (
        3,
        1,
    )


def test_refresh_recovers_from_failure_and_overwrites_previous_data(
    spark, small_dir, odd_dir, tmp_path, namespaces, monkeypatch, caplog
):
    target = str(tmp_path / "my lake"), namespaces
    refresh.refresh_lakehouse(spark, bronze.restore_exports(spark, small_dir), *target)
    source_dir = bronze.restore_exports(spark, odd_dir)

    def failing_build_silver(lake, sales):
        failing_df = sales.baskets.selectExpr(
            "*", "CAST(raise_error('stopped') AS INT) AS attached"
        )
        lake.silver.replace("baskets", failing_df)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(refresh, "build_silver", failing_build_silver)
        refresh.refresh_lakehouse(spark, source_dir, *target)
    with caplog.at_level(logging.INFO, "tillwise"):
        caplog.clear()
        lake = refresh.refresh_lakehouse(spark, source_dir, *target)

    assert set(get_table_types(lake.bronze)) == set(RECORD_SCHEMAS)
    assert set(get_table_types(lake.silver)) == {
        "baskets",
        "dim_products",
        "restaurant_day",
    }
    assert get_table_types(lake.gold) == dict.fromkeys(GOLD_VIEWS, "VIEW")
    assert all(
        lake.bronze.read(name).schema == schema
        for name, schema in RECORD_SCHEMAS.items()
    )
    assert (
        bronze.preview_receipt_lines(lake).count()
        == caplog.text.count("receipt_id=")
        == 5
    )
    plan = physical_plan(lake.gold.read("attach_metrics").filter("date = '2026-01-10'"))
    assert (
        plan.count(".receipt_lines[")
        == plan.count("PartitionFilters: [isnotnull(date")
        == 1
    )
    assert_matches_sql(
        refresh.refresh_overview(lake), odd_dir, load_expected_sql("full_refresh")
    )

    reset_catalog(lake)
    refresh.restore_catalog(lake)
    assert set(get_table_types(lake.gold)) == {*GOLD_VIEWS, "fct_attach_rate"}
    assert_matches_sql(
        refresh.refresh_overview(lake), odd_dir, load_expected_sql("full_refresh")
    )

    lake.silver.replace(
        "baskets", spark.createDataFrame([], lake.silver.read("baskets").schema)
    )
    assert lake.gold.read("restaurant_conv").isEmpty()


def test_silver_keeps_every_product_and_order_row(spark, lake, odd_dir, caplog):
    sales = Sales.from_folder(spark, odd_dir)
    with caplog.at_level(logging.INFO, "tillwise"):
        attached_count = build_silver(lake, sales).filter("attached = 1").count()
    assert f"1: {attached_count}" in caplog.text
    assert_same_rows(lake.silver.read("dim_products"), sales.products)
    orders_sql = "SELECT loyalty_id, ts::DATE AS date, order_id, basket_value FROM restaurant_orders"
    assert_matches_sql(lake.silver.read("restaurant_day"), odd_dir, orders_sql)


def test_mart_stages_all_rows_and_warns_on_failed_data_tests(
    spark, lake, odd_dir, caplog
):
    build_mart(
        lake,
        get_table_relation(odd_dir, "receipt_lines"),
        get_table_relation(odd_dir, "products"),
    )
    lines_sql = "SELECT * EXCLUDE (loaded_at) FROM receipt_lines"
    assert_matches_sql(lake.silver.read("stg_transactions"), odd_dir, lines_sql)
    assert_matches_sql(lake.silver.read("stg_products"), odd_dir, "FROM products")
    assert get_table_types(lake.gold) == {"fct_attach_rate": "VIEW"}
    assert "not_null on fct_attach_rate.anchor_family" in caplog.text


def test_clean_table_contains_all_non_quarantined_records(spark, lake, odd_dir):
    products_df = parse_archive(read_archive(spark, odd_dir, "products"), "products")
    bronze.quarantine_receipt_lines(
        lake, read_archive(spark, odd_dir, "receipt_lines"), products_df
    )
    valid_records_sql = f"""
        SELECT * EXCLUDE (file_name, line_no, line_text) FROM ({load_expected_sql("_till_records")})
        ANTI JOIN ({load_expected_sql("quarantine_receipt_lines")}) USING (file_name, line_no)
    """
    assert_matches_sql(
        lake.bronze.read("receipt_lines_clean"), odd_dir, valid_records_sql
    )


def test_dashboard_exports_and_manifest_match_reference_sql(spark, odd_dir, tmp_path):
    reports_by_dashboard = build_business_dashboards(
        Sales.from_folder(spark, odd_dir), REPORTING_DAY
    )
    manifest = dashboards.build_manifest(
        export_dashboards(spark, reports_by_dashboard, str(tmp_path))
    ).collect()
    assert len(manifest) == 22
    for name, dashboard, row_count, null_count in manifest:
        expected = connect_duckdb(odd_dir).execute(load_expected_sql(name)).fetchall()
        report_dir = f"{tmp_path}/{dashboard}/{name}"
        schema = reports_by_dashboard[dashboard][name].schema
        assert_same_rows(read_chart(spark, report_dir, schema), expected)
        assert (row_count, null_count) == (
            len(expected),
            sum(row.count(None) for row in expected),
        )
        if name in TSV_REPORTS:
            assert_same_rows(
                read_chart(spark, f"{report_dir}_tsv", schema, "\t"), expected
            )


def test_stored_layer_dashboards_match_reference_sql_on_bronze(
    spark, odd_dir, tmp_path
):
    column_stats = {
        row[:2]: row[2:] for row in stored_layer_dashboards(spark, odd_dir).collect()
    }
    lake = open_lakehouse(spark)
    reports = {report for report, _ in column_stats}
    conn = connect_duckdb(
        write_data_dir(
            tmp_path, **{n: lake.bronze.read(n).collect() for n in RECORD_SCHEMAS}
        )
    )
    assert len(reports) == 22
    for report in reports:
        for column, values in (
            conn.sql(load_expected_sql(report)).to_arrow_table().to_pydict().items()
        ):
            numeric_values = [
                value for value in values if isinstance(value, int | float)
            ]
            expected_sum = (
                pytest.approx(sum(numeric_values)) if numeric_values else None
            )
            assert column_stats.pop((report, column)) == (
                len(values),
                values.count(None),
                expected_sum,
            )
    assert not column_stats

    lake.silver.replace(
        "baskets", spark.createDataFrame([], lake.silver.read("baskets").schema)
    )
    reset_catalog(lake)
    reports_by_dashboard = dashboards.build_dashboards_from_layers(lake, REPORTING_DAY)
    assert reports_by_dashboard["cross_sell"]["attach_rate_by_family"].isEmpty()
    assert (
        reports_by_dashboard["restaurant"]["overall_conversion"]
        .first()
        .anchor_customer_days
        == 0
    )
    assert not reports_by_dashboard["revenue"]["daily_revenue"].isEmpty()
