"""Test the CLI end to end, from generated exports to chart files."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from tests import odd_rows
from tests.support import arrow_table, assert_matches_sql
from tests.synthetic.tables import DemoRetailer
from tillwise.cli import main
from tillwise.plans.bronze import restore_exports
from tillwise.queries import discover_queries
from tillwise.queries.sql import load_expected_sql
from tillwise.sources.exports import write_export
from tillwise.sources.lakehouse import NAMESPACES_SETTING, ROOT_SETTING
from tillwise.streaming.live import LIVE_TABLES, LiveTableLauncher


@pytest.fixture(autouse=True)
def forget_lakehouse(spark):
    yield
    spark.conf.unset(ROOT_SETTING)
    spark.conf.unset(NAMESPACES_SETTING)


def test_list_describes_every_query(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions == {
        name: query.__doc__ for name, query in discover_queries().items()
    }


def test_query_prints_or_writes_result(spark, small_dir, tmp_path, capsys):
    main(["query", "restaurant_class_balance", small_dir])
    assert "train_receipts" in capsys.readouterr().out
    main(["query", "dataset_summary", small_dir, "--output", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1


def test_pipeline_runs_end_to_end(spark, odd_dir, tmp_path, namespaces):
    source_dir, lake_dir, charts_dir = (
        str(tmp_path / name) for name in ("source", "lake", "charts")
    )
    for table, df in DemoRetailer(spark, dt.date(2026, 1, 5), days=3).tables().items():
        write_export(df, source_dir, table)
    main(["--namespaces", ",".join(namespaces), "refresh", source_dir, lake_dir])
    main(["check", lake_dir])
    main(["train", lake_dir])
    main(["coupons", lake_dir])
    targets = spark.read.parquet(
        f"{lake_dir}/{namespaces[-1]}/restaurant_coupon_targets"
    )
    assert {row.send_coupon for row in targets.collect()} == {True, False}
    main(["dashboards", lake_dir, charts_dir, "--as-of", "2026-01-10"])
    non_empty_charts = {
        path.parent
        for path in tmp_path.glob("charts/*/*/*.csv")
        if len(path.read_text().splitlines()) > 1
    }
    assert len(non_empty_charts) == 22 + 2 + 11

    main(["refresh", restore_exports(spark, odd_dir), lake_dir])
    with pytest.raises(SystemExit, match="1"):
        main(["check", lake_dir])


def test_every_live_table_is_registered():
    public_methods = {
        name
        for name, value in vars(LiveTableLauncher).items()
        if callable(value) and name[0] != "_"
    }
    assert public_methods == set(LIVE_TABLES)


@pytest.mark.parametrize(
    "table, fact, query",
    [
        ("baskets", "receipt_lines", "incremental_basket_merge"),
        ("daily_revenue", "receipt_lines", "incremental_daily_revenue"),
        ("current_orders", "restaurant_orders", "restaurant_orders_upsert"),
    ],
)
def test_track_ingests_new_files_on_each_run(
    spark, odd_dir, tmp_path, table, fact, query
):
    data_dir = tmp_path / "data"
    job_dir = str(tmp_path / "job")
    rows = odd_rows.tables()[fact]
    (data_dir / f"{fact}.parquet").mkdir(parents=True)
    pq.write_table(
        arrow_table("products", odd_rows.PRODUCTS), data_dir / "products.parquet"
    )
    for part in range(2):
        part_path = data_dir / f"{fact}.parquet" / f"{part}.parquet"
        pq.write_table(arrow_table(fact, rows[part::2]), part_path)
        main(["track", table, str(data_dir), job_dir])
    actual = getattr(LiveTableLauncher(spark, str(data_dir), job_dir), table)().result()
    assert_matches_sql(actual, odd_dir, load_expected_sql(query))
