"""Tests for the query plan properties that let jobs scale to large, skewed tables."""

import datetime as dt
import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, ntile

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    physical_plan,
    write_data_dir,
)
from tillwise.operators.attach import addons_in_window, attached_receipts
from tillwise.operators.joins import skew_safe_lookup
from tillwise.operators.ordering import (
    with_running_totals,
    compute_ntile_edges,
    with_ntile,
)
from tillwise.plans.sales import Sales
from tillwise.queries import discover_queries
from tillwise.queries.sql import load_expected_sql

# Under these settings a few thousand rows behave like a table that is far too large to broadcast.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.maxPartitionBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}
REPORT_MODULES = (
    "baskets",
    "cross_sell",
    "customers",
    "impulse",
    "quality",
    "restaurant",
    "revenue",
    "stores",
)
REPORTS = [
    name
    for name, query in discover_queries().items()
    if query.__module__.endswith(REPORT_MODULES)
]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_python_udfs_cross_joins_and_broadcasts(
    spark, configure, small_dir, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = physical_plan(discover_queries()[name](spark, small_dir))
    assert not re.search("Python|Pandas|Cartesian|Broadcast", plan)


def test_unused_receipt_summary_columns_are_pruned(spark, small_dir):
    plan = physical_plan(discover_queries()["revenue_mix"](spark, small_dir))
    assert "collect_set" not in plan
    assert "ReadSchema: struct<receipt_id:bigint,product_id:bigint,qty:int>" in plan


def test_family_aggregation_avoids_collect_set(spark, small_dir):
    assert "collect_set" not in physical_plan(
        discover_queries()["cross_sell_matrix"](spark, small_dir)
    )


def test_attach_metrics_scan_once_for_anchors_and_once_for_windows(spark, small_dir):
    plan = physical_plan(Sales.from_folder(spark, small_dir).attach_metrics)
    assert plan.count("ReadSchema: struct<receipt_id") == 2
    assert plan.count("Exchange hashpartitioning") == 6


@pytest.mark.parametrize("minutes", [0, 30, 3000])
def test_time_bucketing_finds_attached_receipts_for_any_window(spark, odd_dir, minutes):
    lines = Sales.from_folder(spark, odd_dir).lines
    expected = addons_in_window(lines, minutes).select("receipt_id").distinct()
    assert_same_rows(attached_receipts(lines, minutes), expected)


@pytest.mark.parametrize(
    "name", ["receipt_rollup", "cross_sell_matrix", "basket_features"]
)
def test_queries_handle_more_families_than_fit_in_bitmask(spark, tmp_path, name):
    products = [
        (n, f"family {n}", "SMALL" if n % 4 else "LARGE", None, 1.0) for n in range(100)
    ]
    lines = [(n % 7, 1, at("2026-01-05"), 1, n * n % 101, 1) for n in range(150)]
    data_dir = write_data_dir(tmp_path, products=products, receipt_lines=lines)
    assert Sales.from_folder(spark, data_dir).families is None
    assert_matches_sql(
        discover_queries()[name](spark, data_dir), data_dir, load_expected_sql(name)
    )


def test_lookup_triggers_skew_join_between_two_aggregations(spark, configure):
    configure(LARGE_SCALE_CONF)
    df = spark.range(0, 30_000, 1, 16).selectExpr("IF(id % 3 = 0, 0, id) AS key", "id")
    lookup_df = df.groupBy("key").agg(F.max("id").alias("last"))

    def aggregate_distances(joined_df):
        per_key = joined_df.groupBy("key").agg(
            F.sum(col("last") - col("id")).alias("distance")
        )
        return per_key.agg(F.max("distance"), F.count("*"))

    skew_safe_df = aggregate_distances(skew_safe_lookup(df, lookup_df, ["key"]))
    baseline_df = aggregate_distances(df.join(lookup_df, "key"))
    assert skew_safe_df.collect() == baseline_df.collect()
    assert "skew=true" in physical_plan(skew_safe_df)
    assert "skew=true" not in physical_plan(baseline_df)


@pytest.mark.parametrize(
    "name",
    [
        "addons_in_window",
        "cross_receipt_attach",
        "checkout_to_restaurant_gap",
        "restaurant_order_attribution",
        "restaurant_training_set",
        "category_rate_evaluation",
        "product_pair_lift",
        "customer_value_segments",
    ],
)
def test_results_are_unchanged_with_shuffle_joins(spark, configure, odd_dir, name):
    configure(LARGE_SCALE_CONF)
    assert_matches_sql(
        discover_queries()[name](spark, odd_dir), odd_dir, load_expected_sql(name)
    )


def test_order_attribution_is_exact_for_event_bursts_on_one_loyalty_id(spark, tmp_path):
    rng = random.Random(4)

    def sample_ts_near_midnight():
        micros = rng.choice([0, 1, 250_000, 500_000, 999_999])
        return at("2026-01-06") + dt.timedelta(
            seconds=rng.randint(-8, 8), microseconds=micros
        )

    receipt_ids = [-(2**63), 2**63 - 1, None, *range(-20, 20)]
    data_dir = write_data_dir(
        tmp_path,
        products=[(1, "BEDS", "LARGE")],
        receipt_lines=[
            (receipt, 1, sample_ts_near_midnight(), 7, 1, 1) for receipt in receipt_ids
        ],
        restaurant_orders=[
            (order, 1, sample_ts_near_midnight(), 7) for order in range(300)
        ],
    )
    name = "restaurant_order_attribution"
    assert_matches_sql(
        discover_queries()[name](spark, data_dir), data_dir, load_expected_sql(name)
    )


def test_running_totals_match_window_sums(spark, configure):
    configure(LARGE_SCALE_CONF)
    df = spark.range(3000).selectExpr("id", "id % 5 = 0 AS side", "id % 7 AS amount")
    window = Window.partitionBy("side")
    expected = df.select(
        "id",
        F.sum("amount").over(window.orderBy(desc("id"))),
        F.sum("amount").over(window),
    )
    totals = with_running_totals(df, [desc("id")], ["amount"], by=["side"])
    assert_same_rows(totals.select("id", "running_amount", "total_amount"), expected)


@pytest.mark.parametrize("count", [0, 3, 10, 1007])
def test_with_ntile_matches_builtin_ntile_with_many_ties(spark, configure, count):
    configure(LARGE_SCALE_CONF)
    df = spark.range(count).selectExpr(
        "id", "IF(id % 3 = 0, 0.5, id % 11 / 11) AS score"
    )
    order_by = [desc("score"), asc("id")]
    expected = df.withColumn("tile", ntile(10).over(Window.orderBy(*order_by)))
    assert_same_rows(with_ntile(df, order_by, 10), expected)


def test_ntile_edges_keep_equal_values_in_same_bucket(spark, configure):
    configure(LARGE_SCALE_CONF)
    df = spark.range(1000).selectExpr(
        "id", "greatest(id, 699) AS tied", "7L AS constant", "BIGINT(NULL) AS missing"
    )
    assert compute_ntile_edges(df, df.columns, tiles=4) == {
        "id": [250, 500, 750],
        "tied": [700, 700, 750],
        "constant": [],
        "missing": [],
    }
