"""Tests for alerts, benchmarks, resent receipts, visits and feature drift with known results."""

import datetime as dt
import math

import pytest

from tests.odd_rows import PRODUCTS
from tests.support import at, make_df, sorted_rows
from tillwise.ml.drift import compute_feature_drift
from tillwise.operators import customers, quality, stores, visits
from tillwise.plans.sales import Sales

SOFA = 1
BED = 2
DECOR = 11
CHAIR = 16
UNKNOWN = 404
MONDAY = at("2026-01-05 10:00")


def make_sales(spark, lines, orders=()):
    tables = {"receipt_lines": lines, "products": PRODUCTS, "restaurant_orders": orders}
    return Sales(spark, lambda name: make_df(spark, name, tables[name]))


def after(**offset):
    return MONDAY + dt.timedelta(**offset)


def baskets_to_lines(baskets):
    """Expand ``(store_id, ts, loyalty_id, product_ids)`` baskets into receipt lines."""
    return [
        (receipt_id, store_id, ts, loyalty_id, product_id, 1)
        for receipt_id, (store_id, ts, loyalty_id, product_ids) in enumerate(baskets)
        for product_id in product_ids
    ]


def test_same_attach_rate_drop_alerts_only_for_high_volume_store(spark):
    def make_baskets(store, day_offset, num_attached, num_unattached):
        product_lists = [[BED, CHAIR]] * num_attached + [[BED]] * num_unattached
        return [
            (store, after(days=day_offset), None, products)
            for products in product_lists
        ]

    high_volume = (
        make_baskets(1, 0, 40, 10)
        + make_baskets(1, 28, 20, 30)
        + make_baskets(1, 57, 1, 0)
    )
    sales = make_sales(
        spark,
        baskets_to_lines(
            high_volume + make_baskets(2, 0, 4, 1) + make_baskets(2, 28, 2, 3)
        ),
    )
    alerts_df = stores.attach_rate_alerts(sales.receipts, sales.attached).orderBy(
        "store_id", "date"
    )
    assert alerts_df.select("baseline_rate", "z_score", "alert").collect() == [
        (None, None, None),
        (0.8, pytest.approx(-0.4 / math.sqrt(0.24 * 2 / 50)), "drop"),
        (None, None, None),
        (None, None, None),
        (0.8, pytest.approx(-0.4 / math.sqrt(0.24 * 2 / 5)), None),
    ]


def test_category_benchmark_adjusts_for_store_anchor_mix(spark):
    mixes = {1: [[BED, CHAIR]] * 9 + [[SOFA]], 2: [[BED, CHAIR]] + [[SOFA]] * 9}
    baskets = [
        (store, MONDAY, None, products) for store in mixes for products in mixes[store]
    ]
    benchmark_df = stores.category_benchmark(
        make_sales(spark, baskets_to_lines(baskets)).receipts, ["CHAIRS"]
    )
    assert sorted_rows(benchmark_df) == [
        (1, "CHAIRS", 10, 9, 9.0, 1.0),
        (2, "CHAIRS", 10, 1, 1.0, 1.0),
    ]


def test_receipt_is_flagged_as_resent_only_when_all_lines_match(spark):
    load_batches = [
        [BED, CHAIR, UNKNOWN],
        [CHAIR],
        [UNKNOWN, CHAIR, BED],
        [BED, BED, CHAIR, UNKNOWN],
    ]
    lines = [
        (1, 1, MONDAY, 7, product, 1, after(hours=batch_id))
        for batch_id, products in enumerate(load_batches)
        for product in products
    ]
    swapped_null_lines = [
        (2, 5, None, None, BED, 1, MONDAY),
        (2, None, None, 5, BED, 1, after(hours=1)),
    ]
    resent_df = quality.find_resent_receipts(
        make_sales(spark, lines + swapped_null_lines).all_lines
    )
    assert sorted_rows(resent_df) == [(1, after(hours=2), MONDAY, 3, 545.0)]


def test_visit_session_continues_until_inactivity_gap_is_exceeded(spark):
    scan_times = [MONDAY, after(hours=6), after(hours=9, seconds=1)]
    lines = baskets_to_lines(
        [(1, ts, 7, [product]) for ts, product in zip(scan_times, [BED, CHAIR, CHAIR])]
    )
    orders = [
        (1, 1, after(hours=3), 7, None, 12.5),
        (2, 2, after(hours=3), 7, None, 4.0),
    ]
    sales = make_sales(spark, lines, orders)
    assert sorted_rows(
        visits.visit_journeys(visits.sessionize_visits(sales.lines, sales.orders))
    ) == [
        ("Meal Between", True, 1, 360.0, 545.0, 12.5, 33.3),
        ("Meal Only", False, 1, 0.0, 0.0, 4.0, 33.3),
        ("Shop Only", False, 1, 0.0, 45.0, 0.0, 33.3),
    ]


def test_retention_and_next_visit_start_from_first_anchor_purchase(spark):
    purchases = [(-7, [CHAIR]), (0, [BED]), (15, [CHAIR]), (16, [DECOR])]
    baskets = [(1, after(days=day), 1, products) for day, products in purchases]
    lines_df = make_sales(
        spark, baskets_to_lines([*baskets, (1, after(days=6), 2, [BED, CHAIR])])
    ).lines
    assert sorted_rows(customers.cohort_retention(lines_df)) == [
        (MONDAY.date(), 0, 2, 2, 1.0, 22.5),
        (MONDAY.date(), 2, 2, 1, 0.5, 45.0),
    ]
    assert sorted_rows(customers.next_visit_families(lines_df)) == [
        ("BEDS", "CHAIRS", 1, 15.0, 1, 1.0)
    ]


def test_drift_distinguishes_shifted_and_missing_values_from_stable_features(spark):
    examples_df = spark.range(2000).selectExpr(
        "DATE '2026-01-04' + INT(id DIV 1000) AS date",
        "id % 10 AS steady",
        "id % 10 * IF(id < 1000, 1, -1) AS flipped",
        "IF(id >= 1000 AND id % 4 = 0, NULL, id % 10) AS vanishing",
    )
    feature_cols = examples_df.columns[1:]
    drift_df = compute_feature_drift(examples_df, MONDAY.date(), feature_cols)
    assert sorted_rows(
        drift_df.select("feature", "recent_missing_rate", "verdict")
    ) == [
        ("flipped", 0.0, "Shifted"),
        ("steady", 0.0, "Stable"),
        ("vanishing", 0.25, "Shifted"),
    ]
    future_cutoff_df = compute_feature_drift(
        examples_df, dt.date(2030, 1, 1), feature_cols
    )
    assert {row.verdict for row in future_cutoff_df.collect()} == {None}


def test_drift_detects_small_shifts_in_counts_and_amounts(spark):
    examples_df = spark.range(2000).selectExpr(
        "DATE '2026-01-04' + INT(id DIV 1000) AS date",
        "IF(id < 1000, 2, 3) AS addon_count",
        "IF(id < 1000, 4, 7) AS household_size",
        "IF(id < 1000, 1100D, 2000D) AS basket_value",
        "IF(id < 1000, 1100D, 1050D) AS fallen",
        "1100D + id % 1000 / 10 + IF(id < 1000, 0, 30) AS crept",
        "1100D + id * 7919 % 2003 / 7 AS unchanged",
    )
    drift_df = compute_feature_drift(
        examples_df, MONDAY.date(), examples_df.columns[1:], examples_df.columns[3:]
    )
    verdicts = dict(drift_df.select("feature", "verdict").collect())
    assert verdicts == dict.fromkeys(examples_df.columns[1:], "Shifted") | {
        "unchanged": "Stable"
    }
