"""Tests for margins, campaigns, shelf recommendations and customer history with known results."""

import datetime as dt
from collections import Counter
from itertools import groupby

import pytest

from tests.odd_rows import PRODUCTS
from tests.support import assert_same_rows, at, connect_duckdb, make_df, sorted_rows
from tillwise.ml.history import build_customer_history
from tillwise.operators import campaigns, revenue, shelf
from tillwise.operators.affinity import product_pair_lift
from tillwise.operators.lines import enrich_lines
from tillwise.queries.impulse import checkout_zone_assortment
from tillwise.queries.sql import load_expected_sql

BED = 2
ODD_ANCHOR = 3
LARGE_LAMP = 5
DECOR = 11
CHAIR = 16


def day(offset):
    return at("2026-01-05 10:00") + dt.timedelta(days=offset)


def make_enriched_lines(spark, rows):
    return enrich_lines(
        make_df(spark, "receipt_lines", rows), make_df(spark, "products", PRODUCTS)
    )


@pytest.mark.parametrize(
    "addon, shares", [(CHAIR, [6.67, 6.67, 6.66]), (DECOR, [-0.38, -0.38, -0.39])]
)
def test_addon_margin_is_allocated_without_rounding_error(spark, addon, shares):
    basket = [
        (1, 1, day(0), None, item, 1)
        for item in (BED, BED, ODD_ANCHOR, LARGE_LAMP, addon)
    ]
    basket_without_anchor = [(2, 1, day(0), None, CHAIR, 5)]
    margins_df = revenue.anchor_halo_margin(
        make_enriched_lines(spark, basket + basket_without_anchor)
    )
    assert sorted_rows(
        margins_df.select("product_id", "own_margin", "addon_margin")
    ) == list(zip((BED, ODD_ANCHOR, LARGE_LAMP), (-41.0, 0.0, 30.0), shares))


def test_campaign_uplift_controls_for_overall_sales_volume(spark):
    units_by_day = {0: (10, 20), 1: (90, 20), 2: (30, 60)}
    lines = [
        (None, 1, day(offset), None, product, units)
        for offset, units_sold in units_by_day.items()
        for product, units in zip((CHAIR, BED), units_sold)
    ]
    campaign_rows = [
        ("CHAIRS", date, date) for date in ("2026-01-06", "2026-01-07", "2025-01-01")
    ]
    uplift_df = campaigns.campaign_sales_uplift(
        make_enriched_lines(spark, lines), make_df(spark, "campaigns", campaign_rows)
    )
    assert sorted_rows(
        uplift_df.select("baseline_days", "units", "expected_units", "uplift")
    ) == [
        (0, 0, None, None),
        (1, 30, 30.0, 1.0),
        (1, 90, 10.0, 9.0),
    ]


def test_open_ended_campaign_covers_only_trading_days(spark):
    campaign_rows = [
        ("CHAIRS", "2026-01-06", "9999-12-31"),
        ("DECOR", "0001-01-01", "1999-12-31"),
    ]
    lines_df = make_enriched_lines(
        spark, [(n, 1, day(n), None, BED, 1) for n in range(3)]
    )
    assert sorted_rows(
        campaigns.campaign_days(make_df(spark, "campaigns", campaign_rows), lines_df)
    ) == [
        ("CHAIRS", day(1).date()),
        ("CHAIRS", day(2).date()),
        ("DECOR", None),
    ]


def greedy_assortment(data_dir, num_positions):
    baskets_sql = f"""
        SELECT store_id, list(product_id) FROM ({load_expected_sql("_lines")})
        WHERE is_impulse AND store_id IS NOT NULL AND receipt_id IS NOT NULL
        GROUP BY store_id, receipt_id ORDER BY store_id
    """
    for store, rows in groupby(
        connect_duckdb(data_dir).execute(baskets_sql).fetchall(), lambda row: row[0]
    ):
        uncovered = baskets = [set(items) for _, items in rows]
        for position in range(1, num_positions + 1):
            if gains := Counter(item for basket in uncovered for item in basket):
                best_item = min(gains, key=lambda item: (-gains[item], item))
                uncovered = [basket for basket in uncovered if best_item not in basket]
                basket_count = sum(best_item in basket for basket in baskets)
                yield store, position, best_item, basket_count, gains[
                    best_item
                ], 1 - len(uncovered) / len(baskets)


@pytest.mark.parametrize(
    "folder, positions", [("small_dir", 20), ("odd_dir", 8), ("empty_dir", 2)]
)
def test_checkout_zone_assortment_matches_greedy_reference(
    spark, request, folder, positions
):
    data_dir = request.getfixturevalue(folder)
    assortment_df = checkout_zone_assortment(spark, data_dir, positions)
    assert_same_rows(assortment_df, greedy_assortment(data_dir, positions))


def test_shelf_recommendations_exclude_items_present_in_every_basket(spark):
    def make_lines(baskets):
        rows = [
            (n, 1, None, None, item, 1)
            for n, basket in enumerate(baskets)
            for item in basket
        ]
        return make_enriched_lines(spark, rows)

    train_df = make_lines([[BED, CHAIR, DECOR]] * 3 + [[BED, DECOR], [DECOR]])
    holdout_df = make_lines([[BED, BED, CHAIR, CHAIR], [BED], [CHAIR]])
    recs_df = shelf.recommend_shelf_addons(product_pair_lift(train_df))
    assert sorted_rows(shelf.evaluate_shelf_recommendations(recs_df, holdout_df)) == [
        (BED, CHAIR, 1, 0.75, 2, 1, 0.5)
    ]


def test_history_features_do_not_leak_same_day_or_future_data(spark):
    def get_features(shopping_days, dining_days):
        lines_df = make_enriched_lines(
            spark, [(n, 1, day(n), 7, BED, 1) for n in shopping_days]
        )
        orders_df = make_df(
            spark, "restaurant_orders", [(n, 1, day(n), 7) for n in dining_days]
        )
        history_df = build_customer_history(lines_df, orders_df)
        return history_df.filter(history_df.date == day(29).date()).first()[2:]

    expected_features = (2, 2, 2, 0.5, 28, 9, 500.0)
    assert get_features([0, 1, 29], [0, 20]) == (*expected_features, 0)
    assert get_features([0, 1, 29, 29, 30], [0, 20, 29, 30]) == (*expected_features, 1)


def test_history_features_exclude_records_not_yet_loaded(spark):
    def get_history_rows(late_lines, late_orders):
        on_time_lines = [(n, 1, day(n), 7, BED, 1, day(n)) for n in (0, 5, 6)]
        orders_df = make_df(spark, "restaurant_orders", late_orders)
        return sorted_rows(
            build_customer_history(
                make_enriched_lines(spark, on_time_lines + late_lines), orders_df
            )
        )

    baseline = get_history_rows([], [])
    with_late_data = get_history_rows(
        [(2, 1, day(2), 7, CHAIR, 1, day(5))], [(1, 1, day(0), 7, None, 5.0, day(5))]
    )
    assert with_late_data[1] == baseline[1]
    assert baseline[2][2:] == (2, 2, 0, 0.0, 1, None, 1000.0, 0)
    assert with_late_data[2][2:] == (3, 2, 1, 0.5, 1, 6, 1045.0, 0)


def test_history_partition_count_scales_with_row_count(spark, monkeypatch):
    lines_df = make_enriched_lines(
        spark, [(n, 1, day(n % 7), n // 7, BED, 1) for n in range(1400)]
    )
    orders_df = make_df(spark, "restaurant_orders", [])
    expected = sorted_rows(build_customer_history(lines_df, orders_df))
    monkeypatch.setattr("tillwise.ml.history.ROWS_PER_TASK", 50, raising=False)
    rows = (
        build_customer_history(lines_df, orders_df)
        .selectExpr("*", "spark_partition_id()")
        .collect()
    )
    assert sorted_rows(row[:-1] for row in rows) == expected
    assert max(Counter(row[-1] for row in rows).values()) <= 150
