"""Tests the metrics against hand-calculated values for six receipts."""

import datetime as dt

import pytest

from tests.support import assert_same_rows, at, make_df, sorted_rows, write_data_dir
from tillwise.operators import attach, cross_sell, impulse, metrics, restaurant, revenue
from tillwise.operators.lines import enrich_lines
from tillwise.operators.receipts import summarize_receipts
from tillwise.plans.sales import Sales

SATURDAY = dt.date(2025, 8, 2)
MONDAY = dt.date(2025, 8, 4)

PRODUCTS = [
    (1, "SOFAS", "LARGE", "SOF-001", 1000.0, 400.0),
    (2, "BEDS", "LARGE", "BED-001", 800.0, 300.0),
    (3, "LAMPS", "SMALL", "LAM-001", 50.0, 20.0),
    (4, "DECOR", "SMALL", "DEC-001", 10.0, 5.0),
    (5, "TEXTILES", "SMALL", "TEX-001", 20.0, 8.0),
]
LINES = [
    (1, 1101, at("2025-08-02 10:00:00"), 1, 1, 1),
    (1, 1101, at("2025-08-02 10:00:00"), 1, 3, 2),
    # Two anchor families, and an add-on exactly at the window's upper bound.
    (2, 1101, at("2025-08-02 14:00:00"), 1, 1, 1),
    (2, 1101, at("2025-08-02 14:00:00"), 1, 2, 1),
    (2, 1101, at("2025-08-02 16:00:00"), 1, 4, 1),
    # The add-on is one second past the end of the window.
    (3, 1101, at("2025-08-02 11:00:00"), 2, 2, 1),
    (3, 1101, at("2025-08-02 13:00:01"), 2, 5, 1),
    # No anchor, and a duplicate line.
    (4, 1101, at("2025-08-04 12:00:00"), 3, 3, 1),
    (4, 1101, at("2025-08-04 12:00:00"), 3, 3, 1),
    # The add-on comes before the anchor.
    (5, 1101, at("2025-08-04 15:00:00"), 2, 1, 1),
    (5, 1101, at("2025-08-04 14:59:00"), 2, 3, 1),
    # An unknown product.
    (6, 1101, at("2025-08-04 16:00:00"), 4, 99, 1),
]
# The first order comes 30 min 29 s after a checkout, and the last one 30 min 30 s.
ORDERS = [
    (1, 1101, at("2025-08-02 14:30:29"), 1, "SOUP;TEA", 20.0),
    (2, 1101, at("2025-08-04 13:00:00"), 3, "TEA", 10.0),
    (3, 1101, at("2025-08-03 12:00:00"), 2, "CURRY", 30.0),
    (4, 1101, at("2025-08-04 15:29:30"), 2, "CAKE", 12.0),
]


@pytest.fixture(scope="module")
def sales(spark, tmp_path_factory):
    tables = {"receipt_lines": LINES, "products": PRODUCTS, "restaurant_orders": ORDERS}
    return Sales.from_folder(
        spark, write_data_dir(tmp_path_factory.mktemp("worked"), **tables)
    )


@pytest.mark.parametrize(
    "minutes, receipts", [(0, [1]), (119, [1]), (120, [1, 2]), (121, [1, 2, 3])]
)
def test_attach_window_bounds_are_inclusive(sales, minutes, receipts):
    assert sorted_rows(attach.attached_receipts(sales.lines, minutes)) == [
        (r,) for r in receipts
    ]


def test_anchor_and_addon_size_classes_are_configurable(sales):
    swapped = enrich_lines(
        sales.receipt_lines, sales.products, anchor_class="SMALL", addon_class="LARGE"
    )
    assert sorted_rows(attach.attached_receipts(swapped)) == [(1,), (5,)]


@pytest.mark.parametrize("metric", [metrics.attach_metrics, metrics.attach_rate_fact])
def test_attach_rates(sales, metric):
    assert sorted_rows(metric(sales.lines, sales.attached)) == [
        ("BEDS", SATURDAY, 2, 1, 0.5),
        ("SOFAS", SATURDAY, 2, 2, 1.0),
        ("SOFAS", MONDAY, 1, 0, 0.0),
    ]


def test_product_lift_uses_unit_share_as_baseline(sales):
    assert_same_rows(
        sales.addon_lift.select("anchor_family", "product_id", "p_addon", "lift"),
        [
            ("BEDS", 4, 1 / 7, 3.5),
            ("BEDS", 5, 1 / 7, 3.5),
            ("SOFAS", 3, 5 / 7, 14 / 15),
            ("SOFAS", 4, 1 / 7, 7 / 3),
        ],
    )


def test_product_lift_rounds_half_up(spark):
    # One of 10 sofa receipts contains a lamp, and lamps are 12 of 33 add-on units: lift = 0.275.
    sofas = [(receipt_id, 1, None, None, 1, 1) for receipt_id in range(10)]
    addons = [(0, 1, None, None, 3, 12), (99, 1, None, None, 4, 21)]
    tables = make_df(spark, "receipt_lines", sofas + addons), make_df(
        spark, "products", PRODUCTS
    )
    lifts = metrics.addon_lift(enrich_lines(*tables))
    assert cross_sell.top_addons_per_anchor(lifts).first().lift == 0.28


def test_family_lift_uses_all_receipts_as_baseline_and_is_sorted(sales):
    matrix = cross_sell.cross_sell_matrix(sales.all_receipts)
    assert matrix.select("anchor_family", "addon_family", "lift").collect() == [
        ("BEDS", "DECOR", 3.0),
        ("BEDS", "TEXTILES", 3.0),
        ("SOFAS", "DECOR", 2.0),
        ("SOFAS", "LAMPS", 1.33),
    ]


def test_single_family_is_not_flagged_as_below_average(sales):
    sofas = sales.attach_metrics.filter("anchor_family = 'SOFAS'")
    report = cross_sell.underperforming_anchors(sofas)
    assert sorted_rows(report) == [("SOFAS", 50.0, 50.0, "Above Average")]


def test_trend_lookback_includes_start_date(sales):
    def get_trend_dates(as_of):
        return {
            row.date
            for row in cross_sell.attach_trend(sales.attach_metrics, as_of).collect()
        }

    assert get_trend_dates(SATURDAY + dt.timedelta(days=30)) == {SATURDAY, MONDAY}
    assert get_trend_dates(SATURDAY + dt.timedelta(days=31)) == {MONDAY}
    assert get_trend_dates(None) == set()


def test_impulse_families_are_configurable(sales):
    receipts = summarize_receipts(sales.lines, impulse_families=["TEXTILES", "PLANTS"])
    rates = impulse.impulse_attach_rates(receipts)
    assert sorted_rows(rates) == [("TEXTILES", 1, 4, 25.0)]


def test_revenue_mix(sales):
    mix = revenue.revenue_mix(sales.receipts, sales.orders)
    assert sorted_rows(mix) == [(4600.0, 280.0, 72.0, 4952.0, 0.057, 990.4)]


def test_anchor_revenue_per_line_or_per_basket(sales):
    assert revenue.revenue_per_receipt(sales.lines).first() == (
        SATURDAY,
        1243.33,
        532.86,
        7,
        3,
    )
    per_basket = revenue.revenue_per_receipt(sales.lines, per_line=False)
    assert per_basket.first() == (SATURDAY, 1243.33, 1243.33, 3, 3)


def test_conversion_does_not_double_count_orders(sales):
    assert sorted_rows(sales.conversion) == [
        (SATURDAY, 2, 1, 20.0, 0.5),
        (MONDAY, 1, 1, 12.0, 1.0),
    ]


@pytest.mark.parametrize(
    "once, expected", [(False, (52.0, 2, 17.33)), (True, (32.0, 2, 16.0))]
)
def test_restaurant_revenue_per_basket_or_per_order(sales, once, expected):
    attributed_df = restaurant.anchor_restaurant_revenue(
        sales.baskets, sales.restaurant_day, once
    )
    assert attributed_df.first() == expected


def test_gaps_are_rounded_before_bucketing(sales):
    inputs = sales.all_receipts, sales.baskets, sales.orders
    assert restaurant.checkout_to_restaurant_gap(*inputs).collect() == [
        ("0-30 min", 1, 33.3),
        ("31-60 min", 1, 33.3),
        ("Over 180 min", 1, 33.3),
    ]
    assert restaurant.checkout_to_restaurant_gap(
        *inputs, edges=(29, 270)
    ).collect() == [("30-270 min", 3, 100.0)]
