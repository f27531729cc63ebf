"""Tests for null handling, tie-breaking and boundaries in reports, with hand-computed results."""

import datetime as dt

import pytest

from tests.support import at, sorted_rows, write_data_dir
from tillwise.queries import discover_queries

BED, NAMELESS, LAMP, DECOR, CHAIR, UNPRICED, UNKNOWN = range(1, 8)
PRODUCTS = [
    (BED, "BEDS", "LARGE", "B", 100.0),
    (NAMELESS, None, "LARGE", "N", 50.0),
    (LAMP, "LAMPS", "SMALL", "L", 10.0),
    (DECOR, "DECOR", "SMALL", "D", 2.0),
    (CHAIR, "CHAIRS", "SMALL", "C", 25.0),
    (UNPRICED, None, "SMALL", "U", None),
]
MONDAY = at("2026-01-05 10:00")


def after(days=0, minutes=0, seconds=0):
    return MONDAY + dt.timedelta(days=days, minutes=minutes, seconds=seconds)


def line(receipt_id, product_id, ts=MONDAY, card=None, qty=1, store=1):
    return receipt_id, store, ts, card, product_id, qty


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, lines, **tables):
        data_dir = write_data_dir(
            tmp_path, receipt_lines=lines, **{"products": PRODUCTS, **tables}
        )
        return sorted_rows(discover_queries()[name](spark, data_dir))

    return run_query


def test_menu_mix_normalizes_case_keeps_accents_and_never_matches_null_loyalty_id(run):
    orders = [
        (1, 1, MONDAY, 7, " Soup;SOUP ;;CRÈME;creme"),
        (2, 1, MONDAY, None, "soup"),
        (2, 1, MONDAY, None, "soup"),
        (3, 1, after(days=1), 7, "tea;soup"),
        (4, 1, MONDAY, 7, None),
    ]
    lines = [line(None, BED, card=7), line(1, BED), line(2, LAMP, after(days=1), 7)]
    assert run("menu_mix", lines, restaurant_orders=orders) == [
        (False, "soup", 3, 2, 0.75),
        (False, "tea", 1, 1, 0.25),
        (True, "creme", 1, 1, 0.25),
        (True, "crème", 1, 1, 0.25),
        (True, "soup", 2, 1, 0.5),
    ]


def test_follow_up_window_covers_days_1_to_30_after_first_anchor(run):
    lines = [
        *(line(1, BED, after(days=day), 7) for day in (0, 20)),
        *(line(None, LAMP, after(days=day), 7) for day in (0, 1, 30, 31)),
        line(2, DECOR, after(days=2), 7, qty=-1),
        line(3, BED, card=8),
        line(3, LAMP, None, 8),
        line(4, NAMELESS, card=9),
        line(5, UNPRICED, after(days=3), 9),
        line(6, BED),
    ]
    assert run("follow_up_addons", lines) == [
        ("BEDS", 2, 1, 0.5, 18.0),
        (None, 1, 1, 1.0, 0.0),
    ]


def test_scorecard_takes_min_store_loyalty_id_and_timestamp_independently(run):
    lines = [
        line(1, BED, after(days=6), card=9, store=2),
        line(1, CHAIR, after(days=6, minutes=120), card=None, store=1),
        line(1, UNPRICED, after(days=7), card=7, store=None),
        line(2, BED),
        line(2, LAMP, None, qty=0),
        line(3, UNPRICED, store=2),
        *(line(4, BED, None), line(5, BED, store=None), line(None, BED)),
    ]
    orders = [(1, 5, after(days=6), 7), (2, 1, MONDAY, None)]
    assert run("store_kpi_scorecard", lines, restaurant_orders=orders) == [
        (1, MONDAY.date(), 2, 2, 0.5, 0.5, 0.5, 25 / 225),
        (2, MONDAY.date(), 1, 0, None, None, None, None),
    ]


def test_customer_profile_breaks_ties_by_name_and_is_zero_without_purchases(run):
    lines = [line(1, product, card=7) for product in (LAMP, DECOR, UNPRICED, UNPRICED)]
    lines += [line(None, BED, None, 7), line(2, UNKNOWN, after(days=9), 7)]
    orders = [(1, 1, MONDAY, 7, None, 4.5)] * 2 + [(2, 1, None, 7, None, -1.0)]
    tables = {"loyalty_members": [(7,), (8,)], "restaurant_orders": orders}
    assert run("customer_profile", lines, **tables) == [
        (7, 1, 0, 100.0, 12.0, 1, 8.0, MONDAY.date(), "DECOR"),
        (8, 0, 0, 0.0, 0.0, 0, 0.0, None, None),
    ]


def test_campaign_effect_deduplicates_days_and_dates_receipts_by_first_anchor(run):
    campaigns = [
        ("LAMPS", "2026-01-05", "2026-01-06"),
        ("LAMPS", "2026-01-06", "2026-01-06"),
        ("DECOR", "2026-01-07", "9999-12-31"),
        ("CHAIRS", "2030-01-01", "2030-01-01"),
        ("BEDS", "2026-01-06", "2026-01-05"),
        (None, "2026-01-05", "2026-01-06"),
    ]
    lines = [
        *(
            line(1, BED, after(days=1)),
            line(1, BED, after(days=2)),
            line(1, LAMP, None),
        ),
        *(line(2, BED, after(days=2)), line(2, LAMP), line(2, DECOR)),
        *(line(3, BED, after(days=2)), line(4, BED, None), line(None, BED)),
    ]
    assert run("campaign_attach_effect", lines, campaigns=campaigns) == [
        ("CHAIRS", 0, 3, None, 0.0, None),
        ("DECOR", 2, 1, 0.5, 0.0, None),
        ("LAMPS", 1, 2, 1.0, 0.5, 2.0),
    ]


def test_impulse_by_hour_counts_distinct_anchor_times_and_receipts(run):
    lines = [
        *(line(1, BED), line(1, BED), line(1, BED, after(minutes=5))),
        *(line(1, LAMP, None), line(1, LAMP, after(days=1))),
        *(line(None, BED), line(None, DECOR)),
        *(line(2, BED, None), line(2, DECOR), line(3, BED, after(minutes=60))),
    ]
    assert run("impulse_by_hour", lines) == [(10, "LAMPS", 1, 3, 33.3)]


def test_impulse_items_per_basket_counts_only_lines_on_anchor_date(run):
    lines = [line(n, BED) for n in range(8)] + [
        line(0, LAMP, qty=5),
        line(1, LAMP, after(days=1)),
    ]
    lines += [line(9, BED, None), line(9, LAMP, None)]
    lines += [line(None, BED, after(days=2)), line(None, LAMP, after(days=2))]
    assert run("impulse_items_per_basket", lines) == [
        (MONDAY.date(), 8, 1, 0.13),
        (after(days=2).date(), 0, 0, None),
        (None, 1, 0, 0.0),
    ]


def test_top_impulse_items_breaks_ties_by_id_and_ranks_null_sales_last(run):
    products = [(n, "LAMPS", None, None, 1.0) for n in range(22)] + [
        (20, "DECOR", None, None, None)
    ]
    lines = [line(None, n) for n in range(1, 20)] + [
        line(1, 0, qty=None),
        line(1, 21, qty=-1),
    ]
    lines += [line(1, 20, qty=3), line(1, 20, qty=-1), line(2, 20, qty=None)]
    assert run("top_impulse_items", lines, products=products) == [
        ("DECOR", 20, None, None, 2, 2),
        *(("LAMPS", n, None, 1.0, 1, 0) for n in range(1, 19)),
        ("LAMPS", 20, None, 1.0, 2, 2),
    ]


def test_attach_window_includes_upper_bound_and_excludes_lines_before_anchor(run):
    addon_times = [
        after(seconds=0.9),
        after(minutes=5),
        after(minutes=5, seconds=1),
        after(seconds=-1),
    ]
    lines = [line(n, BED) for n in range(5)] + [line(None, BED), line(4, LAMP, None)]
    lines += [line(n, LAMP, ts) for n, ts in enumerate(addon_times)]
    attached_by_window = {0: 1, 5: 2, 15: 3, 30: 3, 60: 3, 120: 3, 240: 3}
    expected = [
        ("BEDS", minutes, count, 5, count / 5)
        for minutes, count in attached_by_window.items()
    ]
    assert run("attach_rate_by_window", lines) == expected


def test_anchor_days_are_compared_only_with_matched_controls(run):
    anchor_lines = [line(1, BED, card=card) for card in (1, 2, 3)] + [
        line(2, NAMELESS, card=3)
    ]
    control_lines = [line(3, LAMP, card=card) for card in (4, 5, 6, 7, 8)]
    orders = [(card, 1, MONDAY, card) for card in (1, 3, 4, 8)]
    members = [(1, None, None), (8, None, 4)]
    tables = {"loyalty_members": members, "restaurant_orders": orders}
    assert run("anchor_restaurant_effect", anchor_lines + control_lines, **tables) == [
        ("BEDS", 3, 2 / 3, 0.4, 2, 0.5, 0.25, 2.0),
        (None, 1, 1.0, 0.4, 0, None, None, None),
    ]
