"""Test cross-receipt attachment for regular and skewed (high-volume) loyalty cards."""

import pytest

from tests.odd_rows import GUEST_CARD
from tests.support import (
    assert_matches_sql,
    at,
    physical_plan,
    sorted_rows,
    write_data_dir,
)
from tillwise.operators import attach
from tillwise.plans.sales import Sales
from tillwise.queries.baskets import cross_receipt_attach
from tillwise.queries.sql import load_expected_sql

BED, CHAIR, VAN = 1, 2, 3
PRODUCTS = [(BED, "BEDS", "LARGE"), (CHAIR, "CHAIRS", "SMALL"), (VAN, "SERVICES", None)]


def test_regular_cards_shuffle_lines_and_windows_once_each(spark, odd_dir):
    assert (
        physical_plan(cross_receipt_attach(spark, odd_dir)).count("hashpartitioning")
        == 2
    )


def test_partition_count_scales_with_line_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(attach, "LINES_PER_TASK", 2)
    lines = [(n, 1, at("2026-01-05"), n, BED, 1) for n in range(1000)]
    data_dir = write_data_dir(tmp_path, products=PRODUCTS, receipt_lines=lines)
    assert ", 500), REPARTITION" in physical_plan(cross_receipt_attach(spark, data_dir))


def test_skewed_card_is_excluded_from_line_shuffle(
    spark, odd_dir, configure, monkeypatch
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    lines = Sales.from_folder(spark, odd_dir).lines
    monkeypatch.setattr(attach, "BUSY_CARD_LINES", lines.count() // 8)
    windows = attach.cross_receipt_attach(lines)
    assert f"Not(EqualTo(loyalty_id,{GUEST_CARD}))" in physical_plan(windows)
    assert_matches_sql(windows, odd_dir, load_expected_sql("cross_receipt_attach"))


@pytest.mark.parametrize("minutes", [0, 120, 3000])
def test_skewed_and_regular_paths_match_on_edge_case_rows(
    spark, odd_dir, monkeypatch, minutes
):
    lines = Sales.from_folder(spark, odd_dir).lines
    expected = sorted_rows(attach.cross_receipt_attach(lines, minutes))
    monkeypatch.setattr(attach, "BUSY_CARD_LINES", 0)
    assert (
        expected
        and sorted_rows(attach.cross_receipt_attach(lines, minutes)) == expected
    )


@pytest.mark.parametrize("busy_card_lines", [0, 1000])
def test_attach_window_boundaries(spark, tmp_path, monkeypatch, busy_card_lines):
    monkeypatch.setattr(attach, "BUSY_CARD_LINES", busy_card_lines)
    scans = [
        (1, at("2026-01-05 12:00:00.9"), 5, BED),
        (1, at("2026-01-05 12:00:00.1"), 5, CHAIR),
        (1, at("2026-01-05 12:00:00.1"), 5, CHAIR),
        (1, at("2026-01-05 12:30"), 5, VAN),
        (1, at("2026-01-05 12:30"), None, BED),
        (1, None, 5, CHAIR),
        (None, at("2026-01-05 12:30"), 5, CHAIR),
        (2, at("2026-01-05 11:59:59"), 5, CHAIR),
        (2, at("2026-01-05 14:00:00.9"), 5, CHAIR),
        (2, at("2026-01-05 14:00:01"), 5, CHAIR),
        (3, at("2026-01-05 23:30"), 5, BED),
        (3, at("2026-01-06 00:10"), 5, BED),
        (3, at("2026-01-06 00:10"), 5, CHAIR),
    ]
    lines = [
        (receipt_id, 1, ts, loyalty_id, product_id, 1)
        for receipt_id, ts, loyalty_id, product_id in scans
    ]
    data_dir = write_data_dir(tmp_path, products=PRODUCTS, receipt_lines=lines)
    assert sorted_rows(cross_receipt_attach(spark, data_dir)) == [
        (1, 5, at("2026-01-05 12:00:00.9"), 2, 1, 1),
        (3, 5, at("2026-01-05 23:30"), 0, 0, 0),
    ]
