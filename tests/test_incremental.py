"""Tests for batched tables and the incremental jobs that write to them."""

import contextlib

import pytest

from tests import odd_rows
from tests.support import assert_matches_sql, at, make_df, physical_plan, sorted_rows
from tillwise.plans.incremental import (
    BasketMerge,
    CurrentOrders,
    DailyRevenueLedger,
    compute_key_ranges,
    filter_by_batch_keys,
)
from tillwise.queries.sql import load_expected_sql
from tillwise.sources import batched
from tillwise.sources.literals import create_literal_df
from tillwise.sources.tables import read_table, replay_load_batches
from tillwise.sources.workspace import list_names, materialize

BED, CHAIR = 2, 16


class SimulatedCrash(Exception):
    pass


@contextlib.contextmanager
def crash_before_commit(table):
    """Make a write to ``table`` fail after writing its data files but before committing."""
    create_marker = batched.create_marker

    def failing_create_marker(spark, location):
        if location.startswith(f"{table.location}/commits/"):
            raise SimulatedCrash
        create_marker(spark, location)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(batched, "create_marker", failing_create_marker)
        yield


def read_batch_output(spark, table, batch_id):
    return spark.read.parquet(f"{table.location}/data/*_batch{batch_id}_*")


@pytest.fixture
def products(spark):
    return make_df(spark, "products", odd_rows.PRODUCTS)


def line(receipt_id, ts, product_id, loaded_at=None):
    return (receipt_id, 1, at(ts), 100, product_id, 1, at(loaded_at or ts))


def test_keyed_table_keeps_latest_row_across_compactions(spark, tmp_path):
    table = batched.KeyedTable(spark, str(tmp_path), ["key"], merge_every=2)
    with pytest.raises(LookupError):
        table.read()
    expected = {}
    for batch_id, changes in enumerate(
        [{1: "a", None: "b"}, {2: "c"}, {1: None}, {None: "d"}, {}]
    ):
        table.upsert(
            create_literal_df(spark, list(changes.items()), "key int, text string"),
            batch_id,
        )
        expected |= changes
        assert sorted_rows(table.read()) == sorted_rows(expected.items())
    table.upsert(create_literal_df(spark, [(2, "again")], "key int, text string"), 1)
    assert sorted_rows(table.read()) == sorted_rows(expected.items())
    assert len({path.split("/")[-2] for path in table.read().inputFiles()}) == 2


def test_compaction_reduces_dirs_read_and_preserves_earlier_snapshots(spark, tmp_path):
    def count_input_dirs(df):
        return len({path.split("/")[-2] for path in df.inputFiles()})

    table = batched.AppendTable(spark, str(tmp_path), merge_every=3)
    for i in range(9):
        table.append(spark.range(i, i + 1, 1, 1), batch_id=100 - i)
    with crash_before_commit(table):
        table.append(spark.range(9, 10), batch_id=91)
    assert (table.read().count(), count_input_dirs(table.read())) == (9, 5)

    table.append(spark.range(9, 10), batch_id=91)
    assert (
        sorted_rows(table.read()) == sorted_rows(spark.range(10))
        and count_input_dirs(table.read()) == 2
    )
    assert spark.read.parquet(f"{table.location}/data/*_batch*").count() == 10
    assert sorted_rows(table.append(spark.range(50, 60), batch_id=96)) == [(4,)]
    assert sorted_rows(table.read_before(96)) == sorted_rows(spark.range(4))
    assert table.read_before(100) is None
    with pytest.raises(LookupError):
        table.read_before(7)


def test_read_does_not_list_full_commit_history(spark, tmp_path, monkeypatch):
    table = batched.AppendTable(spark, str(tmp_path), merge_every=3)
    listed_names = []
    for batch_id in range(20):
        table.append(spark.range(batch_id, batch_id + 1, 1, 1), batch_id)

    def spy_list_names(spark, folder):
        listed_names.extend(names := list_names(spark, folder))
        return names

    monkeypatch.setattr(batched, "list_names", spy_list_names)
    assert sorted_rows(table.read()) == sorted_rows(spark.range(20))
    assert (
        len(listed_names) == 10 and len(list(tmp_path.glob("commits/*/[0-9]*"))) == 28
    )

    reopened_table = batched.AppendTable(spark, str(tmp_path), merge_every=2)
    reopened_table.append(spark.range(20, 21), 20)
    assert sorted_rows(reopened_table.read()) == sorted_rows(spark.range(21))


def test_outlier_keys_do_not_widen_key_ranges(spark):
    recent_keys = range(9_000_000, 9_001_000)
    outlier_keys = [-(2**63), 5, 2**63 - 1]
    batch_df = create_literal_df(
        spark, [(key,) for key in [*recent_keys, *outlier_keys, None]], "id bigint"
    )
    ranges = compute_key_ranges(batch_df, "id")
    assert sum(high - low + 1 for low, high in ranges) == len(recent_keys) + len(
        outlier_keys
    )
    assert all(
        any(low <= key <= high for low, high in ranges)
        for key in [*recent_keys, *outlier_keys]
    )
    assert compute_key_ranges(batch_df.filter("id IS NULL"), "id") == []


def test_key_ranges_are_pushed_down_to_history_scan(spark, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    history_df = materialize(spark.range(10_000), "history")
    batch_df = create_literal_df(
        spark, [(5,), (9998,), (9999,), (10_000,), (None,)], "id bigint"
    )
    matched_df = filter_by_batch_keys(history_df, batch_df, "id")
    assert sorted_rows(matched_df) == [(5,), (9998,), (9999,)]
    assert "LessThanOrEqual(id,5)" in physical_plan(matched_df)
    assert "GreaterThanOrEqual(id,9998)" in physical_plan(matched_df)


def test_compute_key_ranges_scans_batch_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(record_batches):
        for record_batch in record_batches:
            rows_read.add(record_batch.num_rows)
            yield record_batch

    ranges = compute_key_ranges(
        spark.range(0, 50_000, 1, 2).mapInArrow(count_rows, "id bigint"), "id"
    )
    assert [key for low, high in ranges for key in range(low, high + 1)] == list(
        range(50_000)
    )
    assert rows_read.value == 50_000


def test_key_ranges_are_capped_at_max_history_key(spark, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    history_df = materialize(spark.range(3000), "history")
    matched_df = filter_by_batch_keys(
        history_df, materialize(spark.range(30_000), "batch"), "id"
    )
    assert sorted_rows(matched_df) == sorted_rows(history_df)
    assert "LessThanOrEqual(id,2999)" in physical_plan(matched_df)


@pytest.mark.parametrize("hot", [-(2**62), 0, 2**62])
@pytest.mark.parametrize("end", [9000, 10_100, 12_000, 50_000])
def test_filter_by_batch_keys_matches_semi_join_for_any_key_overlap(spark, hot, end):
    def make_skewed_keys(*bounds):
        return spark.range(*bounds).selectExpr(f"IF(id % 5 = 0, {hot}, id) AS id")

    history_df = make_skewed_keys(end)
    batch_df = make_skewed_keys(10_000, 30_000)
    assert sorted_rows(filter_by_batch_keys(history_df, batch_df, "id")) == sorted_rows(
        history_df.join(batch_df, "id", "semi")
    )


@pytest.mark.parametrize(
    "stored, arrived",
    [
        ([], [1, None]),
        ([1, None], []),
        ([1, None], [None, None]),
        ([1, 2], [3, 4]),
        (
            [-(2**63), -1, 0, 0, 7, None, 2**63 - 1],
            [-(2**63), -1, -1, 0, 8, None, 2**63 - 1],
        ),
    ],
)
def test_filter_by_batch_keys_keeps_duplicates_and_excludes_null_keys(
    spark, stored, arrived
):
    history_df, batch_df = (
        create_literal_df(spark, [*zip(ids)], "id bigint") for ids in (stored, arrived)
    )
    expected = [(key,) for key in stored if key is not None and key in arrived]
    assert sorted_rows(filter_by_batch_keys(history_df, batch_df, "id")) == expected


def test_late_lines_set_or_clear_attached_only_for_their_receipt(
    spark, products, tmp_path
):
    job = BasketMerge(products, str(tmp_path))
    steps = [
        ([line(1, "2026-01-05 12:00", BED), line(2, "2026-01-05 12:00", BED)], 0),
        ([line(1, "2026-01-05 13:00", CHAIR)], 1),
        ([line(1, "2026-01-05 09:00", BED)], 0),
    ]
    for batch_id, (lines, expected_attached) in enumerate(steps):
        job.apply(make_df(spark, "receipt_lines", lines), batch_id)
        assert sorted_rows(job.read().select("receipt_id", "attached")) == [
            (1, expected_attached),
            (2, 0),
        ]
    assert sorted_rows(read_batch_output(spark, job.table, 2).select("receipt_id")) == [
        (1,)
    ]


def test_late_line_restates_only_its_date(spark, products, tmp_path):
    job = DailyRevenueLedger(products, str(tmp_path))
    on_time_lines = [
        line(1, "2026-01-05 12:00", BED, "2026-01-06 12:00"),
        line(2, "2026-01-06", BED),
    ]
    late_lines = [line(1, "2026-01-05 12:59:59", CHAIR, "2026-01-06 13:00")]
    for batch_id, lines in enumerate([on_time_lines, late_lines]):
        job.apply(make_df(spark, "receipt_lines", lines), batch_id)
    assert sorted_rows(job.read().drop("date")) == [
        (1, 500.0, 0, 0.0, at("2026-01-06")),
        (2, 545.0, 1, 45.0, at("2026-01-06 13:00")),
    ]
    assert read_batch_output(spark, job.table, 1).count() == 1


@pytest.mark.parametrize(
    "query, table, start",
    [
        ("incremental_basket_merge", "receipt_lines", BasketMerge),
        ("incremental_daily_revenue", "receipt_lines", DailyRevenueLedger),
        ("restaurant_orders_upsert", "restaurant_orders", CurrentOrders),
    ],
)
def test_jobs_are_idempotent_across_crashes_and_replays(
    spark, products, odd_dir, tmp_path, query, table, start
):
    def create_job():
        return start(spark if start is CurrentOrders else products, str(tmp_path))

    batches = dict(replay_load_batches(read_table(spark, odd_dir, table)))
    job = create_job()
    job.apply(batches[0], 0)
    rows_before_crash = sorted_rows(job.read())
    with crash_before_commit(job.table):
        job.apply(batches[1], 1)
    assert sorted_rows(job.read()) == rows_before_crash

    job = create_job()
    for batch_id in (0, 1, 1, 2, 0):
        job.apply(batches[batch_id], batch_id)
    assert_matches_sql(job.read(), odd_dir, load_expected_sql(query))
    if start is BasketMerge:
        assert_matches_sql(job.history.table.read(), odd_dir, "FROM receipt_lines")


def test_stale_order_does_not_overwrite_newer_version(spark, odd_dir, tmp_path):
    batches = dict(replay_load_batches(read_table(spark, odd_dir, "restaurant_orders")))
    job = CurrentOrders(spark, str(tmp_path))
    for batch_id, load_id in enumerate([2, 0, 1, 0]):
        job.apply(batches[load_id], batch_id)
    assert_matches_sql(
        job.read(), odd_dir, load_expected_sql("restaurant_orders_upsert")
    )
