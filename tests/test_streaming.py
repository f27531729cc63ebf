"""Tests that streaming results match batch results across arrival orders, restarts and replays."""

import random
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests import odd_rows
from tests.support import (
    arrow_table,
    assert_matches_sql,
    assert_same_rows,
    at,
    sorted_rows,
    write_data_dir,
)
from tillwise.ml.features import RESTAURANT_FEATURES
from tillwise.ml.propensity import decide_coupons
from tillwise.plans.sales import Sales
from tillwise.plans.training import fit_restaurant_model
from tillwise.queries.sql import load_expected_sql
from tillwise.sources.literals import create_literal_df
from tillwise.sources.tables import stream_table
from tillwise.sources.workspace import RollingMaterializer
from tillwise.streaming import jobs

FACT_TABLES = ("receipt_lines", "restaurant_orders")


class FileStreamFixture:
    """File stream sources for the fact tables, plus a working directory for the consuming job."""

    def __init__(self, spark, root):
        self.data_dir = root / "data"
        self.folder = str(root / "job")
        for name in FACT_TABLES:
            (self.data_dir / f"{name}.parquet").mkdir(parents=True)
        self.lines, self.orders = (
            stream_table(spark, str(self.data_dir), n, 1) for n in FACT_TABLES
        )

    def deliver(self, name, rows):
        table_dir = self.data_dir / f"{name}.parquet"
        pq.write_table(
            arrow_table(name, rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )


def delete_last_commit(job_dir):
    """Simulate a crash after a micro-batch is written but before its checkpoint commit."""
    commits_dir = Path(job_dir, "progress", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def random_split_in_thirds(name):
    rows = odd_rows.tables()[name]
    random.Random(2).shuffle(rows)
    return [rows[offset::3] for offset in range(3)]


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamFixture(spark, tmp_path)


@pytest.fixture(scope="module")
def sales(spark, odd_dir):
    return Sales.from_folder(spark, odd_dir)


@pytest.fixture(scope="module")
def model(sales):
    return fit_restaurant_model(sales.restaurant_examples)[0]


@pytest.fixture
def advice(spark):
    top_n_schema = ", ".join(
        f"top_{rank} string, top_{rank}_rate double" for rank in (1, 2, 3)
    )
    row = ("BEDS", "CHAIRS", 0.5, "DECOR", 0.4, "LAMPS", 0.3)
    return create_literal_df(spark, [row], f"anchor_family string, {top_n_schema}")


@pytest.mark.parametrize(
    "query, track",
    [
        ("stream_hourly_revenue", jobs.track_hourly_revenue),
        ("stream_attach_status", jobs.track_attach_status),
        ("stream_restaurant_conversion", jobs.track_restaurant_conversion),
    ],
)
def test_tables_are_up_to_date_after_each_run(
    feed, sales, odd_dir, tmp_path, query, track
):
    streams = [feed.lines, feed.orders] if "restaurant" in query else [feed.lines]
    batches = {name: random_split_in_thirds(name) for name in FACT_TABLES}

    first_batch = {name: batches[name][0] for name in FACT_TABLES}
    for name, rows in first_batch.items():
        feed.deliver(name, rows)
    snapshot_dir = write_data_dir(
        tmp_path / "so-far", products=odd_rows.PRODUCTS, **first_batch
    )
    result = track(*streams, sales.products, feed.folder).result()
    assert_matches_sql(result, snapshot_dir, load_expected_sql(query))

    delete_last_commit(feed.folder)
    for name in FACT_TABLES:
        for rows in batches[name][1:]:
            feed.deliver(name, rows)
    for _ in range(2):
        result = track(*streams, sales.products, feed.folder).result()
        assert_matches_sql(result, odd_dir, load_expected_sql(query))


def test_running_stream_processes_new_lines(feed, sales):
    live_table = jobs.track_attach_status(
        feed.lines, sales.products, feed.folder, "100 milliseconds"
    )
    chair, bed = 16, 2
    steps = [
        ("13:00", chair, []),
        ("12:00", bed, [(1, at("2026-01-05 12:00"), 1, 1)]),
        ("09:00", bed, [(1, at("2026-01-05 09:00"), 0, 0)]),
    ]
    try:
        for time, product, expected in steps:
            feed.deliver(
                "receipt_lines", [(1, 1, at(f"2026-01-05 {time}"), 101, product, 1)]
            )
            live_table.query.processAllAvailable()
            assert sorted_rows(live_table.read()) == expected
    finally:
        live_table.query.stop()


@pytest.mark.parametrize("chosen", [None, "HDFSBackedStateStoreProvider"])
def test_state_store_defaults_to_rocksdb_unless_configured(
    spark, configure, feed, sales, chosen
):
    conf_key = "spark.sql.streaming.stateStore.providerClass"
    if chosen:
        configure(
            {conf_key: f"org.apache.spark.sql.execution.streaming.state.{chosen}"}
        )
    original_provider = spark.conf.get(conf_key, None)
    feed.deliver("receipt_lines", [(1, 1, at("2026-01-05"), 101, 2, 1)])
    live_table = jobs.track_hourly_revenue(feed.lines, sales.products, feed.folder)
    assert live_table.result().count() == 1
    metrics = live_table.query.lastProgress.stateOperators[0].customMetrics
    assert any(name.startswith("rocksdb") for name in metrics) == (not chosen)
    assert spark.conf.get(conf_key, None) == original_provider


def test_checkout_scores_match_batch_scores_of_complete_receipts(feed, sales, model):
    def run():
        inputs = feed.lines, sales.products, sales.members
        return jobs.score_checkouts(*inputs, model, feed.folder).result()

    first_batch, *remaining_batches = random_split_in_thirds("receipt_lines")
    feed.deliver("receipt_lines", first_batch)
    run()
    delete_last_commit(feed.folder)
    for rows in remaining_batches:
        feed.deliver("receipt_lines", rows)
    decisions = run()
    expected = decide_coupons(model, sales.restaurant_examples).filter("scorable")
    assert_same_rows(decisions, expected.select(decisions.columns))

    scored_receipt_id = decisions.first().receipt_id
    non_member_id = 555
    feed.deliver(
        "receipt_lines", [(scored_receipt_id, 1, at("2020-01-01"), non_member_id, 2, 1)]
    )
    assert run().filter(f"receipt_id = {scored_receipt_id}").isEmpty()


def test_checkout_scoring_materializes_only_required_columns(
    feed, sales, model, monkeypatch
):
    materialized_cols = set()
    original_replace = RollingMaterializer.replace

    def record_columns(materializer, df):
        materialized_cols.update(df.columns)
        return original_replace(materializer, df)

    monkeypatch.setattr(RollingMaterializer, "replace", record_columns)
    feed.deliver("receipt_lines", [(1, 1, at("2026-01-05"), 101, 2, 1)])
    live_table = jobs.score_checkouts(
        feed.lines, sales.products, sales.members, model, feed.folder
    )
    assert live_table.result().count() == 1
    assert materialized_cols - set(RESTAURANT_FEATURES) == {
        "receipt_id",
        "loyalty_id",
        "_salt",
    }


@pytest.mark.parametrize("job", [jobs.score_checkouts, jobs.suggest_addons])
def test_hot_and_null_keys_are_balanced_across_tasks(
    configure, feed, sales, model, advice, job
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    bed, null_family_product, sofa = 2, 3, 4
    key_pairs = [(101, bed), (None, null_family_product), (102, sofa)]
    feed.deliver(
        "receipt_lines",
        [(n, 1, at("2026-01-05"), *key_pairs[n % 3], 1) for n in range(6000)],
    )
    inputs = [sales.members, model] if job is jobs.score_checkouts else [advice]
    result = job(feed.lines, sales.products, *inputs, feed.folder).result()
    assert result.dropna().filter("receipt_id % 3 = 0").count() == 2000

    # Each join task writes one file.
    task_outputs = [
        pq.read_table(path)
        for path in Path(feed.folder, "table").rglob("part-*.parquet")
    ]
    keys_per_task = [output["receipt_id"].to_numpy() % 3 for output in task_outputs]
    row_counts = np.array([np.bincount(keys, minlength=3) for keys in keys_per_task])
    assert row_counts.sum(axis=0).tolist() == [2000] * 3
    assert len(task_outputs) == 8 and row_counts.max() < 2 * row_counts.mean()


def test_offers_exclude_families_already_in_basket(feed, sales, advice):
    bed, chair, decor, lamp = 2, 16, 11, 10
    for products, expected_offer in [
        ([bed, decor], "CHAIRS"),
        ([chair], "LAMPS"),
        ([lamp], None),
    ]:
        feed.deliver(
            "receipt_lines", [(1, 1, None, None, product, 1) for product in products]
        )
        offers = jobs.suggest_addons(
            feed.lines, sales.products, advice, feed.folder
        ).result()
        assert sorted_rows(offers.drop("offer_rate")) == [(1, "BEDS", expected_offer)]


def test_each_till_file_is_ingested_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    job_dir = str(tmp_path / "job")
    landing_dir.mkdir()

    def write_csv(name, *records):
        header = "receipt_id,store_id,ts,loyalty_id,product_id,qty"
        (landing_dir / name).write_text("\n".join([header, *records]))

    def run():
        ingested_df = jobs.ingest_till_files(spark, str(landing_dir), job_dir).result()
        return sorted_rows(jobs.build_ingest_report(ingested_df))

    # The malformed records are synthetic test data.
    write_csv("receipts_1.csv", "1,1,2026-01-05 10:00:00,7,2,3", "", "1,1,never,7,2,4")
    assert run() == [("receipts_1.csv", 2, 1, 1, 7)]
    delete_last_commit(job_dir)
    write_csv("receipts 2+.csv", "end of export")
    assert (
        run()
        == run()
        == [("receipts 2+.csv", 1, 1, 0, 0), ("receipts_1.csv", 2, 1, 1, 7)]
    )
