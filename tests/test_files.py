"""Test CSV exports, chart files and intermediate storage. The malformed records are synthetic."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.odd_rows import PRODUCTS
from tests.support import (
    make_archive_rows,
    arrow_table,
    assert_same_rows,
    at,
    make_df,
    sorted_rows,
    write_data_dir,
)
from tillwise.queries import staging, streams
from tillwise.sources import exports
from tillwise.sources.charts import read_chart, write_chart
from tillwise.sources.literals import create_literal_df
from tillwise.sources.schemas import RECORD_SCHEMAS
from tillwise.sources.tables import read_table, replay_load_batches
from tillwise.sources.workspace import (
    RollingMaterializer,
    list_names,
    materialize,
    get_shared_folder,
)


def test_read_export_preserves_all_records(spark, tmp_path):
    header = "loyalty_id,home_distance_km,household_size"
    lines = [
        header,
        "1,2.5,3",
        "1,2.5,3",
        "",
        '"2","1,5", 4 ,more',
        "3",
        header,
        "# the end",
    ]
    (tmp_path / "loyalty_1.csv").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "loyalty_2.csv").write_text(header)
    (tmp_path / "products.csv").write_text("product_id\n9\n")
    assert sorted_rows(
        exports.read_export(spark, str(tmp_path), "loyalty_members")
    ) == [
        (1, 2.5, 3),
        (1, 2.5, 3),
        (2, None, 4),
        (3, None, None),
        (None, None, None),
        (None, None, None),
    ]


@pytest.mark.parametrize(
    "table, rows",
    [
        ("products", [*PRODUCTS, (20, "X", "Y", "back\\slash\\", 12_345_678.9, 0.01)]),
        (
            "restaurant_orders",
            [(1, 2, at("2026-03-08 02:30:00"), None, " 抹茶, hot;TEA ", -1.5)],
        ),
    ],
)
def test_exports_round_trip(spark, tmp_path, table, rows):
    exports.write_export(make_df(spark, table, rows), str(tmp_path), table)
    assert_same_rows(exports.read_export(spark, str(tmp_path), table), rows)


def test_restore_archive_splits_large_files_without_data_loss(spark, tmp_path, odd_dir):
    lines = exports.read_archive(spark, odd_dir, "receipt_lines")
    exports.restore_archive(lines, str(tmp_path), "receipt_lines", lines_per_part=100)
    parts = [path.read_text().splitlines() for path in tmp_path.rglob("part-*.txt")]
    assert len(parts) > 8 and max(map(len, parts)) <= 101
    assert_same_rows(
        exports.read_export(spark, str(tmp_path), "receipt_lines"),
        exports.parse_archive(lines, "receipt_lines").select(
            RECORD_SCHEMAS["receipt_lines"].names
        ),
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_embedded_carriage_return_does_not_split_record(spark, tmp_path, line_end):
    lines = [
        "family,start,end,type",
        "a\rb,c,d,e",
        'a,"b\rc",d,"e,f"',
        "a,b",
        "a,b,c,",
        "",
        "a,",
    ]
    (tmp_path / "campaigns.csv").write_bytes(
        "".join(line + line_end for line in lines).encode()
    )
    assert exports.read_export(spark, str(tmp_path), "campaigns").collect() == [
        ("a\rb", "c", "d", "e"),
        ("a", "b\rc", "d", "e,f"),
        ("a", "b", None, None),
        ("a", "b", "c", None),
        ("a", None, None, None),
    ]


def test_archives_preserve_carriage_returns_and_long_file_names(spark, tmp_path):
    file_names = ["é/" * 123 + ".csv", "é/" * 123 + ".CSV", ""]
    data_dir = write_data_dir(
        tmp_path,
        products_csv=make_archive_rows(
            file_names[0], "header", "1,A,SMALL,x\ry,1.0,2.0", "2,B,SMALL,z\r"
        ),
        receipts_csv=[
            row
            for name in file_names
            for row in make_archive_rows(name, "header", "1,\r,,,,3", "2")
        ],
    )
    assert sorted_rows(staging.stage_products(spark, data_dir)) == [
        (1, "A", "SMALL", "x\ry", 1.0, 2.0),
        (2, "B", "SMALL", "z\r", None, None),
    ]
    assert staging.stage_receipt_lines(spark, data_dir).count() == 6
    report = streams.stream_bronze_ingest(spark, data_dir)
    assert sorted_rows(report) == [(name, 2, 2, 2, 3) for name in sorted(file_names)]


def test_only_line_one_of_archived_file_is_treated_as_header(spark, tmp_path):
    rows = make_archive_rows("blank-header.csv", "", "1,1,1") + [
        ("headless.csv", 5, "2,2,2")
    ]
    exports.restore_archive(
        make_df(spark, "loyalty_csv", rows), str(tmp_path), "loyalty_members"
    )
    restored = exports.read_export(spark, str(tmp_path), "loyalty_members")
    assert sorted_rows(restored) == [(1, 1.0, 1), (2, 2.0, 2)]


@pytest.mark.parametrize("separator", [",", "\t"])
def test_charts_round_trip_and_overwrite_previous_output(spark, tmp_path, separator):
    texts = [
        "",
        " ",
        " a, b\t",
        '"',
        'say "é"\\',
        "two\nlines",
        "#抹茶",
        "null",
        "text",
    ]
    rows = [(text, 0.1 + 0.2, at("2026-01-05").date()) for text in texts] + [
        (None, None, None)
    ]
    report = create_literal_df(spark, rows, "text string, value double, day date")
    chart_dir = str(tmp_path / "chart")
    write_chart(report.limit(2), chart_dir, separator)
    write_chart(report, chart_dir, separator)
    assert sorted_rows(
        read_chart(spark, chart_dir, report.schema, separator)
    ) == sorted_rows(rows)


@pytest.mark.parametrize("name", ["notes.txt", ".git", "_drafts"])
def test_write_chart_does_not_overwrite_unrelated_files(spark, tmp_path, name):
    (tmp_path / name).write_text("keep")
    for target in (tmp_path, tmp_path / name):
        with pytest.raises(FileExistsError, match=name):
            write_chart(spark.range(1), str(target))
    assert (tmp_path / name).read_text() == "keep"


def test_list_names_handles_missing_dirs_and_special_characters(spark, tmp_path):
    assert (
        list_names(spark, str(tmp_path))
        == list_names(spark, str(tmp_path / "missing"))
        == []
    )
    file_names = [" a, b", "50%20", "two\nlines"]
    for name in file_names:
        (tmp_path / name).touch()
    assert list_names(spark, str(tmp_path)) == file_names


def test_replayed_batches_cover_all_rows_in_load_order(spark, odd_dir):
    lines = read_table(spark, odd_dir, "receipt_lines")
    batches = [batch.collect() for _, batch in replay_load_batches(lines, batches=4)]
    assert_same_rows(sum(batches, []), lines)
    load_times = [
        ts for batch in batches for ts in sorted(row.loaded_at for row in batch)
    ]
    assert len(batches) == 4 and load_times == sorted(load_times)


def test_replayed_batch_skips_files_from_other_loads(spark, tmp_path):
    table_dir = tmp_path / "receipt_lines.parquet"
    table_dir.mkdir()
    for day in range(1, 7):
        lines = [(day, 1, None, None, 1, 1, at(f"2026-01-0{day}"))] * 100
        pq.write_table(
            arrow_table("receipt_lines", lines), table_dir / f"load {day}%.parquet"
        )
    for _, batch in replay_load_batches(
        read_table(spark, str(tmp_path), "receipt_lines")
    ):
        assert len(batch.collect()) == 200
        scan = batch._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numOutputRows").value() == 200


def test_materialize_writes_to_checkpoint_dir(spark, configure, tmp_path):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({"spark.checkpoint.dir": str(tmp_path)})
    materialized_df = materialize(spark.range(5), "numbers")
    assert materialized_df.count() == 5
    assert all(
        uri.startswith(Path(tmp_path).as_uri()) for uri in materialized_df.inputFiles()
    )


def test_rolling_materializer_retains_only_latest_result(spark, configure, tmp_path):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({"spark.checkpoint.dir": str(tmp_path)})
    initial_df = df = materialize(spark.range(3), "doubled")
    materializer = RollingMaterializer("doubled")
    for _ in range(3):
        df = materializer.replace(df.selectExpr("id * 2 AS id"))
    assert (sorted_rows(df), initial_df.count()) == ([(0,), (8,), (16,)], 3)
    assert len(list(tmp_path.rglob("doubled-*"))) == 2


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
