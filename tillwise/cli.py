"""Command-line interface with one subcommand per scheduled or ad hoc job."""

import argparse
import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwise.plans import dashboards, training
from tillwise.plans.mart import build_mart, check_mart
from tillwise.plans.refresh import refresh_lakehouse, restore_catalog
from tillwise.plans.sales import Sales
from tillwise.queries import discover_queries
from tillwise.session import start_session
from tillwise.sources.lakehouse import NAMESPACES_SETTING, ROOT_SETTING, open_lakehouse
from tillwise.streaming.live import LIVE_TABLES, LiveTableLauncher


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillwise").setLevel(logging.INFO)
    if args.command == "list":
        for name, query in sorted(discover_queries().items()):
            print(f"{name:32}{query.__doc__}")
        return
    spark = start_session(args.master)
    for conf_key, value in (
        (ROOT_SETTING, args.lakehouse),
        (NAMESPACES_SETTING, args.namespaces),
    ):
        if value:
            spark.conf.set(conf_key, value)
    args.run(spark, args)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query on a data directory."""
    _write_or_show(discover_queries()[args.name](spark, args.data_dir), args)


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a Spark SQL statement on the bronze, silver and gold tables and views."""
    restore_catalog(open_lakehouse(spark, args.lakehouse))
    _write_or_show(spark.sql(args.statement), args)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _refresh_lakehouse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild bronze, silver, gold and the mart from CSV exports."""
    lake = refresh_lakehouse(spark, args.source_dir, args.lakehouse)
    build_mart(lake, lake.bronze.name("receipt_lines"), lake.bronze.name("products"))


def _run_data_tests(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the declared data tests on the bronze tables, and exit with status 1 if any fails."""
    results = check_mart(
        Sales.from_lakehouse(open_lakehouse(spark, args.lakehouse))
    ).collect()
    for table, column, check, failures, passed in results:
        print(
            f"{'ok' if passed else 'FAILED':8}{check} on {table}.{column}: {failures} failures"
        )
    if not all(result.passed for result in results):
        raise SystemExit(1)


def _train_models(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train, log and publish all models from the bronze tables."""
    lake = open_lakehouse(spark, args.lakehouse)
    training.train_all(lake, Sales.from_lakehouse(lake))
    training.summarize_latest_runs(lake).orderBy("model_name").show(truncate=False)


def _tune_restaurant_model(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cross-validate forest sizes for the restaurant model, and save the best model."""
    lake = open_lakehouse(spark, args.lakehouse)
    training.tune_restaurant_model(
        lake, Sales.from_lakehouse(lake).restaurant_examples
    ).show()


def _publish_coupon_targets(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the anchor receipts with the latest restaurant model, and publish coupon targets."""
    lake = open_lakehouse(spark, args.lakehouse)
    targets = training.publish_coupon_targets(
        lake, Sales.from_lakehouse(lake).member_baskets
    )
    targets.groupBy("scorable", "send_coupon").count().show()


def _update_live_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update a live table from newly arrived files, either once or continuously."""
    launcher = LiveTableLauncher(spark, args.data_dir, args.job_dir, args.interval)
    getattr(launcher, args.table)().result().show(truncate=False)


def _export_dashboards(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the business dashboards, and the model dashboard once models are trained."""
    lake = open_lakehouse(spark, args.lakehouse)
    all_dashboards = dict(dashboards.build_dashboards_from_layers(lake, args.as_of))
    if lake.gold.exists(training.RECOMMENDATIONS_TABLE):
        all_dashboards |= dashboards.build_model_dashboard(
            lake, Sales.from_layers(lake)
        )
    exported = dashboards.export_dashboards(spark, all_dashboards, args.export_dir)
    dashboards.build_manifest(exported).show(100, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillwise", description="Retail basket analytics."
    )
    parser.add_argument(
        "--master", help="Spark master; by default spark-submit's, or local"
    )
    parser.add_argument(
        "--namespaces", help="the layers' names; by default bronze,silver,gold"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(name: str, handler, *arg_names: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, lakehouse=None)
        for arg_name in arg_names:
            subparser.add_argument(arg_name)
        return subparser

    query_cmd = add_command("query", _run_query)
    query_cmd.add_argument("name", choices=sorted(discover_queries()), metavar="name")
    query_cmd.add_argument("data_dir")
    query_cmd.add_argument("--lakehouse", help="where the query publishes, if it does")
    for subparser in (
        query_cmd,
        add_command("sql", _run_sql, "lakehouse", "statement"),
    ):
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="rows to show without --output"
        )

    add_command("refresh", _refresh_lakehouse, "source_dir", "lakehouse")
    add_command("check", _run_data_tests, "lakehouse")
    add_command("train", _train_models, "lakehouse")
    add_command("tune", _tune_restaurant_model, "lakehouse")
    add_command("coupons", _publish_coupon_targets, "lakehouse")
    dashboards_cmd = add_command(
        "dashboards", _export_dashboards, "lakehouse", "export_dir"
    )
    dashboards_cmd.add_argument(
        "--as-of", type=dt.date.fromisoformat, help="by default today"
    )

    track_cmd = add_command("track", _update_live_table)
    track_cmd.add_argument("table", choices=LIVE_TABLES)
    track_cmd.add_argument("data_dir")
    track_cmd.add_argument(
        "job_dir", help="this table's own folder, for its rows and its progress"
    )
    track_cmd.add_argument(
        "--interval", help='keep running, with a batch every "1 minute" or so'
    )
    track_cmd.add_argument(
        "--lakehouse", help="where the model and the recommendations are published"
    )
    return parser
