"""Ingest the CSV exports into the bronze layer."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnull, lit, when

from tillwise.operators.joins import skew_safe_lookup
from tillwise.session import run_concurrently
from tillwise.sources import exports
from tillwise.sources.lakehouse import Lakehouse
from tillwise.sources.schemas import ARCHIVE_SCHEMA, RECORD_SCHEMAS
from tillwise.sources.workspace import materialize, create_scratch_folder

logger = logging.getLogger(__name__)

# Order matters: the first null field determines a till record's rejection reason.
REQUIRED_TILL_FIELDS = ("receipt_id", "product_id", "ts")


def restore_exports(
    spark: SparkSession, data_dir: str, tables: Iterable[str] = RECORD_SCHEMAS
) -> str:
    """Restore the archived exports in ``data_dir`` as CSV files and return the new source folder."""
    source_dir = create_scratch_folder(spark, "exports")

    def restore_table(table: str) -> None:
        exports.restore_archive(
            exports.read_archive(spark, data_dir, table), source_dir, table
        )

    run_concurrently(spark, restore_table, tables)
    return source_dir


def load_bronze(lake: Lakehouse, source_dir: str) -> dict[str, DataFrame]:
    """Overwrite the five bronze tables with the exports in ``source_dir`` and return them by name."""

    def load_table(table: str) -> DataFrame:
        return lake.bronze.replace(
            table, exports.read_export(lake.spark, source_dir, table)
        )

    tables = dict(
        zip(
            RECORD_SCHEMAS,
            run_concurrently(lake.spark, load_table, RECORD_SCHEMAS),
            strict=True,
        )
    )
    for row in preview_receipt_lines(lake).collect():
        logger.info("Loaded, for example: %s", row)
    return tables


def preview_receipt_lines(lake: Lakehouse, num_rows: int = 5) -> DataFrame:
    """Return up to ``num_rows`` arbitrary bronze receipt lines to spot-check a load."""
    return lake.bronze.read("receipt_lines").limit(num_rows)


def validate_till_records(records: DataFrame, products: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` column to typed till records. It is null for valid records."""
    known_products = (
        products.select("product_id").distinct().withColumn("known", lit(True))
    )
    null_reasons = [when(isnull(name), f"null_{name}") for name in REQUIRED_TILL_FIELDS]
    reason = coalesce(*null_reasons, when(isnull("known"), "unknown_product"))
    joined = skew_safe_lookup(records, known_products, ["product_id"])
    return joined.select(*records.columns, reason.alias("reason"))


def quarantine_receipt_lines(
    lake: Lakehouse, archive: DataFrame, products: DataFrame
) -> DataFrame:
    """Split an archived till export into clean and quarantine tables, and return the latter.

    Rejected records keep their source file, line number and raw text for tracing and repair.
    """
    records = exports.parse_archive(archive, "receipt_lines")
    validated = materialize(
        validate_till_records(records, products), "screened-records"
    )
    is_valid = isnull("reason")
    outputs = {
        "receipt_lines_clean": validated.filter(is_valid).select(
            RECORD_SCHEMAS["receipt_lines"].names
        ),
        "receipt_lines_quarantine": validated.filter(~is_valid).select(
            *ARCHIVE_SCHEMA.names, "reason"
        ),
    }
    clean_df, quarantine_df = run_concurrently(
        lake.spark, lambda table: lake.bronze.replace(table, outputs[table]), outputs
    )
    expected_count = exports.filter_archive_records(archive).count()
    written_count = clean_df.count() + quarantine_df.count()
    if written_count != expected_count:
        raise RuntimeError(
            f"Read {expected_count} till records but stored {written_count}"
        )
    return quarantine_df
