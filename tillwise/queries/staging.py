"""Staging queries that parse archived CSV exports into typed records."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.plans import bronze
from tillwise.sources.exports import parse_archive, read_archive, read_export
from tillwise.sources.lakehouse import open_lakehouse


def stage_receipt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the POS export into one typed receipt line per record, including malformed records."""
    return _stage(spark, data_dir, "receipt_lines")


def stage_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the catalog export into typed products, preserving strings verbatim."""
    return _stage(spark, data_dir, "products")


def stage_loyalty_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the loyalty export into typed customer profiles, keeping implausible values."""
    return _stage(spark, data_dir, "loyalty_members")


def stage_restaurant_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the restaurant export into typed orders, each with its items as a single string."""
    return _stage(spark, data_dir, "restaurant_orders")


def stage_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the campaign export into four string columns."""
    return _stage(spark, data_dir, "campaigns")


def quarantine_receipt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine POS records missing a receipt ID, timestamp or known product; store the rest."""
    products = parse_archive(read_archive(spark, data_dir, "products"), "products")
    archive = read_archive(spark, data_dir, "receipt_lines")
    return bronze.quarantine_receipt_lines(open_lakehouse(spark), archive, products)


def _stage(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_export(spark, bronze.restore_exports(spark, data_dir, [table]), table)
