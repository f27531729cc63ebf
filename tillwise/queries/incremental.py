"""Queries that replay a data folder's load batches through the incremental jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.plans.incremental import (
    BasketMerge,
    CurrentOrders,
    DailyRevenueLedger,
    IncrementalJob,
)
from tillwise.sources.tables import read_table, replay_load_batches
from tillwise.sources.workspace import create_scratch_folder


def incremental_basket_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver baskets incrementally, merging late-arriving lines into existing receipts."""
    job = BasketMerge(
        read_table(spark, data_dir, "products"), create_scratch_folder(spark, "baskets")
    )
    return _replay_batches(job, read_table(spark, data_dir, "receipt_lines"))


def incremental_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue incrementally, with the amounts restated by late-arriving lines."""
    products = read_table(spark, data_dir, "products")
    job = DailyRevenueLedger(products, create_scratch_folder(spark, "ledger"))
    return _replay_batches(job, read_table(spark, data_dir, "receipt_lines"))


def restaurant_orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current row for each restaurant order after upserting resends and corrections."""
    job = CurrentOrders(spark, create_scratch_folder(spark, "orders"))
    return _replay_batches(job, read_table(spark, data_dir, "restaurant_orders"))


def _replay_batches(job: IncrementalJob, df: DataFrame) -> DataFrame:
    for batch_id, batch_df in replay_load_batches(df):
        job.apply(batch_df, batch_id)
    return job.read()
