"""Streaming jobs. Each stores its checkpoint and output under the given ``folder``.

Lines can arrive many days late and must still be counted, so no job sets a watermark. State is one
small row per key, stored on disk. Partial aggregation before the shuffle handles hot keys.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, count_if, isnotnull, isnull

from tillwise.functions.aggregates import total
from tillwise.ml.category_rates import select_next_offers
from tillwise.ml.features import (
    RESTAURANT_FEATURES,
    basket_features,
    build_category_flags,
)
from tillwise.ml.propensity import SCORE, decide_coupons
from tillwise.operators.attach import attach_status
from tillwise.operators.joins import SaltedLookup
from tillwise.operators.lines import enrich_lines
from tillwise.operators.restaurant import CUSTOMER_DAY_KEY, customer_day_conversion
from tillwise.operators.revenue import hourly_revenue
from tillwise.plans.incremental import IncrementalJob, ReceiptHistory
from tillwise.sources.exports import stream_export
from tillwise.streaming.sinks import LiveTable, create_stream_writer, upsert_stream


def ingest_till_files(
    spark: SparkSession, landing_dir: str, folder: str, interval: str | None = None
) -> LiveTable:
    """Append typed records from incoming till files to a bronze table, exactly once."""
    records = stream_export(spark, landing_dir, "receipt_lines")
    table_path = f"{folder}/table"
    query = (
        create_stream_writer(records, folder, interval)
        .format("parquet")
        .start(table_path)
    )
    return LiveTable(
        query, lambda: spark.read.schema(records.schema).parquet(table_path)
    )


def build_ingest_report(ingested_df: DataFrame) -> DataFrame:
    """Compute control totals per ingested file for reconciliation with the source system."""
    return ingested_df.groupBy("file_name").agg(
        count("*").alias("rows_loaded"),
        count_if(isnull("ts")).alias("null_ts_rows"),
        count_distinct("receipt_id").alias("receipts"),
        total("qty").alias("units"),
    )


def track_hourly_revenue(
    line_stream: DataFrame,
    products: DataFrame,
    folder: str,
    interval: str | None = None,
) -> LiveTable:
    """Track anchor and add-on revenue per store and hour. Late lines update their hour of sale."""
    revenue = hourly_revenue(enrich_lines(line_stream, products))
    return upsert_stream(revenue, ["store_id", "date", "hour_of_day"], folder, interval)


def track_attach_status(
    line_stream: DataFrame,
    products: DataFrame,
    folder: str,
    interval: str | None = None,
) -> LiveTable:
    """Track the attach status of each anchor receipt.

    A late-arriving anchor with an earlier timestamp shifts the attach window, so all add-on
    timestamps must be retained. To avoid an unbounded list in each receipt's streaming state, lines
    are stored in a history table, from which each batch recomputes only the affected receipts.
    """
    history = ReceiptHistory(line_stream.sparkSession, f"{folder}/receipt_lines")
    valid_lines = line_stream.filter(isnotnull("receipt_id") & isnotnull("ts"))
    scan_events = valid_lines.select("receipt_id", "ts", "product_id", "qty")

    def compute_statuses(batch_df: DataFrame, batch_id: int) -> DataFrame:
        return attach_status(enrich_lines(history.add(batch_df, batch_id), products))

    return upsert_stream(
        scan_events, ["receipt_id"], folder, interval, compute_statuses
    )


def track_restaurant_conversion(
    line_stream: DataFrame,
    order_stream: DataFrame,
    products: DataFrame,
    folder: str,
    interval: str | None = None,
) -> LiveTable:
    """Track same-day restaurant conversion per anchor customer, regardless of arrival order."""
    conversions = customer_day_conversion(
        enrich_lines(line_stream, products), order_stream
    )
    return upsert_stream(conversions, CUSTOMER_DAY_KEY, folder, interval)


def score_checkouts(
    line_stream: DataFrame,
    products: DataFrame,
    members: DataFrame,
    model: PipelineModel,
    folder: str,
    interval: str | None = None,
) -> LiveTable:
    """Upsert the coupon decision for each scorable anchor receipt as lines arrive.

    A late line can reassign a receipt to a customer without a profile. Such receipts are stored
    with a null score, which retracts the earlier decision, and are filtered out on read.
    """
    member_lookup = SaltedLookup(members, "loyalty_id", "receipt_id")

    def score_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        feature_cols = [
            name for name in RESTAURANT_FEATURES if name in batch_df.columns
        ]
        baskets = batch_df.select("receipt_id", "loyalty_id", *feature_cols)
        decisions = decide_coupons(model, member_lookup(baskets))
        return decisions.select(
            "receipt_id", "basket_value", "item_count", SCORE, "send_coupon"
        )

    receipts = basket_features(enrich_lines(line_stream, products))
    live_table = upsert_stream(receipts, ["receipt_id"], folder, interval, score_batch)
    return LiveTable(
        live_table.query, lambda: live_table.read().filter(isnotnull(SCORE))
    )


def suggest_addons(
    line_stream: DataFrame,
    products: DataFrame,
    recommendations: DataFrame,
    folder: str,
    interval: str | None = None,
) -> LiveTable:
    """Recommend an add-on category per anchor receipt, advancing to the next once it is scanned."""
    recommendation_lookup = SaltedLookup(recommendations, "anchor_family", "receipt_id")

    def compute_offers(batch_df: DataFrame, batch_id: int) -> DataFrame:
        return select_next_offers(recommendation_lookup(batch_df))

    receipts = build_category_flags(enrich_lines(line_stream, products))
    return upsert_stream(receipts, ["receipt_id"], folder, interval, compute_offers)


def feed(
    job: IncrementalJob, stream: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Run an incremental job on each micro-batch of a stream, using the stream's batch IDs."""
    query = (
        create_stream_writer(stream, folder, interval).foreachBatch(job.apply).start()
    )
    return LiveTable(query, job.read)
