"""Incremental jobs that upsert only the rows affected by each batch.

Each job keeps all its state under one folder. Batches can come from a scheduler or from a stream
(:func:`.streaming.jobs.feed`).
"""

from abc import ABC, abstractmethod
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    expr,
    floor,
    isnotnull,
    lit,
    log,
    shiftright,
    signum,
    struct,
    xxhash64,
)

from tillwise.functions.aggregates import value_if, total
from tillwise.functions.money import to_amount
from tillwise.operators.attach import BASKET_KEY, build_attach_baskets
from tillwise.operators.joins import skew_safe_lookup
from tillwise.operators.lines import enrich_lines
from tillwise.sources.batched import AppendTable, KeyedTable
from tillwise.sources.workspace import RollingMaterializer

# Deduplication keeps the order version that sorts highest by these columns. Nulls sort lowest.
ORDER_PRECEDENCE = (
    "loaded_at",
    "basket_value",
    "ts",
    "loyalty_id",
    "store_id",
    "menu_items",
)

LATE_AFTER_HOURS = 24

# Keys that differ only in this many low-order bits are too close for data skipping between them.
_NEIGHBOUR_BITS = 10


def compute_key_ranges(df: DataFrame, key: str) -> list[tuple[int, int]]:
    """Return at most 33 ranges that cover every non-null value of the integer column ``key``.

    Keys are grouped by the sign and order of magnitude of their distance from a reference key, so
    an outlier gets its own range instead of widening another. A single scan aggregates adjacent
    keys into blocks, and that shuffle is reused to compute both the reference key and the ranges.
    """
    blocks = (
        df.filter(isnotnull(key))
        .groupBy(shiftright(key, _NEIGHBOUR_BITS))
        .agg(F.min(key).alias("low"), F.max(key).alias("high"))
    )
    # The reference key is the minimum of the first widest block, or of any block if all are single keys.
    width = col("high") - col("low")
    widest_block = blocks.orderBy(
        width.desc(), value_if(width > 0, "low"), xxhash64("low")
    ).limit(1)
    blocks_with_reference = blocks.withColumn(
        "typical", widest_block.select("low").scalar()
    )
    distance = col("low").cast("double") - col("typical")
    distance_bin = signum(distance) * floor(log(16.0, F.abs(distance) + 1))
    bin_bounds = (
        blocks_with_reference.groupBy(distance_bin)
        .agg(F.min("low"), F.max("high"))
        .collect()
    )
    return sorted((low, high) for _, low, high in bin_bounds)


def filter_by_batch_keys(existing: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the existing rows whose ``key`` occurs in the batch.

    The batch's key ranges are pushed down as a filter before the semi join. Keys mostly increase
    over time, so Parquet statistics let the scan skip nearly all of the history. Most of the batch
    is pruned too, since keys above the highest existing key cannot match.
    """
    ranges = compute_key_ranges(batch, key)
    range_predicates = (col(key).between(*bounds) for bounds in ranges)
    pruned = existing.filter(reduce(or_, range_predicates, lit(False)))
    candidates = (
        batch.filter(col(key) <= _key_upper_bound(pruned, key, ranges))
        if ranges
        else batch
    )
    return skew_safe_lookup(pruned, candidates.select(key).distinct(), [key], "semi")


def _key_upper_bound(df: DataFrame, key: str, ranges: list[tuple[int, int]]) -> int:
    """Return an upper bound for ``key`` in ``df``, whose keys must all fall within ``ranges``.

    Computing the exact maximum would scan the whole history if a hot key appears in every file.
    Instead, any row in the top range short-circuits the search, and lower ranges are never scanned.
    """
    (middle_low, _), (top_low, top_high) = ranges[len(ranges) // 2], ranges[-1]
    if not df.filter(col(key) >= top_low).isEmpty():
        return top_high
    max_key = df.filter(col(key) > middle_low).agg(F.max(key)).first()[0]
    return middle_low if max_key is None else max_key


class ReceiptHistory:
    """A bronze table of receipt lines, for jobs that reprocess a receipt when a line arrives late."""

    def __init__(self, spark: SparkSession, location: str):
        self.table = AppendTable(spark, location)
        self._reopened = RollingMaterializer("reopened")

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch and return all lines of its receipts, valid until the next call."""
        new_lines = self.table.append(batch, batch_id)
        previous_lines = self.table.read_before(batch_id)
        if previous_lines is None:
            return new_lines
        matched_lines = self._reopened.replace(
            filter_by_batch_keys(previous_lines, new_lines, "receipt_id")
        )
        return new_lines.unionByName(matched_lines)


class IncrementalJob(ABC):
    """Base class for jobs that upsert each batch's changes into a keyed ``table``."""

    table: KeyedTable

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a batch. Processed batch IDs are skipped, so replay after a failure is idempotent."""
        if not self.table.has_batch(batch_id):
            self.table.upsert(self.changed_rows(batch, batch_id), batch_id)

    def read(self) -> DataFrame:
        """Return the current rows of the table."""
        return self.table.read()

    @abstractmethod
    def changed_rows(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows to upsert for a batch."""


class BasketMerge(IncrementalJob):
    """Maintain the silver baskets. A late line can add a basket, or set or clear ``attached``."""

    def __init__(self, products: DataFrame, state_dir: str):
        self.products = products
        self.history = ReceiptHistory(
            products.sparkSession, f"{state_dir}/receipt_lines"
        )
        self.table = KeyedTable(
            products.sparkSession, f"{state_dir}/baskets", BASKET_KEY
        )

    def changed_rows(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Append receipt lines to bronze and rebuild the baskets of the affected receipts."""
        return build_attach_baskets(
            enrich_lines(self.history.add(batch, batch_id), self.products)
        )


class DailyRevenueLedger(IncrementalJob):
    """Maintain daily line counts and revenue, tracking how much arrived more than a day late."""

    def __init__(self, products: DataFrame, state_dir: str):
        self.products = products
        self.table = KeyedTable(
            products.sparkSession, f"{state_dir}/daily_revenue", ["date"]
        )

    def changed_rows(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Add a batch of receipt lines to the existing totals and return the affected dates."""
        is_late = col("loaded_at") > col("ts") + expr(
            f"INTERVAL {LATE_AFTER_HOURS} HOURS"
        )
        entries = enrich_lines(batch.filter(isnotnull("ts")), self.products).select(
            "date",
            lit(1).alias("line_count"),
            col("revenue_cents").alias("cents"),
            is_late.cast("int").alias("late_lines"),
            value_if(is_late, "revenue_cents").alias("late_cents"),
            col("loaded_at").alias("last_loaded_at"),
            lit(True).alias("touched"),
        )
        if self.table.exists():
            entries = entries.unionByName(self.table.read(), allowMissingColumns=True)
        sum_columns = ("line_count", "cents", "late_lines", "late_cents")
        daily_totals = entries.groupBy("date").agg(
            *(total(name).alias(name) for name in sum_columns),
            F.max("last_loaded_at").alias("last_loaded_at"),
            bool_or("touched").alias("touched"),
        )
        return daily_totals.filter("touched").drop("touched")

    def read(self) -> DataFrame:
        """Return the current daily totals."""
        return self.table.read().select(
            "date",
            "line_count",
            to_amount("cents").alias("revenue"),
            "late_lines",
            to_amount("late_cents").alias("late_revenue"),
            "last_loaded_at",
        )


class CurrentOrders(IncrementalJob):
    """Maintain the latest version of each restaurant order, even if versions arrive out of order."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.table = KeyedTable(spark, f"{state_dir}/restaurant_orders", ["order_id"])

    def changed_rows(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the latest version of each order in the batch, across existing and new rows."""
        versions = batch
        if self.table.exists():
            versions = batch.unionByName(
                filter_by_batch_keys(self.table.versions(), batch, "order_id")
            )
        latest = versions.groupBy("order_id").agg(
            F.max(struct(*ORDER_PRECEDENCE)).alias("row")
        )
        return latest.select("order_id", "row.*").select(batch.columns)
