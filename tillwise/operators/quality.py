"""Data quality checks, audits and profiling. Failures are reported without raising or writing."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from tillwise.functions.aggregates import named_map, value_if, total
from tillwise.functions.clock import to_calendar_date
from tillwise.functions.money import to_amount
from tillwise.functions.ratios import ratio
from tillwise.operators.joins import skew_safe_lookup


class Check(NamedTuple):
    """A data quality check on one column. ``kind`` is ``"not_null"`` or ``"unique"``."""

    table: str
    column: str
    kind: str


def check_not_null(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the nulls in each column in a single pass over the table."""
    null_counts = named_map({name: count_if(isnull(name)) for name in columns}).alias(
        "nulls"
    )
    return rows.agg(null_counts).select(
        explode("nulls").alias("column_name", "failures")
    )


def check_unique(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the non-null values that occur more than once in each column."""
    duplicate_count = count_if(col("count") > 1).alias("failures")
    return _union(
        _value_counts(rows, name).agg(lit(name).alias("column_name"), duplicate_count)
        for name in columns
    )


_CHECKERS = {"not_null": check_not_null, "unique": check_unique}


def run_checks(tables: Mapping[str, DataFrame], checks: Iterable[Check]) -> DataFrame:
    """Return one row per check, with its failure count and whether it passed."""
    columns = defaultdict(list)
    for check in checks:
        if check.kind not in _CHECKERS:
            raise ValueError(f"Unknown kind of check: {check}")
        columns[check.table, check.kind].append(check.column)
    return _union(
        _CHECKERS[kind](tables[table], column_names).select(
            lit(table).alias("table_name"),
            "column_name",
            lit(kind).alias("check_name"),
            "failures",
            (col("failures") == 0).alias("passed"),
        )
        for (table, kind), column_names in columns.items()
    )


def audit_integrity(
    receipt_lines: DataFrame, products: DataFrame, members: DataFrame, orders: DataFrame
) -> DataFrame:
    """Count foreign key violations, receipts spanning stores, cards or dates, and duplicate orders."""
    header_fields = {
        "stores": "store_id",
        "customers": "loyalty_id",
        "dates": to_calendar_date("ts"),
    }
    receipts = (
        receipt_lines.filter(isnotnull("receipt_id"))
        .groupBy("receipt_id")
        .agg(
            *(
                (F.min(value) != F.max(value)).alias(name)
                for name, value in header_fields.items()
            )
        )
    )
    consistency_checks = [
        _check_result_struct(f"receipt_many_{name}", count("*"), count_if(name))
        for name in header_fields
    ]
    duplicate_check = _check_result_struct(
        "repeated_order", count("*"), count_if(col("count") > 1)
    )
    return _union(
        [
            _check_foreign_key(
                "unknown_product", receipt_lines, products, "product_id"
            ),
            _check_foreign_key("unknown_shopper", receipt_lines, members, "loyalty_id"),
            _check_foreign_key("unknown_diner", orders, members, "loyalty_id"),
            _aggregate_and_unpivot(receipts, consistency_checks),
            _aggregate_and_unpivot(
                _value_counts(orders, "order_id"), [duplicate_check]
            ),
        ]
    )


def find_resent_receipts(lines: DataFrame) -> DataFrame:
    """Find receipt deliveries whose lines exactly duplicate those from an earlier load.

    Identical lines are valid, so duplicates can only be detected for a whole delivery. Deliveries
    are compared by a 64-bit checksum of summed line hashes, which is order-independent and allows
    map-side aggregation. ``lines`` must have ``loaded_at`` and should include unknown products.
    """
    fields = ["store_id", "ts", "loyalty_id", "product_id", "qty"]
    hash_inputs = [*fields, *map(isnull, fields)]
    checksums = F.sum(F.hash(*hash_inputs)), F.sum(
        shiftright(xxhash64(*hash_inputs), 32)
    )
    deliveries = (
        lines.filter(isnotnull("receipt_id"))
        .groupBy("receipt_id", "loaded_at")
        .agg(
            struct(*checksums).alias("checksum"),
            count("*").alias("repeated_lines"),
            to_amount(total("revenue_cents")).alias("repeated_revenue"),
        )
    )
    duplicate_window = Window.partitionBy("receipt_id", "repeated_lines", "checksum")
    return (
        deliveries.withColumn(
            "first_loaded_at", F.min("loaded_at").over(duplicate_window)
        )
        .filter(col("loaded_at") > col("first_loaded_at"))
        .select(
            "receipt_id",
            "loaded_at",
            "first_loaded_at",
            "repeated_lines",
            "repeated_revenue",
        )
    )


def drop_resent_lines(receipt_lines: DataFrame, resent: DataFrame) -> DataFrame:
    """Remove the lines of the duplicate deliveries found by :func:`find_resent_receipts`."""
    delivery_key = ["receipt_id", "loaded_at"]
    deduplicated = skew_safe_lookup(
        receipt_lines, resent.select(delivery_key), delivery_key, "anti"
    )
    return deduplicated.select(receipt_lines.columns)


def measure_load_latency(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per feed by calendar days from sale to load, with the cumulative share loaded.

    Rows missing a timestamp are counted under a null ``days_late`` and excluded from the shares.
    """
    delay = datediff(to_calendar_date("loaded_at"), to_calendar_date("ts")).alias(
        "days_late"
    )
    delays = _union(
        rows.select(lit(name).alias("feed"), delay) for name, rows in feeds.items()
    )
    feed_window = Window.partitionBy("feed")
    dated_count = F.sum(value_if(isnotnull("days_late"), "row_count"))
    cumulative_share = ratio(
        dated_count.over(feed_window.orderBy("days_late")),
        dated_count.over(feed_window),
    )
    counts = delays.groupBy("feed", "days_late").agg(count("*").alias("row_count"))
    return counts.withColumn("share_arrived", cumulative_share)


def dataset_summary(receipt_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row with exact counts of receipts, lines, restaurant orders and order rows."""
    order_counts = struct(
        count_distinct("order_id").alias("total_restaurant_orders"),
        count("*").alias("restaurant_rows"),
    )
    receipt_counts = receipt_lines.agg(
        count_distinct("receipt_id").alias("total_receipts"),
        count("*").alias("total_lines"),
    )
    summary = receipt_counts.withColumn("dining", orders.agg(order_counts).scalar())
    return summary.select(*receipt_counts.columns, "dining.*")


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return exact row, null and distinct counts for each column of each table."""

    def profile_column(table: str, name: str) -> Column:
        return struct(
            lit(table).alias("table_name"),
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(name)).alias("null_count"),
            count_distinct(name).alias("distinct_count"),
        )

    return _union(
        _aggregate_and_unpivot(
            rows, [profile_column(table, name) for name in rows.columns]
        )
        for table, rows in tables.items()
    )


def _check_foreign_key(
    name: str, rows: DataFrame, dimension: DataFrame, key: str
) -> DataFrame:
    """Count rows whose key is not in ``dimension``, pre-aggregating so a hot key is joined once."""
    valid_keys = dimension.select(key).distinct().withColumn("listed", lit(True))
    result = _check_result_struct(
        name, total("count"), total(value_if(isnull("listed"), "count"))
    )
    return _aggregate_and_unpivot(
        _value_counts(rows, key).join(valid_keys, key, "left"), [result]
    )


def _check_result_struct(name: str, checked: Column, failures: Column) -> Column:
    return struct(
        lit(name).alias("check_name"),
        checked.alias("checked"),
        failures.alias("failures"),
    )


def _value_counts(rows: DataFrame, column: str) -> DataFrame:
    return rows.filter(isnotnull(column)).groupBy(column).count()


def _aggregate_and_unpivot(rows: DataFrame, aggregates: Sequence[Column]) -> DataFrame:
    """Compute several structs of aggregates in one pass, and return each as a row."""
    return rows.agg(array(*aggregates).alias("results")).select(inline("results"))


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
