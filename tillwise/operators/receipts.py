"""Receipt-level aggregates that most reports are built on."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    isnotnull,
    pmod,
    size,
    when,
)

from tillwise.functions.aggregates import (
    any_row_matches,
    collect_distinct_names,
    value_if,
    total,
)
from tillwise.functions.money import to_amount
from tillwise.rules import IMPULSE_FAMILIES

# Number of lines that one task can sort and group without spilling.
LINES_PER_BUCKET = 1_000_000

# Multiple of LINES_PER_BUCKET above which a bucket's task becomes a straggler.
_MAX_SKEW_FACTOR = 4


def choose_bucket_count(lines: DataFrame) -> int | None:
    """Return the bucket count for hashing lines by receipt_id, or None if skew is too high."""
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(parallelism, math.ceil(lines.count() / LINES_PER_BUCKET))
    bucket_sizes = lines.groupBy(pmod(F.hash("receipt_id"), num_buckets)).count()
    max_bucket_size = bucket_sizes.agg(F.max("count")).first()[0] or 0
    return (
        num_buckets if max_bucket_size <= _MAX_SKEW_FACTOR * LINES_PER_BUCKET else None
    )


def revenue_by_role() -> list[Column]:
    """Return the ``anchor_cents`` and ``addon_cents`` aggregate expressions for grouped lines."""
    return [
        total(value_if("is_anchor", "revenue_cents")).alias("anchor_cents"),
        total(value_if("is_addon", "revenue_cents")).alias("addon_cents"),
    ]


def summarize_receipts(
    lines: DataFrame,
    families: Sequence[str] | None = None,
    impulse_families: Sequence[str] = IMPULSE_FAMILIES,
) -> DataFrame:
    """Aggregate lines to one row per receipt_id. Lines with a null receipt_id share one row.

    Lines with unknown products contribute only to ``first_scan_ts``. Passing the catalog's
    ``families`` makes the family sets cheaper to compute without changing the result.

    Every column is aggregated map-side and set sizes are bounded by the catalog, so a receipt of
    any length shuffles one small row per task. Columns that a caller does not use are pruned by
    the optimizer and never computed.
    """
    if_known = partial(value_if, "is_known")
    return lines.groupBy("receipt_id").agg(
        F.min(if_known("store_id")).alias("store_id"),
        F.min(if_known("loyalty_id")).alias("loyalty_id"),
        F.min("ts").alias("first_scan_ts"),
        F.min(if_known("ts")).alias("checkout_ts"),
        F.min(value_if("is_anchor", "ts")).alias("anchor_ts"),
        any_row_matches("is_anchor").alias("has_anchor"),
        count("is_known").alias("line_count"),
        size(collect_set(if_known("product_id")))
        .cast("bigint")
        .alias("distinct_products"),
        F.sum(if_known("qty")).alias("units"),
        F.sum("revenue_cents").alias("value_cents"),
        *revenue_by_role(),
        collect_distinct_names("family", families).alias("families"),
        collect_distinct_names(value_if("is_anchor", "family"), families).alias(
            "anchor_families"
        ),
        collect_distinct_names(value_if("is_addon", "family"), families).alias(
            "addon_families"
        ),
        collect_distinct_names("family", impulse_families).alias("impulse_families"),
    )


def receipt_rollup(receipts: DataFrame) -> DataFrame:
    """Format receipt timestamps, size, value and families for export, excluding null IDs."""
    return receipts.filter(isnotnull("receipt_id")).select(
        "receipt_id",
        "checkout_ts",
        "anchor_ts",
        "has_anchor",
        "line_count",
        "distinct_products",
        "units",
        to_amount("value_cents").alias("basket_value"),
        to_amount("anchor_cents").alias("anchor_revenue"),
        to_amount("addon_cents").alias("addon_revenue"),
        size("families").cast("bigint").alias("family_count"),
        array_join("families", ";").alias("families"),
    )


def receipt_anchor_families(lines: DataFrame) -> DataFrame:
    """Return the distinct ``receipt_id, anchor_family`` pairs."""
    anchors = lines.filter(col("is_anchor") & isnotnull("receipt_id"))
    return anchors.select("receipt_id", col("family").alias("anchor_family")).distinct()


def basket_type(has_anchor: Column) -> Column:
    """Label a basket as "Anchor" or "Non-Anchor" for reporting."""
    return when(has_anchor, "Anchor").otherwise("Non-Anchor").alias("basket_type")
