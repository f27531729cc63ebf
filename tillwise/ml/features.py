"""Model features and labels, with one row per anchor receipt of a loyalty member."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, dayofweek, hour, isnotnull, size

from tillwise.functions.aggregates import collect_distinct_names, first_matching_row
from tillwise.functions.clock import to_calendar_date, is_weekend
from tillwise.functions.draws import KeyedRandom
from tillwise.functions.money import to_amount
from tillwise.operators.joins import skew_safe_lookup
from tillwise.operators.restaurant import CUSTOMER_DAY_KEY
from tillwise.rules import ADDON_CATEGORIES, AFTERNOON_FROM_HOUR, SEED

VISITED = "visited_restaurant"
RESTAURANT_FEATURES = (
    "basket_value",
    "item_count",
    "addon_count",
    "decor_count",
    "kitchen_count",
    "lamp_count",
    "family_diversity",
    "household_size",
    "home_distance_km",
    "is_weekend",
    "is_afternoon",
)
CONTINUOUS_FEATURES = ("basket_value", "home_distance_km")


def category_label_name(category: str) -> str:
    """Return the label column name for an add-on category."""
    return f"has_{category.lower()}"


def basket_features(
    lines: DataFrame, families: Sequence[str] | None = None
) -> DataFrame:
    """Return the first anchor line's context, basket size and product mix per anchor receipt.

    ``item_count`` counts units; the other counts are of lines. Passing the catalog's ``families`` is
    an optimization. Streaming queries must omit it, since their state outlives any catalog version.
    """
    family = col("family")
    return get_anchor_context(
        lines,
        to_amount(F.sum("revenue_cents")).alias("basket_value"),
        F.sum("qty").alias("item_count"),
        count_if("is_addon").alias("addon_count"),
        count_if(family == "DECOR").alias("decor_count"),
        count_if(family == "KITCHENWARE").alias("kitchen_count"),
        count_if(family == "LAMPS").alias("lamp_count"),
        size(collect_distinct_names(family, families))
        .cast("bigint")
        .alias("family_diversity"),
    )


def get_anchor_context(lines: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the family, loyalty ID, store and time of each anchor receipt's first anchor line.

    Timestamp ties are broken by family, then loyalty ID, then store ID, all ascending.
    Sunday is ``day_of_week`` 1. The ``aggregates`` are computed over all of the receipt's lines.
    """
    anchor = first_matching_row(
        "is_anchor", "ts", "family", "loyalty_id", "store_id"
    ).alias("anchor")
    lines = lines.filter(isnotnull("receipt_id"))
    if lines.isStreaming:
        receipts = (
            lines.groupBy("receipt_id")
            .agg(anchor, *aggregates)
            .filter(isnotnull("anchor"))
        )
    else:
        # Selecting the first row forces a sort, so filter to anchor lines first. A streaming query
        # can aggregate only once and has to sort all lines.
        receipts = lines.filter("is_anchor").groupBy("receipt_id").agg(anchor)
        if aggregates:
            receipts = receipts.join(
                lines.groupBy("receipt_id").agg(*aggregates), "receipt_id"
            )
    context_cols = {
        "anchor_family": col("anchor.family"),
        "loyalty_id": col("anchor.loyalty_id"),
        "store_id": col("anchor.store_id"),
        "ts": col("anchor.ts"),
        "date": to_calendar_date("anchor.ts"),
        "hour_of_day": hour("anchor.ts"),
        "day_of_week": dayofweek(to_calendar_date("anchor.ts")),
        "is_weekend": is_weekend(to_calendar_date("anchor.ts")).cast("int"),
        "is_afternoon": (hour("anchor.ts") >= AFTERNOON_FROM_HOUR).cast("int"),
    }
    return receipts.withColumns(context_cols).drop("anchor")


def with_member_features(
    receipts: DataFrame, members: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the customer's household size and home distance, dropping non-members by default."""
    return skew_safe_lookup(receipts, members, ["loyalty_id"], how)


def restaurant_examples(member_baskets: DataFrame, dining_days: DataFrame) -> DataFrame:
    """Label :func:`basket_features` rows with whether the member visited the restaurant that day."""
    receipts = skew_safe_lookup(member_baskets, dining_days, CUSTOMER_DAY_KEY)
    visited = isnotnull("order_rows").cast("int").alias(VISITED)
    return receipts.select(
        "receipt_id", *CUSTOMER_DAY_KEY, *RESTAURANT_FEATURES, visited
    )


def build_category_flags(
    lines: DataFrame, categories: Sequence[str] = ADDON_CATEGORIES
) -> DataFrame:
    """Return :func:`get_anchor_context` with a 0/1 flag per category. Supports streaming input."""
    flag_exprs = (
        F.max(col("family").eqNullSafe(category).cast("int")).alias(
            category_label_name(category)
        )
        for category in categories
    )
    return get_anchor_context(lines, *flag_exprs)


def addon_labels(
    lines: DataFrame, members: DataFrame, categories: Sequence[str] = ADDON_CATEGORIES
) -> DataFrame:
    """Return members' anchor receipts with a 0/1 purchase label for each category."""
    label_cols = map(category_label_name, categories)
    return with_member_features(
        build_category_flags(lines, categories), members
    ).select(
        "receipt_id",
        "loyalty_id",
        "anchor_family",
        *label_cols,
        "home_distance_km",
        "household_size",
    )


def with_holdout(
    df: DataFrame, key_col: str = "receipt_id", fraction: float = 0.3, seed: int = SEED
) -> DataFrame:
    """Flag a random ``fraction`` of keys as ``held_out``, independent of label and row order."""
    return df.withColumn(
        "held_out", KeyedRandom(seed, (key_col,)).uniform("holdout") < fraction
    )


def class_balance(df: DataFrame, label_col: str = VISITED) -> DataFrame:
    """Count total, train and test receipts per label, using the :func:`with_holdout` split."""
    return df.groupBy(label_col).agg(
        count("*").alias("receipts"),
        count_if(~col("held_out")).alias("train_receipts"),
        count_if("held_out").alias("test_receipts"),
    )
