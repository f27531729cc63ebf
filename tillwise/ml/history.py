"""Point-in-time customer history features, computed without leaking the visit's outcome."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_from_unix_date,
    explode,
    greatest,
    lit,
    unix_date,
    when,
    zeroifnull,
)

from tillwise.functions.aggregates import any_row_matches, named_map, value_if, total
from tillwise.functions.clock import to_calendar_date
from tillwise.functions.money import to_amount
from tillwise.functions.ratios import ratio
from tillwise.ml.features import VISITED
from tillwise.operators.restaurant import CUSTOMER_DAY_KEY
from tillwise.session import default_settings
from tillwise.sources.workspace import materialize

# Each task sorts its activity rows twice, the second time after exploding them up to 3x. This
# needs far more memory than the shuffle size that Spark would otherwise use to size the task.
ROWS_PER_TASK = 250_000

_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def build_customer_history(
    lines: DataFrame, orders: DataFrame, recent_days: int = 28
) -> DataFrame:
    """Build history features and the restaurant visit label for each anchor customer-day.

    A line or order contributes to a feature only if it was both sold and loaded before that day,
    so features are reproducible. Late-arriving data affects only the label.
    """
    customer_window = Window.partitionBy("loyalty_id").orderBy("day")
    prior_days = customer_window.rangeBetween(Window.unboundedPreceding, -1)
    current_day = customer_window.rangeBetween(Window.currentRow, Window.currentRow)

    def count_prior_days(flag_col: str) -> Column:
        return count_if(flag_col).over(prior_days)

    def days_since(flag_col: str) -> Column:
        return col("day") - F.max(value_if(flag_col, "sold")).over(prior_days)

    output_cols = {
        "date": date_from_unix_date("day"),
        "earlier_shopping_days": count_prior_days("shopped"),
        "earlier_anchor_days": count_prior_days("anchored"),
        "earlier_restaurant_days": count_prior_days("ate"),
        "earlier_conversion": ratio(
            count_prior_days("converted"), count_prior_days("anchored")
        ),
        "days_since_shopping": days_since("shopped"),
        "days_since_restaurant": days_since("ate"),
        "recent_revenue": to_amount(zeroifnull(F.sum("cents").over(prior_days))),
        VISITED: count_if("meal").over(current_day).cast("int"),
    }
    timeline = _build_event_timeline(
        _aggregate_daily_activity(lines, orders), recent_days
    )
    return (
        timeline.withColumns(output_cols)
        .filter("visit")
        .select("loyalty_id", *output_cols)
    )


def _aggregate_daily_activity(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate revenue and activity by customer, event day (``sold``) and load day (``known``).

    Each activity flag is set only on the first ``known`` day it applies to that ``sold`` day.
    Aggregating by day bounds the rows per customer before sorting, even for skewed keys. The
    partition count scales with the row count, so task memory does not grow with the tables.
    """
    keys = [*CUSTOMER_DAY_KEY, "loaded_at"]
    shopping = lines.select(
        *keys, "is_anchor", "revenue_cents", lit(True).alias("scan")
    )
    dining = orders.withColumn("date", to_calendar_date("ts")).select(
        *keys, lit(False).alias("scan")
    )
    known_day = unix_date(greatest("date", to_calendar_date("loaded_at")))
    events = shopping.unionByName(dining, allowMissingColumns=True)
    activity = (
        events.dropna(subset=CUSTOMER_DAY_KEY)
        .groupBy(
            "loyalty_id", unix_date("date").alias("sold"), known_day.alias("known")
        )
        .agg(
            any_row_matches("scan").alias("shopped"),
            any_row_matches("is_anchor").alias("anchored"),
            any_row_matches(~col("scan")).alias("ate"),
            total("revenue_cents").alias("cents"),
        )
    )
    with default_settings(
        lines.sparkSession,
        {_INITIAL_PARTITIONS_CONF: str(_estimate_num_partitions(events))},
    ):
        activity = materialize(activity, "arrivals")
    first_seen = {
        name: F.min(value_if(name, "known")).over(
            Window.partitionBy("loyalty_id", "sold")
        )
        for name in ("shopped", "anchored", "ate")
    }
    has_both = first_seen["anchored"].isNotNull() & first_seen["ate"].isNotNull()
    first_seen["converted"] = value_if(
        has_both, greatest(first_seen["anchored"], first_seen["ate"])
    )
    flags = {name: col("known") == day for name, day in first_seen.items()}
    return activity.repartition(
        _estimate_num_partitions(activity), "loyalty_id"
    ).withColumns(flags)


def _estimate_num_partitions(df: DataFrame) -> int:
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, math.ceil(df.count() / ROWS_PER_TASK))


def _build_event_timeline(activity: DataFrame, recent_days: int) -> DataFrame:
    """Explode each activity row into up to three dated events.

    ``outcome`` is the day of the sale, ``news`` the day the data became available, and ``expiry``
    the day its revenue leaves the ``recent_days`` lookback window.
    """
    event_days = {
        "outcome": col("sold"),
        "news": col("known"),
        "expiry": greatest("known", col("sold") + recent_days),
    }
    is_outcome, is_load, is_expiry = (col("event") == event for event in event_days)
    has_outcome = col("anchored") | col("ate")
    is_relevant = (
        is_load | (is_outcome & has_outcome) | (is_expiry & (col("cents") != 0))
    )
    events = activity.select("*", explode(named_map(event_days)).alias("event", "day"))
    return events.filter(is_relevant).select(
        "loyalty_id",
        "day",
        "sold",
        (is_outcome & col("anchored")).alias("visit"),
        (is_outcome & col("ate")).alias("meal"),
        *(
            value_if(is_load, name).alias(name)
            for name in ("shopped", "anchored", "ate", "converted")
        ),
        when(is_load, col("cents")).when(is_expiry, -col("cents")).alias("cents"),
    )
