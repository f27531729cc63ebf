"""Attach metrics: whether an anchor purchase was followed by an add-on within a time window.

A receipt's attach window starts at its earliest anchor line and ends ``minutes`` later. Both
bounds are inclusive, and timestamps are truncated to the second.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, expr, isnotnull, lit, min_by

from tillwise.functions.aggregates import named_map, value_if
from tillwise.functions.clock import to_clock_seconds
from tillwise.functions.ratios import ratio
from tillwise.operators.joins import skew_safe_lookup
from tillwise.operators.receipts import receipt_anchor_families
from tillwise.operators.views import evaluate_view
from tillwise.rules import ATTACH_MINUTES

BASKET_KEY = ("receipt_id", "store_id", "date", "loyalty_id")

# A loyalty card is treated as skewed if its line count exceeds the number of seconds in a day.
BUSY_CARD_LINES = 86_400

# Target partition size. Sorting this many lines by card and time takes a few dozen megabytes.
LINES_PER_TASK = 250_000


def get_anchor_baskets(lines: DataFrame) -> DataFrame:
    """Return the distinct basket keys of anchor lines, treating null as a regular value."""
    return lines.filter("is_anchor").select(*BASKET_KEY).distinct()


def first_anchor_time(lines: DataFrame) -> DataFrame:
    """Return the earliest anchor time, ``anchor_ts``, of each receipt with a timestamped anchor."""
    anchors = lines.filter(col("is_anchor") & isnotnull("receipt_id") & isnotnull("ts"))
    return anchors.groupBy("receipt_id").agg(F.min("ts").alias("anchor_ts"))


def attached_receipts(lines: DataFrame, minutes: int = ATTACH_MINUTES) -> DataFrame:
    """Return the distinct receipt_ids with an add-on line in their attach window."""
    return evaluate_view("attached_receipts", lines=lines, window_seconds=minutes * 60)


def flag_attached_baskets(baskets: DataFrame, attached: DataFrame) -> DataFrame:
    """Add an ``attached`` flag to each basket: 1 if its receipt is in ``attached``, else 0."""
    flagged = skew_safe_lookup(
        baskets, attached.withColumn("attached", lit(1)), ["receipt_id"]
    )
    return flagged.fillna({"attached": 0})


def build_attach_baskets(lines: DataFrame, minutes: int = ATTACH_MINUTES) -> DataFrame:
    """Return the anchor baskets in ``lines`` with their ``attached`` flag."""
    return flag_attached_baskets(
        get_anchor_baskets(lines), attached_receipts(lines, minutes)
    )


def attach_distribution(flagged_baskets: DataFrame) -> DataFrame:
    """Count baskets by their ``attached`` flag."""
    return flagged_baskets.groupBy("attached").agg(F.count("*").alias("baskets"))


def addons_in_window(lines: DataFrame, minutes: int = ATTACH_MINUTES) -> DataFrame:
    """Return add-on lines in their receipt's attach window, with the minutes since the anchor."""
    window_addons = _with_anchor_delay(lines).filter(_is_window_addon(minutes))
    return window_addons.select(
        "receipt_id",
        "product_id",
        "family",
        "qty",
        "ts",
        "anchor_ts",
        (col("delay") / 60).alias("after_anchor_min"),
    )


def attach_status(lines: DataFrame, minutes: int = ATTACH_MINUTES) -> DataFrame:
    """Return the window start, add-on count and attached flag of each receipt with a window."""
    addon_count = count_if(_is_window_addon(minutes))
    return (
        _with_anchor_delay(lines)
        .groupBy("receipt_id", "anchor_ts")
        .agg(
            addon_count.alias("window_addon_lines"),
            (addon_count > 0).cast("int").alias("attached"),
        )
    )


def attach_rate_by_window(
    lines: DataFrame, windows: Sequence[int] = (0, 5, 15, 30, 60, 120, 240)
) -> DataFrame:
    """Compute each anchor family's attach rate for several window lengths, given in minutes.

    A receipt counts once per family. Its minimum add-on delay is enough to evaluate all windows.
    """
    min_delays = (
        addons_in_window(lines, max(windows))
        .groupBy("receipt_id")
        .agg(F.min("after_anchor_min").alias("delay"))
    )
    attached = named_map(
        {minutes: count_if(col("delay") <= minutes) for minutes in windows}
    )
    per_window = explode("attached").alias("window_minutes", "attached_receipts")
    return (
        receipt_anchor_families(lines)
        .join(min_delays, "receipt_id", "left")
        .groupBy("anchor_family")
        .agg(attached.alias("attached"), F.count("*").alias("anchor_receipts"))
        .select("anchor_family", per_window, "anchor_receipts")
        .withColumn("attach_rate", ratio("attached_receipts", "anchor_receipts"))
    )


def cross_receipt_attach(lines: DataFrame, minutes: int = ATTACH_MINUTES) -> DataFrame:
    """Compute attach status, including add-ons bought on other receipts with the same card.

    Anchor lines define one window per receipt and loyalty card, capped at midnight. Add-on counts
    are the difference of two running totals, which avoids joining anchors to add-ons. A first pass
    detects skewed cards, such as the guest card, whose daily volume could overload a task. These
    are processed separately; all other lines are shuffled once, by card and date. Both paths
    produce the same counts.
    """
    window_seconds = minutes * 60
    is_valid = isnotnull("receipt_id") & isnotnull("loyalty_id") & isnotnull("ts")
    valid_lines = lines.filter(is_valid & (col("is_anchor") | col("is_addon")))
    skewed_cards, unskewed_line_count = _find_skewed_cards(valid_lines)
    is_skewed = col("loyalty_id").isin(skewed_cards)
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(unskewed_line_count / LINES_PER_TASK))
    unskewed = _windows_by_line(
        valid_lines.filter(~is_skewed), window_seconds, num_partitions
    )
    return unskewed.unionByName(
        _windows_by_second(valid_lines.filter(is_skewed), window_seconds)
    ).select(
        "receipt_id",
        "loyalty_id",
        "anchor_ts",
        col("own").alias("own_addon_lines"),
        (col("ahead") - col("own")).alias("other_addon_lines"),
        (col("ahead") > 0).cast("int").alias("attached"),
    )


def _find_skewed_cards(lines: DataFrame) -> tuple[list[int], int]:
    """Return the cards exceeding ``BUSY_CARD_LINES`` and the approximate line count of the rest.

    A fixed-size sketch avoids shuffling by card. It can only miss a card that accounts for less
    than about 0.1% of the lines.
    """
    total_lines, top_cards = lines.agg(
        F.count("*"), expr("approx_top_k(loyalty_id, 1000)")
    ).first()
    skewed_counts = {
        card: count for card, count in top_cards if count > BUSY_CARD_LINES
    }
    return list(skewed_counts), total_lines - sum(skewed_counts.values())


def _windows_by_line(
    lines: DataFrame, window_seconds: int, num_partitions: int
) -> DataFrame:
    """Return each attach window's ``anchor_ts`` and add-on counts.

    ``own`` counts add-ons on the same receipt; ``ahead`` counts all add-ons on the same card.
    """
    card_day_window = Window.partitionBy("loyalty_id", "date").orderBy("second")
    through_current, before_current, through_end = (
        card_day_window.rangeBetween(Window.unboundedPreceding, end)
        for end in (0, -1, window_seconds)
    )
    addon_count = count_if("is_addon")
    window_lines = (
        lines.select("receipt_id", "loyalty_id", "date", "ts", "is_anchor", "is_addon")
        .repartition(num_partitions, "loyalty_id", "date")
        .withColumn("second", to_clock_seconds("ts"))
        .withColumn(
            "last_anchor", F.max(value_if("is_anchor", "second")).over(through_current)
        )
        .filter(col("second") - col("last_anchor") <= window_seconds)
        .withColumn(
            "ahead", addon_count.over(through_end) - addon_count.over(before_current)
        )
    )

    # A receipt can span several dates: compute each separately, then keep the earliest.
    receipt_day_window = Window.partitionBy("loyalty_id", "date", "receipt_id")
    is_window_addon = col("is_addon") & (
        col("second") - to_clock_seconds("opens")
    ).between(0, window_seconds)
    earliest_counts = (min_by(name, "opens").alias(name) for name in ("own", "ahead"))
    return (
        window_lines.withColumn(
            "opens", F.min(value_if("is_anchor", "ts")).over(receipt_day_window)
        )
        .withColumn("own", count_if(is_window_addon).over(receipt_day_window))
        .filter(col("is_anchor") & (col("ts") == col("opens")))
        .groupBy("receipt_id", "loyalty_id")
        .agg(F.min("opens").alias("anchor_ts"), *earliest_counts)
    )


def _windows_by_second(lines: DataFrame, window_seconds: int) -> DataFrame:
    """Compute the same result as :func:`_windows_by_line` for skewed cards, with extra shuffles.

    Lines are pre-aggregated to one row per second, so a task processes at most 86,400 rows per
    card and day regardless of the card's line count.
    """
    per_second = lines.groupBy("receipt_id", "loyalty_id", "date", "second").agg(
        count_if("is_addon").alias("addons"),
        F.min(value_if("is_anchor", "ts")).alias("anchor"),
    )

    # A receipt can span several dates: compute each separately, then keep the earliest.
    receipt_day_key = ["receipt_id", "loyalty_id", "date"]
    receipt_counts = (
        per_second.withColumn(
            "opens", F.min("anchor").over(Window.partitionBy(receipt_day_key))
        )
        .filter((col("second") - to_clock_seconds("opens")).between(0, window_seconds))
        .groupBy(*receipt_day_key, "opens")
        .agg(F.sum("addons").alias("own"))
        .groupBy("receipt_id", "loyalty_id")
        .agg(F.min("opens").alias("anchor_ts"), min_by("own", "opens").alias("own"))
        .withColumn("second", to_clock_seconds("anchor_ts"))
    )

    card_day_window = Window.partitionBy("loyalty_id", "date").orderBy("second")
    total_at_end = F.sum("addons").over(
        card_day_window.rangeBetween(Window.unboundedPreceding, window_seconds)
    )
    running_total = F.sum("addons").over(
        card_day_window.rangeBetween(Window.unboundedPreceding, 0)
    )
    card_counts = (
        per_second.groupBy("loyalty_id", "date", "second")
        .agg(F.sum("addons").alias("addons"), F.count("anchor").alias("anchors"))
        .withColumn("ahead", total_at_end - running_total + col("addons"))
        .filter(col("anchors") > 0)
        .select("loyalty_id", "second", "ahead")
    )

    return skew_safe_lookup(receipt_counts, card_counts, ["loyalty_id", "second"]).drop(
        "second"
    )


def _with_anchor_delay(lines: DataFrame) -> DataFrame:
    """Add ``anchor_ts`` and ``delay`` in seconds, dropping lines with no timestamp or window."""
    timestamped = lines.filter(isnotnull("ts"))
    joined = skew_safe_lookup(
        timestamped, first_anchor_time(lines), ["receipt_id"], "inner"
    )
    return joined.withColumn("delay", col("second") - to_clock_seconds("anchor_ts"))


def _is_window_addon(minutes: int) -> Column:
    return col("is_addon") & col("delay").between(0, minutes * 60)
