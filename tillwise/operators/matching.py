"""Effect of anchor purchases on restaurant conversion, estimated by stratified matching.

Anchor buyers have larger baskets and shop at different times, confounders that would raise their
conversion rate on their own. Each is therefore compared only with similar shoppers who bought no
anchor. Both groups are aggregated to counts per stratum first, which avoids a pairwise join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    explode,
    hour,
    isnotnull,
    isnull,
    size,
    struct,
    when,
)

from tillwise.functions.aggregates import (
    any_row_matches,
    collect_distinct_names,
    value_if,
    total,
)
from tillwise.functions.clock import is_weekend
from tillwise.functions.ratios import ratio
from tillwise.operators.restaurant import CUSTOMER_DAY_KEY
from tillwise.rules import AFTERNOON_FROM_HOUR
from tillwise.sources.workspace import materialize


def estimate_anchor_effect(
    lines: DataFrame,
    members: DataFrame,
    dining_days: DataFrame,
    families: Sequence[str] | None = None,
) -> DataFrame:
    """Compare each anchor family's restaurant conversion with matched non-anchor customer-days.

    Days are stratified by line count, household size, and weekend and afternoon flags.
    ``conversion_rate`` and ``control_rate`` are unadjusted. ``matched_days`` counts days with a
    control in the same stratum, and ``lift`` is their rate divided by the ``expected_rate`` of
    those controls. Passing the catalog's ``families`` makes the aggregation cheaper.
    """
    strata = materialize(
        _aggregate_by_stratum(lines, members, dining_days, families), "strata"
    )
    controls = strata.filter(size("families") == 0)
    rate = ratio(F.sum("meals"), F.sum("days"))
    matched_days = total(value_if(isnotnull("like_rate"), "days"))
    matched_meals = F.sum(value_if(isnotnull("like_rate"), "meals"))
    expected_meals = F.sum(col("days") * col("like_rate"))
    return (
        strata.withColumn("anchor_family", explode("families"))
        .join(
            controls.groupBy("stratum").agg(rate.alias("like_rate")), "stratum", "left"
        )
        .groupBy("anchor_family")
        .agg(
            F.sum("days").alias("customer_days"),
            rate.alias("conversion_rate"),
            controls.agg(rate).scalar().alias("control_rate"),
            matched_days.alias("matched_days"),
            ratio(matched_meals, matched_days).alias("matched_rate"),
            ratio(expected_meals, matched_days).alias("expected_rate"),
            ratio(matched_meals, expected_meals).alias("lift"),
        )
    )


def _aggregate_by_stratum(
    lines: DataFrame,
    members: DataFrame,
    dining_days: DataFrame,
    families: Sequence[str] | None,
) -> DataFrame:
    """Count ``days`` and ``meals`` for each ``stratum`` and set of anchor ``families``."""
    anchor_families = collect_distinct_names(value_if("is_anchor", "family"), families)
    has_null_family = any_row_matches(col("is_anchor") & isnull("family"))
    is_afternoon = hour("arrival") >= AFTERNOON_FROM_HOUR
    stratum = struct("lines", "household_size", is_weekend("date"), is_afternoon)
    return (
        lines.dropna(subset=CUSTOMER_DAY_KEY)
        .groupBy(CUSTOMER_DAY_KEY)
        .agg(
            count("*").alias("lines"),
            F.min("ts").alias("arrival"),
            when(has_null_family, array_append(anchor_families, None))
            .otherwise(anchor_families)
            .alias("families"),
        )
        .join(dining_days, CUSTOMER_DAY_KEY, "left")
        .join(members, "loyalty_id", "left")
        .groupBy(stratum.alias("stratum"), "families")
        .agg(count("*").alias("days"), count("order_rows").alias("meals"))
    )
