"""Campaign effects on unit sales and on the add-ons that anchor customers buy."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    date_sub,
    explode,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    zeroifnull,
)

from tillwise.functions.aggregates import value_if, total
from tillwise.functions.clock import to_calendar_date
from tillwise.functions.parsing import parse_date
from tillwise.functions.ratios import ratio
from tillwise.sources.workspace import materialize


def campaign_periods(campaigns: DataFrame) -> DataFrame:
    """Return the distinct family, start date and end date of campaigns with a valid date range."""
    date_cols = {name: parse_date(name) for name in ("start_date", "end_date")}
    is_valid = isnotnull("family") & (col("start_date") <= col("end_date"))
    return (
        campaigns.withColumns(date_cols)
        .filter(is_valid)
        .select("family", *date_cols)
        .distinct()
    )


def campaign_days(campaigns: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each family's campaign dates in ``calendar``; a campaign with none yields a null."""
    return (
        _expand_to_dates(campaign_periods(campaigns), calendar)
        .select("family", "date")
        .distinct()
    )


def campaign_sales_uplift(
    lines: DataFrame, campaigns: DataFrame, baseline_days: int = 28
) -> DataFrame:
    """Compare the promoted family's actual and expected units for each campaign period.

    Weekends and seasonality affect all families equally, so expected units assume the family keeps
    its baseline ratio to all other units. The baseline is its non-promoted days within the
    preceding ``baseline_days``. If there are none, expected units and uplift are null.
    """
    entries = collect_list(value_if(isnotnull("family"), struct("family", "units")))
    calendar = (
        lines.groupBy("date", "family")
        .agg(total("qty").alias("units"))
        .groupBy("date")
        .agg(
            F.sum("units").alias("all_units"),
            map_from_entries(entries).alias("by_family"),
        )
    )
    calendar = materialize(calendar, "sales-calendar")
    periods = campaign_periods(campaigns)
    promoted_days = campaign_days(campaigns, calendar).withColumn("promoted", lit(True))
    daily_sales = (
        _expand_to_dates(periods, calendar, baseline_days)
        .join(promoted_days, ["family", "date"], "left")
        .join(calendar, "date", "left")
    )
    family_units = zeroifnull(try_element_at("by_family", "family"))
    in_campaign = col("date") >= col("start_date")
    in_baseline = isnull("promoted")

    def sum_other_units(in_period: Column) -> Column:
        return total(value_if(in_period, col("all_units") - family_units)).cast(
            "double"
        )

    actual = total(value_if(in_campaign, family_units))
    expected = ratio(
        sum_other_units(in_campaign) * total(value_if(in_baseline, family_units)),
        sum_other_units(in_baseline),
    )
    return daily_sales.groupBy(periods.columns).agg(
        count(value_if(in_baseline, "all_units")).alias("baseline_days"),
        actual.alias("units"),
        expected.alias("expected_units"),
        ratio(actual, expected).alias("uplift"),
    )


def campaign_attach_effect(receipts: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compare the share of anchor receipts with each promoted family on campaign vs. other days."""
    calendar = materialize(_daily_anchor_counts(receipts), "anchor-calendar")
    campaign_counts = (
        campaign_days(campaigns, calendar)
        .join(calendar, "date", "left")
        .groupBy("family")
        .agg(
            total("receipts").alias("campaign_receipts"),
            total(try_element_at("holders", "family")).alias("campaign_holders"),
        )
    )
    overall_counts = (
        calendar.select(explode("holders").alias("family", "holders"))
        .groupBy("family")
        .agg(F.sum("holders").alias("holders"))
    )
    other_receipts = calendar.agg(total("receipts")).scalar() - col("campaign_receipts")
    other_addon_receipts = coalesce("holders", lit(0)) - col("campaign_holders")
    rates = campaign_counts.join(overall_counts, "family", "left").select(
        "family",
        "campaign_receipts",
        other_receipts.alias("other_receipts"),
        ratio("campaign_holders", "campaign_receipts").alias("campaign_rate"),
        ratio(other_addon_receipts, other_receipts).alias("other_rate"),
    )
    return rates.withColumn("rate_ratio", ratio("campaign_rate", "other_rate"))


def _expand_to_dates(
    periods: DataFrame, calendar: DataFrame, lookback_days: int = 0
) -> DataFrame:
    """Explode each period to one row per calendar ``date``, including ``lookback_days`` before it.

    Only trading days are included, so the calendar size bounds an open-ended campaign's row count.
    """
    first_date = date_sub("start_date", lookback_days)
    dates_in_range = F.filter(
        "dates", lambda date: date.between(first_date, col("end_date"))
    )
    with_dates = periods.withColumn("dates", calendar.agg(collect_set("date")).scalar())
    return with_dates.select(
        *periods.columns, explode_outer(dates_in_range).alias("date")
    )


def _daily_anchor_counts(receipts: DataFrame) -> DataFrame:
    """Count anchor ``receipts`` per date, with a ``holders`` map of counts by add-on family."""
    # Append a null sentinel to each receipt's families; its group gives the total receipt count.
    counts = (
        receipts.filter(isnotnull("receipt_id") & isnotnull("anchor_ts"))
        .withColumn("family", explode(array_append("addon_families", None)))
        .groupBy(to_calendar_date("anchor_ts").alias("date"), "family")
        .count()
    )
    entries = collect_list(value_if(isnotnull("family"), struct("family", "count")))
    return counts.groupBy("date").agg(
        F.max(value_if(isnull("family"), "count")).alias("receipts"),
        map_from_entries(entries).alias("holders"),
    )
