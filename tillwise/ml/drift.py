"""Feature drift and performance decay of the restaurant model, used to decide when to retrain."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    expr,
    floor,
    isnotnull,
    isnull,
    lit,
    log,
    when,
)

from tillwise.functions.aggregates import value_if, total
from tillwise.functions.ratios import ratio
from tillwise.ml.evaluation import CONFUSION_COUNTS, evaluate, count_by_score, top_lift
from tillwise.ml.features import CONTINUOUS_FEATURES, RESTAURANT_FEATURES, VISITED
from tillwise.ml.propensity import SCORE, fit_forest, is_scorable, score_receipts
from tillwise.operators.ordering import with_running_totals
from tillwise.sources.workspace import materialize

# Conventional minimum population stability index (PSI) for each verdict, most severe first.
PSI_THRESHOLDS = {"Shifted": 0.25, "Watch": 0.1, "Stable": 0.0}


def compute_feature_drift(
    examples: DataFrame,
    cutoff_date: dt.date,
    features: Sequence[str] = RESTAURANT_FEATURES,
    continuous_features: Sequence[str] = CONTINUOUS_FEATURES,
) -> DataFrame:
    """Compare each numeric feature's distribution before ``cutoff_date`` and from that date on.

    PSI is computed over bins: the earlier period's deciles for ``continuous_features``, one bin per
    value for counts and flags, and a separate bin for nulls. Bin counts are smoothed by adding 0.5
    so that an empty bin does not make the index infinite.
    """
    is_recent = col("date") >= cutoff_date
    periods = ("earlier", "recent")
    value_counts = (
        examples.filter(isnotnull("date"))
        .unpivot("date", list(features), "feature", "band")
        .groupBy("feature", "band")
        .agg(count_if(~is_recent).alias("earlier"), count_if(is_recent).alias("recent"))
    )
    value_counts = materialize(value_counts, "feature-values")
    needs_binning = col("feature").isin(*continuous_features) & isnotnull("band")
    bin_counts = value_counts.filter(~needs_binning).unionByName(
        _bin_by_decile(value_counts.filter(needs_binning))
    )
    totals = bin_counts.groupBy("feature").agg(
        *(F.sum(col(period) + 0.5).alias(f"all_{period}") for period in periods)
    )

    def bin_share(period: str) -> Column:
        return (col(period) + 0.5) / col(f"all_{period}")

    def missing_rate(period: str) -> Column:
        null_count = total(value_if(isnull("band"), period))
        return ratio(null_count, F.sum(period)).alias(f"{period}_missing_rate")

    psi_term = (bin_share("recent") - bin_share("earlier")) * log(
        bin_share("recent") / bin_share("earlier")
    )
    has_both_periods = (F.sum("earlier") > 0) & (F.sum("recent") > 0)
    verdicts = [
        when(col("stability_index") >= min_psi, name)
        for name, min_psi in PSI_THRESHOLDS.items()
    ]
    return (
        bin_counts.join(totals, "feature")
        .withColumn("change", psi_term)
        .groupBy("feature")
        .agg(
            F.sum("earlier").alias("earlier_receipts"),
            F.sum("recent").alias("recent_receipts"),
            missing_rate("earlier"),
            missing_rate("recent"),
            value_if(has_both_periods, F.sum("change")).alias("stability_index"),
        )
        .withColumn("verdict", coalesce(*verdicts))
    )


def run_weekly_backtest(examples: DataFrame, cutoff_date: dt.date) -> DataFrame:
    """Train on scorable examples before ``cutoff_date`` and evaluate each week from that date on.

    A random split leaks information by training and testing on the same days. An out-of-time split
    shows how the model would have performed in production, and how quickly it degrades.
    """
    scorable_df = materialize(examples.filter(is_scorable()), "examples")
    model = fit_forest(scorable_df.filter(col("date") < cutoff_date))
    week = floor(datediff("date", lit(cutoff_date)) / 7).cast("int") + 1
    test_df = scorable_df.filter(col("date") >= cutoff_date).withColumn(
        "week_in_service", week
    )
    score_counts = count_by_score(
        score_receipts(model, test_df), SCORE, VISITED, ["week_in_service"]
    )
    receipt_count = sum(map(col, CONFUSION_COUNTS))
    visit_rate = ratio(col("tp") + col("fn"), receipt_count)
    return evaluate(score_counts, ["week_in_service"]).select(
        "week_in_service",
        receipt_count.alias("receipts"),
        visit_rate.alias("visit_rate"),
        "auc",
        "accuracy",
        top_lift("top_rate", visit_rate).alias("lift_top_20"),
    )


def _bin_by_decile(value_counts: DataFrame) -> DataFrame:
    """Aggregate value counts into deciles, based on each value's midrank in the earlier period.

    Using the midrank keeps a majority value in a separate bin from smaller and larger values.
    """
    decile = expr(
        "least((2 * running_earlier - earlier) * 5 DIV greatest(total_earlier, 1), 9)"
    )
    return (
        with_running_totals(value_counts, ["band"], ["earlier"], by=["feature"])
        .groupBy("feature", decile.alias("band"))
        .agg(F.sum("earlier").alias("earlier"), F.sum("recent").alias("recent"))
    )
