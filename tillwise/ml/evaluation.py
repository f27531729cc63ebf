"""Exact evaluation metrics for binary classifiers.

All metrics are computed from *score counts*: the number of ``positives`` and ``negatives`` per
distinct ``score``. Tied scores are therefore aggregated into one row before sorting.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when, zeroifnull

from tillwise.functions import ColumnOrName, column
from tillwise.functions.aggregates import value_if, total
from tillwise.functions.ratios import ratio
from tillwise.operators.ordering import with_running_totals
from tillwise.rules import HIGH_PROPENSITY_QUANTILE

# A score above this predicts the positive class.
DECISION_THRESHOLD = 0.5

# Minimum ROC AUC for each tier, best first.
PERFORMANCE_TIERS = {"Excellent": 0.75, "Good": 0.70, "Acceptable": 0.65}
LOWEST_TIER = "Needs Improvement"

CONFUSION_COUNTS = ("tp", "tn", "fp", "fn")
CLASSIFICATION_METRICS = ("accuracy", "precision", "recall", "f1")


def count_by_score(
    scored: DataFrame,
    score_col: str,
    positives_col: str,
    by: Sequence[str] = (),
    size: ColumnOrName | None = None,
) -> DataFrame:
    """Count positives and negatives per group and distinct score.

    Each row is one example with a 0/1 label, or ``size`` examples with their count of positives.
    """
    total_count = count("*") if size is None else F.sum(size)
    return scored.groupBy(*by, col(score_col).alias("score")).agg(
        F.sum(positives_col).alias("positives"),
        (total_count - F.sum(positives_col)).alias("negatives"),
    )


def evaluate(
    score_counts: DataFrame,
    by: Sequence[str] = (),
    quantile: float = HIGH_PROPENSITY_QUANTILE,
) -> DataFrame:
    """Return one row of evaluation metrics per group.

    ``auc`` is the fraction of correctly ranked positive-negative pairs, with ties counted as half.
    The confusion counts and :func:`with_classification_metrics` columns are also included.
    ``threshold`` is the score at ``quantile``, ``top_cases`` is the number of examples at or above
    it, and ``top_rate`` is their positive rate.
    """
    positives = col("positives")
    negatives = col("negatives")
    negatives_below = col("running_negatives") - negatives / 2
    predicted_positive = col("score") > DECISION_THRESHOLD
    rank = col("running_positives") + col("running_negatives")
    in_top_quantile = rank >= (
        col("total_positives") + col("total_negatives")
    ) * Decimal(str(quantile))
    top_count = F.sum(value_if(in_top_quantile, positives + negatives))
    pair_count = F.sum(positives).cast("double") * F.sum(negatives)
    metrics = (
        with_running_totals(score_counts, ["score"], ["positives", "negatives"], by)
        .groupBy(*by)
        .agg(
            ratio(F.sum(positives * negatives_below), pair_count).alias("auc"),
            total(value_if(predicted_positive, positives)).alias("tp"),
            total(value_if(~predicted_positive, negatives)).alias("tn"),
            total(value_if(predicted_positive, negatives)).alias("fp"),
            total(value_if(~predicted_positive, positives)).alias("fn"),
            F.min(value_if(in_top_quantile, "score")).alias("threshold"),
            top_count.alias("top_cases"),
            ratio(F.sum(value_if(in_top_quantile, positives)), top_count).alias(
                "top_rate"
            ),
        )
    )
    return with_classification_metrics(metrics)


def with_classification_metrics(confusion_counts: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and F1 to rows of ``tp, tn, fp, fn``.

    Precision, recall and F1 are support-weighted averages over both classes, with undefined values
    treated as 0, so recall equals accuracy.
    """
    tp, tn, fp, fn = map(col, CONFUSION_COUNTS)
    total_count = tp + tn + fp + fn

    def weighted_average(positive_metric: Column, negative_metric: Column) -> Column:
        weighted_sum = (tp + fn) * zeroifnull(positive_metric) + (tn + fp) * zeroifnull(
            negative_metric
        )
        return ratio(weighted_sum, total_count)

    return confusion_counts.withColumns(
        {
            "accuracy": ratio(tp + tn, total_count),
            "precision": weighted_average(ratio(tp, tp + fp), ratio(tn, tn + fn)),
            "recall": ratio(tp + tn, total_count),
            "f1": weighted_average(
                ratio(2 * tp, 2 * tp + fp + fn), ratio(2 * tn, 2 * tn + fp + fn)
            ),
        }
    )


def top_lift(top_rate: ColumnOrName, baseline_rate: ColumnOrName) -> Column:
    """Return the lift of the top quantile over the baseline rate, or 1 if undefined."""
    return coalesce(ratio(top_rate, baseline_rate), lit(1.0))


def performance_tier(auc: ColumnOrName) -> Column:
    """Map an unrounded ROC AUC to its performance tier. Null maps to the lowest tier."""
    tier_exprs = [
        when(column(auc) >= min_auc, tier)
        for tier, min_auc in PERFORMANCE_TIERS.items()
    ]
    return coalesce(*tier_exprs, lit(LOWEST_TIER))
