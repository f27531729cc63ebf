"""Model-agnostic reports on restaurant propensity scores.

``scores`` has one row per ``receipt_id``, with its ``propensity_score`` and the 0/1 label
``visited_restaurant``.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    lit,
    percentile_approx,
    struct,
    when,
)

from tillwise.functions.aggregates import named_map, value_if
from tillwise.functions.clock import to_calendar_date
from tillwise.functions.money import mean_amount, to_amount
from tillwise.functions.ratios import lift, ratio, grand_total, rounded_ratio
from tillwise.ml.evaluation import (
    CLASSIFICATION_METRICS,
    CONFUSION_COUNTS,
    evaluate,
    count_by_score,
)
from tillwise.ml.features import VISITED
from tillwise.ml.propensity import MODEL_NAME, SCORE
from tillwise.operators.joins import skew_safe_lookup
from tillwise.operators.ordering import with_rank, with_ntile
from tillwise.operators.restaurant import CUSTOMER_DAY_KEY
from tillwise.rules import COUPON_THRESHOLD, HIGH_PROPENSITY_QUANTILE

CALIBRATION_EDGES = (0.2, 0.4, 0.6, 0.8)


def score_summary(scores: DataFrame, model_name: str = MODEL_NAME) -> DataFrame:
    """Return one row with the min, max and mean score, plus the mean score per label."""
    visited = col(VISITED) == 1
    metrics = {
        "avg_propensity": avg(SCORE),
        "min_propensity": F.min(SCORE),
        "max_propensity": F.max(SCORE),
        "avg_score_actual_yes": avg(value_if(visited, SCORE)),
        "avg_score_actual_no": avg(value_if(~visited, SCORE)),
    }
    return scores.agg(
        lit(model_name).alias("model_name"),
        count("*").alias("total_predictions"),
        *(F.round(value, 3).alias(name) for name, value in metrics.items()),
    )


def score_histogram(scores: DataFrame, bins: int = 10) -> DataFrame:
    """Compute receipt count and visit rate per score bucket. A score of 1 has its own bucket."""
    bucket = floor(col(SCORE) * bins) / bins
    histogram = scores.groupBy(bucket.alias("score_bucket")).agg(
        count("*").alias("num_receipts"),
        F.round(avg(VISITED), 3).alias("actual_conversion_rate"),
    )
    return histogram.orderBy("score_bucket")


def score_calibration(
    scores: DataFrame, edges: Sequence[float] = CALIBRATION_EDGES
) -> DataFrame:
    """Compare mean score with actual visit rate per score bucket. Lower edges are inclusive."""
    bucket_labels = [f"{low}-{high}" for low, high in pairwise([0.0, *edges, 1.0])]
    calibration = scores.groupBy(
        lit(bucket_labels)[_score_bucket(edges)].alias("predicted_range")
    ).agg(
        count("*").alias("num_receipts"),
        F.round(avg(SCORE), 3).alias("avg_predicted_prob"),
        F.round(avg(VISITED), 3).alias("actual_rate"),
        _calibration_error(),
    )
    return calibration.orderBy("predicted_range")


def coupon_thresholds(
    scores: DataFrame, thresholds: Sequence[float] = (0.3, 0.4, 0.5, 0.6, 0.7, 0.8)
) -> DataFrame:
    """Compute the coupon count, conversion rate and share of visitors reached per threshold."""
    visited = col(VISITED) == 1

    def compute_metrics(is_sent: Column) -> Column:
        coupons = count_if(is_sent)
        true_positives = count_if(is_sent & visited)
        return struct(
            coupons.alias("coupons"),
            rounded_ratio(true_positives, coupons, 3).alias("conversion_rate"),
            rounded_ratio(true_positives, count_if(visited), 3).alias(
                "share_of_visitors"
            ),
        )

    metrics = named_map(
        {
            threshold: compute_metrics(col(SCORE) >= threshold)
            for threshold in thresholds
        }
    )
    exploded = scores.agg(metrics.alias("all")).select(
        explode("all").alias("threshold", "outcome")
    )
    return exploded.select("threshold", "outcome.*")


def evaluate_scores(scores: DataFrame) -> DataFrame:
    """Return one row with exact ROC AUC, confusion counts and weighted classification metrics."""
    metrics = evaluate(count_by_score(scores, SCORE, VISITED))
    return metrics.select("auc", *CONFUSION_COUNTS, *CLASSIFICATION_METRICS)


def decile_lift(scores: DataFrame, num_tiles: int = 10) -> DataFrame:
    """Compute visit rate and lift for equal-sized buckets of receipts, highest scores first."""
    deciles = (
        with_ntile(
            scores.select("receipt_id", SCORE, VISITED),
            _order_by_score_desc(),
            num_tiles,
        )
        .groupBy(col("tile").alias("decile"))
        .agg(
            count("*").alias("num_receipts"),
            F.sum(VISITED).alias("actual_visits"),
            F.round(avg(VISITED), 3).alias("conversion_rate"),
            F.round(avg(SCORE), 3).alias("avg_score"),
        )
    )
    count_cols = ("actual_visits", "num_receipts")
    lift_expr = lift(*count_cols, *map(grand_total, count_cols))
    return deciles.withColumn("lift", F.round(lift_expr, 2)).orderBy("decile")


def model_curves(
    scores: DataFrame, num_tiles: int = 10, edges: Sequence[float] = CALIBRATION_EDGES
) -> DataFrame:
    """Return the "lift" and "calibration" curves in one table, with the same metrics per bucket.

    Buckets are numbered from 1 and match those of :func:`decile_lift` and :func:`score_calibration`.
    """
    buckets = named_map({"lift": col("tile"), "calibration": _score_bucket(edges) + 1})
    count_cols = ("actual_visits", "num_receipts")
    curve_totals = (
        F.sum(name).over(Window.partitionBy("curve")) for name in count_cols
    )
    return (
        with_ntile(
            scores.select("receipt_id", SCORE, VISITED),
            _order_by_score_desc(),
            num_tiles,
        )
        .select(SCORE, VISITED, explode(buckets).alias("curve", "bucket"))
        .groupBy("curve", "bucket")
        .agg(
            count("*").alias("num_receipts"),
            F.sum(VISITED).alias("actual_visits"),
            F.min(SCORE).alias("min_score"),
            F.max(SCORE).alias("max_score"),
            F.round(avg(SCORE), 3).alias("avg_score"),
            F.round(avg(VISITED), 3).alias("conversion_rate"),
            _calibration_error(),
        )
        .withColumn("lift", F.round(lift(*count_cols, *curve_totals), 2))
    )


def top_percent_performance(scores: DataFrame, percent: int = 20) -> DataFrame:
    """Compute visit rate and lift for the top ``percent`` by score. Empty if no receipt qualifies."""
    is_top = col("rank") * 100 <= col("ranked") * percent
    num_receipts = count_if(is_top)
    num_visits = F.sum(value_if(is_top, VISITED))
    summary = with_rank(
        scores.select("receipt_id", SCORE, VISITED), _order_by_score_desc()
    ).agg(
        lit(f"Top {percent}% by Score").alias("segment"),
        num_receipts.alias("num_receipts"),
        num_visits.alias("actual_visits"),
        rounded_ratio(num_visits, num_receipts, 3).alias("conversion_rate"),
        ratio(F.sum(VISITED), count("*")).alias("baseline_rate"),
        F.round(lift(num_visits, num_receipts, F.sum(VISITED), count("*")), 2).alias(
            "lift"
        ),
    )
    return summary.filter(col("num_receipts") > 0)


def propensity_segments(
    scores: DataFrame,
    quantile: float = HIGH_PROPENSITY_QUANTILE,
    accuracy: int = 10_000,
) -> DataFrame:
    """Profile the receipts at or above a score quantile ("high") and the rest ("low").

    ``scores`` also needs ``basket_value``, ``item_count`` and ``addon_count``, and is read twice.
    The threshold is an observed score with a relative rank error of at most ``1 / accuracy``.
    """
    threshold = scores.agg(percentile_approx(SCORE, quantile, accuracy)).first()[0]
    segment = when(col(SCORE) >= threshold, "high").otherwise("low")
    return scores.groupBy(segment.alias("segment")).agg(
        lit(threshold).cast("double").alias("threshold"),
        count("*").alias("num_receipts"),
        avg("basket_value").alias("avg_basket_value"),
        avg("item_count").alias("avg_items"),
        avg("addon_count").alias("avg_addons"),
        avg(VISITED).alias("actual_conversion_rate"),
    )


def revenue_impact(
    scores: DataFrame,
    receipt_lines: DataFrame,
    dining_days: DataFrame,
    threshold: float = COUPON_THRESHOLD,
    uplift_percent: int = 10,
) -> DataFrame:
    """Return one row with same-day restaurant revenue and estimated uplift for high scores.

    Each receipt is attributed all order rows of every customer-day on its lines, so orders are
    counted once for each receipt that shares the customer-day.
    """
    high_propensity = scores.filter(col(SCORE) >= threshold).select("receipt_id")
    receipt_days = receipt_lines.select(
        "receipt_id", "loyalty_id", to_calendar_date("ts").alias("date")
    ).distinct()
    receipts = (
        skew_safe_lookup(
            skew_safe_lookup(receipt_days, high_propensity, ["receipt_id"], "inner"),
            dining_days,
            CUSTOMER_DAY_KEY,
        )
        .groupBy("receipt_id")
        .agg(
            F.sum("priced_rows").alias("priced_rows"),
            F.sum(col("order_cents").cast("decimal(19,0)")).alias("cents"),
        )
    )
    total_cents = F.sum("cents")
    num_visits = count("priced_rows")
    return receipts.agg(
        count("*").alias("high_propensity_receipts"),
        num_visits.alias("actual_restaurant_visits"),
        rounded_ratio(num_visits, count("*"), 3).alias("conversion_rate"),
        to_amount(total_cents).alias("total_restaurant_revenue"),
        mean_amount(total_cents, F.sum("priced_rows")).alias("avg_restaurant_spend"),
        mean_amount(total_cents * uplift_percent, lit(100)).alias(
            f"estimated_revenue_if_{uplift_percent}pct_lift"
        ),
    )


def _score_bucket(edges: Sequence[float]) -> Column:
    return sum((col(SCORE) >= edge).cast("int") for edge in edges)


def _calibration_error() -> Column:
    abs_error = F.abs(F.sum(SCORE) - F.sum(VISITED))
    return rounded_ratio(abs_error, count("*"), 3).alias("calibration_error")


def _order_by_score_desc() -> list[Column]:
    return [desc(SCORE), asc("receipt_id")]
