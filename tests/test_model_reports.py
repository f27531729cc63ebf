"""Tests that model reports are consistent with the scores published by training."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests.support import expected_pandas_df, pairwise_auc
from tillwise.ml.features import VISITED
from tillwise.ml.propensity import MODEL_NAME, SCORE
from tillwise.plans.training import SCORES_TABLE
from tillwise.queries import dashboards, restaurant_model
from tillwise.rules import ADDON_CATEGORIES
from tillwise.sources.lakehouse import open_lakehouse


def read_published_scores(spark):
    """Return the holdout scores in descending order, with a decile column."""
    scores = open_lakehouse(spark).gold.read(SCORES_TABLE).toPandas()
    decile_sizes = [len(indices) for indices in np.array_split(range(len(scores)), 10)]
    sorted_scores = scores.sort_values([SCORE, "receipt_id"], ascending=[False, True])
    return sorted_scores.assign(decile=np.repeat(range(1, 11), decile_sizes))


def test_run_summary_reports_counts_and_metrics_for_all_models(spark, small_dir):
    summary = restaurant_model.model_run_summary(spark, small_dir).toPandas()
    summary = summary.set_index("model_name")
    scores = read_published_scores(spark)
    labelled_count = len(expected_pandas_df(small_dir, "addon_labels"))
    assert summary.input_count.to_dict() == {
        MODEL_NAME: len(
            expected_pandas_df(small_dir, "restaurant_training_set").dropna()
        ),
        **{f"{category} Category": labelled_count for category in ADDON_CATEGORIES},
    }
    assert (summary.train_count + summary.test_count == summary.input_count).all()
    assert (
        summary[["tp", "tn", "fp", "fn"]].sum(axis="columns") == summary.test_count
    ).all()
    confusion_counts = np.bincount(2 * scores[VISITED] + (scores[SCORE] > 0.5))
    assert (
        summary.loc[MODEL_NAME, ["tn", "fp", "fn", "tp"]].tolist()
        == confusion_counts.tolist()
    )
    assert summary.auc[MODEL_NAME] == pytest.approx(
        pairwise_auc(scores[SCORE], scores[VISITED])
    )


def test_lift_and_calibration_curves_match_published_scores(spark, small_dir):
    curves = restaurant_model.restaurant_model_curves(spark, small_dir).toPandas()
    curves = curves.set_index(["curve", "bucket"]).sort_index()
    scores = read_published_scores(spark)
    score_bins = np.digitize(scores[SCORE], [0, 0.2, 0.4, 0.6, 0.8])
    for name, group_key in (("lift", "decile"), ("calibration", score_bins)):
        curve = curves.loc[name]
        buckets = scores.groupby(group_key)
        assert curve.num_receipts.to_dict() == buckets.size().to_dict()
        assert curve.actual_visits.tolist() == buckets[VISITED].sum().tolist()
        assert curve.max_score.tolist() == buckets[SCORE].max().tolist()


def test_model_dashboard_exports_match_published_scores(spark, small_dir):
    manifest = dashboards.model_dashboard_refresh(spark, small_dir).collect()
    charts_dir = Path(
        open_lakehouse(spark).root.removeprefix("file:"), "charts", "models"
    )
    charts = {
        row.report: pd.concat(
            map(pd.read_csv, sorted((charts_dir / row.report).glob("*.csv")))
        )
        for row in manifest
    }
    assert len(charts) == 11
    for name, _, row_count, null_count in manifest:
        assert (row_count, null_count) == (
            len(charts[name]),
            charts[name].isna().to_numpy().sum(),
        )

    scores = read_published_scores(spark)
    [summary] = charts["score_summary"].itertuples()
    assert (
        summary.total_predictions
        == len(scores)
        == charts["score_histogram"].num_receipts.sum()
    )
    assert summary.avg_propensity == pytest.approx(scores[SCORE].mean(), abs=5e-4)
    visits_by_decile = scores.groupby("decile")[VISITED].sum()
    assert charts["decile_lift"].actual_visits.tolist() == visits_by_decile.tolist()
    top_quintile_labels = scores[VISITED].iloc[: len(scores) // 5]
    assert charts["top_fifth_performance"].actual_visits.tolist() == [
        top_quintile_labels.sum()
    ]
    for row in charts["coupon_thresholds"].itertuples():
        assert row.coupons == (scores[SCORE] >= row.threshold).sum()
    assert charts["feature_importance"].importance.sum() == pytest.approx(1, abs=0.006)
    assert (len(charts["category_model_report"]), len(charts["model_run_summary"])) == (
        6,
        7,
    )
    expected_recs = expected_pandas_df(small_dir, "recommendation_report")
    assert (
        len(charts["recommendation_report"].merge(expected_recs))
        == len(expected_recs)
        == 4
    )
