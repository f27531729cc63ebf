"""Test the add-on category models against observed rates and a reference maximum-likelihood fit."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from tests.support import expected_pandas_df, pairwise_auc, sorted_rows
from tillwise.ml import runs
from tillwise.ml.category_forests import category_model_report
from tillwise.ml.features import category_label_name, with_holdout
from tillwise.plans import training
from tillwise.queries import addon_models
from tillwise.rules import ADDON_CATEGORIES
from tillwise.sources.lakehouse import open_lakehouse
from tillwise.sources.literals import create_literal_df


def fit_reference_logistic_regression(features, labels):
    """Fit a logistic regression with Newton's method and return its weights and probabilities."""
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        probs = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        hessian = features.T @ (features * (probs * (1 - probs))[:, None])
        weights += np.linalg.lstsq(hessian, features.T @ (labels - probs))[0]
    return weights, probs


def test_forests_match_observed_rates_and_logged_metrics(spark, lake, medium_dir):
    stale_df = create_literal_df(
        spark, [("LAMPS", "x")], "category string, note string"
    )
    lake.gold.replace(training.PERFORMANCE_TABLE, stale_df)
    labels = addon_models.addon_labels(spark, medium_dir)
    published = training.train_category_models(lake, labels)

    performance = published.toPandas().set_index("category").sort_index()
    expected = expected_pandas_df(medium_dir, "category_rate_evaluation").set_index(
        "category"
    )
    assert list(performance.index) == sorted(ADDON_CATEGORIES)
    assert ((performance.auc - expected.auc).abs() < 0.05).all()
    assert ((performance.baseline_rate - expected.baseline_rate).abs() < 1e-12).all()
    assert lake.gold.read(training.PERFORMANCE_TABLE).where("note IS NULL").count() == 6

    model = runs.load_latest_model(lake, "LAMPS Category")
    holdout_predictions = model.transform(with_holdout(labels).where("held_out"))
    scores, y_true = (
        holdout_predictions.select("score", "has_lamps").toPandas().to_numpy().T
    )
    lamp_metrics = performance.loc["LAMPS"]
    in_top_quintile = scores >= np.quantile(scores, 0.8, method="inverted_cdf")
    assert lamp_metrics.auc == pytest.approx(pairwise_auc(scores, y_true))
    assert (
        lamp_metrics.accuracy
        == lamp_metrics.recall
        == pytest.approx(((scores > 0.5) == y_true).mean())
    )
    assert lamp_metrics.lift == pytest.approx(
        y_true[in_top_quintile].mean() / lamp_metrics.baseline_rate
    )

    unseen_families = create_literal_df(
        spark, [("HAMMOCKS",), (None,)], "anchor_family string"
    )
    assert all(
        0 <= row.score <= 1 for row in model.transform(unseen_families).collect()
    )

    report = category_model_report(published).toPandas()
    assert report.auc.tolist() == pytest.approx(
        sorted(performance.auc, reverse=True), abs=5e-4
    )


def test_report_rounds_published_metrics_and_assigns_tiers(spark, odd_dir):
    report = (
        addon_models.category_model_report(spark, odd_dir)
        .toPandas()
        .set_index("category")
    )
    published = open_lakehouse(spark).gold.read(training.PERFORMANCE_TABLE).collect()
    assert len(report) == len(published) == 6
    for row in published:
        *metrics, lift, tier = report.loc[row.category]
        assert metrics == pytest.approx(row[1:7], abs=5.001e-4)
        assert metrics == [round(metric, 3) for metric in metrics]
        assert lift == round(lift, 2) == pytest.approx(row.lift, abs=5.001e-3)
        tiers = ["Needs Improvement", "Acceptable", "Good", "Excellent"]
        assert (
            tier == tiers[sum(row.auc >= threshold for threshold in (0.65, 0.70, 0.75))]
        )


def test_run_log_retains_history_and_summary_shows_latest_runs(spark, lake, odd_dir):
    counts = dict.fromkeys(("train_count", "test_count", "tp", "tn", "fp", "fn"), -1)
    runs.log_runs(lake, [runs.TrainingRun("DECOR Category", {}, counts)])
    labels = addon_models.addon_labels(spark, odd_dir)
    training.train_category_models(lake, labels)

    summary = training.summarize_latest_runs(lake).collect()
    assert (len(summary), lake.gold.read(runs.RUN_LOG_TABLE).count()) == (6, 7)
    assert {run.input_count for run in summary} == {labels.count()}
    for run in summary:
        assert run.tp + run.tn + run.fp + run.fn == run.test_count
        assert (
            run.confusion_matrix_note
            == f"TP={run.tp}, TN={run.tn}, FP={run.fp}, FN={run.fn}"
        )


def test_logistic_scores_match_maximum_likelihood_fit(spark, medium_dir):
    numeric_cols = ["household_size", "home_distance_km"]
    labels = expected_pandas_df(medium_dir, "addon_labels").set_index("receipt_id")
    labels = labels.dropna(subset=numeric_cols)
    family_dummies = pd.get_dummies(labels.anchor_family.fillna("none"))
    scaled = labels[numeric_cols] / labels[numeric_cols].std()
    features = family_dummies.join(scaled).to_numpy(dtype=float)
    in_large_family = family_dummies.loc[:, family_dummies.sum() >= 100].any(
        axis="columns"
    )

    result = addon_models.addon_logistic_scores(spark, medium_dir).toPandas()
    assert len(result) == len(labels) * len(ADDON_CATEGORIES)
    for category, group in result.set_index("receipt_id").groupby("category"):
        aligned = group.loc[labels.index]
        y_true = labels[category_label_name(category)]
        assert (aligned.bought == y_true).all()
        error = (
            aligned.score
            - fit_reference_logistic_regression(features, y_true.to_numpy(dtype=float))[
                1
            ]
        )
        assert error[in_large_family].abs().max() < 0.005


def test_logistic_models_are_saved_logged_and_match_reference_fit(
    spark, lake, medium_dir
):
    runs.log_runs(
        lake,
        [
            runs.TrainingRun(f"LAMPS {model_type}", {}, {})
            for model_type in ("Category", "Logistic")
        ],
    )
    training_df = addon_models.addon_labels(spark, medium_dir)
    report = training.train_logistic_models(lake, training_df).collect()
    assert sorted(row.category for row in report) == sorted(ADDON_CATEGORIES)
    assert lake.gold.read(runs.RUN_LOG_TABLE).count() == 8
    assert training.summarize_latest_runs(lake).count() == 1

    numeric_cols = ["household_size", "home_distance_km"]
    labels = expected_pandas_df(medium_dir, "addon_labels").dropna(subset=numeric_cols)
    stddev = labels[numeric_cols].std()
    features = pd.get_dummies(labels.anchor_family.fillna("none")).join(
        labels[numeric_cols] / stddev
    )
    for row in report:
        y_true = labels[category_label_name(row.category)].to_numpy(dtype=float)
        weights, probs = fit_reference_logistic_regression(
            features.to_numpy(dtype=float), y_true
        )
        loss = -np.log(np.where(y_true, probs, 1 - probs)).mean()
        assert (row.input_count, row.baseline_rate) == (
            len(y_true),
            pytest.approx(y_true.mean()),
        )
        assert (stddev * row[3:5]).tolist() == pytest.approx(weights[-2:], abs=0.005)
        assert row.log_loss == pytest.approx(loss, abs=1e-4)
        assert row.auc == pytest.approx(pairwise_auc(probs, y_true), abs=0.002)
    saved_model = runs.load_latest_model(lake, f"{row.category} Logistic")
    assert saved_model.stages[-1].coefficients[-1] == row.distance_weight


def test_logistic_models_handle_single_class_and_empty_input(spark, odd_dir, empty_dir):
    report = addon_models.addon_logistic_models(spark, odd_dir)
    assert report.dropna().count() == 6
    empty_report = addon_models.addon_logistic_models(spark, empty_dir)
    assert (empty_report.dtypes, empty_report.count()) == (report.dtypes, 0)

    constant_labels = {"has_lamps": lit(0), "has_decor": lit(1)}
    labels = addon_models.addon_labels(spark, odd_dir).withColumns(constant_labels)
    report = training.train_logistic_models(open_lakehouse(spark), labels).where(
        "auc IS NULL"
    )
    assert sorted_rows(
        report.select("category", "baseline_rate", "distance_weight", "log_loss")
    ) == [
        ("DECOR", 1, 0, 0),
        ("LAMPS", 0, 0, 0),
    ]


def test_logistic_scores_handle_edge_case_rows(spark, odd_dir):
    result = addon_models.addon_logistic_scores(spark, odd_dir).toPandas()
    means = result.groupby("category")[["score", "bought"]].mean()
    assert result.score.between(0, 1).all()
    assert means.score.tolist() == pytest.approx(means.bought.tolist(), abs=0.01)


@pytest.mark.parametrize("name", ["addon_category_models", "addon_logistic_scores"])
def test_training_raises_on_empty_input(spark, empty_dir, name):
    with pytest.raises(ValueError, match="no labelled receipts"):
        getattr(addon_models, name)(spark, empty_dir)
