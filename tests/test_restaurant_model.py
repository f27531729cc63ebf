"""Tests for the restaurant model: holdout accuracy, determinism, persistence, logging, tuning."""

import math
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, datediff, desc, lit, when

from tests.support import expected_pandas_df, pairwise_auc, sorted_rows
from tillwise.ml import propensity, runs
from tillwise.ml.drift import run_weekly_backtest
from tillwise.ml.features import RESTAURANT_FEATURES, VISITED
from tillwise.ml.propensity import MODEL_NAME, SCORE, ForestSize
from tillwise.plans import training
from tillwise.plans.sales import Sales
from tillwise.queries import restaurant_model, streams
from tillwise.sources.lakehouse import open_lakehouse
from tillwise.sources.workspace import materialize


def best_single_feature(examples):
    aucs = [
        pairwise_auc(examples[name], examples[VISITED]) for name in RESTAURANT_FEATURES
    ]
    return max(max(auc, 1 - auc) for auc in aucs)


@pytest.fixture(scope="module")
def trained(spark, medium_dir, tmp_path_factory):
    lake = open_lakehouse(
        spark, str(tmp_path_factory.mktemp("lake")), ["rm_b", "rm_s", "rm_g"]
    )
    examples = Sales.from_folder(spark, medium_dir).restaurant_examples
    scores = training.train_restaurant_model(lake, examples).toPandas()
    ground_truth = expected_pandas_df(medium_dir, "restaurant_training_set")
    return SimpleNamespace(
        lake=lake, examples=examples, scores=scores, truth=ground_truth
    )


def test_holdout_auc_exceeds_best_single_feature(trained):
    complete = trained.truth.dropna()
    holdout = trained.scores.merge(complete)
    assert len(holdout) == len(trained.scores) > 2000
    assert abs(len(holdout) / len(complete) - 0.3) < 4 * math.sqrt(0.21 / len(complete))
    assert holdout[SCORE].between(0, 1).all()
    assert holdout[SCORE].mean() == pytest.approx(holdout[VISITED].mean(), abs=0.05)
    assert pairwise_auc(holdout[SCORE], holdout[VISITED]) > best_single_feature(holdout)


def test_logged_run_and_segments_match_holdout_scores(trained):
    [run] = trained.lake.gold.read(runs.RUN_LOG_TABLE).collect()
    scores = trained.scores
    complete = trained.truth.dropna()
    assert run.params == {"num_trees": "50", "max_depth": "8", "seed": "42"}
    assert run.metrics["auc"] == pytest.approx(
        pairwise_auc(scores[SCORE], scores[VISITED])
    )
    assert run.metrics["fp"] == ((scores[SCORE] > 0.5) & (scores[VISITED] == 0)).sum()
    assert (
        run.metrics["test_count"]
        == len(scores)
        == len(complete) - run.metrics["train_count"]
    )
    assert run.metrics["receipts_labelled_1"] == complete[VISITED].sum()
    assert sum(name.startswith("importance_") for name in run.metrics) == 5

    high, low = (
        trained.lake.gold.read(training.SEGMENTS_TABLE).orderBy("segment").collect()
    )
    assert high.num_receipts == (scores[SCORE] >= high.threshold).sum()
    assert high.num_receipts / len(scores) == pytest.approx(0.2, abs=0.01)
    assert high.actual_conversion_rate > low.actual_conversion_rate


def test_loaded_model_reproduces_scores_on_unlabelled_data(trained):
    unlabelled = trained.examples.drop(VISITED)
    targets = training.publish_coupon_targets(trained.lake, unlabelled).toPandas()
    assert len(targets) == len(trained.truth)
    assert set(targets[targets.scorable].receipt_id) == set(
        trained.truth.dropna().receipt_id
    )
    assert (targets[SCORE].notna() == targets.scorable).all()
    assert (targets.send_coupon == (targets[SCORE] >= 0.6)).all()
    assert len(trained.scores.merge(targets, on=["receipt_id", SCORE])) == len(
        trained.scores
    )


def test_feature_importances_are_ranked_and_normalized(spark, trained):
    model = runs.load_latest_model(trained.lake, MODEL_NAME)
    report = propensity.importance_report(spark, model).toPandas()
    assert sorted(report.feature) == sorted(RESTAURANT_FEATURES)
    assert report.importance_rank.tolist() == list(range(1, 12))
    assert report.importance.is_monotonic_decreasing
    assert report.importance_pct.sum() == pytest.approx(100, abs=0.55)
    with pytest.raises(LookupError):
        runs.load_latest_model(trained.lake, "Unknown")


def test_training_does_not_depend_on_row_order(spark, odd_dir):
    examples = Sales.from_folder(spark, odd_dir).restaurant_examples
    input_dfs = examples, examples.repartition(5).sortWithinPartitions(
        desc("basket_value")
    )
    models = [training.fit_restaurant_model(df)[0] for df in input_dfs]
    first, second = (
        sorted_rows(propensity.score_receipts(model, examples)) for model in models
    )
    assert first == second


def test_scores_and_importances_are_zero_without_positive_labels(spark, odd_dir):
    examples = Sales.from_folder(spark, odd_dir).restaurant_examples.withColumn(
        VISITED, lit(0)
    )
    model, complete = training.fit_restaurant_model(examples)
    assert sorted_rows(
        propensity.score_receipts(model, complete).select(SCORE).distinct()
    ) == [(0.0,)]
    assert propensity.feature_importances(model) == [
        (n, 0.0) for n in sorted(RESTAURANT_FEATURES)
    ]


def test_training_raises_on_empty_input(spark, empty_dir):
    with pytest.raises(ValueError, match="no complete examples"):
        restaurant_model.restaurant_feature_importance(spark, empty_dir)


def test_streaming_and_batch_coupon_decisions_match(spark, odd_dir):
    decision_cols = ["receipt_id", SCORE, "send_coupon"]
    batch_df = restaurant_model.restaurant_coupon_targets(spark, odd_dir).where(
        "scorable"
    )
    expected = sorted_rows(batch_df.select(decision_cols))
    assert (
        sorted_rows(
            streams.stream_checkout_scoring(spark, odd_dir).select(decision_cols)
        )
        == expected
    )


def test_tuning_logs_every_candidate_and_saves_best_model(trained, lake):
    results = training.tune_restaurant_model(lake, trained.examples).toPandas()
    complete = trained.truth.dropna()
    assert set(zip(results.num_trees, results.max_depth)) == {
        (30, 5),
        (30, 8),
        (50, 5),
        (50, 8),
    }
    assert (results.input_count == len(complete)).all()
    assert results.mean_auc.between(
        best_single_feature(complete), 1, inclusive="neither"
    ).all()
    [best] = results[results.is_best].itertuples()
    assert best.mean_auc == results.mean_auc.max()

    assert lake.gold.read(runs.RUN_LOG_TABLE).count() == 4
    forest = runs.load_latest_model(lake, training.TUNED_MODEL_NAME).stages[-1]
    assert (forest.getNumTrees, forest.getMaxDepth()) == (
        best.num_trees,
        best.max_depth,
    )


def test_backtest_does_not_leak_evaluation_weeks_into_training(trained):
    cutoff = restaurant_model.RECENT_START_DATE
    is_second_week = datediff("date", lit(cutoff)) >= 7
    flipped_label = when(is_second_week, 1 - col(VISITED)).otherwise(col(VISITED))
    weekly_metrics = run_weekly_backtest(
        trained.examples.withColumn(VISITED, flipped_label), cutoff
    )
    first, second = weekly_metrics.orderBy("week_in_service").collect()

    train_df = trained.examples.where(propensity.is_scorable() & (col("date") < cutoff))
    test_df = trained.examples.where(col("date") >= cutoff).withColumn(
        "second", is_second_week
    )
    model = propensity.fit_forest(materialize(train_df, "earlier"))
    scores = propensity.score_receipts(model, test_df).toPandas().dropna()
    for (_, week_scores), row in zip(
        scores.groupby("second"), (first, second), strict=True
    ):
        auc = pairwise_auc(week_scores[SCORE], week_scores[VISITED])
        assert row.receipts == len(week_scores) and auc > 0.6
        assert row.auc == pytest.approx(auc if row is first else 1 - auc)


def test_incremental_forest_score_is_mean_of_tree_probabilities(spark, odd_dir):
    examples = Sales.from_folder(spark, odd_dir).restaurant_examples
    examples = materialize(examples.where(propensity.is_scorable()), "examples")
    scored_df = propensity.score_by_tree_count(
        examples, examples, [2, 3], depth=4, seed=1
    )

    base_model = propensity.fit_forest(examples, ForestSize(2, 4), seed=1)
    extra_model = propensity.fit_forest(examples, ForestSize(1, 4), seed=3)
    trees = base_model.stages[-1].trees + extra_model.stages[-1].trees
    rows = base_model.stages[0].transform(scored_df).collect()
    assert len(rows) == 2 * examples.count()
    for row in rows:
        probs = [
            tree.predictProbability(row.features)[1] for tree in trees[: row.num_trees]
        ]
        assert row[SCORE] == pytest.approx(sum(probs) / row.num_trees)


def test_tuning_breaks_ties_by_lowest_depth_then_fewest_trees():
    aucs = {ForestSize(30, 8): 0.7, ForestSize(50, 5): 0.7, ForestSize(40, 5): 0.7}
    assert propensity.select_best_size(aucs | {ForestSize(10, 2): None}) == ForestSize(
        40, 5
    )
