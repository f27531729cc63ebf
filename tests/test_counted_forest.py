"""Test count-based random forest training, used when the training set does not fit in memory."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tests.support import pairwise_auc
from tillwise.functions.draws import KeyedRandom
from tillwise.ml import counted_forest, propensity, runs
from tillwise.ml.features import RESTAURANT_FEATURES, VISITED
from tillwise.ml.propensity import SCORE, ForestSize
from tillwise.plans import training
from tillwise.sources.workspace import materialize


@pytest.fixture(scope="module")
def examples(spark):
    """Generate receipts whose visit probability (``chance``) depends on two interacting features."""
    rng = KeyedRandom(1, ("receipt_id",))
    features = {name: rng.integer(name, 0, 3) for name in RESTAURANT_FEATURES}
    features |= {"basket_value": rng.integer("value", 0, 200) / 2, "lamp_count": lit(0)}
    df = (
        spark.range(4000)
        .toDF("receipt_id")
        .withColumns(features)
        .withColumn(
            "chance", expr("IF(basket_value > 40 AND item_count > 0, 0.8D, 0.1D)")
        )
        .withColumn(VISITED, (rng.uniform("visit") < col("chance")).cast("int"))
    )
    return materialize(df.coalesce(2), "examples")


@pytest.fixture(autouse=True)
def too_many_to_cache(monkeypatch):
    monkeypatch.setattr(propensity, "MAX_CACHED_EXAMPLES", 100)
    monkeypatch.setattr(
        RandomForestClassifier, "fit", lambda *_: pytest.fail("Rows were cached")
    )


def fit_restaurant_forest(examples, size):
    return counted_forest.train_forest(
        examples, RESTAURANT_FEATURES, VISITED, "receipt_id", size, 1
    )


def test_trees_sample_from_all_rows_regardless_of_partitioning(examples, configure):
    forest = fit_restaurant_forest(examples, (5, 3))
    sample_sizes = forest.counts[:, 0].sum(axis=1)
    assert (
        sample_sizes == pytest.approx([4000] * 5, rel=0.07)
        and len(set(sample_sizes)) > 1
    )
    assert (forest.counts[:, 7:].sum(axis=1) == forest.counts[:, 0]).all()

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "77"})
    retrained = fit_restaurant_forest(
        examples.repartition(3).sortWithinPartitions("basket_value"), (5, 3)
    )
    assert all(map(np.array_equal, forest[1:], retrained[1:]))


def test_subforest_scores_match_models_of_same_size(examples):
    forest = fit_restaurant_forest(examples, (3, 4))
    subforest_predictions = counted_forest.score_subforests(
        forest, examples, VISITED, [(2, 2), (3, 2)]
    )
    scores_by_size = subforest_predictions.toPandas().groupby("num_trees").score
    model = propensity.fit_forest(examples, ForestSize(3, 2), seed=1)
    model_scores = propensity.score_receipts(model, examples).toPandas()[SCORE]
    assert sorted(scores_by_size.get_group(3)) == pytest.approx(sorted(model_scores))

    features_df = model.stages[0].transform(examples)
    tree_probs = [
        [row.probability[1] for row in tree.transform(features_df).collect()]
        for tree in model.stages[-1].trees[:2]
    ]
    assert sorted(scores_by_size.get_group(2)) == pytest.approx(
        sorted(np.mean(tree_probs, axis=0))
    )


def test_trees_do_not_split_without_positive_labels(examples):
    model = propensity.fit_forest(
        examples.withColumn(VISITED, lit(0)), ForestSize(2, 2)
    )
    assert model.stages[-1].totalNumNodes == 2
    assert propensity.score_receipts(model, examples).agg(F.max(SCORE)).first()[0] == 0


def test_tuning_recovers_signal_without_caching_examples(examples, lake):
    results = training.tune_restaurant_model(lake, examples).toPandas()
    ground_truth = examples.toPandas()
    assert set(zip(results.num_trees, results.max_depth)) == set(propensity.TUNING_GRID)
    optimal_auc = pairwise_auc(ground_truth.chance, ground_truth[VISITED])
    assert results.mean_auc.tolist() == pytest.approx([optimal_auc] * 4, abs=0.02)

    [best] = results[results.is_best].itertuples()
    model = runs.load_latest_model(lake, training.TUNED_MODEL_NAME)
    forest = model.stages[-1]
    assert (forest.getNumTrees, forest.getMaxDepth()) == (
        best.num_trees,
        best.max_depth,
    )
    assert dict(propensity.feature_importances(model)[:2]).keys() == {
        "basket_value",
        "item_count",
    }
