"""One random forest per add-on category, predicting its purchase from the anchor family alone.

With a single categorical feature, receipt counts are sufficient for training. One pass aggregates
each family's receipts into random shards, and every forest trains on the shards weighted by receipt
count. Bagging resamples shards, which has the same effect as resampling receipts.

The forests are regressors on the purchase rate. For a binary label they choose the same splits as a
classifier. MLlib's classifier is unsuitable because it merges leaves with the same predicted class,
so a category with a purchase rate below 50% in every family would get a constant score.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from tillwise.functions.aggregates import value_if, total
from tillwise.functions.draws import KeyedRandom
from tillwise.functions.ratios import ratio
from tillwise.ml.evaluation import (
    CLASSIFICATION_METRICS,
    CONFUSION_COUNTS,
    evaluate,
    performance_tier,
    count_by_score,
    top_lift,
)
from tillwise.ml.features import category_label_name, with_holdout
from tillwise.ml.propensity import ForestSize
from tillwise.rules import ADDON_CATEGORIES, SEED
from tillwise.session import run_concurrently
from tillwise.sources.workspace import materialize

CATEGORY_FOREST = ForestSize(num_trees=30, max_depth=5)
PERFORMANCE_COLUMNS = (
    "category",
    "auc",
    *CLASSIFICATION_METRICS,
    "baseline_rate",
    "lift",
)

_NUM_SHARDS = 64


def build_family_encoder() -> Pipeline:
    """Build a pipeline that one-hot encodes ``anchor_family`` as ``family_vector``.

    Null and unseen families share one extra index.
    """
    indexer = StringIndexer(
        inputCol="anchor_family", outputCol="family_index", handleInvalid="keep"
    )
    encoder = OneHotEncoder(
        inputCol="family_index", outputCol="family_vector", dropLast=False
    )
    return Pipeline(stages=[indexer, encoder])


def label_cells(
    labels: DataFrame, categories: Sequence[str] = ADDON_CATEGORIES, seed: int = SEED
) -> DataFrame:
    """Materialize receipt counts and label sums per ``held_out``, anchor family and shard.

    The result has at most 128 rows per family, in one sorted file so that training is reproducible.
    """
    label_cols = [category_label_name(category) for category in categories]
    group_keys = ["held_out", "anchor_family", "shard"]
    shard_counts = (
        with_holdout(labels, seed=seed)
        .withColumn(
            "shard", KeyedRandom(seed, ("receipt_id",)).integer("shard", 0, _NUM_SHARDS)
        )
        .groupBy(group_keys)
        .agg(
            count("*").alias("receipts"),
            *(F.sum(name).alias(name) for name in label_cols),
        )
    )
    return materialize(
        shard_counts.coalesce(1).sortWithinPartitions(group_keys), "label-cells"
    )


def fit_category_forests(
    shard_counts: DataFrame,
    categories: Sequence[str] = ADDON_CATEGORIES,
    size: ForestSize = CATEGORY_FOREST,
    seed: int = SEED,
) -> dict[str, PipelineModel]:
    """Fit a model per category on the training split. Each maps ``anchor_family`` to ``score``."""
    training = shard_counts.filter(~col("held_out"))
    if training.isEmpty():
        raise ValueError(
            "There are no labelled receipts to train the category models on"
        )
    encoder_model = build_family_encoder().fit(training)
    encoded = encoder_model.transform(training)

    def fit_category(category: str) -> PipelineModel:
        forest = RandomForestRegressor(
            featuresCol="family_vector",
            labelCol="rate",
            weightCol="receipts",
            predictionCol="score",
            numTrees=size.num_trees,
            maxDepth=size.max_depth,
            featureSubsetStrategy="sqrt",
            seed=seed,
        )
        rates = encoded.withColumn(
            "rate", ratio(category_label_name(category), "receipts")
        )
        return PipelineModel([*encoder_model.stages, forest.fit(rates)])

    return dict(
        zip(
            categories,
            run_concurrently(shard_counts.sparkSession, fit_category, categories),
            strict=True,
        )
    )


def evaluate_category_forests(
    models: Mapping[str, PipelineModel], shard_counts: DataFrame
) -> DataFrame:
    """Return performance metrics, confusion counts and train/test sizes per category.

    Metrics are computed on the holdout set, except ``baseline_rate``, which uses all receipts.
    """
    scored = reduce(
        DataFrame.unionByName,
        (
            model.transform(shard_counts).select(
                lit(category).alias("category"),
                col(category_label_name(category)).alias("bought"),
                "held_out",
                "receipts",
                "score",
            )
            for category, model in models.items()
        ),
    )
    input_stats = scored.groupBy("category").agg(
        ratio(F.sum("bought"), F.sum("receipts")).alias("baseline_rate"),
        total(value_if(~col("held_out"), "receipts")).alias("train_count"),
        total(value_if("held_out", "receipts")).alias("test_count"),
    )
    score_counts = count_by_score(
        scored.filter("held_out"), "score", "bought", ["category"], "receipts"
    )
    return (
        input_stats.join(evaluate(score_counts, ["category"]), "category", "left")
        .fillna(0, list(CONFUSION_COUNTS))
        .withColumn("lift", top_lift("top_rate", "baseline_rate"))
        .select(*PERFORMANCE_COLUMNS, *CONFUSION_COUNTS, "train_count", "test_count")
    )


def category_model_report(performance: DataFrame) -> DataFrame:
    """Return rounded metrics and a performance tier for display, sorted by descending AUC."""
    return performance.orderBy(desc("auc"), "category").select(
        "category",
        *(
            F.round(name, 3).alias(name)
            for name in ("auc", "accuracy", "precision", "recall")
        ),
        F.round("f1", 3).alias("f1_score"),
        F.round("baseline_rate", 3).alias("baseline_rate"),
        F.round("lift", 2).alias("lift_top_20"),
        performance_tier("auc").alias("performance_tier"),
    )
