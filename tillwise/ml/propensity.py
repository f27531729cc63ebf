"""Random forest model that predicts a same-day restaurant visit from an anchor basket."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise, product
from operator import and_
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, explode, isnotnull, lit, when

from tillwise.functions.aggregates import named_map
from tillwise.functions.draws import KeyedRandom
from tillwise.ml import counted_forest
from tillwise.ml.evaluation import evaluate, count_by_score
from tillwise.ml.features import RESTAURANT_FEATURES, VISITED
from tillwise.rules import COUPON_THRESHOLD, SEED
from tillwise.session import run_concurrently
from tillwise.sources.literals import create_literal_df

MODEL_NAME = "Restaurant Propensity"
SCORE = "propensity_score"

# MLlib caches its training data in memory. Above this limit, train with counted_forest instead.
MAX_CACHED_EXAMPLES = 200_000
_TRAINING_PARTITIONS = 4

# Sorting by these features colocates rows that follow similar tree paths, which speeds up training.
_SORT_COLUMNS = (
    "is_afternoon",
    "is_weekend",
    "household_size",
    "addon_count",
    "item_count",
    "family_diversity",
    "decor_count",
    "kitchen_count",
    "lamp_count",
    "basket_value",
    "receipt_id",
)


class ForestSize(NamedTuple):
    """Random forest hyperparameters compared during tuning."""

    num_trees: int = 50
    max_depth: int = 8


DEFAULT_SIZE = ForestSize()
TUNING_GRID = tuple(
    ForestSize(trees, depth) for trees, depth in product((30, 50), (5, 8))
)


def is_scorable() -> Column:
    """Return a condition that is true when all features are non-null."""
    return reduce(and_, map(isnotnull, RESTAURANT_FEATURES))


def fit_forest(
    examples: DataFrame, size: ForestSize = DEFAULT_SIZE, seed: int = SEED
) -> PipelineModel:
    """Fit the random forest on materialized examples with no missing features.

    Above ``MAX_CACHED_EXAMPLES``, training uses :mod:`.counted_forest`, still on the full dataset.

    MLlib draws bootstrap samples per partition, so rows are hash-partitioned by receipt_id into a
    fixed number of partitions and sorted. This makes training deterministic, even when a lost
    partition is recomputed.
    """
    num_examples = examples.count()
    if not num_examples:
        raise ValueError(
            "There are no complete examples to train the restaurant model on"
        )
    assembler = VectorAssembler(
        inputCols=list(RESTAURANT_FEATURES), outputCol="features", handleInvalid="keep"
    )
    if num_examples > MAX_CACHED_EXAMPLES:
        model = counted_forest.to_mllib_model(
            examples.sparkSession, _train_counted_forest(examples, size, seed), seed
        )
        return PipelineModel([assembler, model])
    sorted_df = examples.repartition(
        _TRAINING_PARTITIONS, "receipt_id"
    ).sortWithinPartitions(*_SORT_COLUMNS)
    forest = RandomForestClassifier(
        labelCol=VISITED,
        numTrees=size.num_trees,
        maxDepth=size.max_depth,
        featureSubsetStrategy="sqrt",
        cacheNodeIds=True,
        seed=seed,
    )
    # Declaring both classes saves a scan and yields probability 0 if there are no positive labels.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    return Pipeline(stages=[assembler, forest]).fit(
        sorted_df.withMetadata(VISITED, label_metadata)
    )


def score_receipts(model: PipelineModel, receipts: DataFrame) -> DataFrame:
    """Add ``propensity_score``, the visit probability, or null if any feature is missing."""
    probability = when(is_scorable(), vector_to_array(col("probability"))[1])
    return model.transform(receipts).select(*receipts.columns, probability.alias(SCORE))


def decide_coupons(
    model: PipelineModel, receipts: DataFrame, threshold: float = COUPON_THRESHOLD
) -> DataFrame:
    """Score receipts and add ``scorable`` and ``send_coupon``. Unscored receipts get no coupon."""
    send_coupon = coalesce(col(SCORE) >= threshold, lit(False))
    scored = score_receipts(model, receipts)
    return scored.withColumns({"scorable": is_scorable(), "send_coupon": send_coupon})


def feature_importances(model: PipelineModel) -> list[tuple[str, float]]:
    """Return each feature with its impurity-based importance, in descending order."""
    importances = model.stages[-1].featureImportances.toArray().tolist()
    pairs = zip(RESTAURANT_FEATURES, importances, strict=True)
    return sorted(pairs, key=lambda pair: (-pair[1], pair[0]))


def importance_report(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Format :func:`feature_importances` as a report with rounded values, percentages and ranks."""
    ranked = [
        (*pair, rank) for rank, pair in enumerate(feature_importances(model), start=1)
    ]
    return create_literal_df(
        spark, ranked, "feature string, share double, importance_rank int"
    ).select(
        "feature",
        F.round("share", 3).alias("importance"),
        F.round(col("share") * 100, 1).alias("importance_pct"),
        "importance_rank",
    )


def cross_validate(
    examples: DataFrame,
    sizes: Sequence[ForestSize] = TUNING_GRID,
    num_folds: int = 3,
    seed: int = SEED,
) -> dict[ForestSize, float | None]:
    """Run k-fold cross-validation and return the mean ROC AUC for each forest size.

    Depths and folds are trained concurrently, and all validation scores are evaluated in one job.
    Above ``MAX_CACHED_EXAMPLES``, each fold trains one forest and scores each size as a subforest.
    """
    fold = KeyedRandom(seed, ("receipt_id",)).integer("fold", 0, num_folds)

    def run_trial(trial: tuple[int, int]) -> DataFrame:
        depth, fold_id = trial
        tree_counts = sorted(
            {size.num_trees for size in sizes if size.max_depth == depth}
        )
        training = examples.filter(fold != fold_id)
        validation = examples.filter(fold == fold_id)
        scores = score_by_tree_count(training, validation, tree_counts, depth, seed)
        score_counts = count_by_score(scores, SCORE, VISITED, by=["num_trees"])
        return score_counts.withColumns({"max_depth": lit(depth), "fold": lit(fold_id)})

    def run_subforest_trials(fold_id: int) -> DataFrame:
        forest = _train_counted_forest(
            examples.filter(fold != fold_id), ForestSize(*map(max, zip(*sizes))), seed
        )
        validation = examples.filter(fold == fold_id)
        scores = counted_forest.score_subforests(forest, validation, VISITED, sizes)
        score_counts = count_by_score(scores, "score", VISITED, by=ForestSize._fields)
        return score_counts.withColumn("fold", lit(fold_id))

    if examples.count() > MAX_CACHED_EXAMPLES:
        score_counts = run_concurrently(
            examples.sparkSession, run_subforest_trials, range(num_folds)
        )
    else:
        trials = product({size.max_depth for size in sizes}, range(num_folds))
        score_counts = run_concurrently(examples.sparkSession, run_trial, trials)
    metrics = evaluate(
        reduce(DataFrame.unionByName, score_counts), by=[*ForestSize._fields, "fold"]
    )
    mean_aucs = metrics.groupBy(*ForestSize._fields).agg(avg("auc")).collect()
    return dict.fromkeys(sizes) | {ForestSize(*size): auc for *size, auc in mean_aucs}


def score_by_tree_count(
    training: DataFrame,
    receipts: DataFrame,
    counts: Sequence[int],
    depth: int,
    seed: int = SEED,
) -> DataFrame:
    """Return a scored row per receipt and ``num_trees`` value in the ascending ``counts``.

    Trees are independent and a forest's score is their mean, so each forest incrementally extends
    the previous one. No tree is trained or evaluated twice.
    """
    weighted_sum, scores = lit(0.0), {}
    for prev_count, count in pairwise([0, *counts]):
        subforest = fit_forest(
            training, ForestSize(count - prev_count, depth), seed + prev_count
        )
        receipts = score_receipts(subforest, receipts).withColumnRenamed(
            SCORE, f"trees_to_{count}"
        )
        weighted_sum += col(f"trees_to_{count}") * (count - prev_count)
        scores[count] = weighted_sum / count
    exploded = receipts.select(
        "*", explode(named_map(scores)).alias("num_trees", SCORE)
    )
    return exploded.drop(*(f"trees_to_{count}" for count in counts))


def select_best_size(aucs: dict[ForestSize, float | None]) -> ForestSize:
    """Return the size with the highest mean AUC, breaking ties by lower depth, then fewer trees."""
    return min(
        aucs, key=lambda size: (-(aucs[size] or 0), size.max_depth, size.num_trees)
    )


def _train_counted_forest(
    examples: DataFrame, size: ForestSize, seed: int
) -> counted_forest.Forest:
    columns = RESTAURANT_FEATURES, VISITED, "receipt_id"
    return counted_forest.train_forest(examples, *columns, size, seed)
