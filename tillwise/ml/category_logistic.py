"""Logistic regressions that predict each add-on category's probability for an anchor receipt."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    log,
    log1p,
    posexplode,
    struct,
)

from tillwise.functions.aggregates import total
from tillwise.functions.ratios import ratio
from tillwise.ml.category_forests import build_family_encoder
from tillwise.ml.evaluation import evaluate, count_by_score
from tillwise.ml.features import category_label_name
from tillwise.rules import ADDON_CATEGORIES
from tillwise.session import run_concurrently
from tillwise.sources.workspace import materialize

FIT_COLUMNS = (
    "baseline_rate",
    "household_weight",
    "distance_weight",
    "log_loss",
    "auc",
)
SOLVER_PARAMS = {"maxIter": 200, "tol": 1e-8, "regParam": 0.0}

_NUMERIC_FEATURES = ["household_size", "home_distance_km"]


def logistic_cells(
    labels: DataFrame, categories: Sequence[str] = ADDON_CATEGORIES
) -> DataFrame:
    """Materialize receipt counts and label sums per distinct feature combination.

    Rows with missing numeric features are dropped. Weighting by receipt count leaves the likelihood
    unchanged and avoids scanning every receipt on each optimizer iteration.
    """
    label_sums = (
        F.sum(name).alias(name) for name in map(category_label_name, categories)
    )
    grouped = labels.dropna(subset=_NUMERIC_FEATURES).groupBy(
        "anchor_family", *_NUMERIC_FEATURES
    )
    return materialize(
        grouped.agg(count("*").alias("receipts"), *label_sums), "logistic-cells"
    )


def fit_logistic_models(
    label_counts: DataFrame, categories: Sequence[str] = ADDON_CATEGORIES
) -> dict[str, PipelineModel]:
    """Fit an unregularized regression per category on anchor family, household size and distance.

    Each model consists of the shared feature encoder and a stage that adds class probabilities.
    """
    if label_counts.isEmpty():
        raise ValueError("There are no labelled receipts to fit the logistic models on")
    assembler = VectorAssembler(
        inputCols=["family_vector", *_NUMERIC_FEATURES], outputCol="features"
    )
    encoder_model = Pipeline(stages=[build_family_encoder(), assembler]).fit(
        label_counts
    )
    encoded = encoder_model.transform(label_counts)

    def fit_regression(label_col: str) -> LogisticRegressionModel:
        class_counts = posexplode(array(col("receipts") - col(label_col), label_col))
        training = encoded.select("features", class_counts.alias("label", "weight"))
        regression = LogisticRegression(
            family="binomial",
            weightCol="weight",
            probabilityCol=f"{label_col}_probability",
            predictionCol="",
            rawPredictionCol="",
            **SOLVER_PARAMS,
        )
        return regression.fit(training)

    regressions = run_concurrently(
        label_counts.sparkSession, fit_regression, map(category_label_name, categories)
    )
    return {
        name: PipelineModel([encoder_model, model])
        for name, model in zip(categories, regressions)
    }


def logistic_scores(
    labels: DataFrame, categories: Sequence[str] = ADDON_CATEGORIES
) -> DataFrame:
    """Fit on receipts with complete member features and return their ``score`` per category."""
    complete_rows = materialize(
        labels.dropna(subset=_NUMERIC_FEATURES), "logistic-inputs"
    )
    first_model, *other_models = fit_logistic_models(
        logistic_cells(complete_rows, categories), categories
    ).values()
    combined_model = PipelineModel(
        [*first_model.stages, *(model.stages[-1] for model in other_models)]
    )
    predictions = [struct(*_prediction_columns(category)) for category in categories]
    return combined_model.transform(complete_rows).select(
        "receipt_id", inline(array(*predictions))
    )


def evaluate_logistic_models(
    models: Mapping[str, PipelineModel], label_counts: DataFrame
) -> DataFrame:
    """Return ``input_count`` and ``FIT_COLUMNS`` per category, computed over all input rows.

    The weight columns are coefficients: the change in log-odds per person and per kilometre.
    """

    def score_category(category: str) -> DataFrame:
        household_coef, distance_coef = (
            models[category].stages[-1].coefficients.toArray()[-2:].tolist()
        )
        coef_cols = {
            "household_weight": lit(household_coef),
            "distance_weight": lit(distance_coef),
        }
        scored = (
            models[category]
            .transform(label_counts)
            .select("receipts", *_prediction_columns(category))
        )
        return scored.withColumns(coef_cols)

    scored = materialize(
        reduce(DataFrame.unionByName, map(score_category, models)), "logistic-scores"
    )
    bought = col("bought")
    receipts = col("receipts")
    loss = total(-bought * log("score")) + total(
        (bought - receipts) * log1p(-col("score"))
    )
    fit_stats = scored.groupBy("category", "household_weight", "distance_weight").agg(
        F.sum(receipts).alias("input_count"),
        ratio(F.sum(bought), F.sum(receipts)).alias("baseline_rate"),
        ratio(loss, F.sum(receipts)).alias("log_loss"),
    )
    metrics = evaluate(
        count_by_score(scored, "score", "bought", ["category"], receipts), ["category"]
    )
    return fit_stats.join(metrics, "category").select(
        "category", "input_count", *FIT_COLUMNS
    )


def _prediction_columns(category: str) -> list[Column]:
    label_col = category_label_name(category)
    score = vector_to_array(col(f"{label_col}_probability"))[1]
    return [
        lit(category).alias("category"),
        col(label_col).alias("bought"),
        score.alias("score"),
    ]
