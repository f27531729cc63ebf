"""Training jobs that fit, evaluate, save and log models, and publish their output."""

import logging
from collections.abc import Callable, Iterable
from operator import call

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwise.ml import (
    category_forests,
    category_logistic,
    propensity,
    runs,
    score_reports,
)
from tillwise.ml.category_rates import addon_recommendations
from tillwise.ml.features import VISITED, class_balance, with_holdout
from tillwise.ml.propensity import MODEL_NAME, SCORE
from tillwise.plans.sales import Sales
from tillwise.rules import ADDON_CATEGORIES, SEED
from tillwise.session import run_concurrently
from tillwise.sources.lakehouse import Lakehouse
from tillwise.sources.literals import create_literal_df
from tillwise.sources.workspace import materialize

logger = logging.getLogger(__name__)

SCORES_TABLE = "restaurant_propensity_scores"
SEGMENTS_TABLE = "restaurant_propensity_segments"
COUPONS_TABLE = "restaurant_coupon_targets"
PERFORMANCE_TABLE = "addon_propensity_model_performance"
RECOMMENDATIONS_TABLE = "addon_recommendations"
TUNED_MODEL_NAME = f"{MODEL_NAME} Tuning"


def fit_restaurant_model(examples: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Fit the restaurant model on a 70% training split of the scorable examples.

    Return the model and all scorable examples, materialized with a ``held_out`` flag.
    """
    split_df = materialize(
        with_holdout(examples.filter(propensity.is_scorable())), "examples"
    )
    return propensity.fit_forest(split_df.filter(~col("held_out"))), split_df


def train_restaurant_model(lake: Lakehouse, examples: DataFrame) -> DataFrame:
    """Fit, evaluate, save and log the restaurant model, and return its published holdout scores.

    Also publish a profile of the high and low propensity segments.
    """
    model, split_df = fit_restaurant_model(examples)
    model_path, class_counts, metrics = _run_steps_concurrently(
        lake,
        lambda: runs.save_model(lake, MODEL_NAME, model),
        class_balance(split_df).collect,
        lambda: _publish_scores(
            lake, propensity.score_receipts(model, split_df.filter("held_out"))
        ),
    )
    metrics["train_count"] = sum(row.train_receipts for row in class_counts)
    metrics["test_count"] = sum(row.test_receipts for row in class_counts)
    metrics |= {
        f"receipts_labelled_{row[VISITED]}": row.receipts for row in class_counts
    }
    top_features = propensity.feature_importances(model)[:5]
    metrics |= {f"importance_{name}": importance for name, importance in top_features}
    params = {**propensity.DEFAULT_SIZE._asdict(), "seed": SEED}
    runs.log_runs(lake, [runs.TrainingRun(MODEL_NAME, params, metrics, model_path)])
    logger.info("%s: %s", MODEL_NAME, metrics)
    return lake.gold.read(SCORES_TABLE)


def tune_restaurant_model(lake: Lakehouse, examples: DataFrame) -> DataFrame:
    """Cross-validate and log each forest size. Refit the best on all scorable examples and save it."""
    scorable = materialize(examples.filter(propensity.is_scorable()), "examples")
    input_count = scorable.count()
    mean_aucs = propensity.cross_validate(scorable)
    best_size = propensity.select_best_size(mean_aucs)
    model_path = runs.save_model(
        lake, TUNED_MODEL_NAME, propensity.fit_forest(scorable, best_size)
    )
    trials = [
        runs.TrainingRun(
            TUNED_MODEL_NAME,
            params={**size._asdict(), "seed": SEED},
            metrics={"input_count": input_count, "mean_auc": auc},
            model_path=model_path if size == best_size else None,
        )
        for size, auc in mean_aucs.items()
    ]
    runs.log_runs(lake, trials)
    return create_literal_df(
        lake.spark,
        [
            (*size, input_count, auc, size == best_size)
            for size, auc in mean_aucs.items()
        ],
        "num_trees int, max_depth int, input_count bigint, mean_auc double, is_best boolean",
    )


def publish_coupon_targets(lake: Lakehouse, receipts: DataFrame) -> DataFrame:
    """Score receipts with the latest saved restaurant model and overwrite the coupon table."""
    decisions = propensity.decide_coupons(
        runs.load_latest_model(lake, MODEL_NAME), receipts
    )
    targets = decisions.select(
        "receipt_id", "loyalty_id", "scorable", SCORE, "send_coupon"
    )
    return lake.gold.replace(COUPONS_TABLE, targets)


def train_category_models(lake: Lakehouse, labels: DataFrame) -> DataFrame:
    """Fit, evaluate, save and log a random forest per category, and return the published metrics."""
    aggregated_labels = category_forests.label_cells(labels)
    models = category_forests.fit_category_forests(aggregated_labels)

    def save_category_model(category: str) -> tuple[str, str]:
        return category, runs.save_model(
            lake, _category_model_name(category), models[category]
        )

    paths, results = _run_steps_concurrently(
        lake,
        lambda: dict(run_concurrently(lake.spark, save_category_model, models)),
        lambda: materialize(
            category_forests.evaluate_category_forests(models, aggregated_labels),
            "results",
        ),
    )

    def build_run(category: str, **metrics: float) -> runs.TrainingRun:
        params = {
            **category_forests.CATEGORY_FOREST._asdict(),
            "seed": SEED,
            "category": category,
        }
        return runs.TrainingRun(
            _category_model_name(category), params, metrics, paths[category]
        )

    runs.log_runs(lake, [build_run(**result.asDict()) for result in results.collect()])
    performance = results.select(*category_forests.PERFORMANCE_COLUMNS)
    return lake.gold.replace_rows(PERFORMANCE_TABLE, performance).select(
        performance.columns
    )


def train_logistic_models(lake: Lakehouse, labels: DataFrame) -> DataFrame:
    """Fit, save and log a logistic regression per category, and return the logged runs.

    Metrics are computed on the reloaded models. Empty input produces no runs.
    """
    aggregated_labels = category_logistic.logistic_cells(labels)
    if aggregated_labels.isEmpty():
        return _logistic_report(runs.runs_to_dataframe(lake.spark, []))
    models = category_logistic.fit_logistic_models(aggregated_labels)
    model_names = {category: f"{category} Logistic" for category in models}

    def save_category_model(category: str) -> tuple[str, str]:
        return category, runs.save_model(lake, model_names[category], models[category])

    paths = dict(run_concurrently(lake.spark, save_category_model, models))
    reloaded_models = dict(
        zip(paths, run_concurrently(lake.spark, PipelineModel.load, paths.values()))
    )

    def build_run(category: str, **metrics: float) -> runs.TrainingRun:
        params = {**category_logistic.SOLVER_PARAMS, "category": category}
        return runs.TrainingRun(model_names[category], params, metrics, paths[category])

    results = category_logistic.evaluate_logistic_models(
        reloaded_models, aggregated_labels
    ).collect()
    runs.log_runs(lake, [build_run(**result.asDict()) for result in results])
    return _logistic_report(_read_latest_runs(lake, model_names.values()))


def publish_recommendations(lake: Lakehouse, labels: DataFrame) -> DataFrame:
    """Overwrite the table of recommended add-on categories for each anchor family."""
    return lake.gold.replace(RECOMMENDATIONS_TABLE, addon_recommendations(labels))


def train_all(lake: Lakehouse, sales: Sales) -> None:
    """Train all seven models and publish the outputs used by the model dashboard."""

    def train_addon_models() -> None:
        sales.store("addon_labels")
        train_category_models(lake, sales.addon_labels)
        publish_recommendations(lake, sales.addon_labels)

    examples = sales.restaurant_examples
    _run_steps_concurrently(
        lake, lambda: train_restaurant_model(lake, examples), train_addon_models
    )


def summarize_latest_runs(lake: Lakehouse) -> DataFrame:
    """Summarize the latest logged run of the restaurant model and of each category model."""
    model_names = [MODEL_NAME, *map(_category_model_name, ADDON_CATEGORIES)]
    return runs.summarize_runs(_read_latest_runs(lake, model_names))


def _read_latest_runs(lake: Lakehouse, model_names: Iterable[str]) -> DataFrame:
    return runs.get_latest_runs(
        lake.gold.read(runs.RUN_LOG_TABLE).filter(col("model_name").isin(*model_names))
    )


def _logistic_report(run_log: DataFrame) -> DataFrame:
    return run_log.select(
        "params.category",
        col("metrics.input_count").cast("bigint").alias("input_count"),
        *(f"metrics.{name}" for name in category_logistic.FIT_COLUMNS),
    )


def _category_model_name(category: str) -> str:
    return f"{category} Category"


def _publish_scores(lake: Lakehouse, predictions: DataFrame) -> dict[str, float | None]:
    """Overwrite the holdout score and segment tables, and return the evaluation metrics."""
    scores = materialize(predictions, "scores")
    output_df = scores.select(
        "receipt_id", SCORE, VISITED, "basket_value", "item_count"
    )
    evaluation, *_ = _run_steps_concurrently(
        lake,
        lambda: score_reports.evaluate_scores(scores).first(),
        lambda: lake.gold.replace(SCORES_TABLE, output_df),
        lambda: lake.gold.replace(
            SEGMENTS_TABLE, score_reports.propensity_segments(scores)
        ),
    )
    return evaluation.asDict()


def _run_steps_concurrently(lake: Lakehouse, *steps: Callable[[], object]) -> list:
    return run_concurrently(lake.spark, call, steps)
