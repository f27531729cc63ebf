"""Queries for the restaurant propensity model, used to target coupons at checkout."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillwise.ml import features, propensity
from tillwise.ml.drift import compute_feature_drift, run_weekly_backtest
from tillwise.ml.history import build_customer_history
from tillwise.ml.score_reports import model_curves
from tillwise.plans import training
from tillwise.plans.sales import Sales
from tillwise.sources.lakehouse import open_lakehouse

# Default start of the recent period used for drift detection and backtesting.
RECENT_START_DATE = dt.date(2026, 1, 27)


def basket_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each anchor receipt's size and mix, and its first anchor's member, store and time."""
    return Sales.from_folder(spark, data_dir).basket_features


def restaurant_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 11 features and the same-day restaurant label for each member's anchor receipts."""
    return Sales.from_folder(spark, data_dir).restaurant_examples.drop(
        "loyalty_id", "date"
    )


def customer_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build anchor customers' shopping and dining features as of the start of each visit day."""
    sales = Sales.from_folder(spark, data_dir)
    return build_customer_history(sales.lines, sales.orders)


def restaurant_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the class balance of complete examples in the training and holdout sets."""
    examples = Sales.from_folder(spark, data_dir).restaurant_examples
    return features.class_balance(
        features.with_holdout(examples.filter(propensity.is_scorable()))
    )


def restaurant_feature_drift(
    spark: SparkSession, data_dir: str, since: dt.date = RECENT_START_DATE
) -> DataFrame:
    """Measure recent drift in the restaurant model's features, as a signal to retrain."""
    return compute_feature_drift(
        Sales.from_folder(spark, data_dir).restaurant_examples, since
    )


def restaurant_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate, save and log the restaurant model, and publish its holdout scores."""
    examples = Sales.from_folder(spark, data_dir).restaurant_examples
    return training.train_restaurant_model(open_lakehouse(spark), examples)


def restaurant_model_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the restaurant model and compute lift and calibration curves from holdout scores."""
    return model_curves(restaurant_propensity_model(spark, data_dir))


def restaurant_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the restaurant model and return its feature importances."""
    model, _ = training.fit_restaurant_model(
        Sales.from_folder(spark, data_dir).restaurant_examples
    )
    return propensity.importance_report(spark, model)


def restaurant_coupon_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the model, then load it to select the anchor receipts that get a coupon."""
    lake = open_lakehouse(spark)
    sales = Sales.from_folder(spark, data_dir)
    sales.store("restaurant_examples")
    training.train_restaurant_model(lake, sales.restaurant_examples)
    return training.publish_coupon_targets(
        lake, sales.restaurant_examples.drop(features.VISITED)
    )


def restaurant_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate four random forest sizes and save the best model."""
    examples = Sales.from_folder(spark, data_dir).restaurant_examples
    return training.tune_restaurant_model(open_lakehouse(spark), examples)


def restaurant_model_backtest(
    spark: SparkSession, data_dir: str, since: dt.date = RECENT_START_DATE
) -> DataFrame:
    """Backtest the restaurant model by week from ``since``, training only on earlier data."""
    return run_weekly_backtest(
        Sales.from_folder(spark, data_dir).restaurant_examples, since
    )


def model_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the restaurant model and the six category models, and summarize the logged runs."""
    lake = open_lakehouse(spark)
    training.train_all(lake, Sales.from_folder(spark, data_dir))
    return training.summarize_latest_runs(lake)
