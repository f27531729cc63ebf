"""Queries for add-on prediction and recommendation."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillwise.ml import category_forests, category_rates, recommender
from tillwise.ml.category_logistic import logistic_scores
from tillwise.plans import training
from tillwise.plans.sales import Sales
from tillwise.sources.lakehouse import open_lakehouse


def addon_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each loyalty member's anchor receipts with the add-on categories they contain."""
    return Sales.from_folder(spark, data_dir).addon_labels


def category_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the purchase rate of each add-on category, overall and per anchor family."""
    return category_rates.category_prevalence(addon_labels(spark, data_dir))


def anchor_attachment_profile(
    spark: SparkSession, data_dir: str, family: str = "SOFAS"
) -> DataFrame:
    """Summarize the add-ons bought with one anchor family, for department reporting."""
    return category_rates.attachment_profile(addon_labels(spark, data_dir), family)


def addon_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top three add-on categories to promote with each anchor family."""
    return training.publish_recommendations(
        open_lakehouse(spark), addon_labels(spark, data_dir)
    )


def recommendation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommended categories and their attach rates, rounded for dashboards."""
    recommendations = category_rates.addon_recommendations(
        addon_labels(spark, data_dir)
    )
    return category_rates.recommendation_report(recommendations)


def category_rate_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baseline that predicts each category from observed rates alone."""
    return category_rates.category_rate_evaluation(addon_labels(spark, data_dir))


def addon_category_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and log a random forest per add-on category, and publish the metrics."""
    return training.train_category_models(
        open_lakehouse(spark), addon_labels(spark, data_dir)
    )


def category_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the category models and grade their published metrics for dashboards."""
    return category_forests.category_model_report(
        addon_category_models(spark, data_dir)
    )


def addon_logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict category probabilities per anchor receipt from family, household and distance."""
    return logistic_scores(addon_labels(spark, data_dir))


def addon_logistic_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and log a logistic regression per category; return coefficients and metrics."""
    return training.train_logistic_models(
        open_lakehouse(spark), addon_labels(spark, data_dir)
    )


def personal_addon_recommendations(
    spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2026, 1, 27)
) -> DataFrame:
    """Backtest ten add-on recommendations per member, with a train/test split at ``cutoff``."""
    sales = Sales.from_folder(spark, data_dir)
    purchases = recommender.member_purchases(
        sales.receipt_lines, sales.products, sales.members
    )
    return recommender.backtest(purchases, cutoff)
