"""Queries for product affinity and market basket analysis."""

import datetime as dt
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import affinity, shelf
from tillwise.plans.sales import Sales
from tillwise.sources.workspace import materialize

# Minimum support (fraction of all baskets) for frequent itemsets and for affinity graph edges.
MIN_ITEMSET_SUPPORT = Fraction(1, 4000)
MIN_LINK_SUPPORT = Fraction(1, 10000)


def product_pair_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift for anchor/add-on product pairs, for shelf recommendations."""
    return affinity.product_pair_lift(Sales.from_folder(spark, data_dir).all_lines)


def shelf_advice_backtest(
    spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2026, 1, 27)
) -> DataFrame:
    """Backtest three shelf add-ons per anchor product, with a train/test split at ``cutoff``."""
    lines = Sales.from_folder(spark, data_dir).all_lines
    recommendations = shelf.recommend_shelf_addons(
        affinity.product_pair_lift(lines.filter(lines.date < cutoff))
    )
    return shelf.evaluate_shelf_recommendations(
        materialize(recommendations, "advice"), lines.filter(lines.date >= cutoff)
    )


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent product itemsets of any size."""
    sales = Sales.from_folder(spark, data_dir)
    baskets = affinity.product_baskets(sales.receipt_lines, MIN_ITEMSET_SUPPORT)
    return affinity.frequent_itemsets(baskets)


def bundle_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules that recommend an add-on for an itemset containing an anchor."""
    sales = Sales.from_folder(spark, data_dir)
    baskets = affinity.product_baskets(sales.receipt_lines, MIN_ITEMSET_SUPPORT)
    return affinity.bundle_rules(baskets, sales.products)


def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of strongly co-purchased products to display together."""
    sales = Sales.from_folder(spark, data_dir)
    return affinity.affinity_groups(
        affinity.product_baskets(sales.receipt_lines, MIN_LINK_SUPPORT)
    )
