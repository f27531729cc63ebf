"""Queries on customer behaviour over time, for personalised promotions."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import customers
from tillwise.plans.sales import Sales


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate shopping and restaurant activity into one row per loyalty member."""
    sales = Sales.from_folder(spark, data_dir)
    return customers.customer_profile(sales.lines, sales.members, sales.orders)


def follow_up_addons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute add-on revenue from return visits within 30 days of an anchor purchase."""
    return customers.follow_up_addons(Sales.from_folder(spark, data_dir).lines)


def approx_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct customer counts per anchor family, weekly and overall."""
    return customers.customer_reach(Sales.from_folder(spark, data_dir).lines)


def customer_value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score members with purchases on recency, frequency and monetary value (RFM) for targeting."""
    return customers.assign_rfm_segments(customer_profile(spark, data_dir))


def anchor_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and add-on revenue for weekly cohorts of new anchor customers."""
    return customers.cohort_retention(Sales.from_folder(spark, data_dir).lines)


def next_visit_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize next-visit purchases and timing per anchor family, for follow-up offers."""
    sales = Sales.from_folder(spark, data_dir)
    return customers.next_visit_families(sales.lines, sales.families)
