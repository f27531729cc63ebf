"""Retail source tables and the intermediate DataFrames shared across jobs."""

from collections.abc import Callable
from copy import copy
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from tillwise.ml import features
from tillwise.operators import attach, metrics, restaurant
from tillwise.operators.lines import anchor_lines, catalog_families, enrich_lines
from tillwise.operators.receipts import choose_bucket_count, summarize_receipts
from tillwise.session import run_concurrently
from tillwise.sources.lakehouse import Lakehouse
from tillwise.sources.tables import read_table
from tillwise.sources.workspace import materialize, materialize_bucketed


class Sales:
    """Lazy sales DataFrames, built on first access. No fact table is scanned until :meth:`store`."""

    def __init__(self, spark: SparkSession, table_reader: Callable[[str], DataFrame]):
        """``table_reader`` returns one of the five typed tables by name."""
        self.spark = spark
        self._read = table_reader
        self._buckets = None

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Sales":
        """Create an instance backed by the Parquet tables in ``data_dir``."""
        return cls(spark, partial(read_table, spark, data_dir))

    @classmethod
    def from_lakehouse(cls, lake: Lakehouse) -> "Sales":
        """Create an instance backed by the bronze tables of a lakehouse."""
        return cls(lake.spark, lake.bronze.read)

    @classmethod
    def from_layers(cls, lake: Lakehouse) -> "Sales":
        """Create an instance that reuses refreshed silver and gold data instead of recomputing it."""
        sales = cls.from_lakehouse(lake)
        sales.products = lake.silver.read("dim_products")
        sales.baskets = lake.silver.read("baskets")
        sales.restaurant_day = lake.silver.read("restaurant_day")
        sales.attach_metrics = lake.gold.read("attach_metrics")
        sales.addon_lift = lake.gold.read("addon_lift")
        sales.conversion = lake.gold.read("restaurant_conv")
        return sales

    def store(self, *names: str) -> None:
        """Materialize the named attributes so that later uses avoid rescanning the receipt lines."""
        plans = {name: getattr(self, name) for name in names}
        materialized = run_concurrently(
            self.spark, lambda name: self._stored(plans[name], name), names
        )
        vars(self).update(zip(names, materialized, strict=True))

    def by_receipt(self) -> "Sales":
        """Return a copy with the receipt lines bucketed by ``receipt_id`` and ``loaded_at`` dropped.

        A single shuffle then serves every aggregation by receipt, including on results materialized
        later. If a receipt is too large for one task, the lines are left unchanged and each
        aggregation relies on partial aggregation before its own shuffle.
        """
        sales = copy(self)
        sales._buckets = choose_bucket_count(self.receipt_lines)
        if sales._buckets:
            sales.receipt_lines = self.receipt_lines.drop("loaded_at")
            sales.store("receipt_lines")
        return sales

    def _stored(self, df: DataFrame, name: str) -> DataFrame:
        if self._buckets and "receipt_id" in df.columns:
            return materialize_bucketed(df, name, "receipt_id", self._buckets)
        return materialize(df, name)

    @cached_property
    def receipt_lines(self) -> DataFrame:
        return self._read("receipt_lines")

    @cached_property
    def products(self) -> DataFrame:
        return self._read("products")

    @cached_property
    def members(self) -> DataFrame:
        return self._read("loyalty_members")

    @cached_property
    def orders(self) -> DataFrame:
        return self._read("restaurant_orders")

    @cached_property
    def campaigns(self) -> DataFrame:
        return self._read("campaigns")

    @cached_property
    def lines(self) -> DataFrame:
        return enrich_lines(self.receipt_lines, self.products)

    @cached_property
    def all_lines(self) -> DataFrame:
        """Enriched lines including unknown products, for baselines over all receipts."""
        return enrich_lines(self.receipt_lines, self.products, keep_unknown=True)

    @cached_property
    def anchor_lines(self) -> DataFrame:
        return anchor_lines(self.lines)

    @cached_property
    def families(self) -> list[str] | None:
        return catalog_families(self.products)

    @cached_property
    def all_receipts(self) -> DataFrame:
        return summarize_receipts(self.all_lines, self.families)

    @cached_property
    def receipts(self) -> DataFrame:
        """Receipts with at least one known product."""
        return self.all_receipts.filter("line_count > 0")

    @cached_property
    def baskets(self) -> DataFrame:
        return attach.get_anchor_baskets(self.anchor_lines)

    @cached_property
    def attached(self) -> DataFrame:
        return attach.attached_receipts(self.lines)

    @cached_property
    def restaurant_day(self) -> DataFrame:
        return restaurant.restaurant_day(self.orders)

    @cached_property
    def dining_days(self) -> DataFrame:
        return restaurant.dining_days(self.restaurant_day)

    @cached_property
    def attach_metrics(self) -> DataFrame:
        return metrics.attach_metrics(self.anchor_lines, self.attached)

    @cached_property
    def addon_lift(self) -> DataFrame:
        return metrics.addon_lift(self.lines)

    @cached_property
    def conversion(self) -> DataFrame:
        return metrics.restaurant_conversion(self.anchor_lines, self.restaurant_day)

    @cached_property
    def basket_features(self) -> DataFrame:
        return features.basket_features(self.lines, self.families)

    @cached_property
    def member_baskets(self) -> DataFrame:
        """Basket and member features that the restaurant model needs to score a receipt."""
        return features.with_member_features(self.basket_features, self.members)

    @cached_property
    def restaurant_examples(self) -> DataFrame:
        return features.restaurant_examples(self.member_baskets, self.dining_days)

    @cached_property
    def addon_labels(self) -> DataFrame:
        return features.addon_labels(self.lines, self.members)
