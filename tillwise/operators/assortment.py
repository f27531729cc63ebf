"""Checkout assortment selection using greedy maximum coverage of baskets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    arrays_overlap,
    bitwise_not,
    col,
    collect_set,
    count,
    explode,
    max_by,
    posexplode,
    sort_array,
    struct,
)

from tillwise.functions.aggregates import value_if, total
from tillwise.functions.ratios import ratio
from tillwise.operators.joins import skew_safe_lookup
from tillwise.rules import IMPULSE_FAMILIES
from tillwise.sources.workspace import RollingMaterializer, materialize


def select_checkout_assortment(
    receipt_lines: DataFrame,
    products: DataFrame,
    num_positions: int = 20,
    families: Sequence[str] = IMPULSE_FAMILIES,
) -> DataFrame:
    """Greedily select up to ``num_positions`` products per store to cover the most baskets.

    Unlike a sales ranking, this accounts for overlap between best-sellers. ``baskets`` counts the
    baskets containing the product, and ``new_baskets`` those not covered by an earlier selection.
    ``reach`` is the cumulative coverage of the store's baskets that contain any of the ``families``.
    Ties go to the lowest product ID, and a store's selection ends when no product adds coverage.

    The lines are scanned once and identical baskets are aggregated into weighted rows. Each
    position then takes one pass over those rows, across all stores.
    """
    baskets = materialize(
        _weighted_baskets(receipt_lines, products, families), "impulse-baskets"
    )
    stores = baskets.groupBy("store_id").agg(
        F.sum("weight").alias("all_baskets"),
        array()
        .cast("array<struct<product_id: long, baskets: long, new_baskets: long>>")
        .alias("chosen"),
    )
    materializer = RollingMaterializer("assortment")
    stores = materializer.replace(stores)
    for _ in range(num_positions):
        updated_selection = array_compact(array_append("chosen", col("best")))
        joined = stores.join(_select_next_products(baskets, stores), "store_id", "left")
        stores = materializer.replace(
            joined.withColumn("chosen", updated_selection).drop("best")
        )
    covered_baskets = F.sum("choice.new_baskets").over(
        Window.partitionBy("store_id").orderBy("place")
    )
    return stores.select("*", posexplode("chosen").alias("place", "choice")).select(
        "store_id",
        (col("place") + 1).alias("position"),
        "choice.*",
        ratio(covered_baskets, "all_baskets").alias("reach"),
    )


def _weighted_baskets(
    receipt_lines: DataFrame, products: DataFrame, families: Sequence[str]
) -> DataFrame:
    """Return each store's distinct sets of candidate ``items``, with basket count as ``weight``."""
    return (
        receipt_lines.dropna(subset=["store_id", "receipt_id"])
        .join(products.filter(col("family").isin(*families)), "product_id", "semi")
        .groupBy("store_id", "receipt_id")
        .agg(sort_array(collect_set("product_id")).alias("items"))
        .groupBy("store_id", "items")
        .agg(count("*").alias("weight"))
    )


def _select_next_products(baskets: DataFrame, stores: DataFrame) -> DataFrame:
    """Select the ``best`` product by marginal coverage for each store with uncovered baskets."""
    is_uncovered = ~arrays_overlap("items", "taken")
    selected = stores.select("store_id", col("chosen.product_id").alias("taken"))
    # Bitwise NOT reverses the ordering, so max_by breaks ties by the lowest product ID.
    sort_key = struct("new_baskets", bitwise_not("product_id"))
    return (
        skew_safe_lookup(baskets, selected, ["store_id"])
        .withColumn("new_weight", value_if(is_uncovered, "weight"))
        .withColumn("product_id", explode("items"))
        .groupBy("store_id", "product_id")
        .agg(F.sum("weight").alias("baskets"), total("new_weight").alias("new_baskets"))
        .filter(col("new_baskets") > 0)
        .groupBy("store_id")
        .agg(
            max_by(struct("product_id", "baskets", "new_baskets"), sort_key).alias(
                "best"
            )
        )
    )
