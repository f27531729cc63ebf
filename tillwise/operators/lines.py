"""Receipt lines enriched with the product catalog, the input to every basket metric."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillwise.functions.aggregates import MAX_VOCABULARY, any_row_matches
from tillwise.functions.clock import to_clock_seconds, to_calendar_date
from tillwise.functions.money import to_cents
from tillwise.rules import ADDON_CLASS, ANCHOR_CLASS
from tillwise.sources.schemas import RECORD_SCHEMAS

# Internal columns that enrich_lines adds for downstream operators; not meant for end users.
WORKING_COLUMNS = ("is_known", "second", "revenue_cents", "margin_cents")


def product_dimension(products: DataFrame) -> DataFrame:
    """Select the six catalog columns. Products are not deduplicated."""
    return products.select(RECORD_SCHEMAS["products"].names)


def catalog_families(products: DataFrame) -> list[str] | None:
    """Return the catalog's distinct family names, or None if they exceed ``MAX_VOCABULARY``."""
    rows = (
        products.select("family")
        .dropna()
        .distinct()
        .limit(MAX_VOCABULARY + 1)
        .collect()
    )
    return [row.family for row in rows] if len(rows) <= MAX_VOCABULARY else None


def product_roles(
    products: DataFrame,
    anchor_class: str = ANCHOR_CLASS,
    addon_class: str = ADDON_CLASS,
) -> DataFrame:
    """Return ``is_anchor`` and ``is_addon`` per product_id, true if any catalog row matches."""
    return products.groupBy("product_id").agg(
        any_row_matches(col("size_class") == anchor_class).alias("is_anchor"),
        any_row_matches(col("size_class") == addon_class).alias("is_addon"),
    )


def enrich_lines(
    receipt_lines: DataFrame,
    products: DataFrame,
    *,
    keep_unknown: bool = False,
    anchor_class: str = ANCHOR_CLASS,
    addon_class: str = ADDON_CLASS,
) -> DataFrame:
    """Join each line to every catalog row for its product, and derive its date, role and amounts.

    Lines with unknown products are dropped unless ``keep_unknown`` is set. There is no join hint:
    Spark broadcasts the catalog if it is small enough, and shuffles otherwise. Supports streaming
    DataFrames.
    """
    catalog = product_dimension(products).withColumns(
        {
            "is_anchor": col("size_class") == anchor_class,
            "is_addon": col("size_class") == addon_class,
            "is_known": lit(True),
            "price_cents": to_cents("price"),
            "unit_margin_cents": to_cents("margin"),
        }
    )
    return receipt_lines.join(
        catalog, "product_id", "left" if keep_unknown else "inner"
    ).select(
        *receipt_lines.columns,
        "family",
        "size_class",
        "sku",
        "price",
        "margin",
        to_calendar_date("ts").alias("date"),
        "is_anchor",
        "is_addon",
        "is_known",
        to_clock_seconds("ts").alias("second"),
        (col("price_cents") * col("qty")).alias("revenue_cents"),
        (col("unit_margin_cents") * col("qty")).alias("margin_cents"),
    )


def anchor_lines(lines: DataFrame) -> DataFrame:
    """Select the keys, time and family of anchor lines, a small subset worth materializing."""
    return lines.filter("is_anchor").select(
        "receipt_id", "store_id", "loyalty_id", "ts", "date", "family", "is_anchor"
    )
