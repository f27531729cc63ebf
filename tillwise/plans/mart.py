"""Data mart models and their data quality checks: two staging views and the attach-rate fact."""

import logging

from pyspark.sql import DataFrame

from tillwise.operators.metrics import attach_rate_fact
from tillwise.operators.quality import Check, run_checks
from tillwise.plans.gold import ViewInputs, publish_gold_view
from tillwise.plans.sales import Sales
from tillwise.sources.lakehouse import Lakehouse
from tillwise.sources.schemas import RECORD_SCHEMAS

logger = logging.getLogger(__name__)

TRANSACTIONS = "stg_transactions"
PRODUCTS = "stg_products"
FACT = "fct_attach_rate"

# Data quality checks for the mart models.
MART_CHECKS = (
    Check(TRANSACTIONS, "receipt_id", "not_null"),
    Check(TRANSACTIONS, "product_id", "not_null"),
    Check(TRANSACTIONS, "ts", "not_null"),
    Check(PRODUCTS, "product_id", "not_null"),
    Check(PRODUCTS, "product_id", "unique"),
    Check(PRODUCTS, "family", "not_null"),
    Check(PRODUCTS, "size_class", "not_null"),
    Check(FACT, "date", "not_null"),
    Check(FACT, "anchor_family", "not_null"),
)


def publish_mart(lake: Lakehouse, receipt_lines: str, products: str) -> DataFrame:
    """Publish the three models as views over two SQL relations and return the fact view."""
    lake.silver.publish_view(
        TRANSACTIONS, _build_cast_sql("receipt_lines", receipt_lines)
    )
    lake.silver.publish_view(PRODUCTS, _build_cast_sql("products", products))
    staging_inputs = ViewInputs(
        lake.silver.name(TRANSACTIONS), lake.silver.name(PRODUCTS)
    )
    return publish_gold_view(lake, FACT, staging_inputs)


def build_mart(lake: Lakehouse, receipt_lines: str, products: str) -> DataFrame:
    """Call :func:`publish_mart`, then run the data quality checks on the fact view.

    Failed checks are logged as warnings and the view remains published.
    """
    fact = publish_mart(lake, receipt_lines, products)
    fact_checks = [check for check in MART_CHECKS if check.table == FACT]
    for table, column, check, failures, passed in run_checks(
        {FACT: fact}, fact_checks
    ).collect():
        level = logging.INFO if passed else logging.WARNING
        logger.log(level, "%s on %s.%s: %d failures", check, table, column, failures)
    return fact


def check_mart(sales: Sales) -> DataFrame:
    """Run all mart checks against the models' DataFrame equivalents, without publishing anything."""
    models = {
        TRANSACTIONS: sales.receipt_lines,
        PRODUCTS: sales.products,
        FACT: attach_rate_fact(sales.lines, sales.attached),
    }
    return run_checks(models, MART_CHECKS)


def _build_cast_sql(table: str, relation: str) -> str:
    casts = (
        f"try_cast({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in RECORD_SCHEMAS[table]
    )
    return f"SELECT {', '.join(casts)} FROM {relation}"
