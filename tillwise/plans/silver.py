"""Transform the bronze records into the silver layer."""

import logging

from pyspark.sql import DataFrame

from tillwise.operators.attach import attach_distribution, flag_attached_baskets
from tillwise.operators.lines import product_dimension
from tillwise.plans.sales import Sales
from tillwise.session import run_concurrently
from tillwise.sources.lakehouse import Lakehouse

logger = logging.getLogger(__name__)


def build_silver(lake: Lakehouse, sales: Sales) -> DataFrame:
    """Overwrite ``dim_products``, ``baskets`` and ``restaurant_day``, and return the baskets.

    The last two are partitioned by date, so date-filtered reports benefit from partition pruning.
    """
    table_specs = [
        ("baskets", flag_attached_baskets(sales.baskets, sales.attached), ["date"]),
        ("dim_products", product_dimension(sales.products), []),
        ("restaurant_day", sales.restaurant_day, ["date"]),
    ]
    baskets, *_ = run_concurrently(
        lake.spark, lambda spec: lake.silver.replace(*spec), table_specs
    )
    logger.info(
        "Baskets per attached value: %s", dict(attach_distribution(baskets).collect())
    )
    return baskets
