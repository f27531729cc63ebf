"""Tests that jobs return the same results after simulated executor loss."""

import pytest

from tests.support import assert_matches_sql
from tillwise.queries import discover_queries
from tillwise.queries.sql import load_expected_sql


@pytest.mark.usefixtures("loss_after_every_write")
@pytest.mark.parametrize(
    "name",
    [
        "gold_addon_lift",
        "bundle_rules",
        "product_affinity_groups",
        "customer_value_segments",
        "category_rate_evaluation",
        "restaurant_orders_upsert",
    ],
)
def test_results_are_recomputed_after_executor_loss(
    spark, odd_dir, lose_executors, name
):
    result_df = discover_queries()[name](spark, odd_dir)
    result_df.collect()
    assert lose_executors()
    assert_matches_sql(result_df, odd_dir, load_expected_sql(name))
