"""Test sketches, the demand forecast and the recommender against exact results and holdout data."""

import datetime as dt
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    connect_duckdb,
    make_df,
    sorted_rows,
)
from tillwise.ml import recommender
from tillwise.ml.forecast import forecast_demand
from tillwise.operators.customers import customer_reach
from tillwise.plans.sales import Sales
from tillwise.queries import addon_models, customers, restaurant, stores
from tillwise.queries.sql import load_expected_sql

FIRST_DAY = dt.date(2026, 2, 3)


@pytest.fixture(params=["odd_dir", "medium_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


def test_customer_reach_approximates_exact_distinct_count(spark, any_dir):
    exact = connect_duckdb(any_dir).execute(f"""
        SELECT family, date_trunc('week', ts)::DATE AS week, count(*), count(DISTINCT loyalty_id)
        FROM ({load_expected_sql("_anchors")})
        WHERE family IS NOT NULL AND loyalty_id IS NOT NULL AND ts IS NOT NULL
        GROUP BY family, ROLLUP (week)
    """)
    estimates = sorted_rows(customers.approx_customer_reach(spark, any_dir))
    for estimate, expected in zip(
        estimates, sorted_rows(exact.fetchall()), strict=True
    ):
        assert estimate[:3] == expected[:3]
        assert estimate[3] == pytest.approx(expected[3], rel=0.05, abs=2)


def test_customer_reach_is_accurate_for_large_overlapping_customer_sets(spark):
    lines = spark.range(900_000).selectExpr(
        "true AS is_anchor",
        "'BEDS' AS family",
        "id % 500000 AS loyalty_id",
        "DATE '2026-01-05' + CAST(id DIV 300000 * 7 AS INT) AS date",
        "CAST(date AS TIMESTAMP_NTZ) AS ts",
    )
    estimates = [row[-1] for row in sorted_rows(customer_reach(lines))]
    assert estimates == pytest.approx([300_000, 300_000, 300_000, 500_000], rel=0.03)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, any_dir):
    exact = connect_duckdb(any_dir).execute(f"""
        SELECT store_id, IF(anchors > 0, 'Anchor', 'Non-Anchor'), list(value ORDER BY value)
        FROM (
            SELECT store_id, count(*) FILTER (is_anchor) AS anchors, sum(cents) / 100 AS value
            FROM ({load_expected_sql("_lines")})
            WHERE receipt_id IS NOT NULL AND store_id IS NOT NULL
            GROUP BY store_id, receipt_id
        )
        WHERE value IS NOT NULL
        GROUP BY ALL
    """)
    estimates = sorted_rows(stores.basket_value_quantiles(spark, any_dir))
    for estimate, (*key, values) in zip(
        estimates, sorted_rows(exact.fetchall()), strict=True
    ):
        assert estimate[:3] == (*key, len(values))
        tolerance = 0.005 * len(values) + 1
        for quantile, value in zip((0.5, 0.9, 0.99), estimate[3:]):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_forecast_outperforms_seasonal_naive_baseline(spark, medium_dir):
    key_cols = ["store_id", "date", "hour_of_day"]
    forecast = restaurant.restaurant_demand_forecast(spark, medium_dir)
    actual_orders_sql = f"""
        SELECT store_id, ts::DATE AS date, hour(ts)::INT AS hour_of_day,
               count(DISTINCT order_id) AS actual_orders
        FROM restaurant_orders
        WHERE store_id IS NOT NULL AND date - DATE '{FIRST_DAY}' BETWEEN 0 AND 6
        GROUP BY ALL
    """
    assert_matches_sql(
        forecast.where("actual_orders > 0").drop("predicted_orders"),
        medium_dir,
        actual_orders_sql,
    )

    week = forecast.orderBy(key_cols).toPandas()
    previous_week = restaurant.restaurant_demand_forecast(
        spark, medium_dir, FIRST_DAY - dt.timedelta(7)
    )
    naive_forecast = previous_week.orderBy(key_cols).toPandas().actual_orders
    assert len(week) == len(naive_forecast) == week.store_id.nunique() * 7 * 24
    assert week.predicted_orders.between(0, 1e6).all()
    assert week.predicted_orders.sum() == pytest.approx(
        week.actual_orders.sum(), rel=0.25
    )
    errors = week.actual_orders - week.predicted_orders
    naive_errors = week.actual_orders - naive_forecast
    assert (errors**2).mean() < (naive_errors**2).mean()


def test_forecast_learns_weekly_pattern_without_data_leakage(spark):
    mondays = [at("2026-01-05 12:30") + dt.timedelta(weeks=n) for n in range(5)]
    history = [
        (10 * n + k, 1 + k // 3, ts) for n, ts in enumerate(mondays) for k in range(4)
    ]
    edge_cases = [history[0], (900, None, mondays[0]), (901, 1, None)]
    future = [(1000 + n, 1 + n % 3, at("2026-02-09 12:00")) for n in range(30)]
    forecast = forecast_demand(
        make_df(spark, "restaurant_orders", history + edge_cases + future), FIRST_DAY
    )
    assert forecast.count() == 2 * 7 * 24
    assert_same_rows(
        forecast.where("actual_orders > 0 OR predicted_orders > 0"),
        [(1, dt.date(2026, 2, 9), 12, 10, 3.0), (2, dt.date(2026, 2, 9), 12, 10, 1.0)],
    )


@pytest.mark.parametrize("folder, k", [("odd_dir", 2), ("small_dir", 10)])
def test_recommendations_match_brute_force_scoring(spark, request, folder, k):
    sales = Sales.from_folder(spark, request.getfixturevalue(folder))
    purchases = recommender.member_purchases(
        sales.receipt_lines, sales.products, sales.members
    )
    history = purchases.where(col("date") < dt.date(2026, 1, 27))
    rules = recommender.mine_association_rules(history)

    products_by_member, addons, rule_weights = (
        defaultdict(set),
        set(),
        defaultdict(dict),
    )
    for row in history.collect():
        products_by_member[row.loyalty_id].add(row.product_id)
        addons |= {row.product_id} if row.is_addon else set()
    for antecedent, consequent, confidence in rules.collect():
        rule_weights[antecedent][consequent] = int(confidence * 1e6)
    buyer_counts = Counter(
        product for products in products_by_member.values() for product in products
    )
    expected = []
    for member, products in products_by_member.items():
        rule_scores = sum(
            (Counter(rule_weights[product]) for product in products), Counter()
        )
        scores = {
            p: rule_scores[p] / 1e6 + buyer_counts[p] / len(products_by_member)
            for p in addons - products
        }
        top_k = sorted(scores, key=lambda product: (-scores[product], product))[:k]
        expected += [
            (member, rank, p, scores[p]) for rank, p in enumerate(top_k, start=1)
        ]

    assert expected and rule_weights
    assert_same_rows(recommender.recommend(history, rules, k), expected)


def test_recommendations_outperform_popularity_baseline(spark, medium_dir):
    baseline = connect_duckdb(medium_dir).execute("""
        WITH bought AS (
            SELECT DISTINCT loyalty_id, product_id, ts >= '2026-01-27' AS later
            FROM receipt_lines
            SEMI JOIN products USING (product_id) SEMI JOIN loyalty_members USING (loyalty_id)
            WHERE qty > 0 AND ts IS NOT NULL
        ),
        history AS (FROM bought WHERE NOT later),
        popular AS (
            SELECT product_id, count(*) AS buyers
            FROM history SEMI JOIN (FROM products WHERE size_class = 'SMALL') USING (product_id)
            GROUP BY ALL
        ),
        offered AS (
            FROM (FROM (SELECT DISTINCT loyalty_id FROM history), popular)
            ANTI JOIN history USING (loyalty_id, product_id)
            QUALIFY row_number() OVER (PARTITION BY loyalty_id ORDER BY -buyers, product_id) <= 10
        )
        SELECT count(*), count(later)
        FROM offered LEFT JOIN (FROM bought WHERE later) USING (loyalty_id, product_id)
    """)
    [(baseline_count, baseline_hits)] = baseline.fetchall()
    recommendations = addon_models.personal_addon_recommendations(
        spark, medium_dir
    ).toPandas()
    assert len(recommendations) == baseline_count
    assert recommendations.bought_later.sum() > 1.5 * baseline_hits

    holdout_sql = "SELECT loyalty_id, product_id FROM receipt_lines WHERE qty > 0 AND ts >= '2026-01-27'"
    holdout_purchases = set(connect_duckdb(medium_dir).execute(holdout_sql).fetchall())
    recommended_pairs = zip(recommendations.loyalty_id, recommendations.product_id)
    assert [
        pair in holdout_purchases for pair in recommended_pairs
    ] == recommendations.bought_later.tolist()
