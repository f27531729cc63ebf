"""Test the column expression helpers."""

import datetime as dt

import pytest
from pyspark.sql.functions import corr, expr, lit
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from tests.support import at, sorted_rows
from tillwise.functions.aggregates import MAX_VOCABULARY, collect_distinct_names
from tillwise.functions.clock import to_clock_seconds, to_week_start
from tillwise.functions.draws import KeyedRandom
from tillwise.functions.money import mean_amount, to_cents
from tillwise.functions.parsing import parse_date, parse_field
from tillwise.functions.ratios import percent, ratio, rounded_ratio
from tillwise.sources.literals import create_literal_df


def assert_expression_results(spark, input_type, expression, cases):
    input_df = create_literal_df(
        spark, [(value,) for value in cases], f"x {input_type}"
    )
    assert [row[0] for row in input_df.select(expression).collect()] == list(
        cases.values()
    )


@pytest.mark.parametrize(
    "kind, readable, unreadable",
    [
        (
            IntegerType(),
            {" 7  ": 7, "+007": 7, "-2147483648": -(2**31)},
            ["2147483648", "1.0", "1 2", "1e3", "\t1", "1\n", "٣", "", None],
        ),
        (LongType(), {str(2**63 - 1): 2**63 - 1}, [str(2**63), "12L"]),
        (
            DoubleType(),
            {" -1.50 ": -1.5, "3": 3.0, ".5": 0.5},
            ["12,50", "€1", "1.2.3", "NaN", "Infinity", "1e3", "1d", ".", "9" * 400],
        ),
        (
            TimestampNTZType(),
            {
                "2026-03-08T02:30:00": at("2026-03-08 02:30"),
                " 2024-02-29 00:00:00 ": at("2024-02-29"),
            },
            [
                "2026-02-30 10:00:00",
                "2026-01-01 24:00:00",
                "2026-01-01",
                "2026-01-01T10:00:00Z",
            ],
        ),
        (StringType(), {" As Is ": " As Is "}, []),
    ],
    ids=lambda value: value.simpleString() if isinstance(value, DataType) else "",
)
def test_parse_field_casts_valid_values_and_nulls_invalid_ones(
    spark, kind, readable, unreadable
):
    assert_expression_results(
        spark, "string", parse_field("x", kind), readable | dict.fromkeys(unreadable)
    )


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid_cases = dict.fromkeys(
        ["2026-1-5", " 2026-01-05", "2026-02-30", "2026-01-05T00"]
    )
    assert_expression_results(
        spark,
        "string",
        parse_date("x"),
        {"2026-01-05": dt.date(2026, 1, 5)} | invalid_cases,
    )


def test_amounts_convert_to_integer_cents(spark):
    cases = {1.15: 115, -0.29: -29, float("nan"): None, float("inf"): None, None: None}
    assert_expression_results(spark, "double", to_cents("x"), cases)


@pytest.mark.parametrize(
    "rounded, scale, units",
    [
        (percent, 1000, 10),
        (mean_amount, 1, 100),
        (lambda n, d: rounded_ratio(n, d, 3), 1000, 1000),
    ],
)
def test_half_away_from_zero_rounding_matches_integer_arithmetic(
    spark, rounded, scale, units
):
    grid = spark.range(400_000).selectExpr(
        "id % 1000 - 300 AS n", "(id DIV 1000 + 1) * 10 AS d"
    )
    expected = expr(f"sign(n) * ((2 * abs(n) * {scale} + d) DIV (2 * d)) / {units}")
    assert grid.filter(rounded("n", "d") != expected).isEmpty()


@pytest.mark.parametrize("size", [0, 3, MAX_VOCABULARY, MAX_VOCABULARY + 1])
def test_collect_distinct_names_handles_any_vocabulary_size(spark, size):
    names = ["É", "", "a'b", "😀", "ﬁ", *(f"name {n}" for n in range(70))]
    vocabulary = names[:size]
    groups = {0: [*names, *names, None], 1: names[::7], 2: [None], 3: names[-1:]}
    pairs = [(key, name) for key, members in groups.items() for name in members]
    df = create_literal_df(spark, pairs, "key int, name string")
    actual = df.groupBy("key").agg(
        collect_distinct_names("name", vocabulary), collect_distinct_names("name")
    )
    assert sorted_rows(actual) == [
        (key, sorted(set(members) & set(vocabulary)), sorted(set(members) - {None}))
        for key, members in groups.items()
    ]


def test_ratio_returns_null_for_zero_denominator(spark):
    assert_expression_results(
        spark, "int", ratio(lit(1), "x"), {4: 0.25, 0: None, None: None}
    )


@pytest.mark.parametrize(
    "start, end, seconds",
    [
        ("2026-03-08 01:30:00", "2026-03-08 03:30:00", 7200),
        ("2026-01-01 10:00:00.9", "2026-01-01 10:00:01.1", 1),
        ("1969-12-31 23:59:59.5", "1970-01-01 00:00:00.5", 1),
    ],
)
def test_to_clock_seconds_uses_wall_clock_time(spark, start, end, seconds):
    start, end = (
        to_clock_seconds(lit(ts).cast("timestamp_ntz")) for ts in (start, end)
    )
    assert spark.range(1).select(end - start).first()[0] == seconds


def test_weeks_start_on_monday(spark):
    cases = {
        dt.date(2026, 1, 4): dt.date(2025, 12, 29),
        dt.date(2026, 1, 5): dt.date(2026, 1, 5),
    }
    assert_expression_results(spark, "date", to_week_start("x"), cases)


def test_keyed_random_respects_weights_regardless_of_partitioning(spark):
    rng = KeyedRandom(1, ("id",))
    choice_col = rng.choice("pick", {"a": 1, "never": 0, "b": 3})
    single_partition_counts, multi_partition_counts = (
        sorted_rows(spark.range(0, 40_000, 1, n).groupBy(choice_col).count())
        for n in (1, 7)
    )
    assert single_partition_counts == multi_partition_counts
    assert dict(single_partition_counts) == pytest.approx(
        {"a": 10_000, "b": 30_000}, abs=350
    )
    correlation = (
        spark.range(40_000).agg(corr(rng.uniform("x"), rng.uniform("y"))).first()[0]
    )
    assert abs(correlation) < 0.02
