"""Helpers for building test inputs and comparing results."""

import datetime as dt
import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tillwise.queries.sql import load_expected_sql
from tillwise.sources.exports import EXPORT_NAMES
from tillwise.sources.schemas import ARCHIVE_SCHEMA, TABLES

SCHEMAS = {
    **TABLES,
    **{f"{name}_csv": ARCHIVE_SCHEMA for name in EXPORT_NAMES.values()},
}

at = dt.datetime.fromisoformat


def arrow_table(table_name, rows):
    """Build an Arrow table with an input table's schema. Missing trailing columns are null."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark, table_name, rows):
    return spark.createDataFrame(arrow_table(table_name, rows), SCHEMAS[table_name])


def write_data_dir(data_dir, **tables):
    """Write all input tables to a directory as Parquet. Omitted tables are written empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def make_archive_rows(file_name, *lines):
    """Return a (file name, line number, line) archive row for each line of a CSV file."""
    return [
        (file_name, line_number, line)
        for line_number, line in enumerate(lines, start=1)
    ]


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def sorted_rows(result):
    """Return rows as tuples in a deterministic order."""
    rows = result.collect() if isinstance(result, DataFrame) else result

    def sort_key(row):
        return [(v is None, round(v, 6) if isinstance(v, float) else v) for v in row]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, comparing doubles with a small relative tolerance."""
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        matches = [
            a == b
            or (type(a) is type(b) is float and math.isclose(a, b, rel_tol=1e-11))
            for a, b in zip(actual_row, expected_row, strict=True)
        ]
        assert all(matches), f"{actual_row}, expected {expected_row}"


def assert_matches_sql(df, data_dir, query):
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB query."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        type_mapping = {
            "integer": "int",
            "varchar": "string",
            "timestamp": "timestamp_ntz",
        }
        spark_types = [
            type_mapping.get(str(dtype).lower(), str(dtype).lower())
            for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, spark_types))
        assert df.dtypes == expected_dtypes, f"{df.dtypes}, expected {expected_dtypes}"
        assert_same_rows(df, expected.fetchall())


def expected_pandas_df(data_dir, query_name):
    """Run a query's reference SQL in DuckDB and return the result as a pandas DataFrame."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(load_expected_sql(query_name)).df()


def pairwise_auc(scores, labels):
    """Compute ROC AUC by comparing every pair of positive and negative examples."""
    scores = np.asarray(scores, dtype=float)
    labels = np.asarray(labels)
    return (
        1 + np.sign(scores[labels == 1, None] - scores[None, labels == 0]).mean()
    ) / 2


def physical_plan(df):
    """Return the physical plan as text. After an action, this is the final adaptive (AQE) plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
