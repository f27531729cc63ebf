"""Spark SQL definitions of the published catalog views.

Catalog views can only be defined in SQL. The DataFrame operators evaluate the same SQL templates
so that each metric has a single definition. Template ``{placeholders}`` are substituted with input
relations and parameters.
"""

from importlib.resources import files

from pyspark.sql import DataFrame


def render_view_sql(name: str, **relations: str | int) -> str:
    """Render a view's SQL template, with relations given as names or parenthesised subqueries."""
    return _load_sql_template(name).format(**relations)


def evaluate_view(name: str, **inputs: DataFrame | int) -> DataFrame:
    """Evaluate a view's SQL template against the input DataFrames."""
    spark = next(
        value for value in inputs.values() if isinstance(value, DataFrame)
    ).sparkSession
    return spark.sql(_load_sql_template(name), **inputs)


def _load_sql_template(name: str) -> str:
    return files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
