"""DuckDB SQL reference implementations of the queries that have exact results.

The statements use the input table names and favour readability over performance, joining freely.
Tests compare each query with the statement of the same name. ``{name}`` includes another file as a
subquery; files prefixed with an underscore are only used as includes. Ratios are scaled before
being rounded to an integer, which gives exact half-up rounding.
"""

import re
from importlib.resources import files


def load_expected_sql(name: str) -> str:
    """Load a query's reference SQL, recursively expanding includes."""
    template = files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"({load_expected_sql(match[1])})", template
    )


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    names = (entry.name for entry in files(__package__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in names if not name.startswith("_")
    )
