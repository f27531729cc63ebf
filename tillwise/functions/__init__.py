"""Column expressions shared by the operators. All use built-in Spark functions only."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Return a ``Column`` given a column or its name, as Spark's functions accept either."""
    return col(value) if isinstance(value, str) else value
