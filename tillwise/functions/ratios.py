"""Ratio helpers that return null instead of raising on division by zero."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide

from tillwise.functions import ColumnOrName, column


def ratio(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return ``part / whole`` as a double."""
    return try_divide(column(part).cast("double"), column(whole).cast("double"))


def rounded_ratio(part: ColumnOrName, whole: ColumnOrName, scale: int) -> Column:
    """Return ``part / whole`` rounded half-up to ``scale`` decimal places.

    Pass exact totals, not other ratios. A single division yields a tie such as 0.125 exactly,
    whereas chained divisions accumulate floating-point error and can round the wrong way.
    """
    return F.round(ratio(part, whole), scale)


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``whole``, rounded half-up to one decimal place."""
    return rounded_ratio(column(part).cast("double") * 100, whole, 1)


def lift(
    hits: ColumnOrName,
    total: ColumnOrName,
    base_hits: ColumnOrName,
    base_total: ColumnOrName,
) -> Column:
    """Return ``(hits / total) / (base_hits / base_total)``, computed with a single division."""
    return ratio(
        column(hits).cast("double") * column(base_total),
        column(total).cast("double") * column(base_hits),
    )


def grand_total(value: ColumnOrName) -> Column:
    """Return the sum of a column, repeated on every row.

    The window moves all rows to a single partition, so use it on aggregates, not fact tables.
    """
    return F.sum(value).over(Window.partitionBy())
