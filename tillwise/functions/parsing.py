"""Strict parsing of string fields. Malformed values become null instead of failing the load."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import trim, when
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from tillwise.functions import ColumnOrName, column

# Spark's casts also accept strings such as "1e3", "NaN" or "2026", which indicate a corrupt export.
_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"

_PATTERNS = {
    IntegerType(): _INTEGER_PATTERN,
    LongType(): _INTEGER_PATTERN,
    DoubleType(): _DECIMAL_PATTERN,
    TimestampNTZType(): _TIMESTAMP_PATTERN,
}


def parse_field(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse a field. Numbers and timestamps may be space-padded; strings are left unchanged."""
    text = column(text)
    if data_type == StringType():
        return text
    is_valid = text.rlike(rf"\A *{_PATTERNS[data_type]} *\z")
    value = trim(text).try_cast(data_type)
    if data_type == DoubleType():
        is_valid &= F.abs(value) < float("inf")
    return when(is_valid, value)


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format, returning null for anything else."""
    text = column(text)
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))
