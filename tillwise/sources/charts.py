"""Lossless CSV writer and reader for chart data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwise.sources.workspace import validate_overwrite_target

_CSV_OPTIONS = {"header": "true", "escape": '"', "encoding": "UTF-8"}

# Spark reads an empty field as nullValue and then converts that value to null. Using a sentinel
# that never appears in a report preserves quoted empty fields as empty strings.
_NULL_MARKER = "\x00null\x00"


def write_chart(report: DataFrame, folder: str, separator: str = ",") -> None:
    """Overwrite a chart's CSV files, writing nulls as empty fields and empty strings as ``""``."""
    validate_overwrite_target(report.sparkSession, folder)
    report.write.mode("overwrite").options(
        **_CSV_OPTIONS,
        sep=separator,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False
    ).csv(folder)


def read_chart(
    spark: SparkSession, folder: str, schema: StructType, separator: str = ","
) -> DataFrame:
    """Read the CSV files written by :func:`write_chart`."""
    options = {
        **_CSV_OPTIONS,
        "sep": separator,
        "multiLine": "true",
        "nullValue": _NULL_MARKER,
    }
    return spark.read.schema(schema).options(**options).csv(folder)
