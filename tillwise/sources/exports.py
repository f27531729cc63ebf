"""Parse the source systems' CSV exports into typed records without dropping malformed rows.

Fields are mapped by position. Only a file's first line and blank lines are skipped, so repeated
headers and trailers are treated as records. Missing, empty and unparseable fields become null, and
extra fields are ignored. Lines end with LF or CRLF; any other carriage return is part of its field.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat_ws,
    floor,
    from_csv,
    inline,
    isnull,
    left,
    length,
    lit,
    md5,
    nullif,
    regexp_extract,
    replace,
    row_number,
    url_decode,
    when,
)
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tillwise.functions.parsing import parse_field
from tillwise.sources.schemas import ARCHIVE_SCHEMA, RECORD_SCHEMAS
from tillwise.sources.tables import get_table_path
from tillwise.sources.workspace import list_names

# File or folder name prefix of each table's export.
EXPORT_NAMES = {
    "receipt_lines": "receipts",
    "products": "products",
    "loyalty_members": "loyalty",
    "restaurant_orders": "restaurant",
    "campaigns": "campaigns",
}

_CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE"}
_FILE_OPTIONS = {
    **_CSV_OPTIONS,
    "header": "true",
    "lineSep": "\n",
    "recursiveFileLookup": "true",
}

# Restored file parts are partitioned by hash, so file names of any length or character set work on
# any file system. A lookup table next to the export maps each hash to the original file name.
_RESTORED_PART_MARKER = "restored_part"


def read_export(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read all of a table's export files in ``source_dir`` as typed records."""
    reader = spark.read.schema(_build_string_schema(table)).options(**_FILE_OPTIONS)
    raw_df = reader.csv(_export_glob(source_dir, table))
    return raw_df.select(_strip_trailing_cr(table)).select(_parse_typed_fields(table))


def stream_export(
    spark: SparkSession, source_dir: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream export files, parsing them as in :func:`read_export` and adding ``file_name``.

    Parts of a file restored before the stream started are tagged with the original file name.
    """
    reader = spark.readStream.schema(_build_string_schema(table))
    reader = reader.options(**_FILE_OPTIONS, maxFilesPerTrigger=files_per_batch)
    raw_df = reader.csv(_export_glob(source_dir, table))
    raw_df = raw_df.select(
        *_strip_trailing_cr(table), _source_file_name().alias("file_name")
    )
    if not list_names(spark, _file_name_map_path(source_dir, table)):
        return raw_df.select(*_parse_typed_fields(table), "file_name")
    name_lookup = spark.read.parquet(_file_name_map_path(source_dir, table)).toDF(
        "file_name", "whole"
    )
    file_name = coalesce("whole", "file_name").alias("file_name")
    return raw_df.join(name_lookup, "file_name", "left").select(
        *_parse_typed_fields(table), file_name
    )


def write_export(records: DataFrame, source_dir: str, table: str) -> None:
    """Write a table's records as a new CSV export compatible with :func:`read_export`."""
    # By default, Spark writes very large and very small doubles in scientific notation.
    formatted_doubles = {
        field.name: call_function("format_number", col(field.name), lit("0.##########"))
        for field in RECORD_SCHEMAS[table]
        if field.dataType == DoubleType()
    }
    records.withColumns(formatted_doubles).select(
        RECORD_SCHEMAS[table].names
    ).write.options(
        header=True,
        escape='"',
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    ).csv(
        f"{source_dir}/{EXPORT_NAMES[table]}"
    )


def read_archive(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table's archived export from ``data_dir`` as ``file_name, line_no, line_text``."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(
        get_table_path(data_dir, f"{EXPORT_NAMES[table]}_csv")
    )


def filter_archive_records(archive: DataFrame) -> DataFrame:
    """Drop each file's first line (the header) and all blank lines from an archive."""
    return archive.filter((col("line_no") != 1) & col("line_text").rlike(r"\S"))


def parse_archive(archive: DataFrame, table: str) -> DataFrame:
    """Parse an archive into typed records, keeping the source file, line number and raw text."""
    fields = from_csv(
        "line_text", _build_string_schema(table).simpleString(), _CSV_OPTIONS
    )
    parsed_df = filter_archive_records(archive).select(
        *ARCHIVE_SCHEMA.names, inline(array(fields))
    )
    return parsed_df.select(*ARCHIVE_SCHEMA.names, *_parse_typed_fields(table))


def restore_archive(
    archive: DataFrame, source_dir: str, table: str, lines_per_part: int = 1_000_000
) -> None:
    """Restore an archive to CSV files with headers for re-ingestion.

    Large files are split into parts, each with a header, so no single task writes the whole file.
    """
    part_number = floor(col("line_no") / lines_per_part)
    part_hash = md5(concat_ws(":", part_number, "file_name"))
    parts = filter_archive_records(archive).withColumn(_RESTORED_PART_MARKER, part_hash)
    parts.select(_RESTORED_PART_MARKER, "file_name").distinct().write.parquet(
        _file_name_map_path(source_dir, table)
    )
    is_first_row = (
        row_number().over(Window.partitionBy(_RESTORED_PART_MARKER).orderBy("line_no"))
        == 1
    )
    header = when(is_first_row, ",".join(RECORD_SCHEMAS[table].names) + "\r\n")
    # Use CRLF line endings so that a record's own trailing carriage return is preserved on read.
    csv_line = concat_ws("", header, "line_text", lit("\r"))
    parts.select(_RESTORED_PART_MARKER, csv_line).write.partitionBy(
        _RESTORED_PART_MARKER
    ).text(f"{source_dir}/{EXPORT_NAMES[table]}")


def _export_glob(source_dir: str, table: str) -> str:
    return f"{source_dir}/{EXPORT_NAMES[table]}*"


def _file_name_map_path(source_dir: str, table: str) -> str:
    return f"{source_dir}/names_of_{EXPORT_NAMES[table]}"


def _source_file_name() -> Column:
    """Return a row's source file name, or the part hash if it comes from a restored file."""
    part_hash = regexp_extract(
        "_metadata.file_path", f"/{_RESTORED_PART_MARKER}=([0-9a-f]+)/", 1
    )
    decoded_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return when(part_hash == "", decoded_name).otherwise(part_hash)


def _strip_trailing_cr(table: str) -> list[Column]:
    """Return all fields, stripping the carriage return left by CRLF from the last non-null one."""
    names = RECORD_SCHEMAS[table].names

    def strip_cr(index: int, name: str) -> Column:
        is_last = isnull(coalesce(*names[index + 1 :], lit(None)))
        stripped = nullif(left(name, length(name) - 1), lit(""))
        return when(col(name).endswith("\r") & is_last, stripped).otherwise(col(name))

    return [strip_cr(index, name).alias(name) for index, name in enumerate(names)]


def _build_string_schema(table: str) -> StructType:
    return StructType(
        [StructField(name, StringType()) for name in RECORD_SCHEMAS[table].names]
    )


def _parse_typed_fields(table: str) -> list[Column]:
    return [
        parse_field(field.name, field.dataType).alias(field.name)
        for field in RECORD_SCHEMAS[table]
    ]
