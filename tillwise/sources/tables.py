"""Read a data folder's typed Parquet tables in full, as a stream, or in batches by load time."""

import datetime as dt
from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillwise.sources.schemas import TABLES


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path to a table's ``NAME.parquet``, which may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def get_table_relation(data_dir: str, name: str) -> str:
    """Return a path-based table reference for use in a SQL ``FROM`` clause."""
    return f"parquet.`{get_table_path(data_dir, name).replace('`', '``')}`"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the five typed tables."""
    return spark.read.schema(TABLES[name]).parquet(get_table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a typed table as a stream of its existing and newly arriving files."""
    # The file source requires a folder or a glob; a single-name glob also matches a single file.
    glob = get_table_path(data_dir, "{" + name + "}")
    reader = spark.readStream.schema(TABLES[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(glob)


def replay_load_batches(
    df: DataFrame, batches: int = 3
) -> Iterator[tuple[int, DataFrame]]:
    """Split a stored fact table into ordered, numbered batches of equal ``loaded_at`` intervals.

    Spark does not push ``timestamp_ntz`` predicates down to Parquet. Instead, one scan of that
    column collects each file's min and max load time, so a batch reads only overlapping files.
    """
    loaded_at = col("loaded_at")
    file_path = col("_metadata.file_path")
    file_stats = df.groupBy(file_path).agg(F.min(loaded_at), F.max(loaded_at)).collect()
    if not file_stats:
        yield 0, df
        return
    _, min_load_times, max_load_times = zip(*file_stats)
    interval = (max(max_load_times) - min(min_load_times)) / batches + dt.timedelta(
        seconds=1
    )
    bounds = [min(min_load_times) + n * interval for n in range(batches + 1)]
    for batch_id, (start, end) in enumerate(pairwise(bounds)):
        batch_files = [
            path
            for path, min_ts, max_ts in file_stats
            if min_ts < end and max_ts >= start
        ]
        start_ts, end_ts = (
            lit(bound.isoformat()).cast("timestamp_ntz") for bound in (start, end)
        )
        yield batch_id, df.filter(
            file_path.isin(batch_files) & (loaded_at >= start_ts) & (loaded_at < end_ts)
        )
