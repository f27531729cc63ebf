"""Helpers for running NumPy code over texts in Spark tasks, in size-bounded slices."""

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    make_valid_utf8,
    max_by,
    octet_length,
    struct,
    zeroifnull,
)

import tillwise
from tillwise.llm.arrays import lengths_to_bounds, run_start_mask
from tillwise.session import default_settings
from tillwise.sources.workspace import materialize, create_scratch_folder, write_file

SLICE_BYTES = 1 << 20

# Per-row overhead added to the text size, so that batches of many tiny rows are also bounded.
_ROW_BYTES = 32

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Arrow batches sent to Python are held off-heap in several copies. Spark's default is 64 MB.
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 replaced."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def iter_slices(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of a string or binary array, each at most ``slice_bytes`` plus one value."""
    sizes = pc.binary_length(values).to_numpy() + _ROW_BYTES
    slice_starts = np.flatnonzero(
        run_start_mask(lengths_to_bounds(sizes)[:-1] // slice_bytes)
    )
    for start, end in pairwise([0, *slice_starts[1:].tolist(), len(values)]):
        yield slice(start, end)


def apply_in_slices(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    input_col: Column | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of ``input_col`` (the sanitized text by default) in an Arrow UDF.

    ``func`` is broadcast along with any model it is bound to, so the model size must be bounded.
    """
    prepare_workers(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    @arrow_udf(return_type)
    def apply(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                broadcast_func.value(batch[rows])
                for rows in iter_slices(batch, slice_bytes)
            ]
        )

    return apply(sanitized_text() if input_col is None else input_col)


def select_doc_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Select ``doc_id`` and expand the fields of ``struct_col`` into top-level columns."""
    return docs.select("doc_id", struct_col.alias("record")).select(
        "doc_id", "record.*"
    )


def deduplicate_by_key(df: DataFrame, key: str, order_by: Column) -> DataFrame:
    """Keep the row with the highest ``order_by`` value for each non-null ``key``.

    If there are no duplicates, only the keys are shuffled.
    """
    non_null_df = df.filter(col(key).isNotNull())
    row_count, distinct_count = non_null_df.agg(count("*"), count_distinct(key)).first()
    if row_count == distinct_count:
        return non_null_df
    deduplicated_df = non_null_df.groupBy(key).agg(
        max_by(struct("*"), order_by).alias("row")
    )
    return store(deduplicated_df.select("row.*"), "distinct")


def estimate_num_partitions(df: DataFrame, partition_bytes: int) -> int:
    """Estimate how many hash partitions give about ``partition_bytes`` of text in each."""
    total_bytes = df.agg(F.sum(zeroifnull(octet_length("text")) + _ROW_BYTES)).first()[
        0
    ]
    return -(-(total_bytes or 1) // partition_bytes)


def group_by_partition(df: DataFrame, partition_col: str) -> GroupedData:
    """Group by a partition id column, assigning ids to tasks round-robin to avoid hash skew."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(num_partitions, partition_col).groupBy(partition_col)


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` to shared scratch storage and clean up its upstream shuffle files."""
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, purpose)


@cache
def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size unless already configured."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, 4 * SLICE_BYTES)
    package_dir = Path(tillwise.__file__).parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    scratch_dir = create_scratch_folder(spark, "library")
    zip_path = f"{scratch_dir}/{scratch_dir.rpartition('/')[2]}.zip"
    write_file(spark, zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
