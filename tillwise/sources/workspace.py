"""Scratch storage in the cluster's shared folder, where data survives executor loss."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Sidecar file with a partitioned table's schema. Data files omit the partition columns, and an
# empty table has no data files at all.
SCHEMA_FILE = "_schema"

# Matches Spark write output: part files, markers, staging folders, checksums and partition folders.
_SPARK_OUTPUT_PATTERN = re.compile(
    rf"\.?(part-|_SUCCESS|{SCHEMA_FILE}|_temporary|__magic|spark-staging-).*|\w+=.*"
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(_SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {_SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillwise-"))
    return sc.getCheckpointDir()


def get_application_folder(spark: SparkSession) -> str:
    """Return this application's subfolder of the shared folder."""
    return f"{get_shared_folder(spark)}/tillwise/{spark.sparkContext.applicationId}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty scratch folder that is deleted when the application exits."""
    folder = f"{get_application_folder(spark)}/scratch/{prefix}-{uuid.uuid4().hex}"
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage of results that are reused or built in a loop. It also allows column
    pruning on read and gives the planner an accurate size when choosing a join strategy.
    """
    return _write_and_reload(df, create_scratch_folder(df.sparkSession, prefix))


def materialize_bucketed(
    df: DataFrame, prefix: str, key: str, num_buckets: int
) -> DataFrame:
    """Like :func:`materialize`, but bucket by ``key`` for shuffle-free joins and aggregations.

    Bucketing metadata requires a catalog table, which is dropped once the DataFrame is resolved.
    """
    spark = df.sparkSession
    table = f"spark_catalog.default.{prefix}_{uuid.uuid4().hex}"
    folder = qualify_path(spark, create_scratch_folder(spark, prefix))
    writer = (
        df.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    writer.saveAsTable(table, format="parquet", path=folder)
    try:
        return spark.table(table).select(df.columns)
    finally:
        spark.sql(f"DROP TABLE {table}")


class RollingMaterializer:
    """A variant of :func:`materialize` for loops and streams that keeps only the latest result."""

    def __init__(self, prefix: str):
        self._purpose = prefix
        self._own_folder = None

    def replace(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``, which may depend on the previous result, then delete that result."""
        folder = create_scratch_folder(df.sparkSession, self._purpose)
        materialized_df = _write_and_reload(df, folder)
        if self._own_folder:
            file_system, path = _get_fs_and_path(df.sparkSession, self._own_folder)
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)
        self._own_folder = folder
        return materialized_df


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme, so Spark resolves it consistently."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, path = _get_fs_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(path)
    )
    # Join the paths into one string to fetch them from the JVM in a single Py4J call.
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return sorted(entry.rpartition("/")[2] for entry in listing.split("\0") if entry)


def validate_overwrite_target(spark: SparkSession, folder: str) -> None:
    """Raise if the folder contains anything but Spark output, as an overwrite would delete it."""
    unexpected_names = [
        name
        for name in list_names(spark, folder)
        if not _SPARK_OUTPUT_PATTERN.fullmatch(name)
    ]
    if unexpected_names:
        raise FileExistsError(
            f"Will not replace {folder}: Spark did not write {unexpected_names[0]!r}"
        )


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file."""
    write_file(spark, location, b"")


def write_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, path = _get_fs_and_path(spark, location)
    stream = file_system.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_file(spark: SparkSession, location: str) -> bytes:
    """Return the contents of a small file, or empty bytes if it does not exist."""
    file_system, path = _get_fs_and_path(spark, location)
    if not file_system.exists(path):
        return b""
    stream = file_system.open(path)
    try:
        return stream.readAllBytes()
    finally:
        stream.close()


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    df.write.mode("append").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _get_fs_and_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location with any storage scheme."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
