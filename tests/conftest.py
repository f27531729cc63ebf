"""Shared pytest fixtures for the Spark session and test data directories."""

import os
import uuid

import pytest
from py4j.protocol import Py4JJavaError

from tests import odd_rows
from tests.support import write_data_dir
from tillwise.session import start_session
from tillwise.sources.lakehouse import NAMESPACES, open_lakehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A Spark session in a time zone with DST. Results must not depend on the time zone."""
    session = start_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # Tests are too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """A dataset large enough for the models to learn a signal."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("odd"), **odd_rows.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def namespaces():
    """Unique per-test namespaces for the three lakehouse layers."""
    suffix = uuid.uuid4().hex[:8]
    return [f"{layer}_{suffix}" for layer in NAMESPACES]


@pytest.fixture
def lake(spark, tmp_path, namespaces):
    return open_lakehouse(spark, str(tmp_path / "lake"), namespaces)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in reversed(original_settings.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def lose_executors(spark):
    """A function that simulates executor loss by dropping this test's shuffles and cached RDDs."""
    jvm_context = spark.sparkContext._jsc.sc()
    first_shuffle_id = jvm_context.newShuffleId()

    def simulate_executor_loss():
        tracker = jvm_context.env().mapOutputTracker()
        shuffle_ids = [
            n
            for n in range(first_shuffle_id, jvm_context.newShuffleId())
            if tracker.containsShuffle(n)
        ]
        for shuffle_id in shuffle_ids:
            try:
                tracker.unregisterAllMapAndMergeOutput(shuffle_id)
            except Py4JJavaError:
                # Spark cleans up finished shuffles asynchronously and may have removed this one.
                if tracker.containsShuffle(shuffle_id):
                    raise
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            jvm_context.env().blockManager().master().removeRdd(rdd_id, True)
        return len(shuffle_ids)

    return simulate_executor_loss


@pytest.fixture
def loss_after_every_write(spark, monkeypatch, lose_executors):
    writer_cls = type(spark.range(0).write)
    original_parquet = writer_cls.parquet

    def write_then_lose_executors(*args, **options):
        original_parquet(*args, **options)
        lose_executors()

    monkeypatch.setattr(writer_cls, "parquet", write_then_lose_executors)
