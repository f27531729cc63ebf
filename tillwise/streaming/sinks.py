"""Checkpointed streaming sinks whose output tables persist across restarts."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillwise.session import default_settings
from tillwise.sources.batched import KeyedTable

# Spark keeps state on the executor heap by default. State grows with the number of receipts, so use
# RocksDB to keep it on disk, with changelog checkpointing to write only each batch's changes.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class LiveTable:
    """A streaming query and a function that reads its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.read()


def create_stream_writer(
    stream: DataFrame, folder: str, interval: str | None
) -> DataStreamWriter:
    """Create a stream writer that stores its checkpoint under ``folder``.

    With an ``interval`` such as "1 minute", the query runs until stopped. Without one, it processes
    all available data and then stops, which suits scheduled jobs.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream.writeStream.option(
        "checkpointLocation", f"{folder}/progress"
    ).trigger(**trigger)


def upsert_stream(
    stream: DataFrame,
    keys: list[str],
    folder: str,
    interval: str | None,
    transform_batch: Callable[
        [DataFrame, int], DataFrame
    ] = lambda batch_df, batch_id: batch_df,
) -> LiveTable:
    """Transform each micro-batch's updates and upsert them into a keyed table under ``folder``."""
    table = KeyedTable(stream.sparkSession, f"{folder}/table", keys)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # The table committed this batch before a restart, but the state store may not have.
            # Run it through the noop sink to update the state without writing it again.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            table.upsert(transform_batch(batch_df, batch_id), batch_id)

    writer = (
        create_stream_writer(stream, folder, interval)
        .outputMode("update")
        .foreachBatch(upsert_batch)
    )
    with default_settings(stream.sparkSession, ROCKSDB_STATE_STORE_CONF):
        return LiveTable(writer.start(), table.read)
