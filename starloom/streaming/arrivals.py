"""Helpers for streaming new files from a landing zone and processing them in micro-batches."""

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starloom import filesystem
from starloom.session import override_settings
from starloom.sources.store import Store, Table

_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class LandingZone:
    """A folder that receives immutable Parquet files, with one subfolder per feed.

    Files are processed oldest first. ``files_per_batch`` limits the size of a micro-batch.
    """

    folder: str
    files_per_batch: int | None = None

    def stream(self, spark: SparkSession, feed_name: str, schema: str) -> DataFrame:
        folder = filesystem.join(self.folder, feed_name)
        filesystem.make_folder(spark, folder)
        reader = spark.readStream.schema(schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(folder)


def get_state_store(store: Store, job_name: str) -> Store:
    """Return the store for a streaming job's checkpoint and state tables.

    It is nested under ``store`` because the job's batch IDs are only valid together with the
    tables those batches wrote.
    """
    return Store(store.spark, filesystem.join(store.root, "streams", job_name))


def process_available(
    stream_df: DataFrame,
    state_store: Store,
    process_batch: Callable[[DataFrame, int], object],
) -> None:
    """Call ``process_batch(batch_df, batch_id)`` on all data that arrived since the last run, then stop.

    An interrupted batch is replayed on the next run with the same rows and batch ID.
    """
    _await_query(
        _start_query(stream_df.writeStream.foreachBatch(process_batch), state_store)
    )


def refresh_aggregate(
    aggregate_df: DataFrame, store: Store, table: Table, state_partitions: int
) -> None:
    """Run a streaming aggregation over the available data, overwriting the table after each batch, then stop."""
    writer = aggregate_df.writeStream.outputMode("complete")
    writer = writer.foreachBatch(lambda batch_df, _: store.replace(table, batch_df))
    # A query's state partition count is fixed by the session's shuffle partitions when it first starts.
    with _QUERY_START_LOCK, override_settings(
        store.spark, {"spark.sql.shuffle.partitions": state_partitions}
    ):
        query = _start_query(writer, get_state_store(store, table.name))
    _await_query(query)


def _start_query(writer: DataStreamWriter, state_store: Store) -> StreamingQuery:
    checkpoint_path = filesystem.join(state_store.root, "checkpoint")
    return (
        writer.option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def _await_query(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()
