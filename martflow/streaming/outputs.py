"""Streaming sinks that write to tables with exactly-once semantics.

Each query resumes from a checkpoint stored next to its table, at ``<root>/<table>.checkpoint``.
Without an ``interval`` it processes all available data and stops, which suits scheduled runs.
With one, such as ``"5 minutes"``, it keeps running on a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from martflow.jobs.incremental import IncrementalTable
from martflow.runtime import files
from martflow.sources import parquet
from martflow.sources.appends import append_once
from martflow.sources.tables import Table

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def append_to(
    stream_df: DataFrame,
    table: Table,
    root: str,
    interval: str | None = None,
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamingQuery:
    """Append a stream to a table that batch jobs may have populated and may continue to modify.

    Args:
        transform: Maps each micro-batch to the rows to append.
    """
    spark = stream_df.sparkSession

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        append_once(
            transform(batch_df).select(*table.columns),
            table,
            root,
            f"{query_id}-{batch_id}",
        )

    parquet.validate_partition_layout(spark, table.path(root), table.partition_key)
    files.make_folder(spark, table.path(root))
    return _start_query(
        stream_df.writeStream.foreachBatch(append_batch), table, root, interval
    )


def merge_into(
    stream_df: DataFrame,
    target: IncrementalTable,
    root: str,
    interval: str | None = None,
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Merge each micro-batch into a table as an incremental update identified by its batch ID.

    Args:
        stream_df: Any streaming DataFrame. For a streaming aggregation, each micro-batch
            contains the updated groups.
        transform: Maps each micro-batch to the changes that ``target`` expects.
        state_partitions: Number of state store partitions for an aggregation. Defaults to the
            session's shuffle partitions. Fixed by the checkpoint on the first run.
    """
    spark = stream_df.sparkSession

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        target.apply(spark, root, transform(batch_df), batch_id)

    # Batches are tracked by ID, and IDs are only valid for the checkpoint that assigned them.
    path = target.table.path(root)
    if files.exists(spark, _checkpoint_path(target.table, root)):
        if not files.exists(spark, path):
            raise ValueError(
                f"{path} is gone but its checkpoint is not; stream into a new folder"
            )
    elif files.first_data_file(spark, files.join(path, parquet.HISTORY)):
        raise ValueError(f"{path} has lost its checkpoint; stream into a new folder")
    target.open(spark, root)
    with _state_store_settings(spark, state_partitions):
        writer = stream_df.writeStream.outputMode("update").foreachBatch(merge_batch)
        return _start_query(writer, target.table, root, interval)


def _start_query(
    writer: DataStreamWriter, table: Table, root: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.trigger(**trigger)
        .option("checkpointLocation", _checkpoint_path(table, root))
        .start()
    )


def _checkpoint_path(table: Table, root: str) -> str:
    return files.join(root, f"{table.name}.checkpoint")


@contextmanager
def _state_store_settings(
    spark: SparkSession, num_partitions: int | None
) -> Iterator[None]:
    """Temporarily set the session's state store config, which a query copies at startup.

    These jobs accept arbitrarily late data, so their state never expires and must stay off-heap.
    RocksDB is used unless the session already configures a state store provider.
    """
    overrides = {
        _STATE_STORE_SETTING: spark.conf.get(_STATE_STORE_SETTING, None) or _ROCKSDB
    }
    if num_partitions:
        overrides["spark.sql.shuffle.partitions"] = str(num_partitions)
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
