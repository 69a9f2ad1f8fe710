"""Run streaming jobs that write to a store with exactly-once semantics."""

from __future__ import annotations

import json
from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from blotter.sources.filesystem import Folder
from blotter.sources.scratch import create_session_folder
from blotter.sources.store import Transaction, Store, Tables, create_temp_store

DEFAULT_NUM_BATCHES = 3

# Keyed state never expires in these jobs, so default to RocksDB to keep it on disk rather than on the heap.
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class CheckpointMismatch(RuntimeError):
    """Raised when a stream's checkpoint does not match its store, so continuing would lose or duplicate rows."""


def start_job(
    name: str,
    stream_df: DataFrame,
    store: Store,
    process_batch: Callable[[Transaction, DataFrame], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that processes each micro-batch in a store transaction and commits it with its batch ID.

    After a restart, Spark may replay the last micro-batch; the ID shows whether it was already committed. IDs
    are scoped to one checkpoint, so the job fails with ``CheckpointMismatch`` if the store was written from
    a different checkpoint or is behind its own. With an ``interval`` such as ``"1 minute"`` the job keeps
    running; otherwise it stops after processing all available data.
    """
    checkpoint = Folder(store.spark, f"{store.location}/_streams/{name}")
    batch_id_key = f"{name}_portion"
    stream_id_key = f"{name}_stream"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(checkpoint.read_text("metadata"))["id"]
        with Store(batch_df.sparkSession, store.location).update() as txn:
            last_id = txn.state.get(batch_id_key, -1)
            if (
                last_id >= 0 and txn.state.get(stream_id_key) != stream_id
            ) or batch_id not in (last_id, last_id + 1):
                raise CheckpointMismatch(
                    f"Restore {checkpoint.location} along with its store, or start a new store"
                )
            if batch_id > last_id:
                process_batch(txn, batch_df)
                txn.state.update({batch_id_key: batch_id, stream_id_key: stream_id})
            else:
                # Spark commits its keyed state only if the micro-batch is fully consumed.
                batch_df.write.format("noop").mode("append").save()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    if stream_df.sparkSession.conf.get(_STATE_STORE, None) is None:
        stream_df.sparkSession.conf.set(_STATE_STORE, _ROCKSDB)
    return writer.option("checkpointLocation", checkpoint.location).start()


def replay_as_stream(
    df: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay a table as a stream of micro-batches. Rows are copied unchanged and without a shuffle."""
    spark = df.sparkSession
    staging_dir = create_session_folder(spark, "replay")
    df.write.option("maxRecordsPerFile", ceil(df.count() / num_batches)).mode(
        "append"
    ).parquet(staging_dir)
    num_files = len(spark.read.schema(df.schema).parquet(staging_dir).inputFiles())
    return (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", ceil(num_files / num_batches))
        .parquet(staging_dir)
    )


def backfill(
    job: Callable[[DataFrame, Store], StreamingQuery],
    df: DataFrame,
    store: Store | None = None,
) -> Tables:
    """Replay a table through a streaming job, by default into a new temporary store, and return the resulting tables."""
    store = store or create_temp_store(df.sparkSession)
    job(replay_as_stream(df), store).awaitTermination()
    return store.tables()
