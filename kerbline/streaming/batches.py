"""Micro-batch processing with exactly-once writes to stored tables."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from kerbline.session import is_single_machine
from kerbline.sources.outputs import Outputs
from kerbline.sources.schemas import TABLE_SCHEMAS
from kerbline.sources.store import StoredTable

# Approximate limit on input bytes per micro-batch when processing a backlog.
BATCH_BYTES = 8 << 30

_CHECKPOINT_MISMATCH_MESSAGE = (
    "the table is ahead of its stream, whose checkpoint must have been lost or replaced"
)
_STATE_STORE = "spark.sql.streaming.stateStore"
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_query_start_lock = threading.Lock()


class MicroBatch(NamedTuple):
    """The rows of one trigger. After a restart, Spark may replay the last batch with the same `batch_id`."""

    rows: DataFrame
    batch_id: int

    def is_new_to(self, table: StoredTable) -> bool:
        """Return True if this batch has not been applied to `table`, based on its last committed `batch_id`."""
        last_batch_id = table.properties.get("batch_id", -1)
        if last_batch_id > self.batch_id:
            raise RuntimeError(_CHECKPOINT_MISMATCH_MESSAGE)
        return last_batch_id < self.batch_id

    def consume(self) -> None:
        """Evaluate all rows with a no-op write. Spark only commits streaming state if the whole batch is consumed."""
        self.rows.write.format("noop").mode("append").save()

    def append_once(self, outputs: Outputs, name: str, rows: DataFrame) -> None:
        """Idempotently append `rows` to `<name>.parquet`. The batch's subfolder serves as its only commit marker."""
        batch_dir, next_batch_dir = (
            f"{name}.parquet/batch={batch_id}"
            for batch_id in (self.batch_id, self.batch_id + 1)
        )
        if outputs.files.holds(next_batch_dir):
            raise RuntimeError(_CHECKPOINT_MISMATCH_MESSAGE)
        if outputs.files.holds(batch_dir):
            self.consume()
        else:
            outputs.publish(batch_dir, rows.write.parquet)


def arrival_reader(
    spark: SparkSession, batch_bytes: int | None = BATCH_BYTES
) -> DataStreamReader:
    """Return a stream reader that reads files in arrival order, about `batch_bytes` per batch (no limit if None)."""
    reader = spark.readStream.option("recursiveFileLookup", True)
    return reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader


def read_arrivals(
    spark: SparkSession,
    folder: str,
    table_name: str,
    batch_bytes: int | None = BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from a landing folder using the named table's predefined schema."""
    return (
        arrival_reader(spark, batch_bytes)
        .schema(TABLE_SCHEMAS[table_name])
        .parquet(folder)
    )


def read_appended(outputs: Outputs, name: str, schema: str) -> DataFrame:
    """Stream the rows that another query appends to a table, without splitting any upstream batch."""
    folder = outputs.files.create_folder(f"{name}.parquet")
    return arrival_reader(outputs.spark, None).schema(schema).parquet(folder)


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    checkpoint_dir: str,
    every: str | None = None,
    prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    single_pass: bool = False,
) -> StreamingQuery:
    """Start a query that transforms each micro-batch with `prepare` and passes it to `process_batch`.

    By default, each batch is fully evaluated and cached first. Set `single_pass` to skip this if `process_batch`
    consumes all rows in one pass. It must then do so even for a replayed batch that it has already applied.
    """

    def handle_batch(rows: DataFrame, batch_id: int) -> None:
        batch = MicroBatch(prepare(rows), batch_id)
        if single_pass:
            process_batch(batch)
        else:
            with cached(batch.rows):
                batch.consume()
                process_batch(batch)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(handle_batch)
        .trigger(**trigger)
    )
    with _state_settings(stream.sparkSession, keeps_running=bool(every)):
        return writer.option("checkpointLocation", checkpoint_dir).start()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Lazily persist `rows` in memory or on disk, and unpersist when the context exits."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def _state_settings(spark: SparkSession, keeps_running: bool) -> Iterator[None]:
    """Temporarily apply state store settings to the session, so a query can copy them at startup."""
    defaults = {
        # Use RocksDB to keep state on local disk, since it outgrows the executor heap.
        f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        # Changelog checkpointing makes frequent small batches cheap, but the log must be replayed on every start.
        f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": keeps_running,
        f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": False,
        # Avoid preallocating 4 MB of disk per partition on every start for a file of a few hundred bytes.
        f"{_STATE_STORE}.rocksdb.allowFAllocate": False,
    }
    with _query_start_lock:
        overrides = {
            key: value
            for key, value in defaults.items()
            if spark.conf.get(key, None) is None
        }
        if is_single_machine(spark):
            # Spark never coalesces state store partitions, and a single machine gains nothing from having many.
            overrides[_SHUFFLE_PARTITIONS] = min(
                int(spark.conf.get(_SHUFFLE_PARTITIONS)),
                spark.sparkContext.defaultParallelism,
            )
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
