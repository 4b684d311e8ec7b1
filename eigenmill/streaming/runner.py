"""Helpers for reading a table as a stream and running a streaming query over all available input."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from eigenmill.sources.schemas import SCHEMAS
from eigenmill.sources.storage import Folder

BATCH_BYTES_KEY = "spark.eigenmill.streamBatchBytes"

# There is no watermark, so late rows always count and state is never evicted. RocksDB keeps state off the executor
# heap, and changelog checkpointing uploads only each batch's changes. Explicit session settings take precedence.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream a table's existing and new files with its declared schema, splitting any backlog into micro-batches."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    reader = reader.option(
        "maxBytesPerTrigger", spark.conf.get(BATCH_BYTES_KEY, str(64 * 2**30))
    )
    # Spark would otherwise ignore a file that is moved in with a modification time over a week old.
    reader = reader.option("maxFileAge", "36500d")
    # The file source accepts a single file only when it is matched by a glob pattern.
    return reader.parquet(f"{data_dir}/{{{table_name}}}.parquet")


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each key, regardless of how late or how often duplicates arrive.

    Unlike batch deduplication, streaming deduplication has no map-side step. Rows are therefore deduplicated within
    each Arrow batch first, so that a hot key does not overload a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


def append_to_table(stream_df: DataFrame, folder: Folder, table_name: str) -> DataFrame:
    """Append all new rows to a Parquet table exactly once and return the full table."""
    path = folder.child(table_name).path
    _run_available_now(
        stream_df.writeStream.format("parquet").option("path", path), folder
    )
    return folder.spark.read.schema(stream_df.schema).parquet(path)


def for_each_batch(
    stream_df: DataFrame,
    folder: Folder,
    write_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Call `write_batch(batch_df, batch_id)` on each new micro-batch. It must be idempotent, as batches can replay."""
    _run_available_now(
        stream_df.writeStream.outputMode(mode).foreachBatch(write_batch), folder
    )


def _run_available_now(writer: DataStreamWriter, folder: Folder) -> None:
    """Resume the query from the checkpoint in `folder` and stop once all available input is processed."""
    writer = writer.option("checkpointLocation", folder.child("progress").path).trigger(
        availableNow=True
    )
    with _use_state_store_defaults(folder.spark):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults. A query copies the session config on start, so reverting is safe."""
    unset_keys = [
        key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
