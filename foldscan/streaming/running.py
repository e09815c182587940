"""Helpers for running streaming jobs.

Each job in this package returns an unstarted writer. None sets a watermark, because cells can be
rewritten weeks later and late data must not be dropped. State therefore grows with the input, and
is kept on disk in RocksDB unless the session configures another state store.

The output tables record batch IDs, so each table is tied to its checkpoint. To reprocess from the
beginning, use new directories for both.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from foldscan.storage import Scratch, checkpoint_rows

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Checkpoint only each batch's changes instead of a full state snapshot.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _start_query(writer: DataStreamWriter, checkpoint_path: str) -> StreamingQuery:
    conf = writer._spark.conf
    for name, value in STATE_SETTINGS.items():
        if conf.get(name, None) is None:
            conf.set(name, value)
    return writer.option("checkpointLocation", checkpoint_path).start()


def process_available(writer: DataStreamWriter, checkpoint_path: str) -> None:
    """Process all input that has arrived since the last run with this ``checkpoint_path``, then stop."""
    _start_query(writer.trigger(availableNow=True), checkpoint_path).awaitTermination()


def follow(
    writer: DataStreamWriter, checkpoint_path: str, interval: str = "1 minute"
) -> StreamingQuery:
    """Start a query that processes new input every ``interval``, resuming from ``checkpoint_path``."""
    return _start_query(writer.trigger(processingTime=interval), checkpoint_path)


def for_each_batch(
    stream: DataFrame, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Pass each micro-batch and its ID to ``handler``, which must be idempotent because batches can be retried.

    The batch is materialized once, however often ``handler`` reads it. It is bound to the caller's
    session, because the stream's own session disables adaptive query execution and its skew handling.
    """
    # A union uses the session of its first operand.
    empty_df = stream.sparkSession.range(0).select()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch():
            handler(
                empty_df.unionByName(
                    checkpoint_rows(batch_df), allowMissingColumns=True
                ),
                batch_id,
            )

    return stream.writeStream.outputMode("update").foreachBatch(process_batch)


def append_to_parquet(stream: DataFrame, path: str) -> DataStreamWriter:
    """Append to a Parquet table. The sink's metadata log ensures that readers see each batch exactly once."""
    return stream.writeStream.format("parquet").option("path", path)
