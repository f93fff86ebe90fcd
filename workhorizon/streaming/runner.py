"""Write a stream to a table folder with exactly-once semantics."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from workhorizon.execution import scratch_scope
from workhorizon.sources.folder import TableFolder

# These jobs must not drop late data, so state is never evicted and has to be kept off-heap.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_query_start_lock = Lock()


def run_streaming_query(
    stream_df: DataFrame,
    sink: TableFolder,
    write_batch: Callable[[DataFrame], object],
    interval: str | None = None,
) -> None:
    """Call ``write_batch`` with each micro-batch's new or updated rows, in one transaction.

    The batch ID is committed along with the tables, and the checkpoint is stored in the same
    folder, so restarting on that folder resumes without losing or duplicating rows. Returns once
    all available data is processed, or keeps running if given an ``interval`` such as "1 minute".
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= sink.progress.get("batch", -1):
            # Already written, but Spark still has to compute the batch to commit its state.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(sink.spark), sink.transaction():
            write_batch(batch_df)
            sink.progress["batch"] = batch_id

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _query_start_lock, _temporary_conf_defaults(
        stream_df.sparkSession, STATE_STORE_CONFIG
    ):
        query = (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", f"{sink.path}/_checkpoint")
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs so a query can copy them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
