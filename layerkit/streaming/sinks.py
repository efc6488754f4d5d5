"""Idempotent micro-batch sinks and their readers."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def batch_folder_writer(path: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to ``<path>/batch_id=<n>``.

    Overwriting the batch's own folder makes a replay after a failure
    idempotent: the same batch id always carries the same input.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(f"{path}/batch_id={batch_id}")
    return write


_STATE_STORE = "spark.sql.streaming.stateStore"

# State on the executors' disks with a bounded share of memory. Rows are not counted, which would read each key once more,
# and no space is reserved ahead, which would take megabytes for every small partition.
_DISK_STATE = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
    f"{_STATE_STORE}.rocksdb.allowFAllocate": "false",
}


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state on disk; settings that the session has of its own stay."""
    added = [key for key in _DISK_STATE if spark.conf.get(key, None) is None]
    try:
        for key in added:
            spark.conf.set(key, _DISK_STATE[key])
        yield
    finally:
        for key in added:
            spark.conf.unset(key)


def run_stream(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "append", trigger: dict | None = None, name: str | None = None,
               large_state: bool = False) -> StreamingQuery:
    """Start a ``foreachBatch`` query with its progress kept in ``checkpoint``.

    Without ``trigger`` the query processes everything available now, stops,
    and is returned after it finished (raising its error, if any). With a
    trigger such as ``{"processingTime": "1 minute"}`` it keeps running and
    is returned at once. With ``large_state`` the state is kept on disk instead
    of in memory; a checkpoint made without it goes on as it began.
    """
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(**trigger) if trigger else writer.trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    with _state_on_disk(stream.sparkSession) if large_state else nullcontext():
        query = writer.start()
    if not trigger:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def run_until_caught_up(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str,
                        output_mode: str = "append", name: str | None = None) -> StreamingQuery:
    """Process everything available now, then stop; progress is kept in ``checkpoint``."""
    return run_stream(stream, write, checkpoint, output_mode, None, name)


def latest_per_key(batches: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Each key's entry from its newest micro-batch (the state after the last update)."""
    newest = F.max(F.struct(F.col("batch_id"), *[F.col(c) for c in columns])).alias("_v")
    return batches.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in columns])
