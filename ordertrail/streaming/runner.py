"""Helpers for starting the library's streaming queries.

Every job stores its offsets and state in a `checkpoint` folder next to its table. By default it
processes the available data and stops; with an `interval` such as '1 minute' it keeps running.

No job sets a watermark, because late data must never be dropped. State therefore grows with the
number of keys, and is stored in RocksDB rather than on the executor heap.
"""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ordertrail.session import is_local_mode
from ordertrail.sinks.table import Table

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_START_LOCK = threading.Lock()


def start(
    spark: SparkSession, writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start a query that resumes from the checkpoint in `folder`."""
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    with _START_LOCK, _stream_defaults(spark):
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{folder}/checkpoint"
        )


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs so that a new query inherits them."""
    defaults = dict(_STATE_SETTINGS)
    if is_local_mode(spark):
        # Each shuffle partition opens its own state store, and Spark never coalesces them.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start_foreach_batch(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    target: Table,
    interval: str | None,
    mode: str = "update",
) -> StreamingQuery:
    """Pass each micro-batch to `write_batch`, which must tolerate a replay of the last batch."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(write_batch)
    return start(stream.sparkSession, writer, target.folder.path, interval)


def start_upserts(
    aggregate: DataFrame, target: Table, key: Sequence[str], interval: str | None
) -> StreamingQuery:
    """Sync a streaming aggregate to `target` by upserting the rows that each batch changes."""
    return start_foreach_batch(
        aggregate, lambda batch, _: target.upsert(batch, key), target, interval
    )
