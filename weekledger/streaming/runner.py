"""Start streaming queries that commit their micro-batches to keyed tables."""

from __future__ import annotations

import json
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from weekledger.session import generate_unique_name
from weekledger.sources.feed import MAX_BATCH_BYTES
from weekledger.sources.storage import Folder
from weekledger.table.manifest import Mark

# Late data is never dropped, so state is never evicted. RocksDB keeps it on disk rather than on the heap, and changelog
# checkpointing uploads only each batch's changes. Row count tracking is disabled because it adds a lookup per write.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_CONF_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint location and trigger settings for a streaming query.

    With an ``interval`` such as '1 minute', the query runs until stopped. Otherwise it processes the available data
    and terminates. ``max_batch_bytes`` is a soft limit on the input per batch; the rest is deferred to the next batch.
    """

    checkpoint: str
    interval: str | None = None
    max_batch_bytes: int = MAX_BATCH_BYTES


@contextmanager
def _apply_default_conf(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for the config keys that the user has not set."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def _rebind_to_session(batch: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Yield the batch as a DataFrame bound to the user's session.

    Stateful streams run in a session with adaptive query execution disabled, where every task would write its own
    small files and skewed joins would not be split.
    """
    view_name = generate_unique_name("batch")
    batch.createGlobalTempView(view_name)
    try:
        yield spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def start_stream(
    df: DataFrame,
    handler: Callable[[DataFrame, Mark], object],
    options: StreamOptions,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each batch to ``handler`` with a ``Mark`` that tables use as an idempotency key.

    The mark identifies the stream by the query ID in its checkpoint. A new checkpoint restarts batch IDs at zero
    but has a new query ID, so its batches are not mistaken for replays.
    """
    spark = df.sparkSession
    checkpoint = Folder(spark, options.checkpoint)

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(checkpoint.first_lines("metadata", 1)[0])["id"]
        with _rebind_to_session(batch, spark) as rebound_batch:
            handler(rebound_batch, Mark(f"stream-{stream_id}", batch_id))

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = (
        df.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(handle_batch)
    )
    with _CONF_LOCK, _apply_default_conf(spark, _ROCKSDB_STATE_STORE_CONF):
        return writer.option("checkpointLocation", options.checkpoint).start()
