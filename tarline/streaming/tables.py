"""Streaming table sinks with exactly-once semantics across restarts.

Each checkpoint is stored in its table's folder to keep the two in sync. Without an ``interval``, a
stream processes the available files and then stops.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tarline import storage
from tarline.operators.scale import semi_join
from tarline.versions import Table

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}

_state_store_lock = threading.Lock()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for streams started in this block, unless a state store is already configured."""
    with _state_store_lock:
        unset_keys = [
            name for name in _ROCKSDB_CONFIG if spark.conf.get(name, None) is None
        ]
        try:
            for name in unset_keys:
                spark.conf.set(name, _ROCKSDB_CONFIG[name])
            yield
        finally:
            for name in unset_keys:
                spark.conf.unset(name)


def _start(
    stream: DataFrame,
    table: Table,
    output_mode: str,
    write_batch: Callable[[DataFrame, int], object],
    interval: str | None,
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", storage.join(table.path, "_checkpoint"))
        .trigger(**trigger)
        .start()
    )


def start_overwrite_stream(
    totals: DataFrame, table: Table, interval: str | None = None
) -> StreamingQuery:
    """Overwrite the table with the full result of a small streaming aggregate after each batch."""
    return _start(
        totals,
        table,
        "complete",
        lambda batch, _: table.replace(batch.hint("rebalance")),
        interval,
    )


def start_upsert_stream(
    stream: DataFrame,
    table: Table,
    key: str,
    deduplicate: Callable[[DataFrame], DataFrame],
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert one row per ``key``, selected by ``deduplicate`` from the existing and incoming rows.

    The table is the only state, and only the keys in a batch are written. Replaying a batch is
    idempotent.
    """

    def upsert_batch(batch: DataFrame, _: int) -> None:
        if table.exists():
            keys = batch.select(key).distinct()
            batch = batch.unionByName(semi_join(table.read(), keys))
        table.upsert(deduplicate(batch), [key])

    return _start(stream, table, "append", upsert_batch, interval)


def start_append_stream(
    stream: DataFrame,
    table: Table,
    transform: Callable[[DataFrame], DataFrame],
    interval: str | None = None,
) -> StreamingQuery:
    """Append each transformed batch, committing its batch ID so that replays are skipped."""

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > table.notes().get("batch", -1):
            table.append(transform(batch), {"batch": batch_id})

    return _start(stream, table, "append", append_batch, interval)
