"""Streaming sinks that write query results to stored tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starloom.model.specs import Table
from starloom.operators.joins import lookup
from starloom.runtime import materialize, temporary_scratch
from starloom.sources.snapshots import FILE, TableChanges, Snapshot

# Late data is never dropped, so state is never evicted and must be kept off the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SESSION_CONF_LOCK = Lock()

_LAST_MICRO_BATCH_KEY = "last_micro_batch"


def start(
    writer: DataStreamWriter, checkpoint_dir: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a query with a processing-time trigger, or ``availableNow`` if no interval is given."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def start_store_sink(
    stream_df: DataFrame,
    store_dir: str,
    tables: Sequence[Table],
    compute_changes: Callable[[Snapshot, DataFrame], Sequence[TableChanges]],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Apply ``compute_changes`` to each micro-batch and commit the result to ``store_dir``.

    Spark may replay a micro-batch after a failure. The batch ID is committed with the changes, so
    each batch is applied exactly once. The checkpoint is also kept in ``store_dir``, so each
    stream needs its own directory.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = Snapshot.open(batch_df.sparkSession, store_dir)
        if batch_id > store.marks.get(_LAST_MICRO_BATCH_KEY, -1):
            with temporary_scratch(batch_df.sparkSession):
                store.commit(
                    *compute_changes(store, batch_df),
                    marks={_LAST_MICRO_BATCH_KEY: batch_id},
                )
        else:
            # Stateful operators save their state only when their output is consumed.
            batch_df.write.format("noop").mode("append").save()

    snapshot = Snapshot.open(stream_df.sparkSession, store_dir)
    if any(table.name not in snapshot.tables for table in tables):
        snapshot.declaring(*tables).commit()
    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    with _use_state_store_defaults(stream_df.sparkSession):
        return start(writer, f"{store_dir}/_progress", trigger_interval)


def start_upsert_sink(
    stream_df: DataFrame,
    store_dir: str,
    table: Table,
    keys: Sequence[str],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert a streaming aggregate into a stored table, writing only the groups that changed."""

    def compute_upserts(store: Snapshot, updates_df: DataFrame) -> list[TableChanges]:
        key_files_df = store.read(table, with_file=True).select(*keys, FILE)
        return [
            store.upserted(
                table,
                materialize(lookup(updates_df, key_files_df, null_safe=keys)),
                keys,
            )
        ]

    return start_store_sink(
        stream_df, store_dir, [table], compute_upserts, trigger_interval
    )


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies them at startup."""
    with _SESSION_CONF_LOCK:
        unset_keys = [
            key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
