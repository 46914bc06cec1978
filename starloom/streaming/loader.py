"""Load change sets into the warehouse as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starloom.errors import CommitConflict
from starloom.plans.backlog import load_feed
from starloom.plans.warehouse import Warehouse
from starloom.streaming.sinks import start


def start_load(
    feed: DataFrame,
    warehouse: Warehouse,
    *,
    progress_dir: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that loads each feed batch exactly once.

    Several batches may arrive together. Each should arrive complete, since late rows for an already
    loaded batch are quarantined. The warehouse is the only state and tracks ingested rows, so the
    load is idempotent for both replayed micro-batches and redelivered batches.
    There is no watermark, since a correction can arrive at any time.

    Each warehouse generation has its own checkpoint, so after a reset the stream is reprocessed
    from the beginning. A query that is running during a reset fails and must be restarted.

    Args:
        progress_dir: Base checkpoint location. Defaults to a folder inside the warehouse.
        every: A trigger interval such as ``"5 minutes"``. If omitted, the query processes all
            available data and stops.
    """

    def open_latest_warehouse(df: DataFrame) -> Warehouse:
        return Warehouse.open(df.sparkSession, warehouse.root, star=warehouse.star)

    def load_micro_batch(batch_df: DataFrame, _epoch_id: int) -> None:
        current = open_latest_warehouse(batch_df)
        if current.generation != generation:
            raise CommitConflict(
                f"{warehouse.root} was reset while it was being followed"
            )
        load_feed(current, batch_df)

    generation = open_latest_warehouse(feed).generation
    progress_dir = (
        f"{progress_dir or f'{warehouse.root}/_progress'}/generation-{generation}"
    )
    return start(feed.writeStream.foreachBatch(load_micro_batch), progress_dir, every)
