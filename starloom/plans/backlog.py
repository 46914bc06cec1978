"""Load a feed of numbered change batches, each exactly once.

The IDs of loaded batches are committed atomically with their changes. An interrupted run can
simply be restarted: it skips the recorded batches and processes the rest.

Loading a batch closes it. Its rows are skipped if they are redelivered, and any new rows for it
are *late-arriving* and are quarantined. No row is ever dropped silently.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.errors import ConstraintViolation
from starloom.model.side_tables import (
    LANDED_FILES,
    LOADED_BATCHES,
    SEEN_ROWS,
    UNREADABLE_RECORDS,
    feed_quarantine,
)
from starloom.model.specs import Star, Table
from starloom.operators.changes import BATCH_ID
from starloom.operators.coercion import coerce_to_schema
from starloom.operators.constraints import select_declared_columns
from starloom.operators.joins import lookup, prefilter_by_keys
from starloom.operators.receipts import build_seen_bitmaps, filter_unseen_rows
from starloom.operators.screening import (
    get_accepted_rows,
    get_rejected_rows,
    screen,
    screen_for_reuse,
    sent_rows,
)
from starloom.plans.load import QualityGate, Load, SideWrite, apply_changes
from starloom.plans.warehouse import Warehouse
from starloom.runtime import (
    checkpoint,
    materialize,
    run_concurrently,
    temporary_scratch,
)
from starloom.sources import landing
from starloom.sources.snapshots import TableChanges, Snapshot

logger = logging.getLogger(__name__)

# Default number of batches merged per commit; a longer backlog takes several commits. This
# bounds the batch IDs held in memory and the images that one row can have within a load.
BATCHES_PER_COMMIT = 1000

BATCH_CLOSED = "batch_closed"


def accepted_feed(star: Star) -> Table:
    return star.feed.extended(name="accepted_feed")


def pending_batches(
    warehouse: Warehouse, incoming_df: DataFrame, limit: int
) -> list[int]:
    """Return up to ``limit`` of the lowest batch IDs in ``incoming_df`` that are not yet loaded."""
    loaded = warehouse.read(LOADED_BATCHES)
    pending = (
        incoming_df.select(BATCH_ID).distinct().join(loaded, BATCH_ID, "left_anti")
    )
    batch_ids = [row[BATCH_ID] for row in pending.orderBy(BATCH_ID).take(limit)]
    if None in batch_ids:
        raise ConstraintViolation(f"the feed has rows without a {BATCH_ID}")
    return batch_ids


def load_feed(
    warehouse: Warehouse,
    feed: DataFrame,
    *,
    batches_per_commit: int = BATCHES_PER_COMMIT,
    now: datetime | None = None,
    gate: QualityGate | None = None,
) -> Warehouse:
    """Load all of the feed's pending batches in ascending order.

    Late-arriving rows for already loaded batches are quarantined. A whole batch that arrives after
    higher ones were loaded is applied on top of them. The feed must have the columns and types of
    ``warehouse.star.feed``.
    """
    feed = select_declared_columns(feed, warehouse.star.feed)
    with temporary_scratch(warehouse.spark):
        if changes := _quarantine_late_rows(warehouse, feed):
            warehouse = warehouse.commit(*changes)

    def load(current: Warehouse, batch_ids: list[int]) -> Load:
        return load_batches(current, feed, batch_ids, now=now, gate=gate)

    return _drain_backlog(warehouse, feed, batches_per_commit, load)


def load_landed(
    warehouse: Warehouse,
    landing_dir: str,
    *,
    batches_per_commit: int = BATCHES_PER_COMMIT,
    now: datetime | None = None,
    gate: QualityGate | None = None,
) -> Warehouse:
    """Like ``load_feed``, but read from CSV files in one folder per batch.

    The folder of a loaded batch is reread only if a file was added or changed in size. Malformed
    records are written to the ``unreadable_records`` table.
    """
    spark = warehouse.spark
    table = warehouse.star.feed

    def read_batches(batch_ids: Sequence[int]) -> tuple[DataFrame, DataFrame]:
        batch_folders = [folders[batch_id] for batch_id in batch_ids]
        # CSV parsing is slow and the records are used several times, so checkpoint them.
        records = checkpoint(
            landing.read_records(spark, landing_dir, batch_folders, table)
        )
        return landing.filter_readable(records, table), landing.unreadable(
            records, table
        )

    def load(current: Warehouse, batch_ids: list[int]) -> Load:
        feed, unreadable = read_batches(batch_ids)
        also = [lambda: current.appended(UNREADABLE_RECORDS, unreadable)]
        return load_batches(current, feed, batch_ids, also=also, now=now, gate=gate)

    with temporary_scratch(spark):
        all_files = landing.landed_files(spark, landing_dir)
        new_files = materialize(
            all_files.join(warehouse.read(LANDED_FILES), LANDED_FILES.columns, "anti")
        )
        folders = landing.list_batch_folders(spark, landing_dir)
        # Safe to collect: these IDs are a subset of those already in ``folders``.
        if (
            modified_batches := warehouse.read(LOADED_BATCHES)
            .join(new_files, BATCH_ID, "semi")
            .collect()
        ):
            feed, unreadable = read_batches([row[BATCH_ID] for row in modified_batches])
            new_unreadable = unreadable.exceptAll(warehouse.read(UNREADABLE_RECORDS))
            changes = *_quarantine_late_rows(warehouse, feed), warehouse.appended(
                UNREADABLE_RECORDS, new_unreadable
            )
            warehouse = warehouse.commit(*changes)
        updated = _drain_backlog(
            warehouse,
            _batch_ids_to_df(warehouse, list(folders)),
            batches_per_commit,
            load,
        )
        return (
            updated
            if new_files.isEmpty()
            else updated.commit(updated.appended(LANDED_FILES, new_files))
        )


def load_batches(
    warehouse: Warehouse,
    feed: DataFrame,
    batch_ids: Sequence[int],
    *,
    also: Sequence[SideWrite] = (),
    now: datetime | None = None,
    gate: QualityGate | None = None,
) -> Load:
    """Merge the batches, quarantine their rejected rows and mark them as loaded, in one commit."""
    star = warehouse.star
    logger.info("loading batches %s into %s", batch_ids, warehouse.root)
    feed = feed.filter(F.col(BATCH_ID).isin(*batch_ids))
    screened = screen_for_reuse(feed, star.stage)
    side_writes = [
        lambda: warehouse.appended(
            feed_quarantine(star), get_rejected_rows(screened, feed, star.stage)
        ),
        lambda: warehouse.appended(SEEN_ROWS, build_seen_bitmaps(feed)),
        lambda: _record_loaded_batches(warehouse, batch_ids),
        *also,
    ]
    staged = coerce_to_schema(get_accepted_rows(screened), star.stage)
    return apply_changes(
        warehouse,
        staged,
        batch_ids=sorted(batch_ids),
        also=side_writes,
        now=now,
        gate=gate,
    )


def screen_feed(snapshot: Snapshot, feed: DataFrame, star: Star) -> Snapshot:
    """Store a feed's accepted rows by batch and quarantine its rejected rows, without loading it.

    Both tables are overwritten, so they always reflect the most recently screened feed.
    """
    accepted_table = accepted_feed(star)
    quarantine_table = feed_quarantine(star)
    snapshot = snapshot.preview({accepted_table.name: []})
    with temporary_scratch(snapshot.spark):
        screened = checkpoint(screen(feed, star.stage))
        changes = run_concurrently(
            snapshot.spark,
            lambda: snapshot.appended(
                accepted_table, get_accepted_rows(screened), batch=F.col(BATCH_ID)
            ),
            lambda: snapshot.replaced(
                quarantine_table, get_rejected_rows(screened, feed, star.stage)
            ),
        )
    return snapshot.commit(*changes)


def _quarantine_late_rows(warehouse: Warehouse, feed: DataFrame) -> list[TableChanges]:
    """Return the table changes that quarantine any late-arriving rows and mark them as seen."""
    if not warehouse.paths(LOADED_BATCHES):
        return []
    incoming_ids = feed.select(BATCH_ID).distinct()
    closed_ids = materialize(
        incoming_ids.join(warehouse.read(LOADED_BATCHES), BATCH_ID, "left_semi")
    )
    if closed_ids.isEmpty():
        return []
    seen = prefilter_by_keys(
        warehouse.declaring(SEEN_ROWS).read(SEEN_ROWS),
        closed_ids,
        BATCH_ID,
        clustered=True,
    )
    late_df = materialize(
        sent_rows(
            filter_unseen_rows(
                lookup(feed, closed_ids, BATCH_ID, how="left_semi"), seen
            )
        )
    )
    if not (count := late_df.count()):
        return []
    logger.warning("quarantining %d rows that came after their batch was loaded", count)
    quarantine_table = feed_quarantine(warehouse.star)
    return run_concurrently(
        warehouse.spark,
        lambda: warehouse.appended(
            quarantine_table, late_df.withColumn("reason", F.lit(BATCH_CLOSED))
        ),
        lambda: warehouse.appended(SEEN_ROWS, build_seen_bitmaps(late_df)),
    )


def _record_loaded_batches(
    warehouse: Warehouse, batch_ids: Sequence[int]
) -> TableChanges:
    """Return the table changes that add ``batch_ids`` to ``LOADED_BATCHES``.

    Every load reads this small table, so it is rewritten in full to keep it compacted.
    """
    version = F.lit(warehouse.version + 1)
    new_batches = _batch_ids_to_df(warehouse, batch_ids).withColumn(
        "warehouse_version", version
    )
    loaded = warehouse.read(LOADED_BATCHES).unionByName(new_batches)
    return warehouse.replaced(LOADED_BATCHES, loaded.hint("rebalance"))


def _drain_backlog(
    warehouse: Warehouse,
    incoming_df: DataFrame,
    batches_per_commit: int,
    load: Callable[[Warehouse, list[int]], Load],
) -> Warehouse:
    """Call ``load`` with the next pending batch IDs from ``incoming_df`` until none remain."""
    if batches_per_commit < 1:
        raise ValueError("batches_per_commit must be at least 1")
    while batch_ids := pending_batches(warehouse, incoming_df, batches_per_commit):
        with temporary_scratch(warehouse.spark):
            warehouse = load(warehouse, batch_ids).after
        if len(batch_ids) < batches_per_commit:
            break
    return warehouse


def _batch_ids_to_df(warehouse: Warehouse, batch_ids: Sequence[int]) -> DataFrame:
    id_array = F.from_json(F.lit(json.dumps(list(batch_ids))), "array<bigint>")
    return warehouse.spark.range(1, numPartitions=1).select(
        F.explode(id_array).alias(BATCH_ID)
    )
