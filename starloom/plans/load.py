"""Merge the dimensions, upsert the facts, audit every change and commit atomically.

A failed load commits nothing. The staging table keeps its rows, all tables stay consistent with
the audit log, and a retry starts from the same stored state and assigns the same surrogate keys.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.times import epoch_micros
from starloom.model.specs import BATCH_AUDIT, Dimension, Fact
from starloom.operators import audit
from starloom.operators.changes import as_changes
from starloom.operators.constraints import assert_no_violations, key_violations
from starloom.operators.dimensions import assign_keys, member_changes, prefilter_members
from starloom.operators.facts import diff_existing_facts, find_existing_facts
from starloom.operators.ordered import NumberedRows
from starloom.operators.shapes import empty
from starloom.plans.warehouse import LAST_AUDIT_TIME, Warehouse, key_watermark_name
from starloom.runtime import materialize, run_concurrently
from starloom.sources.snapshots import FILE, TableChanges

logger = logging.getLogger(__name__)

# Called with the uncommitted warehouse state between the dimension merges and the fact merge.
# Raising aborts the load, so it can serve as a final quality check on the merged dimensions.
QualityGate = Callable[[Warehouse], None]

# An additional write that runs concurrently with a load and is committed atomically with it.
SideWrite = Callable[[], TableChanges]


@dataclass(frozen=True)
class Load:
    """The result of a load: the warehouse before and after, the changes and the staged input."""

    before: Warehouse
    after: Warehouse
    changed: Mapping[str, DataFrame]
    staged: DataFrame | None = None

    def changes(self, target: Dimension | Fact) -> DataFrame:
        """Return the inserted and updated rows, with the columns from ``changes.classify``."""
        table = target.table
        if table.name in self.changed:
            return self.changed[table.name].drop(FILE)
        return as_changes(empty(self.after.spark, table), new=False)

    def known_key(self, dimension: Dimension) -> Column:
        """Return the dimension's key column, with nulls for members inserted by this load."""
        key = F.col(dimension.key)
        return F.when(key <= self.before.last_key(dimension.table), key)

    def audit_entries(self) -> DataFrame:
        """Read the entries added by this load from the stored audit log."""
        return self.after.logged_since(self.before)


def process_stage(
    warehouse: Warehouse,
    *,
    now: datetime | None = None,
    gate: QualityGate | None = None,
) -> Load:
    """Load the staged change set and truncate the staging table in the same commit.

    Raises ``ConstraintViolation`` before writing anything if a staged key is null or duplicated.
    """
    stage = warehouse.star.stage
    staged = warehouse.read(stage)
    assert_no_violations(
        key_violations(staged, stage.key),
        f"{stage.name} has a null or repeated {stage.key}",
    )
    return apply_changes(
        warehouse, staged, also=[lambda: {stage.name: []}], now=now, gate=gate
    )


def apply_changes(
    warehouse: Warehouse,
    staged: DataFrame,
    *,
    batch_ids: Sequence[int] = (),
    also: Sequence[SideWrite] = (),
    now: datetime | None = None,
    gate: QualityGate | None = None,
) -> Load:
    """Merge valid staged rows into the warehouse.

    Args:
        staged: Rows with the staging schema, one per key. With a ``batch_id`` column there is one
            row per key and batch, and batches are applied in ascending order. The rows are scanned
            several times, so they should come from storage.
        batch_ids: The ``batch_id`` values in ascending order. Each gets its own audit timestamp.
        also: Additional writes to commit with the load. See ``SideWrite``.
        now: The audit timestamp; defaults to the current time. Audit timestamps strictly increase
            across loads, even if the clock stalls or moves backwards.
        gate: A check to run before the fact merge. See ``QualityGate``.
    """
    star = warehouse.star
    merges = [
        partial(_merge_dimension, warehouse, staged, dim) for dim in star.dimensions
    ]
    existing_facts, *results = run_concurrently(
        warehouse.spark,
        partial(_read_existing_facts, warehouse, staged),
        *merges,
        *also,
    )

    draft = warehouse.preview(*results[len(merges) :])
    changed = {}
    for dimension, (keyed, edit) in zip(star.dimensions, results):
        draft = draft.preview(
            edit, marks={key_watermark_name(dimension.table): keyed.last}
        )
        changed[dimension.table.name] = keyed.rows
    if gate is not None:
        gate(draft)

    if star.fact is not None:
        fact_changes = diff_existing_facts(
            existing_facts, staged, draft.members(), star
        )
        changed[star.fact.table.name] = materialize(fact_changes)
    return Load(
        warehouse,
        _write_and_commit(draft, changed, now, batch_ids=batch_ids),
        changed,
        staged,
    )


def apply_fact_changes(
    warehouse: Warehouse,
    changes: DataFrame,
    *,
    members: Mapping[str, DataFrame] | None = None,
    also: Sequence[SideWrite] = (),
    now: datetime | None = None,
) -> Load:
    """Write and audit precomputed fact changes that did not come from a staged change set.

    Dimension changes in ``members``, keyed by table name, are only audited; write them in ``also``.
    """
    changed = {**(members or {}), warehouse.star.fact.table.name: changes}
    return Load(warehouse, _write_and_commit(warehouse, changed, now, also), changed)


def _read_existing_facts(warehouse: Warehouse, staged: DataFrame) -> DataFrame | None:
    if (fact := warehouse.star.fact) is None:
        return None
    return find_existing_facts(
        warehouse.read(fact.table, with_file=True), staged, warehouse.star
    )


def _merge_dimension(
    warehouse: Warehouse, staged: DataFrame, dimension: Dimension
) -> tuple[NumberedRows, TableChanges]:
    table = dimension.table
    members = prefilter_members(
        warehouse.read(table, with_file=True), staged, dimension
    )
    changes = member_changes(members, staged, dimension, from_storage=True)
    keyed = assign_keys(changes, dimension, after=warehouse.last_key(table))
    return keyed, warehouse.upserted(table, keyed.rows)


def _write_and_commit(
    draft: Warehouse,
    changed: Mapping[str, DataFrame],
    now: datetime | None,
    also: Sequence[SideWrite] = (),
    batch_ids: Sequence[int] = (),
) -> Warehouse:
    """Upsert the fact changes, write audit entries for all changes, then commit the draft."""
    fact = draft.star.fact
    writes = (
        [partial(draft.upserted, fact.table, changed[fact.table.name])] if fact else []
    )
    audited_draft, *edits = run_concurrently(
        draft.spark,
        partial(_log_changes, draft, changed, now, batch_ids),
        *writes,
        *also,
    )
    committed = audited_draft.commit(*edits)
    logger.info("committed version %d of %s", committed.version, committed.root)
    return committed


def _log_changes(
    draft: Warehouse,
    changed: Mapping[str, DataFrame],
    now: datetime | None,
    batch_ids: Sequence[int],
) -> Warehouse:
    """Return the draft with audit entries appended for the changes."""
    entries = [
        audit.entries(changed[target.table.name], target)
        for target in draft.star.targets
        if target.table.name in changed
    ]
    previous_seq = draft.last_key(BATCH_AUDIT)
    start_micros = max(
        epoch_micros(now), draft.marks.get(LAST_AUDIT_TIME, 0) + audit.TICK
    )
    sequenced, last_seq = audit.sequence_entries(
        entries, previous_seq, start_micros, batch_ids
    )
    if last_seq == previous_seq:
        return draft
    marks = {
        key_watermark_name(BATCH_AUDIT): last_seq,
        LAST_AUDIT_TIME: start_micros + audit.TICK * len(batch_ids[1:]),
    }
    return draft.preview(draft.appended(BATCH_AUDIT, sequenced), marks=marks)
