"""Row-level reconciliation, fact history and batch rollback for a loaded feed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.text import parse_xml_integer
from starloom.model.side_tables import (
    LOADED_BATCHES,
    SEEN_ROWS,
    UNREADABLE_RECORDS,
    fact_history,
    feed_quarantine,
)
from starloom.model.specs import BATCH_AUDIT, Dimension, Fact, Table
from starloom.operators import audit
from starloom.operators.changes import BATCH_ID, MergeRule, classify
from starloom.operators.constraints import assert_no_violations
from starloom.operators.dimensions import (
    dimension_merge_rule,
    build_member_images,
    staged_value,
    with_derived_attributes,
)
from starloom.operators.facts import fact_merge_rule, resolve, resolve_batches
from starloom.operators.joins import (
    is_hot_key,
    lookup,
    prefilter_by_keys,
    salted_lookup,
)
from starloom.operators.receipts import deduplicate_deliveries
from starloom.operators.screening import screen_images_for_reuse
from starloom.operators.shapes import conform_to_schema, empty, union_all
from starloom.plans.backlog import BATCHES_PER_COMMIT, load_feed
from starloom.plans.warehouse import Warehouse
from starloom.runtime import materialize, run_concurrently, temporary_scratch
from starloom.sources.snapshots import FILE, TableChanges


def load_and_reconcile(
    warehouse: Warehouse, deliveries: Sequence[DataFrame]
) -> DataFrame:
    """Load feed deliveries in order, then reconcile all their rows with ``account_for_rows``."""
    return account_for_rows(
        reduce(load_feed, deliveries, warehouse), deduplicate_deliveries(deliveries)
    )


def account_for_rows(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Return the ``outcome`` of each row in a feed that was submitted to the warehouse.

    A quarantined row's outcome is its rejection reason. A loaded row is ``superseded`` if a batch
    loaded later contains the same key, and ``current`` otherwise. Current rows include the columns
    of their stored fact.

    A single shuffle by key co-locates a row with its duplicates, its rejection reason, its key's
    other batches and its fact. The feed is scanned several times, so it should come from storage.
    """
    star = warehouse.star
    key = warehouse.star.fact.key
    id_columns = (key, "feed_seq", BATCH_ID)
    is_rejected = F.col("reason").isNotNull()

    def deduplicate_processed_rows(df: DataFrame) -> DataFrame:
        aggregates = (F.max(column).alias(column) for column in ("_sent", "reason"))
        merged = df.groupBy(*id_columns, "_turn").agg(*aggregates)
        return merged.filter(
            F.col("_sent") & (is_rejected | F.col("_turn").isNotNull())
        )

    reasons = warehouse.read(feed_quarantine(star)).select(*id_columns, "reason")
    combined = union_all(
        [feed.select(*id_columns, F.lit(True).alias("_sent")), reasons]
    )
    rows = _with_load_order(warehouse, combined, how="left")
    is_hot = is_hot_key(combined, [key])
    # To limit skew, only a hot key's loaded rows (at most one per batch) are repartitioned by key.
    hot_rows = materialize(deduplicate_processed_rows(rows.filter(is_hot)))
    deduplicated = deduplicate_processed_rows(
        rows.filter(~is_hot).unionByName(hot_rows.filter(~is_rejected)).repartition(key)
    )

    latest_load_order = F.max(F.when(~is_rejected, F.col("_turn"))).over(
        Window.partitionBy(key)
    )
    status = F.when(F.col("_turn") == latest_load_order, "current").otherwise(
        "superseded"
    )
    outcomes = deduplicated.select(
        key, F.coalesce("reason", status).alias("outcome"), *id_columns[1:]
    )
    facts = warehouse.read(star.fact.table).withColumnRenamed(key, "_booked")
    with_facts = outcomes.join(
        facts, F.expr(f"{key} = _booked AND outcome = 'current'"), "left"
    )
    rejected_hot_rows = hot_rows.filter(is_rejected).select(
        *id_columns, F.col("reason").alias("outcome")
    )
    return union_all([with_facts.drop("_booked"), rejected_hot_rows])


def store_fact_history(warehouse: Warehouse, feed: DataFrame) -> Warehouse:
    """Write ``fact_history`` for a warehouse that was loaded from the feed.

    The audit log identifies which batches changed a fact and when. The feed supplies the values.
    """
    star, fact = warehouse.star, warehouse.star.fact
    entries = warehouse.read(BATCH_AUDIT).filter(F.col("table_name") == fact.audit_name)
    change_times = entries.select(
        BATCH_ID, "row_data", "audit_seq", F.col("audit_time").alias("valid_from")
    )
    # A fact has at most one revision per batch, which bounds the window partition size.
    revision_window = Window.partitionBy(fact.key).orderBy("audit_seq")
    with temporary_scratch(warehouse.spark):
        images = screen_images_for_reuse(feed, star.stage)
        revisions = resolve_batches(
            images,
            warehouse.members(),
            star,
            _resolve_fact_keys(change_times, images, fact),
        )
        history = revisions.withColumns(
            {
                "revision": F.row_number().over(revision_window),
                "next_batch_id": F.lead(BATCH_ID).over(revision_window),
                "valid_to": F.lead("valid_from").over(revision_window),
            }
        )
        return warehouse.commit(warehouse.replaced(fact_history(star), history))


def undo_batches(warehouse: Warehouse, feed: DataFrame, count: int) -> Warehouse:
    """Roll back the ``count`` most recently loaded batches with a compensating load.

    The audit log identifies the affected rows. Inserted rows are deleted, and overwritten rows are
    restored from the feed's earlier batches. The rolled-back batches are removed from the audit log
    and the quarantine and become pending again. Their surrogate keys are never reused.

    Raises ``ConstraintViolation`` if any other change was logged after these batches began, or if
    the feed has no earlier image of an overwritten row.
    """
    if not 0 <= count <= BATCHES_PER_COMMIT:
        raise ValueError(f"up to {BATCHES_PER_COMMIT} batches can be undone at a time")
    spark, star = warehouse.spark, warehouse.star
    latest_batches = warehouse.read(LOADED_BATCHES).orderBy(
        F.desc("warehouse_version"), F.desc(BATCH_ID)
    )
    in_rollback = F.coalesce(
        F.col(BATCH_ID).isin([row[BATCH_ID] for row in latest_batches.take(count)]),
        F.lit(False),
    )
    audit_log = warehouse.read(BATCH_AUDIT)
    entries = audit_log.filter(
        F.col("audit_seq")
        >= audit_log.filter(in_rollback).agg(F.min("audit_seq")).first()[0]
    )
    assert_no_violations(
        entries.filter(~in_rollback), "other changes were made on top of these batches"
    )

    def delete_batch_rows(table: Table) -> TableChanges:
        affected = warehouse.read(table, with_file=True).filter(in_rollback)
        return warehouse.rewritten(table, affected, lambda df: df.filter(~in_rollback))

    with temporary_scratch(spark):
        images = screen_images_for_reuse(feed.filter(~in_rollback), star.stage)
        earlier = _with_load_order(warehouse, images).withColumn(
            BATCH_ID, F.col("_turn")
        )
        batch_tables = (
            BATCH_AUDIT,
            LOADED_BATCHES,
            SEEN_ROWS,
            UNREADABLE_RECORDS,
            feed_quarantine(star),
        )
        edits = run_concurrently(
            spark,
            partial(
                _roll_back_facts, warehouse, entries, earlier, feed.filter(in_rollback)
            ),
            *(
                partial(_roll_back_members, warehouse, entries, earlier, dimension)
                for dimension in star.dimensions
            ),
            *(partial(delete_batch_rows, table) for table in batch_tables),
        )
    return warehouse.commit(*edits, {fact_history(star).name: []})


def _resolve_fact_keys(entries: DataFrame, images: DataFrame, fact: Fact) -> DataFrame:
    """Replace each audit entry's payload with its fact key. Integer keys are parsed directly."""
    if fact.table[fact.key].type == "bigint":
        keyed = entries.withColumn(
            fact.key, parse_xml_integer(fact.audit_tag, "row_data")
        )
    else:
        key_lookup = images.select(
            BATCH_ID, fact.key, audit.build_payload(fact).alias("row_data")
        )
        keyed = entries.join(key_lookup, [BATCH_ID, "row_data"])
    return keyed.drop("row_data")


def _with_load_order(
    warehouse: Warehouse, df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join rows to the loaded batches to add ``_turn``, a sort key for load order."""
    load_order = F.struct("warehouse_version", BATCH_ID).alias("_turn")
    batches = warehouse.read(LOADED_BATCHES).select(BATCH_ID, load_order)
    return salted_lookup(
        df, batches, BATCH_ID, how=how, keys_from=df, spread_by="feed_seq"
    )


def _get_affected_keys(
    entries: DataFrame, audit_name: str, key_column: str
) -> DataFrame:
    table_entries = entries.filter(F.col("table_name") == audit_name)
    return table_entries.groupBy(key_column).agg(
        F.max(audit.is_insert_entry()).alias("_inserted")
    )


def _roll_back_members(
    warehouse: Warehouse, entries: DataFrame, earlier: DataFrame, dimension: Dimension
) -> TableChanges:
    affected_keys = _get_affected_keys(entries, dimension.audit_name, "row_key")
    existing = warehouse.read(dimension.table, with_file=True)
    affected = materialize(
        existing.join(affected_keys, F.col(dimension.key) == F.col("row_key"))
    )
    rule = dimension_merge_rule(dimension)
    natural_id = dimension.natural_id
    if natural_id not in rule.folded:
        overwritten_ids = affected.filter("NOT _inserted").select(
            F.col(natural_id).alias("_id")
        )
        with_ids = earlier.withColumn("_id", staged_value(dimension, natural_id))
        earlier = prefilter_by_keys(with_ids, overwritten_ids, "_id")
    restored = _restore_previous_values(
        affected, build_member_images(earlier, dimension), dimension.table, rule
    )
    return _rewrite_restored_rows(
        warehouse,
        dimension.table,
        affected,
        with_derived_attributes(restored, dimension),
    )


def _roll_back_facts(
    warehouse: Warehouse, entries: DataFrame, earlier: DataFrame, undone: DataFrame
) -> TableChanges:
    star, fact = warehouse.star, warehouse.star.fact
    existing = prefilter_by_keys(
        warehouse.read(fact.table, with_file=True), undone, fact.key, clustered=True
    )
    affected_keys = _get_affected_keys(entries, fact.audit_name, "row_data")
    with_payload = existing.withColumn("row_data", audit.build_payload(fact))
    affected = materialize(affected_keys.join(with_payload, "row_data", "left"))
    assert_no_violations(
        affected.filter(F.col(FILE).isNull()).select("row_data"),
        "the feed lacks rows to be undone",
    )
    overwritten_keys = affected.filter("NOT _inserted").select(fact.key)
    source_rows = prefilter_by_keys(earlier, overwritten_keys, fact.key).join(
        overwritten_keys, fact.key, "semi"
    )
    images = resolve(materialize(source_rows), warehouse.members(), star)
    restored = _restore_previous_values(
        affected, images, fact.table, fact_merge_rule(star)
    )
    return _rewrite_restored_rows(warehouse, fact.table, affected, restored)


def _restore_previous_values(
    affected: DataFrame, images: DataFrame, table: Table, rule: MergeRule
) -> DataFrame:
    """Return the overwritten rows in ``affected``, restored from the earlier ``images``."""
    before = classify(empty(affected.sparkSession, table), images, rule).alias("before")
    overwritten = affected.filter("NOT _inserted").alias("stored")
    columns = (
        f"{'before' if c in rule.overwrite else 'stored'}.{c}" for c in table.columns
    )
    joined = overwritten.join(before, F.expr(rule.same_row("stored", "before")), "left")
    restored = materialize(joined.select(*columns, "is_new"))
    assert_no_violations(
        restored.filter("is_new IS NULL"),
        f"the feed has no earlier image for {table.name}",
    )
    return restored


def _rewrite_restored_rows(
    warehouse: Warehouse, table: Table, affected: DataFrame, restored: DataFrame
) -> TableChanges:
    def rewrite(existing: DataFrame) -> DataFrame:
        unaffected = lookup(
            existing, affected.select(table.key), table.key, how="left_anti"
        )
        return unaffected.unionByName(conform_to_schema(restored, table))

    return warehouse.rewritten(table, affected, rewrite)
