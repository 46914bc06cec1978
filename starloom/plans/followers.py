"""Tables derived from the order warehouse: a monthly summary, a flat export and the audit log.

Each is stored in its own directory and records which warehouse state it reflects. The summary and
the export are refreshed incrementally from the next load's changes. They are rebuilt in full if a
load was missed and left unchanged if the load was already applied, so refreshes are idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.errors import CommitConflict
from starloom.functions.compare import any_of, is_distinct_from
from starloom.functions.money import total
from starloom.functions.times import month_start
from starloom.model.orders import CUSTOMER, DIM_CUSTOMER, FACT_ORDER, ORDERS, PRODUCT
from starloom.model.specs import (
    CHANGE_AUDIT,
    MONEY_TYPE,
    MONEY_TOTAL_TYPE,
    Table,
    plain_table,
)
from starloom.operators.facts import join_members
from starloom.operators.summaries import apply_deltas, to_signed_deltas, signed_value
from starloom.plans.load import Load
from starloom.plans.views import join_order_dimensions, star_report_rows
from starloom.plans.warehouse import GENERATION, Warehouse, key_watermark_name
from starloom.runtime import materialize
from starloom.sources import files
from starloom.sources.snapshots import TableChanges, Snapshot

MONTHLY_REVENUE = plain_table(
    "monthly_revenue",
    order_month="date",
    state_province="string",
    orders="bigint",
    revenue=MONEY_TOTAL_TYPE,
)

STAR_EXPORT = plain_table(
    "star_export",
    calendar_year="int",
    month_name="string",
    datetime_utc="timestamp_ntz",
    order_number="bigint",
    order_amount=MONEY_TYPE,
    full_name="string",
    address_line1="string",
    city="string",
    state_province="string",
    postal_code="string",
    product_id="bigint",
    description="string",
    product_price=MONEY_TYPE,
)

# Orders changed by the latest incremental export refresh. Empty after a full export.
EXPORT_CHANGES = plain_table(
    "export_changes",
    order_number="bigint",
    outcome="string",
    old_month="date",
    new_month="date",
)


def summarize_revenue(store: Snapshot, warehouse: Warehouse) -> Snapshot:
    """Write order counts and revenue by month and the customer version's ``state_province``."""
    summary = (
        join_order_dimensions(warehouse, CUSTOMER)
        .groupBy(month_start("datetime_utc").alias("order_month"), "state_province")
        .agg(F.count("*").alias("orders"), total("amount").alias("revenue"))
    )
    return _publish(
        store, MONTHLY_REVENUE, warehouse, store.replaced(MONTHLY_REVENUE, summary)
    )


def refresh_revenue(store: Snapshot, load: Load) -> Snapshot:
    """Incrementally refresh the summary from a load's deltas, dropping groups that become empty."""
    published_version = _get_published_version(store, MONTHLY_REVENUE)
    if published_version == load.after.fingerprint:
        return store
    if published_version != load.before.fingerprint:
        return summarize_revenue(store, load.after)
    fact_deltas = _restatement_deltas(load).unionByName(_state_overwrite_deltas(load))
    deltas = fact_deltas.select(
        month_start("datetime_utc").alias("order_month"),
        "state_province",
        F.col("sign").alias("orders"),
        signed_value("amount").alias("revenue"),
    )
    group_columns = ["order_month", "state_province"]
    summary = apply_deltas(store.read(MONTHLY_REVENUE), deltas, group_columns, "orders")
    return _publish(
        store, MONTHLY_REVENUE, load.after, store.replaced(MONTHLY_REVENUE, summary)
    )


def export_star(store: Snapshot, warehouse: Warehouse) -> Snapshot:
    """Write the star report partitioned by order month, with one partition for undated orders."""
    truncated = store.preview({STAR_EXPORT.name: [], EXPORT_CHANGES.name: []})
    return _publish(
        truncated,
        STAR_EXPORT,
        warehouse,
        _append_month_partitions(truncated, star_report_rows(warehouse)),
    )


def refresh_export(store: Snapshot, load: Load) -> Snapshot:
    """Refresh the export, rewriting only the old and new month partitions of affected orders."""
    published_version = _get_published_version(store, STAR_EXPORT)
    if published_version == load.after.fingerprint:
        return store
    if published_version != load.before.fingerprint:
        return export_star(store, load.after)
    changelog_edit = store.replaced(EXPORT_CHANGES, affected_orders(load))
    affected = store.preview(changelog_edit).read(EXPORT_CHANGES)
    old_month = F.when(F.col("outcome") != "added", _month_label("old_month"))
    affected_months = affected.select(
        F.explode(F.array(old_month, _month_label("new_month"))).alias("month")
    )
    months = [row.month for row in affected_months.dropna().distinct().collect()]
    pruned_store = store.without_folders(
        STAR_EXPORT, {f"order_month={month}" for month in months}
    )
    report_rows = star_report_rows(load.after).filter(
        _month_label("datetime_utc").isin(months)
    )
    return _publish(
        store,
        STAR_EXPORT,
        load.after,
        changelog_edit,
        _append_month_partitions(pruned_store, report_rows),
    )


def publish_audit(store: Snapshot, warehouse: Warehouse) -> Snapshot:
    """Add the new audit entries to ``change_audit.parquet`` in the store, for streams to follow.

    A file stream on the warehouse's own folders would also see the entries of loads that failed.
    """
    path = f"{store.root}/{CHANGE_AUDIT.name}.parquet"
    if store.marks.get(GENERATION, warehouse.generation) != warehouse.generation:
        raise CommitConflict(
            f"{store.root} holds the log from before a reset; use a new folder"
        )
    watermark = store.marks.get(key_watermark_name(CHANGE_AUDIT))
    is_new = F.lit(True) if watermark is None else F.col("audit_seq") > watermark
    entries = warehouse.read(CHANGE_AUDIT).filter(is_new)
    if files.exists(store.spark, path):
        # Skip entries already written by an attempt that failed before committing.
        existing = (
            store.spark.read.schema(CHANGE_AUDIT.ddl).parquet(path).filter(is_new)
        )
        entries = entries.join(existing, "audit_seq", "left_anti")
    entries.write.mode("append").parquet(path)
    new_watermark = warehouse.last_key(CHANGE_AUDIT)
    return store.commit(
        marks={
            key_watermark_name(CHANGE_AUDIT): new_watermark,
            GENERATION: warehouse.generation,
        }
    )


def affected_orders(load: Load) -> DataFrame:
    """Return the orders whose report row changed in a load, with their old and new months.

    ``outcome`` is ``added``, ``restated`` or ``relabelled``. A relabelled order is itself
    unchanged, but its customer or product was overwritten.
    """
    changed_orders = load.changes(ORDERS).select(
        "order_number",
        F.when(F.col("is_new"), "added").otherwise("restated").alias("outcome"),
        month_start("previous.datetime_utc").alias("old_month"),
        month_start("datetime_utc").alias("new_month"),
    )
    flags_by_key = {}
    for dimension in (CUSTOMER, PRODUCT):
        overwritten = load.changes(dimension).filter(~F.col("is_new"))
        flags = overwritten.select(dimension.key, F.lit(True).alias(dimension.name))
        flags_by_key[dimension.key] = materialize(flags)
    facts = join_members(load.before.read(FACT_ORDER), flags_by_key, "order_number")
    relabelled = (
        facts.filter(any_of(F.col(dimension.name) for dimension in (CUSTOMER, PRODUCT)))
        .join(changed_orders, "order_number", "left_anti")
        .select(
            "order_number",
            F.lit("relabelled").alias("outcome"),
            month_start("datetime_utc").alias("old_month"),
            month_start("datetime_utc").alias("new_month"),
        )
    )
    return changed_orders.unionByName(relabelled)


def _restatement_deltas(load: Load) -> DataFrame:
    """Add each changed fact and subtract its before-image, using post-load ``state_province``."""
    columns = "customer_key", "datetime_utc", "amount"
    deltas = to_signed_deltas(load.changes(ORDERS), *columns, keep=["order_number"])
    customer_states = load.after.read(DIM_CUSTOMER).select(
        "customer_key", "state_province"
    )
    return join_members(deltas, {"customer_key": customer_states}, "order_number")


def _state_overwrite_deltas(load: Load) -> DataFrame:
    """Return deltas that move existing facts to their customer's updated ``state_province``."""
    state_changed = ~F.col("is_new") & is_distinct_from(
        F.col("previous.state_province"), F.col("state_province")
    )
    state_deltas = to_signed_deltas(
        load.changes(CUSTOMER).filter(state_changed),
        "state_province",
        keep=["customer_key"],
    )
    facts = load.before.read(FACT_ORDER)
    facts = facts.select("order_number", "customer_key", "datetime_utc", "amount")
    # Materialize the deltas so Spark knows they are small and can avoid shuffling the facts.
    return join_members(
        facts, {"customer_key": materialize(state_deltas)}, "order_number", "inner"
    )


def _month_label(time_column: str) -> Column:
    month = month_start(time_column).cast("string")
    return F.coalesce(F.left(month, F.length(month) - len("-01")), F.lit("undated"))


def _append_month_partitions(store: Snapshot, df: DataFrame) -> TableChanges:
    # Rebalancing coalesces a small month into one file and splits a large one across many tasks.
    rebalanced = df.withColumn("_month", month_start("datetime_utc")).hint(
        "rebalance", "_month"
    )
    return store.appended(
        STAR_EXPORT, rebalanced, order_month=_month_label("datetime_utc")
    )


def _get_published_version(store: Snapshot, table: Table) -> int | None:
    return store.marks.get(f"warehouse_shown_by_{table.name}")


def _publish(
    store: Snapshot, table: Table, warehouse: Warehouse, *edits: TableChanges
) -> Snapshot:
    marks = {f"warehouse_shown_by_{table.name}": warehouse.fingerprint}
    return store.commit(*edits, marks=marks)
