"""Recovery drills: fail or roll back a load on a copy of real data, rerun it, and report."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.jobs.common import create_warehouse, clone_warehouse
from starloom.model.orders import CHANGE_FEED, ORDER_STAR
from starloom.model.specs import BATCH_AUDIT
from starloom.operators.audit import is_insert_entry, is_update_entry
from starloom.operators.shapes import union_all
from starloom.plans.backlog import BATCHES_PER_COMMIT, load_feed
from starloom.plans.history import undo_batches
from starloom.plans.load import apply_changes, process_stage
from starloom.plans.views import order_details
from starloom.plans.warehouse import Warehouse
from starloom.sources.tables import read_table

logger = logging.getLogger(__name__)


class InjectedFailure(RuntimeError):
    """Raised by a recovery drill to simulate a load failure."""


def retry_failed_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fail a load between the dimension and fact merges, retry it, then replay the change set.

    Returns each table's insert and update counts across all attempts, and its final row count.
    These match a single successful load: the failure loses no data and the replay is idempotent.
    """
    initial = clone_warehouse(spark, data_dir, output_dir)

    def inject_failure(_draft: Warehouse) -> None:
        raise InjectedFailure("stopped before the fact merge")

    try:
        process_stage(initial, gate=inject_failure)
    except InjectedFailure as exc:
        logger.info("%s; retrying from storage", exc)
    retry_load = process_stage(Warehouse.open(spark, initial.root))
    final = apply_changes(retry_load.after, retry_load.staged).after

    audit_log = final.logged_since(initial)
    counts = []
    for target in ORDER_STAR.targets:
        entries = audit_log.filter(F.col("table_name") == target.audit_name).select(
            "change_type"
        )
        stored = final.read(target.table).select(F.lit(True).alias("stored"))
        name_col = F.lit(target.audit_name).alias("table_name")
        rows_after = F.count("stored").alias("rows_after")
        counts.append(
            union_all([entries, stored]).agg(name_col, *_audit_count_aggs(), rows_after)
        )
    return union_all(counts)


def resume_feed_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Commit up to half of the feed's batches, fail before the next commit, then resume the load.

    Returns insert and update counts per batch and table, which match an uninterrupted run.
    """
    feed = read_table(spark, data_dir, CHANGE_FEED)
    initial = create_warehouse(spark, output_dir)
    commit_size = min(
        max((feed.select("batch_id").distinct().count() + 1) // 2, 1),
        BATCHES_PER_COMMIT,
    )

    def fail_after_first_commit(draft: Warehouse) -> None:
        if draft.version > initial.version:
            raise InjectedFailure("stopped with batches pending")

    try:
        load_feed(
            initial, feed, batches_per_commit=commit_size, gate=fail_after_first_commit
        )
    except InjectedFailure as exc:
        logger.info("%s; restarting from storage", exc)
    final = load_feed(Warehouse.open(spark, initial.root), feed)
    return (
        final.read(BATCH_AUDIT)
        .groupBy("batch_id", "table_name")
        .agg(*_audit_count_aggs())
    )


def roll_back_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Load the feed, roll back its last ``batches`` batches, and reload them.

    Returns each order's values after the rollback and after the reload, and whether its final
    star report row matches the initial load.
    """
    feed = read_table(spark, data_dir, CHANGE_FEED)
    loaded = load_feed(create_warehouse(spark, output_dir), feed)
    rolled_back = undo_batches(loaded, feed, batches)
    snapshots = {
        "reloaded": load_feed(rolled_back, feed),
        "undone": rolled_back,
        "first": loaded,
    }
    comparison_df, *other_dfs = (
        order_details(snapshot).select("order_number", F.struct("*").alias(label))
        for label, snapshot in snapshots.items()
    )
    for other_df in other_dfs:
        comparison_df = comparison_df.join(other_df, "order_number", "left")
    output_cols = "datetime_utc", "amount", "customer_id", "full_name", "product_id"
    return comparison_df.selectExpr(
        "order_number",
        *(
            f"{label}.{c} AS {label}_{c}"
            for label in ("undone", "reloaded")
            for c in output_cols
        ),
        "reloaded <=> first AS matches_first_load",
    )


def _audit_count_aggs() -> tuple[Column, Column]:
    return F.count_if(is_insert_entry()).alias("inserted"), F.count_if(
        is_update_entry()
    ).alias("updated")
