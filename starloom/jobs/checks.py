"""Data quality checks for constraint violations in warehouse inputs and stored tables."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.errors import AdoptionRefused
from starloom.functions.text import parse_xml_integer
from starloom.functions.times import month_start
from starloom.jobs.common import (
    VERSION_COLUMNS,
    order_revenue_aggs,
    resolve_output_path,
    open_output_store,
    with_natural_id,
)
from starloom.model.orders import (
    CHANGE_FEED,
    CUSTOMER,
    DATE,
    DIM_DATE,
    FACT_ORDER,
    LEGACY_CUSTOMER,
    LEGACY_FACT,
    LEGACY_PRODUCT,
    ORDER_ENTRIES,
    ORDER_STAR,
    ORDERS,
    PRODUCT,
    STAGE,
)
from starloom.model.side_tables import feed_quarantine
from starloom.model.specs import CHANGE_AUDIT, UNKNOWN_KEY, Dimension, Table
from starloom.operators import constraints
from starloom.operators.audit import is_insert_entry, is_update_entry
from starloom.operators.facts import join_members
from starloom.operators.joins import lookup
from starloom.operators.shapes import empty, explode_variants, union_all
from starloom.plans.adoption import adopt_strictly
from starloom.plans.backlog import screen_feed
from starloom.runtime import run_concurrently
from starloom.sources.snapshots import Snapshot
from starloom.sources.tables import open_tables, read_table


def quarantine_feed_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the feed against the staging constraints and return rejected rows with reasons.

    Writes the full rejected rows to ``feed_quarantine`` and valid rows to ``accepted_feed``.
    """
    feed_df = read_table(spark, data_dir, CHANGE_FEED)
    snapshot = screen_feed(open_output_store(spark, output_dir), feed_df, ORDER_STAR)
    return snapshot.read(feed_quarantine(ORDER_STAR)).select(
        "feed_seq", "batch_id", "order_number", "reason", "kept_seq", "deliveries"
    )


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys in the legacy mart.

    Distinguishes exact duplicates from conflicting rows.
    """
    tables = open_tables(spark, data_dir)
    return union_all(
        constraints.find_duplicate_keys(tables.read(table), table.key).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table in (LEGACY_CUSTOMER, LEGACY_PRODUCT, LEGACY_FACT)
    )


def check_version_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate dimension versions in the legacy mart, which would fan out fact joins."""
    tables = open_tables(spark, data_dir)
    duplicates_df = union_all(
        with_natural_id(
            constraints.find_duplicate_versions(tables.read(table), dim), dim
        ).withColumn("table_name", F.lit(table.name))
        for table, dim in ((LEGACY_CUSTOMER, CUSTOMER), (LEGACY_PRODUCT, PRODUCT))
    )
    return duplicates_df.select(
        "table_name", *VERSION_COLUMNS, "row_count", "distinct_keys", "lowest_key"
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find legacy mart facts that reference a missing customer, date or product."""
    tables = open_tables(spark, data_dir)
    dimension_dfs = {
        t.key: tables.read(t) for t in (LEGACY_CUSTOMER, DIM_DATE, LEGACY_PRODUCT)
    }
    checked_df = constraints.with_dangling_keys(tables.read(LEGACY_FACT), dimension_dfs)
    return (
        checked_df.select("order_number", F.inline("dangling"))
        .groupBy("order_number", "column_name", "missing_key")
        .agg(F.count("*").alias("fact_rows"))
    )


def check_required_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count nulls in the feed and legacy mart columns that the warehouse requires.

    Each table's invalid rows are written to ``<table>_incomplete``.
    """
    tables = open_tables(spark, data_dir)
    store = open_output_store(spark, output_dir)
    required = {CHANGE_FEED: STAGE.required_columns}
    required |= {
        t: t.required_columns for t in (LEGACY_CUSTOMER, LEGACY_PRODUCT, LEGACY_FACT)
    }
    write_tasks = (
        partial(
            store.replaced,
            replace(table, name=f"{table.name}_incomplete"),
            tables.read(table).filter(constraints.has_any_null(columns)),
        )
        for table, columns in required.items()
    )
    store.commit(*run_concurrently(spark, *write_tasks))
    return union_all(
        constraints.null_counts(tables.read(table), columns).select(
            F.lit(table.name).alias("table_name"),
            "*",
            (F.col("null_rows") == 0).alias("passed"),
        )
        for table, columns in required.items()
    )


def check_entry_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find manually entered values that exceed their column's length or fail type conversion."""
    entries_df = read_table(spark, data_dir, ORDER_ENTRIES)
    return constraints.domain_violations(entries_df, STAGE, "entry_id")


def verify_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of every constraint declared on the six warehouse tables.

    Loads enforce these constraints, but Parquet does not. Run this on externally produced tables.
    """
    counts_df = constraints.count_violations(
        ORDER_STAR, open_tables(spark, data_dir).read
    )
    return counts_df.withColumn("passed", F.col("violations") == 0)


def reconcile_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows without exactly one logged insert, and audit entries with no matching row.

    Audit entries and table rows are unioned and counted in a single aggregation to avoid joins.
    """
    tables = open_tables(spark, data_dir)
    is_fact = F.col("table_name") == ORDERS.audit_name
    row_id = F.when(is_fact, parse_xml_integer(ORDERS.audit_tag, "row_data")).otherwise(
        F.col("row_key")
    )
    audit_df = (
        tables.read(CHANGE_AUDIT)
        .filter(
            F.col("table_name").isin(
                [target.audit_name for target in ORDER_STAR.targets]
            )
        )
        .select("table_name", row_id.alias("row_id"), "change_type")
    )
    stored_dfs = (
        tables.read(target.table).select(
            F.lit(target.audit_name).alias("table_name"),
            F.col(target.key).alias("row_id"),
            F.lit(True).alias("stored"),
        )
        for target in ORDER_STAR.targets
    )
    inserts = F.count_if(is_insert_entry())
    updates = F.count_if(is_update_entry())
    problem = (
        F.when(F.col("row_id").isNull(), "unreadable")
        .when(F.count("stored") == 0, "row_missing")
        .when(
            (inserts == 0) & (is_fact | (F.col("row_id") != UNKNOWN_KEY)),
            "insert_not_logged",
        )
        .when(inserts > 1, "insert_logged_twice")
    )
    return (
        union_all([audit_df, *stored_dfs])
        .groupBy("table_name", "row_id")
        .agg(
            problem.alias("problem"), inserts.alias("inserts"), updates.alias("updates")
        )
        .dropna(subset="problem")
    )


def unused_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension members no longer referenced by any fact; loads never delete them.

    ``id_in_use`` distinguishes an outdated version from a customer or product with no orders.
    """
    tables = open_tables(spark, data_dir)

    def find_unused(dimension: Dimension) -> DataFrame:
        key = dimension.key
        natural_id = dimension.natural_id
        dim_df = tables.read(dimension.table)
        fact_keys_df = tables.read(FACT_ORDER).select(key).distinct()
        unused_df = lookup(
            dim_df.filter(F.col(key) != UNKNOWN_KEY), fact_keys_df, key, how="left_anti"
        )
        if dimension is DATE:
            unused_df = unused_df.withColumn("dimension", F.lit(dimension.name))
        else:
            used_ids_df = (
                lookup(dim_df, fact_keys_df, key, how="left_semi")
                .select(natural_id)
                .distinct()
            )
            unused_df = lookup(
                unused_df, used_ids_df.withColumn("id_in_use", F.lit(True)), natural_id
            )
            unused_df = with_natural_id(unused_df, dimension)
        return unused_df.withColumnRenamed(key, "member_key")

    combined_df = union_all(map(find_unused, ORDER_STAR.dimensions)).fillna(
        {"id_in_use": False}
    )
    return combined_df.select(
        "dimension", "member_key", "natural_id", "calendar_date", "id_in_use"
    )


def unknown_member_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly orders and revenue linked to unknown, missing or partial dimension members."""
    tables = open_tables(spark, data_dir)
    dimension_dfs, statuses = {}, []
    for dimension in (CUSTOMER, PRODUCT):
        key = dimension.key
        is_partial = f"{dimension.name}_is_partial"
        has_nulls = constraints.has_any_null(dimension.table.columns).alias(is_partial)
        dimension_dfs[key] = tables.read(dimension.table).select(key, has_nulls)
        status = (
            F.when(F.col(key) == UNKNOWN_KEY, "unknown")
            .when(F.col(is_partial).isNull(), "orphan")
            .when(F.col(is_partial), "partial")
            .otherwise("complete")
        )
        statuses.append({"dimension": F.lit(dimension.name), "status": status})
    month = month_start("datetime_utc").alias("order_month")
    exposure_df = (
        join_members(tables.read(FACT_ORDER), dimension_dfs, "order_number")
        .select(month, "amount", explode_variants(*statuses))
        .groupBy("order_month", "dimension", "status")
        .agg(*order_revenue_aggs())
    )
    window = Window.partitionBy("order_month", "dimension")
    return exposure_df.withColumn(
        "order_share", F.col("orders") / F.sum("orders").over(window)
    )


def adopt_tables_strictly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and import the current star schema and the legacy mart, and report on each table.

    A candidate that satisfies every constraint becomes a warehouse at ``<output_dir>/<candidate>``.
    Any violation rejects the entire candidate.
    """
    tables = open_tables(spark, data_dir)
    root = resolve_output_path(spark, output_dir)
    candidates = {
        "current": [target.table for target in ORDER_STAR.targets],
        "legacy": [LEGACY_CUSTOMER, DIM_DATE, LEGACY_PRODUCT, LEGACY_FACT],
    }
    tasks = (
        partial(_offer, tables, origins, root, name)
        for name, origins in candidates.items()
    )
    return union_all(run_concurrently(spark, *tasks))


def _offer(
    tables: Snapshot, origins: list[Table], root: str, candidate: str
) -> DataFrame:
    table_pairs = [
        (target.table, source) for target, source in zip(ORDER_STAR.targets, origins)
    ]
    snapshot = tables.preview(
        {table.name: tables.paths(source) for table, source in table_pairs}
    )
    try:
        warehouse, violation_counts = (
            adopt_strictly(snapshot, f"{root}/{candidate}"),
            {},
        )
    except AdoptionRefused as error:
        warehouse, violation_counts = None, error.offences

    def build_report(table: Table, source: Table) -> DataFrame:
        stored_df = warehouse.read(table) if warehouse else empty(tables.spark, table)
        dfs = [
            snapshot.read(table).selectExpr("1 AS offered"),
            stored_df.selectExpr("1 AS stored"),
        ]
        invalid_count = violation_counts.get(table.name, {}).get(
            AdoptionRefused.ANY_RULE, 0
        )
        return union_all(dfs).agg(
            F.lit(candidate).alias("candidate"),
            F.lit(source.name).alias("table_name"),
            F.count("offered").alias("offered_rows"),
            F.lit(invalid_count).cast("bigint").alias("offending_rows"),
            F.lit(warehouse is not None).alias("adopted"),
            F.count("stored").alias("stored_rows"),
        )

    return union_all(build_report(*pair) for pair in table_pairs)
