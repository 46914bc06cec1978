"""Individual load steps, each runnable as a standalone job for debugging a load's results.

The steps use the same operators as the full load. A step is read-only unless it takes
``output_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.jobs.common import deep_copy_warehouse, create_warehouse, clone_warehouse
from starloom.model.orders import (
    CHANGE_FEED,
    CUSTOMER,
    DATE,
    DIM_CUSTOMER,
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
from starloom.model.specs import CHANGE_AUDIT, Dimension, Table
from starloom.operators import audit, constraints, dimensions
from starloom.operators.changes import classify, outcome
from starloom.operators.facts import lookup_keys, resolve
from starloom.operators.shapes import fill_defaults, union_all
from starloom.plans.backlog import load_feed
from starloom.plans.dry_run import DryRun
from starloom.plans.load import apply_changes, process_stage
from starloom.plans.staging import stage_entries
from starloom.plans.views import star_report_rows
from starloom.plans.warehouse import key_watermark_name
from starloom.sources.tables import open_tables, read_table, read_tables

_ENTRY_COLUMNS = ("change_type", "table_name", "row_key", "row_data")


def warehouse_init(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize a warehouse from existing tables; return their row counts and key watermarks."""
    warehouse = clone_warehouse(spark, data_dir, output_dir)
    return union_all(
        warehouse.read(table).agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(warehouse.marks.get(key_watermark_name(table)))
            .cast("bigint")
            .alias("last_key"),
        )
        for table in ORDER_STAR.tables
    )


def seed_unknown_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy product dimension with the unknown member added if it is missing."""
    return dimensions.with_unknown_member(
        read_table(spark, data_dir, LEGACY_PRODUCT), PRODUCT
    )


def table_write_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Back up the six tables with a deep copy, and read the fact table from the backup."""
    return deep_copy_warehouse(spark, data_dir, output_dir).read(FACT_ORDER)


def stage_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append manual order entries to the pending change set and return the full staging table."""
    entries = read_table(spark, data_dir, ORDER_ENTRIES)
    return stage_entries(clone_warehouse(spark, data_dir, output_dir), entries).read(
        STAGE
    )


def stage_clear(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a load and return row counts before and after, including the truncated staging table."""
    load = process_stage(clone_warehouse(spark, data_dir, output_dir))
    snapshots = {"rows_before": load.before, "rows_after": load.after}

    def count_rows(table: Table) -> DataFrame:
        dfs = (
            snapshot.read(table).select(F.lit(1).alias(name))
            for name, snapshot in snapshots.items()
        )
        counts = (F.count(name).alias(name) for name in snapshots)
        return union_all(dfs).agg(F.lit(table.name).alias("table_name"), *counts)

    return union_all(map(count_rows, ORDER_STAR.tables))


def fact_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy facts with missing dimension keys defaulted to the unknown member."""
    return fill_defaults(read_table(spark, data_dir, LEGACY_FACT), FACT_ORDER)


def project_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each staged order's customer columns, renamed to match the dimension schema."""
    return dimensions.project_attributes(
        read_table(spark, data_dir, STAGE), CUSTOMER, "order_number"
    )


def filter_known_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the customer columns of staged orders that have a customer id."""
    return dimensions.project_identified_rows(
        read_table(spark, data_dir, STAGE), CUSTOMER, "order_number"
    )


def dedup_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staged rows by customer version, keeping the minimum name, city and state."""
    return dimensions.build_member_images(read_table(spark, data_dir, STAGE), CUSTOMER)


def dedup_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staged rows by product version, keeping the minimum description."""
    return dimensions.build_member_images(read_table(spark, data_dir, STAGE), PRODUCT)


def distinct_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct staged order dates with their calendar attributes."""
    dates = dimensions.build_member_images(read_table(spark, data_dir, STAGE), DATE)
    return dimensions.with_derived_attributes(dates, DATE)


def null_safe_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored customer versions that match staged rows, using a null-safe join on address."""
    return _join_stored_customers(spark, data_dir).select("stored.*")


def detect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether the staged name, city or state differs for each matched customer version."""
    is_changed = F.expr(
        dimensions.dimension_merge_rule(CUSTOMER).is_update("stored", "offer")
    )
    matched = _join_stored_customers(spark, data_dir)
    return matched.select("customer_key", is_changed.alias("is_changed"))


def _join_stored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    staged, members = read_tables(spark, data_dir, STAGE, DIM_CUSTOMER)
    join_condition = dimensions.dimension_merge_rule(CUSTOMER).same_row(
        "offer", "stored"
    )
    source_df = dimensions.build_member_images(staged, CUSTOMER).alias("offer")
    return source_df.join(members.alias("stored"), F.expr(join_condition))


def classify_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each staged customer version as an insert, an update or unchanged."""
    staged, members = read_tables(spark, data_dir, STAGE, DIM_CUSTOMER)
    source_df = dimensions.build_member_images(staged, CUSTOMER)
    classified = classify(members, source_df, dimensions.dimension_merge_rule(CUSTOMER))
    return classified.select(*DIM_CUSTOMER.columns, outcome().alias("outcome"))


def scd2_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 inserts for new customers and new addresses, with surrogate keys."""
    return _get_inserted_members(spark, data_dir, CUSTOMER)


def scd2_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 inserts for new products and new prices, with surrogate keys."""
    return _get_inserted_members(spark, data_dir, PRODUCT)


def _get_inserted_members(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    changes = DryRun(open_tables(spark, data_dir)).changes(dimension)
    return changes.filter("is_new").select(*dimension.table.columns)


def scd1_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 1 updates to the customer dimension, with their new values."""
    return _get_updated_members(spark, data_dir, CUSTOMER)


def scd1_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 1 updates to the product dimension, with their new descriptions."""
    return _get_updated_members(spark, data_dir, PRODUCT)


def _get_updated_members(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    staged, members = read_tables(spark, data_dir, STAGE, dimension.table)
    changes = dimensions.member_changes(members, staged, dimension)
    return changes.filter(~F.col("is_new")).select(*dimension.table.columns)


def lookup_customer_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each staged order's customer key in the existing dimension; null if unmatched."""
    return _lookup_stored_keys(spark, data_dir, CUSTOMER)


def lookup_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each staged order's date key in the existing dimension; null if unmatched."""
    return _lookup_stored_keys(spark, data_dir, DATE)


def lookup_product_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each staged order's product key in the existing dimension; null if unmatched."""
    return _lookup_stored_keys(spark, data_dir, PRODUCT)


def _lookup_stored_keys(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    staged, members = read_tables(spark, data_dir, STAGE, dimension.table)
    keys_df = lookup_keys(staged, {dimension.key: members}, [dimension], "order_number")
    return keys_df.select("order_number", dimension.key)


def resolve_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert staged orders to fact rows, with the surrogate keys that a load would assign."""
    tables = open_tables(spark, data_dir)
    return resolve(tables.read(STAGE), DryRun(tables).members(), ORDER_STAR)


def fact_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows that a load would insert for new orders."""
    changes = DryRun(open_tables(spark, data_dir)).changes(ORDERS)
    return changes.filter("is_new").select(*FACT_ORDER.columns)


def fact_restate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows that a load would update because their keys, time or amount changed."""
    changes = DryRun(open_tables(spark, data_dir)).changes(ORDERS)
    return changes.filter(~F.col("is_new")).select(*FACT_ORDER.columns)


def audit_dimension_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit entries that a load would write for dimension changes."""
    entries = DryRun(open_tables(spark, data_dir)).entries(*ORDER_STAR.dimensions)
    return union_all(entries).select(*_ENTRY_COLUMNS)


def audit_fact_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit entries that a load would write for fact changes."""
    (entries,) = DryRun(open_tables(spark, data_dir)).entries(ORDERS)
    return entries.select(*_ENTRY_COLUMNS)


def audit_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all audit entries for a load, with the sequence numbers they would be assigned."""
    dry_run = DryRun(open_tables(spark, data_dir))
    entries = dry_run.entries(*ORDER_STAR.targets)
    sequenced = audit.sequence_entries(
        entries, after=dry_run.warehouse.last_key(CHANGE_AUDIT)
    )
    return sequenced.rows.select("audit_seq", *_ENTRY_COLUMNS)


def load_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the feed's batches into a new warehouse and return the fact table, including keys."""
    feed = read_table(spark, data_dir, CHANGE_FEED)
    return load_feed(create_warehouse(spark, output_dir), feed).read(FACT_ORDER)


def retry_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the staged changes twice and count audit entries per attempt; the retry logs none."""
    first_load = process_stage(clone_warehouse(spark, data_dir, output_dir))
    retry_load = apply_changes(first_load.after, first_load.staged)
    return union_all(
        load.audit_entries().agg(
            F.lit(attempt).alias("attempt"), F.count("*").alias("logged")
        )
        for attempt, load in enumerate((first_load, retry_load), start=1)
    )


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the facts to their three dimensions, giving the star report without the sort cost."""
    return star_report_rows(open_tables(spark, data_dir))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate order numbers within each feed batch."""
    feed = read_table(spark, data_dir, CHANGE_FEED)
    feed_keys = feed.select("batch_id", "order_number", "feed_seq").distinct()
    return constraints.key_violations(feed_keys, "batch_id", "order_number")


def check_scd_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customer versions in the legacy mart."""
    return constraints.find_duplicate_versions(
        read_table(spark, data_dir, LEGACY_CUSTOMER), CUSTOMER
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find legacy fact rows with a null in a required column."""
    facts = read_table(spark, data_dir, LEGACY_FACT)
    return facts.filter(constraints.has_any_null(LEGACY_FACT.required_columns))


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed values that exceed the staging table's column length limits."""
    feed = read_table(spark, data_dir, CHANGE_FEED)
    return constraints.domain_violations(feed, STAGE, "feed_seq").distinct()
