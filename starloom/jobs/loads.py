"""End-to-end jobs that load each source type into a persisted warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.jobs.common import (
    deep_copy_warehouse,
    create_warehouse,
    resolve_output_path,
    clone_warehouse,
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
    PRODUCT,
    STAGE,
)
from starloom.model.specs import Table
from starloom.operators.constraints import null_counts
from starloom.operators.dimensions import staged_value, with_unknown_member
from starloom.operators.joins import prefilter_by_keys
from starloom.operators.shapes import union_all
from starloom.plans.backlog import load_feed, load_landed
from starloom.plans.imports import consolidate_mart, insert_facts
from starloom.plans.load import process_stage
from starloom.plans.staging import stage_entries, stage_rows, staged_entries
from starloom.plans.views import (
    REPORT_ORDER,
    order_details,
    join_order_dimensions,
    product_version_sales,
    star_report_rows,
)
from starloom.plans.warehouse import Warehouse
from starloom.runtime import run_concurrently
from starloom.sources.normalized import flatten_orders
from starloom.sources.snapshots import Snapshot
from starloom.sources.tables import open_tables, read_table, read_tables


def build_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create a warehouse, load the full change feed into it and return the star report.

    Reads the feed from ``data_dir`` and writes the warehouse to ``output_dir``. Rows rejected
    during staging are written to the warehouse's ``feed_quarantine`` table.
    """
    feed = read_table(spark, data_dir, CHANGE_FEED)
    warehouse = load_feed(create_warehouse(spark, output_dir), feed)
    return star_report_rows(warehouse).orderBy(*REPORT_ORDER)


def warehouse_reset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy a warehouse, reinitialize the copy and return statistics for each stored column.

    The result shows that the six tables keep their schemas, each dimension contains only its
    unknown member, and the other tables are empty.
    """
    before = deep_copy_warehouse(spark, data_dir, output_dir)
    after = Warehouse.create(spark, before.root)
    tasks = (
        partial(_describe_reset, before, after, table) for table in ORDER_STAR.tables
    )
    return union_all(run_concurrently(spark, *tasks))


def _describe_reset(before: Snapshot, after: Snapshot, table: Table) -> DataFrame:
    # Read without the declared schema so the result reflects the actual Parquet schema.
    stored_df = after.spark.read.parquet(*after.paths(table))
    position = F.array_position(F.lit(stored_df.columns), F.col("column_name"))
    return null_counts(stored_df, stored_df.columns).select(
        F.lit(table.name).alias("table_name"),
        "column_name",
        position.cast("int").alias("column_position"),
        F.lit(before.read(table).count()).cast("bigint").alias("rows_before"),
        F.col("row_count").alias("rows_after"),
        (F.col("row_count") - F.col("null_rows")).alias("filled_after"),
    )


def stage_order_entries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse manually entered orders into a valid change set and return the staged rows.

    Entries that fail type conversion, exceed a length limit, have no order number or duplicate an
    earlier entry's order number are written to ``entry_quarantine`` as raw text.
    """
    entries = read_table(spark, data_dir, ORDER_ENTRIES)
    warehouse = stage_entries(create_warehouse(spark, output_dir), entries)
    key_col, *other_cols = STAGE.columns
    return warehouse.read(staged_entries(ORDER_STAR)).select(
        key_col, "entry_id", *other_cols
    )


def process_change_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the staged change set and return all orders as stored after the load."""
    return order_details(
        process_stage(clone_warehouse(spark, data_dir, output_dir)).after
    )


def load_order_entries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage manually entered orders, load them into the warehouse and return all orders."""
    warehouse = clone_warehouse(spark, data_dir, output_dir, without=[STAGE])
    staged = stage_entries(warehouse, read_table(spark, data_dir, ORDER_ENTRIES))
    return join_order_dimensions(process_stage(staged).after, CUSTOMER, PRODUCT).select(
        "order_number", "datetime_utc", "amount", "customer_id", "product_id", "price"
    )


def load_feed_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load pending change feed batches into an existing warehouse and return all orders."""
    warehouse = clone_warehouse(spark, data_dir, output_dir, without=[STAGE])
    return order_details(load_feed(warehouse, read_table(spark, data_dir, CHANGE_FEED)))


def load_landed_files(
    spark: SparkSession, landing_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new CSV batch directories from ``landing_dir`` and return sales by product version.

    The warehouse in ``output_dir`` is created on first use, so the job can run on a schedule.
    """
    warehouse = Warehouse.open_or_create(spark, resolve_output_path(spark, output_dir))
    return product_version_sales(load_landed(warehouse, landing_dir))


def load_from_normalized_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Denormalize an order database into one change set and load it into a new star schema.

    String length checks are skipped because the database is the system of record.
    """
    orders = flatten_orders(open_tables(spark, data_dir))
    staged = stage_rows(create_warehouse(spark, output_dir), orders, check_widths=False)
    return join_order_dimensions(
        process_stage(staged).after, CUSTOMER, PRODUCT, DATE
    ).select(
        "order_number",
        "datetime_utc",
        "calendar_year",
        "month_name",
        F.col("amount").alias("order_amount"),
        "customer_id",
        "full_name",
        "city",
        "state_province",
        "product_id",
        "description",
        F.col("price").alias("product_price"),
    )


def insert_facts_with_defaults(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert legacy mart facts into a fact table with constraints, preserving the mart's keys.

    Null foreign keys default to the unknown member, which is added to dimensions that lack it.
    Returns the stored facts. Rejected rows are written to ``fact_quarantine``.
    """
    mart = open_tables(spark, data_dir)
    warehouse = create_warehouse(spark, output_dir)
    dim_sources = (
        (CUSTOMER, LEGACY_CUSTOMER),
        (DATE, DIM_DATE),
        (PRODUCT, LEGACY_PRODUCT),
    )
    copy_tasks = (
        partial(
            warehouse.replaced, dim.table, with_unknown_member(mart.read(source), dim)
        )
        for dim, source in dim_sources
    )
    with_dims = warehouse.preview(*run_concurrently(spark, *copy_tasks))
    load = insert_facts(
        with_dims.commit(marks=with_dims.keys_in_use()), mart.read(LEGACY_FACT)
    )
    return load.after.read(FACT_ORDER)


def consolidate_legacy_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the legacy mart into the warehouse and return the inserted orders.

    Each ``known_`` column holds the version's existing surrogate key in the warehouse, or null if
    the member was added from the mart. Skipped facts are written to ``fact_quarantine``.
    """
    mart = read_tables(spark, data_dir, LEGACY_FACT, LEGACY_CUSTOMER, LEGACY_PRODUCT)
    load = consolidate_mart(
        clone_warehouse(spark, data_dir, output_dir, without=[STAGE]), *mart
    )
    facts = prefilter_by_keys(
        load.after.read(FACT_ORDER), load.staged, "order_number", clustered=True
    )
    return facts.join(load.staged, "order_number").select(
        "order_number",
        "datetime_utc",
        "amount",
        *(
            staged_value(dim, c).alias(c)
            for dim in (CUSTOMER, PRODUCT)
            for c in dim.version
        ),
        load.known_key(CUSTOMER).alias("known_customer_key"),
        load.known_key(PRODUCT).alias("known_product_key"),
    )
