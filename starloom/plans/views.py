"""Read-only views of the order star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.money import coalesce_zero, total
from starloom.model.orders import CUSTOMER, DATE, DIM_PRODUCT, FACT_ORDER, PRODUCT
from starloom.model.specs import BATCH_AUDIT, Dimension
from starloom.operators.audit import is_insert_entry, is_update_entry
from starloom.operators.facts import join_members
from starloom.runtime import fits_broadcast
from starloom.sources.snapshots import Snapshot

# Undated orders sort first. The order number breaks ties, so reports are deterministic.
REPORT_ORDER = ("datetime_utc", "order_number")


def join_order_dimensions(
    snapshot: Snapshot, *dimensions: Dimension, how: str = "left"
) -> DataFrame:
    """Join order facts to the given dimensions. By default, unmatched keys get null attributes.

    Columns added by a join are carried through every later shuffle, so dimensions with fewer string
    columns are joined first and broadcast dimensions last.
    """
    members = {
        dimension.key: snapshot.read(dimension.table) for dimension in dimensions
    }

    def get_join_priority(key: str) -> tuple[bool, int]:
        df = members[key]
        return fits_broadcast(df), sum(dtype == "string" for _, dtype in df.dtypes)

    ordered_members = {
        key: members[key] for key in sorted(members, key=get_join_priority)
    }
    joined = join_members(
        snapshot.read(FACT_ORDER), ordered_members, FACT_ORDER.key, how
    )
    dimension_columns = (
        column for key, df in members.items() for column in df.columns if column != key
    )
    return joined.select(*FACT_ORDER.columns, *dimension_columns)


def dated_customer_orders(snapshot: Snapshot) -> DataFrame:
    """Return orders with a non-null timestamp and customer ID, including customer attributes."""
    return join_order_dimensions(snapshot, CUSTOMER).filter(
        F.col("datetime_utc").isNotNull() & F.col("customer_id").isNotNull()
    )


def star_report_rows(snapshot: Snapshot) -> DataFrame:
    """Return unsorted star report rows. Incomplete orders join to unknown members and are kept."""
    return join_order_dimensions(snapshot, CUSTOMER, PRODUCT, DATE, how="inner").select(
        "calendar_year",
        "month_name",
        "datetime_utc",
        "order_number",
        F.col("amount").alias("order_amount"),
        "full_name",
        "address_line1",
        "city",
        "state_province",
        "postal_code",
        "product_id",
        "description",
        F.col("price").alias("product_price"),
    )


def order_details(snapshot: Snapshot) -> DataFrame:
    """Return all orders with natural keys and dimension attributes in place of surrogate keys."""
    return join_order_dimensions(snapshot, CUSTOMER, PRODUCT, DATE).select(
        "order_number",
        "datetime_utc",
        "amount",
        "calendar_date",
        "customer_id",
        "full_name",
        "address_line1",
        "city",
        "postal_code",
        "state_province",
        "product_id",
        "description",
        "price",
    )


def product_version_sales(snapshot: Snapshot) -> DataFrame:
    """Return the order count and revenue for each product version."""
    sales = (
        snapshot.read(FACT_ORDER)
        .groupBy("product_key")
        .agg(F.count("*").alias("orders"), total("amount").alias("revenue"))
    )
    versions = snapshot.read(DIM_PRODUCT).filter(F.col("product_id").isNotNull())
    return versions.join(sales, "product_key", "left").select(
        "product_id",
        "price",
        "description",
        coalesce_zero("orders").alias("orders"),
        coalesce_zero("revenue").alias("revenue"),
    )


def members_with_history(snapshot: Snapshot, dimension: Dimension) -> DataFrame:
    """Return each dimension member with a summary of its audit entries, or nulls if it has none."""
    audit_summary = (
        snapshot.read(BATCH_AUDIT)
        .filter(F.col("table_name") == dimension.audit_name)
        .groupBy(F.col("row_key").alias(dimension.key))
        .agg(
            F.min(F.when(is_insert_entry(), F.col("audit_time"))).alias("inserted_at"),
            F.min(F.when(is_insert_entry(), F.col("batch_id"))).alias("first_batch_id"),
            F.count_if(is_insert_entry()).alias("logged_inserts"),
            F.count_if(is_update_entry()).alias("logged_overwrites"),
            F.max(F.when(is_update_entry(), F.col("audit_time"))).alias(
                "last_overwritten_at"
            ),
        )
    )
    return snapshot.read(dimension.table).join(audit_summary, dimension.key, "left")
