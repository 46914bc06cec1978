"""Jobs that show the load's scalar conversions alongside the source values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import money
from starloom.functions.keys import coalesce_unknown_key, register_unknown_key
from starloom.functions.text import format_audit_id
from starloom.model.orders import (
    DATE,
    FACT_ORDER,
    LEGACY_FACT,
    ORDER_ENTRIES,
    ORDER_STAR,
    PRODUCT,
    STAGE,
)
from starloom.operators import audit, dimensions
from starloom.operators.changes import classify
from starloom.operators.coercion import try_cast_columns
from starloom.operators.shapes import union_all
from starloom.sources.normalized import ORDER_HEADERS
from starloom.sources.tables import open_tables, read_table, read_tables


def order_time_to_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw order timestamp with its staged value, rounded to the minute."""
    entries = read_table(spark, data_dir, ORDER_ENTRIES)
    staged_time = try_cast_columns(entries, STAGE)["order_datetime_utc"].alias(
        "staged_time"
    )
    return entries.select(
        "entry_id", F.col("order_datetime_utc").alias("typed_time"), staged_time
    )


def cast_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar date of each staged order."""
    return _get_order_dates(spark, data_dir).select("order_number", "calendar_date")


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar month, quarter and year of each staged order."""
    date_columns = "calendar_month", "calendar_quarter", "calendar_year"
    return _get_order_dates(spark, data_dir).select("order_number", *date_columns)


def month_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full English month name for each staged order."""
    return _get_order_dates(spark, data_dir).select("order_number", "month_name")


def date_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged order's date in audit log format."""
    date_text = format_audit_id(F.col("calendar_date")).alias("date_text")
    return _get_order_dates(spark, data_dir).select("order_number", date_text)


def _get_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    dates = dimensions.project_attributes(
        read_table(spark, data_dir, STAGE), DATE, "order_number"
    )
    return dimensions.with_derived_attributes(dates, DATE)


def id_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order number in audit log format."""
    id_text = format_audit_id(F.col("order_number")).alias("id_text")
    return read_table(spark, data_dir, FACT_ORDER).select("order_number", id_text)


def null_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy mart's facts with null keys and amounts defaulted to 0, as in a load."""
    keys = (
        coalesce_unknown_key(dim.key).alias(dim.key) for dim in ORDER_STAR.dimensions
    )
    facts = read_table(spark, data_dir, LEGACY_FACT)
    return facts.select(
        "order_number", *keys, money.coalesce_zero("amount").alias("amount")
    )


def to_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each floating-point total in the order database with its decimal amount."""
    amount = money.to_money(F.col("o_totalprice")).alias("amount")
    return read_table(spark, data_dir, ORDER_HEADERS).select(
        "o_orderkey", "o_totalprice", amount
    )


def action_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit change type of each staged product version, or null if unchanged."""
    staged, members = read_tables(spark, data_dir, STAGE, PRODUCT.table)
    incoming_members = dimensions.build_member_images(staged, PRODUCT)
    label = audit.change_label(F.when(F.size("changed_in") > 0, F.col("is_new")))
    classified = classify(
        members, incoming_members, dimensions.dimension_merge_rule(PRODUCT)
    )
    return classified.select(*PRODUCT.version, label.alias("change_type"))


def xml_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the XML payload that identifies each dimension and fact row in the audit log."""
    tables = open_tables(spark, data_dir)
    return union_all(
        tables.read(target.table).select(
            F.lit(target.audit_name).alias("table_name"),
            F.col(target.key).alias("row_id"),
            audit.build_payload(target).alias("row_data"),
        )
        for target in ORDER_STAR.targets
    )


def unknown_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored orders that reference an unknown member, using ``unknown_key()`` in SQL."""
    register_unknown_key(spark)
    facts = read_table(spark, data_dir, FACT_ORDER)
    unresolved_facts = facts.filter(
        "unknown_key() IN (customer_key, date_key, product_key)"
    )
    return unresolved_facts.select(
        "order_number", "customer_key", "date_key", "product_key"
    )
