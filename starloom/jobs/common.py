"""Shared job helpers for output locations, common columns and aggregations."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.money import total
from starloom.model.orders import ORDER_STAR
from starloom.model.specs import Dimension, Star, Table
from starloom.operators.ordered import number_rows
from starloom.plans.warehouse import Warehouse
from starloom.runtime import new_output_path, run_concurrently
from starloom.sources.snapshots import Snapshot
from starloom.sources.tables import open_tables

# Version key columns for results combining customers and products. Inapplicable columns are null.
VERSION_COLUMNS = ("natural_id", "address_line1", "postal_code", "price")


def resolve_output_path(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or new_output_path(spark)


def open_output_store(spark: SparkSession, output_dir: str | None) -> Snapshot:
    return Snapshot.open(spark, resolve_output_path(spark, output_dir))


def create_warehouse(
    spark: SparkSession, output_dir: str | None, star: Star = ORDER_STAR
) -> Warehouse:
    return Warehouse.create(spark, resolve_output_path(spark, output_dir), star)


def clone_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    star: Star = ORDER_STAR,
    without: Iterable[Table] = (),
) -> Warehouse:
    """Clone the warehouse in ``data_dir`` so a job can write without modifying the source."""
    source = open_tables(spark, data_dir)
    return Warehouse.clone(
        source, resolve_output_path(spark, output_dir), star, without
    )


def deep_copy_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Snapshot:
    """Copy all rows of the six tables so the copy shares no files with the source."""
    source = open_tables(spark, data_dir)
    store = open_output_store(spark, output_dir)
    copy_tasks = (
        partial(store.replaced, table, source.read(table))
        for table in ORDER_STAR.tables
    )
    return store.commit(*run_concurrently(spark, *copy_tasks))


def with_natural_id(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Rename the natural key to ``natural_id`` and add ``dimension`` for cross-dimension unions."""
    renamed_df = df.withColumnRenamed(dimension.natural_id, "natural_id")
    return renamed_df.withColumn("dimension", F.lit(dimension.name))


def order_revenue_aggs() -> tuple[Column, Column]:
    """Return the order count and revenue aggregations for fact rows."""
    return F.count("*").alias("orders"), total("amount").alias("revenue")


def order_revenue_rollup_aggs() -> tuple[Column, Column]:
    """Return aggregations that roll up the output of ``order_revenue_aggs``."""
    return F.sum("orders").alias("orders"), total("revenue").alias("revenue")


def order_sort_key() -> Column:
    """Return a key that sorts facts by timestamp (nulls first), then by order number."""
    return F.struct("datetime_utc", "order_number")


def get_median_batch_id(feed_df: DataFrame) -> int | None:
    """Return the lower median of the feed's distinct batch ids, or None for an empty feed."""
    batches_df, count = number_rows(
        feed_df.select("batch_id").distinct(), ["batch_id"], "rank"
    )
    return (
        batches_df.filter(F.col("rank") == (count + 1) // 2).first().batch_id
        if count
        else None
    )
