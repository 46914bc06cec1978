"""Streaming jobs that process all available input, stop, and return their stored output.

Rerunning a job with the same ``output_dir`` resumes from its checkpoint. To run one continuously,
start it from ``starloom.streaming`` with a trigger interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.parsing import parse_integer
from starloom.jobs.common import resolve_output_path, clone_warehouse
from starloom.model.orders import (
    CHANGE_FEED,
    DIM_PRODUCT,
    ORDER_ENTRIES,
    PRODUCT,
    STAGE,
)
from starloom.model.specs import CHANGE_AUDIT
from starloom.operators.shapes import union_all
from starloom.plans.views import members_with_history, order_details
from starloom.plans.warehouse import Warehouse
from starloom.sources.inbox import stream_inbox
from starloom.sources.snapshots import Snapshot
from starloom.sources.tables import read_table, stream_table
from starloom.streaming import monitors, trackers
from starloom.streaming.loader import start_load
from starloom.streaming.routing import start_entry_routing


def stream_change_sets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the change feed into a copy of the warehouse, and return every order."""
    root = resolve_output_path(spark, output_dir)
    if not Snapshot.open(spark, root).version:
        clone_warehouse(spark, data_dir, root, without=[STAGE])
    feed = stream_table(spark, data_dir, CHANGE_FEED)
    start_load(feed, Warehouse.open(spark, root)).awaitTermination()
    return order_details(Warehouse.open(spark, root))


def stream_inbox_deliveries(
    spark: SparkSession, inbox_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load new inbox deliveries, deduplicating redelivered batches.

    Returns each product version with its insert and overwrite counts from the audit log, which
    would reveal a missing or duplicated batch.
    """
    warehouse = Warehouse.open_or_create(spark, resolve_output_path(spark, output_dir))
    start_load(
        stream_inbox(spark, inbox_dir, CHANGE_FEED), warehouse
    ).awaitTermination()
    products = members_with_history(Warehouse.open(spark, warehouse.root), PRODUCT)
    return products.filter(F.col("product_id").isNotNull()).select(
        "product_key", *PRODUCT.attributes, "logged_inserts", "logged_overwrites"
    )


def stream_entry_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream manual order entries to the inbox or quarantine, and return each entry's route."""
    root = resolve_output_path(spark, output_dir)
    for query in start_entry_routing(
        stream_table(spark, data_dir, ORDER_ENTRIES), root
    ):
        query.awaitTermination()

    def read_route(route: str, columns_ddl: str) -> DataFrame:
        df = spark.read.schema(f"entry_id bigint, {columns_ddl}").parquet(
            f"{root}/{route}"
        )
        return df.withColumn("route", F.lit(route))

    valid = read_route("inbox", "order_number bigint")
    invalid = read_route("quarantine", "order_number string, bad_columns string")
    entries = union_all(
        [
            valid,
            invalid.withColumn("order_number", parse_integer(F.col("order_number"))),
        ]
    )
    return entries.select("entry_id", "route", "bad_columns", "order_number")


def stream_feed_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the feed's hourly volume and completeness, deduplicating redelivered rows."""
    root = resolve_output_path(spark, output_dir)
    feed = stream_table(spark, data_dir, CHANGE_FEED)
    monitors.start_intake_monitor(feed, root).awaitTermination()
    return read_table(spark, root, monitors.HOURLY_INTAKE)


def stream_net_daily_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain revenue per order date, retracting an order's previous amount when it is resent."""
    root = resolve_output_path(spark, output_dir)
    trackers.start_net_revenue(
        stream_table(spark, data_dir, CHANGE_FEED), root
    ).awaitTermination()
    return read_table(spark, root, trackers.DAILY_REVENUE)


def stream_waiting_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track how long orders that arrived without a customer ID take to receive one."""
    root = resolve_output_path(spark, output_dir)
    trackers.start_wait_tracker(
        stream_table(spark, data_dir, CHANGE_FEED), root
    ).awaitTermination()
    return read_table(spark, root, trackers.WAITING_ORDERS)


def stream_new_price_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the feed for products and prices that are not yet in the product dimension."""
    root = resolve_output_path(spark, output_dir)
    feed = stream_table(spark, data_dir, CHANGE_FEED)
    products = read_table(spark, data_dir, DIM_PRODUCT)
    monitors.start_price_alerts(feed, products, root).awaitTermination()
    return read_table(spark, root, monitors.PRICE_ALERTS)


def stream_audit_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the audit log and count inserts and overwrites per table in sliding weekly windows.

    To read a warehouse's log, set ``data_dir`` to the output of ``followers.publish_audit``.
    """
    root = resolve_output_path(spark, output_dir)
    audit = stream_table(spark, data_dir, CHANGE_AUDIT)
    monitors.start_audit_monitor(audit, root).awaitTermination()
    return read_table(spark, root, monitors.AUDIT_ACTIVITY)
