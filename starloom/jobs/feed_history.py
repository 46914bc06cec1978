"""Change feed history jobs: late-arriving data, resent orders and revenue restatements.

All jobs start from the accepted rows, which contain at most one row per order and batch. Window
partition sizes are therefore bounded by the number of batches, however often an order was sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from starloom.functions.compare import is_distinct_from
from starloom.functions.money import coalesce_zero, total
from starloom.functions.times import month_start, seconds_between
from starloom.jobs.common import VERSION_COLUMNS, get_median_batch_id, with_natural_id
from starloom.model.orders import CHANGE_FEED, CUSTOMER, FACT_ORDER, PRODUCT
from starloom.model.specs import Dimension
from starloom.operators.constraints import has_any_null
from starloom.operators.dimensions import lookup_versions, build_member_images
from starloom.operators.ordered import exact_quantiles
from starloom.operators.picks import latest
from starloom.operators.screening import screen_accepted_images, screen_accepted_rows
from starloom.operators.shapes import union_all
from starloom.operators.summaries import to_signed_deltas, signed_value
from starloom.runtime import checkpoint, materialize
from starloom.sources.tables import read_table, read_tables

LATE_AFTER_SECONDS = 86_400

# The human-readable label column of each dimension.
_LABELS = ((CUSTOMER, "full_name"), (PRODUCT, "description"))


def _order_history_window() -> WindowSpec:
    """Return a per-order window sorted by batch. Stored facts have no batch id and sort first."""
    return Window.partitionBy("order_number").orderBy("batch_id")


def early_arriving_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders that reference an unknown member after the full feed, and since which batch.

    Only a resend resolves an order, and a later incomplete resend reverts it: see ``was_complete``.
    """
    accepted = screen_accepted_rows(read_table(spark, data_dir, CHANGE_FEED))
    is_complete = ~has_any_null(["customer_id", "order_datetime_utc", "product_id"])
    order_window = Window.partitionBy("order_number")
    last_complete_batch_id = F.max(F.when(is_complete, F.col("batch_id"))).over(
        order_window
    )
    never_complete = F.col("last_complete").isNull()
    trailing_incomplete_rows = accepted.withColumn(
        "last_complete", last_complete_batch_id
    ).filter(never_complete | (F.col("batch_id") > F.col("last_complete")))
    since_batch_id = F.min("batch_id").alias("since_batch_id")
    return latest(
        trailing_incomplete_rows, ["order_number"], "batch_id", since_batch_id
    ).select(
        "order_number",
        F.col("customer_id").isNull().alias("unknown_customer"),
        F.col("order_datetime_utc").isNull().alias("unknown_date"),
        F.col("product_id").isNull().alias("unknown_product"),
        coalesce_zero("order_amount").alias("amount"),
        "since_batch_id",
        (~never_complete).alias("was_complete"),
    )


def partial_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List members created with a null name or description, and the first batch to populate it."""
    accepted = screen_accepted_rows(read_table(spark, data_dir, CHANGE_FEED))

    def find_partial_members(dimension: Dimension, label_column: str) -> DataFrame:
        filled_batch_id = F.min(
            F.when(F.col(label_column).isNotNull(), F.col("batch_id"))
        )
        members = (
            build_member_images(accepted, dimension)
            .groupBy(*dimension.version)
            .agg(
                F.min("batch_id").alias("created_batch_id"),
                filled_batch_id.alias("filled_batch_id"),
                F.max_by(label_column, "batch_id").alias("final_label"),
            )
        )
        initially_unlabeled = members.filter(
            is_distinct_from(F.col("created_batch_id"), F.col("filled_batch_id"))
        )
        return with_natural_id(initially_unlabeled, dimension)

    return union_all(
        find_partial_members(*label_spec) for label_spec in _LABELS
    ).select(
        "dimension",
        *VERSION_COLUMNS,
        "created_batch_id",
        "filled_batch_id",
        "final_label",
    )


def order_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each batch's monthly revenue changes into bookings and reversals of prior values.

    This reconciles a previously reported month with its later totals in the warehouse.
    """
    feed, facts = read_tables(spark, data_dir, CHANGE_FEED, FACT_ORDER)

    def build_revenue_entry(timestamp_column: str, amount_column: str) -> Column:
        month = month_start(timestamp_column).alias("order_month")
        return F.struct(month, coalesce_zero(amount_column).alias("amount")).alias(
            "entry"
        )

    feed_entries = screen_accepted_images(feed).select(
        "order_number",
        "batch_id",
        build_revenue_entry("order_datetime_utc", "order_amount"),
    )
    changed_entries = (
        union_all(
            [
                feed_entries,
                facts.select(
                    "order_number", build_revenue_entry("datetime_utc", "amount")
                ),
            ]
        )
        .withColumn("previous", F.lag("entry").over(_order_history_window()))
        .filter(
            F.col("batch_id").isNotNull()
            & is_distinct_from(F.col("previous"), F.col("entry"))
        )
    )
    is_booking = F.col("sign") > 0
    changes = changed_entries.select("batch_id", "entry.*", "previous")
    return (
        to_signed_deltas(changes, "order_month", "amount", keep=["batch_id"])
        .groupBy("batch_id", "order_month")
        .agg(
            F.count_if(is_booking).alias("booked_orders"),
            total(F.when(is_booking, F.col("amount"))).alias("booked_amount"),
            F.count_if(~is_booking).alias("reversed_orders"),
            total(F.when(~is_booking, F.col("amount"))).alias("reversed_amount"),
            total(signed_value("amount")).alias("net_amount"),
        )
    )


def arrival_delay_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay from order time to arrival per batch, for new and resent orders."""
    feed, facts = read_tables(spark, data_dir, CHANGE_FEED, FACT_ORDER)
    delay = seconds_between(F.col("order_datetime_utc"), F.col("received_at"))
    arrivals = screen_accepted_rows(feed).select(
        "order_number", "batch_id", delay.alias("delay")
    )
    arrival_type = F.when(
        F.row_number().over(_order_history_window()) > 1, "resend"
    ).otherwise("new")
    order_history = union_all([arrivals, facts.select("order_number")]).withColumn(
        "kind", arrival_type
    )
    group_keys = ["batch_id", "kind"]
    delay_histogram = checkpoint(
        order_history.dropna(subset="batch_id").groupBy(*group_keys, "delay").count()
    )

    def count_rows_where(condition: Column) -> Column:
        return coalesce_zero(F.sum(F.when(condition, F.col("count"))))

    counts = delay_histogram.groupBy(*group_keys).agg(
        F.sum("count").alias("row_count"),
        count_rows_where(F.col("delay").isNull()).alias("undated_rows"),
        count_rows_where(F.col("delay") > LATE_AFTER_SECONDS).alias("late_rows"),
        count_rows_where(F.col("delay") < 0).alias("future_rows"),
    )
    quantiles = exact_quantiles(
        delay_histogram, group_keys, "delay", "count", p50_seconds=0.5, p95_seconds=0.95
    )
    return counts.join(quantiles.drop("count"), group_keys, "left")


def warehouse_as_of_batch(
    spark: SparkSession, data_dir: str, as_of_batch_id: int | None = None
) -> DataFrame:
    """Rebuild a point-in-time snapshot of the warehouse's orders from the feed, as of a batch.

    Later restatements and overwrites are excluded. The cutoff defaults to the median batch.
    """
    feed = read_table(spark, data_dir, CHANGE_FEED)
    cutoff = F.lit(
        get_median_batch_id(feed) if as_of_batch_id is None else as_of_batch_id
    ).cast("bigint")
    accepted = materialize(
        screen_accepted_images(feed.filter(F.col("batch_id") <= cutoff))
    )
    orders = latest(accepted, ["order_number"], "batch_id")
    label_lookups = (
        (
            dim,
            latest(build_member_images(accepted, dim), dim.version, "batch_id").select(
                *dim.version, label_column
            ),
        )
        for dim, label_column in _LABELS
    )
    return lookup_versions(
        orders, label_lookups, "order_number", keys_from=accepted
    ).select(
        "order_number",
        cutoff.alias("as_of_batch_id"),
        F.col("order_datetime_utc").alias("datetime_utc"),
        coalesce_zero("order_amount").alias("amount"),
        "customer_id",
        "full_name",
        "product_id",
        "description",
    )


def product_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders that changed from one product to another and sum the revenue impact."""
    history_window = _order_history_window()
    amount = coalesce_zero("order_amount")
    transitions = screen_accepted_rows(read_table(spark, data_dir, CHANGE_FEED)).select(
        "order_number",
        F.lag("product_id").over(history_window).alias("from_product_id"),
        F.col("product_id").alias("to_product_id"),
        (amount - F.lag(amount).over(history_window)).alias("difference"),
    )
    return (
        transitions.filter(F.col("from_product_id") != F.col("to_product_id"))
        .groupBy("from_product_id", "to_product_id")
        .agg(
            F.count("*").alias("swaps"),
            F.count_distinct("order_number").alias("orders"),
            total("difference").alias("amount_change"),
        )
    )
