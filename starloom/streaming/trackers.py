"""Streaming metrics in which later rows can retract earlier results.

A streaming aggregate cannot retract its output, and custom state would send all rows of an order
through one Python call. Instead, each micro-batch is reduced to one row per order and joined to a
stored state table. Rows may arrive out of order, and late data is never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.money import coalesce_zero
from starloom.functions.times import seconds_between
from starloom.model.specs import MONEY_TYPE, MONEY_TOTAL_TYPE, plain_table
from starloom.operators.joins import lookup, prefilter_by_keys
from starloom.operators.picks import get_earliest_rows, latest
from starloom.operators.screening import screen_accepted_images
from starloom.operators.summaries import apply_deltas, to_signed_deltas, signed_value
from starloom.runtime import materialize, run_concurrently
from starloom.sources.snapshots import FILE, TableChanges, Snapshot
from starloom.streaming.sinks import start_store_sink

DAILY_REVENUE = plain_table(
    "daily_revenue",
    order_date="date",
    orders="bigint",
    revenue=MONEY_TOTAL_TYPE,
    unknown_customer_orders="bigint",
)

# The version of each order currently included in the daily totals.
COUNTED_ORDERS = plain_table(
    "counted_orders",
    key="order_number",
    sorted_by="order_number",
    order_number="bigint",
    batch_id="bigint",
    feed_seq="bigint",
    order_date="date",
    amount=MONEY_TYPE,
    no_customer="boolean",
)

WAITING_ORDERS = plain_table(
    "waiting_orders",
    key="order_number",
    sorted_by="order_number",
    order_number="bigint",
    opened_at="timestamp_ntz",
    resolved_at="timestamp_ntz",
    customer_id="bigint",
    wait_seconds="bigint",
)

# Rows with a customer ID, retained because any of them may resolve a wait whose start arrives late.
CUSTOMER_SIGHTINGS = plain_table(
    "customer_sightings",
    sorted_by="order_number",
    order_number="bigint",
    received_at="timestamp_ntz",
    feed_seq="bigint",
    customer_id="bigint",
)


def start_net_revenue(
    feed_df: DataFrame, store_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain ``DAILY_REVENUE``, counting only each order's version with the highest batch ID."""
    return start_store_sink(
        feed_df,
        store_dir,
        [DAILY_REVENUE, COUNTED_ORDERS],
        _update_daily_revenue,
        trigger_interval,
    )


def start_wait_tracker(
    feed_df: DataFrame, store_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain ``WAITING_ORDERS``: how long each order missing a customer ID takes to receive one."""
    orders_df = feed_df.filter(F.col("order_number").isNotNull()).select(
        *CUSTOMER_SIGHTINGS.columns
    )
    return start_store_sink(
        orders_df,
        store_dir,
        [WAITING_ORDERS, CUSTOMER_SIGHTINGS],
        _update_waiting_orders,
        trigger_interval,
    )


def _join_stored_rows(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Left join each order's stored row as a ``previous`` struct, along with its source file."""
    filtered_df = prefilter_by_keys(
        stored_df, incoming_df, "order_number", clustered=True
    )
    previous_df = filtered_df.select(
        "order_number", F.struct(*stored_df.columns).alias("previous")
    )
    return incoming_df.join(previous_df, "order_number", "left").select(
        "*", f"previous.{FILE}"
    )


def _update_daily_revenue(store: Snapshot, rows: DataFrame) -> list[TableChanges]:
    """Upsert new or superseding order versions and apply their deltas to the daily totals."""
    accepted_df = screen_accepted_images(rows).select(
        "order_number",
        "batch_id",
        "feed_seq",
        F.to_date("order_datetime_utc").alias("order_date"),
        coalesce_zero("order_amount").alias("amount"),
        F.col("customer_id").isNull().alias("no_customer"),
    )
    incoming_df = materialize(latest(accepted_df, ["order_number"], "batch_id"))
    batch_id = F.col("batch_id")
    stored_batch_id = F.col("previous.batch_id")
    is_earlier_in_batch = (batch_id == stored_batch_id) & (
        F.col("feed_seq") < F.col("previous.feed_seq")
    )
    joined_df = _join_stored_rows(
        incoming_df, store.read(COUNTED_ORDERS, with_file=True)
    )
    upserts_df = materialize(
        joined_df.filter(
            stored_batch_id.isNull()
            | (batch_id > stored_batch_id)
            | is_earlier_in_batch
        )
    )

    deltas_df = to_signed_deltas(
        upserts_df, "order_date", "amount", "no_customer"
    ).select(
        "order_date",
        F.col("sign").alias("orders"),
        signed_value("amount").alias("revenue"),
        signed_value(F.col("no_customer").cast("int")).alias("unknown_customer_orders"),
    )
    daily_revenue_df = apply_deltas(
        store.read(DAILY_REVENUE), deltas_df, ["order_date"], "orders"
    )
    return run_concurrently(
        store.spark,
        lambda: store.upserted(COUNTED_ORDERS, upserts_df),
        lambda: store.replaced(DAILY_REVENUE, daily_revenue_df),
    )


def _update_waiting_orders(store: Snapshot, rows: DataFrame) -> list[TableChanges]:
    """Recompute the wait time for each order in the micro-batch with a new or existing wait."""
    is_customer_missing = F.col("customer_id").isNull()
    with_customer_df = get_earliest_rows(
        rows.filter(~is_customer_missing), ["order_number", "received_at"], "feed_seq"
    )
    opened_at = F.min(F.when(is_customer_missing, F.col("received_at"))).alias(
        "opened_at"
    )
    sighting_changes, incoming_df = run_concurrently(
        store.spark,
        lambda: store.appended(CUSTOMER_SIGHTINGS, with_customer_df),
        lambda: materialize(rows.groupBy("order_number").agg(opened_at)),
    )
    waits_df = materialize(
        _join_stored_rows(incoming_df, store.read(WAITING_ORDERS, with_file=True))
        .select(
            "order_number",
            F.least("opened_at", "previous.opened_at").alias("opened_at"),
            FILE,
        )
        .dropna(subset="opened_at")
    )
    all_sightings_df = store.preview(sighting_changes).read(CUSTOMER_SIGHTINGS)
    sightings_df = prefilter_by_keys(
        all_sightings_df, waits_df, "order_number", clustered=True
    )
    resolutions_df = (
        lookup(sightings_df, waits_df.drop(FILE), "order_number", how="inner")
        .filter(F.col("received_at") > F.col("opened_at"))
        .groupBy("order_number")
        .agg(F.min(F.struct("received_at", "feed_seq", "customer_id")).alias("ending"))
    )
    upserts_df = waits_df.join(resolutions_df, "order_number", "left").withColumns(
        {
            "resolved_at": F.col("ending.received_at"),
            "customer_id": F.col("ending.customer_id"),
            "wait_seconds": seconds_between(
                F.col("opened_at"), F.col("ending.received_at")
            ),
        }
    )
    return [sighting_changes, store.upserted(WAITING_ORDERS, materialize(upserts_df))]
