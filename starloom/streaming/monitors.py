"""Streaming metrics over the feed and the audit log, backed by Spark's state store.

Rows may arrive out of order and arbitrarily late, so there are no watermarks. Each monitor
maintains an output table whose final contents do not depend on micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.money import coalesce_zero
from starloom.model.orders import PRODUCT
from starloom.model.specs import MONEY_TYPE, MONEY_TOTAL_TYPE, plain_table
from starloom.operators.audit import is_insert_entry, is_update_entry
from starloom.operators.dimensions import project_identified_rows
from starloom.operators.joins import lookup
from starloom.operators.summaries import apply_deltas
from starloom.runtime import materialize
from starloom.sources.snapshots import TableChanges, Snapshot
from starloom.streaming.sinks import start_store_sink, start_upsert_sink

HOURLY_INTAKE = plain_table(
    "hourly_intake",
    hour_start="timestamp_ntz",
    sent_rows="bigint",
    no_order_number="bigint",
    no_customer="bigint",
    no_time="bigint",
    no_product="bigint",
    amount=MONEY_TOTAL_TYPE,
)

PRICE_ALERTS = plain_table(
    "price_alerts",
    product_id="bigint",
    price=MONEY_TYPE,
    kind="string",
    known_price=MONEY_TYPE,
    first_seen_at="timestamp_ntz",
    sent_rows="bigint",
)

AUDIT_ACTIVITY = plain_table(
    "audit_activity",
    window_start="timestamp_ntz",
    table_name="string",
    entries="bigint",
    inserts="bigint",
    overwrites="bigint",
)

_NULL_COUNT_COLUMNS = {
    "no_order_number": "order_number",
    "no_customer": "customer_id",
    "no_time": "order_datetime_utc",
    "no_product": "product_id",
}


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate a stream in update mode, however far apart the duplicates arrive.

    ``dropDuplicates`` would shuffle every copy of a heavily duplicated row to one task, whereas an
    aggregation combines them map-side. Spark fixes the current timestamp per micro-batch, even on
    replay, so a row is new if all its occurrences have the same timestamp.
    """
    timestamped_df = feed.withColumn("_seen", F.current_timestamp())
    flagged_df = timestamped_df.groupBy(*feed.columns).agg(
        (F.min("_seen") == F.max("_seen")).alias("_new")
    )
    return flagged_df.filter("_new").drop("_new")


def start_intake_monitor(
    feed: DataFrame, store_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``HOURLY_INTAKE``: row counts, null counts and total amount per arrival hour."""

    def merge_batch(store: Snapshot, batch_df: DataFrame) -> list[TableChanges]:
        hour_start = F.window("received_at", "1 hour").start
        deltas = batch_df.withColumns({"hour_start": hour_start, "sent_rows": F.lit(1)})
        hourly_totals = apply_deltas(
            store.read(HOURLY_INTAKE), deltas, ["hour_start"], "sent_rows"
        )
        return [store.replaced(HOURLY_INTAKE, hourly_totals)]

    null_flags = (
        F.col(column).isNull().cast("int").alias(metric)
        for metric, column in _NULL_COUNT_COLUMNS.items()
    )
    df = feed.select(
        "feed_seq",
        "received_at",
        coalesce_zero("order_amount").alias("amount"),
        *null_flags,
    )
    return start_store_sink(
        deduplicate_feed(df), store_dir, [HOURLY_INTAKE], merge_batch, every
    )


def start_price_alerts(
    feed: DataFrame, products: DataFrame, store_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``PRICE_ALERTS``: product versions in the feed that are missing from ``products``.

    The feed is aggregated before joining the dimension, so popular products do not skew the join.
    """
    version_cols = PRODUCT.version
    latest_prices = products.groupBy("product_id").agg(
        F.max_by("price", "product_key").alias("known_price"),
        F.lit("new_price").alias("kind"),
    )

    def merge_batch(store: Snapshot, batch_df: DataFrame) -> list[TableChanges]:
        version_stats = batch_df.groupBy(*version_cols).agg(
            F.min("received_at").alias("at"), F.count("*").alias("n")
        )
        unmatched_df = lookup(
            version_stats,
            products.select(*version_cols),
            "product_id",
            ["price"],
            "left_anti",
        )
        existing_alerts = store.read(PRICE_ALERTS, with_file=True).drop(
            "kind", "known_price"
        )
        enriched_df = lookup(unmatched_df, latest_prices, "product_id")
        alerts = lookup(
            enriched_df, existing_alerts, null_safe=version_cols
        ).withColumns(
            {
                "kind": F.coalesce("kind", F.lit("new_product")),
                "first_seen_at": F.least("first_seen_at", "at"),
                "sent_rows": coalesce_zero("sent_rows") + F.col("n"),
            }
        )
        return [store.upserted(PRICE_ALERTS, materialize(alerts), version_cols)]

    df = project_identified_rows(feed, PRODUCT, "feed_seq", "received_at").drop(
        "description"
    )
    return start_store_sink(
        deduplicate_feed(df), store_dir, [PRICE_ALERTS], merge_batch, every
    )


def start_audit_monitor(
    audit: DataFrame, store_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``AUDIT_ACTIVITY``: entry counts per table in 7-day windows sliding at midnight."""
    windowed_df = audit.withColumn(
        "window_start", F.window("audit_time", "7 days", "1 day").start
    )
    activity = windowed_df.groupBy("window_start", "table_name").agg(
        F.count("*").alias("entries"),
        F.count_if(is_insert_entry()).alias("inserts"),
        F.count_if(is_update_entry()).alias("overwrites"),
    )
    return start_upsert_sink(
        activity, store_dir, AUDIT_ACTIVITY, ["window_start", "table_name"], every
    )
