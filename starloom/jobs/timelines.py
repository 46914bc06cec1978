"""Reconstruct history that the dimensions do not store, using the facts and the audit log.

The data can be heavily skewed toward one customer or product, so these jobs avoid windows
partitioned by either. ``ordered_groups`` distributes a skewed key's rows across many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.compare import is_distinct_from
from starloom.functions.money import coalesce_zero
from starloom.jobs.common import (
    order_sort_key,
    order_revenue_aggs,
    order_revenue_rollup_aggs,
)
from starloom.model.orders import CUSTOMER, DIM_CUSTOMER, FACT_ORDER, PRODUCT
from starloom.operators.joins import lookup
from starloom.operators.ordered import Scan, as_of_join, ordered_groups
from starloom.operators.picks import get_earliest_rows
from starloom.plans.views import (
    REPORT_ORDER,
    dated_customer_orders,
    members_with_history,
    join_order_dimensions,
)
from starloom.runtime import checkpoint
from starloom.sources.snapshots import Snapshot
from starloom.sources.tables import open_tables, read_tables


def customer_version_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive validity periods for customer versions from their audit log timestamps."""
    versions = members_with_history(open_tables(spark, data_dir), CUSTOMER).select(
        "customer_key",
        "customer_id",
        F.col("inserted_at").alias("valid_from"),
        coalesce_zero("logged_overwrites").alias("overwrites"),
        "last_overwritten_at",
    )
    versions_with_id = versions.dropna(subset="customer_id")
    periods = ordered_groups(
        versions_with_id, ["customer_id"], ["valid_from", "customer_key"]
    ).scan(
        version_number=Scan.running_sum(F.lit(1)),
        successor=Scan.following(F.struct("valid_from")),
    )
    return periods.rows.select(
        "customer_key",
        "customer_id",
        "version_number",
        "valid_from",
        F.col("successor.valid_from").alias("valid_to"),
        F.col("successor").isNull().alias("is_newest"),
        "overwrites",
        "last_overwritten_at",
    )


def current_customer_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each customer version to the version referenced by the customer's latest order.

    An SCD Type 1 overwrite updates only one version, so the others can have a stale name. For a
    customer without orders, the version with the highest surrogate key is current.
    """
    customers, facts = read_tables(spark, data_dir, DIM_CUSTOMER, FACT_ORDER)
    versions = customers.filter(F.col("customer_id").isNotNull())
    last_orders = facts.groupBy("customer_key").agg(
        F.max(order_sort_key()).alias("last_order")
    )
    current_attributes = F.struct(
        F.col("customer_key").alias("current_key"),
        F.col("full_name").alias("current_name"),
        F.col("address_line1").alias("current_address_line1"),
        F.col("postal_code").alias("current_postal_code"),
    )
    current_versions = (
        versions.join(last_orders, "customer_key", "left")
        .groupBy("customer_id")
        .agg(
            F.max_by(current_attributes, F.struct("last_order", "customer_key")).alias(
                "current"
            )
        )
    )
    return lookup(versions, current_versions, "customer_id").select(
        "customer_key",
        "customer_id",
        "full_name",
        "current.*",
        (F.col("customer_key") == F.col("current.current_key")).alias("is_current"),
        is_distinct_from(F.col("full_name"), F.col("current.current_name")).alias(
            "name_is_stale"
        ),
    )


def customer_move_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer moves and returns to an earlier address per state pair, based on orders."""
    orders = (
        dated_customer_orders(open_tables(spark, data_dir))
        .filter(F.col("address_line1").isNotNull())
        .select("customer_id", "customer_key", "state_province", *REPORT_ORDER)
    )
    with_previous = ordered_groups(orders, ["customer_id"], REPORT_ORDER).preceding(
        before=F.struct("customer_key", "state_province")
    )
    transitions = checkpoint(
        with_previous.rows.filter(
            is_distinct_from(F.col("before.customer_key"), F.col("customer_key"))
        ).select(
            "customer_id",
            "customer_key",
            order_sort_key().alias("position"),
            F.col("before").isNotNull().alias("is_move"),
            F.col("before.state_province").alias("from_state"),
            F.col("state_province").alias("to_state"),
        )
    )
    flow_keys = ["from_state", "to_state"]
    flows = (
        transitions.filter("is_move")
        .groupBy(*flow_keys)
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )
    # After the first transition to a version, any later one is a return to that address.
    first_transitions = get_earliest_rows(transitions, ["customer_key"], "position")
    first_moves = first_transitions.filter("is_move").groupBy(*flow_keys).count()
    return_moves = (F.col("moves") - coalesce_zero("count")).alias("return_moves")
    return lookup(flows, first_moves, null_safe=flow_keys).select(
        *flow_keys, "moves", return_moves, "customers"
    )


def product_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each product's price history as runs of consecutive orders at the same price.

    Reverting to an earlier price reuses its dimension row, so the change is only visible in orders.
    """
    orders = _get_priced_orders(open_tables(spark, data_dir))
    is_price_change = is_distinct_from(F.col("price_before"), F.col("price"))
    first_order_at = F.min("datetime_utc").alias("first")
    last_order_at = F.max("datetime_utc").alias("last")
    price_runs = (
        ordered_groups(orders, ["product_id"], REPORT_ORDER)
        .runs("price", first_order_at, last_order_at, *order_revenue_aggs())
        .preceding(price_before=F.col("price"))
        .running_sum(spell_number=is_price_change.cast("int"))
    )
    return price_runs.rows.groupBy("product_id", "spell_number", "price").agg(
        F.max(F.when(is_price_change, F.col("price_before"))).alias("previous_price"),
        F.min("first").alias("first_order_at"),
        F.max("last").alias("last_order_at"),
        *order_revenue_rollup_aggs(),
    )


def orders_off_newest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose booked price differs from the latest known price as of the order time."""
    tables = open_tables(spark, data_dir)
    prices = members_with_history(tables, PRODUCT).select(
        "product_id",
        F.col("product_key").alias("newest_key"),
        F.col("price").alias("newest_price"),
        F.col("inserted_at").alias("known_since"),
    )
    matched = as_of_join(
        _get_priced_orders(tables).drop("amount"),
        prices.dropna(),
        "product_id",
        at="datetime_utc",
        since="known_since",
        tie_break="newest_key",
    )
    return matched.filter(F.col("newest_price") != F.col("price")).select(
        "order_number",
        "product_id",
        F.col("price").alias("booked_price"),
        "newest_key",
        "newest_price",
        "known_since",
    )


def _get_priced_orders(tables: Snapshot) -> DataFrame:
    """Return orders with a non-null product ID, price and timestamp."""
    orders = join_order_dimensions(tables, PRODUCT).select(
        "product_id", "price", *REPORT_ORDER, "amount"
    )
    return orders.dropna(subset=["product_id", "price", "datetime_utc"])
