"""Fact tables at additional grains: order revision, order-product and customer-month."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.keys import unknown_key
from starloom.functions.money import coalesce_zero, to_money
from starloom.functions.times import month_start, calendar_months_between
from starloom.jobs.common import (
    create_warehouse,
    order_sort_key,
    order_revenue_aggs,
    open_output_store,
)
from starloom.model.orders import (
    CHANGE_FEED,
    CUSTOMER,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    ORDER_STAR,
    PRODUCT,
)
from starloom.model.side_tables import fact_history
from starloom.model.specs import MONEY_TYPE, MONEY_TOTAL_TYPE, plain_table
from starloom.operators.allocation import allocate
from starloom.operators.dimensions import unknown_member
from starloom.operators.facts import join_members
from starloom.operators.ordered import number_rows
from starloom.plans.backlog import load_feed
from starloom.plans.history import store_fact_history
from starloom.plans.views import dated_customer_orders
from starloom.runtime import materialize, run_concurrently, temporary_scratch
from starloom.sources.normalized import ORDER_HEADERS, ORDER_LINES, PARTS
from starloom.sources.snapshots import Snapshot
from starloom.sources.tables import open_tables, read_table

ORDER_TOTALS = plain_table(
    "fact_order_total",
    key="order_number",
    sorted_by="order_number",
    order_number="bigint",
    datetime_utc="timestamp_ntz",
    order_amount=MONEY_TYPE,
)

ORDER_PRODUCTS = plain_table(
    "bridge_order_product",
    order_number="bigint",
    product_key="bigint",
    line_count="bigint",
    weight="double",
    allocated_amount=MONEY_TYPE,
)

CUSTOMER_MONTHS = plain_table(
    "fact_customer_month",
    snapshot_month="date",
    customer_key="bigint",
    orders="bigint",
    revenue=MONEY_TOTAL_TYPE,
    orders_to_date="bigint",
    revenue_to_date=MONEY_TOTAL_TYPE,
    last_order_at="timestamp_ntz",
    idle_months="int",
)

# Scale prices down so their sums cannot overflow. A power of two keeps the scaling exact.
_PRICE_SCALE = 2.0**-40


def build_order_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the feed and store every order revision with its validity period."""
    feed = read_table(spark, data_dir, CHANGE_FEED)
    warehouse = store_fact_history(
        load_feed(create_warehouse(spark, output_dir), feed), feed
    )
    # Join customers last to keep their address columns out of the product join's shuffle.
    members = {dim.key: warehouse.read(dim.table) for dim in (PRODUCT, CUSTOMER)}
    return join_members(
        warehouse.read(fact_history(ORDER_STAR)), members, "order_number"
    ).select(
        *(
            "order_number",
            "revision",
            "batch_id",
            "next_batch_id",
            "datetime_utc",
            "amount",
        ),
        *(*CUSTOMER.version, *PRODUCT.version, "valid_from", "valid_to"),
    )


def load_order_product_bridge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load multi-product orders and a bridge table that allocates each amount across products.

    Allocations are proportional to line prices and sum exactly to the order amount. Lines with no
    matching part and orders with no lines are assigned to the unknown product.
    """
    database, store = open_tables(spark, data_dir), open_output_store(spark, output_dir)
    orders = database.read(ORDER_HEADERS).select(
        F.col("o_orderkey").alias("order_number"),
        F.col("o_orderdate").alias("datetime_utc"),
        coalesce_zero(to_money(F.col("o_totalprice"))).alias("order_amount"),
    )
    with temporary_scratch(spark):
        pending_writes = run_concurrently(
            spark,
            lambda: store.replaced(DIM_PRODUCT, _build_product_dimension(database)),
            partial(store.replaced, ORDER_TOTALS, orders),
        )
        store = store.preview(*pending_writes)
        order_products = _aggregate_order_products(database.read(ORDER_LINES), store)
        bridge = allocate(
            order_products, "order_number", "product_key", "price", "order_amount"
        )
        store = store.commit(store.replaced(ORDER_PRODUCTS, bridge))
    lookups = {
        "order_number": store.read(ORDER_TOTALS),
        "product_key": store.read(DIM_PRODUCT),
    }
    return join_members(
        store.read(ORDER_PRODUCTS), lookups, "order_number, product_key"
    ).select(
        *("order_number", "product_id", "description", "line_count", "weight"),
        *("order_amount", "allocated_amount"),
    )


def _build_product_dimension(database: Snapshot) -> DataFrame:
    parts = database.read(PARTS).select(
        F.col("p_partkey").alias("product_id"),
        F.col("p_name").alias("description"),
        to_money(F.col("p_retailprice")).alias("price"),
    )
    products = number_rows(parts, ["product_id"], PRODUCT.key).rows
    return products.unionByName(unknown_member(database.spark, PRODUCT))


def _aggregate_order_products(lines: DataFrame, store: Snapshot) -> DataFrame:
    """Return ``line_count``, total scaled ``price`` and order amount per order and product key."""
    price = F.col("l_extendedprice")
    scaled_price = F.when(
        (price > 0) & (price < float("inf")), price * _PRICE_SCALE
    ).alias("price")
    line_prices = lines.select(
        F.col("l_orderkey").alias("order_number"),
        F.col("l_partkey").alias("product_id"),
        scaled_price,
    )
    lookups = {"product_id": store.read(DIM_PRODUCT).select("product_id", PRODUCT.key)}
    product_key = F.coalesce(PRODUCT.key, unknown_key()).alias(PRODUCT.key)
    line_totals = (
        join_members(line_prices, lookups, "order_number, price")
        .groupBy("order_number", product_key)
        .agg(F.count("*").alias("line_count"), F.sum("price").alias("price"))
    )
    line_totals = materialize(line_totals)
    orders = store.read(ORDER_TOTALS)
    with_lines = join_members(
        line_totals, {"order_number": orders}, PRODUCT.key, "inner"
    )
    without_lines = orders.join(
        line_totals.select("order_number").distinct(), "order_number", "left_anti"
    )
    return with_lines.unionByName(without_lines, allowMissingColumns=True).select(
        "order_number",
        product_key,
        "order_amount",
        *(coalesce_zero(name).alias(name) for name in ("line_count", "price")),
    )


def build_customer_month_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a month-end snapshot per customer, keyed by the address version in use at the time.

    Covers every month from the customer's first order to the latest order overall, including
    inactive months. Orders are pre-aggregated, so window partitions have at most one row per month.
    """
    tables = open_tables(spark, data_dir)
    store = open_output_store(spark, output_dir)
    latest_order = F.max(
        F.struct(order_sort_key().alias("position"), "customer_key")
    ).alias("latest")
    month = month_start("datetime_utc").alias("month")
    grouped = dated_customer_orders(tables).groupBy("customer_id", month)
    with temporary_scratch(spark):
        months = _forward_fill_months(
            materialize(grouped.agg(*order_revenue_aggs(), latest_order))
        )
        stored_df = store.commit(store.replaced(CUSTOMER_MONTHS, months)).read(
            CUSTOMER_MONTHS
        )
    _, _, *measures = CUSTOMER_MONTHS.columns
    return stored_df.join(tables.read(DIM_CUSTOMER), "customer_key").select(
        "customer_id", "snapshot_month", "customer_key", "state_province", *measures
    )


def _forward_fill_months(active_months: DataFrame) -> DataFrame:
    """Forward-fill each active month until the customer's next one or the end of the data."""
    max_epoch_day = active_months.agg(F.max(F.unix_date("month"))).first()[0]
    end_month = F.add_months(F.date_from_unix_date(F.lit(max_epoch_day)), 1)
    window = Window.partitionBy("customer_id").orderBy("month")
    running_totals = active_months.withColumns(
        {
            "customer_key": F.col("latest.customer_key"),
            "last_order_at": F.col("latest.position.datetime_utc"),
            "orders_to_date": F.sum("orders").over(window),
            "revenue_to_date": F.sum("revenue").over(window),
            "span": calendar_months_between(
                "month", F.coalesce(F.lead("month").over(window), end_month)
            ),
        }
    )
    offset = F.col("idle_months")
    months = running_totals.withColumn(
        "idle_months", F.expr("explode(sequence(0, span - 1))")
    )
    return months.withColumns(
        {
            "snapshot_month": F.add_months("month", offset),
            **{
                name: F.when(offset == 0, F.col(name)).otherwise(0)
                for name in ("orders", "revenue")
            },
        }
    )
