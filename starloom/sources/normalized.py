"""Denormalize an order database into staging rows. Schemas declare only the columns used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.money import to_money
from starloom.model.specs import plain_table
from starloom.operators.joins import salted_lookup
from starloom.sources.snapshots import Snapshot

ORDER_HEADERS = plain_table(
    "orders",
    o_orderkey="bigint",
    o_custkey="bigint",
    o_totalprice="double",
    o_orderdate="timestamp_ntz",
)
ORDER_LINES = plain_table(
    "lineitem", l_orderkey="bigint", l_partkey="bigint", l_extendedprice="double"
)
CUSTOMERS = plain_table(
    "customer", c_custkey="bigint", c_name="string", c_nationkey="int"
)
NATIONS = plain_table("nation", n_nationkey="int", n_name="string", n_regionkey="int")
REGIONS = plain_table("region", r_regionkey="int", r_name="string")
PARTS = plain_table("part", p_partkey="bigint", p_name="string", p_retailprice="double")


def flatten_orders(database: Snapshot) -> DataFrame:
    """Return one denormalized row per order, ready for ``stage_rows``.

    The star schema allows one product per order, so the lowest part key is used. The source has no
    street addresses, so nation and region are mapped to city and state. Orders with no matching
    customer or part are kept, with a null for that ID.
    """
    locations = database.read(NATIONS).join(
        database.read(REGIONS), F.col("n_regionkey") == F.col("r_regionkey"), "left"
    )
    customers = (
        database.read(CUSTOMERS)
        .join(locations, F.col("c_nationkey") == F.col("n_nationkey"), "left")
        .select(
            F.col("c_custkey").alias("o_custkey"),
            F.col("c_custkey").alias("customer_id"),
            F.col("c_name").alias("customer_full_name"),
            F.col("n_name").alias("customer_city"),
            F.col("r_name").alias("customer_state_province"),
        )
    )
    products = database.read(PARTS).select(
        F.col("p_partkey").alias("l_partkey"),
        F.col("p_partkey").alias("product_id"),
        F.col("p_name").alias("product_description"),
        to_money(F.col("p_retailprice")).alias("product_price"),
    )
    lines = database.read(ORDER_LINES)
    min_part_keys = lines.groupBy(F.col("l_orderkey").alias("order_number")).agg(
        F.min("l_partkey").alias("l_partkey")
    )
    orders = database.read(ORDER_HEADERS).select(
        F.col("o_orderkey").alias("order_number"),
        F.col("o_orderdate").alias("order_datetime_utc"),
        to_money(F.col("o_totalprice")).alias("order_amount"),
        "o_custkey",
    )
    wide_df = orders.join(min_part_keys, "order_number", "left")
    wide_df = salted_lookup(
        wide_df, products, "l_partkey", keys_from=lines, spread_by="order_number"
    )
    wide_df = salted_lookup(
        wide_df, customers, "o_custkey", keys_from=orders, spread_by="order_number"
    )
    return wide_df.drop("l_partkey", "o_custkey")
