"""Approximate aggregations using sketches, which shuffle only bounded-size summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.text import text_length
from starloom.functions.times import month_start
from starloom.jobs.common import open_output_store
from starloom.model.orders import CHANGE_FEED, CUSTOMER, PRODUCT, STAGE
from starloom.model.specs import Dimension, Field, plain_table
from starloom.operators.joins import salted_lookup
from starloom.operators.shapes import explode_variants
from starloom.plans.views import dated_customer_orders, join_order_dimensions
from starloom.runtime import materialize
from starloom.sources.tables import open_tables, read_table

MONTHLY_BUYERS = plain_table(
    "monthly_buyers", month="date", orders="bigint", sketch="binary"
)

# HyperLogLog with 2^15 registers: at most 32 KiB per sketch, with a standard error of about 0.6%.
_HLL_BITS = 15

# Quantile rank error is at most 1/2000 of a group's row count.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"amount_p50": 0.5, "amount_p90": 0.9, "amount_p99": 0.99}

# With this many counters, the frequent-items sketch error is below 0.1% of the row count. A 0.75%
# threshold therefore reports every id with at least 1% of a batch and none with less than 0.5%.
_HOT_KEY_COUNTERS = 4096
_HOT_SHARE = 0.0075
_MOST_HOT_KEYS = 200


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct buyers per month, year and overall from stored monthly sketches.

    Distinct counts are not additive, but sketches can be merged over any months without a rescan.
    """
    sketch = F.hll_sketch_agg("customer_id", _HLL_BITS)
    monthly = (
        dated_customer_orders(open_tables(spark, data_dir))
        .groupBy(month_start("datetime_utc").alias("month"))
        .agg(F.count("*").alias("orders"), sketch.alias("sketch"))
    )
    store = open_output_store(spark, output_dir)
    stored_sketches = store.commit(store.replaced(MONTHLY_BUYERS, monthly)).read(
        MONTHLY_BUYERS
    )
    periods = explode_variants(
        {"grain": F.lit("month"), "period_start": F.col("month")},
        {"grain": F.lit("year"), "period_start": F.trunc("month", "year")},
        {"grain": F.lit("total"), "period_start": F.lit(None).cast("date")},
    )
    buyer_count = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        stored_sketches.select("orders", "sketch", periods)
        .groupBy("grain", "period_start")
        .agg(F.sum("orders").alias("orders"), buyer_count.alias("buyers"))
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order amounts per state.

    Each estimate is an actual order amount. The sketch stores doubles, and up to about a thousand
    very large amounts can round to the same double. A second pass therefore counts the amounts at
    and below each cut point, and selects the one closest to the target rank.
    """
    state_col = "state_province"
    amount_double = F.col("amount").cast("double")
    orders = join_order_dimensions(open_tables(spark, data_dir), CUSTOMER)
    orders = materialize(orders.select("order_number", state_col, "amount"))
    quantiles = F.percentile_approx(
        amount_double, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    order_count = F.count("*").alias("orders")
    cut_points = materialize(
        orders.groupBy(state_col).agg(order_count, quantiles.alias("cuts"))
    )

    joined_df = salted_lookup(
        orders, cut_points, (), [state_col], keys_from=orders, spread_by="order_number"
    )
    amount_counts = (
        joined_df.select("*", F.posexplode("cuts").alias("level", "cut"))
        .filter(amount_double <= F.col("cut"))
        .withColumn("at", F.when(amount_double == F.col("cut"), F.col("amount")))
        .groupBy(state_col, "orders", "level", "at")
        .count()
    )
    running_count = F.sum("count").over(
        Window.partitionBy(state_col, "level").orderBy("at")
    )

    def estimate_quantile(index: int, name: str) -> Column:
        candidate = F.when(F.col("level") == index, F.col("at"))
        meets_target_rank = F.col("reached") >= _QUANTILES[name] * F.col("orders")
        return F.coalesce(
            F.min(F.when(meets_target_rank, candidate)), F.max(candidate)
        ).alias(name)

    estimates = (
        estimate_quantile(index, name) for index, name in enumerate(_QUANTILES)
    )
    return (
        amount_counts.withColumn("reached", running_count)
        .groupBy(state_col, "orders")
        .agg(*estimates)
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers and products that account for about 1% or more of a batch's rows."""

    def build_top_k_agg(dimension: Dimension) -> Column:
        top_k = F.expr(
            f"approx_top_k({dimension.natural_id}, {_MOST_HOT_KEYS}, {_HOT_KEY_COUNTERS})"
        )
        return F.struct(F.lit(dimension.name).alias("dimension"), top_k.alias("top"))

    sketches = F.array(build_top_k_agg(CUSTOMER), build_top_k_agg(PRODUCT)).alias(
        "sketches"
    )
    key_counts = F.inline("top").alias("natural_id", "estimated_rows")
    is_hot = F.col("estimated_rows") >= _HOT_SHARE * F.col("batch_rows")
    return (
        read_table(spark, data_dir, CHANGE_FEED)
        .groupBy("batch_id")
        .agg(F.count("*").alias("batch_rows"), sketches)
        .select("batch_id", "batch_rows", F.inline("sketches"))
        .select("batch_id", "dimension", key_counts, "batch_rows")
        .filter(F.col("natural_id").isNotNull() & is_hot)
    )


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile order columns per batch: null count, max length and approximate distinct count."""

    def profile_column(field: Field) -> Column:
        value = F.col(field.name)
        # Hash values so the sketch accepts any type and counts empty strings, which it would skip.
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), _HLL_BITS
        )
        max_len = (
            F.max(text_length(value))
            if field.type == "string"
            else F.lit(None).cast("int")
        )
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(value.isNull()).alias("null_rows"),
            max_len.alias("max_length"),
            F.hll_sketch_estimate(sketch).alias("distinct_values"),
        )

    feed = read_table(spark, data_dir, CHANGE_FEED)
    profiles = feed.groupBy("batch_id").agg(
        F.array(*map(profile_column, STAGE.fields)).alias("profiles")
    )
    return profiles.select("batch_id", F.inline("profiles"))
