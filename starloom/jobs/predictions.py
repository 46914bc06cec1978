"""Machine learning jobs on order data. The models are defined in ``starloom.learning``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.jobs.common import get_median_batch_id, order_revenue_aggs
from starloom.learning.amounts import MarkupModel
from starloom.learning.demand import forecast_orders
from starloom.learning.resends import ResendModel, features
from starloom.learning.segments import with_segments
from starloom.model.orders import CHANGE_FEED, PRODUCT
from starloom.operators.picks import get_earliest_rows
from starloom.operators.screening import screen_accepted_rows
from starloom.plans.views import dated_customer_orders, join_order_dimensions
from starloom.runtime import checkpoint
from starloom.sources.tables import open_tables, read_table


def estimate_missing_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order amounts, for imputing missing amounts that are otherwise booked as 0.

    Trains on the feed up to its median batch and predicts every priced row after it. The actual
    amount is returned alongside the estimate for evaluation.
    """
    feed = read_table(spark, data_dir, CHANGE_FEED)
    is_train = F.col("batch_id") <= F.lit(get_median_batch_id(feed))
    priced_df = feed.filter(F.col("product_price") > 0)
    train_df, test_df = (
        priced_df.filter(split_filter)
        .select("feed_seq", *MarkupModel.INPUTS)
        .distinct()
        for split_filter in (is_train, ~is_train)
    )
    predictions = MarkupModel.fit(train_df).estimate(test_df)
    return predictions.select("feed_seq", "order_amount", "estimated_amount")


def predict_order_resend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely orders are to be resent, so their revenue can be marked provisional.

    Trains on orders first accepted up to the feed's median batch and scores the remaining orders.
    """
    feed = read_table(spark, data_dir, CHANGE_FEED)
    features_df = screen_accepted_rows(feed).select(
        "order_number", "batch_id", *features()
    )
    resent_label = (F.count("*") > 1).alias("resent")
    orders = checkpoint(
        get_earliest_rows(features_df, ["order_number"], "batch_id", resent_label)
    )
    is_train = F.col("batch_id") <= F.lit(get_median_batch_id(feed))
    model = ResendModel.fit(orders.filter(is_train))
    return orders.filter(~is_train).select(
        "order_number",
        F.col("batch_id").alias("first_batch_id"),
        "resent",
        model.score().alias("score"),
    )


def customer_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster customers by recency, frequency and monetary value (RFM)."""
    last_day = F.max(F.unix_date(F.to_date("datetime_utc"))).alias("last_day")
    orders = dated_customer_orders(open_tables(spark, data_dir))
    customers = checkpoint(
        orders.groupBy("customer_id").agg(last_day, *order_revenue_aggs())
    )
    as_of_day = F.lit(customers.agg(F.max("last_day")).first()[0]).cast("int")
    rfm_df = customers.select(
        "customer_id",
        (as_of_day - F.col("last_day")).alias("recency_days"),
        "orders",
        "revenue",
    )
    return with_segments(rfm_df, ["recency_days", "orders", "revenue"], segments)


def forecast_product_demand(
    spark: SparkSession, data_dir: str, months_ahead: int = 3, as_of: str | None = None
) -> DataFrame:
    """Forecast monthly orders for each product from its sales history and price versions.

    ``as_of`` is the last day of history as ``yyyy-mm-dd``. It defaults to the latest order date.
    """
    sales = join_order_dimensions(open_tables(spark, data_dir), PRODUCT)
    return forecast_orders(
        sales, months_ahead, date.fromisoformat(as_of) if as_of else None
    )
