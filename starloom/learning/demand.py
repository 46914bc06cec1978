"""Forecast monthly orders per product.

Most products' sales are too sparse to estimate their own trend or seasonality, so the model is

    orders = shop traffic  x  product base rate  x  (price / first price) ^ elasticity

A month's *traffic* is the total order volume had no price changed; it captures trend and
seasonality. A product's *base rate* is estimated from its past months, exponentially weighted by a
*decay* factor. Decay and elasticity are shared by all products and are selected by grid search,
using the last month for validation and the earlier months for training.
"""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Mapping
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.runtime import checkpoint

DECAYS = (0.95, 0.85, 0.7, 0.5)
ELASTICITIES = (0.0, -0.5, -1.0, -2.0)

_RECENT_MONTHS = 3


def forecast_orders(
    sales: DataFrame, months_ahead: int, as_of: date | None = None
) -> DataFrame:
    """Forecast orders per product, at its latest price, for the months after the ``as_of`` month.

    ``sales`` has one row per order: ``product_id``, ``price``, ``datetime_utc``, ``order_number``.
    Sales up to and including ``as_of`` are used, and a partial final month is extrapolated to a
    full month. ``as_of`` defaults to the date of the latest sale, so set it explicitly if the data
    can contain erroneous future dates.
    """
    if not 1 <= months_ahead <= 12:
        raise ValueError("months_ahead must be from 1 to 12")
    if as_of is not None:
        sales = sales.filter(
            F.to_date("datetime_utc") <= F.lit(as_of.isoformat()).cast("date")
        )
    monthly_sales = checkpoint(_aggregate_monthly_sales(sales))
    # Safe to collect: one row per calendar month, regardless of order volume.
    month_stats = (
        monthly_sales.groupBy("month").agg(F.sum("orders"), F.max("last_day")).collect()
    )
    monthly_totals = {month: orders for month, orders, _ in month_stats}
    as_of = as_of or max((day for _, _, day in month_stats), default=date.min)
    as_of_month = as_of.year * 12 + as_of.month - 1
    observed_fraction = as_of.day / monthrange(as_of.year, as_of.month)[1]
    # Parameters are tuned on the validation month; product shares use the pricing month's prices.
    validation_month = max(
        (
            month
            for month in monthly_totals
            if month < as_of_month or observed_fraction > 0.5
        ),
        default=as_of_month,
    )
    pricing_month = max(monthly_totals, default=as_of_month)

    history = _with_exposures(checkpoint(_history(monthly_sales, pricing_month)))
    decay, elasticity = _grid_search_parameters(history, validation_month)
    level = _estimate_base_rate(decay, elasticity, pricing_month) * _sum_for_month(
        pricing_month, _get_exposure(elasticity)
    )
    fitted = checkpoint(
        history.groupBy("product_id").agg(
            level.alias("level"), F.max_by("price", "month").alias("price")
        )
    )
    share = F.col("level") / (fitted.agg(F.sum("level")).first()[0] or 1)
    forecast_totals = [
        forecast_total_orders(monthly_totals, as_of_month, observed_fraction, step + 1)
        for step in range(months_ahead)
    ]
    month = F.col("step") + as_of_month + 1
    return fitted.select(
        "*", F.posexplode(F.lit(forecast_totals)).alias("step", "total")
    ).select(
        "product_id",
        F.make_date(F.floor(month / 12), month % 12 + 1, F.lit(1)).alias(
            "forecast_month"
        ),
        (F.col("step") + 1).alias("months_ahead"),
        "price",
        (share * F.col("total")).alias("expected_orders"),
    )


def forecast_total_orders(
    monthly_totals: Mapping[int, int],
    as_of_month: int,
    observed_fraction: float,
    horizon: int,
) -> float:
    """Forecast total orders as the same month last year, scaled by recent year-over-year growth.

    Falls back to the mean of the recent months if any of them had no orders a year earlier.
    ``as_of_month`` counts as only ``observed_fraction`` of a month.
    """
    month_fractions = [observed_fraction] + [1] * (_RECENT_MONTHS - 1)
    recent_orders = sum(
        monthly_totals.get(as_of_month - lag, 0) for lag in range(_RECENT_MONTHS)
    )
    prior_year_orders = [
        fraction * monthly_totals.get(as_of_month - 12 - lag, 0)
        for lag, fraction in enumerate(month_fractions)
    ]
    if all(prior_year_orders):
        seasonal_baseline = monthly_totals.get(as_of_month + horizon - 12, 0) / (
            observed_fraction if horizon == 12 else 1
        )
        return seasonal_baseline * recent_orders / sum(prior_year_orders)
    return recent_orders / sum(
        month_fractions[: as_of_month - min(monthly_totals, default=as_of_month) + 1]
    )


def _aggregate_monthly_sales(sales: DataFrame) -> DataFrame:
    """Return the order count and closing price per product and month, indexed from year 0."""
    month = F.year("datetime_utc") * 12 + F.month("datetime_utc") - 1
    price_sort_key = F.when(
        F.col("price") > 0, F.struct("datetime_utc", "order_number")
    )
    return (
        sales.dropna(subset=["product_id", "datetime_utc"])
        .groupBy("product_id", month.alias("month"))
        .agg(
            F.count("*").alias("orders"),
            F.max_by("price", price_sort_key).alias("price"),
            F.max(F.to_date("datetime_utc")).alias("last_day"),
        )
    )


def _history(monthly_sales: DataFrame, end_month: int) -> DataFrame:
    """Build a gap-filled monthly series for each product, from its first sale to ``end_month``."""
    product_window = Window.partitionBy("product_id").orderBy("month")
    last_known_price = F.last("price", ignorenulls=True).over(product_window)
    first_price = F.first("price", ignorenulls=True).over(product_window)
    month_ranges = monthly_sales.select(
        "product_id",
        "orders",
        last_known_price.alias("price"),
        F.coalesce(last_known_price.cast("double") / first_price, F.lit(1.0)).alias(
            "price_ratio"
        ),
        F.col("month").alias("sold_in"),
        (F.lead("month", default=end_month + 1).over(product_window) - 1).alias(
            "until"
        ),
    )
    orders = F.when(F.col("month") == F.col("sold_in"), F.col("orders")).otherwise(0)
    all_months = month_ranges.withColumn(
        "month", F.explode(F.sequence("sold_in", "until"))
    )
    return all_months.withColumn("orders", orders).drop("sold_in", "until")


def _with_exposures(history: DataFrame) -> DataFrame:
    """Add ``exposures``: the month's expected orders at a base rate of 1, for each elasticity."""
    price_effects = [F.pow("price_ratio", elasticity) for elasticity in ELASTICITIES]
    price_adjusted_orders = F.array(
        *(F.sum(F.col("orders") / effect) for effect in price_effects)
    )
    traffic = history.groupBy("month").agg(price_adjusted_orders.alias("traffic"))
    exposures = F.array(
        *(
            F.col("traffic")[index] * effect
            for index, effect in enumerate(price_effects)
        )
    )
    # Safe to broadcast: only one row per month.
    return history.join(F.broadcast(traffic), "month").withColumn(
        "exposures", exposures
    )


def _get_exposure(elasticity: float) -> Column:
    return F.col("exposures")[ELASTICITIES.index(elasticity)]


def _sum_for_month(month: int, value: Column) -> Column:
    return F.sum(F.when(F.col("month") == month, value))


def _estimate_base_rate(decay: float, elasticity: float, end_month: int) -> Column:
    weight = F.when(
        F.col("month") <= end_month, F.pow(decay, end_month - F.col("month"))
    )
    base_rate = F.try_divide(
        F.sum(weight * F.col("orders")), F.sum(weight * _get_exposure(elasticity))
    )
    return F.coalesce(base_rate, F.lit(0.0))


def _grid_search_parameters(
    history: DataFrame, validation_month: int
) -> tuple[float, float]:
    """Find the decay and elasticity with the lowest squared validation error, in a single pass."""
    grid = list(product(DECAYS, ELASTICITIES))
    actual_orders = _sum_for_month(validation_month, F.col("orders"))
    residuals = [
        _estimate_base_rate(decay, elasticity, validation_month - 1)
        * _sum_for_month(validation_month, _get_exposure(elasticity))
        - actual_orders
        for decay, elasticity in grid
    ]
    product_residuals = history.groupBy("product_id").agg(
        F.array(*residuals).alias("miss")
    )
    squared_errors = product_residuals.agg(
        *(F.sum(F.col("miss")[i] ** 2) for i in range(len(grid)))
    ).first()
    return min(zip(grid, squared_errors), key=lambda trial: trial[1] or 0.0)[0]
