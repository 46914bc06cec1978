"""Estimate an order's amount from its unit price.

The amount is the price times a *markup* for quantity and tax, and tax varies by location. The model
is the median markup per state and per city, because refunds and bulk orders are outliers that would
skew a mean. The median is exact, so it does not depend on how rows are partitioned.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import lookup
from starloom.operators.ordered import exact_quantiles
from starloom.operators.shapes import explode_variants
from starloom.runtime import materialize

# Listed in fallback order: the first location with enough orders provides the markup.
_LOCATION_COLUMNS = ("customer_state_province", "customer_city")
_MIN_ORDERS = 3


@dataclass(frozen=True)
class MarkupModel:
    """Median markups in ``by_place`` (``level``, ``place``, ``markup``), with ``overall`` as fallback."""

    INPUTS: ClassVar = ("order_amount", "product_price", *_LOCATION_COLUMNS)

    by_place: DataFrame
    overall: float

    @classmethod
    def fit(cls, orders: DataFrame) -> MarkupModel:
        """Fit the model on orders with a non-null amount and a positive price."""
        valid_orders = orders.filter(
            F.col("order_amount").isNotNull() & (F.col("product_price") > 0)
        )
        ratio = F.col("order_amount").cast("double") / F.col("product_price").cast(
            "double"
        )
        levels = [
            {"level": F.lit(column), "place": F.col(column)}
            for column in _LOCATION_COLUMNS
        ]
        overall_level = {"level": F.lit("overall"), "place": F.lit("")}
        ratios = valid_orders.select(
            F.round(ratio, 4).alias("ratio"), explode_variants(*levels, overall_level)
        )
        counts = ratios.dropna().groupBy("level", "place", "ratio").count()
        medians = materialize(
            exact_quantiles(counts, ["level", "place"], "ratio", "count", markup=0.5)
        )
        overall = medians.filter(F.col("level") == "overall").first()
        by_place = medians.filter(F.col("count") >= _MIN_ORDERS).drop("count")
        return cls(by_place, overall.markup if overall else 1.0)

    def estimate(self, orders: DataFrame) -> DataFrame:
        """Add ``estimated_amount`` to orders that have a price."""
        enriched = orders
        for column in _LOCATION_COLUMNS:
            markups = self.by_place.filter(F.col("level") == column).select(
                F.col("place").alias(column), F.col("markup").alias(f"_by_{column}")
            )
            enriched = lookup(enriched, markups, column)
        markup = F.coalesce(
            *(f"_by_{column}" for column in _LOCATION_COLUMNS), F.lit(self.overall)
        )
        estimate = F.col("product_price").cast("double") * markup
        return enriched.select(*orders.columns, estimate.alias("estimated_amount"))
