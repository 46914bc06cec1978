"""Predict whether an order will be resent, using logistic regression on its first feed row."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.money import coalesce_zero
from starloom.functions.times import seconds_between
from starloom.operators.constraints import has_any_null
from starloom.runtime import checkpoint

_ESSENTIAL_COLUMNS = ("customer_id", "order_datetime_utc", "product_id", "order_amount")
_SECONDS_PER_DAY = 86_400

# Orders have no quantity column, but tax alone cannot explain an amount-to-price ratio this high.
_MULTI_UNIT_PRICE_RATIO = 1.5


def _build_feature_columns() -> dict[str, Column]:
    delay = seconds_between(F.col("order_datetime_utc"), F.col("received_at"))
    amount, price = (
        F.col(name).cast("double") for name in ("order_amount", "product_price")
    )
    return {
        **{f"no_{column}": F.col(column).isNull() for column in _ESSENTIAL_COLUMNS},
        "lacks_essential": has_any_null(_ESSENTIAL_COLUMNS),
        "no_price": price.isNull(),
        "several_units": F.coalesce(
            amount >= _MULTI_UNIT_PRICE_RATIO * price, F.lit(False)
        ),
        "untimely": ~coalesce_zero(delay).between(0, _SECONDS_PER_DAY),
        "magnitude": F.floor(F.log2(1 + F.abs(coalesce_zero(amount)))),
    }


def features() -> list[Column]:
    """Return feature columns for a feed row's missing values, timeliness and order size."""
    return [
        value.cast("tinyint").alias(name)
        for name, value in _build_feature_columns().items()
    ]


@dataclass(frozen=True)
class ResendModel:
    """Logistic regression model over the ``features`` of each order's first accepted row."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(cls, orders: DataFrame) -> ResendModel:
        """Fit the model to the boolean label ``resent``. With empty input, every score is 0.5.

        There are at most about ten thousand feature combinations. Orders are counted per
        combination in one pass, so the optimizer iterates over weighted rows instead of all orders.
        """
        feature_names = list(_build_feature_columns())
        counts = orders.groupBy(
            F.col("resent").cast("double").alias("label"), *feature_names
        ).count()
        training_data = checkpoint(counts.orderBy("label", *feature_names))
        if training_data.isEmpty():
            return cls(0.0, {})
        vectors = VectorAssembler(
            inputCols=feature_names, outputCol="features"
        ).transform(training_data)
        regression = LogisticRegression(
            weightCol="count", family="binomial", regParam=1e-3
        )
        model = regression.fit(vectors)
        return cls(
            model.intercept,
            dict(zip(feature_names, model.coefficients.toArray().tolist())),
        )

    def score(self) -> Column:
        """Return the predicted probability that the order will be resent."""
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))
