"""Surrogate key of the unknown member, the placeholder for missing or late dimension values."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from starloom.model.specs import UNKNOWN_KEY


def unknown_key() -> Column:
    return F.lit(UNKNOWN_KEY).cast("bigint")


def coalesce_unknown_key(key: Column | str) -> Column:
    """Replace a null key with the unknown member's key."""
    return F.coalesce(key, unknown_key())


def register_unknown_key(spark: SparkSession) -> None:
    """Register ``unknown_key()`` as a temporary SQL function. Spark inlines it as a constant."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION unknown_key() RETURNS BIGINT RETURN {UNKNOWN_KEY}"
    )
