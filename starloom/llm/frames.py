"""DataFrame helpers for joining input rows to derived tables while preserving their columns."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.joins import lookup, salted_lookup
from starloom.runtime import broadcast_threshold, materialize

# Broadcast up to this many 64-bit keys to avoid shuffling full texts.
MAX_BROADCAST_KEYS = 4_000_000

_ROW = "row"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def pack_rows(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Pack each row into a struct so input column names cannot collide with ``extra_columns``."""
    columns = (column.alias(name) for name, column in extra_columns.items())
    return df.select(F.struct("*").alias(_ROW), *columns)


def unpack_rows(packed_df: DataFrame, /, **added: Column) -> DataFrame:
    """Unpack the row struct and append the ``added`` columns, replacing any with the same name."""
    # Compute these before unpacking, or Spark could also resolve them against the input columns.
    computed_df = packed_df.select(
        _ROW, *(v.alias(f"added_{name}") for name, v in added.items())
    )
    new_columns = {name.lower(): F.col(f"added_{name}").alias(name) for name in added}
    field_names = packed_df.schema[_ROW].dataType.names
    columns = [
        new_columns.pop(name.lower(), F.col(_ROW)[name].alias(name))
        for name in field_names
    ]
    return computed_df.select(*columns, *new_columns.values())


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add every field of a struct as a column, computing the struct once."""
    packed_df = pack_rows(df, added=struct)
    field_names = packed_df.schema["added"].dataType.names
    return unpack_rows(
        packed_df, **{name: F.col("added")[name] for name in field_names}
    )


def join_materialized(
    df: DataFrame,
    materialized_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread_by: str | None = None,
) -> DataFrame:
    """Join ``df`` to a materialized table on same-named columns, using null-safe equality.

    Spark broadcasts the table if it is under the session's broadcast threshold. Otherwise both
    sides are shuffled; pass ``spread_by`` to salt join keys that may be skewed.
    """
    if spread_by is None:
        return lookup(df, materialized_df, null_safe=on, how=how)
    return salted_lookup(
        df, materialized_df, (), on, how, keys_from=df, spread_by=spread_by
    )


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep the wide rows of ``df`` whose 64-bit key is in ``keys_df``, or drop them (``left_anti``).

    Counts the keys and broadcasts them if there are at most ``MAX_BROADCAST_KEYS`` and the session
    allows broadcast joins.
    """
    keys_df = materialize(keys_df)
    if (
        broadcast_threshold(df.sparkSession) >= 0
        and keys_df.count() <= MAX_BROADCAST_KEYS
    ):
        return df.join(F.broadcast(keys_df), keys_df.columns, how)
    return lookup(df, keys_df, keys_df.columns, how=how)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily have Spark delete each step's shuffle files as soon as its table is written."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
