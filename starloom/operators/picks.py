"""Select one row per key.

These functions aggregate instead of ranking in a window, so a skewed key is reduced before the
shuffle. Each column is aggregated separately, so Spark can prune unused columns.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_earliest_rows(
    df: DataFrame, keys: Sequence[str], order_col: str, *aggregates: Column
) -> DataFrame:
    """Return the row with the lowest ``order_col`` for each key, plus any extra ``aggregates``.

    Tied rows must be exact duplicates.
    """
    return _select_row_per_key(
        df, keys, order_col, F.min_by, F.min(order_col).alias(order_col), *aggregates
    )


def latest(
    df: DataFrame, keys: Sequence[str], order_col: str, *aggregates: Column
) -> DataFrame:
    """Like ``get_earliest_rows``, but return the row with the highest ``order_col``."""
    return _select_row_per_key(
        df, keys, order_col, F.max_by, F.max(order_col).alias(order_col), *aggregates
    )


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    agg_func: Callable,
    *aggregates: Column,
) -> DataFrame:
    value_cols = [column for column in df.columns if column not in (*keys, order_col)]
    return df.groupBy(*keys).agg(
        *aggregates, *(agg_func(c, order_col).alias(c) for c in value_cols)
    )
