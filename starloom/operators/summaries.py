"""Additive summaries, maintained incrementally from changes instead of being recomputed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.shapes import explode_variants


def to_signed_deltas(
    changes: DataFrame, *columns: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Emit each changed row's new ``columns`` with ``sign`` 1, and retract its old values with -1.

    The old values come from the ``previous`` struct, which is null for an insert. The ``keep``
    columns are copied unchanged to both delta rows.
    """
    after = {**{column: F.col(column) for column in columns}, "sign": F.lit(1)}
    before = {column: F.col(f"previous.{column}") for column in columns}
    before["sign"] = F.when(F.col("previous").isNotNull(), -1)
    return changes.select(*keep, explode_variants(after, before)).dropna(subset="sign")


def signed_value(value: Column | str) -> Column:
    """Return ``value`` for a row of ``to_signed_deltas``, negated if the row is a retraction."""
    return F.when(F.col("sign") > 0, F.positive(value)).otherwise(F.negative(value))


def apply_deltas(
    summary: DataFrame, deltas: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Add signed ``deltas`` to the summary's measures, dropping groups whose ``count_col`` is 0."""
    sums = (
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in summary.dtypes
        if name not in keys
    )
    updated = (
        summary.unionByName(deltas.select(*summary.columns)).groupBy(*keys).agg(*sums)
    )
    return updated.filter(F.col(count_col) != 0)
