"""Allocate a monetary amount pro rata across rows so that the allocations sum to it exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.model.specs import MONEY_TYPE
from starloom.operators.joins import salted_lookup
from starloom.operators.ordered import ordered_groups
from starloom.runtime import materialize

# Weights are scaled to fixed-point integers so that their sum is exact in any order.
_WEIGHT_SCALE = 10**17
_UNITS_PER_AMOUNT = 10**4


def allocate(
    df: DataFrame,
    group_key: str,
    member_key: str,
    basis_column: str,
    amount_column: str,
) -> DataFrame:
    """Add each member's ``weight`` within its group and its ``allocated_amount``.

    The weight is the member's share of the group's total ``basis_column``, whose values must be
    non-negative. If they are all zero, members are weighted equally. ``amount_column`` must be
    constant within a group. Each allocation is the difference between consecutive rounded running
    totals, so its error is less than the smallest monetary unit and the rounding errors cancel
    out. Groups can be of any size.
    """
    df = materialize(df)
    totals_df = df.groupBy(group_key).agg(
        F.sum(basis_column).alias("_total"), F.count("*").alias("_size")
    )
    weight = F.coalesce(F.try_divide(basis_column, "_total"), 1 / F.col("_size"))
    weighted_df = salted_lookup(
        df, materialize(totals_df), group_key, keys_from=df, spread_by=member_key
    )
    weighted_df = weighted_df.withColumns(
        {"weight": weight, "_parts": (weight * _WEIGHT_SCALE).cast("bigint")}
    )
    running_totals = ordered_groups(weighted_df, [group_key], [member_key]).running_sum(
        _reached=F.col("_parts"), _rank=F.lit(1)
    )
    total_units = f"CAST({amount_column} * {_UNITS_PER_AMOUNT} AS decimal(19))"

    def weight_to_units(scaled_weight: str) -> str:
        product = f"{total_units} * CAST(least({scaled_weight}, {_WEIGHT_SCALE}) AS decimal(18))"
        return f"CAST({product} / {_WEIGHT_SCALE} AS decimal(19))"

    cumulative_units = (
        f"if(_rank = _size, {total_units}, {weight_to_units('_reached')})"
    )
    allocation_sql = f"({cumulative_units} - {weight_to_units('_reached - _parts')}) / {_UNITS_PER_AMOUNT}"
    allocated_amount = F.expr(allocation_sql).cast(MONEY_TYPE).alias("allocated_amount")
    return running_totals.rows.select(*df.columns, "weight", allocated_amount)
