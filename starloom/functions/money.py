"""Decimal money expressions. Prices identify product versions, so they are never floating point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.model.specs import MONEY_TYPE, MONEY_TOTAL_TYPE


def to_money(number: Column) -> Column:
    """Cast to four decimals, rounding half away from zero. Null if non-finite or on overflow."""
    return number.try_cast(MONEY_TYPE)


def coalesce_zero(amount: Column | str) -> Column:
    return F.coalesce(amount, F.lit(0))


def total(amount: Column | str) -> Column:
    """Sum the amounts, returning 0 if there are none. Re-aggregating totals preserves the type."""
    return coalesce_zero(F.sum(amount)).cast(MONEY_TOTAL_TYPE)
