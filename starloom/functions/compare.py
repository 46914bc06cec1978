"""Null-safe comparisons."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def is_distinct_from(old: Column, new: Column) -> Column:
    """Return true if the values differ, including when only one is null. Never returns null."""
    return ~old.eqNullSafe(new)
