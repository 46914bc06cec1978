"""Row numbers, running sums and lag/lead values over ordered rows, robust to skewed groups.

A window processes each group in one task, and an unpartitioned window processes all rows in one.
These operators range-partition the rows instead, so a large group spans several partitions of
normal size. Each partition is computed independently and then adjusted by the carry-over from the
preceding partitions, which is at most two rows per partition.

Spark samples range partition boundaries, so they can differ between evaluations. The sorted rows
are therefore checkpointed before anything depends on their partition ID.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.joins import lookup
from starloom.runtime import checkpoint

_POSITION = "_place"
_PARTITION_ID = "_slice"
_ALL = "_all"

# monotonically_increasing_id() stores the row position in this many low bits, below the partition ID.
_POSITION_BITS = 33


class NumberedRows(NamedTuple):
    """Numbered rows and the highest number now in use."""

    rows: DataFrame
    last: int


def _sort_into_partitions(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn(_POSITION, F.monotonically_increasing_id())
    )
    return sorted_df.withColumn(
        _PARTITION_ID, F.shiftright(_POSITION, _POSITION_BITS).cast("int")
    )


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    after: int = 0,
    only: str = "true",
) -> NumberedRows:
    """Assign consecutive row numbers starting at ``after + 1`` and return the rows in that order.

    If ``order_by`` has no ties, the numbers do not depend on partitioning or file layout. Rows that
    fail the SQL condition ``only`` sort last and keep their existing number. This costs one
    shuffle, and only one count per partition is collected.
    """
    should_number = F.expr(only)
    sorted_df = _sort_into_partitions(df, [~should_number, *order_by])
    counts = dict(
        sorted_df.filter(should_number).groupBy(_PARTITION_ID).count().collect()
    )
    sizes = [counts.get(index, 0) for index in range(max(counts, default=0) + 1)]
    *offsets, last = accumulate(sizes, initial=after)
    offset = F.get(
        F.expr(f"array({', '.join(f'{value}L' for value in offsets)})"), _PARTITION_ID
    )
    position = F.col(_POSITION).bitwiseAND((1 << _POSITION_BITS) - 1)
    existing_number = F.col(output_col) if output_col in df.columns else None
    row_number = F.when(should_number, offset + position + 1).otherwise(existing_number)
    return NumberedRows(
        sorted_df.withColumn(output_col, row_number).drop(_POSITION, _PARTITION_ID),
        last,
    )


@dataclass(frozen=True)
class Scan:
    """A cumulative aggregate (prefix scan) over a group, for ``OrderedGroups.scan``.

    ``fold`` aggregates ``value`` within each partition, up to ``frame_end`` in the given
    ``direction``. The result is combined with the fold of the partition-level aggregates
    (``whole_slice``) of all earlier partitions.
    """

    value: Column
    fold: Callable[[Column], Column]
    whole_slice: Column
    combine: Callable[[Column, Column], Column]
    frame_end: int
    direction: Callable[[str], Column] = F.asc

    @classmethod
    def running_sum(cls, value: Column) -> Scan:
        """Sum over the group up to and including the current row. Nulls count as 0."""

        def add(local_sum: Column, carry: Column) -> Column:
            return F.coalesce(local_sum, F.lit(0)) + F.coalesce(carry, F.lit(0))

        return cls(value, F.sum, F.sum(value), add, Window.currentRow)

    @classmethod
    def preceding(cls, value: Column) -> Scan:
        """Take the last non-null value in the group before the current row.

        A struct is never null, so with a struct this is the previous row's value.
        """
        return cls._nearest(value, F.max_by, F.asc)

    @classmethod
    def following(cls, value: Column) -> Scan:
        """Like ``preceding``, but take the first non-null value after the current row."""
        return cls._nearest(value, F.min_by, F.desc)

    @classmethod
    def _nearest(cls, value: Column, agg_func: Callable, direction: Callable) -> Scan:
        boundary_value = agg_func(value, F.when(value.isNotNull(), F.col(_POSITION)))
        return cls(
            value,
            partial(F.last, ignorenulls=True),
            boundary_value,
            F.coalesce,
            -1,
            direction,
        )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows sorted within their groups. Each method adds columns and can be chained.

    ``ordered_groups(facts, ["customer_id"], ["time"]).running_sum(spent=amount).rows``
    """

    slices: DataFrame
    keys: tuple[str, ...]

    @property
    def rows(self) -> DataFrame:
        return self.slices.drop(_POSITION, _PARTITION_ID, _ALL)

    def running_sum(self, **values: Column) -> OrderedGroups:
        """Add the ``Scan.running_sum`` of each value."""
        return self.scan(
            **{name: Scan.running_sum(value) for name, value in values.items()}
        )

    def preceding(self, **values: Column) -> OrderedGroups:
        """Add the ``Scan.preceding`` of each value."""
        return self.scan(
            **{name: Scan.preceding(value) for name, value in values.items()}
        )

    def following(self, **values: Column) -> OrderedGroups:
        """Add the ``Scan.following`` of each value."""
        return self.scan(
            **{name: Scan.following(value) for name, value in values.items()}
        )

    def runs(self, column: str, *aggregates: Column) -> OrderedGroups:
        """Collapse consecutive rows with equal ``column`` into one row with the ``aggregates``.

        A run that spans partitions yields one row in each. Later steps see only the collapsed rows.
        """
        window = Window.partitionBy(_PARTITION_ID, *self.keys).orderBy(_POSITION)
        is_run_start = ~F.col(column).eqNullSafe(F.lag(column).over(window))
        with_run_ids = self.slices.withColumn("_begins", is_run_start).withColumn(
            "_run", F.count_if("_begins").over(window)
        )
        runs_df = with_run_ids.groupBy(_PARTITION_ID, *self.keys, "_run", column).agg(
            F.min(_POSITION).alias(_POSITION), *aggregates
        )
        return replace(self, slices=checkpoint(runs_df.drop("_run")))

    def scan(self, **scans: Scan) -> OrderedGroups:
        """Add several scan columns in one pass. Chain calls only if one depends on another."""

        def scan_within_partition(scan: Scan) -> Column:
            window = Window.partitionBy(_PARTITION_ID, *self.keys).orderBy(
                scan.direction(_POSITION)
            )
            frame = window.rowsBetween(Window.unboundedPreceding, scan.frame_end)
            return scan.fold(scan.value).over(frame)

        def scan_across_partitions(name: str, scan: Scan) -> Column:
            window = Window.partitionBy(*self.keys).orderBy(
                scan.direction(_PARTITION_ID)
            )
            return scan.fold(F.col(name)).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )

        boundary_df = self._edge_groups(
            [scan.whole_slice.alias(name) for name, scan in scans.items()]
        )
        carry_cols = {
            f"_far_{name}": scan_across_partitions(name, scan)
            for name, scan in scans.items()
        }
        carry_df = boundary_df.withColumns(carry_cols).select(
            _PARTITION_ID, *self.keys, *carry_cols
        )
        local_df = self.slices.withColumns(
            {name: scan_within_partition(scan) for name, scan in scans.items()}
        )
        # Safe to broadcast: at most two rows per shuffle partition.
        joined = lookup(
            local_df, F.broadcast(carry_df), _PARTITION_ID, null_safe=self.keys
        )
        combined = joined.withColumns(
            {
                name: scan.combine(F.col(name), F.col(f"_far_{name}"))
                for name, scan in scans.items()
            }
        )
        return replace(self, slices=combined.drop(*carry_cols))

    def _edge_groups(self, aggregates: Sequence[Column]) -> DataFrame:
        """Aggregate each partition's first and last group, as only these can span partitions."""
        groups = self.slices.groupBy(_PARTITION_ID, *self.keys).agg(
            F.min(_POSITION).alias(_POSITION), *aggregates
        )
        group = F.struct(*groups.columns)
        boundary_df = groups.groupBy(_PARTITION_ID).agg(
            F.min_by(group, _POSITION).alias("first"),
            F.max_by(group, _POSITION).alias("last"),
        )
        is_single_group = F.col(f"first.{_POSITION}") == F.col(f"last.{_POSITION}")
        return boundary_df.select(
            F.inline(
                F.when(is_single_group, F.array("first")).otherwise(
                    F.array("first", "last")
                )
            )
        )


def ordered_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> OrderedGroups:
    """Sort ``df`` by ``order_by`` within ``keys``. Null is a valid key; no keys means one group."""
    if not keys:
        return OrderedGroups(
            _sort_into_partitions(df.withColumn(_ALL, F.lit(0)), order_by), (_ALL,)
        )
    return OrderedGroups(_sort_into_partitions(df, [*keys, *order_by]), tuple(keys))


def as_of_join(
    events: DataFrame, states: DataFrame, key: str, at: str, since: str, tie_break: str
) -> DataFrame:
    """Left-join each event to the latest state for its key with ``since <= at``.

    Among states with the same ``since``, the one with the highest ``tie_break`` is used. Events and
    states are sorted into one timeline, which avoids a Cartesian product per key.
    """
    state_columns = [column for column in states.columns if column != key]
    state_starts = states.filter(
        F.col(key).isNotNull() & F.col(since).isNotNull()
    ).select(key, F.col(since).alias(at), F.struct(*state_columns).alias("_begins"))
    timeline = events.unionByName(state_starts, allowMissingColumns=True)
    is_event = F.col("_begins").isNull()
    # Range partitioning cannot split equal sort keys, so salt simultaneous events with a hash.
    order_by = [at, is_event, f"_begins.{tie_break}", F.hash(*events.columns)]
    ordered = ordered_groups(timeline, [key], order_by)
    matched = ordered.preceding(_state=F.col("_begins")).rows.filter(is_event)
    return matched.select(*events.columns, "_state.*")


def exact_quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    **levels: float,
) -> DataFrame:
    """Return, per group and level, the smallest value whose cumulative share reaches that level.

    ``weight_col`` holds each value's frequency in ``counts``, and each group's total in the result.
    Null values are ignored. Spark's built-in exact percentile would hold all of a group's values
    in the memory of one task.
    """
    ordered = ordered_groups(
        counts.filter(F.col(value_col).isNotNull()), keys, [value_col]
    )
    totals = ordered.rows.groupBy(*keys).agg(F.sum(weight_col).alias("_size"))
    cumulative = lookup(
        ordered.running_sum(_reached=F.col(weight_col)).rows, totals, null_safe=keys
    )

    def quantile(level: float) -> Column:
        fraction = Fraction(str(level))
        meets_level = (
            F.col("_reached") * fraction.denominator
            >= F.col("_size") * fraction.numerator
        )
        return F.min(F.when(meets_level, F.col(value_col)))

    quantiles = (quantile(level).alias(name) for name, level in levels.items())
    return cumulative.groupBy(*keys).agg(
        F.sum(weight_col).alias(weight_col), *quantiles
    )
