"""Join helpers for large tables and skewed keys.

These functions never force a broadcast. Spark automatically broadcasts inputs below the session's
size threshold, and these functions handle the inputs that exceed it.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.runtime import (
    estimated_bytes,
    fits_broadcast,
    materialize,
    shuffle_partitions,
)

# A key is salted if its share of rows exceeds 1 / _MAX_HOT_KEYS, which bounds the hot key count.
_MAX_HOT_KEYS = 500
_PARTS_PER_PARTITION = 16

# Adjacent integer keys are grouped into blocks of 2^10.
_BLOCK_BITS = 10
# Limits on the blocks collected to the driver and on the scan ranges they are merged into.
_MOST_BLOCKS, _MOST_RANGES = 4096, 32


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str] = (),
    null_safe: Sequence[str] = (),
    how: str = "left",
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with few rows per key, on columns of the same name.

    Nulls never match in the ``on`` columns, while the ``null_safe`` columns use null-safe equality.
    Join keys appear once in the result, with their values from ``rows``.

    In a shuffle join, adaptive query execution splits a skewed key across tasks, unless an input
    reuses an aggregation's partitioning or a later step reuses the join's. Null-safe equality
    hashes differently from any grouping, so using it for every key prevents both cases.
    """
    non_null_keys = _as_list(on)
    aliases = {column: f"_table_{column}" for column in (*non_null_keys, *null_safe)}
    if non_null_keys:
        table = table.filter(
            " AND ".join(f"{column} IS NOT NULL" for column in non_null_keys)
        )
    condition = F.expr(
        " AND ".join(f"{left} <=> {right}" for left, right in aliases.items())
    )
    return rows.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    null_safe: Sequence[str] = (),
    how: str = "left",
    *,
    keys_from: DataFrame,
    spread_by: str,
) -> DataFrame:
    """Run a salted ``lookup`` for joins where skew is expected, such as facts to dimensions.

    Unless ``table`` will be broadcast, a top-k sketch finds hot keys in ``keys_from``, which should
    be the stored source of ``rows``. Each hot key's rows are hashed on ``spread_by`` into salt
    buckets much smaller than a partition, and its ``table`` row is replicated to each bucket.
    """
    key_hash = f"xxhash64({', '.join([*_as_list(on), *null_safe])})"
    hot_keys = (
        {}
        if fits_broadcast(table)
        else _estimate_hot_key_frequencies(keys_from, key_hash)
    )
    if not hot_keys:
        return lookup(rows, table, on, null_safe, how)
    total_buckets = _PARTS_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    buckets_by_key = ", ".join(
        f"{key}L, {ceil(share * total_buckets)}" for key, share in hot_keys.items()
    )
    num_buckets = f"if({key_hash} IN ({', '.join(map(str, hot_keys))}), map({buckets_by_key})[{key_hash}], 1)"
    salted = rows.selectExpr("*", f"pmod(hash({spread_by}), {num_buckets}) AS _salt")
    replicated = table.selectExpr(
        "*", f"explode(sequence(0, {num_buckets} - 1)) AS _salt"
    )
    return lookup(salted, replicated, on, [*null_safe, "_salt"], how).drop("_salt")


def is_hot_key(rows: DataFrame, columns: Sequence[str]) -> Column:
    """Build a predicate matching the hot keys found by a top-k sketch of the stored ``rows``."""
    key_hash = f"xxhash64({', '.join(columns)})"
    return F.expr(key_hash).isin(list(_estimate_hot_key_frequencies(rows, key_hash)))


def prefilter_by_keys(
    target: DataFrame, source: DataFrame, key: str, clustered: bool = False
) -> DataFrame:
    """Prune non-matching rows from ``target`` before a join, without shuffling it.

    All rows whose key is in ``source`` are kept, and others may be. The source keys are applied as
    a semi-join if they fit in a broadcast. For ``clustered`` integer keys, such as a day's order
    numbers, range predicates are pushed down so the scan skips the rest of a sorted table. Their
    key blocks often fit in a broadcast even when the individual keys do not.
    """
    join_key = F.col(key)
    source_keys = source.select(join_key.alias("_wanted"))
    clustered = clustered and source_keys.dtypes == [("_wanted", "bigint")]
    if clustered and estimated_bytes(target):
        predicates = (
            f"{key} BETWEEN {low}L AND {high}L" for low, high in key_ranges(source, key)
        )
        target = target.filter(" OR ".join(predicates) or "false")
    if fits_broadcast(target):
        return target
    if not fits_broadcast(source_keys):
        if clustered:
            join_key = F.shiftright(key, _BLOCK_BITS)
        source_keys = materialize(source.select(join_key.alias("_wanted")).distinct())
        if not fits_broadcast(source_keys):
            return target
    return target.join(source_keys, join_key == F.col("_wanted"), "left_semi")


def key_ranges(rows: DataFrame, key: str) -> list[tuple[int, int]]:
    """Return a few inclusive ranges covering an integer key's values, split at the widest gaps."""
    keys = rows.select(key).dropna()
    for bits in range(_BLOCK_BITS, 64, 6):
        blocks = keys.groupBy(F.shiftright(key, bits)).agg(F.min(key), F.max(key))
        spans = [(low, high) for _, low, high in sorted(blocks.take(_MOST_BLOCKS + 1))]
        if len(spans) <= _MOST_BLOCKS:
            break
    if not spans:
        return []
    gaps = [
        (high, low)
        for (_, high), (low, _) in pairwise(spans)
        if low - high >> _BLOCK_BITS
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MOST_RANGES - 1]
    bounds = sorted(
        [spans[0][0], *(bound for gap in widest_gaps for bound in gap), spans[-1][1]]
    )
    return list(zip(bounds[::2], bounds[1::2]))


def _as_list(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)


def _estimate_hot_key_frequencies(rows: DataFrame, key_expr: str) -> dict[int, float]:
    row_count, top_keys = rows.selectExpr(
        "count(*)", f"approx_top_k({key_expr}, {_MAX_HOT_KEYS})"
    ).first()
    return {
        key: count / row_count
        for key, count in top_keys
        if count * _MAX_HOT_KEYS > row_count
    }
