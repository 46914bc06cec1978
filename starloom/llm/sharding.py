"""Range-partition rows into balanced shards by histogram sort (Kalé and Krishnan, ICPP 1993).

Rows are ordered by a 64-bit key, and each shard is a key range. To find the boundaries, each pass
computes the exact cumulative bytes below a set of candidate splitters, and the next pass refines
the ranges where no candidate was close enough to its target. These passes read only keys and sizes.
The full rows are shuffled once, at the end. No Python code runs on the executors.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.frames import unpack_rows, pack_rows
from starloom.runtime import materialize, shuffle_partitions, temporary_scratch

# Keys are non-negative. The high bits come from the text hash and the low bits from the id hash.
_KEY_BITS, _ID_BITS = 62, 24
_PROBES_PER_PASS = 1 << 12
# Each shard is sorted in partitions of about this size, with a 25% tolerance.
_PART_BYTES, _PART_TOLERANCE = 128 << 20, 0.25


class Splitter(NamedTuple):
    """A boundary key, with the exact total size and row count below it."""

    key: int
    size: int
    rows: int


class _KeyRange(NamedTuple):
    """The range between two adjacent splitters, ``divisible`` if it has multiple distinct keys."""

    low: Splitter
    high: Splitter
    divisible: bool


def assign_shards(
    docs: DataFrame,
    shards: int,
    tolerance: float = 0.001,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Assign the documents to ``shards`` shards of roughly equal size. Adds:

    - ``size``: the text's length in UTF-8 bytes plus one, so 1 for a null or empty text.
    - ``shard``: the zero-based shard index. Each boundary is off by at most ``tolerance`` times the
      average shard size, or else by half the size of the document that straddles it. Shards may be
      empty if there are too few documents.
    - ``slot``: the zero-based position within the shard, without gaps.

    The order is pseudo-random, except that identical texts are adjacent. They are split across
    shards only when the tolerance requires it, so heavily duplicated texts do not cause skew. Rows
    with the same id and text, including nulls, stay together, and each gets its own slot.
    """
    if shards < 1 or tolerance < 0:
        raise ValueError("shards must be positive, and tolerance not negative")
    spark = docs.sparkSession
    text_hash = F.shiftrightunsigned(F.xxhash64(text_column), 64 - _KEY_BITS + _ID_BITS)
    id_hash = F.shiftrightunsigned(F.xxhash64(id_column), 64 - _ID_BITS)
    keyed = pack_rows(
        docs,
        key=F.shiftleft(text_hash, _ID_BITS) + id_hash,
        size=F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long") + 1,
        id=F.col(id_column),
    )
    with temporary_scratch(spark):
        splitters = _find_splitters(
            materialize(keyed.select("key", "size")), shards, tolerance
        )
    parts_per_shard = len(splitters) // shards

    slot_offsets = [
        s.rows - splitters[i - i % parts_per_shard].rows
        for i, s in enumerate(splitters)
    ]
    with_partition = keyed.withColumn(
        "part", _range_index(F.col("key"), [s.key for s in splitters])
    )
    row_index = F.row_number().over(Window.partitionBy("part").orderBy("key", "id")) - 1
    return unpack_rows(
        with_partition.repartitionById(len(splitters), "part"),
        size=F.col("size"),
        shard=F.floor(F.col("part") / parts_per_shard).cast("int"),
        slot=F.get(_long_array_literal(slot_offsets), "part") + row_index,
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` as Parquet partitioned by shard, with no extra shuffle."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _find_splitters(sizes: DataFrame, shards: int, tolerance: float) -> list[Splitter]:
    """Find the lower bound of each partition. Every shard has the same number of partitions."""
    total_size, n_rows = sizes.agg(
        F.coalesce(F.sum("size"), F.lit(0)), F.count("*")
    ).first()
    parts_per_shard = ceil(
        max(shuffle_partitions(sizes.sparkSession), total_size / _PART_BYTES) / shards
    )
    n_parts = shards * parts_per_shard
    max_part_error = _PART_TOLERANCE * total_size / n_parts
    max_shard_error = min(tolerance * total_size / shards, max_part_error)

    full_range = _KeyRange(
        Splitter(0, 0, 0), Splitter(1 << _KEY_BITS, total_size, n_rows), n_rows > 1
    )
    pending = dict.fromkeys(range(n_parts), full_range)
    splitters, bits = [], _KEY_BITS
    while True:
        for part, key_range in list(pending.items()):
            target = total_size * part / n_parts
            closest = min(
                key_range.low,
                key_range.high,
                key=lambda splitter: abs(splitter.size - target),
            )
            within_tolerance = abs(closest.size - target) <= (
                max_part_error if part % parts_per_shard else max_shard_error
            )
            if within_tolerance or not key_range.divisible:
                splitters.append(closest)
                del pending[part]
        if not pending:
            return sorted(splitters)
        key_ranges = set(pending.values())
        next_bits = max(
            bits - max((_PROBES_PER_PASS // len(key_ranges)).bit_length() - 1, 2), 0
        )
        subranges = _refine_key_ranges(sizes, key_ranges, bits, next_bits)
        for part, key_range in pending.items():
            candidates = subranges[key_range]
            upper_index = bisect_right(
                candidates,
                total_size * part / n_parts,
                key=lambda subrange: subrange.low.size,
            )
            pending[part] = candidates[upper_index - 1]
        bits = next_bits


def _refine_key_ranges(
    sizes: DataFrame, key_ranges: set[_KeyRange], bits: int, next_bits: int
) -> dict[_KeyRange, list[_KeyRange]]:
    """Split each range of ``2^bits`` keys into its non-empty subranges of ``2^next_bits`` keys."""
    ranges_by_prefix = {
        key_range.low.key >> bits: key_range for key_range in key_ranges
    }
    # At most one row per partition is broadcast, and one row per histogram bucket is collected.
    prefixes = sizes.sparkSession.range(1).select(
        F.explode(_long_array_literal(list(ranges_by_prefix))).alias("at")
    )
    histogram = (
        sizes.join(
            F.broadcast(prefixes), F.shiftright("key", bits) == F.col("at"), "left_semi"
        )
        .groupBy(F.shiftright("key", next_bits))
        .agg(F.sum("size"), F.count("*"), F.min("key") < F.max("key"))
    )
    subranges = defaultdict(list)
    for bucket, size, n_rows, divisible in sorted(histogram.collect()):
        key_range = ranges_by_prefix[bucket >> (bits - next_bits)]
        low = subranges[key_range][-1].high if subranges[key_range] else key_range.low
        high = Splitter((bucket + 1) << next_bits, low.size + size, low.rows + n_rows)
        subranges[key_range].append(
            _KeyRange(low._replace(key=bucket << next_bits), high, divisible)
        )
    return subranges


def _range_index(key: Column, starts: Sequence[int]) -> Column:
    """Binary-search ``starts`` for the index of the last value less than or equal to ``key``."""
    steps = F.array(
        *(F.lit(1 << bit) for bit in reversed(range(len(starts).bit_length())))
    )
    bounds = _long_array_literal(starts)
    return F.aggregate(
        steps,
        F.lit(0),
        lambda index, step: F.when(
            F.get(bounds, index + step) <= key, index + step
        ).otherwise(index),
    )


def _long_array_literal(values: Sequence[int]) -> Column:
    """Build an ``array<long>`` literal that takes a single plan node regardless of its length."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")
