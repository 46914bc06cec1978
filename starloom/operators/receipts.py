"""Track processed feed rows in bitmaps to distinguish redelivered rows from new ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.changes import BATCH_ID
from starloom.operators.joins import lookup
from starloom.operators.shapes import union_all
from starloom.runtime import materialize

_BLOCK_EXPR = "shiftright(feed_seq, 6)"
_BIT_MASK_EXPR = "shiftleft(1L, int(feed_seq & 63))"


def build_seen_bitmaps(feed: DataFrame) -> DataFrame:
    """Encode each batch's ``feed_seq`` values as bitmap rows for ``SEEN_ROWS``."""
    blocks = feed.groupBy(BATCH_ID, F.expr(_BLOCK_EXPR).alias("block"))
    return blocks.agg(F.bit_or(F.expr(_BIT_MASK_EXPR)).alias("bits"))


def filter_unseen_rows(feed: DataFrame, seen_bitmaps: DataFrame) -> DataFrame:
    """Return the feed rows not in ``seen_bitmaps``. Only bitmaps are shuffled to identify them."""
    incoming_bitmaps = build_seen_bitmaps(feed).withColumnRenamed("bits", "offered")
    unseen_bitmaps = (
        incoming_bitmaps.unionByName(seen_bitmaps, allowMissingColumns=True)
        .groupBy(BATCH_ID, F.col("block").alias("_block"))
        .agg(F.expr("bit_or(offered) & ~coalesce(bit_or(bits), 0) AS _new"))
        .filter("_new != 0")
    )
    with_block = feed.withColumn("_block", F.expr(_BLOCK_EXPR))
    joined = lookup(
        with_block, materialize(unseen_bitmaps), [BATCH_ID, "_block"], how="inner"
    )
    return joined.filter(f"_new & {_BIT_MASK_EXPR} != 0").select(*feed.columns)


def deduplicate_deliveries(deliveries: Sequence[DataFrame]) -> DataFrame:
    """Union stored deliveries, dropping rows already present in an earlier delivery."""
    first, *later = deliveries
    bitmaps = [
        materialize(build_seen_bitmaps(delivery)) for delivery in deliveries[:-1]
    ]
    unseen_dfs = (
        filter_unseen_rows(delivery, union_all(bitmaps[:i]))
        for i, delivery in enumerate(later, 1)
    )
    return union_all([first, *unseen_dfs])
