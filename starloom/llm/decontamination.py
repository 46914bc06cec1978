"""Detect documents that contain exact or approximate copies of benchmark items."""

from __future__ import annotations

from math import ceil

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import Columns, apply_arrow_udf, sanitize_text
from starloom.llm.cgk import EditSearchConfig, ItemIndex
from starloom.llm.frames import join_materialized, unpack_rows, pack_rows
from starloom.operators.ordered import ordered_groups
from starloom.operators.shapes import union_all
from starloom.runtime import materialize, materialize_result

# The LSH index can be up to about 30 times the size of the item text.
ITEM_BYTES_PER_BLOCK = 4 << 20
_ITEM_OVERHEAD_BYTES = 32


def find_benchmark_items(
    docs_df: DataFrame,
    items_df: DataFrame,
    config: EditSearchConfig = EditSearchConfig(),
    block_bytes: int = ITEM_BYTES_PER_BLOCK,
    text_column: str = "text",
) -> DataFrame:
    """Search the full text of each document for benchmark items.

    ``items_df`` must have ``item_id`` and ``text`` columns. Adds these columns to ``docs_df``:

    - ``leaks``: a sorted array with the best match for each item found, as ``item_id``, ``edits``,
      ``first_word`` and exclusive ``end_word``. Ties go to the earliest passage. Every match is
      verified with an exact edit-distance check.
    - ``contaminated``: whether ``leaks`` is non-empty.

    The item index is broadcast to avoid shuffling documents. If the items exceed ``block_bytes``,
    the documents are scanned once per block of that size and the matches are joined back.

    Null or empty texts and items with no words never match. Duplicate items count once, while
    duplicate documents are each reported. Ids are passed through unchanged and may be null.
    """
    spark = docs_df.sparkSession
    items_df = items_df.select("item_id", sanitize_text("text").alias("text"))
    item_bytes = F.octet_length("text") + _ITEM_OVERHEAD_BYTES
    num_blocks = ceil((items_df.agg(F.sum(item_bytes)).first()[0] or 0) / block_bytes)
    packed_df = pack_rows(docs_df)
    text = sanitize_text(f"row.{text_column}")

    def search_in_blocks() -> DataFrame:
        blocks_df = (
            ordered_groups(items_df, [], ["text"]).running_sum(end=item_bytes).rows
        )
        blocks_df = materialize(
            blocks_df.withColumn("block", F.floor((F.col("end") - 1) / block_bytes))
        )
        leak_dfs = []
        for block in range(num_blocks):
            index_bc = _broadcast_index(
                blocks_df.filter(F.col("block") == block), config
            )
            leak = F.explode(_find_leaks(text, index_bc, items_df)).alias("leak")
            leak_dfs.append(
                materialize(packed_df.select(F.sha2(text, 256).alias("digest"), leak))
            )
            index_bc.destroy()
        return (
            union_all(leak_dfs)
            .groupBy("digest")
            .agg(F.collect_set("leak").alias("leaks"))
        )

    if num_blocks <= 1:
        result_df = packed_df.withColumn(
            "leaks", _find_leaks(text, _broadcast_index(items_df, config), items_df)
        )
    else:
        leaks_df = materialize_result(spark, search_in_blocks)
        hashed_df = packed_df.withColumn("digest", F.sha2(text, 256))
        result_df = join_materialized(
            hashed_df, leaks_df, ["digest"], "left", spread_by="string(row)"
        )
    distinct_leaks = F.sort_array(F.array_distinct(F.coalesce("leaks", F.array())))
    return unpack_rows(
        result_df, leaks=distinct_leaks, contaminated=F.size(distinct_leaks) > 0
    )


def _broadcast_index(items_df: DataFrame, config: EditSearchConfig) -> Broadcast:
    table = items_df.select("item_id", "text").toArrow()
    index = ItemIndex(table["text"].combine_chunks(), config)
    return items_df.sparkSession.sparkContext.broadcast(
        (table["item_id"].to_pylist(), index)
    )


def _find_leaks(text: Column, index_bc: Broadcast, items_df: DataFrame) -> Column:
    def search(texts: pa.Array) -> Columns:
        ids, index = index_bc.value
        return {
            "leaks": [
                [(ids[m.item], *m[1:]) for m in matches]
                for matches in index.matches(texts)
            ]
        }

    id_type = items_df.schema["item_id"].dataType.simpleString()
    ddl = f"leaks array<struct<item_id: {id_type}, edits: int, first_word: long, end_word: long>>"
    return apply_arrow_udf(search, ddl, text, slice_bytes=1 << 19)["leaks"]
