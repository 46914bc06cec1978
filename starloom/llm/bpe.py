"""Encode a corpus with a BPE tokenizer, caching the tokens of repeated passages.

Texts are split with content-defined chunking, so a passage yields the same chunks at any position.
Spark counts chunks by hash across the corpus. Repeated chunks are encoded once and broadcast as a
cache, most frequent first, up to a size budget. Each task looks up its chunks in the cache, encodes
the misses, and re-encodes around chunk boundaries. The budget only affects performance: the token
ids always match those from running the tokenizer on the full text.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm import arrays
from starloom.llm.batches import Columns, apply_arrow_udf, map_slices, sanitize_text
from starloom.llm.chunked_bpe import (
    Chunker,
    EncodedBatch,
    EncodedChunkCache,
    load_codec,
)
from starloom.llm.frames import short_lived_shuffles, expand_struct
from starloom.runtime import materialize, temporary_scratch

# Including token ids, the chunk cache uses about three times this much memory.
SHARED_CHUNK_BYTES = 8 << 20
_CHUNK_OVERHEAD = 64
_SLICE_BYTES = 1 << 19


def encode_texts(
    docs_df: DataFrame,
    tokenizer_json: str,
    decoded: bool = False,
    chunker: Chunker = Chunker(),
    shared_bytes: int = SHARED_CHUNK_BYTES,
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text into an ``ids`` column, with no added special tokens, truncation or padding.

    ``tokenizer_json`` must define a BPE tokenizer that drops whitespace or attaches it to the next
    word; other tokenizers are rejected. If ``decoded`` is true, the ids are also decoded into a
    ``decoded`` column in the same pass. For a byte-level tokenizer, this round trip is lossless.

    Null or empty texts produce an empty list. Duplicate rows are preserved and each is encoded.
    Documents are never shuffled.
    """
    load_codec(tokenizer_json)
    spark = docs_df.sparkSession
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer_json)
    with short_lived_shuffles(spark), temporary_scratch(spark):
        texts_df = docs_df.select(sanitize_text(text_column).alias("text"))
        hashes = _select_frequent_hashes(texts_df, chunker, shared_bytes)
        cache_bc = spark.sparkContext.broadcast(
            _encode_shared_chunks(texts_df, hashes, chunker, tokenizer_bc)
        )

    def encode(batch: pa.Array) -> Columns:
        codec = load_codec(tokenizer_bc.value)
        ids = codec.encode(batch, chunker, cache_bc.value)
        return {"ids": ids, "decoded": codec.decode(ids) if decoded else None}

    ddl = "ids array<int>, decoded string" if decoded else "ids array<int>"
    return expand_struct(
        docs_df,
        apply_arrow_udf(
            encode, ddl, sanitize_text(text_column), slice_bytes=_SLICE_BYTES
        ),
    )


def decode_ids(
    df: DataFrame, tokenizer_json: str, ids_column: str = "ids"
) -> DataFrame:
    """Decode each list of token ids into a ``decoded`` column, keeping special tokens.

    A null list decodes to an empty string. Null and out-of-vocabulary ids are skipped.
    """
    load_codec(tokenizer_json)
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(tokenizer_json)

    def decode(ids: pa.Array) -> Columns:
        return {"decoded": load_codec(tokenizer_bc.value).decode(ids)}

    return expand_struct(
        df, apply_arrow_udf(decode, "decoded string", F.coalesce(ids_column, F.array()))
    )


def _chunk_and_hash(texts: pa.Array, chunker: Chunker) -> tuple[pa.Array, np.ndarray]:
    data, offsets = arrays.flatten_bytes(texts)
    bounds = chunker.bounds(data, offsets)
    hashes = arrays.RollingHash(data).between(bounds[:-1], bounds[1:])
    return arrays.unflatten_bytes(data, bounds), hashes.view(np.int64)


def _get_chunk_metadata(chunker: Chunker, part: pa.RecordBatch) -> Columns:
    chunks, hashes = _chunk_and_hash(part["text"], chunker)
    return {
        "hash": hashes,
        "size": np.diff(arrays.flatten_bytes(chunks)[1]) + _CHUNK_OVERHEAD,
    }


def _select_frequent_hashes(
    texts_df: DataFrame, chunker: Chunker, max_bytes: int
) -> np.ndarray:
    """Return the sorted hashes of the most frequent repeated chunks that fit in ``max_bytes``."""
    metadata_df = map_slices(
        texts_df, partial(_get_chunk_metadata, chunker), "hash long, size long"
    )
    # Use coarse ranks (64 per doubling of the count) so there are few per-rank totals to collect.
    rank_col = 64 * F.floor(F.log2("count")) + F.pmod("hash", F.lit(64))
    repeated_df = metadata_df.groupBy("hash", "size").count().filter("count > 1")
    ranked_df = materialize(repeated_df.withColumn("rank", rank_col))
    ranks, total_bytes = [], 0
    for rank, rank_bytes in sorted(
        ranked_df.groupBy("rank").sum("size").collect(), reverse=True
    ):
        if total_bytes + rank_bytes <= max_bytes:
            ranks.append(rank)
            total_bytes += rank_bytes
    return np.sort(
        ranked_df.filter(F.col("rank").isin(ranks))
        .select("hash")
        .toArrow()[0]
        .to_numpy()
    )


def _encode_shared_chunks(
    texts_df: DataFrame,
    frequent_hashes: np.ndarray,
    chunker: Chunker,
    tokenizer_bc: Broadcast,
) -> EncodedChunkCache:
    def extract_frequent_chunks(part: pa.RecordBatch) -> Columns:
        chunks, hashes = _chunk_and_hash(part["text"], chunker)
        return {
            "chunk": chunks.filter(
                arrays.lookup_sorted(frequent_hashes, hashes) >= 0
            ).unique()
        }

    def encode(part: pa.RecordBatch) -> Columns:
        encoded = load_codec(tokenizer_bc.value).encode_words(part["chunk"])
        return {"chunk": part["chunk"], **encoded._asdict()}

    chunks_df = map_slices(texts_df, extract_frequent_chunks, "chunk binary").distinct()
    ddl = "chunk binary, ids array<int>, word_tokens array<int>"
    table = map_slices(chunks_df, encode, ddl, sized_by="chunk").toArrow()
    chunk_column, *encoded_columns = (
        column.combine_chunks() for column in table.columns
    )
    return EncodedChunkCache(chunk_column, EncodedBatch(*encoded_columns))
