"""Exact substring deduplication: remove passages seen earlier in the corpus, using suffix arrays.

A *window* is a substring of ``min_bytes`` bytes. A global suffix array would make equal windows
adjacent, but would not fit in one task. Suffixes are therefore partitioned by their window's
*anchor* (minimizer), the minimum hash of its short substrings. Equal windows have equal anchors, so
each partition can be sorted independently. Consecutive windows usually share an anchor, so they are
shuffled together as one *segment* of text.

1. Count the anchors. A unique anchor cannot be part of a repeat, so its text is never shuffled.
2. For hot (skewed) anchors, deduplicate equal segments and keep the earliest. This handles any
   number of exact copies.
3. If an anchor is still hot, split its segments again using longer anchors. The longest is the
   whole window, which leaves one segment per anchor.
4. Sort the suffixes of each block of segments, and use the longest common prefix (LCP) array to
   find each window's first occurrence. All other windows in the segments from step 1 are repeats.

Hashes are used only for partitioning. Equality is always checked on the actual bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm import arrays
from starloom.llm.batches import (
    SLICE_BYTES,
    Columns,
    apply_arrow_udf,
    map_partitions,
    sanitize_text,
)
from starloom.llm.frames import (
    join_materialized,
    short_lived_shuffles,
    unpack_rows,
    pack_rows,
)
from starloom.llm.suffix_sort import compute_lcp_array, sort_suffixes
from starloom.operators.shapes import explode_variants, union_all
from starloom.runtime import materialize, materialize_result, shuffle_partitions

# A document is keyed by id and text. ``variant`` distinguishes different texts with the same id.
_DOCUMENT = ["doc", "variant"]
_PLACE = [*_DOCUMENT, "start"]
_LAST_ID = 2**63 - 1

_BLOCK_BYTES = 1 << 19
# An anchor is hot above half the average segment count per partition, clamped to these bounds.
_HOT_SEGMENTS = (256, 20_000)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 100,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs earlier.

    Earlier means a smaller integer id, or a lower offset in the same text. Matches are found in the
    original input, may overlap their earlier occurrence, and never span documents. Adds:

    - ``removed_spans``: the maximal removed byte ranges, as ``start`` and exclusive ``end``.
    - ``kept_bytes``: the exact remaining bytes.
    - ``kept_text``: the remaining bytes as text, without characters split by a span boundary.

    Null, empty and short texts have nothing removed. Rows with the same id and text count as one
    document and get the same result. Different texts with the same id are ordered by hash, and null
    ids sort last. Texts of any length are supported by searching in overlapping chunks.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    spark = docs.sparkSession
    packed = pack_rows(
        docs,
        doc=F.coalesce(F.col(id_column).cast("long"), F.lit(_LAST_ID)),
        variant=F.hash(text_column),
    )
    content = sanitize_text(f"row.{text_column}").cast("binary")
    texts = packed.select(*_DOCUMENT, content.alias("bytes"))
    with short_lived_shuffles(spark):
        repeats = materialize_result(
            spark, lambda: _find_repeated_windows(texts, min_bytes)
        )
    removal_result = apply_arrow_udf(
        partial(_remove_repeated_spans, width=min_bytes),
        "spans array<struct<start: long, end: long>>, bytes binary, text string",
        content,
        F.coalesce("edges", F.array()),
    )
    return unpack_rows(
        join_materialized(packed, repeats, _DOCUMENT, "left").withColumn(
            "cut", removal_result
        ),
        removed_spans=F.col("cut.spans"),
        kept_bytes=F.coalesce("cut.bytes", content),
        kept_text=F.coalesce("cut.text", content.cast("string")),
    )


def _find_repeated_windows(texts: DataFrame, width: int) -> DataFrame:
    """Return the boundaries (``edges``) of repeated-window runs for each document that has any."""
    spark = texts.sparkSession
    anchor_lengths = sorted({max(1, width // 3), max(1, width * 4 // 5), width})
    chunks = _split_into_chunks(texts, width)
    candidates = materialize_result(
        spark, lambda: _with_shared_anchors(chunks, width, anchor_lengths[0])
    )

    cold_segments = []
    segments = materialize(
        _extract_segments(join_materialized(chunks, candidates, _PLACE), width)
    )
    min_threshold, max_threshold = _HOT_SEGMENTS
    hot_threshold = min(
        max(segments.count() // (2 * shuffle_partitions(spark)), min_threshold),
        max_threshold,
    )
    for length in anchor_lengths:
        anchor_counts = segments.groupBy("anchor").count()
        hot_anchors = materialize(
            anchor_counts.filter(F.col("count") > hot_threshold).select("anchor")
        )
        if hot_anchors.isEmpty():
            break
        cold_segments.append(
            join_materialized(
                segments, hot_anchors, ["anchor"], "left_anti", spread_by="doc, start"
            )
        )
        hot_segments = join_materialized(
            segments, hot_anchors, ["anchor"], "left_semi", spread_by="doc, start"
        )
        if length > anchor_lengths[0]:
            repartitioned = hot_segments.repartition(*_PLACE)
            hot_segments = _extract_segments(
                repartitioned.withColumn("runs", _anchor_runs(width, length)), width
            )
        segments = materialize(_earliest_segments(hot_segments))

    partitioned = (
        union_all([*cold_segments, segments])
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    first_occurrences = map_partitions(
        partitioned,
        lambda batches: (
            _first_occurrences(block, width) for block in _rebatch_by_anchor(batches)
        ),
        "doc long, variant int, start long, windows int",
        sized_by="bytes",
        slice_bytes=_BLOCK_BYTES,
    )
    candidate_runs = candidates.select(*_PLACE, F.inline("runs")).withColumn(
        "start", F.col("start") + F.col("first")
    )
    deltas = _runs_to_deltas(candidate_runs, 1).unionByName(
        _runs_to_deltas(first_occurrences, -1)
    )
    edges = (
        deltas.groupBy(*_DOCUMENT, "at")
        .agg(F.sum("step").alias("step"))
        .filter("step != 0")
    )
    return edges.groupBy(*_DOCUMENT).agg(
        F.sort_array(F.collect_list("at")).alias("edges")
    )


def _split_into_chunks(texts: DataFrame, width: int) -> DataFrame:
    """Split texts into overlapping chunks so that each window is contained in exactly one."""
    size = F.length("bytes").cast("long")
    starts = F.when(
        size >= width, F.sequence(F.lit(0), size - width, F.lit(SLICE_BYTES))
    )
    chunk = F.substring(
        "bytes", F.col("start").cast("int") + 1, SLICE_BYTES + width - 1
    )
    return texts.withColumn("start", F.explode(starts)).withColumn("bytes", chunk)


def _with_shared_anchors(chunks: DataFrame, width: int, length: int) -> DataFrame:
    """Return each chunk's ``runs`` of windows whose anchor also occurs at another position."""
    anchored = materialize(
        chunks.select(*_PLACE, _anchor_runs(width, length).alias("runs"))
    )
    runs = anchored.select(*_PLACE, F.inline("runs"))
    anchor_counts = runs.groupBy("anchor").agg(
        F.sum(F.col("recurs").cast("int") + 1).alias("places")
    )
    shared_anchors = materialize(anchor_counts.filter("places > 1").select("anchor"))
    candidates = join_materialized(
        runs, shared_anchors, ["anchor"], "left_semi", spread_by="doc, start"
    )
    run = F.struct("anchor", "first", "windows")
    return candidates.groupBy(*_PLACE).agg(F.collect_set(run).alias("runs"))


def _extract_segments(df: DataFrame, width: int) -> DataFrame:
    """Explode ``runs`` into one row per run, keeping only the bytes that its windows cover."""
    run_offset = F.col("first")
    return df.select(*_PLACE, "bytes", F.inline("runs")).select(
        "anchor",
        F.substring("bytes", run_offset + 1, F.col("windows") + width - 1).alias(
            "bytes"
        ),
        *_DOCUMENT,
        (F.col("start") + run_offset).alias("start"),
    )


def _earliest_segments(segments: DataFrame) -> DataFrame:
    earliest = segments.groupBy("anchor", "bytes").agg(
        F.min(F.struct(*_PLACE)).alias("place")
    )
    return earliest.select("anchor", "bytes", "place.*")


def _runs_to_deltas(runs: DataFrame, sign: int) -> DataFrame:
    """Convert each run to sweep-line deltas: ``sign`` at its start and ``-sign`` at its end."""
    start_delta = {"at": F.col("start"), "step": F.lit(sign)}
    end_delta = {"at": F.col("start") + F.col("windows"), "step": F.lit(-sign)}
    return runs.select(*_DOCUMENT, explode_variants(start_delta, end_delta))


def _anchor_runs(width: int, length: int) -> Column:
    """Find the runs of consecutive windows in ``bytes`` that share an anchor of ``length`` bytes.

    ``recurs`` is true if the run may contain its anchor twice, and so may have an internal repeat.
    """
    schema = (
        "runs array<struct<anchor: long, first: int, windows: int, recurs: boolean>>"
    )
    return apply_arrow_udf(
        partial(_find_runs, width=width, length=length), schema, F.col("bytes")
    )["runs"]


def _find_runs(texts: pa.Array, width: int, length: int) -> Columns:
    data, offsets = arrays.flatten_bytes(texts)
    hashes_per_window = width - length + 1
    hashes = arrays.RollingHash(data).sliding(length)
    anchors = _sliding_minimum(hashes, hashes_per_window)

    is_start = arrays.is_run_start(anchors)
    is_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_start)
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(anchors)), offsets[text_indices + 1] - width + 1
    )

    # Periodic text keeps one anchor indefinitely, so split long runs. Drop runs that span texts.
    n_splits = np.maximum(-((starts - ends) // hashes_per_window), 0)
    text_indices = np.repeat(text_indices, n_splits)
    ends = np.repeat(ends, n_splits)
    starts = np.repeat(starts, n_splits) + hashes_per_window * arrays.concat_ranges(
        np.zeros_like(n_splits), n_splits
    )
    n_windows = np.minimum(ends - starts, hashes_per_window)

    # If two windows d bytes apart are equal, the anchor occurs twice in the run, d bytes apart.
    # An anchor is the minimum hash of an enclosing window, so only those positions need counting.
    padded = np.pad(
        ~anchors, hashes_per_window - 1, constant_values=np.iinfo(np.uint64).max
    )
    anchor_positions = np.flatnonzero(
        hashes == ~_sliding_minimum(padded, hashes_per_window)
    )
    low, high = np.searchsorted(
        anchor_positions, [starts, starts + n_windows + hashes_per_window - 1]
    )
    is_match = hashes[
        anchor_positions[arrays.concat_ranges(low, high - low)]
    ] == np.repeat(anchors[starts], high - low)
    runs = {
        "anchor": anchors[starts].view(np.int64),
        "first": starts - offsets[text_indices],
        "windows": n_windows,
        "recurs": arrays.segment_sum(is_match, arrays.sizes_to_offsets(high - low)) > 1,
    }
    list_offsets = np.searchsorted(text_indices, np.arange(len(offsets)))
    return {"runs": arrays.lists(pa.record_batch(runs).to_struct_array(), list_offsets)}


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by anchor so that no anchor spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        anchors = batch["anchor"].to_numpy()
        last_anchor_start = int(np.searchsorted(anchors, anchors[-1]))
        if last_anchor_start:
            yield pa.concat_batches([*pending, batch.slice(0, last_anchor_start)])
            pending = []
        pending.append(batch.slice(last_anchor_start))
    if pending:
        yield pa.concat_batches(pending)


def _first_occurrences(block: pa.RecordBatch, width: int) -> Columns:
    """Return the runs of windows that are first occurrences within a block of segments."""
    # After this sort, a window's earliest occurrence is the one with the lowest position.
    block = block.sort_by([(name, "ascending") for name in _PLACE])
    content, offsets = arrays.flatten_bytes(block["bytes"])
    # UTF-8 never uses byte 255, so adding one frees the zero byte as a segment terminator.
    data = np.insert(content + np.uint8(1), offsets[1:], 0)
    segment_starts = offsets[:-1] + np.arange(len(block))
    is_window = np.zeros(len(data), bool)
    is_window[arrays.concat_ranges(segment_starts, np.diff(offsets) - width + 1)] = True

    suffix_array = sort_suffixes(data, is_window, width)
    group_starts = np.flatnonzero(compute_lcp_array(data, suffix_array, width) < width)
    is_first = np.zeros(len(data), bool)
    is_first[np.minimum.reduceat(suffix_array, group_starts)] = True

    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_first, prepend=False)).reshape(-1, 2).T
    )
    segment_indices = np.searchsorted(segment_starts, run_starts, "right") - 1
    return {
        "doc": block["doc"].take(segment_indices),
        "variant": block["variant"].take(segment_indices),
        "start": block["start"].to_numpy()[segment_indices]
        + run_starts
        - segment_starts[segment_indices],
        "windows": run_ends - run_starts,
    }


def _remove_repeated_spans(texts: pa.Array, edges: pa.Array, width: int) -> Columns:
    """Return the spans covered by repeated windows and the remaining content (null if unchanged)."""
    result = {"spans": [], "bytes": [], "text": []}
    for text, text_edges in zip(texts, edges.to_pylist()):
        spans: list[tuple[int, int]] = []
        for start, end in zip(text_edges[::2], text_edges[1::2]):
            if spans and start <= spans[-1][1]:
                start = spans.pop()[0]
            spans.append((start, end + width - 1))
        content = text.as_py() if spans else b""
        bounds = [0, *(edge for span in spans for edge in span), len(content)]
        kept_parts = [
            content[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        ]
        result["spans"].append(spans)
        result["bytes"].append(b"".join(kept_parts) if spans else None)
        result["text"].append(
            "".join(part.decode(errors="ignore") for part in kept_parts)
            if spans
            else None
        )
    return result
