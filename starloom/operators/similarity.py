"""Find strings within a small edit distance without comparing every pair.

Two exact filters generate candidate pairs through equi-joins, and edit distance verifies them:

- *Segments* (Pass-Join; Li, Deng, Wang and Feng, VLDB 2012). Split a string into three segments;
  two edits leave one intact, at a nearby position in the other string. This needs few join keys per
  string, but all strings that share a segment, such as a surname, become candidates.
- *Deletions* (FastSS; Bocek, Hunt and Stiller, 2007). Similar strings become equal once up to two
  characters are deleted from each. This needs many join keys per string, but only similar strings
  become candidates.

Segments are used wherever they are selective, and deletions for short strings with a hot (very
frequent) segment. Long strings with a hot segment, such as shared boilerplate, have that segment
removed. The remainders of two similar strings are also similar, so the search repeats on them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import lookup
from starloom.operators.shapes import union_all
from starloom.runtime import checkpoint, materialize, shuffle_partitions

MAX_EDITS = 2

# The number of deletion keys is quadratic in the length, so longer strings are shortened first.
_MAX_LENGTH_FOR_DELETIONS = 48
# A string yields one remainder per hot segment, so remainders use a lower hot-key threshold.
_REMAINDER_GROUP_THRESHOLD = 8


def find_similar_pairs(
    df: DataFrame, block_cols: Sequence[str], text_col: str, crowd: int = 256
) -> DataFrame:
    """Return all pairs of distinct strings within a block that are at most ``MAX_EDITS`` apart.

    An edit inserts, deletes or replaces one code point. The result has the ``block_cols``, ``one``,
    ``other`` (the greater string) and ``distance``. Rows with nulls are ignored. A segment is hot
    if more than ``crowd`` strings contain it; this threshold affects the cost but not the result.
    """
    pair_cols = "one", "other"
    return (
        find_candidate_pairs(df, block_cols, text_col, crowd)
        .withColumn("distance", F.levenshtein(*pair_cols, MAX_EDITS))
        .filter(F.col("distance") > 0)
        .withColumns({"one": F.least(*pair_cols), "other": F.greatest(*pair_cols)})
        .distinct()
    )


def find_candidate_pairs(
    df: DataFrame, block_cols: Sequence[str], text_col: str, crowd: int
) -> DataFrame:
    """Return the (``one``, ``other``) pairs that pass the filters, possibly with duplicates.

    ``_rest`` is the remainder of a string still to be compared, and ``_group`` is a hash of its
    block and the segments removed so far.
    """
    distinct_texts = (
        df.select(*block_cols, F.col(text_col).alias("one")).dropna().distinct()
    )
    block_hash = F.xxhash64(F.lit(0), *block_cols)
    texts = materialize(
        distinct_texts.withColumns({"_group": block_hash, "_rest": F.col("one")})
    )
    candidates = []
    while True:
        segments = texts.select("*", F.inline(_segment_keys()))
        probes = texts.select("*", F.inline(_probe_segment_keys()))
        is_long = (F.length("_rest") > _MAX_LENGTH_FOR_DELETIONS).alias("_long")
        hot_keys = materialize(
            segments.groupBy("_key", is_long).count().filter(F.col("count") > crowd)
        )
        selective = lookup(segments, hot_keys, "_key", how="left_anti")
        segment_index = selective.select(
            "_key", *block_cols, F.col("one").alias("other")
        )
        candidates.append(
            lookup(probes, segment_index, ["_key", *block_cols], how="inner")
        )

        # A string also probes its own segments, so this has both sides of every pair skipped above.
        hot_probes = lookup(probes, hot_keys, "_key", how="inner")
        any_short, any_long = hot_keys.agg(
            F.max(~F.col("_long")), F.max("_long")
        ).first()
        if any_short:
            short_texts = hot_probes.filter("NOT _long").select(texts.columns)
            candidates.append(_symmetric_delete_pairs(short_texts, block_cols))
        if not any_long:
            return union_all(
                pairs.select(*block_cols, "one", "other") for pairs in candidates
            )
        remainder_expr = "overlay(_rest PLACING '' FROM _from FOR _size) AS _rest"
        remainders = hot_probes.filter("_long").selectExpr(
            *block_cols, "one", "_key AS _group", remainder_expr
        )
        texts = materialize(remainders.distinct())
        crowd = min(crowd, _REMAINDER_GROUP_THRESHOLD)


def _segment_key(length_diff: int, segment: int, shift: int) -> str:
    """Build the SQL for a segment's join key, position and size.

    Boundaries are those of a remainder ``length_diff`` characters shorter, offset by ``shift``.
    """
    length = f"(length(_rest) - {length_diff})"
    start, end = (
        f"int({length} * {boundary} div {MAX_EDITS + 1})"
        for boundary in (segment, segment + 1)
    )
    position = f"{start} + {shift + 1}"
    size = f"{end} - {start}"
    key = f"xxhash64(_group, {length}, {segment}, substring(_rest, {position}, {size}))"
    return f"struct({key} AS _key, {position} AS _from, {size} AS _size)"


def _segment_keys() -> Column:
    keys = (_segment_key(0, segment, 0) for segment in range(MAX_EDITS + 1))
    return F.expr(f"array({', '.join(keys)})")


def _probe_segment_keys() -> Column:
    """Build probe keys; any similar string of equal or shorter length matches at least one.

    Some intact segment has at most as many edits before it as there are segments before it, and
    likewise after it, which limits how far it can have shifted.
    """
    keys = (
        _segment_key(length_diff, segment, shift)
        for length_diff in range(MAX_EDITS + 1)
        for segment in range(MAX_EDITS + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= MAX_EDITS - segment
    )
    return F.expr(f"array({', '.join(keys)})")


def _symmetric_delete_pairs(texts: DataFrame, block_cols: Sequence[str]) -> DataFrame:
    """Return pairs whose remainders match after deleting up to ``MAX_EDITS`` characters from each.

    Variants are numerous, so only a hash and a row ID are shuffled for each. A hash collision only
    adds a candidate.
    """
    num_partitions = shuffle_partitions(texts.sparkSession)
    repartitioned = texts.repartition(num_partitions, *texts.columns).distinct()
    with_ids = checkpoint(
        repartitioned.withColumn("_tag", F.monotonically_increasing_id())
    )
    variants = with_ids.selectExpr("_tag", "_group", "_rest", "1 AS _at")
    for _ in range(MAX_EDITS):
        # Delete from left to right. Deleting just past the end is a no-op.
        positions = F.expr("explode(sequence(_at, length(_rest) + 1))")
        variants = variants.withColumn("_at", positions).withColumn(
            "_rest", F.expr("overlay(_rest PLACING '' FROM _at FOR 1)")
        )
    keys = variants.select(F.xxhash64("_group", "_rest").alias("_key"), "_tag")
    # Force a sort-merge join: Spark's size estimate misses the fan-out and could cause a broadcast.
    other_keys = keys.withColumnRenamed("_tag", "_other_tag").hint("merge")
    id_pairs = (
        keys.join(other_keys, "_key")
        .filter("_tag < _other_tag")
        .drop("_key")
        .distinct()
    )
    other_texts = with_ids.selectExpr("_tag AS _other_tag", *block_cols, "one AS other")
    with_first_text = lookup(id_pairs, with_ids, "_tag", how="inner")
    pairs = lookup(
        with_first_text, other_texts, ["_other_tag", *block_cols], how="inner"
    )
    return pairs.drop("_tag", "_other_tag")
