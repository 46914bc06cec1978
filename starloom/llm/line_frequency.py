"""Remove boilerplate lines repeated across a host's documents, e.g. menus, notices and licences."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import sanitize_text
from starloom.llm.frames import (
    join_materialized,
    short_lived_shuffles,
    unpack_rows,
    pack_rows,
)
from starloom.runtime import materialize, materialize_result

# If no host has more common lines than this, documents are joined to a single list per host.
LINES_PER_HOST_LIST = 2000


@dataclass(frozen=True)
class LineFrequencyThresholds:
    """Thresholds for classifying lines as common and flagging documents as ``depleted``.

    A line is common if it appears in more than ``max_documents`` of a host's documents, regardless
    of host size. Lines shorter than ``min_chars`` after normalisation can also repeat by chance, so
    their threshold rises to ``max_share`` of the documents, capped at ``max_short_documents``.
    A document is flagged if the fraction of characters retained is below ``min_kept_share``.
    """

    max_documents: int = 4
    max_share: float = 0.002
    min_kept_share: float = 0.5
    min_chars: int = 10
    max_short_documents: int = 20


def remove_common_lines(
    docs: DataFrame,
    limits: LineFrequencyThresholds = LineFrequencyThresholds(),
    host_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove each host's common lines from all of its documents. Adds these columns:

    - ``clean_text``: the remaining lines, unchanged and in order.
    - ``n_removed_lines``: the number of lines removed.
    - ``depleted``: whether less than ``limits.min_kept_share`` of the text remains.

    Lines are compared after lowercasing and collapsing each run of whitespace to one space and each
    run of digits to one digit. Blank lines are never common. Document frequency counts distinct
    ids, so duplicate rows count once, as do all rows with a null id. Null hosts form their own
    group. Null or empty text yields an empty string and is not flagged as ``depleted``.
    """
    spark = docs.sparkSession
    packed = pack_rows(docs, host=F.xxhash64(host_column), doc=F.xxhash64(id_column))
    text = sanitize_text(f"row.{text_column}")
    lines = F.split(text, "\n")

    def to_line_key(normalized_line: Column) -> Column:
        is_short = F.length(normalized_line) < limits.min_chars
        return F.struct(
            F.xxhash64(normalized_line).alias("line"), is_short.alias("short")
        )

    def compute_common_lines() -> DataFrame:
        normalized_lines = F.array_distinct(
            F.array_remove(F.transform(lines, _normalize_line), "")
        )
        line_keys = F.transform(normalized_lines, to_line_key)
        hashed_docs = materialize(
            packed.select("host", "doc", line_keys.alias("lines"))
        )
        return _find_common_lines(hashed_docs, limits)

    with short_lived_shuffles(spark):
        common = materialize_result(spark, compute_common_lines)
    join_keys = common.drop("common").columns
    joined = join_materialized(
        packed, common, join_keys, "left", None if "doc" in join_keys else "doc"
    )

    def should_keep(line: Column) -> Column:
        return ~F.coalesce(F.array_contains("common", _hash_line(line)), F.lit(False))

    cleaned = joined.withColumn("lines", lines).withColumn(
        "kept", F.filter("lines", should_keep)
    )
    cleaned = cleaned.withColumn("clean", F.array_join("kept", "\n"))
    return unpack_rows(
        cleaned,
        clean_text=F.col("clean"),
        n_removed_lines=(F.size("lines") - F.size("kept")).cast("long"),
        depleted=F.length("clean") < limits.min_kept_share * F.length(text),
    )


def _normalize_line(line: Column) -> Column:
    """Normalise case, whitespace and digits for comparison. Blank lines become empty strings."""
    collapsed = F.regexp_replace(F.lower(line), r"[\t-\r]\s*| \s+", " ")
    return F.trim(F.regexp_replace(collapsed, "[0-9]+", "0"))


def _hash_line(line: Column) -> Column:
    """Return the hash of the normalised line, or null if it is blank."""
    return F.when(line.rlike(r"\S"), F.xxhash64(_normalize_line(line)))


def _find_common_lines(docs: DataFrame, limits: LineFrequencyThresholds) -> DataFrame:
    """Return the ``common`` line hashes per ``host``, or per ``doc`` if any host has too many."""
    host_sizes = materialize(
        docs.groupBy("host").agg(F.count_distinct("doc").alias("size"))
    )
    exploded = docs.select("host", "doc", F.inline("lines"))
    doc_freq = exploded.groupBy("host", "line", "short").agg(
        F.count_distinct("doc").alias("users")
    )
    candidates = materialize(doc_freq.filter(F.col("users") > limits.max_documents))
    short_threshold = F.least(
        limits.max_share * F.col("size"), F.lit(limits.max_short_documents)
    )
    common = materialize(
        join_materialized(candidates, host_sizes, ["host"], spread_by="line")
        .filter(~F.col("short") | (F.col("users") > short_threshold))
        .select("host", "line")
    )
    if (
        common.groupBy("host")
        .count()
        .filter(F.col("count") > LINES_PER_HOST_LIST)
        .isEmpty()
    ):
        return common.groupBy("host").agg(F.collect_list("line").alias("common"))
    matched = join_materialized(
        exploded, common, ["host", "line"], "left_semi", spread_by="doc"
    )
    return matched.groupBy("doc", "host").agg(F.collect_set("line").alias("common"))
