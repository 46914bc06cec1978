"""Predefined jobs that apply one operator to a whole table and return per-row results.

Each job takes a SparkSession and a folder of ``<table>.parquet`` datasets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.bpe import encode_texts
from starloom.llm.decontamination import find_benchmark_items
from starloom.llm.language import fit_languages, identify_languages
from starloom.llm.line_frequency import remove_common_lines
from starloom.llm.main_text import extract_main_text, fit_token_weights
from starloom.llm.near_duplicates import group_near_duplicates
from starloom.llm.repeats import remove_repeats
from starloom.llm.sharding import assign_shards
from starloom.llm.text_measures import measure_texts
from starloom.llm.token_counts import count_tokens, split_lead_body_closing
from starloom.llm.vocabularies import read_vocabulary

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def is_held_out(id_column: str) -> Column:
    """Return a predicate selecting the third of the rows held out from model training."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1


def shard_documents(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Assign each document a shard and slot, balancing the shards by size in bytes."""
    sharded = assign_shards(read_corpus_table(spark, folder, "documents"), shards)
    return sharded.select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the benchmark items found in each document, with their edit distances."""
    docs, benchmark_items = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_items(docs, benchmark_items).select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("long").alias("n_items"),
        F.array_min("leaks.edits").alias("min_edits"),
        "leaks",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quality metrics for each document.

    ``kept`` is true if it passes the checks and retains enough text after common lines are removed.
    """
    metrics = measure_texts(
        remove_common_lines(read_corpus_table(spark, folder, "documents"))
    )
    return metrics.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        "base_failed",
        (~F.col("base_failed") & ~F.col("depleted")).alias("kept"),
        "n_removed_lines",
        F.length("clean_text").cast("long").alias("n_clean_chars"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    grouped = group_near_duplicates(read_corpus_table(spark, folder, "documents"))
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out rows."""
    docs = read_corpus_table(spark, folder, "documents")
    docs = docs.withColumn("held_out", is_held_out("doc_id"))
    predictions = identify_languages(
        docs, fit_languages(docs.filter(~F.col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def section_token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens, in total and for its lead, body and closing line."""
    token_counts = count_tokens(
        read_corpus_table(spark, folder, "documents"),
        split_lead_body_closing(F.col("text")),
        read_vocabulary(BYTE_RANKS, tokenizer_dir),
    )
    tokens_by_section = F.map_from_arrays("sections.name", "sections.tokens")
    section_columns = (
        tokens_by_section[name].cast("long").alias(f"{name}_tokens")
        for name in ("lead", "body", "closing")
    )
    return token_counts.select("doc_id", "n_tokens", *section_columns, "n_crossing")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bytes of each document that repeat earlier text, and hash the remaining bytes."""
    deduplicated = remove_repeats(read_corpus_table(spark, folder, "documents"))
    n_removed = F.aggregate(
        "removed_spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return deduplicated.select(
        "doc_id",
        (F.length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded text."""
    docs = read_corpus_table(spark, folder, "documents")
    encoded = encode_texts(
        docs, read_vocabulary(WORD_TOKENIZER, tokenizer_dir), decoded=True
    )
    return encoded.select("doc_id", *token_digests())


def token_digests() -> list[Column]:
    """Return columns for the token count and the SHA-256 digests of ``ids`` and ``decoded``."""
    return [
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_corpus_table(spark, folder, "pages")
    extracted = extract_main_text(pages, fit_token_weights(pages))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


JOBS = (
    shard_documents,
    benchmark_leaks,
    document_quality,
    near_duplicate_groups,
    document_languages,
    section_token_counts,
    repeated_passages,
    token_round_trip,
    page_articles,
)
