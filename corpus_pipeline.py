"""Convert raw documents to token ids for training in a five-stage pipeline.

Each stage takes a Spark session, the previous stage's output, and the table directory.
Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.bpe import encode_texts
from starloom.llm.decontamination import find_benchmark_items
from starloom.llm.frames import unpack_rows, pack_rows
from starloom.llm.language import UNDETERMINED, fit_languages, identify_languages
from starloom.llm.near_duplicates import drop_near_duplicates
from starloom.llm.queries import (
    WORD_TOKENIZER,
    is_held_out,
    read_corpus_table,
    token_digests,
)
from starloom.llm.repeats import remove_repeats
from starloom.llm.vocabularies import read_vocabulary
from starloom.runtime import materialize_result

# Cosine similarity threshold (four standard deviations). Text matching no language scores lower.
MIN_LANGUAGE_SCORE = 0.09


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language.

    A null label alone does not exclude a document. If there are no usable training labels, keep
    every document that contains a letter.
    """
    model = fit_languages(docs.filter(~is_held_out("doc_id")))
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    is_known = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return unpack_rows(
        identify_languages(pack_rows(docs), model, "row.text").filter(is_known)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate documents, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages, keeping the first occurrence, and drop documents left blank as a result.

    ``n_chars`` is updated to match. Documents with no duplicates or with null text are unchanged.
    """
    deduped_df = remove_repeats(
        pack_rows(docs), id_column="row.doc_id", text_column="row.text"
    )
    is_changed = F.size("removed_spans") > 0
    updated_columns = {"text": F.col("kept_text"), "n_chars": F.length("kept_text")}
    return unpack_rows(
        deduped_df.filter(~is_changed | F.col("kept_text").rlike(r"\S")),
        **{
            name: F.when(is_changed, value).otherwise(F.col("row")[name])
            for name, value in updated_columns.items()
            if name in docs.columns
        },
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null texts are kept."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    flagged_df = find_benchmark_items(
        pack_rows(docs), benchmark_df, text_column="row.text"
    )
    return unpack_rows(flagged_df.filter(~F.col("contaminated")))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, with digests of the ids and the decoded text.

    Null text produces no tokens.
    """
    encoded_df = encode_texts(docs, read_vocabulary(WORD_TOKENIZER), decoded=True)
    return encoded_df.select("doc_id", *token_digests(), "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents``, materializing each stage's output as Parquet.

    Outputs are written to the cluster's shared directory. Only the final one is retained.
    """

    def apply_stages() -> DataFrame:
        docs = read_corpus_table(spark, sf_dir, "documents")
        *filter_stages, (_, final_stage) = STAGES
        for _, stage in filter_stages:
            docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)

    return materialize_result(spark, apply_stages)
