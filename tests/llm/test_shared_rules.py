"""Contract tests for how every operator handles empty input and pass-through columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom.llm.bpe import encode_texts
from starloom.llm.decontamination import find_benchmark_items
from starloom.llm.language import fit_languages, identify_languages
from starloom.llm.line_frequency import remove_common_lines
from starloom.llm.main_text import extract_main_text, fit_token_weights
from starloom.llm.near_duplicates import group_near_duplicates
from starloom.llm.queries import BYTE_RANKS, WORD_TOKENIZER
from starloom.llm.repeats import remove_repeats
from starloom.llm.sharding import assign_shards
from starloom.llm.text_measures import measure_texts
from starloom.llm.token_counts import count_tokens, split_lead_body_closing
from starloom.llm.transcripts import UNTRAINED_MODEL, parse_transcripts
from starloom.llm.vocabularies import read_vocabulary

# Operators, each keyed by one of the columns it adds.
OPERATORS = {
    "slot": lambda docs: assign_shards(docs, 4),
    "leaks": lambda docs: find_benchmark_items(
        docs, docs.withColumnRenamed("doc_id", "item_id")
    ),
    "depleted": remove_common_lines,
    "base_failed": measure_texts,
    "component_id": group_near_duplicates,
    "score": lambda docs: identify_languages(docs, fit_languages(docs)),
    "turns": lambda docs: parse_transcripts(docs, UNTRAINED_MODEL),
    "n_tokens": lambda docs: count_tokens(
        docs, split_lead_body_closing(F.col("text")), read_vocabulary(BYTE_RANKS)
    ),
    "kept_bytes": remove_repeats,
    "ids": lambda docs: encode_texts(docs, read_vocabulary(WORD_TOKENIZER)),
    "text": lambda docs: extract_main_text(docs, fit_token_weights(docs)),
}
INTERNAL_COLUMN_NAMES = (
    "row added key id part node class doc variant bytes host lines label a.b".split()
)


@pytest.fixture
def docs(spark):
    """Return a single-row DataFrame with deliberately invalid UTF-8 text and null lang, source and html."""
    return spark.range(1).select(
        F.col("id").alias("doc_id"),
        F.lit(b"bad \xff byte " * 30).cast("string").alias("text"),
        *(
            F.lit(None).cast("string").alias(name)
            for name in ("lang", "source", "html")
        ),
        *(F.lit("mine").alias(name) for name in INTERNAL_COLUMN_NAMES),
    )


@pytest.mark.parametrize("added", OPERATORS)
def test_preserves_unrelated_columns_and_overwrites_output_column(docs, added):
    result_df = OPERATORS[added](docs.withColumn(added.upper(), F.lit("mine")))
    (row,) = result_df.collect()
    assert [row[name] for name in INTERNAL_COLUMN_NAMES] == ["mine"] * len(
        INTERNAL_COLUMN_NAMES
    )
    assert row[added] != "mine" and added.upper() not in result_df.columns


@pytest.mark.parametrize("added", OPERATORS)
def test_empty_input_returns_empty_result(docs, added):
    assert OPERATORS[added](docs.filter("doc_id < 0")).select(added).collect() == []
