from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from starloom.llm.queries import WORD_TOKENIZER, read_corpus_table
from starloom.llm.vocabularies import read_vocabulary
from starloom.runtime import materialize
from tests.helpers import create_df_from_types
from tests.llm.corpus import collect_by_doc_id, generate_text, replace_random_words
from tests.llm.test_bpe import tokenize_full_text

RNG = random.Random(1)
BASE, PASSAGE, ITEM, OWN = (generate_text(RNG, count) for count in (200, 60, 30, 100))
TEXTS = {
    **{doc_id: generate_text(RNG, 100) for doc_id in range(10)},
    **{10: None, 11: "", 12: "123 456", 13: "совсем другой язык"},
    **{20: BASE, 21: BASE, 22: replace_random_words(RNG, BASE, 2)},
    **{
        30: f"{generate_text(RNG, 100)} {PASSAGE}",
        31: f"{OWN}\n{PASSAGE}",
        32: PASSAGE,
    },
    40: f"{generate_text(RNG, 100)} {replace_random_words(RNG, ITEM, 1)}",
    50: generate_text(RNG, 50_000),
}
CONFLICTING_COLUMNS = ["row", "score", "kept", "kept_text", "contaminated", "ids"]


def write_corpus(spark, corpus_dir, texts) -> str:
    rows = [
        (doc_id, text, "aa" if doc_id < 10 else None, None, len(text or ""))
        for doc_id, text in texts
    ]
    column_types = {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
    }
    docs = create_df_from_types(spark, rows, **column_types, n_chars="bigint")
    docs = docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    benchmark_df = create_df_from_types(
        spark, [(1, ITEM)], item_id="bigint", text="string"
    )
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path, [*TEXTS.items(), (0, TEXTS[0])])
    docs = input_df = read_corpus_table(spark, corpus_dir, "documents")
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    remaining_ids = [0, *TEXTS]
    dropped_ids_by_stage = [(10, 11, 12, 13), (0, 21, 22), (32,), (40,)]
    for (_, stage), dropped_ids in zip(
        filter_stages, dropped_ids_by_stage, strict=True
    ):
        docs = materialize(stage(spark, docs, corpus_dir))
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert (
            docs.dtypes == input_df.dtypes
            and collect_by_doc_id(docs, "doc_id") == remaining_ids
        )

    expected_texts = [
        f"{OWN}\n" if doc_id == 31 else TEXTS[doc_id] for doc_id in remaining_ids
    ]
    passthrough_values = ["mine"] * len(CONFLICTING_COLUMNS)
    assert collect_by_doc_id(docs, "text", "n_chars", *CONFLICTING_COLUMNS) == [
        (text, len(text), *passthrough_values) for text in expected_texts
    ]
    tokenizer = Tokenizer.from_str(read_vocabulary(WORD_TOKENIZER))
    assert collect_by_doc_id(encode(spark, docs, corpus_dir), "ids") == [
        tokenize_full_text(tokenizer, text)[0] for text in expected_texts
    ]


@pytest.mark.parametrize("keys", [(), (12, 20, 21)])
def test_pipeline_runs_end_to_end(spark, tmp_path, keys):
    corpus_dir = write_corpus(
        spark, tmp_path, [(doc_id, TEXTS[doc_id]) for doc_id in keys]
    )
    assert collect_by_doc_id(corpus_pipeline.run(spark, corpus_dir), "doc_id") == list(
        keys[1:2]
    )
