from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm.queries import BYTE_RANKS
from starloom.llm.token_counts import (
    AllocationPolicy,
    count_tokens,
    split_lead_body_closing,
)
from starloom.llm.vocabularies import read_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)

ROWS = (
    "doc_id long, text string, parts array<struct<name: string, start: int, end: int>>"
)
ALLOCATION_RULES = {
    AllocationPolicy.FIRST_CHARACTER: lambda token_start, token_end, section_start, section_end: section_start
    <= token_start
    < section_end,
    AllocationPolicy.LAST_CHARACTER: lambda token_start, token_end, section_start, section_end: section_start
    < token_end
    <= section_end,
    AllocationPolicy.PROPORTIONAL: lambda token_start, token_end, section_start, section_end: (
        max(min(token_end, section_end) - max(token_start, section_start), 0)
        / (token_end - token_start)
    ),
}


@pytest.fixture(scope="module")
def ranks():
    return read_vocabulary(BYTE_RANKS)


@pytest.fixture(scope="module")
def spans_of():
    """Return a function that computes token character spans using a reference library with the same vocabulary."""
    tokenizer = Tokenizer.from_str(read_vocabulary("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    tokenizer.post_processor = None
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


@pytest.mark.parametrize("allocation", AllocationPolicy)
def test_counts_match_per_token_allocation(spark, ranks, spans_of, allocation):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, *(generate_text(rng, 30, "cc") for _ in range(30))] * 2
    parts = [
        [
            ("part", *sorted(rng.choices(range(len(text or "") + 3), k=2)))
            for _ in range(4)
        ]
        for text in texts
    ]
    docs = spark.createDataFrame(list(zip(range(len(texts)), texts, parts)), ROWS)
    counts_df = count_tokens(docs, F.col("parts"), ranks, allocation)
    actual = collect_by_doc_id(counts_df, "n_tokens", "n_crossing", "sections")
    overlap_fraction = ALLOCATION_RULES[AllocationPolicy.PROPORTIONAL]
    for text, doc_parts, (n_tokens, n_crossing, sections) in zip(
        texts, parts, actual, strict=True
    ):
        spans = spans_of(text)
        expected = [
            sum(ALLOCATION_RULES[allocation](*span, *part[1:]) for span in spans)
            for part in doc_parts
        ]
        assert n_tokens == len(spans)
        assert n_crossing == sum(
            any(0 < overlap_fraction(*span, *part[1:]) < 1 for part in doc_parts)
            for span in spans
        )
        assert [section.tokens for section in sections] == pytest.approx(expected)


def test_counts_sum_to_total_when_sections_partition_the_text(spark, ranks):
    texts = [
        "Hello world. The body\nof it\nThe end",
        *EDGE_CASE_TEXTS,
        " " * 1_100_000 + "x" * 1_100_000,
    ]
    counts_df = count_tokens(
        documents(spark, texts), split_lead_body_closing(F.col("text")), ranks
    )
    actual = collect_by_doc_id(counts_df, "n_tokens", "sections")
    assert actual[0] == (
        11,
        [("lead", 0, 13, 3), ("body", 13, 28, 6), ("closing", 28, 35, 2)],
    )
    assert all(
        total == sum(section.tokens for section in sections)
        for total, sections in actual
    )


def test_null_and_reversed_sections_have_zero_tokens(spark, ranks):
    parts = [None, ("a", None, 3), ("b", 0, None), ("c", 5, 1), (None, -4, 99)]
    docs = spark.createDataFrame([(0, "one two", None), (1, "one two", parts)], ROWS)
    counts_df = count_tokens(docs, F.col("parts"), ranks)
    assert collect_by_doc_id(counts_df, "sections.tokens") == [[], [0, 0, 0, 0, 2]]
