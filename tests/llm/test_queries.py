"""Tests for the built-in jobs against the provided tables."""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from starloom.llm import queries, queries_sql
from starloom.llm.__main__ import main
from starloom.llm.queries import WORD_TOKENIZER, read_corpus_table
from starloom.llm.vocabularies import read_vocabulary
from tests.helpers import assert_matches_sql
from tests.llm.corpus import collect_by_doc_id
from tests.llm.test_bpe import tokenize_full_text
from tests.llm.test_repeats import brute_force_remove_repeats


@pytest.fixture(scope="module")
def texts(spark, medium_dir):
    return collect_by_doc_id(read_corpus_table(spark, medium_dir, "documents"), "text")


def digest(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


@pytest.mark.parametrize("name", ["document_quality", "near_duplicate_groups"])
def test_job_matches_reference_sql(spark, medium_dir, name):
    result_df = getattr(queries, name)(spark, medium_dir)
    assert_matches_sql(result_df, medium_dir, getattr(queries_sql, name.upper()))


def test_shards_are_balanced_with_correct_sizes_and_checksums(spark, medium_dir, texts):
    actual = collect_by_doc_id(
        queries.shard_documents(spark, medium_dir), "size", "text_crc32", "shard"
    )
    encoded_texts = map(str.encode, texts)
    assert [row[:2] for row in actual] == [
        (len(data) + 1, zlib.crc32(data)) for data in encoded_texts
    ]
    shard_sizes = Counter()
    for size, _, shard in actual:
        shard_sizes[shard] += size
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / 16) <= max(actual)[0]
        for shard in range(16)
    )


def test_reports_every_leaked_benchmark_item(spark, medium_dir, texts):
    items = dict(read_corpus_table(spark, medium_dir, "benchmark").collect())
    actual = collect_by_doc_id(
        queries.benchmark_leaks(spark, medium_dir), "leaks.item_id"
    )
    casefolded_texts = (text.casefold() for text in texts)
    assert actual == [
        [item_id for item_id in sorted(items) if items[item_id].casefold() in text]
        for text in casefolded_texts
    ]


def test_language_identification_is_accurate_on_held_out_documents(spark, medium_dir):
    labels = collect_by_doc_id(
        read_corpus_table(spark, medium_dir, "documents"), "doc_id", "lang"
    )
    predictions = collect_by_doc_id(
        queries.document_languages(spark, medium_dir), "held_out", "lang_pred"
    )
    assert [is_held_out for is_held_out, _ in predictions] == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id, _ in labels
    ]
    is_correct = [
        lang == lang_pred
        for (_, lang), (is_held_out, lang_pred) in zip(labels, predictions)
        if is_held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_cli_section_token_counts_sum_to_total(spark, medium_dir, texts, tmp_path):
    main(["section_token_counts", medium_dir, str(tmp_path / "counts")], spark)
    counts_df = spark.read.parquet(str(tmp_path / "counts"))
    assert counts_df.count() == len(texts)
    assert counts_df.filter(
        "n_tokens != lead_tokens + body_tokens + closing_tokens"
    ).isEmpty()


def test_repeated_passages_match_brute_force(spark, medium_dir, texts):
    result_df = queries.repeated_passages(spark, medium_dir)
    assert collect_by_doc_id(result_df, *result_df.columns[1:]) == [
        (
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            digest(kept_bytes),
        )
        for text, (spans, kept_bytes) in zip(
            texts, brute_force_remove_repeats(texts, 100)
        )
    ]


def test_token_round_trip(spark, medium_dir, texts):
    tokenizer = Tokenizer.from_str(read_vocabulary(WORD_TOKENIZER))
    result_df = queries.token_round_trip(spark, medium_dir)
    assert collect_by_doc_id(result_df, *result_df.columns[1:]) == [
        (len(ids), digest(" ".join(map(str, ids))), digest(decoded))
        for ids, decoded in (tokenize_full_text(tokenizer, text) for text in texts)
    ]


def test_page_articles_match_article_tag_text(spark, medium_dir):
    def extract_article(page_html: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page_html, re.S)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = read_corpus_table(spark, medium_dir, "pages").collect()
    actual = dict(
        queries.page_articles(spark, medium_dir).select("page_id", "text").collect()
    )
    assert actual == {page.page_id: extract_article(page.html) for page in pages}
