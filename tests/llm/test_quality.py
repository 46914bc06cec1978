from __future__ import annotations

import pytest

from starloom.llm import line_frequency
from starloom.llm.line_frequency import LineFrequencyThresholds, remove_common_lines
from starloom.llm.queries import document_quality, read_corpus_table
from starloom.llm.queries_sql import DOCUMENT_QUALITY
from starloom.llm.text_measures import measure_texts
from tests.helpers import assert_matches_sql, to_multiset, create_df_from_types
from tests.llm.corpus import collect_by_doc_id, documents


def test_text_metrics_match_hand_computed_values(spark):
    distinct_words = " ".join(f"w{number:02}" for number in range(50))
    cases = {
        None: (0, 0, 0, 0, 0, True),
        " \n \n": (0, 0, 0, 0, 0, True),
        "é 😀 <b>\v#": (3, 7, 3, 0, 0, True),
        "a b c\na b c\na b c \n\n\nd": (10, 10, 0, 1, 9, True),
        "x x x x": (4, 4, 0, 0, 4, True),
        "x x x": (3, 3, 0, 0, 0, True),
        distinct_words: (50, 150, 0, 0, 0, False),
        distinct_words + " z" * 50: (100, 200, 0, 0, 50, False),
        distinct_words + " z" * 51: (101, 201, 0, 0, 51, True),
        "ab\n" * 400_000: (400_000, 800_000, 0, 399_999, 400_000, True),
    }
    metrics_df = measure_texts(documents(spark, cases))
    assert collect_by_doc_id(metrics_df, *metrics_df.columns[2:]) == list(
        cases.values()
    )


@pytest.mark.parametrize("list_size", [1000, 0])
def test_removes_common_lines_per_host(spark, like_a_cluster, monkeypatch, list_size):
    monkeypatch.setattr(line_frequency, "LINES_PER_HOST_LIST", list_size)
    cases = [
        (1, "a", "Page 1 of 20\n\nthe first story", "\nthe first story", 1, False),
        (2, "a", " PAGE  2\tof 3\r\n\nshort\npage 0 of 0", "\nshort", 2, True),
        (3, "a", "page 7 of 9\n\n", "\n", 1, True),
        (3, "b", "page 7 of 9", "page 7 of 9", 0, False),
        *[(4, "b", "twice\ntwice\ntwice", "twice\ntwice\ntwice", 0, False)] * 3,
        (5, None, "menu\nfifth", "fifth", 1, False),
        (6, None, "menu\nsixth", "sixth", 1, False),
        (None, None, "menu\nlast", "last", 1, True),
        (8, "a", None, "", 0, False),
    ]
    rows = [case[:3] for case in cases]
    docs = create_df_from_types(
        spark, rows, doc_id="bigint", source="string", text="string"
    )
    assert to_multiset(
        remove_common_lines(docs, LineFrequencyThresholds(max_documents=2))
    ) == to_multiset(cases)


def test_threshold_scales_with_host_document_count(spark):
    rows = [
        (doc_id, "big", "rare" if doc_id < 10 else "usual") for doc_id in range(100)
    ]
    docs = create_df_from_types(
        spark, rows, doc_id="bigint", source="string", text="string"
    )
    cleaned_df = remove_common_lines(docs, LineFrequencyThresholds(max_share=0.1))
    assert collect_by_doc_id(cleaned_df, "clean_text") == ["rare"] * 10 + [""] * 90


@pytest.mark.parametrize("list_size", [1000, 0])
def test_default_thresholds_apply_to_high_volume_host(
    spark, like_a_cluster, monkeypatch, tmp_path, list_size
):
    monkeypatch.setattr(line_frequency, "LINES_PER_HOST_LIST", list_size)
    # All lines are synthetic test data.
    licence = " ".join(f"term{number}" for number in range(50))
    cases = [
        (licence, 5, True),
        ("a line of only four documents", 4, False),
        ("Contact us", 5, True),
        ("Log in", 21, True),
        ("  With   and.  ", 20, False),
        ("", 12_000, False),
    ]
    lines = [
        (line, is_removed)
        for line, doc_count, is_removed in cases
        for _ in range(doc_count)
    ]
    rows = [(doc_id, "hot", line) for doc_id, (line, _) in enumerate(lines)]
    docs = create_df_from_types(
        spark, rows, doc_id="bigint", source="string", text="string"
    )
    corpus_dir = str(tmp_path)
    docs.write.parquet(f"{corpus_dir}/documents.parquet")

    cleaned_df = remove_common_lines(read_corpus_table(spark, corpus_dir, "documents"))
    expected = [
        (line, "" if is_removed else line, is_removed) for line, is_removed in lines
    ]
    assert to_multiset(
        cleaned_df.select("text", "clean_text", "depleted")
    ) == to_multiset(expected)
    assert_matches_sql(
        document_quality(spark, corpus_dir), corpus_dir, DOCUMENT_QUALITY
    )
