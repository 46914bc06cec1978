from __future__ import annotations

import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starloom.llm.cgk import EditSearchConfig, ItemIndex, find_best_match_end
from starloom.llm.decontamination import find_benchmark_items
from tests.helpers import create_df_from_types
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    replace_random_words,
    words,
)


def reference_best_match(pattern, text) -> tuple[int, int]:
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min((distance, end) for end, distance in enumerate(row))


def apply_random_edits(rng, tokens: list[str], num_edits: int) -> list[str]:
    tokens = list(tokens)
    for _ in range(num_edits):
        position = rng.randrange(len(tokens))
        num_deleted, num_inserted = rng.choice([(1, 1), (0, 1), (1, 0)])
        tokens[position : position + num_deleted] = words(rng, num_inserted, "bb")
    return tokens


@given(st.text("abc", min_size=1, max_size=70), st.text("abc", max_size=80))
def test_bit_parallel_edit_distance_matches_dp_reference(pattern, text):
    assert find_best_match_end(pattern, text) == reference_best_match(pattern, text)


@pytest.mark.parametrize("length", [7, 14, 27, 47, 90, 200])
def test_recall_at_max_edit_distance(length):
    rng = random.Random(length)
    items = [words(rng, length) for _ in range(100)]
    max_edits = length * 15 // 100
    texts = [
        words(rng, rng.randrange(9)) + apply_random_edits(rng, item, max_edits)
        for item in items
    ]
    index = ItemIndex(pa.array(map(" ".join, items)), EditSearchConfig())
    matches_per_text = index.matches(pa.array(map(" ".join, texts)))
    assert sum(map(len, matches_per_text)) >= 95
    for i, matches in enumerate(matches_per_text):
        for match in matches:
            passage = texts[i][match.first_word : match.end_word]
            assert match.item == i
            assert (
                match.edits == reference_best_match(items[i], passage)[0] <= max_edits
            )


@pytest.mark.parametrize("block_bytes", [1 << 20, 500])
def test_flags_only_contaminated_documents(spark, block_bytes):
    rng = random.Random(1)
    first_item = generate_text(rng, 40)
    second_item = generate_text(rng, 20, "bb")
    cjk_item = "吾輩は猫である名前はまだ無い"
    rows = [
        (1, first_item),
        (1, first_item),
        (2, second_item),
        (None, cjk_item),
        (4, None),
        (5, " ?! "),
    ]
    cases = {
        f"one two {first_item} three {first_item}": [(1, 0, 2, 42)],
        f"“{second_item.upper().replace(' ', '!!\n')}” {first_item}": [
            (1, 0, 20, 60),
            (2, 0, 0, 20),
        ],
        f"{generate_text(rng, 100_000)} {second_item}": [(2, 0, 100_000, 100_020)],
        first_item.replace(" ", " extra ", 1): [(1, 1, 2, 41)],
        f"序。{cjk_item}": [(None, 0, 1, 15)],
        replace_random_words(rng, first_item, 7): [],
        first_item[: len(first_item) // 2]: [],
        first_item[len(first_item) // 2 :]: [],
        **dict.fromkeys(EDGE_CASE_TEXTS, []),
    }
    items_df = create_df_from_types(spark, rows, item_id="bigint", text="string")
    result_df = find_benchmark_items(
        documents(spark, [*cases] * 2), items_df, block_bytes=block_bytes
    )
    assert (
        collect_by_doc_id(result_df, "leaks", "contaminated")
        == [(leaks, bool(leaks)) for leaks in cases.values()] * 2
    )


def test_empty_benchmark_yields_no_leaks(spark):
    items_df = create_df_from_types(spark, [], item_id="string", text="string")
    assert collect_by_doc_id(
        find_benchmark_items(documents(spark, ["a b c"]), items_df), "leaks"
    ) == [[]]
