from __future__ import annotations

import random
from itertools import combinations

import pytest

from starloom.llm import near_duplicates
from starloom.llm.minhash import MinHash
from starloom.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from starloom.runtime import materialize
from tests.helpers import to_multiset, get_final_plan, create_df_from_types
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    replace_random_words,
    words,
)


def brute_force_near_duplicates(texts) -> list[tuple[int, int, bool]]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}
        for tokens in tokenized
    ]
    component_ids = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            component_ids[i] != component_ids[j]
            and left
            and 100 * len(left & right) >= 75 * len(left | right)
        ):
            min_id, max_id = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                min_id if label == max_id else label for label in component_ids
            ]
    return [
        (len(shingles), component_ids[i], component_ids[i] == i)
        for i, shingles in enumerate(shingle_sets)
    ]


def assert_matches_brute_force(spark, texts):
    grouped_df = group_near_duplicates(documents(spark, texts))
    assert collect_by_doc_id(
        grouped_df, "n_shingles", "component_id", "kept"
    ) == brute_force_near_duplicates(texts)


def test_handles_edge_cases_long_texts_and_pairs_at_similarity_threshold(spark):
    rng = random.Random(1)
    long_text = generate_text(rng, 60_000)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "One two", "one\tTWO", "É", "é"]
    texts += [long_text, replace_random_words(rng, long_text, 900)]
    for _ in range(40):
        tokens = words(rng, 104)
        texts += [" ".join(tokens), " ".join(tokens[:79]), " ".join(tokens[26:])]
    assert [is_kept for _, _, is_kept in brute_force_near_duplicates(texts[-3:])] == [
        True,
        False,
        True,
    ]
    assert_matches_brute_force(spark, texts)


def test_finds_all_matches_across_small_tiles(spark, like_a_cluster, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_SIDE_SHINGLES", (3000, 3000))
    rng = random.Random(2)
    base_text = generate_text(rng, 150)
    unseen_text = generate_text(rng, 150)
    template = generate_text(rng, 60)
    tokens = words(rng, 900)
    texts = [
        *[base_text] * 40,
        *(replace_random_words(rng, base_text, rng.randint(1, 7)) for _ in range(120)),
        *(replace_random_words(rng, unseen_text, rng.randint(2, 4)) for _ in range(60)),
        *(f"{template} {generate_text(rng, rng.randint(5, 30))}" for _ in range(80)),
        *(" ".join(tokens[start : start + 100]) for start in range(0, 800, 12)),
    ]
    rng.shuffle(texts)
    assert_matches_brute_force(spark, texts)


def test_keeps_one_row_per_group_with_duplicate_ids(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (9, "A B"),
        (None, "a b"),
        (None, "c"),
        (5, "d"),
        (7, None),
    ]
    assert to_multiset(drop_near_duplicates(documents(spark, rows))) == to_multiset(
        [rows[0], *rows[4:]]
    )


def test_unique_ids_are_grouped_without_rescanning_text_column(spark):
    docs = materialize(
        documents(spark, [(-(2**63), "a b"), (0, "A B"), (2**63 - 1, "c")])
    )
    grouped_df = group_near_duplicates(docs).select("doc_id", "component_id")
    assert collect_by_doc_id(grouped_df, "component_id") == [
        -(2**63),
        -(2**63),
        2**63 - 1,
    ]
    assert "ReadSchema: struct<doc_id:bigint>" in get_final_plan(grouped_df)


def test_supports_string_ids(spark):
    docs = create_df_from_types(
        spark, [("b", "x y"), ("a", "X Y"), ("c", "z")], doc_id="string", text="string"
    )
    assert collect_by_doc_id(group_near_duplicates(docs), "component_id") == [
        "a",
        "a",
        "c",
    ]


def test_match_threshold_is_derived_from_miss_rate():
    assert 64 < MinHash().min_matches < MinHash(miss_rate=0.01).min_matches < 96
    with pytest.raises(ValueError, match="too few coordinates"):
        MinHash(coordinates=4)
