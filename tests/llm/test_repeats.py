from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starloom.llm import repeats
from starloom.llm.repeats import remove_repeats
from starloom.llm.suffix_sort import compute_lcp_array, sort_suffixes
from tests.helpers import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    replace_random_words,
)


def brute_force_remove_repeats(texts, width) -> list[tuple[list, bytes]]:
    """Return the removed spans and remaining bytes for each text."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                removal_mask[start : start + width] = b"\1" * width
            seen.add(data[start : start + width])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            ([match.span() for match in re.finditer(b"\1+", removal_mask)], kept_bytes)
        )
    return results


def assert_matches_brute_force(spark, texts, width=100):
    actual = collect_by_doc_id(
        remove_repeats(documents(spark, texts), width), "removed_spans", "kept_bytes"
    )
    assert actual == brute_force_remove_repeats(texts, width)


@given(
    st.lists(st.tuples(st.integers(0, 3), st.booleans()), max_size=80),
    st.integers(1, 9),
)
def test_two_stage_suffix_sort_matches_naive_sort(flagged_bytes, depth):
    content = bytes(byte for byte, _ in flagged_bytes) + b"\0"
    selection_mask = np.array(
        [is_selected for _, is_selected in flagged_bytes] + [False]
    )
    data = np.frombuffer(content, np.uint8)
    suffix_array = sort_suffixes(data, selection_mask, depth)
    prefixes = [
        content[start : start + depth].ljust(depth, b"\0") for start in suffix_array
    ]
    assert sorted(suffix_array) == list(
        np.flatnonzero(selection_mask)
    ) and prefixes == sorted(prefixes)
    expected_lcp = [
        max(n for n in range(depth + 1) if left[:n] == right[:n])
        for left, right in zip(prefixes, prefixes[1:])
    ]
    assert list(compute_lcp_array(data, suffix_array, depth)[1:]) == expected_lcp


def test_handles_duplicate_overlapping_periodic_and_multi_chunk_texts(spark):
    rng = random.Random(1)
    passage = generate_text(rng, 60, "bb")
    base_text = generate_text(rng, 300, "cc")
    long_text = generate_text(rng, 45_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(rng, 20)} {passage} {generate_text(rng, 20)}"
            for _ in range(5)
        ),
        *(
            base_text,
            base_text,
            replace_random_words(rng, base_text, 6),
            base_text[:99],
            "a" * 100,
            "xyz" * 34,
            "q" * 101,
        ),
        *(
            long_text + long_text[1000:1300],
            long_text[262_000:262_300],
            "0123456789" * 11,
        ),
    ]
    assert_matches_brute_force(spark, texts)


@pytest.mark.parametrize("width", [1, 12])
def test_skewed_anchors_are_split_without_missing_repeats(
    spark, like_a_cluster, monkeypatch, width
):
    monkeypatch.setattr(repeats, "_HOT_SEGMENTS", (2, 2))
    rng = random.Random(width)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(60)]
    assert_matches_brute_force(spark, texts, width)


def test_handles_duplicate_rows_null_ids_and_split_multibyte_characters(spark):
    rows = [(None, "abcdefgh!"), (1, "abcdefghé"), (1, "abcdefghé"), (2, "<abcdefghè>")]
    result_df = remove_repeats(documents(spark, rows), 8).select(
        "doc_id", "kept_bytes", "kept_text"
    )
    unchanged_row = (1, "abcdefghé".encode(), "abcdefghé")
    assert to_multiset(result_df) == to_multiset(
        [(None, b"!", "!"), unchanged_row, unchanged_row, (2, b"<\xa8>", "<>")]
    )
