from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm.language import HypervectorSpace, fit_languages, identify_languages
from tests.helpers import create_df_from_types
from tests.llm.corpus import SYLLABLES, collect_by_doc_id, documents, generate_text


def create_labelled_df(spark, rows):
    return create_df_from_types(spark, rows, lang="string", text="string")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (language, generate_text(rng, 80, language))
        for language in SYLLABLES
        for _ in range(20)
    ]
    return fit_languages(
        create_labelled_df(spark, [*rows, (None, "zzz"), ("dd", "123"), ("ee", None)])
    )


def test_profile_is_sum_of_products_of_rotated_letter_vectors():
    space = HypervectorSpace(dimensions=256)
    normalized_text = " ab é ab "
    letter_vectors = HypervectorSpace(256, gram_letters=1).bind(
        np.array([[ord(char)] for char in normalized_text])
    )
    expected = sum(
        np.prod([np.roll(letter_vectors[start + i], 64 * i) for i in range(3)], axis=0)
        for start in range(len(normalized_text) - 2)
    )
    profiles = space.bundle(pa.array(["?", "AB, É 12 ab", "c"]), np.arange(3), 3)
    assert not profiles[0].any() and np.array_equal(profiles[1], expected)


def test_identifies_language_of_unseen_texts(spark, model):
    rng = random.Random(2)
    labels = rng.choices(list(SYLLABLES), k=200)
    texts = [
        generate_text(rng, rng.randint(5, 60), language).upper() for language in labels
    ]
    texts.append(
        f"{generate_text(rng, 2000, 'aa')} {generate_text(rng, 150_000, 'cc')}"
    )
    assert model.languages == ("aa", "bb", "cc")
    assert collect_by_doc_id(
        identify_languages(documents(spark, texts), model), "lang_pred"
    ) == [*labels, "cc"]


def test_texts_without_letters_are_undetermined_and_unknown_languages_score_low(
    spark, model
):
    docs_df = documents(spark, [None, "", "12 + 3 = ½ 😀", "x", "совсем другой язык"])
    predictions = collect_by_doc_id(
        identify_languages(docs_df, model), "lang_pred", "score"
    )
    assert predictions[:3] == [("und", 0)] * 3
    assert all(
        language in model.languages and 0 <= score < 0.09
        for language, score in predictions[3:]
    )


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    docs_df = documents(spark, ["same text"])
    tied_model = fit_languages(
        create_labelled_df(spark, [("y", "same text"), ("x", "same text")])
    )
    assert collect_by_doc_id(
        identify_languages(docs_df, tied_model), "lang_pred", "score"
    ) == [("x", 1)]
    empty_model = fit_languages(create_labelled_df(spark, []))
    assert collect_by_doc_id(
        identify_languages(docs_df, empty_model), "lang_pred", "score"
    ) == [("und", 0)]
