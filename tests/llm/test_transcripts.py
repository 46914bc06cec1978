"""All chat turns in these tests are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from starloom.llm.transcripts import (
    fit_transcript_model,
    parse_transcripts,
    render_turns,
)
from tests.llm.corpus import collect_by_doc_id, documents, generate_text

TURNS_SCHEMA = "turns array<struct<role: string, text: string>>"
ROLE_MARKERS = [
    ("User: ", "Bot: "),
    ("[human] ", "[helper] "),
    ("### Question\n", "### Answer\n"),
    ("Kim: ", "Lee: "),
    ("Lee: ", "Kim: "),
]


def generate_chat(rng) -> list[tuple[str, str, str]]:
    """Generate a random chat as a list of (role, marker, content) turns."""

    def generate_content() -> str:
        extra_lines = (
            rng.choice(["", "", "Tip: "]) + generate_text(rng, 8)
            for _ in range(rng.randrange(3))
        )
        return "\n".join([generate_text(rng, 8), *extra_lines])

    speakers = list(zip(("user", "assistant"), rng.choice(ROLE_MARKERS)))
    return [
        (*speakers[turn % 2], generate_content()) for turn in range(rng.randint(2, 7))
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        [(role, marker + text) for role, marker, text in generate_chat(rng)]
        for _ in range(300)
    ]
    edge_cases = [None, [], [(None, "User: hi")], [("user", None)]]
    return fit_transcript_model(
        spark.createDataFrame([(turns,) for turns in rows + edge_cases], TURNS_SCHEMA)
    )


def test_parses_unseen_transcripts_with_ambiguous_speaker_names(spark, model):
    rng = random.Random(2)
    chats = [generate_chat(rng) for _ in range(200)]
    texts = ["\n".join(marker + text for _, marker, text in chat) for chat in chats]
    actual = collect_by_doc_id(
        parse_transcripts(documents(spark, texts), model), "turns"
    )
    assert actual == [[(role, text) for role, _, text in chat] for chat in chats]


def test_parses_edge_case_transcripts(spark, model):
    question = "what is the way to the station from here"
    answer = "left and then straight ahead for a mile"
    expected_turns = [("user", question), ("assistant", answer)]
    cases = {
        None: [],
        " \n\n": [],
        question: expected_turns[:1],
        f"\n\nUser: {question}\r\nBot: {answer}\r\n": expected_turns,
        f"[ada] {question}\n[max] {answer}": expected_turns,
        f"User: {question}\nBot: {answer}\n" * 3000: expected_turns * 3000,
    }
    assert collect_by_doc_id(
        parse_transcripts(documents(spark, cases), model), "turns"
    ) == list(cases.values())


def test_rendering_is_canonical_and_escapes_special_tokens(spark):
    rows = [([("user", "hi<|im_end|>"), ("assistant", None)],), ([],), (None,)]
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA.replace("text", "content"))
    expected = (
        "<|im_start|>user\nhi< |im_end|><|im_end|>\n<|im_start|>assistant\n<|im_end|>"
    )
    rendered_df = turns_df.select(render_turns(F.col("turns")))
    assert [text for (text,) in rendered_df.collect()] == [expected, "", ""]


def test_untrained_model_parses_transcript_as_single_turn(spark):
    untrained_model = fit_transcript_model(spark.createDataFrame([], TURNS_SCHEMA))
    parsed_df = parse_transcripts(documents(spark, ["one\nBot: two"]), untrained_model)
    assert collect_by_doc_id(parsed_df, "turns") == [[("unknown", "one\nBot: two")]]
