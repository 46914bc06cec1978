"""Small synthetic text corpora for tests."""

from __future__ import annotations

import random

from tests.helpers import create_df_from_types

SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni nu ra ri ru ma mi sa".split(),
    "bb": "sch ber ung keit lich ver ein tz pf ö ü ach".split(),
    "cc": "eau oi ment elle é è que aux ier ç ou lo".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "x",
    "12 345 !!! $%&",
    "İstanbul ΟΔΟΣ straße é ́ no break   wide \x1c\x85",
    "日本語のテキスト。😀👩‍👩‍👧 \x00 nul",
    "don't <|endoftext|> they'LL<|startoftext|>x",
    "a" * 700,
    "ab " * 400,
]


def words(rng: random.Random, num_words: int, language: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    return " ".join(words(rng, num_words, language))


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in ``text`` with new ones."""
    tokens = text.split(" ")
    for position in rng.sample(range(len(tokens)), num_replacements):
        tokens[position] = f"new{rng.randrange(10**9)}"
    return " ".join(tokens)


def documents(spark, texts):
    """Create a DataFrame from ``(doc_id, text)`` pairs, or from texts using their index as the ID."""
    rows = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    return create_df_from_types(
        spark, rows, doc_id="bigint", text="string"
    ).repartition(3)


def collect_by_doc_id(df, *columns: str) -> list:
    """Collect ``columns`` sorted by ``doc_id``, as values for one column or tuples for several."""
    sorted_rows = sorted(
        df.select("doc_id", *columns).collect(), key=lambda row: row[0]
    )
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in sorted_rows]
