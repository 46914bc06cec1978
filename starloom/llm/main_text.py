"""Extract a web page's article as its maximum-scoring subsequence (Pasternack and Roth, WWW 2009).

A page is tokenised into words and tags. Words get positive scores and tags negative scores, using
weights learned for each tag type and text zone. The contiguous span with the highest total score
is the article.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import Columns, apply_arrow_udf, map_partitions, sanitize_text
from starloom.llm.frames import expand_struct
from starloom.llm.markup import Token, Zone, tokenize_html

TRAINING_PAGES = 5000

# Minimum word score and tag penalty. In practice, minimum-score words never offset a single tag.
_LEAST_GAIN, _LEAST_COST = 1e-12, 1e-3
# Fallback weights for token kinds unseen in training. Other unseen tags get the minimum penalty.
_DEFAULT_WEIGHTS = {
    Zone.PLAIN: 1.0,
    Zone.LINK: 0.1,
    "<a>": -0.5,
    "<div>": -1.5,
    "</div>": -1.5,
}


@dataclass(frozen=True)
class TokenWeights:
    """Per-word weights for each zone, and per-tag weights for each tag type."""

    learned: Mapping[str, float] = field(default_factory=dict)

    def score(self, token: Token) -> float:
        weight = self.learned.get(token.kind, _DEFAULT_WEIGHTS.get(token.kind, 0))
        return (
            token.words * max(weight, _LEAST_GAIN)
            if token.text
            else min(weight, -_LEAST_COST)
        )

    def main_text(self, html: str) -> str:
        tokens = tokenize_html(html)
        start, end = find_max_subarray(map(self.score, tokens))
        if start == end:
            return ""
        # Expand the span to block boundaries to include any leading or trailing links.
        while start and not tokens[start - 1].breaks:
            start -= 1
        while end < len(tokens) and not tokens[end].breaks:
            end += 1
        blocks: list[list[str]] = [[]]
        for token in tokens[start:end]:
            if token.breaks:
                blocks.append([])
            elif token.kind != Zone.FURNITURE:
                blocks[-1].append(token.text)
        return "\n".join(
            filter(None, (" ".join("".join(block).split()) for block in blocks))
        )


def find_max_subarray(scores: Iterable[float]) -> tuple[int, int]:
    """Return the half-open bounds of the maximum-sum subarray (Kadane's algorithm).

    Ties go to the first, shortest span. The span is empty if no score is positive.
    """
    best_sum = 0.0
    best_span = (0, 0)
    running_sum = 0.0
    start = 0
    for i, score in enumerate(scores):
        if running_sum <= 0:
            running_sum, start = 0.0, i
        running_sum += score
        if running_sum > best_sum:
            best_sum, best_span = running_sum, (start, i + 1)
    return best_span


def fit_token_weights(
    pages: DataFrame, sample_pages: int = TRAINING_PAGES, html_column: str = "html"
) -> TokenWeights:
    """Fit each token kind's weight as its log odds of occurring inside versus outside an article.

    Labels come from pages that mark their article with ``<article>`` or ``<main>``, but the weights
    apply to all pages. Training uses the ``sample_pages`` distinct pages with the lowest hashes.
    If none is labelled, the default weights apply.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts: Counter[tuple[str, bool]] = Counter()
        for html in (html for batch in batches for html in batch["html"].to_pylist()):
            for token in tokenize_html(html):
                if token.marked is not None:
                    counts[token.kind, token.marked] += token.words if token.text else 1
        kinds, in_article = ([key[i] for key in counts] for i in range(2))
        yield {"kind": kinds, "inside": in_article, "count": list(counts.values())}

    html = sanitize_text(html_column)
    hashed = pages.select(html.alias("html"), F.xxhash64(html).alias("hash"))
    sample_hashes = hashed.select("hash").distinct().orderBy("hash").limit(sample_pages)
    sample = hashed.filter(
        F.col("hash") <= sample_hashes.agg(F.max("hash")).first()[0]
    ).distinct()
    partial_counts = map_partitions(
        sample, count_tokens, "kind string, inside boolean, count long", sized_by="html"
    )
    # Safe to collect: token kinds are a fixed set, so this is at most about 200 rows.
    counts = {True: Counter(), False: Counter()}
    for kind, in_article, count in (
        partial_counts.groupBy("kind", "inside").sum("count").collect()
    ):
        counts[in_article][kind] = count
    # On an unlabelled page, words outside the article would be classified as PLAIN.
    counts[False][Zone.PLAIN] += counts[False][Zone.BESIDE]

    positives, negatives = counts[True], counts[False]
    prior = (positives.total() + 1) / (positives.total() + negatives.total() + 2)
    return TokenWeights(
        {
            kind: log(
                (positives[kind] / prior + 1) / (negatives[kind] / (1 - prior) + 1)
            )
            for kind in positives + negatives
        }
    )


def extract_main_text(
    pages: DataFrame, weights: TokenWeights, html_column: str = "html"
) -> DataFrame:
    """Add a ``text`` column with the article extracted from each full page, one line per block.

    Character references are decoded, and whitespace within a block is collapsed. Scripts, styles
    and boilerplate such as ads are removed, even inside the article. A page that is null, empty or
    has no article yields an empty string, and a truncated page yields the available text. Ties go
    to the first span. Duplicate rows are preserved, each with its own text.
    """

    def extract(batch: pa.Array) -> Columns:
        return {"text": [weights.main_text(html) for html in batch.to_pylist()]}

    return expand_struct(
        pages, apply_arrow_udf(extract, "text string", sanitize_text(html_column))
    )
