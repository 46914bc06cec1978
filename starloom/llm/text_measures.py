"""Per-document word, symbol and repetition metrics, and a basic quality check based on them."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm import arrays
from starloom.llm.batches import Columns, apply_arrow_udf, sanitize_text
from starloom.llm.frames import expand_struct
from starloom.llm.words import Words, is_space, spaced_words

_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_WINDOW_WORDS = 3


def measure_texts(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    text_column: str = "text",
) -> DataFrame:
    """Compute quality metrics for each document, splitting words on ASCII whitespace. Adds:

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points.
    - ``n_symbols``: the number of characters from the set ``#*$%&|<>``.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words covered by a trigram that occurs more than once.
    - ``base_failed``: whether the text has too few words or too high a share of repeated words.

    Null or empty text gets zero counts and fails the check. Duplicate rows are measured separately.
    """
    metrics_df = expand_struct(
        docs,
        apply_arrow_udf(_compute_metrics, _METRICS_SCHEMA, sanitize_text(text_column)),
    )
    n_words = F.col("n_words")
    failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    return metrics_df.withColumn("base_failed", failed)


def _compute_metrics(texts: pa.Array) -> Columns:
    data, offsets = arrays.flatten_bytes(texts)
    words = spaced_words(texts)

    def count_per_text(mask: np.ndarray) -> list[int]:
        return [
            np.count_nonzero(mask[start:end])
            for start, end in pairwise(offsets.tolist())
        ]

    return {
        "n_words": words.counts,
        "word_chars": count_per_text(arrays.is_utf8_char_start(data) & ~is_space(data)),
        "n_symbols": count_per_text(_IS_SYMBOL[data]),
        "n_dup_lines": [
            _count_duplicate_lines(text) for text in texts.cast(pa.binary()).to_pylist()
        ],
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    ngram_counts = np.maximum(words.counts - _WINDOW_WORDS + 1, 0)
    ngram_starts = arrays.concat_ranges(words.offsets[:-1], ngram_counts)
    hashes = arrays.RollingHash(words.hashes()).between(
        ngram_starts, ngram_starts + _WINDOW_WORDS
    )
    hashes += np.repeat(np.arange(len(ngram_counts), dtype=np.uint64), ngram_counts)
    ngram_ids = pc.dictionary_encode(pa.array(hashes)).indices.to_numpy()
    repeated_starts = ngram_starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[repeated_starts[:, None] + np.arange(_WINDOW_WORDS)] = True
    return arrays.segment_sum(is_repeated, words.offsets)
