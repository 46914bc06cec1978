"""Identify languages with hyperdimensional profiles (Joshi, Halseth and Kanerva, QI 2016).

Each letter maps to a random vector of +1 and -1. An n-gram is encoded by *binding* its letters:
each vector is rotated by the letter's position, and they are multiplied element-wise. A text's
profile *bundles* (sums) all of its n-gram vectors. A language's prototype is the bundle of all its
training texts, and a text is assigned to the prototype with the highest cosine similarity.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm import arrays
from starloom.llm.batches import Columns, apply_arrow_udf, map_partitions, sanitize_text
from starloom.llm.frames import expand_struct

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_SPACE = ord(" ")
# Sums of up to 2^24 ones are exact in single precision.
_NGRAM_BATCH_SIZE = 1 << 20
_VECTOR_BATCH_SIZE = 1 << 10
_SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class HypervectorSpace:
    """Vector space for profiles. Unrelated ones have a cosine of about 1 / sqrt(dimensions)."""

    dimensions: int = 2048
    gram_letters: int = 3
    seed: int = 1

    def __post_init__(self):
        if self.dimensions < 64 or self.dimensions % 64 or self.gram_letters < 1:
            raise ValueError(
                "dimensions must be a multiple of 64, and gram_letters positive"
            )

    def bind(self, ngrams: np.ndarray) -> np.ndarray:
        """Encode each n-gram, given as a row of code points, as a hypervector.

        Vectors are bit-packed internally, with 1 representing -1, so multiplication is an XOR.
        Each rotation shifts a vector by 64 dimensions.
        """
        multipliers = arrays.random_odd_multipliers(self.seed, self.dimensions // 64)
        alphabet, letter_ids = np.unique(ngrams, return_inverse=True)
        vectors = arrays.mix64(alphabet.astype(np.uint64)[:, None] * multipliers)
        packed = np.zeros((len(ngrams), len(multipliers)), np.uint64)
        for position in range(self.gram_letters):
            packed ^= np.roll(vectors, position, axis=1)[letter_ids[:, position]]
        signs = 1 - 2 * np.unpackbits(packed.view(np.uint8), axis=1).view(np.int8)
        return signs.astype(np.float32)

    def bundle(
        self, texts: pa.Array, group_ids: np.ndarray, n_groups: int
    ) -> np.ndarray:
        """Sum the texts' n-gram vectors by ``group_ids`` into ``n_groups`` profiles."""
        letters, offsets = _letter_code_points(texts, self.gram_letters)
        sizes = np.maximum(np.diff(offsets) - self.gram_letters + 1, 0)
        starts = arrays.concat_ranges(offsets[:-1], sizes)
        groups = np.repeat(group_ids, sizes)
        hashes = arrays.RollingHash(letters).sliding(self.gram_letters)
        profiles = np.zeros((n_groups, self.dimensions))
        for batch_start in range(0, len(starts), _NGRAM_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _NGRAM_BATCH_SIZE)
            # Encode each distinct n-gram once and weight it by its frequency.
            ngram_ids = pc.dictionary_encode(
                pa.array(hashes[starts[batch]])
            ).indices.to_numpy()
            positions = np.empty(ngram_ids.max() + 1, np.int64)
            positions[ngram_ids] = starts[batch]
            keys = np.sort(ngram_ids.astype(np.int64) * n_groups + groups[batch])
            for i in range(0, len(positions), _VECTOR_BATCH_SIZE):
                ngrams = positions[i : i + _VECTOR_BATCH_SIZE, None] + np.arange(
                    self.gram_letters
                )
                start, end = np.searchsorted(
                    keys, [i * n_groups, (i + len(ngrams)) * n_groups]
                )
                freq = np.bincount(
                    keys[start:end] - i * n_groups, minlength=len(ngrams) * n_groups
                )
                profiles += freq.reshape(-1, n_groups).astype(np.float32).T @ self.bind(
                    letters[ngrams]
                )
        return profiles


@dataclass(frozen=True)
class LanguageModel:
    """Language labels in alphabetical order, each with an L2-normalised prototype vector."""

    space: HypervectorSpace
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, texts: pa.Array) -> Columns:
        profiles = _l2_normalize(
            self.space.bundle(texts, np.arange(len(texts)), len(texts))
        )
        # The fallback column is selected only if the model has no languages or the profile is zero.
        fallback = np.where(profiles.any(axis=1), -np.inf, np.inf)
        similarities = (profiles @ self.prototypes.T).round(12)
        best_indices = np.column_stack([similarities, fallback]).argmax(axis=1)
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(best_indices),
            "score": np.minimum(similarities.max(axis=1, initial=0), 1),
        }


def fit_languages(
    docs: DataFrame,
    space: HypervectorSpace = HypervectorSpace(),
    label_column: str = "lang",
    text_column: str = "text",
) -> LanguageModel:
    """Fit one prototype per language by summing the profiles of its labelled texts.

    Rows with a null label or no letters are ignored. Each task emits one partial sum per language,
    so no text is shuffled. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` distinct labels.
    """

    def sum_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals: dict[str, np.ndarray] = defaultdict(
            lambda: np.zeros(space.dimensions, np.int64)
        )
        for batch in batches:
            labels = pc.dictionary_encode(batch["label"])
            profiles = space.bundle(
                batch["text"], labels.indices.to_numpy(), len(labels.dictionary)
            )
            for label, profile in zip(labels.dictionary.to_pylist(), profiles):
                totals[label] += profile.astype(np.int64)
        for label, total in totals.items():
            yield {
                "label": [label] * len(total),
                "axis": np.arange(len(total)),
                "value": total,
            }

    labelled = docs.select(
        F.col(label_column).cast("string").alias("label"),
        sanitize_text(text_column).alias("text"),
    ).filter(F.col("label").isNotNull())
    if labelled.select("label").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"{label_column} has more than {MAX_LANGUAGES} values")
    schema = "label string, axis long, value long"
    partial_sums = map_partitions(
        labelled, sum_profiles, schema, slice_bytes=_SLICE_BYTES
    )
    sums = (
        partial_sums.groupBy("label", "axis")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    sums = sums.sort_by([("label", "ascending"), ("axis", "ascending")])
    totals = sums["value"].to_numpy().reshape(-1, space.dimensions)
    nonzero_rows = np.flatnonzero(totals.any(axis=1))
    languages = sums["label"].take(nonzero_rows * space.dimensions).to_pylist()
    return LanguageModel(
        space, tuple(languages), _l2_normalize(totals[nonzero_rows].astype(float))
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Predict each document's language from its full text alone. Adds these columns:

    - ``lang_pred``: the most similar language, with ties broken alphabetically. It is ``und`` if
      the text is null or has no letters, or if the model has no languages.
    - ``score``: the cosine similarity, or 0 if it is negative or undefined.

    Duplicate rows get the same prediction.
    """
    schema = "lang_pred string, score double"
    prediction = apply_arrow_udf(
        model.predict, schema, sanitize_text(text_column), slice_bytes=_SLICE_BYTES
    )
    return expand_struct(docs, prediction)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _letter_code_points(
    texts: pa.Array, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of each text's lowercased letters, and the per-text offsets.

    Each word is surrounded by single spaces. A text with no letters yields no code points. All
    others are right-padded with spaces to ``min_length`` code points.
    """
    lowered = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.cast(pa.string())), " ", ""
    )
    data, _ = arrays.flatten_bytes(lowered)
    chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    offsets = arrays.sizes_to_offsets(pc.utf8_length(lowered).to_numpy())
    is_letter = _letter_table()[chars]
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = np.logical_or.reduceat(is_letter, offsets[:-1])
    indices = np.flatnonzero(keep_mask)
    letters = np.where(is_letter, chars, _SPACE)[indices]
    offsets = np.searchsorted(indices, offsets)
    sizes = np.diff(offsets)
    pad_widths = np.where(sizes > 0, np.maximum(min_length - sizes, 0), 0)
    padded = np.insert(letters, np.repeat(offsets[1:], pad_widths), _SPACE)
    return padded, arrays.sizes_to_offsets(sizes + pad_widths)


@cache
def _letter_table() -> np.ndarray:
    return np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))
