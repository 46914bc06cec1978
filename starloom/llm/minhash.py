"""Shingling, MinHash signatures, and near-duplicate clustering within one tile of documents."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from starloom.llm import arrays
from starloom.llm.batches import Columns, slices
from starloom.llm.words import spaced_words

SKETCH_SCHEMA = "n_shingles long, fingerprint binary, signature array<long>"


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate detection with a configurable similarity threshold and false negative rate.

    Each text becomes a set of shingles of ``shingle_words`` words, after ASCII lowercasing. A
    shorter text is one shingle, and a text with no words has none. Two texts are near duplicates if
    their Jaccard similarity is at least ``similarity``. The false negative rate is at most
    ``miss_rate`` for pairs exactly at the threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    similarity: float = 0.75
    coordinates: int = 128
    miss_rate: float = 1e-6
    seed: int = 1

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.similarity <= 1:
            raise ValueError("shingle_words must be positive, and similarity in (0, 1]")
        if self.min_matches < 1:
            raise ValueError("too few coordinates for this similarity and miss rate")

    @cached_property
    def min_matches(self) -> int:
        """Number of signature coordinates that must match before computing exact similarity."""
        n, p = self.coordinates, self.similarity
        cdf = accumulate(comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1))
        return sum(probability <= self.miss_rate for probability in cdf)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes, and the per-text offsets."""
        words = spaced_words(pc.ascii_lower(texts))
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        starts = arrays.concat_ranges(words.offsets[:-1], counts)
        ends = np.minimum(
            starts + self.shingle_words, np.repeat(words.offsets[1:], counts)
        )
        shingles = arrays.RollingHash(words.hashes()).between(starts, ends)
        offsets = arrays.sizes_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        is_first = arrays.is_run_start(shingles)
        is_first[offsets[:-1][counts > 0]] = True
        return shingles[is_first], arrays.sizes_to_offsets(is_first)[offsets]

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one signature per non-empty set. Each entry hashes its coordinate and minimum."""
        starts = offsets[:-1][np.diff(offsets) > 0]
        multipliers = arrays.random_odd_multipliers(self.seed, self.coordinates)
        min_hashes = np.empty((len(starts), self.coordinates), np.uint64)
        permuted = np.empty_like(shingles)
        for coordinate, multiplier in enumerate(multipliers):
            np.multiply(shingles, multiplier, out=permuted)
            min_hashes[:, coordinate] = np.minimum.reduceat(permuted, starts)
        return arrays.mix64(min_hashes ^ multipliers).view(np.int64)

    def sketch(self, texts: pa.Array) -> Columns:
        """Compute the ``SKETCH_SCHEMA`` columns. Identical shingle sets share a fingerprint."""
        shingles, offsets = self.shingle_sets(texts)
        sizes = np.diff(offsets)
        list_offsets = arrays.sizes_to_offsets((sizes > 0) * self.coordinates)
        return {
            "n_shingles": sizes,
            "fingerprint": [
                xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(offsets)
            ],
            "signature": arrays.lists(
                self.signatures(shingles, offsets).ravel(), list_offsets
            ),
        }

    def link(
        self, texts: pa.Array, prefixes: pa.Array, labels: np.ndarray, n_probes: int
    ) -> np.ndarray:
        """Merge the cluster ``labels`` of near duplicates, keeping the earliest text's label.

        Each of the first ``n_probes`` texts is compared with the non-probe texts or, if there are
        none, with later probes. Candidates come only from the posting lists of the probe's prefix,
        excluding texts already in its cluster. Its other, longer posting lists are never scanned:
        those collisions are counted by comparing the candidates' signatures directly.
        """
        chunks = [
            self.shingle_sets(batch[0])
            for batch in slices(pa.record_batch({"text": texts}))
        ]
        signatures = np.concatenate([self.signatures(*chunk) for chunk in chunks])
        sizes = np.concatenate([np.diff(chunk_offsets) for _, chunk_offsets in chunks])
        offsets = arrays.sizes_to_offsets(sizes)
        vocab, shingle_ids = np.unique(
            np.concatenate([s for s, _ in chunks]), return_inverse=True
        )
        in_probe = np.zeros(len(vocab), bool)
        index = _InvertedIndex(prefixes)
        min_matches = self.min_matches
        threshold = Fraction(str(self.similarity))

        def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
            return (
                overlap * threshold.denominator
                >= (size_sum - overlap) * threshold.numerator
            )

        labels = labels.copy()
        for probe in range(n_probes):
            eligible = labels != labels[probe]
            eligible[: n_probes if n_probes < len(labels) else probe] = False
            eligible &= meets_threshold(
                np.minimum(sizes, sizes[probe]), sizes + sizes[probe]
            )
            if not eligible.any():
                continue
            candidates = np.flatnonzero(eligible & index.merged(probe))
            candidates = candidates[
                (signatures[candidates] == signatures[probe]).sum(axis=1) >= min_matches
            ]
            if not len(candidates):
                continue
            probe_shingles = shingle_ids[offsets[probe] : offsets[probe + 1]]
            in_probe[probe_shingles] = True
            is_shared = in_probe[
                shingle_ids[
                    arrays.concat_ranges(offsets[candidates], sizes[candidates])
                ]
            ]
            in_probe[probe_shingles] = False
            overlap = arrays.segment_sum(
                is_shared, arrays.sizes_to_offsets(sizes[candidates])
            )
            duplicates = candidates[
                meets_threshold(overlap, sizes[candidates] + sizes[probe])
            ]
            if len(duplicates):
                in_cluster = np.isin(labels, labels[np.append(duplicates, probe)])
                labels[in_cluster] = labels[in_cluster.argmax()]
        return labels


class _InvertedIndex:
    """Inverted index from signature prefix values to the texts that contain them."""

    def __init__(self, prefixes: pa.Array):
        self._offsets = arrays.sizes_to_offsets(prefixes.value_lengths().to_numpy())
        self._lists = pc.dictionary_encode(prefixes.flatten()).indices.to_numpy()
        self._sizes = np.bincount(self._lists)
        self._starts = arrays.sizes_to_offsets(self._sizes)
        self._texts = arrays.offsets_to_segment_ids(self._offsets)[
            np.argsort(self._lists, kind="stable")
        ]

    def merged(self, text_index: int) -> np.ndarray:
        """Return a boolean mask of the texts that share a posting list with the given text."""
        keys = self._lists[self._offsets[text_index] : self._offsets[text_index + 1]]
        mask = np.zeros(len(self._offsets) - 1, bool)
        mask[
            self._texts[arrays.concat_ranges(self._starts[keys], self._sizes[keys])]
        ] = True
        return mask
