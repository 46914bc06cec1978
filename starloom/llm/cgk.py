"""Find approximate matches of items in texts, using the CGK embedding into Hamming space.

The embedding (Chakraborty, Goldenberg and Koucký, STOC 2016) is a random walk over a word sequence.
Each step emits the current word, then advances if the random bit for that step and word is set. Two
walks that share the same random bits resynchronize after an edit, so a small edit distance gives a
small Hamming distance. Sampling output positions then yields a locality-sensitive hash (LSH) key.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starloom.llm import arrays
from starloom.llm.words import Words, split_lowercase_words

# Each item uses the largest window size that does not exceed its word count. Longer items are
# covered by several windows, because the embedding's distortion grows with the number of edits.
_WINDOW_WORDS = np.array([1, 2, 3, 4, 6, 8, 10, 12, 16, 20, 24, 32, 40, 48])
_TABLES_PER_WALK = 4
_MAX_WALKS = 256
_TRIALS = 1000
_WINDOW_BATCH_SIZE = 256
_PAIR_BITS = 24


@dataclass(frozen=True)
class EditSearchConfig:
    """Match threshold and target recall for edit-distance search.

    Texts are compared word by word, ignoring case and punctuation. A passage matches if it needs at
    most ``edit_rate`` word insertions, deletions and substitutions per word of the item. Hashing is
    repeated until simulated passages with that many edits are found at the target ``recall``.
    Exact matches are always found. More ``samples`` per key give fewer false-positive candidates,
    but require more repetitions.
    """

    edit_rate: float = 0.15
    recall: float = 0.98
    samples: int = 4
    seed: int = 1

    def __post_init__(self):
        if not 0 <= self.edit_rate < 0.5 or not 0 < self.recall < 1 or self.samples < 1:
            raise ValueError(
                "edit_rate must be in [0, 0.5), recall in (0, 1), samples positive"
            )

    def allowed_edits(self, word_counts: np.ndarray) -> np.ndarray:
        return (word_counts * self.edit_rate + 1e-9).astype(np.int64)

    def keys(self, windows: np.ndarray, num_walks: int) -> np.ndarray:
        """Compute one LSH key per walk and table for each row of word hashes."""
        num_windows, size = windows.shape
        num_steps = 2 * size
        step_multipliers = arrays.random_odd_multipliers(
            self.seed, num_walks, num_steps
        )
        padded = np.pad(windows, ((0, 0), (0, 1))).ravel()
        positions = np.repeat(np.arange(num_windows) * (size + 1), num_walks).reshape(
            num_windows, num_walks
        )
        embeddings = np.empty((num_steps, num_windows, num_walks), np.uint64)
        for step in range(num_steps):
            # The padding is 0, so a walk never advances past the end of its window.
            words = padded.take(positions, out=embeddings[step], mode="clip")
            positions += (words * step_multipliers[:, step]).view(np.int64) < 0

        # Use stratified sampling along the walk, since nearby steps often emit the same word.
        key_multipliers = arrays.random_odd_multipliers(
            self.seed + 1, num_walks, _TABLES_PER_WALK, self.samples
        )
        jitter = (key_multipliers >> np.uint64(40)) / (1 << 24)
        sampled_steps = (
            (np.arange(self.samples) + jitter) * num_steps / self.samples
        ).astype(np.int64)
        sampled_words = embeddings[
            sampled_steps, :, np.arange(num_walks)[:, None, None]
        ]
        return (
            (sampled_words * key_multipliers[..., None]).sum(axis=2).transpose(2, 0, 1)
        )


@cache
def walks_needed(search: EditSearchConfig, size: int, edits: int) -> int:
    """Estimate the minimum number of walks that reaches the target recall.

    Simulates windows of ``size`` words, each with ``edits`` random edits.
    """
    if not edits:
        return 1
    rng = np.random.default_rng(search.seed)
    passages = rng.integers(1, 1 << 63, (_TRIALS, size + edits), np.uint64)
    edited = np.array(
        [_apply_random_edits(row, size, edits, rng) for row in passages.tolist()],
        np.uint64,
    )
    num_walks = 16
    while num_walks <= _MAX_WALKS:
        collisions = search.keys(passages[:, :size], num_walks) == search.keys(
            edited, num_walks
        )
        recall = np.logical_or.accumulate(collisions.any(axis=2), axis=1).mean(axis=0)
        if recall[-1] >= search.recall:
            return int(np.argmax(recall >= search.recall)) + 1
        num_walks *= 4
    raise ValueError("the recall cannot be reached: lower edit_rate, recall or samples")


def _apply_random_edits(
    words: list[int], size: int, edits: int, rng: np.random.Generator
) -> list[int]:
    """Randomly substitute, insert or delete among the first ``size`` words; return that many."""
    for position in sorted(rng.choice(size, edits, replace=False), reverse=True):
        num_removed, num_added = ((1, 1), (0, 1), (1, 0))[rng.integers(3)]
        words[position : position + num_removed] = rng.integers(
            1, 1 << 63, num_added
        ).tolist()
    return words[:size]


class Match(NamedTuple):
    """An item's best match in a text. Word offsets are zero-based and the end is exclusive."""

    item: int
    edits: int
    first_word: int
    end_word: int


class _WindowHashTables(NamedTuple):
    """LSH tables for one window size: sorted keys, each with its item and window offset."""

    size: int
    edits: int
    walks: int
    keys: np.ndarray
    items: np.ndarray
    shifts: np.ndarray


class ItemIndex:
    """An LSH index over a block of items. Items with no words never match."""

    def __init__(self, texts: pa.Array, search: EditSearchConfig):
        self._search = search
        self._words = split_lowercase_words(texts)
        self._lengths = self._words.counts
        self._allowed = search.allowed_edits(self._lengths)
        hashes = self._words.hashes()
        bigram_mask = np.zeros(1 << _PAIR_BITS, bool)
        bigram_mask[_hash_bigrams(hashes)] = True
        self._known_pairs = np.packbits(bigram_mask, bitorder="little")
        buckets = np.searchsorted(_WINDOW_WORDS, self._lengths, "right")
        self._tables = [
            self._build(
                hashes,
                np.flatnonzero(buckets == bucket),
                int(_WINDOW_WORDS[bucket - 1]),
            )
            for bucket in np.unique(buckets[buckets > 0])
        ]

    def _build(
        self, hashes: np.ndarray, item_indices: np.ndarray, size: int
    ) -> _WindowHashTables:
        lengths = self._lengths[item_indices]
        # Pigeonhole principle: one of an item's disjoint windows has at most the mean edit count.
        edits = int(np.max(self._allowed[item_indices] // (lengths // size)))
        num_walks = walks_needed(self._search, size, edits)
        window_counts = -(-lengths // size)
        window_items = np.repeat(item_indices, window_counts)
        shifts = size * arrays.concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        shifts = np.minimum(shifts, self._lengths[window_items] - size)
        starts = self._words.offsets[window_items] + shifts
        key_batches = self._keys(hashes, starts, starts + size, size, num_walks)
        keys = np.concatenate([batch_keys for _, batch_keys in key_batches])
        order = np.argsort(keys, axis=None)
        window_idx = order // keys.shape[1]
        return _WindowHashTables(
            size,
            edits,
            num_walks,
            keys.ravel()[order],
            window_items[window_idx],
            shifts[window_idx],
        )

    def matches(self, texts: pa.Array) -> list[list[Match]]:
        """Return the matches in each text, ordered by item index."""
        words = split_lowercase_words(texts)
        matches_by_text: list[list[Match]] = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), starts in sorted(self._candidates(words).items()):
            if match := self._verify(words, text_idx, item_idx, sorted(starts)):
                matches_by_text[text_idx].append(match)
        return matches_by_text

    def _candidates(self, words: Words) -> dict[tuple[int, int], set[int]]:
        """Map each (text, item) pair that shares an LSH key to its approximate start positions."""
        hashes = words.hashes()
        bigrams = _hash_bigrams(hashes)
        is_indexed = (
            self._known_pairs[bigrams >> 3] >> (bigrams & 7).astype(np.uint8)
        ) & 1
        prefix_counts = arrays.sizes_to_offsets(
            np.pad(is_indexed, (0, _WINDOW_WORDS[-1]))
        )
        candidates = defaultdict(set)
        for tables in self._tables:
            # Bigram count filter: an edit changes at most two bigrams, so a window with too few
            # indexed bigrams cannot match any item and does not need to be embedded.
            bigram_counts = (
                prefix_counts[tables.size - 1 :][: len(hashes)]
                - prefix_counts[: len(hashes)]
            )
            min_bigrams = tables.size - 1 - 2 * tables.edits
            starts = np.flatnonzero(bigram_counts >= min_bigrams)
            text_indices = np.searchsorted(words.offsets, starts, "right") - 1
            ends = np.minimum(starts + tables.size, words.offsets[text_indices + 1])
            mask = prefix_counts[ends - 1] - prefix_counts[starts] >= min_bigrams
            starts = starts[mask]
            text_indices = text_indices[mask]
            ends = ends[mask]
            for batch_start, keys in self._keys(
                hashes, starts, ends, tables.size, tables.walks
            ):
                low = np.searchsorted(tables.keys, keys)
                window_idx, table_idx = np.nonzero(
                    tables.keys.take(low, mode="clip") == keys
                )
                low = low[window_idx, table_idx]
                counts = (
                    np.searchsorted(tables.keys, keys[window_idx, table_idx], "right")
                    - low
                )
                entry_idx = arrays.concat_ranges(low, counts)
                window_idx = np.repeat(window_idx + batch_start, counts)
                hits = (
                    text_indices[window_idx],
                    tables.items[entry_idx],
                    starts[window_idx] - tables.shifts[entry_idx],
                )
                for text_idx, item_idx, start in set(
                    zip(*(column.tolist() for column in hits))
                ):
                    candidates[text_idx, item_idx].add(start)
        return candidates

    def _keys(
        self,
        hashes: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        size: int,
        num_walks: int,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the start index and LSH keys of each batch of windows."""
        for batch_start in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            positions = starts[batch, None] + np.arange(size)
            windows = np.where(
                positions < ends[batch, None], hashes.take(positions, mode="clip"), 0
            )
            yield batch_start, self._search.keys(windows, num_walks).reshape(
                len(windows), -1
            )

    def _verify(
        self, words: Words, text_idx: int, item_idx: int, starts: Sequence[int]
    ) -> Match | None:
        """Return the best match within the edit limit near the candidate positions, if any.

        Computes the exact edit distance on the words themselves rather than their hashes.
        """
        pattern = self._words.spelled(*self._words.offsets[item_idx : item_idx + 2])
        max_edits = int(self._allowed[item_idx])
        text_start, text_end = words.offsets[text_idx : text_idx + 2].tolist()
        spans: list[tuple[int, int]] = []
        for start in starts:
            low = max(start - 2 * max_edits, text_start)
            if spans and low <= spans[-1][1]:
                low = spans.pop()[0]
            spans.append((low, min(start + len(pattern) + 2 * max_edits, text_end)))

        best = None
        for low, high in spans:
            passage = words.spelled(low, high)
            edits, end = find_best_match_end(pattern, passage)
            if edits <= max_edits and (best is None or edits < best.edits):
                _, length = find_best_match_end(pattern[::-1], passage[:end][::-1])
                best = Match(
                    item_idx,
                    edits,
                    low - text_start + end - length,
                    low - text_start + end,
                )
        return best


def find_best_match_end(
    pattern: Sequence[bytes], text: Sequence[bytes]
) -> tuple[int, int]:
    """Return the edit distance and earliest end offset of ``pattern``'s best match in ``text``.

    Uses Myers' bit-parallel algorithm (JACM 1999), which stores a column of the edit-distance
    matrix as two bit vectors of positive and negative deltas.
    """
    word_masks: dict[bytes, int] = defaultdict(int)
    for index, word in enumerate(pattern):
        word_masks[word] |= 1 << index
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, word in enumerate(text, 1):
        match_or_neg = word_masks.get(word, 0) | vert_neg
        diag_zero = (((match_or_neg & vert_pos) + vert_pos) ^ vert_pos) | match_or_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        vert_neg = (horiz_pos << 1) & diag_zero & full_mask
        vert_pos = ((horiz_neg << 1) | ~((horiz_pos << 1) | diag_zero)) & full_mask
        best = min(best, (distance, end))
    return best


def _hash_bigrams(hashes: np.ndarray) -> np.ndarray:
    bigram_hashes = hashes[:-1] * np.uint64(3) + hashes[1:]
    return (bigram_hashes >> np.uint64(64 - _PAIR_BITS)).view(np.int64)
