"""Split batches of text into words, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.arrays import RollingHash, flatten_bytes

# Lookup table of bytes that can end a UTF-8 whitespace character. U+3000 is the highest of those.
_IS_WHITESPACE_END_BYTE = np.isin(
    np.arange(256),
    [char.encode()[-1] for char in map(chr, range(0x3001)) if char.isspace()],
)


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``. ``offsets`` indexes each text's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return RollingHash(self.data).between(self.starts, self.ends)

    def spelled(self, start_idx: int, end_idx: int) -> list[bytes]:
        """Return the bytes of each word from ``start_idx`` to ``end_idx`` (exclusive)."""
        spans = zip(
            self.starts[start_idx:end_idx].tolist(),
            self.ends[start_idx:end_idx].tolist(),
        )
        return [self.data[start:stop].tobytes() for start, stop in spans]


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def spaced_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, preserving case and punctuation."""
    data, offsets = flatten_bytes(texts)
    return _words_from_mask(data, offsets, ~is_space(data))


def indented_words(texts: pa.Array) -> Words:
    """Split texts into words that keep their leading whitespace, so every byte belongs to a word.

    See ``is_whitespace_start`` for the boundary rule.
    """
    data, offsets = flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_whitespace_start(data[:-1], data[1:])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Words(
        data, boundaries[:-1], boundaries[1:], np.searchsorted(boundaries, offsets)
    )


def is_whitespace_start(prev_bytes: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace whose previous byte cannot end a whitespace character."""
    return is_space(data) & ~_IS_WHITESPACE_END_BYTE[prev_bytes]


def split_lowercase_words(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric runs, or single characters in scripts without spaces."""
    texts = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    # Pad characters from those scripts with spaces, and replace non-ASCII punctuation with spaces.
    split_pattern = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\x00-\x7F\pL\pM\pN]"
    data, offsets = flatten_bytes(
        pc.replace_substring_regex(texts, split_pattern, r" \1 ")
    )
    is_letter = data - np.uint8(ord("a")) < 26
    is_digit = data - np.uint8(ord("0")) < 10
    return _words_from_mask(data, offsets, is_letter | is_digit | (data >= 0x80))


def _words_from_mask(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> Words:
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(word_mask[1:], word_mask[:-1], out=continues_word[1:-1])
    continues_word[offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))
