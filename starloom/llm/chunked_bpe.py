"""Encode a batch of texts chunk by chunk, then re-encode words split by chunk boundaries."""

from __future__ import annotations

import re
from array import array
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starloom.llm import arrays
from starloom.llm.words import Words, is_whitespace_start, indented_words, spaced_words

_HASHED_BYTES = 16
_MAX_CACHE_BYTES = 64 << 20
_CACHE_ENTRY_BYTES = 160
# Latin-1 letters followed by any ASCII punctuation except "<", which starts special tokens.
_PLAIN_WORD_PATTERN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]++)([!-/:;=-@\[-`{-~]*+)")
# If whitespace delimits its tokens, a tokenizer must encode these words the same at any position.
_PROBE_WORDS = ("Words", "don't", "12,", "\u0301é")
_PROBE_SEPARATORS = (" ", "  ", "\n", "\r\n\r\n", "\t\n\v\f\r ")


@dataclass(frozen=True)
class Chunker:
    """Content-defined chunker that uses a rolling hash to split identical passages the same way."""

    mean_bytes: int = 512

    def __post_init__(self):
        if self.mean_bytes < 2:
            raise ValueError("mean_bytes must be at least 2")

    def bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the n + 1 chunk offsets. A boundary may split a word, but never a character."""
        hashes = arrays.RollingHash(data).sliding(_HASHED_BYTES)[:-1]
        cut_points = (
            np.flatnonzero(hashes < np.uint64((1 << 64) // self.mean_bytes))
            + _HASHED_BYTES
        )
        # Periodic text could be split at every byte, so skip cut points too close to the last one.
        has_min_gap = (
            np.diff(cut_points, prepend=-self.mean_bytes) > self.mean_bytes // 32
        )
        return np.union1d(
            cut_points[has_min_gap & arrays.is_utf8_char_start(data[cut_points])],
            offsets,
        )


class EncodedBatch(NamedTuple):
    """The token ids and per-word token counts of each string in a batch."""

    ids: pa.Array
    word_tokens: pa.Array


class EncodedChunkCache:
    """A cache of pre-encoded chunks, keyed by their exact bytes."""

    def __init__(self, chunks: pa.Array, encoded: EncodedBatch):
        self._rows = {chunk: row for row, chunk in enumerate(chunks.to_pylist())}
        self._encoded = encoded

    def encode(self, chunks: pa.Array, codec: ChunkedBPETokenizer) -> EncodedBatch:
        """Look up ``chunks`` in the cache and encode each distinct cache miss once."""
        dict_array = pc.dictionary_encode(chunks)
        distinct_chunks = dict_array.dictionary.to_pylist()
        rows = np.array(
            [self._rows.get(chunk, -1) for chunk in distinct_chunks], np.int64
        )
        is_cached = rows >= 0
        encoded_misses = codec.encode_words(dict_array.dictionary.filter(~is_cached))
        indices = np.argsort(np.argsort(~is_cached, kind="stable"))[
            dict_array.indices.to_numpy()
        ]
        return EncodedBatch(
            *(
                pa.concat_arrays(
                    [cached.take(rows[is_cached]).cast(new.type), new]
                ).take(indices)
                for cached, new in zip(self._encoded, encoded_misses)
            )
        )


class ChunkedBPETokenizer:
    """Wraps a BPE tokenizer that encodes whitespace-delimited words independently.

    The tokenizer may drop whitespace, or attach it to the next word as byte-level tokenizers do.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = {
            index: token for token, index in self._tokenizer.get_vocab().items()
        }
        self._tokens = pa.array(
            [vocabulary.get(index) for index in range(max(vocabulary) + 2)]
        )
        self._cache: dict[bytes, bytes] = {}
        self._cached_bytes = 0
        self._keeps_space = not self._splits_into_words(keeping_space=False)
        if self._keeps_space and not self._splits_into_words(keeping_space=True):
            raise ValueError(
                "the tokenizer must end its tokens where white space follows a word"
            )
        self._words = indented_words if self._keeps_space else spaced_words
        self._model = self._tokenizer.model
        self._spellings = self._letter_spellings()

    def _encode(self, text: str) -> bytes:
        return array(
            "i", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def _splits_into_words(self, keeping_space: bool) -> bool:
        """Check whether encoding word by word gives the same ids as encoding the full text.

        If ``keeping_space`` is true, each word includes its leading whitespace.
        """
        for token in self._tokenizer.get_added_tokens_decoder().values():
            if re.search(r"\S\s", token.content) or (keeping_space and token.rstrip):
                return False
        first, *rest = _PROBE_WORDS
        for separator in _PROBE_SEPARATORS:
            words = [
                first,
                *(separator + word if keeping_space else word for word in rest),
            ]
            if self._encode(separator.join(_PROBE_WORDS)) != b"".join(
                map(self._encode, words)
            ):
                return False
        return True

    def _merge(self, letters: str) -> bytes:
        tokens = self._model.tokenize(letters.translate(self._spellings))
        return array("i", [token.id for token in tokens]).tobytes()

    def _spelling(self, text: str) -> list[str]:
        """Normalize and pre-tokenize ``text`` into the pieces passed to the BPE model."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = normalizer.normalize_str(text) if normalizer else text
        return (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)]
            if pre_tokenizer
            else [normalized]
        )

    def _letter_spellings(self) -> dict[int, str]:
        """Build a translation table from each letter to its normalized, pre-tokenized form.

        The table is empty unless plain words reach the BPE model as one piece of translated letters.
        """
        letters = "".join(filter(_PLAIN_WORD_PATTERN.fullmatch, map(chr, range(0x100))))
        char_map = {ord(letter): "".join(self._spelling(letter)) for letter in letters}
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        supports_fast_path = all(
            "<" in token.content for token in added_tokens
        ) and all(
            self._spelling(letters + punct)
            == [letters.translate(char_map), *self._spelling(punct)]
            for punct in punctuation
        )
        return char_map if supports_fast_path else {}

    def encode_words(self, strings: pa.Array) -> EncodedBatch:
        """Encode strings word by word, calling the tokenizer only for uncached words."""
        words = self._words(strings)
        word_bounds = np.column_stack([words.starts, words.ends]).ravel()
        words_and_gaps = arrays.unflatten_bytes(
            words.data, np.append(word_bounds, len(words.data))
        )
        dict_array = pc.dictionary_encode(
            words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))
        )
        if self._cached_bytes > _MAX_CACHE_BYTES:
            self._cache, self._cached_bytes = {}, 0
        cache_get = self._cache.get
        packed_ids = [
            cache_get(word) or self._learn(word)
            for word in dict_array.dictionary.to_numpy(False)
        ]
        sizes = np.fromiter(map(len, packed_ids), np.int64, len(packed_ids)) // 4
        dict_indices = dict_array.indices.to_numpy()
        token_counts = sizes[dict_indices]
        ids = np.frombuffer(b"".join(packed_ids), np.int32)
        return EncodedBatch(
            arrays.lists(
                ids[
                    arrays.concat_ranges(
                        arrays.sizes_to_offsets(sizes)[dict_indices], token_counts
                    )
                ],
                arrays.sizes_to_offsets(token_counts)[words.offsets],
            ),
            arrays.lists(token_counts.astype(np.int32), words.offsets),
        )

    def _learn(self, word: bytes) -> bytes:
        """Encode and cache a word. Plain words take a fast path that only applies BPE merges."""
        text = word.decode()
        if plain_match := self._spellings and _PLAIN_WORD_PATTERN.fullmatch(text):
            letters = plain_match[1]
            punct = plain_match[2].encode()
            ids = self._merge(letters) + (
                punct and (self._cache.get(punct) or self._learn(punct))
            )
        else:
            ids = self._encode(text)
        self._cache[word] = ids
        self._cached_bytes += len(word) + len(ids) + _CACHE_ENTRY_BYTES
        return ids

    def encode(
        self, texts: pa.Array, chunker: Chunker, chunk_cache: EncodedChunkCache
    ) -> pa.Array:
        """Encode each text by concatenating its chunks' token ids and re-encoding split words."""
        data, offsets = arrays.flatten_bytes(texts)
        bounds = chunker.bounds(data, offsets)
        chunks = arrays.unflatten_bytes(data, bounds)
        encoded = chunk_cache.encode(chunks, self)
        words = self._words(chunks)
        encoding = _ChunkedEncoding(
            data.tobytes(),
            words.starts,
            words.ends,
            encoded.ids.flatten().to_numpy().tobytes(),
            4 * arrays.sizes_to_offsets(encoded.word_tokens.flatten().to_numpy()),
        )
        word_offsets = np.searchsorted(words.starts, offsets)
        all_splits = np.setdiff1d(self._parted(words), word_offsets)
        splits_by_text = np.split(
            all_splits, np.searchsorted(all_splits, word_offsets[1:-1])
        )
        packed_ids = [
            self._repair(encoding, start, end, splits.tolist())
            for (start, end), splits in zip(
                pairwise(word_offsets.tolist()), splits_by_text
            )
        ]
        ids = np.frombuffer(b"".join(packed_ids), np.int32)
        return arrays.lists(
            ids,
            arrays.sizes_to_offsets(np.array([len(part) // 4 for part in packed_ids])),
        )

    def _parted(self, words: Words) -> np.ndarray:
        """Return the indices of fragments that continue a word from the previous chunk.

        Only these chunk boundaries need re-encoding.
        """
        starts = words.starts[1:]
        if self._keeps_space:
            return (
                np.flatnonzero(
                    ~is_whitespace_start(words.data[starts - 1], words.data[starts])
                )
                + 1
            )
        return np.flatnonzero(starts == words.ends[:-1]) + 1

    def _repair(
        self, encoding: _ChunkedEncoding, start: int, end: int, splits: list[int]
    ) -> bytes:
        """Return the packed token ids for words ``[start, end)``, re-encoding around ``splits``.

        Each split is the index of a fragment that continues the previous word. The re-encoded span
        grows until its ids match the chunk's existing ids for a complete trailing word. The
        chunk's ids are valid from that point on.
        """
        parts, cursor, split_set = [], start, set(splits)
        for split in splits:
            if split < cursor:
                continue
            parts.append(encoding.ids(cursor, split - 1))
            cursor, lookahead = split + 1, 1
            while True:
                cursor = min(cursor + lookahead, end)
                while cursor < end and (cursor in split_set or cursor - 1 in split_set):
                    cursor += 1
                reencoded = self._encode(encoding.text(split - 1, cursor))
                if cursor == end or reencoded.endswith(
                    encoding.ids(cursor - 1, cursor)
                ):
                    break
                lookahead *= 2
            parts.append(reencoded)
        return b"".join([*parts, encoding.ids(cursor, end)])

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids, keeping special tokens and skipping unknown ids."""
        unknown_id = len(self._tokens) - 1
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        tokens = self._tokens.take(
            np.where(flat_ids < 0, unknown_id, np.minimum(flat_ids, unknown_id))
        )
        is_valid = tokens.is_valid().to_numpy(False)
        offsets = arrays.sizes_to_offsets(is_valid)[
            arrays.sizes_to_offsets(ids.value_lengths().to_numpy())
        ]
        token_lists = arrays.lists(tokens.drop_null(), offsets)
        if decoder := self._tokenizer.decoder:
            return pa.array(map(decoder.decode, token_lists.to_pylist()), pa.string())
        return pc.binary_join(token_lists, " ")


@lru_cache(maxsize=1)
def load_codec(definition: str) -> ChunkedBPETokenizer:
    """Load the tokenizer, keeping one per process so its word cache is reused across tasks."""
    return ChunkedBPETokenizer(definition)


@dataclass(frozen=True)
class _ChunkedEncoding:
    """Text bytes and per-chunk token ids, both indexed by word position after chunking."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    packed_ids: bytes
    id_offsets: np.ndarray

    def text(self, start: int, end: int) -> str:
        return self.data[self.starts[start] : self.ends[end - 1]].decode()

    def ids(self, start: int, end: int) -> bytes:
        return self.packed_ids[self.id_offsets[start] : self.id_offsets[end]]
