"""Count tokens per section by tokenizing each document once.

Tokenizing sections separately gives counts that do not sum to the document total, because a token
can cross a section boundary. Instead, each token's character span is joined to the sections, and
an allocation policy assigns the tokens that overlap more than one section.
"""

from __future__ import annotations

import base64
import re
from enum import StrEnum
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm import arrays
from starloom.llm.batches import Columns, apply_arrow_udf, sanitize_text
from starloom.llm.frames import expand_struct

# Pre-tokenization pattern used by byte-level BPE vocabularies of about 50,000 tokens.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SECTIONS_SCHEMA = "array<struct<name: string, start: long, end: long>>"
_COUNTS_SCHEMA = (
    "n_tokens long, n_crossing long, "
    "sections array<struct<name: string, start: long, end: long, tokens: double>>"
)
# tiktoken's regex engine overflows its stack on a run of about a million characters.
_LONG_TEXT_THRESHOLD = 1 << 19


class AllocationPolicy(StrEnum):
    """How to allocate a token that crosses a section boundary."""

    FIRST_CHARACTER = "first_character"
    LAST_CHARACTER = "last_character"
    PROPORTIONAL = "proportional"


def count_tokens(
    docs: DataFrame,
    sections: Column,
    ranks: str,
    allocation: AllocationPolicy = AllocationPolicy.LAST_CHARACTER,
    pattern: str = SPLIT_PATTERN,
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document once and allocate its tokens to its ``sections``.

    ``sections`` is an array of ``name``, ``start`` and exclusive ``end``, with bounds given as
    zero-based code point offsets. ``ranks`` is the contents of a byte-level BPE rank file. By
    default, a token that crosses a boundary is assigned to the section containing its last
    character, because most tokens are a word with a leading space. Adds:

    - ``n_tokens``: the total number of tokens.
    - ``n_crossing``: the number of tokens that only partially overlap a section.
    - ``sections``: the input sections, each with a ``tokens`` count. The counts sum to ``n_tokens``
      if the sections cover the text without gaps or overlaps. Text in a gap counts toward no
      section, and text in an overlap counts toward each.

    Null text and null section arrays are treated as empty. A section that is null, reversed or has
    a null bound gets no tokens. Special token strings are encoded as ordinary text. Duplicate rows
    get identical counts.
    """
    allocation = AllocationPolicy(allocation)
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(ranks)

    def count_batch(texts: pa.Array, spans: pa.Array) -> Columns:
        return _allocate_tokens(
            *_token_spans(texts, broadcast_ranks.value, pattern), spans, allocation
        )

    spans = F.coalesce(
        sections.cast(_SECTIONS_SCHEMA), F.array().cast(_SECTIONS_SCHEMA)
    )
    return expand_struct(
        docs,
        apply_arrow_udf(count_batch, _COUNTS_SCHEMA, sanitize_text(text_column), spans),
    )


def split_lead_body_closing(text: Column) -> Column:
    """Split text into contiguous sections: lead (first sentence or line), body, closing (last line)."""
    text = F.coalesce(text, F.lit(""))
    text_end = F.length(text)
    delimiter = r"[.!?]\s+|\n\s*"
    match_pos = F.regexp_instr(text, F.lit(delimiter))
    lead_end = F.coalesce(
        match_pos - 1 + F.length(F.regexp_substr(text, F.lit(delimiter))), text_end
    )
    body_end = F.greatest(
        lead_end, text_end - F.length(F.substring_index(text, "\n", -1))
    )
    bounds = {
        "lead": (F.lit(0), lead_end),
        "body": (lead_end, body_end),
        "closing": (body_end, text_end),
    }
    return F.array(
        *(
            F.struct(F.lit(name).alias("name"), start.alias("start"), end.alias("end"))
            for name, (start, end) in bounds.items()
        )
    )


@lru_cache(maxsize=2)
def _load_encoders(
    ranks: str, pattern: str
) -> tuple[tiktoken.Encoding, tiktoken.Encoding, np.ndarray]:
    """Return encoders with and without pre-tokenization, and the byte length of each token."""
    entries = re.findall(r"(\S+) (\d+)", ranks)
    token_ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    token_sizes = np.zeros(max(token_ranks.values()) + 1, np.int64)
    token_sizes[list(token_ranks.values())] = [len(token) for token in token_ranks]
    text_encoder, piece_encoder = (
        tiktoken.Encoding(
            "ranks",
            pat_str=split_pattern,
            mergeable_ranks=token_ranks,
            special_tokens={},
        )
        for split_pattern in (pattern, r"(?s).+")
    )
    return text_encoder, piece_encoder, token_sizes


def _token_spans(texts: pa.Array, ranks: str, pattern: str) -> tuple[np.ndarray, ...]:
    """Return token starts, token ends and text offsets, in code points of the concatenated texts.

    A token that contains only part of a multi-byte character spans the whole character.
    """
    text_encoder, piece_encoder, token_sizes = _load_encoders(ranks, pattern)

    def encode(text: str) -> np.ndarray:
        if len(text) < _LONG_TEXT_THRESHOLD:
            return text_encoder.encode_to_numpy(text, disallowed_special=())
        pieces = (
            piece_encoder.encode_ordinary(piece[0])
            for piece in regex.finditer(pattern, text)
        )
        return np.fromiter((token for piece in pieces for token in piece), np.uint32)

    data, text_offsets = arrays.flatten_bytes(texts)
    token_offsets = arrays.sizes_to_offsets(
        token_sizes[np.concatenate([encode(text) for text in texts.to_pylist()])]
    )
    char_offsets = arrays.sizes_to_offsets(arrays.is_utf8_char_start(data))
    return (
        char_offsets[token_offsets[:-1] + 1] - 1,
        char_offsets[token_offsets[1:]],
        char_offsets[text_offsets],
    )


def _allocate_tokens(
    starts: np.ndarray,
    ends: np.ndarray,
    text_offsets: np.ndarray,
    spans: pa.Array,
    allocation: AllocationPolicy,
) -> Columns:
    """Range-join tokens to sections. Tokens are sorted, so each section matches a contiguous range."""
    offsets = arrays.sizes_to_offsets(spans.value_lengths().to_numpy())
    text_idx, (names, raw_starts, raw_ends) = (
        arrays.offsets_to_segment_ids(offsets),
        spans.flatten().flatten(),
    )
    text_lengths = np.diff(text_offsets)[text_idx]
    lower = np.clip(
        raw_starts.fill_null(np.iinfo(np.int64).max).to_numpy(), 0, text_lengths
    )
    upper = np.clip(raw_ends.fill_null(0).to_numpy(), lower, text_lengths)
    lower = lower + text_offsets[text_idx]
    upper = upper + text_offsets[text_idx]

    first_token = np.searchsorted(ends, lower, "right")
    n_overlaps = np.where(
        lower < upper, np.searchsorted(starts, upper) - first_token, 0
    )
    token_idx = arrays.concat_ranges(first_token, n_overlaps)
    section_idx = np.repeat(np.arange(len(lower)), n_overlaps)
    chars_before = np.maximum(lower[section_idx] - starts[token_idx], 0)
    chars_after = np.maximum(ends[token_idx] - upper[section_idx], 0)
    match allocation:
        case AllocationPolicy.FIRST_CHARACTER:
            weights = chars_before == 0
        case AllocationPolicy.LAST_CHARACTER:
            weights = chars_after == 0
        case AllocationPolicy.PROPORTIONAL:
            weights = 1 - (chars_before + chars_after) / (ends - starts)[token_idx]

    crosses_boundary = np.zeros(len(starts), bool)
    crosses_boundary[token_idx[chars_before + chars_after > 0]] = True
    text_token_offsets = np.searchsorted(starts, text_offsets)
    section_columns = {
        "name": names,
        "start": raw_starts,
        "end": raw_ends,
        "tokens": np.bincount(section_idx, weights, len(lower)).astype(float),
    }
    return {
        "n_tokens": np.diff(text_token_offsets),
        "n_crossing": arrays.segment_sum(crosses_boundary, text_token_offsets),
        "sections": arrays.lists(
            pa.record_batch(section_columns).to_struct_array(), offsets
        ),
    }
