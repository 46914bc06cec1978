from __future__ import annotations

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from starloom.llm import arrays, bpe
from starloom.llm.bpe import decode_ids, encode_texts
from starloom.llm.chunked_bpe import (
    Chunker,
    ChunkedBPETokenizer,
    EncodedChunkCache,
    load_codec,
)
from starloom.llm.queries import WORD_TOKENIZER
from starloom.llm.vocabularies import read_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)

BYTE_TOKENIZER = "byte_bpe_50k.json"
FRAGMENTS = [*"ÄßÿÞ×._|<>à\t\r\x85\xa0\u2003\u3000", "  ", "Word"]
FRAGMENTS += [*"ab'sé1 \n ́ΣİA!\x1c", "ll", "the", "<|endoftext|>", "ᄀ", "ᅡ", "😀"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def definition(request):
    return read_vocabulary(request.param)


@pytest.fixture(scope="module")
def tokenizer(definition):
    return Tokenizer.from_str(definition)


def tokenize_full_text(tokenizer, text) -> tuple[list[int], str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1), st.integers(2, 20))
def test_encoding_is_independent_of_chunk_boundaries(
    definition, tokenizer, texts, mean_bytes
):
    codec = load_codec(definition)
    cached_chunks = pa.array([b"a", b"the", b" "], pa.large_binary())
    cache = EncodedChunkCache(cached_chunks, codec.encode_words(cached_chunks))
    ids = codec.encode(pa.array(texts), Chunker(mean_bytes), cache)
    actual = zip(ids.to_pylist(), codec.decode(ids).to_pylist())
    assert list(actual) == [tokenize_full_text(tokenizer, text) for text in texts]


@pytest.mark.parametrize("shared_bytes", [0, 1 << 20])
def test_matches_full_text_tokenization_for_any_cache_size(
    spark, definition, tokenizer, shared_bytes
):
    rng = random.Random(1)
    passage = generate_text(rng, 900, "cc")
    overlapping_texts = (
        f"{generate_text(rng, 40)} {passage} {generate_text(rng, 40, 'bb')}"
        for _ in range(9)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *overlapping_texts,
        generate_text(rng, 90_000),
        generate_text(rng, 3000).replace(" ", ""),
    ]
    encoded_df = encode_texts(
        documents(spark, texts), definition, True, shared_bytes=shared_bytes
    )
    assert collect_by_doc_id(encoded_df, "ids", "decoded") == [
        tokenize_full_text(tokenizer, text) for text in texts
    ]


def test_repeated_passage_yields_shared_chunks_at_any_offset(spark):
    rng = random.Random(2)
    passage = generate_text(rng, 2000)
    chunker = Chunker(128)
    num_interior_chunks = (
        len(chunker.bounds(*arrays.flatten_bytes(pa.array([passage])))) - 3
    )
    docs_df = documents(
        spark,
        [
            generate_text(rng, num_words) + passage + generate_text(rng, 500)
            for num_words in (3, 70)
        ],
    )
    assert (
        len(bpe._select_frequent_hashes(docs_df, chunker, 1 << 20))
        == num_interior_chunks
        > 50
    )
    assert (
        0
        < len(bpe._select_frequent_hashes(docs_df, chunker, 5000))
        < num_interior_chunks
    )


def test_decodes_stored_token_ids(spark, definition, tokenizer):
    ids, text = tokenize_full_text(tokenizer, "Hello <|endoftext|> world")
    rows = [(0, ids), (1, None), (2, []), (3, [None, -1, 10**6, *ids])]
    decoded_df = decode_ids(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), definition
    )
    assert collect_by_doc_id(decoded_df, "decoded") == [text, "", "", text]


def test_byte_level_tokenizer_round_trip_is_lossless(spark):
    texts = [*EDGE_CASE_TEXTS, "def f(x):\r\n\tif x:\n        return  x\n\n\n" * 200]
    definition = read_vocabulary(BYTE_TOKENIZER)
    decoded_df = decode_ids(
        encode_texts(documents(spark, texts), definition), definition
    )
    assert collect_by_doc_id(decoded_df, "decoded") == [text or "" for text in texts]


@pytest.mark.parametrize(
    ("prefix_space", "added"),
    [
        (True, []),
        (False, [AddedToken("two words")]),
        (False, [AddedToken("<s>", rstrip=True)]),
    ],
)
def test_rejects_context_dependent_tokenizer(prefix_space, added):
    tokenizer = Tokenizer.from_str(read_vocabulary(BYTE_TOKENIZER))
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=prefix_space)
    tokenizer.add_tokens(added)
    with pytest.raises(ValueError, match="white space"):
        ChunkedBPETokenizer(tokenizer.to_str())
