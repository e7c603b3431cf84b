"""Test byte-level BPE against tiktoken and with encode/decode round trips."""

import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from shelfcast.llm import bpe
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    generate_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def library(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode(vocabulary, text):
    (pieces,) = vocabulary.split(pa.array([text]))
    return [
        token_id
        for token_ids in vocabulary.encode_pieces([piece.encode() for piece in pieces])
        for token_id in token_ids
    ]


@pytest.mark.parametrize("count", [1, 2, 3, 1000])
def test_hash_is_minimal_and_perfect(count):
    keys = [str(number).encode() for number in range(count)]
    assert sorted(bpe.PerfectHash(keys).slots(keys)) == list(range(count))


@given(st.text() | st.text("ab 's\n\x1c\x85é1."))
@settings(deadline=None, database=None, max_examples=300)
def test_token_ids_match_tiktoken_for_arbitrary_text(vocabulary, library, text):
    assert encode(vocabulary, text) == library.encode_ordinary(text)


def test_splitting_matches_tiktoken_across_code_points(vocabulary, library):
    text = "".join(
        f"{chr(code_point)}'s"
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    )
    assert encode(vocabulary, text) == library.encode_ordinary(text)


def test_exact_vocabulary_match_is_used_even_if_unreachable_by_merges():
    vocabulary = bpe.Vocabulary({**BYTE_VOCAB, b"abc": 300, b"aa": 256})
    assert list(vocabulary.encode_pieces([b"abc", b"abcd", b"aaa"])) == [
        [300],
        [97, 98, 99, 100],
        [256, 97],
    ]


def test_document_encode_decode_round_trip(spark, monkeypatch, vocabulary, library):
    monkeypatch.setattr(bpe, "REMEMBERED_CHARACTERS", 100)
    rng = random.Random(7)
    texts = [
        *(generate_text(rng, 40_000, language) for language in SYLLABLES),
        "<|endoftext|>",
        "a" * 100_000,
    ]
    rows = [*enumerate(texts), *generate_edge_case_rows(rng)]
    token_ids = col("token_ids")
    result_df = bpe.encode_documents(documents(spark, rows), vocabulary).select(
        "doc_id", token_ids, bpe.decode(token_ids, vocabulary)
    )
    assert_same_rows(
        result_df,
        [
            (doc_id, library.encode_ordinary(text or ""), (text or "").encode())
            for doc_id, text in rows
        ],
    )
    assert bpe.encode_documents(documents(spark, []), vocabulary).isEmpty()


def test_packs_token_ids_and_rejects_unknown_ids(spark):
    ids_df = spark.createDataFrame([([1, 258],), ([],), (None,)], "ids array<int>")
    assert_same_rows(
        ids_df.select(bpe.pack_token_ids(ids_df.ids)),
        [(b"\1\0\0\0\2\1\0\0",), (b"",), (b"",)],
    )
    with pytest.raises(PythonException, match="not in the vocabulary"):
        ids_df.select(
            bpe.decode(ids_df.ids, bpe.Vocabulary({**BYTE_VOCAB, b"ab": 300}))
        ).collect()
