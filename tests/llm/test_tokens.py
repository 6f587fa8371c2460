"""Verify that segmented encoding produces the same token IDs as the reference libraries do for full texts."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from framematch.llm import byte_bpe
from framematch.llm.tokens import ID_TYPE, Tokenizer, tokenizer_file
from tests.llm.support import EDGE_CASE_ROWS, documents, in_order

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*"   \n\n\t\r\x0b\x1c\x85\xa0   　​àÅ'.1²", "'ll", "s", "<|endoftext|>"]
)
TEXT = st.lists(
    EDGE_CASE_FRAGMENTS | st.characters(max_codepoint=0x7FF), max_size=25
).map("".join)
TEXTS = st.lists(TEXT, min_size=1, max_size=6)


@pytest.fixture(scope="module")
def ranked_tokens():
    return byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def model(ranked_tokens):
    return byte_bpe.build_sentencepiece_model(ranked_tokens)


@pytest.fixture(scope="module")
def by_tiktoken(ranked_tokens):
    ranks = {token: rank for rank, token in enumerate(ranked_tokens)}
    encoding = tiktoken.Encoding(
        "ranks",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return lambda text: np.array(
        encoding.encode_ordinary(text or ""), ID_TYPE
    ).tobytes()


@pytest.mark.parametrize(
    ("name", "special_as_text"),
    [
        ("byte_bpe_50k.json", False),
        ("byte_bpe_50k.json", True),
        ("word_bpe_49k.json", False),
    ],
)
def test_encoder_matches_tokenizers_library(name, special_as_text):
    encode = Tokenizer.from_file(
        tokenizer_file(name), 70_000, special_as_text
    ).encoder()
    reference_tokenizer = tokenizers.Tokenizer.from_file(tokenizer_file(name))
    reference_tokenizer.encode_special_tokens = special_as_text

    @settings(deadline=None, max_examples=300)
    @given(TEXTS)
    def check_encoding(texts):
        ids, offsets = encode(pa.array(texts))
        expected = [
            [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 70_000]
            for text in texts
        ]
        assert [
            ids[start:stop].tolist() for start, stop in pairwise(offsets)
        ] == expected

    check_encoding()


def test_sentencepiece_model_matches_tiktoken_and_round_trips(model, by_tiktoken):
    codec = byte_bpe._Codec(model)

    @settings(deadline=None, max_examples=500)
    @given(TEXTS)
    def check_round_trip(texts):
        ids = codec.encode(pa.array(texts))
        assert ids.to_pylist() == list(map(by_tiktoken, texts))
        assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]

    check_round_trip()


def test_pieces_are_scored_by_negative_rank(model, ranked_tokens):
    processor = SentencePieceProcessor(model_proto=model)
    assert processor.unk_id() == len(ranked_tokens)
    assert [processor.get_score(rank) for rank in (0, 300, 50_000)] == [
        0,
        -300,
        -50_000,
    ]


def test_edge_case_rows_round_trip(spark, model, by_tiktoken):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    expected = in_order(
        (doc_id, by_tiktoken(text), (text or "").encode())
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert in_order(byte_bpe.round_trip(docs_df, model).collect()) == expected
    encoded_df = byte_bpe.encode(docs_df, model).union(spark.sql("SELECT 0, NULL"))
    assert in_order(byte_bpe.decode(encoded_df, model).collect()) == in_order(
        [(0, b""), *(row[::2] for row in expected)]
    )
    assert byte_bpe.round_trip(documents(spark, []), model).collect() == []


def test_rejects_invalid_vocabularies(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\nYg== 2\n")
    with pytest.raises(ValueError, match="without gaps"):
        byte_bpe.read_ranks(str(tmp_path / "ranks"))
    with pytest.raises(ValueError, match="256"):
        byte_bpe.build_sentencepiece_model([b"a", b"b"])
