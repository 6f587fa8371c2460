"""Byte-level BPE tokenizer built from a ranks file and backed by sentencepiece.

The ranks are converted to a sentencepiece BPE model without training. Each byte maps to one Unicode
character, and each token becomes the piece made of those characters. Its score is its negated rank, so
the lowest-ranked merge is applied first. No normalization is applied. Texts are split into pre-tokens,
which are encoded separately; decoding maps the characters of each piece back to bytes.
"""

from __future__ import annotations

import base64
import codecs
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from framematch.llm.arrays import to_binary_array, chunks, flat_bytes
from framematch.llm.corpus import select_texts
from framematch.llm.memo import once_per_worker
from framematch.llm.tokens import ID_TYPE, TOKENIZE_CHUNK_BYTES, memoized_encoder

# The published pre-tokenization pattern for GPT-2 style vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Byte b maps to the character U+0100 + b. None of these is whitespace or special to sentencepiece.
_BYTE_ALPHABET = "".join(chr(0x100 + byte) for byte in range(256))

# Field numbers and enum values from sentencepiece's model protobuf schema.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE_TEXT = 1
_PIECE_SCORE = 2
_PIECE_TYPE = 3
_UNKNOWN = 2
_MODEL_TYPE, _BPE = 3, 2
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5


def read_ranks(path: str) -> list[bytes]:
    """Read a file with one base64 token and rank per line, and return the tokens in rank order."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranked_tokens = sorted(
        (int(rank), base64.b64decode(token)) for token, rank in lines
    )
    if [rank for rank, _ in ranked_tokens] != list(range(len(ranked_tokens))):
        raise ValueError(f"the ranks in {path} must run from 0 without gaps or repeats")
    return [token for _, token in ranked_tokens]


def build_sentencepiece_model(tokens: Sequence[bytes]) -> bytes:
    """Build a serialized sentencepiece model in which each token's id equals its rank."""
    if len({token for token in tokens if len(token) == 1}) < 256:
        raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
    pieces = [
        {_PIECE_TEXT: _bytes_to_unicode(token).encode(), _PIECE_SCORE: float(-rank)}
        for rank, token in enumerate(tokens)
    ]
    pieces.append({_PIECE_TEXT: b"<unk>", _PIECE_TYPE: _UNKNOWN})
    disabled_flags = dict.fromkeys(
        (_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_WHITESPACES, _ESCAPE_WHITESPACES), 0
    )
    specs = {
        _TRAINER_SPEC: {_MODEL_TYPE: _BPE},
        _NORMALIZER_SPEC: {_NORMALIZER_NAME: b"identity", **disabled_flags},
    }
    return b"".join(
        _encode_protobuf({_PIECES: piece}) for piece in pieces
    ) + _encode_protobuf(specs)


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """Tokenize each row's full text, returning ``doc_id`` and token ``ids``.

    Null and empty texts produce no tokens. No text is treated as a special token.
    """
    return _apply_steps(select_texts(docs), "text", model, ids=_Codec.encode)


def decode(encoded_df: DataFrame, model: bytes) -> DataFrame:
    """Decode each row's token ``ids``, returning ``doc_id`` and the ``decoded`` bytes (empty for null ``ids``).

    An out-of-vocabulary token id raises an error.
    """
    rows = encoded_df.select(
        F.col("doc_id").cast("long"), F.coalesce("ids", F.lit(b"")).alias("ids")
    )
    return _apply_steps(rows, "ids", model, decoded=_Codec.decode)


def round_trip(docs: DataFrame, model: bytes) -> DataFrame:
    """Run `encode` and then `decode` in one pass, returning ``doc_id``, ``ids`` and ``decoded`` for each row."""
    return _apply_steps(
        select_texts(docs), "text", model, ids=_Codec.encode, decoded=_Codec.decode
    )


class _Codec:
    """BPE encoder and decoder, loaded once per worker."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        pattern = regex.compile(SPLIT_PATTERN)

        def encode_texts(texts: list[str]) -> list[list[int]]:
            pre_tokens = [
                _bytes_to_unicode(match.encode())
                for text in texts
                for match in pattern.findall(text)
            ]
            return processor.encode(pre_tokens, num_threads=1)

        pieces = processor.id_to_piece(list(range(processor.unk_id())))
        char_to_byte = codecs.charmap_build(_BYTE_ALPHABET)
        self._tokens = pa.array(
            [
                codecs.charmap_encode(piece, "strict", char_to_byte)[0]
                for piece in pieces
            ]
        )
        self._encoder = memoized_encoder(
            encode_texts, np.array(list(map(len, pieces))), ID_TYPE
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        return to_binary_array(*self._encoder(texts))

    def decode(self, ids: pa.Array) -> pa.Array:
        packed_ids, row_offsets = flat_bytes(ids)
        data, token_offsets = flat_bytes(self._tokens.take(packed_ids.view(ID_TYPE)))
        return to_binary_array(data, token_offsets[row_offsets // ID_TYPE.itemsize])


def _apply_steps(
    rows: DataFrame,
    col_name: str,
    model: bytes,
    **steps: Callable[[_Codec, pa.Array], pa.Array],
) -> DataFrame:
    """Chain the steps on ``col_name``, storing each step's output in a column named after the step."""
    get_codec = once_per_worker(rows.sparkSession, lambda: _Codec(model))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, col_name, TOKENIZE_CHUNK_BYTES):
            values = chunk[col_name]
            results = {"doc_id": chunk["doc_id"]}
            for name, step in steps.items():
                results[name] = values = step(get_codec(), values)
            yield pa.record_batch(results)

    return rows.mapInArrow(
        process_batches,
        ", ".join(["doc_id long", *(f"{name} binary" for name in steps)]),
    )


def _bytes_to_unicode(data: bytes) -> str:
    return codecs.charmap_decode(data, "strict", _BYTE_ALPHABET)[0]


def _encode_protobuf(fields: dict) -> bytes:
    """Serialize values keyed by field number to protobuf wire format. Dict values become nested messages."""
    parts = []
    for field_number, value in fields.items():
        if isinstance(value, int):
            parts += [_encode_varint(field_number << 3), _encode_varint(value)]
        elif isinstance(value, float):
            parts += [_encode_varint(field_number << 3 | 5), struct.pack("<f", value)]
        else:
            payload = _encode_protobuf(value) if isinstance(value, dict) else value
            parts += [
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(payload)),
                payload,
            ]
    return b"".join(parts)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
