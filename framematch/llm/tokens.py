"""Batch tokenization of texts into token ids.

A byte-level BPE never merges across the boundary between a word and the whitespace after it. Texts are
split into *segments* at those boundaries, and each distinct segment is encoded once per worker. The
resulting ids are identical to those from encoding the whole text.

Token id columns are always binary, holding little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers

from framematch.llm.arrays import to_binary_array, flat_bytes, lengths_to_offsets
from framematch.llm.memo import BoundedCache

ID_TYPE = np.dtype("<u4")
TOKENIZE_CHUNK_BYTES = 4 << 20

# Maps texts to a flat array of token ids and the per-text offsets into that array.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# The last two UTF-8 bytes of each non-ASCII whitespace character, as a big-endian integer.
_WIDE_SPACE_ENDS = [
    int.from_bytes(chr(code).encode()[-2:], "big")
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]
_SEGMENTS_PER_TEXT, _TEXTS_PER_CALL = 64, 16


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(folder, name))


@dataclass(frozen=True)
class Tokenizer:
    """A serialized ``tokenizers`` definition that is shipped to executors, plus the end-of-document token id.

    If ``special_as_text`` is set, special token strings are encoded as ordinary text.
    """

    definition: str
    vocabulary_size: int
    end_id: int
    special_as_text: bool = False

    @classmethod
    def from_file(
        cls, path: str, end_id: int, special_as_text: bool = False
    ) -> Tokenizer:
        definition = Path(path).read_text(encoding="utf-8")
        return cls(
            definition,
            tokenizers.Tokenizer.from_str(definition).get_vocab_size(),
            end_id,
            special_as_text,
        )

    @property
    def id_type(self) -> np.dtype:
        """The smallest dtype (uint16 or uint32) that can hold every token id."""
        return (
            np.dtype("<u2")
            if max(self.vocabulary_size - 1, self.end_id) < 1 << 16
            else ID_TYPE
        )

    def encoder(self) -> Encoder:
        """Build a per-worker encoder that appends ``end_id`` to each text and adds no other special tokens."""
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        hf_tokenizer = tokenizers.Tokenizer.from_str(self.definition)
        hf_tokenizer.no_truncation()
        hf_tokenizer.no_padding()
        hf_tokenizer.encode_special_tokens = self.special_as_text
        use_segments = _supports_segment_encoding(json.loads(self.definition))
        encode = (_segment_encoder if use_segments else _text_encoder)(
            hf_tokenizer, self.id_type
        )

        def encode_with_end_id(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            ids, offsets = encode(texts)
            return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
                len(offsets)
            )

        return encode_with_end_id


def memoized_encoder(
    encode_texts: Callable[[list[str]], Iterable[list[int]]],
    token_lengths: np.ndarray,
    id_type: np.dtype,
) -> Encoder:
    """Build a segment-caching encoder from an order-preserving batch encode function and each token's byte length."""

    def encode_uncached(segments: pa.Array) -> pa.Array:
        # Tokenizers are slow on tiny inputs, so concatenate segments wherever BPE cannot merge across them.
        data, offsets = flat_bytes(segments)
        is_split = ~_is_segment_boundary(data)[offsets] | (
            np.arange(len(offsets)) % _SEGMENTS_PER_TEXT == 0
        )
        texts = to_binary_array(data, offsets[is_split]).cast(pa.string()).to_pylist()
        batches = (
            texts[start : start + _TEXTS_PER_CALL]
            for start in range(0, len(texts), _TEXTS_PER_CALL)
        )
        ids = np.concatenate(
            [
                np.fromiter(chain.from_iterable(encode_texts(batch)), id_type)
                for batch in batches
            ]
        )
        return to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(token_lengths[ids]), offsets)
        )

    cache = BoundedCache(encode_uncached, pa.binary())

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flat_bytes(texts)
        is_boundary = _is_segment_boundary(data)
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        ids, offsets = flat_bytes(cache(to_binary_array(data, segment_offsets)))
        return (
            ids.view(id_type),
            offsets[np.searchsorted(segment_offsets, text_offsets)] // id_type.itemsize,
        )

    return encode


def _is_segment_boundary(data: np.ndarray) -> np.ndarray:
    """Return a mask over UTF-8 byte offsets (including the end) marking where ASCII whitespace follows a word."""
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    suffixes = (
        data[after_multibyte - 2].astype(np.int32) << 8 | data[after_multibyte - 1]
    )
    is_boundary[after_multibyte[np.isin(suffixes, _WIDE_SPACE_ENDS)]] = False
    return is_boundary


def _supports_segment_encoding(definition: dict) -> bool:
    """Return True for a plain byte-level BPE, whose tokens reproduce the text exactly and never span segments."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and "merges" in model
        and not any(map(model.get, unsupported_options))
        and all(
            byte in model["vocab"]
            for byte in tokenizers.pre_tokenizers.ByteLevel.alphabet()
        )
        and all(map(_is_plain_token, definition["added_tokens"]))
    )


def _is_plain_token(token: dict) -> bool:
    is_visible_ascii = all("!" <= character <= "~" for character in token["content"])
    return is_visible_ascii and not (
        token["lstrip"] or token["rstrip"] or token["single_word"]
    )


def _segment_encoder(library: tokenizers.Tokenizer, id_type: np.dtype) -> Encoder:
    def encode_texts(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in library.encode_batch_fast(texts, add_special_tokens=False)
        ]

    vocabulary = library.get_vocab()
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return memoized_encoder(encode_texts, token_lengths, id_type)


def _text_encoder(library: tokenizers.Tokenizer, id_type: np.dtype) -> Encoder:
    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            np.array(library.encode(text, add_special_tokens=False).ids, id_type)
            for text in texts.to_pylist()
        ]
        return np.concatenate(ids), lengths_to_offsets(list(map(len, ids)))

    return encode
