"""Executor-side encoding of texts into token ids with a pretrained tokenizer."""

from __future__ import annotations

import json
import os
import re
import string
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from casemart.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    slices_by_size,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Approximate bytes of text that a task tokenizes per block.
BLOCK_BYTES = 4 << 20

# Per-task cache limit in bytes of distinct words, and the approximate bytes per tokenizer call.
_REMEMBERED_BYTES = 3 << 20
_CALL_BYTES = 1 << 16

# A UTF-8 word of Latin-1 letters. The pre-tokenizer would not split it, so it can go directly to the BPE model.
_PLAIN_WORD_PATTERN = r"^ ?(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])+$"

# Byte-level BPE maps printable bytes to their Latin-1 characters, and unprintable bytes to code points from 256 up.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_SYMBOLS = np.array(
    [
        256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte
        for byte in range(256)
    ],
    "<u2",
)

# Plain words are batched into strings of this many, each word terminated by a byte that never occurs in valid UTF-8.
_WORDS_PER_STRING = 64
_SEPARATOR_BYTE = 0xC0

_LETTERS = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# Bytes that end a run of letters, excluding those that follow a letter inside a special token such as <|end_1|>.
_AFTER_WORD = np.isin(
    np.arange(256),
    list((string.punctuation + string.whitespace).encode().translate(None, b"_|")),
)
# Bytes guaranteed to start a non-whitespace character. Multi-byte UTF-8 whitespace starts with C2 or E1 to E3.
_VISIBLE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast[str]:
    """Broadcast a ``tokenizers`` JSON file to the executors. The default file is read from ``$TOKENIZER_DIR``."""
    tokenizer_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return spark.sparkContext.broadcast(tokenizer_path.read_text(encoding="utf-8"))


class Encoder:
    """Caching encoder that returns the same ids as tokenizing whole texts, without adding special tokens.

    Byte-level BPE never merges across words. For such tokenizers, texts are split at guaranteed pre-tokenizer
    boundaries, and only words missing from the task's cache are tokenized, in batches.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        config = json.loads(tokenizer_json)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merges = Tokenizer(self._tokenizer.model)
        self._by_word = _preserves_word_boundaries(config)
        self._fence_id = _fence_id(config["model"]) if self._by_word else None
        self._known_words = self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a string or binary column without nulls. Return the concatenated token ids and per-text offsets."""
        data, offsets = flatten_bytes(texts)
        is_boundary = (
            _find_word_boundaries(data)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        ids, id_offsets = flatten_bytes(
            self._recall_or_tokenize(to_binary_array(data, word_offsets))
        )
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(word_offsets, offsets)] // ID_TYPE.itemsize,
        )

    def _recall_or_tokenize(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes. The dictionary is in first-seen order, so cache misses come last."""
        cached_count = len(self._known_words)
        dict_array = pa.concat_arrays([self._known_words, words]).dictionary_encode()
        new_words = dict_array.dictionary[cached_count:]
        new_ids = (
            self._tokenize(new_words[batch_slice])
            for batch_slice in slices_by_size(new_words, _CALL_BYTES)
        )
        ids = pa.concat_arrays([self._known_ids, *new_ids])
        retained_count = np.count_nonzero(
            flatten_bytes(dict_array.dictionary)[1][1:] <= _REMEMBERED_BYTES
        )
        self._known_words, self._known_ids = (
            dict_array.dictionary[:retained_count],
            ids[:retained_count],
        )
        return ids.take(dict_array.indices[cached_count:])

    def _tokenize(self, words: pa.Array) -> pa.Array:
        if self._fence_id is None:
            return self._tokenize_any(words)
        is_plain = np.asarray(pc.match_substring_regex(words, _PLAIN_WORD_PATTERN))
        ids = pa.concat_arrays(
            [
                self._tokenize_plain(words.filter(is_plain)),
                self._tokenize_any(words.filter(~is_plain)),
            ]
        )
        return ids.take(
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )

    def _tokenize_any(self, words: pa.Array) -> pa.Array:
        return to_binary_array(
            *_encode_texts(
                self._tokenizer,
                [word.decode(errors="replace") for word in words.to_pylist()],
            )
        )

    def _tokenize_plain(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(words)
        symbols = (
            _SYMBOLS[np.insert(data, offsets[1:], _SEPARATOR_BYTE)]
            .tobytes()
            .decode("utf-16-le")
        )
        starts = (offsets[:-1] + np.arange(len(words)))[::_WORDS_PER_STRING].tolist()
        ids, _ = _encode_texts(
            self._merges,
            [symbols[start:stop] for start, stop in pairwise([*starts, len(symbols)])],
        )
        separator_positions = np.flatnonzero(ids == self._fence_id)
        return to_binary_array(
            np.delete(ids, separator_positions),
            np.append(0, separator_positions - np.arange(len(separator_positions))),
        )


def _encode_texts(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    ids_per_text = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    return np.fromiter(chain.from_iterable(ids_per_text), ID_TYPE), lengths_to_offsets(
        np.fromiter(map(len, ids_per_text), np.int64)
    )


def _fence_id(model: dict) -> int | None:
    """Return the separator's token id, or None if the model may merge it or treats word boundaries specially."""
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if "merges" not in model or any(
        model.get(option) for option in unsupported_options
    ):
        return None
    separator = chr(_SEPARATOR_BYTE)
    return (
        model["vocab"][separator]
        if [token for token in model["vocab"] if separator in token] == [separator]
        else None
    )


def _preserves_word_boundaries(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(
            re.fullmatch(r"<\|\w+\|>", token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark splits before a word's leading space, between a letter and punctuation or space, and after a lone newline."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_visible = _VISIBLE[data]
    is_boundary[:-2] = (data[:-1] == ord(" ")) & is_visible[1:]
    is_boundary[1:-1] |= _LETTERS[data[:-1]] & _AFTER_WORD[data[1:]]
    is_boundary[2:-1] |= is_visible[:-2] & (data[1:-1] == ord("\n")) & is_visible[2:]
    return is_boundary
