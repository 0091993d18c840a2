"""Encodes documents as token ids using a ``tokenizers`` file, appending an end-of-document id to each."""

from __future__ import annotations

import json
import os
import string
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from curbline.llm import arrays
from curbline.llm.pieces import ID_TYPE, PieceCache
from curbline.llm.runtime import prepare

_LETTERS = string.ascii_letters.encode()
_PARTS_PER_STRING, _STRINGS_PER_CALL = 128, 16


def _build_split_table() -> np.ndarray:
    """Build a lookup table of the adjacent byte pairs that byte-level pre-tokenisation splits in any context.

    It always splits between an ASCII letter and an ASCII non-letter, and before a space not preceded by whitespace.
    Non-ASCII whitespace characters end in one of the bytes listed here.
    """
    is_letter = arrays.byte_mask(_LETTERS)
    is_ascii = np.arange(256) < 128
    maybe_whitespace = arrays.byte_mask(
        bytes([*range(0x21), *range(0x80, 0x8F), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])
    )
    table = np.outer(is_letter, is_ascii & ~is_letter) | np.outer(
        ~maybe_whitespace, arrays.byte_mask(b" ")
    )
    return table.ravel()


class DocumentEncoder:
    """Produces the same ids as ``tokenizers`` does for full texts. Special tokens in the input are treated as plain text.

    A plain byte-level BPE encodes the pieces of a text independently, so each distinct piece is encoded once and cached.
    Any other tokenizer falls back to encoding full texts.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.post_processor = None
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = max(self._tokenizer.get_vocab().values()) + 1
        self._cache = (
            PieceCache(self._encode_parts)
            if _is_plain_byte_level(json.loads(definition))
            else None
        )
        self._lengths = np.array(
            [
                len(self._tokenizer.id_to_token(i) or "")
                for i in range(self.vocabulary_size)
            ]
        )
        self._cuts = _build_split_table()

    def _is_cut(self, prev_bytes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        return self._cuts.take(prev_bytes.astype(np.uint16) << 8 | next_bytes)

    def _encode_parts(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces in batches, then use token byte lengths to recover the ids of each piece.

        Tokenizer overhead is mostly per string, so pieces are concatenated wherever it is guaranteed to split them again.
        """
        data, bounds = arrays.to_bytes(pieces)
        is_boundary = np.ones(len(bounds), bool)
        is_boundary[1:-1] = ~self._is_cut(data[bounds[1:-1] - 1], data[bounds[1:-1]])
        is_boundary[::_PARTS_PER_STRING] = True
        strings = (
            arrays.to_binary(data, bounds[is_boundary])
            .cast(pa.large_string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        ids: list[int] = []
        for start in range(0, len(strings), _STRINGS_PER_CALL):
            batch = [strings[start : start + _STRINGS_PER_CALL]]
            ids += self._tokenizer.encode_batch_fast(
                batch, is_pretokenized=True, add_special_tokens=False
            )[0].ids
        flat_ids = np.array(ids, ID_TYPE)
        return arrays.to_binary(
            flat_ids,
            np.searchsorted(arrays.lengths_to_offsets(self._lengths[flat_ids]), bounds),
        )

    def encode(
        self, data: np.ndarray, bounds: np.ndarray, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode a ragged array of UTF-8 texts as a ragged array of token ids, appending ``end_id`` to each text."""
        if self._cache:
            is_split = np.zeros(len(data) + 1, bool)
            is_split[1:-1] = self._is_cut(data[:-1], data[1:])
            is_split[bounds] = True
            ids, id_bounds = self._cache.ids(
                data, bounds, np.flatnonzero(is_split[:-1])
            )
        else:
            texts = (
                text.decode() for text in arrays.to_binary(data, bounds).to_pylist()
            )
            rows = [
                np.array(
                    self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
                )
                for text in texts
            ]
            ids = np.concatenate(rows)
            id_bounds = arrays.lengths_to_offsets([len(row) for row in rows])
        return np.insert(ids, id_bounds[1:], end_id), id_bounds + np.arange(
            len(id_bounds)
        )


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition["normalizer"]
        and all(token["special"] for token in definition["added_tokens"])
        and model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
    )


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Read a tokenizer file on the driver and broadcast it, so executors do not need access to the file."""
    prepare(spark)
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def encoder(definition: str) -> DocumentEncoder:
    """Return the worker process's encoder, whose cache is reused across tasks."""
    return DocumentEncoder(definition)
