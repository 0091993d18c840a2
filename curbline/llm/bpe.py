"""Byte-level BPE encoding and decoding from a ranks file, without a tokenizer library.

Neither operation shuffles. The vocabulary is read on the driver and broadcast, so executors need no access to the file.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import struct
from collections.abc import Iterator
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbline.llm import arrays, pretokenize
from curbline.llm.pieces import PieceCache
from curbline.llm.runtime import prepare

_CHUNK_BYTES = 2 * 2**20


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a piece as token ids by merging the lowest-ranked adjacent pair, leftmost first, until no merges remain.

    A heap keeps the running time near linear in the length of the piece.
    """
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(piece[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, ends[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(ends[:size]) if end]


class _Vocabulary:
    """A BPE vocabulary parsed from a ranks file. Each line has a base64 token and its rank, which is also its id."""

    def __init__(self, content: bytes):
        lines = (line.split() for line in content.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        id_to_token = {rank: token for token, rank in self.ranks.items()}
        self.tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)],
            pa.large_binary(),
        )
        self.lengths = pc.binary_length(self.tokens).fill_null(0).to_numpy()

    @cached_property
    def cache(self) -> PieceCache:
        def encode_pieces(pieces: pa.Array) -> pa.Array:
            merged = (
                merge_pairs(piece, self.ranks)
                for piece in pieces.to_numpy(zero_copy_only=False)
            )
            return pa.array(
                [struct.pack(f"<{len(ids)}I", *ids) for ids in merged],
                pa.large_binary(),
            )

        return PieceCache(encode_pieces)

    def offsets(self, ids: np.ndarray, row_offsets: np.ndarray) -> np.ndarray:
        """Return the starting byte offset of each token within its text."""
        starts = arrays.lengths_to_offsets(self.lengths.take(ids))
        return (
            starts[:-1] - np.repeat(starts[row_offsets[:-1]], np.diff(row_offsets))
        ).astype(np.int32)

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, data, text_offsets in arrays.iter_text_chunks(
                batch["text"], _CHUNK_BYTES
            ):
                ids, row_offsets = self.cache.ids(
                    data, text_offsets, pretokenize.piece_starts(data, text_offsets)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].slice(
                            first_row, len(text_offsets) - 1
                        ),
                        "ids": arrays.to_lists(ids.view(np.int32), row_offsets),
                        "offsets": arrays.to_lists(
                            self.offsets(ids, row_offsets), row_offsets
                        ),
                    }
                )

    def decode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"].flatten()
            row_offsets = arrays.lengths_to_offsets(
                pc.list_value_length(batch["ids"]).to_numpy()
            )
            tokens = self.tokens.take(ids)
            if tokens.null_count:
                raise ValueError("an id is null or not in the vocabulary")
            expected_offsets = (
                batch["offsets"].flatten() if "offsets" in batch.schema.names else None
            )
            if expected_offsets is not None and not np.array_equal(
                expected_offsets, self.offsets(ids.to_numpy(), row_offsets)
            ):
                raise ValueError(
                    "the tokens do not lie at their offsets; were they encoded with another vocabulary?"
                )
            data, token_offsets = arrays.to_bytes(tokens)
            decoded = arrays.to_binary(data, token_offsets[row_offsets]).cast(
                pa.binary()
            )
            yield batch.select(["doc_id", "ids"]).append_column("decoded", decoded)


@lru_cache(maxsize=1)
def _vocabulary(content: bytes) -> _Vocabulary:
    return _Vocabulary(content)


def _broadcast_ranks(df: DataFrame, ranks_path: str) -> Broadcast:
    prepare(df.sparkSession)
    return df.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", arrays.clean_text().alias("text"))


def _schema_with_doc_id(df: DataFrame, fields_ddl: str) -> StructType:
    return StructType([df.schema["doc_id"], *StructType.fromDDL(fields_ddl)])


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Tokenize the full text of each row, returning ``doc_id``, the token ``ids`` and their byte ``offsets``.

    Null or empty text yields no ids. Special token strings are encoded as ordinary text.
    """
    ranks_bc = _broadcast_ranks(docs, ranks_path)
    schema = _schema_with_doc_id(docs, "ids array<int>, offsets array<int>")
    return _select_texts(docs).mapInArrow(
        lambda batches: _vocabulary(ranks_bc.value).encode(batches), schema
    )


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode each row, returning ``doc_id``, ``ids`` and the ``decoded`` bytes. Null ``ids`` decode to empty bytes.

    The job fails on an out-of-vocabulary id, or if an ``offsets`` column is present and does not match the decoded
    tokens. The offset check detects ids that were encoded with a different vocabulary.
    """
    ranks_bc = _broadcast_ranks(encoded, ranks_path)
    schema = _schema_with_doc_id(encoded, "ids array<int>, decoded binary")
    array_cols = [name for name in ("ids", "offsets") if name in encoded.columns]
    df = encoded.select(
        "doc_id",
        *(
            F.coalesce(F.col(c).cast("array<int>"), F.array()).alias(c)
            for c in array_cols
        ),
    )
    return df.mapInArrow(
        lambda batches: _vocabulary(ranks_bc.value).decode(batches), schema
    )


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Audit a vocabulary against a corpus by encoding and decoding each row in one task, returning only digests.

    The output has ``doc_id``, ``n_tokens``, ``ids_sha256`` (SHA-256 of the space-separated decimal ids) and
    ``decoded_sha256`` (SHA-256 of the decoded bytes). A task needs about 50 times a text's size in memory.
    """
    ranks_bc = _broadcast_ranks(docs, ranks_path)

    def hash_ranges(
        data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> list[str]:
        return [
            hashlib.sha256(data[start:end]).hexdigest()
            for start, end in zip(starts.tolist(), ends.tolist())
        ]

    def round_trip_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks_bc.value)
        id_strings = pa.array(
            [f"{token_id} " for token_id in range(len(vocabulary.tokens))]
        )
        for batch in vocabulary.decode(vocabulary.encode(batches)):
            row_offsets = batch["ids"].offsets.to_numpy()
            id_bytes, id_offsets = arrays.to_bytes(id_strings.take(batch["ids"].values))
            starts = id_offsets[row_offsets[:-1]]
            ends = np.maximum(id_offsets[row_offsets[1:]] - 1, 0)
            decoded, decoded_offsets = arrays.to_bytes(batch["decoded"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(row_offsets).astype(np.int64),
                    "ids_sha256": hash_ranges(id_bytes, starts, ends),
                    "decoded_sha256": hash_ranges(
                        decoded, decoded_offsets[:-1], decoded_offsets[1:]
                    ),
                }
            )

    return _select_texts(docs).mapInArrow(
        round_trip_batches,
        _schema_with_doc_id(
            docs, "n_tokens long, ids_sha256 string, decoded_sha256 string"
        ),
    )
