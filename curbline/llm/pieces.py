"""A token id cache for batches of texts, so that each distinct piece (pre-token) is encoded once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curbline.llm import arrays

ID_TYPE = np.dtype("<u4")

_BYTES_PER_PIECE = 16


class _BinaryBuffer:
    """A growable buffer of binary values, appended in place. Entry 0 is the empty value."""

    def __init__(self) -> None:
        self._data = np.zeros(1, np.uint8)
        self._bounds = np.zeros(2, np.int64)
        self.count = 1

    @property
    def bounds(self) -> np.ndarray:
        return self._bounds[: self.count + 1]

    def extend(self, values: pa.Array) -> None:
        (data, offsets), size = arrays.to_bytes(values), self.bounds[-1]
        self._data = _write_at(self._data, size, data)
        self._bounds = _write_at(self._bounds, self.count, size + offsets)
        self.count += len(values)

    def take(self, indices: np.ndarray) -> pa.Array:
        return arrays.to_binary(self._data, self.bounds).take(indices)


def _write_at(buffer: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    if (end := start + len(values)) > len(buffer):
        buffer = np.pad(buffer, (0, end + end // 2 - len(buffer)))
    buffer[start:end] = values
    return buffer


class PieceCache:
    """Caches token ids for about ``capacity`` pieces. On a cache miss, ``encode`` computes them as binary values.

    Lookups are vectorised over a batch: each piece hashes to a single slot, and a byte comparison confirms the hit.
    When the cache is full, the newer half is evicted, because frequent pieces appear early and are in the older half.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.Array], capacity: int = 2**20 + 2**19
    ):
        self._encode = encode
        self._capacity = capacity
        self._slot_bits = max(capacity.bit_length() + 1, 16)
        self._entry_at = np.zeros(2**self._slot_bits, np.int32)
        self._pieces = _BinaryBuffer()
        self._ids = _BinaryBuffer()

    def ids(
        self, data: np.ndarray, text_offsets: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ragged token ids for texts split at byte offsets ``starts``, which must include each text's start."""
        splits = np.append(starts, len(data))
        pieces = arrays.to_binary(data, splits)
        slots = (
            arrays.prefix_suffix_hashes(data, starts, splits[1:])
            >> np.uint64(64 - self._slot_bits)
        ).view(np.int64)
        entries = self._entry_at.take(slots)
        misses = np.flatnonzero(pc.not_equal(self._pieces.take(entries), pieces))
        new_pieces = pieces.take(misses).dictionary_encode()
        self._ids.extend(self._encode(new_pieces.dictionary))
        entries[misses] = self._entry_at[slots[misses]] = (
            self._pieces.count + new_pieces.indices.to_numpy()
        )
        self._pieces.extend(new_pieces.dictionary)

        ids, piece_offsets = arrays.to_bytes(self._ids.take(entries))
        if self._pieces.count > self._room(self._capacity):
            self._pieces.count = self._ids.count = self._room(self._capacity // 2)
            self._entry_at[self._entry_at >= self._pieces.count] = 0
        return (
            ids.view(ID_TYPE),
            piece_offsets[np.searchsorted(starts, text_offsets)] // ID_TYPE.itemsize,
        )

    def _room(self, n_pieces: int) -> int:
        """Return how many of the oldest entries fit in the entry and byte budget for ``n_pieces`` typical pieces."""
        return min(
            n_pieces + 1,
            int(
                np.searchsorted(
                    self._pieces.bounds, n_pieces * _BYTES_PER_PIECE, side="right"
                )
            )
            - 1,
        )
