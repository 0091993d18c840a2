"""Utilities for processing batches of texts as flat arrays.

A ragged array is a pair of flat values and ``offsets``: row i is ``values[offsets[i] : offsets[i + 1]]``.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from curbline.llm.runtime import BATCH_BYTES, prepare


def byte_mask(members: bytes) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that is true for the bytes in ``members``."""
    return np.isin(np.arange(256), list(members))


# Word statistics need tens of bytes of working memory per byte of text.
_CHUNK_BYTES = 2**20

# Odd hash multiplier derived from the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

WHITESPACE = byte_mask(b" \t\n\x0b\x0c\r")


def clean_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def long_array(values: list[int]) -> Column:
    """Build a constant array that is a single query plan node, regardless of its length."""
    return F.from_json(F.lit(json.dumps(values)), "array<long>")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def count_per_row(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of ``mask`` in each row."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def chunk_ranges(offsets: np.ndarray, chunk_size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive row ranges of at most ``chunk_size`` values. An oversized row gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + chunk_size, side="right"))
            - 1,
        )
        yield start, end
        start = end


def to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary array without nulls to a ragged array of bytes."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View the raw bytes of each row of a ragged array as one Arrow binary value."""
    offsets = np.ascontiguousarray(offsets, np.int64)
    offsets_buffer = pa.py_buffer(
        offsets if data.itemsize == 1 else offsets * data.itemsize
    )
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def to_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of contiguous true runs in ``mask``. Runs never cross row boundaries."""
    continues = np.zeros(len(mask) + 1, bool)
    continues[1:-1] = mask[1:] & mask[:-1]
    continues[offsets] = False
    return (
        np.flatnonzero(mask & ~continues[:-1]),
        np.flatnonzero(mask & ~continues[1:]) + 1,
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values so that every input bit affects the high bits."""
    values = values * _MULTIPLIER
    return (values ^ values >> np.uint64(32)) * _MULTIPLIER


def prefix_suffix_hashes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash the first and last eight bytes of each non-empty range. Use only where collisions are harmless."""
    windows = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    prefix_lengths = np.minimum(ends - starts, 8)
    hashes = mix_bits(windows[starts] << (64 - 8 * prefix_lengths).astype(np.uint64))
    long_ranges = np.flatnonzero(ends - starts > 8)
    hashes[long_ranges] = mix_bits(hashes[long_ranges] + windows[ends[long_ranges] - 8])
    return hashes


def split(
    data: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the byte runs selected by ``mask`` (e.g. words or lines), dictionary-encoded, and per-text offsets."""
    starts, ends = find_runs(mask, offsets)
    return to_binary(
        data[mask], lengths_to_offsets(ends - starts)
    ).dictionary_encode(), np.searchsorted(starts, offsets)


def iter_text_chunks(
    texts: pa.Array, chunk_size: int = BATCH_BYTES
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row index, bytes, offsets) for chunks of about ``chunk_size`` bytes, never splitting a text."""
    data, offsets = to_bytes(texts)
    for start, end in chunk_ranges(offsets, chunk_size):
        yield start, data[offsets[start] : offsets[end]], offsets[
            start : end + 1
        ] - offsets[start]


def apply_text_udf(
    func: Callable[[np.ndarray, np.ndarray], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, passing it each chunk's bytes and offsets."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(data, offsets)
                for _, data, offsets in iter_text_chunks(texts, _CHUNK_BYTES)
            ]
        )

    prepare(SparkSession.active())
    return F.arrow_udf(apply, result_type)(clean_text())
