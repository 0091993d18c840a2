"""Extracts and counts walks: runs of consecutive words that may contain frequent phrases.

Texts are split into segments at punctuation and line breaks. A phrase is never more frequent than any of its bigrams,
so a segment can also be split at a rare bigram without losing any occurrence of a frequent phrase. A filter built from
hashed counts detects most rare bigrams. Its only errors are false positives (rare bigrams treated as frequent), which
add work but do not change the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.llm import arrays
from curbline.llm.runtime import prepare

UNKNOWN_LANGUAGE = "und"
RARE_WORD = ""
MAX_FILTER_BITS = 30

_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
_BLANK, _STOP = b" ."
# Lowercases A-Z, maps tabs to spaces, and maps every segment delimiter to a full stop.
_NORMALISATION_TABLE = (
    bytes(range(256))
    .lower()
    .translate(bytes.maketrans(b"\t" + _DELIMITERS, b" " + b"." * len(_DELIMITERS)))
)
_SECTION_BITS = 16
_CHUNK_BYTES = 2**20
_BUFFER_BYTES = 32 * 2**20
_ROWS_PER_BATCH = 2**15
_BYTES_PER_WORD = 6


class _Words:
    """The words in a batch of texts: their offsets in the normalised bytes, and whether each ``continues`` a segment."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, seeds: np.ndarray):
        self.data = np.frombuffer(
            data.tobytes().translate(_NORMALISATION_TABLE), np.uint8
        )
        self.inside = (self.data != _BLANK) & (self.data != _STOP)
        self.starts, ends = arrays.find_runs(self.inside, bounds)
        self.lengths, self.owner = ends - self.starts, arrays.row_indices(
            np.searchsorted(self.starts, bounds)
        )
        continues = np.ones(len(ends) + 1, bool)
        continues[
            np.searchsorted(
                self.starts, np.append(np.flatnonzero(self.data == _STOP), bounds)
            )
        ] = False
        self.continues = continues[:-1]
        self.hashes = (
            arrays.prefix_suffix_hashes(self.data, self.starts, ends)
            ^ seeds[self.owner]
        )

    def pair_hashes(self) -> np.ndarray:
        """Return the hash of the bigram ending at each word that continues a segment."""
        end_indices = np.flatnonzero(self.continues)
        return arrays.mix_bits(
            self.hashes[end_indices - 1] * np.uint64(3) + self.hashes[end_indices]
        )

    def spell(self, joins_previous: np.ndarray) -> pa.Array:
        """Return the text of each run. Words flagged in ``joins_previous`` follow the previous word after one space."""
        mask = self.inside.copy()
        mask[self.starts[joins_previous] - 1] = True
        return arrays.to_binary(
            self.data[mask],
            arrays.lengths_to_offsets(self.lengths + joins_previous)[
                np.append(~joins_previous, True)
            ],
        )


def _iter_word_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, _Words]]:
    for batch in batches:
        seeds = batch["seed"].to_numpy().view(np.uint64)
        for start_row, data, bounds in arrays.iter_text_chunks(
            batch["text"], _CHUNK_BYTES
        ):
            yield batch["lang"].slice(start_row), _Words(
                data, bounds, seeds[start_row:]
            )


def _buffer_by_size(chunks: Iterable) -> Iterator[list]:
    """Buffer arrays or tables into lists of bounded size, so a task can pre-aggregate them before emitting output."""
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        if (size := size + chunk.nbytes) >= _BUFFER_BYTES:
            yield buffer
            buffer, size = [], 0
    if buffer:
        yield buffer


@dataclass(frozen=True)
class FrequencyFilter:
    """A bitmap of ``2**bits`` hash slots, set where the total count of a slot's words and bigrams meets the threshold."""

    bits: int
    frequent: np.ndarray

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        slots = _slots(hashes, self.bits)
        return (self.frequent[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).view(
            bool
        )


_PASS_ALL_FILTER = FrequencyFilter(3, np.array([255], np.uint8))


def _slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.uint32)


def _fit_frequency_filter(
    texts_df: DataFrame, min_count: int, max_bits: int
) -> FrequencyFilter:
    """Build a filter, sized to the corpus, from hashed word and bigram counts. One task sums each section of slots."""
    estimated_words = (
        texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) / _BYTES_PER_WORD
    if max_bits < _SECTION_BITS or estimated_words > min_count * 2**max_bits:
        return _PASS_ALL_FILTER
    bits = min(
        max(math.ceil(math.log2(1 + 6 * estimated_words / min_count)), _SECTION_BITS),
        max_bits,
    )
    count_type = np.min_scalar_type(min_count)

    def count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot_chunks = (
            _slots(np.append(words.hashes, words.pair_hashes()), bits)
            for _, words in _iter_word_chunks(batches)
        )
        for buffer in _buffer_by_size(slot_chunks):
            slots, counts = np.unique(np.concatenate(buffer), return_counts=True)
            sections, sizes = np.unique(slots >> _SECTION_BITS, return_counts=True)
            # Cap counts at the threshold, since any excess cannot change a slot's bit.
            columns = slots.astype(np.uint16), np.minimum(counts, min_count).astype(
                count_type
            )
            packed = (
                arrays.to_binary(column, arrays.lengths_to_offsets(sizes)).cast(
                    pa.binary()
                )
                for column in columns
            )
            yield pa.record_batch(
                [sections.astype(np.int32), *packed], ["section", "slots", "counts"]
            )

    def build_section_bitmap(section: pa.Table) -> pa.Table:
        slots, counts = (
            arrays.to_bytes(section[name].combine_chunks())[0]
            for name in ("slots", "counts")
        )
        totals = np.bincount(
            slots.view(np.uint16), counts.view(count_type), 2**_SECTION_BITS
        )
        bitmap = np.packbits(totals >= min_count, bitorder="little").tobytes()
        return pa.table({"section": section["section"][:1], "frequent": [bitmap]})

    counts_by_section = texts_df.mapInArrow(
        count_slots, "section int, slots binary, counts binary"
    ).groupBy("section")
    bitmap = np.zeros((2 ** (bits - _SECTION_BITS), 2**_SECTION_BITS // 8), np.uint8)
    for section, packed in counts_by_section.applyInArrow(
        build_section_bitmap, "section int, frequent binary"
    ).collect():
        bitmap[section] = np.frombuffer(packed, np.uint8)
    return FrequencyFilter(bits, bitmap.ravel())


def _split_into_walks(
    sieve: FrequencyFilter, portion: tuple[pa.Array, _Words]
) -> pa.Table:
    languages, words = portion
    joins_previous = words.continues.copy()
    joins_previous[words.continues] = sieve.passes(words.pair_hashes())
    walk_starts = np.flatnonzero(~joins_previous)
    is_candidate = np.append(joins_previous, False)[walk_starts + 1] | sieve.passes(
        words.hashes[walk_starts]
    )
    rare_doc_indices, rare_counts = np.unique(
        words.owner[walk_starts[~is_candidate]], return_counts=True
    )
    placeholders = pa.array([RARE_WORD] * len(rare_doc_indices), pa.binary())
    return pa.table(
        {
            "lang": languages.take(
                np.append(words.owner[walk_starts[is_candidate]], rare_doc_indices)
            ),
            "walk": pa.concat_arrays(
                [
                    words.spell(joins_previous).filter(is_candidate).cast(pa.binary()),
                    placeholders,
                ]
            ),
            "count": np.append(np.ones(is_candidate.sum(), np.int64), rare_counts),
        }
    )


def extract_walks(
    docs: DataFrame, min_count: int, max_filter_bits: int = MAX_FILTER_BITS
) -> DataFrame:
    """Return ``lang``, ``walk`` and ``count`` rows that cover each word occurrence once. A walk may have several rows.

    A-Z are lowercased, segments end at ``.,;:!?`` and line breaks, and words are delimited by spaces and tabs. A walk is
    a run of consecutive words in a segment, joined by spaces. If a phrase occurs at least ``min_count`` times in its
    language, each occurrence lies within one walk. A word that is in no such phrase may be replaced by ``RARE_WORD``.

    The frequency filter is broadcast and has at most ``2**max_filter_bits`` bits. Filtering is skipped if the corpus
    would saturate it.
    """
    prepare(docs.sparkSession)
    lang = F.coalesce(
        F.make_valid_utf8(F.col("lang").cast("string")), F.lit(UNKNOWN_LANGUAGE)
    )
    texts_df = docs.select(
        lang.alias("lang"),
        F.xxhash64(lang).alias("seed"),
        arrays.clean_text().alias("text"),
    )
    filter_broadcast = docs.sparkSession.sparkContext.broadcast(
        _fit_frequency_filter(texts_df, min_count, max_filter_bits)
    )

    def count_walks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buffer in _buffer_by_size(
            map(
                partial(_split_into_walks, filter_broadcast.value),
                _iter_word_chunks(batches),
            )
        ):
            sums = (
                pa.concat_tables(buffer)
                .group_by(["lang", "walk"], use_threads=False)
                .aggregate([("count", "sum")])
            )
            columns = {
                "lang": sums["lang"],
                "walk": sums["walk"].cast(pa.string()),
                "count": sums["count_sum"],
            }
            yield from pa.table(columns).to_batches(_ROWS_PER_BATCH)

    return texts_df.mapInArrow(count_walks, "lang string, walk string, count long")
