"""Tests for pre-tokenisation, BPE, the range coder and token files, using reference libraries and round trips."""

import hashlib
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
from hypothesis import given, settings
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from curbline.llm import bpe, pretokenize, queries, range_coder, token_files, tokens
from curbline.llm.pieces import PieceCache
from curbline.llm.runtime import vocabulary_path
from curbline.session import session_settings
from curbline.sources.tables import read_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    SPLIT_PATTERN,
    TRICKY_TEXTS,
    collect_multiset,
    make_documents,
    get_executed_plan,
    generate_prose,
    to_ragged_bytes,
)


@settings(max_examples=600, deadline=None)
@given(TRICKY_TEXTS)
def test_pretokenizer_splits_match_reference_regex(texts):
    data, bounds = to_ragged_bytes(texts)
    starts = pretokenize.piece_starts(data, bounds).tolist()
    pieces = [
        data[start:end].tobytes().decode()
        for start, end in zip(starts, [*starts[1:], len(data)])
    ]
    assert pieces == [
        piece for text in texts for piece in regex.findall(SPLIT_PATTERN, text)
    ]


@settings(max_examples=400, deadline=None)
@given(texts=TRICKY_TEXTS)
def test_cached_piece_encoding_matches_full_text_encoding(
    tokenizer_path, library_ids, texts
):
    ids, bounds = tokens.encoder(Path(tokenizer_path).read_text()).encode(
        *to_ragged_bytes(texts), end_id=0
    )
    assert [row.tolist() for row in np.split(ids, bounds[1:-1])] == [
        library_ids(text) for text in texts
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = vocabulary_path("word_bpe_49k.json")
    text = "Two  Words, don't"
    ids, _ = tokens.DocumentEncoder(Path(path).read_text()).encode(
        *to_ragged_bytes([text, ""]), end_id=7
    )
    assert ids.tolist() == [
        *Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids,
        7,
        7,
    ]


def test_piece_cache_is_bounded_and_returns_correct_ids():
    cache_misses = []

    def encode(pieces):
        cache_misses.extend(pieces.to_pylist())
        return pa.array([piece * 4 for piece in pieces.to_pylist()], pa.binary())

    cache = PieceCache(encode, capacity=4)
    for text in ("abca", "abcdefgh", "abh"):
        ids, _ = cache.ids(*to_ragged_bytes([text]), np.arange(len(text)))
        assert (ids & 255).tolist() == list(text.encode())
    assert b"".join(cache_misses) == b"abcdefghh"


def test_piece_cache_handles_hash_collisions(tokenizer_path, library_ids):
    encoder = tokens.DocumentEncoder(Path(tokenizer_path).read_text())
    for infixes in ("ab", "ba", "c", "abc"):
        text = "".join(f" beginning{infix}andtheend" for infix in infixes)
        assert encoder.encode(*to_ragged_bytes([text]), end_id=0)[
            0
        ].tolist() == library_ids(text)


def test_bpe_round_trip_on_edge_case_rows(odd_docs, no_docs, ranks_path, tiktoken_ids):
    decoded_df = bpe.decode(bpe.encode(odd_docs, ranks_path), ranks_path)
    expected = Counter(
        (i, tuple(tiktoken_ids(text or "")), (text or "").encode())
        for i, text in EDGE_CASE_ROWS
    )
    assert (
        Counter(
            (row.doc_id, tuple(row.ids), bytes(row.decoded))
            for row in decoded_df.collect()
        )
        == expected
    )
    assert bpe.decode(bpe.encode(no_docs, ranks_path), ranks_path).isEmpty()


def test_token_offsets_map_to_source_text(spark, ranks_path):
    encoded_df = bpe.encode(
        make_documents(spark, [(1, "Hello wide world")]), ranks_path
    )
    assert encoded_df.first().offsets == [0, 5, 10]
    for ids, expected in ((F.slice("ids", 2, 1), b" wide"), (F.lit(None), b"")):
        assert (
            bpe.decode(encoded_df.select("doc_id", ids.alias("ids")), ranks_path)
            .first()
            .decoded
            == expected
        )
    with pytest.raises(PythonException, match="another vocabulary"):
        bpe.decode(encoded_df, vocabulary_path("byte_bpe_multi_50k.tiktoken")).collect()


def test_invalid_bytes_become_replacement_characters(spark, ranks_path):
    docs_df = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert (
        bpe.decode(bpe.encode(docs_df, ranks_path), ranks_path).first().decoded
        == "a�b".encode()
    )


def test_bpe_round_trip_on_empty_table(no_docs, ranks_path):
    assert bpe.round_trip(no_docs, ranks_path).collect() == []


def test_bpe_digests_on_edge_case_rows_and_sample_data(
    spark, odd_docs, sample_dir, ranks_path, tiktoken_ids
):
    def build_expected_row(doc_id, text):
        ids = tiktoken_ids(text or "")
        hash_inputs = (" ".join(map(str, ids)), text or "")
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(part.encode()).hexdigest() for part in hash_inputs),
        )

    assert collect_multiset(bpe.round_trip(odd_docs, ranks_path)) == Counter(
        build_expected_row(*row) for row in EDGE_CASE_ROWS
    )
    result_df = queries.bpe_round_trip(spark, sample_dir)
    sample_df = read_table(spark, sample_dir, "documents")
    assert "Exchange" not in get_executed_plan(result_df)
    assert collect_multiset(result_df) == Counter(
        build_expected_row(row.doc_id, row.text) for row in sample_df.collect()
    )


@pytest.mark.parametrize("count", [0, 1, 2, 511, 1025, 70_001])
@pytest.mark.parametrize("vocabulary", [1, 3, 50_257, range_coder.MAX_VOCABULARY])
def test_blocks_round_trip(count, vocabulary):
    rng = np.random.default_rng(count)
    ids = np.where(
        rng.random(count) < 0.5, vocabulary - 1, rng.integers(vocabulary, size=count)
    )
    assert np.array_equal(
        range_coder.decode_block(range_coder.encode_block(ids, vocabulary)), ids
    )


def test_each_context_order_achieves_expected_compression():
    rng = np.random.default_rng(0)
    order0 = rng.integers(256, size=200_000)
    order1 = np.tile(rng.permutation(251), 800)
    order2 = np.column_stack(
        [
            order0[::2] % 16,
            16 + order0[1::2] % 16,
            32 + order0[::2] % 16 * 16 + order0[1::2] % 16,
        ]
    ).ravel()
    bits_per_token = [
        8 * len(range_coder.encode_block(ids, 50_257)) / len(ids)
        for ids in (order0, order1, order2)
    ]
    assert (
        8 < bits_per_token[0] < 8.5
        and bits_per_token[1] < 0.5
        and bits_per_token[2] < 4.6
    )


def test_block_binary_format_is_stable():
    ids = np.arange(40_000) ** 2 % 1009 * (np.arange(40_000) % 7 > 0)
    assert (
        hashlib.sha256(range_coder.encode_block(ids, 50_257))
        .hexdigest()
        .startswith("f06d6d84461b44d5")
    )


def test_corruption_is_detected_throughout_block():
    block = range_coder.encode_block(np.arange(300), 300)
    for offset in range(0, len(block), 7):
        with pytest.raises(range_coder.CorruptBlockError):
            range_coder.decode_block(
                block[:offset] + bytes([block[offset] ^ 4]) + block[offset + 1 :]
            )
    with pytest.raises(range_coder.CorruptBlockError):
        range_coder.decode_block(block[:-8])
    with pytest.raises(ValueError, match="vocabulary"):
        range_coder.encode_block(np.array([300]), 300)


def test_token_files_store_all_rows_in_order_in_independent_blocks(
    spark, tmp_path, tokenizer_path, library_ids
):
    rows = EDGE_CASE_ROWS + [(100 + i, generate_prose(i)) for i in range(60)]
    token_files.write(
        make_documents(spark, rows), str(tmp_path), tokenizer_path, block_tokens=1000
    )
    stored_rows = token_files.read(spark, str(tmp_path)).orderBy("start").collect()
    actual = [
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist()))
        for row in stored_rows
    ]
    assert Counter(actual) == Counter(
        (doc_id, tuple(library_ids(text))) for doc_id, text in rows
    )
    assert [doc_id for doc_id, _ in actual] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in stored_rows] == np.cumsum(
        [0, *(row.n_tokens for row in stored_rows)]
    )[:-1].tolist()
    blocks = pq.read_table(tmp_path / "blocks").to_pylist()
    assert len(blocks) > 10 and all(
        len(range_coder.decode_block(b["block"])) == b["n_tokens"] for b in blocks
    )


def test_skewed_doc_ids_are_distributed_in_order_and_texts_are_read_once(
    spark, tmp_path, tokenizer_path
):
    rows_read = spark.sparkContext.accumulator(0)

    @F.arrow_udf("string")
    def count_and_stringify(numbers: pa.Array) -> pa.Array:
        rows_read.add(len(numbers))
        return numbers.cast(pa.string())

    doc_id = F.expr(
        f"CASE id % 3 WHEN 0 THEN {2**62 + 1} WHEN 1 THEN id - 4000 END"
    ).alias("doc_id")
    docs_df = spark.range(9000).select(doc_id, count_and_stringify("id").alias("text"))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "18"}):
        token_files.write(docs_df, str(tmp_path), tokenizer_path)
    assert (
        rows_read.value == 9000
        and max(map(len, pq.read_table(tmp_path / "blocks")["doc_ids"])) < 1100
    )
    stored_rows = (
        token_files.read(spark, str(tmp_path))
        .orderBy("start")
        .select("doc_id")
        .collect()
    )
    assert stored_rows == docs_df.select("doc_id").orderBy("doc_id").collect()


def test_token_files_round_trip_on_empty_table(
    spark, tmp_path, no_docs, tokenizer_path
):
    token_files.write(no_docs, str(tmp_path), tokenizer_path)
    assert token_files.read(spark, str(tmp_path)).isEmpty()


def test_token_file_index_on_sample_data(spark, sample_dir, library_ids):
    expected, start = [], 0
    for row in read_table(spark, sample_dir, "documents").orderBy("doc_id").collect():
        ids = np.array(library_ids(row.text), "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(queries.token_file_index(spark, sample_dir).collect()) == expected
