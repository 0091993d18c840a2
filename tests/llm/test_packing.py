"""Tests that chunking and sequence packing preserve all tokens, respect capacity and use few sequences."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from curbline.llm import packing, queries
from tests.llm.support import EDGE_CASE_ROWS, collect_multiset


def assert_valid_packing(rows, capacity):
    """Assert that every sequence is contiguous from offset 0 and within capacity, and return the sequence count."""
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


def make_pool(lengths, capacity, seed=0):
    return packing.Pool(
        np.sort(lengths)[::-1].astype(np.int32), capacity, np.random.default_rng(seed)
    )


def test_edge_case_rows_are_chunked_packed_and_concatenated(
    odd_docs, tokenizer_path, library_ids
):
    expected = Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        ids = np.array(library_ids(text), "<u4")
        chunks = np.split(ids, range((len(ids) - 1) % 256 + 1, len(ids), 256))
        starts = np.cumsum([0, *map(len, chunks)])
        expected.update(
            (doc_id, n, starts[n], len(chunk), chunk.tobytes())
            for n, chunk in enumerate(chunks)
        )
    packed_df = packing.pack(
        packing.chunk_documents(odd_docs, tokenizer_path, 256), 256
    ).cache()
    rows = packed_df.collect()
    assert (
        Counter((r.doc_id, r.piece, r.start, r.length, bytes(r.ids)) for r in rows)
        == expected
    )
    sequences = {row.sequence_id: row for row in packing.sequences(packed_df).collect()}
    assert assert_valid_packing(rows, 256) == len(sequences)
    for row in rows:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset : 4 * (row.offset + row.length)] == row.ids
        assert zlib.crc32(row.ids) == row.ids_crc32
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id


def test_empty_table(no_docs, tokenizer_path):
    assert packing.pack(packing.chunk_documents(no_docs, tokenizer_path)).isEmpty()


def test_duplicate_rows_pack_efficiently_across_multiple_pools(spark):
    lengths = np.random.default_rng(0).integers(10, 101, 3000)
    chunks_df = spark.createDataFrame(pa.table({"length": lengths})).withColumns(
        {"key": F.lit(1), "offset": F.lit("x")}
    )
    packed_df = packing.pack(
        chunks_df, 100, packing.EvolutionConfig(pool_pieces=1000, children=20)
    )
    assert packed_df.columns == ["length", "key", "sequence_id", "offset"]
    assert collect_multiset(packed_df, "length", "key") == collect_multiset(
        chunks_df, "length", "key"
    )
    assert assert_valid_packing(packed_df.collect(), 100) <= 1.04 * lengths.sum() / 100


@pytest.mark.parametrize("length", [None, 0, 2049])
def test_invalid_length_raises(spark, length):
    with pytest.raises(SparkRuntimeException, match="must lie from 1 to 2048"):
        packing.pack(spark.range(1).select(F.lit(length).cast("long").alias("length")))


def test_crossover_injects_whole_bins_and_preserves_all_chunks():
    pool = make_pool([6, 5, 5, 4, 3, 3, 2, 2], 10)
    receiver = np.arange(8, dtype=np.int32)
    donor = np.array([0, 1, 1, 0, 2, 2, 2, 2], np.int32)
    child = pool.child(receiver, donor)
    assert {tuple(np.flatnonzero(child == b)) for b in range(3)} == {
        (0, 3),
        (1, 2),
        (4, 5, 6, 7),
    }


def test_evolution_improves_on_initial_population():
    pool = make_pool(np.random.default_rng(3).integers(200, 520, 120), 1000)
    initial = pool.evolve([], 6, 0)
    evolved = pool.evolve(initial, 6, 3000)
    assert pool.cost(evolved[0]) < pool.cost(initial[0])
    assert all(
        0 < pool.fills(bins).min() and pool.fills(bins).max() <= 1000
        for bins in initial + evolved
    )


def optimal_bin_count(lengths, capacity):
    """Return the optimal bin count using bitmask DP, minimising (bin count, last bin fill) for each subset."""
    best = [(0, capacity)]
    for subset in range(1, 2 ** len(lengths)):
        transitions = (
            (*best[subset ^ 1 << i], length)
            for i, length in enumerate(lengths)
            if subset >> i & 1
        )
        best.append(
            min(
                (bins, fill + n) if fill + n <= capacity else (bins + 1, n)
                for bins, fill, n in transitions
            )
        )
    return best[-1][0]


def test_small_pools_reach_optimal_bin_count():
    for seed in range(60):
        pool = make_pool(np.random.default_rng(seed).integers(15, 60, 11), 100, seed)
        assert pool.cost(pool.evolve([], 4, 360)[0])[0] == optimal_bin_count(
            pool.lengths.tolist(), 100
        )


def test_evolution_uses_one_fewer_sequence_than_initial_population(spark):
    lengths = [52, 51, 51, 42, 35, 33, 30, 28, 26, 19, 19]
    chunks_df = spark.createDataFrame(pa.table({"length": lengths}))
    initial, evolved = (
        packing.pack(chunks_df, 100, packing.EvolutionConfig(children=n)).collect()
        for n in (0, 60)
    )
    assert (
        assert_valid_packing(evolved, 100)
        == optimal_bin_count(lengths, 100)
        == assert_valid_packing(initial, 100) - 1
    )


def test_sequence_count_is_stable_across_input_partitionings(spark):
    chunks_df = spark.createDataFrame(
        pa.table({"length": np.random.default_rng(1).integers(1, 60, 2000)})
    )
    packings = (
        packing.pack(
            chunks_df.repartition(n), 100, packing.EvolutionConfig(pool_pieces=1000)
        )
        for n in (1, 7)
    )
    baseline_count, repartitioned_count = (
        assert_valid_packing(packed_df.collect(), 100) for packed_df in packings
    )
    assert abs(baseline_count - repartitioned_count) <= 1


def test_best_individual_migrates_to_next_island(spark):
    population_df = spark.createDataFrame(
        [(0, 0, [5, 5, 5, 5], [0, 0, 1, 1]), (0, 1, [5, 5, 5, 5], [0, 1, 2, 3])],
        "pool long, island int, lengths array<int>, bins array<int>",
    )
    migrated_df = packing.EvolutionConfig(islands=2, children=0).epoch(
        population_df, 10, 0
    )
    assert collect_multiset(migrated_df, "island", "n_bins") == {
        (0, 2): 1,
        (0, 4): 1,
        (1, 2): 1,
        (1, 4): 1,
    }


def test_sample_data_packs_close_to_lower_bound(spark, sample_dir):
    rows = queries.packed_sequences(spark, sample_dir).collect()
    assert (
        assert_valid_packing(rows, 2048)
        <= math.ceil(sum(row.length for row in rows) / 2048) + 2
    )
