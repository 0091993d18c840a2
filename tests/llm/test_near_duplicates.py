"""Tests for SimHash near-duplicate groups and connected components against brute-force references."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from curbline.llm import components, queries, simhash, tiles
from curbline.sources.tables import read_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents,
    get_executed_plan,
    generate_prose,
    find_connected_components,
)


def reference_simhash(text, shingle_size=4):
    words = (text or "").encode().lower().split()
    shingles = (
        [
            b" ".join(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size, 0) + 1)
        ]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints, max_distance):
    pairs = itertools.combinations(range(len(fingerprints)), 2)
    return [
        (i, j)
        for i, j in pairs
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= max_distance
    ]


def make_edited_text(seed, edit_seed):
    rng = random.Random(edit_seed)
    words = generate_prose(seed, 400).split()
    for _ in range(edit_seed % 5):
        words[rng.randrange(len(words))] = f"edit{edit_seed}"
    return " ".join(words)


def reference_duplicate_groups(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    roots = find_connected_components(
        len(rows), find_near_duplicate_pairs(fingerprints, 4)
    )
    canonical_ids = {}
    for doc_id, root in sorted(
        (row[0], root) for row, root in zip(rows, roots) if row[0] is not None
    ):
        canonical_ids.setdefault(root, doc_id)
    assert len(set(roots)) < len(set(fingerprints))
    return Counter(
        (row[0], f"{value:016x}", canonical_ids.get(root))
        for row, value, root in zip(rows, fingerprints, roots)
    )


def test_groups_match_reference_on_edge_cases_and_edited_copies(spark):
    rows = EDGE_CASE_ROWS + [(100 + i, make_edited_text(i % 3, i)) for i in range(45)]
    assert collect_multiset(
        simhash.near_duplicate_groups(make_documents(spark, rows))
    ) == reference_duplicate_groups(rows)


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    assert collect_multiset(
        queries.simhash_groups(spark, sample_dir)
    ) == reference_duplicate_groups(rows)


def test_deduplication_keeps_one_row_per_group(odd_docs):
    deduped_df = simhash.drop_near_duplicates(odd_docs)
    expected = [
        row for i, row in enumerate(EDGE_CASE_ROWS) if i not in (2, 3, 5, 11, 13)
    ]
    assert deduped_df.columns == odd_docs.columns and collect_multiset(
        deduped_df, "doc_id", "text"
    ) == dict.fromkeys(expected, 1)


def test_empty_table(no_docs):
    assert simhash.near_duplicate_groups(no_docs).isEmpty()


@pytest.mark.parametrize(
    "distance, partitions, rows_per_tile",
    [(4, None, 300), (4, 2, 30_000), (3, 5, 200), (0, None, 99)],
)
def test_components_match_brute_force_with_skewed_buckets(
    spark, work, distance, partitions, rows_per_tile
):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]
    noise_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        for _ in range(400)
    )
    fingerprints = sorted(
        {rng.choice(centres[: rng.choice([2, 32])]) ^ mask for mask in noise_masks}
    )
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    nodes_df = spark.createDataFrame(pa.table({"node": signed_fingerprints}))
    edges_df = simhash.link_fingerprints(
        work, nodes_df, distance, partitions, rows_per_tile
    )
    edges = [
        (signed_fingerprints.index(node), signed_fingerprints.index(root))
        for node, root in edges_df.collect()
    ]
    assert find_connected_components(
        len(fingerprints), edges
    ) == find_connected_components(
        len(fingerprints), find_near_duplicate_pairs(fingerprints, distance)
    )


def test_thresholds_minimize_cost_without_false_negatives():
    costs = np.random.default_rng(0).random((3, 6, 50)).cumsum(axis=1)
    thresholds = simhash.allocate_thresholds(costs)
    valid_allocations = [
        allocation
        for allocation in itertools.product(range(6), repeat=3)
        if sum(allocation) == 5
    ]
    for query, chosen in enumerate(thresholds.T + 1):
        assert tuple(chosen) == min(
            valid_allocations,
            key=lambda allocation: costs[range(3), allocation, query].sum(),
        )
    assert (thresholds == -1).any()


def test_correlated_bits_share_a_partition():
    correlation = (np.arange(64)[:, None] % 4 == np.arange(64) % 4) * -0.5
    assert all(
        len({bit % 4 for bit in group}) == 1
        for group in simhash.group_correlated_bits(correlation, [16] * 4)
    )


def test_bit_partition_count_decreases_as_fingerprint_count_grows():
    assert [
        simhash.choose_partition_count(total, 4) for total in (10**5, 10**8, 10**11)
    ] == [4, 3, 2]


def test_skewed_bucket_is_split_into_bounded_tiles_covering_each_pair_once(spark, work):
    skewed_df = spark.range(120).selectExpr(
        "id", "id AS node", "if(id < 90, -1, id) AS bucket"
    )
    grouped = tiles.group_into_tiles(work, skewed_df, lambda df: df, 120, 20)
    collected_tiles = grouped.agg(
        F.collect_list(F.struct("id", "side")).alias("rows")
    ).collect()
    candidate_pairs = [
        tuple(sorted((a.id, b.id)))
        for tile in collected_tiles
        for a, b in itertools.combinations(tile.rows, 2)
        if max(a.id, b.id) < 90 and (a.side != b.side or a.side == tiles.WHOLE)
    ]
    assert (
        sorted(candidate_pairs) == list(itertools.combinations(range(90), 2))
        and max(len(tile.rows) for tile in collected_tiles) <= 60
    )


def test_skewed_cells_are_detected_by_sampling_and_broadcast_at_scale(spark, work):
    expanded_row_count = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            expanded_row_count.add(len(batch))
            yield batch

    skewed_df = spark.range(60_000).selectExpr(
        "id AS node", "if(id % 2 = 0, -1, id) AS bucket"
    )
    tile_sizes_df = tiles.group_into_tiles(
        work,
        skewed_df,
        lambda df: df.mapInArrow(count_rows, skewed_df.schema),
        10**11,
        4096,
    ).count()
    assert (
        "BroadcastHashJoin" in get_executed_plan(tile_sizes_df)
        and tile_sizes_df.agg(F.max("count")).first()[0] <= 2.2 * 4096
    )
    assert 60_000 <= expanded_row_count.value <= 63_000


def test_components_of_path_and_star_graphs_span_multiple_groups(spark, work):
    nodes = random.Random(1).sample(range(400), 400)
    path_edges = zip(nodes[:150], nodes[1:150])
    star_edges = ((nodes[200], leaf) for leaf in nodes[200:380])
    edges = [*path_edges, *star_edges, (nodes[390], nodes[391])]
    edges_df = spark.createDataFrame(
        pa.table({"node": [a for a, _ in edges] * 2, "root": [b for _, b in edges] * 2})
    )
    expected = {
        (node, root): 1
        for node, root in enumerate(find_connected_components(400, edges))
        if node != root
    }
    assert (
        collect_multiset(components.components(work, edges_df, links_per_group=60))
        == expected
    )
