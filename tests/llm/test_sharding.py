"""Tests that sharding assigns each row exactly once, balances shard sizes and keeps the edge cut small."""

import itertools
import random
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curbline.llm import queries, quotas, shard_rooms, sharding
from curbline.sources.tables import read_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_multiset,
    write_data_folder,
    get_executed_plan,
)

QUEUES = st.dictionaries(st.integers(-3, 4), st.integers(0, 40))


def table(spark, rows, *column_names):
    return spark.createDataFrame(
        pa.table([pa.array(column, pa.int64()) for column in zip(*rows)], column_names)
    )


def get_shard_sizes(rows):
    """Assert that each shard's slots are contiguous from 0, and return the shard sizes in bytes."""
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += max(row.size or 0, 0)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def test_communities_are_colocated_even_when_all_shards_are_full(spark):
    rng = random.Random(0)
    edges = [
        (node, rng.randrange(25) * 16 + node % 16)
        for node in range(400)
        for _ in range(4)
    ]
    docs_df = table(spark, [(node, 10) for node in range(400)], "doc_id", "size")
    assignments = sharding.assign_shards(
        docs_df, table(spark, edges, "src", "dst"), 4
    ).rows.collect()
    shard_by_doc = {row.doc_id: row.shard for row in assignments}
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges) < 0.25 * len(edges)
    assert set(get_shard_sizes(assignments).values()) == {1000}


def test_oversized_group_is_split_independently_of_input_partitioning(spark):
    rows = [
        (i, 100 + i % 7, 0 if i % 3 == 0 else i // 3 if i < 200 else i)
        for i in range(900)
    ]
    docs_df = table(spark, rows, "doc_id", "size", "key")
    results = [
        sharding.assign_shards(
            docs_df.repartition(n), sharding.star_links(docs_df, "key"), 6
        ).rows
        for n in (1, 5)
    ]
    assignments = results[0].collect()
    assert (
        sorted(assignments) == sorted(results[1].collect()) and len(assignments) == 900
    )
    assert (
        max(get_shard_sizes(assignments).values())
        - min(get_shard_sizes(assignments).values())
        <= 2 * 106
    )
    assert (
        Counter(row.shard for row in assignments if row.key == 0).most_common(1)[0][1]
        > 120
    )


@pytest.mark.parametrize(
    "copies",
    [
        [300] * 40 + [1] * 12_000,
        [2] * 6000,
        [450, 400] + [5] * 2230,
        [60] * 24 + [40] * 24,
    ],
    ids=["hundreds", "pairs", "large beside small", "exact fit"],
)
def test_shards_are_balanced_without_splitting_groups_that_fit(spark, tmp_path, copies):
    texts = [f"{group:08}" for group, count in enumerate(copies) for _ in range(count)]
    random.Random(0).shuffle(texts)
    data_dir = write_data_folder(
        tmp_path, documents=pa.table({"doc_id": range(len(texts)), "text": texts})
    )
    assignments = queries.balanced_shards(spark, data_dir).collect()
    assert len({(texts[row.doc_id], row.shard) for row in assignments}) == len(copies)
    assert get_shard_sizes(assignments) == dict.fromkeys(
        range(24), 16 * len(texts) // 24
    )


@pytest.mark.parametrize(
    "copies, most_shards",
    [([1590, 230] + [20] * 50 + [1] * 1980, [9, 3]), ([2040] + [120] * 23, [24])],
    ids=["whole shards", "other groups first"],
)
def test_oversized_duplicate_group_spans_few_shards_without_splitting_others(
    spark, tmp_path, copies, most_shards
):
    groups = [group for group, count in enumerate(copies) for _ in range(count)]
    random.Random(0).shuffle(groups)
    docs = pa.table(
        {"doc_id": range(len(groups)), "text": [f"{group:08}" for group in groups]}
    )
    assignments = queries.balanced_shards(
        spark, write_data_folder(tmp_path, documents=docs)
    ).collect()
    shards_per_group = Counter(
        group for group, _ in {(groups[row.doc_id], row.shard) for row in assignments}
    )
    assert not shards_per_group - Counter(
        dict.fromkeys(groups, 1) | dict(enumerate(most_shards))
    )
    assert get_shard_sizes(assignments) == dict.fromkeys(range(24), 16 * 200)


@pytest.mark.parametrize("members", [210, 700])
def test_oversized_star_graph_reaches_optimal_cut_in_one_round(spark, members):
    docs_df = table(
        spark,
        [(i, 10, 0 if i < members else i // 3) for i in range(2400)],
        "doc_id",
        "size",
        "key",
    )
    result = sharding.assign_shards(docs_df, sharding.star_links(docs_df, "key"), 12)
    assignments = sorted(result.rows.collect())
    hub_shards = {row.key: row.shard for row in reversed(assignments)}
    assert sum(row.shard != hub_shards[row.key] for row in assignments) == members - 200
    assert result.converged and len(result.polls) == 2
    assert (
        max(get_shard_sizes(assignments).values())
        - min(get_shard_sizes(assignments).values())
        <= 2 * 30
    )


@pytest.mark.parametrize("cliques, members", [(2, 6), (3, 4)])
def test_small_connected_graphs_reach_minimum_balanced_cut(spark, cliques, members):
    n_nodes = cliques * members
    edges = [
        (a, b)
        for a, b in itertools.combinations(range(n_nodes), 2)
        if a % cliques == b % cliques or b < cliques
    ]
    labellings = itertools.product(range(cliques), repeat=n_nodes)
    balanced = (
        labels
        for labels in labellings
        if all(labels.count(shard) == members for shard in range(cliques))
    )
    min_cut = min(sum(labels[a] != labels[b] for a, b in edges) for labels in balanced)
    docs_df, edges = table(
        spark, [(i, 10) for i in range(n_nodes)], "doc_id", "size"
    ), table(spark, edges, "src", "dst")
    result = sharding.assign_shards(docs_df, edges, cliques)
    assert (
        result.converged
        and sharding.cut_links(result.rows, edges).count()
        == result.polls[-1].cut_links
        == min_cut
    )
    assert result.polls[0].cut_links > min_cut and set(
        get_shard_sizes(result.rows.collect()).values()
    ) == {10 * members}


def test_swaps_reduce_edge_cut_of_connected_graph_and_early_stop_is_reported(spark):
    rng = random.Random(0)
    edges = [
        (node, rng.randrange(100) * 4 + node % 4)
        for node in range(400)
        for _ in range(8)
    ]
    edges = table(
        spark, edges + [(node, node + 1) for node in range(0, 399, 3)], "src", "dst"
    )
    docs_df = table(spark, [(node, 10) for node in range(400)], "doc_id", "size")
    short_run, long_run = (
        sharding.assign_shards(docs_df, edges, 4, max_rounds) for max_rounds in (1, 16)
    )
    assert (
        not short_run.converged
        and len(short_run.polls) == 2
        and short_run.polls[-1].waiting > 100
    )
    assert (
        sharding.cut_links(long_run.rows, edges).count()
        < 0.2 * long_run.polls[0].cut_links
    )
    assert set(get_shard_sizes(long_run.rows.collect()).values()) == {1000}


def test_handles_duplicate_null_and_invalid_rows_and_edges(spark, odd_docs):
    measured_df = sharding.measure_records(odd_docs)
    contents = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS]
    assert collect_multiset(measured_df, "doc_id", "size", "text_crc32") == Counter(
        (i, len(t) + 8, zlib.crc32(t)) for i, t in contents
    )

    docs_df = table(
        spark,
        [(1, 5), (1, 5), (2, None), (None, 7), (None, 7), (3, -4), (4, 9)],
        "doc_id",
        "size",
    )
    docs_df = docs_df.withColumns(
        {name: F.lit("extra") for name in ("shard", "row", "rank", "before", "linked")}
    )
    edges_df = table(
        spark, [(1, 2), (1, 2), (3, 3), (None, 4), (4, 99), (98, 99)], "src", "dst"
    )
    sharded_df = sharding.assign_shards(docs_df, edges_df, 3).rows
    assert collect_multiset(sharded_df.drop("shard", "slot")) == collect_multiset(
        docs_df.drop("shard")
    ) and set(get_shard_sizes(sharded_df.collect())) <= {0, 1, 2}
    assert sharded_df.where("doc_id = 1").select("shard").distinct().count() == 1


def test_empty_table(no_docs):
    measured_df = sharding.measure_records(no_docs)
    assert sharding.assign_shards(
        measured_df, sharding.star_links(measured_df, "digest"), 24
    ).rows.isEmpty()


def test_water_fill_greedy_assignment_and_quotas_match_known_values():
    assert shard_rooms.water_fill([10, 0, 4, 30], 11) == [0, 8, 4, 0]
    assert shard_rooms.assign_greedily([7, 6, 5, 2], [0, 0, 1, None], [10, 6, 4]) == [
        0,
        1,
        None,
        2,
    ]
    demand = {(0, 1): 50, (1, 0): 20, (2, 1): 10}
    assert quotas.compute_quotas(demand, [90, 80, 70], 100) == {
        (0, 1): 35,
        (1, 0): 20,
        (2, 1): 5,
    }


def test_full_shards_swap_in_cycles_and_accept_small_losses_to_free_capacity():
    cyclic_demand = {(0, 1): 5, (1, 2): 7, (2, 0): 9, (1, 3): 4}
    assert quotas.compute_quotas(cyclic_demand, [10] * 4, 10) == {
        (0, 1): 5,
        (1, 2): 5,
        (2, 0): 5,
        (1, 3): 0,
    }
    queues = {(0, 1): {3: 4, 1: 9}, (1, 0): {1: 1, -1: 5, -2: 9}}
    assert quotas.plan_moves(queues, [20, 20], 20, min_gain=1) == {(0, 1): 4, (1, 0): 4}
    assert quotas.plan_moves(queues, [20, 20], 20, min_gain=0) == {(0, 1): 6, (1, 0): 6}


@given(
    st.dictionaries(st.sampled_from(list(itertools.permutations(range(5), 2))), QUEUES),
    st.integers(0, 50),
)
def test_planned_moves_never_exceed_shard_capacity(queues, headroom):
    shard_sizes = [1000, 1000, 1000 - headroom, 1000, 1000 - 2 * headroom]
    for (source, target), size in quotas.plan_moves(
        queues, list(shard_sizes), 1000, min_gain=0
    ).items():
        assert 0 <= size <= sum(queues[source, target].values())
        shard_sizes[source] -= size
        shard_sizes[target] += size
    assert max(shard_sizes) <= 1000


def test_sample_data_shards_are_balanced_and_colocate_duplicates(spark, sample_dir):
    result_df = queries.balanced_shards(spark, sample_dir)
    assignments = result_df.join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    ).collect()
    sizes = get_shard_sizes(assignments)
    assert set(sizes) == set(range(24)) and max(sizes.values()) <= 1.05 * min(
        sizes.values()
    )
    assert (
        len({(row.text, row.shard) for row in assignments})
        == len({row.text for row in assignments})
        < len(assignments)
    )
    assert not any(
        name in get_executed_plan(result_df) for name in ("Python", "Arrow", "Pandas")
    )
