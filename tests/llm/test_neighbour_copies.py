"""Tests for nearest-neighbour search when a third of the synthetic vectors are identical."""

import numpy as np

from curbline.llm import neighbours
from tests.llm.support import make_embeddings, shuffle_reads


def test_duplicate_vectors_avoid_all_pairs_comparison_and_break_ties_by_id(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(500, 32)).repeat(12, axis=0) + 0.01 * rng.normal(
        size=(6000, 32)
    )
    matrix[::3] = matrix[0]
    # The smallest id is duplicated; its self-matches must not displace its actual neighbours.
    ids = np.append(np.arange(6000), [0] * 8 + [3])
    unit_vectors = (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[ids]
    embeddings_df = make_embeddings(
        spark, [(i, matrix[i].tolist(), None) for i in ids.tolist()]
    ).cache()
    embeddings_df.count()
    # One task reads twice the sample size to pick split points, so keep the sample well below the duplicate count.
    search_options = {"rows_per_block": 128, "sample_rows": 512}
    with shuffle_reads(spark, tmp_path) as reads:
        result = neighbours.search(
            embeddings_df.filter("vec_id % 20 = 0"),
            embeddings_df,
            confidence=0.9999,
            **search_options
        )
    neighbours_by_query = {}
    for row in result.neighbours.orderBy("rank").collect():
        neighbours_by_query.setdefault(row.query_id, []).append(row.vec_id)
    for query_id in range(0, 6000, 20):
        ranked_ids = ids[
            np.lexsort((ids, -(unit_vectors * unit_vectors[query_id]).sum(axis=1)))
        ]
        assert (
            neighbours_by_query[query_id]
            == ranked_ids[ranked_ids != query_id][:5].tolist()
        )
    assert (
        neighbours_by_query[0] == [3, 3, 6, 9, 12]
        and neighbours_by_query[60] == [0] * 5
    )
    # 100 of the queries are among the 2,000 duplicate vectors.
    assert result.verified < 100 * 2000 / 2 and max(reads) < 2000
