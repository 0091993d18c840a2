"""Tests for whitening, verified against NumPy eigendecomposition and exact integer arithmetic."""

import math
from fractions import Fraction

import numpy as np
import pytest

from curbline.llm import queries, whitening
from curbline.sources.tables import read_table
from tests.llm.support import (
    collect_multiset,
    write_data_folder,
    make_embeddings,
    get_executed_plan,
)

INVALID_VECTORS = [None, [1.0, None], [1.0, math.nan], [-math.inf, 1.0], [1e300]]


def make_embeddings_df(spark, vectors):
    return make_embeddings(
        spark, [(i, vector, None) for i, vector in enumerate(vectors)]
    )


@pytest.mark.parametrize(
    "dimension, rank", [(1, 1), (2, 2), (7, 7), (12, 5), (96, 96), (4, 0)]
)
def test_pivoted_cholesky_reveals_rank_and_yields_eigenpairs(dimension, rank):
    rng = np.random.default_rng(dimension)
    points = rng.normal(size=(300, rank)) @ rng.normal(size=(rank, dimension))
    scatter = points.T @ points
    factor, order = whitening.pivoted_cholesky(scatter)
    assert factor.shape == (dimension, rank) and not np.triu(factor, 1).any()
    assert (np.diff(factor.diagonal()) <= 0).all()
    assert factor @ factor.T == pytest.approx(scatter[np.ix_(order, order)], abs=1e-9)
    eigenvalues, components = whitening.compute_eigenpairs(scatter)
    assert eigenvalues == pytest.approx(
        np.linalg.eigvalsh(scatter)[::-1][:rank], rel=1e-13, abs=1e-9
    )
    assert components.T @ components == pytest.approx(np.eye(rank), abs=1e-13)
    assert scatter @ components == pytest.approx(components * eigenvalues, abs=1e-8)


def test_repeated_eigenvalues_have_orthogonal_components():
    eigenvalues, components = whitening.compute_eigenpairs(np.eye(5) + 1)
    assert eigenvalues == pytest.approx(
        [6, 1, 1, 1, 1]
    ) and components.T @ components == pytest.approx(np.eye(5))


def test_small_eigenvalues_are_accurate_for_ill_conditioned_matrix():
    points = np.random.default_rng(0).normal(size=(50, 3)) * [1e-9, 1e9, 1]
    scatter = points.T @ points
    (a, b, c), (_, d, e), (_, _, f) = (
        [Fraction(entry) for entry in row] for row in scatter
    )
    determinant = a * (d * f - e * e) - b * (b * f - e * c) + c * (b * e - d * c)
    assert whitening.compute_eigenpairs(scatter)[0].prod() == pytest.approx(
        float(determinant), rel=1e-12
    )


def test_whitens_vectors_with_large_mean_and_drops_constant_dimensions(spark):
    rng = np.random.default_rng(1)
    matrix = np.column_stack(
        [rng.normal(size=(500, 6)) @ rng.normal(size=(6, 6)) + 1e9, np.full(500, 0.1)]
    )
    embeddings_df = make_embeddings_df(spark, matrix.tolist() + INVALID_VECTORS)
    model = whitening.fit(embeddings_df)
    whitened_df = model.transform(embeddings_df)
    assert model.count == whitened_df.count() == 500 and whitened_df.columns == [
        *embeddings_df.columns,
        "whitened",
    ]
    assert model.variances == pytest.approx(
        np.linalg.eigvalsh(np.cov(matrix.T, bias=True))[:0:-1], rel=1e-9
    )
    assert (
        model.explained.sum() == pytest.approx(1)
        and whitening.identity_error(whitened_df) < 1e-9
    )
    assert whitening.identity_error(embeddings_df, "embedding") > 1


def test_incrementally_persisted_moments_match_full_dataset(spark, tmp_path):
    rng = np.random.default_rng(3)
    batches = [
        [],
        rng.normal(1e6, 1, (200, 4)).tolist(),
        [],
        rng.normal(1e6 + 2, 3, (90, 4)).tolist(),
        [[1e6] * 5],
    ]
    moments = whitening.compute_moments(make_embeddings_df(spark, INVALID_VECTORS))
    for batch_id, batch in enumerate(batches):
        path = str(tmp_path / f"{batch_id}.json")
        (moments + whitening.compute_moments(make_embeddings_df(spark, batch))).save(
            spark, path
        )
        moments = whitening.Moments.load(spark, path)
    matrix = np.array([[*vector, 0][:5] for batch in batches for vector in batch])
    assert moments.count == 291 and moments.mean == pytest.approx(
        matrix.mean(axis=0), rel=1e-13
    )
    assert moments.scatter / 291 == pytest.approx(np.cov(matrix.T, bias=True), rel=1e-8)
    assert (
        whitening.identity_error(
            moments.whitener().transform(make_embeddings_df(spark, matrix.tolist()))
        )
        < 1e-8
    )


def test_whitening_does_not_shuffle(spark, sample_dir):
    embeddings_df = read_table(spark, sample_dir, "embeddings")
    assert "Exchange" not in get_executed_plan(
        whitening.fit(embeddings_df, 2).transform(embeddings_df)
    )


def assert_matches_brute_force(result_df, ids, vectors, num_components):
    dimension = max(map(len, vectors))
    n = len(vectors)
    quantized = [
        [
            math.floor(1024 * float(c)) + 100_000
            for c in [*vector, *[0] * dimension][:dimension]
        ]
        for vector in vectors
    ]
    sums = [sum(column) for column in zip(*quantized)]
    deviations = [
        sum((n * x - total) ** 2 for x, total in zip(row, sums)) for row in quantized
    ]
    centred = np.array(quantized, float) - np.array(sums) / n
    eigenvalues, eigenvectors = (
        part[..., ::-1] for part in np.linalg.eigh(centred.T @ centred / n)
    )
    expected_rows = [
        (i, c + 1, n, deviation)
        for i, deviation in zip(ids, deviations)
        for c in range(num_components)
    ]
    assert sorted(
        collect_multiset(result_df, "vec_id", "component", "n", "deviation").elements(),
        key=str,
    ) == sorted(expected_rows, key=str)
    rows = result_df.collect()
    index_by_key = {
        (i, deviation): index
        for index, (i, deviation) in enumerate(zip(ids, deviations))
    }
    for c in range(num_components):
        component_rows = [row for row in rows if row.component == c + 1]
        expected = (centred @ eigenvectors[:, c] / math.sqrt(eigenvalues[c]))[
            [index_by_key[row.vec_id, row.deviation] for row in component_rows]
        ]
        actual = np.array([row.whitened for row in component_rows])
        assert actual == pytest.approx(expected * np.sign(actual @ expected), abs=1e-9)
        assert [row.explained for row in component_rows] == pytest.approx(
            [eigenvalues[c] / eigenvalues.sum()] * n
        )
    assert (
        len({row.identity_error for row in rows}) == 1
        and rows[0].identity_error < 1e-12
    )


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    embeddings_pdf = read_table(spark, sample_dir, "embeddings").toPandas()
    result_df = queries.whitened_embeddings(spark, sample_dir)
    assert_matches_brute_force(
        result_df, embeddings_pdf.vec_id.tolist(), embeddings_pdf.embedding, 8
    )


def test_query_matches_brute_force_on_edge_cases(spark, tmp_path):
    ids = [1, 2, 2, None, 3, 4, 5]
    valid_vectors = [
        [0.5, -0.3, 2.0],
        [1.0, 0.0, -1e-9],
        [1.0, 0.0, -1e-9],
        [0.25],
        [],
        [0.0, 0.0, 0.0],
        [-7.0, 3.0, 0.1],
    ]
    rows = [
        (i, vector, None)
        for i, vector in [*zip(ids, valid_vectors), *enumerate(INVALID_VECTORS, 10)]
    ]
    data_dir = write_data_folder(tmp_path, embeddings=make_embeddings(spark, rows))
    assert_matches_brute_force(
        queries.whitened_embeddings(spark, data_dir), ids, valid_vectors, 3
    )


def test_deviation_is_null_on_int64_overflow(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path, embeddings=make_embeddings_df(spark, [[1e9], [0.0], [-1e9]])
    )
    expected = {(0, None): 1, (1, 0): 1, (2, None): 1}
    assert (
        collect_multiset(
            queries.whitened_embeddings(spark, data_dir), "vec_id", "deviation"
        )
        == expected
    )


@pytest.mark.parametrize("scale", [1, 1e5, 1e12])
def test_wide_deviation_is_exact(spark, tmp_path, scale):
    vectors = (np.random.default_rng(2).normal(size=(301, 3)) * scale).tolist()
    quantized = [[math.floor(1024 * c) + 100_000 for c in vector] for vector in vectors]
    sums = [sum(column) for column in zip(*quantized)]
    deviations = [
        sum((301 * x - total) ** 2 for x, total in zip(row, sums)) for row in quantized
    ]
    result_df = queries.whitened_embeddings(
        spark,
        write_data_folder(tmp_path, embeddings=make_embeddings_df(spark, vectors)),
    )
    expected = {
        (i, value if value < 2**63 else None, value): 3
        for i, value in enumerate(deviations)
    }
    assert (
        collect_multiset(result_df, "vec_id", "deviation", "wide_deviation") == expected
    )


@pytest.mark.parametrize(
    "vectors",
    [[], INVALID_VECTORS, [[]], [[0.1, 0.7]] * 3],
    ids=["none", "unusable", "empty", "equal"],
)
def test_returns_no_components_without_variance(spark, tmp_path, vectors):
    data_dir = write_data_folder(
        tmp_path, embeddings=make_embeddings_df(spark, vectors)
    )
    assert queries.whitened_embeddings(spark, data_dir).collect() == []
