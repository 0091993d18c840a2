"""Nearest neighbour search within one task, using 2-stable random projections, a kd-tree and early termination.

After projection onto m Gaussian directions, a squared distance equals the true one times a chi-square variable with m
degrees of freedom. Any vector closer than a query's current k-th best is therefore very likely to project within that
squared distance times a high chi-square quantile. This product is the query's squared search radius.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np

# Search waves: the query's own cell, then the nearest cells, then the rest. Each prunes with the best bound so far.
WAVES = range(3)

_LEAF_POINTS = 256
_CELLS_PER_BATCH = 2**21
# Above this fraction of a leaf, one matrix product is cheaper than gathering the vectors pair by pair.
_DENSE_SHARE = 1 / 16
_ROUNDING_TOLERANCE = 1e-12
# Ensures that a point exactly on a split plane still has only one cell at distance zero.
_CUT_WIDTH = 1e-300


@cache
def chi_square_quantile(probability: float, degrees: int) -> float:
    """Compute a chi-square quantile by bisection on the series expansion of the CDF."""
    low = 0.0
    high = 2.0 * degrees + 100
    shape = degrees / 2
    for _ in range(60):
        mid = (low + high) / 2
        log_terms = (
            (shape + n) * math.log(mid / 2) - mid / 2 - math.lgamma(shape + n + 1)
            for n in range(400)
        )
        low, high = (
            (mid, high) if sum(map(math.exp, log_terms)) < probability else (low, mid)
        )
    return high


@dataclass(frozen=True)
class KdTree:
    """A kd-tree that splits each node at its median, one dimension per level. Node i has children 2i and 2i + 1."""

    cuts: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> KdTree:
        """Build a tree with one level per dimension of ``points``."""
        splits = np.zeros(2 ** points.shape[1])
        nodes = np.ones(len(points), np.int64)
        for coordinates in points.T:
            order = np.lexsort((coordinates, nodes))
            unique_nodes, starts, sizes = np.unique(
                nodes[order], return_index=True, return_counts=True
            )
            lower_mid = order[starts + (sizes - 1) // 2]
            upper_mid = order[starts + sizes // 2]
            splits[unique_nodes] = (coordinates[lower_mid] + coordinates[upper_mid]) / 2
            nodes = 2 * nodes + (coordinates > splits[nodes])
        return cls(splits)

    def locate(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's leaf cell and its squared distances to the split planes on the path from the root."""
        nodes = np.ones(len(points), np.int64)
        offsets = np.empty_like(points)
        for level, coordinates in enumerate(points.T):
            offsets[:, level] = coordinates - self.cuts[nodes]
            nodes = 2 * nodes + (offsets[:, level] > 0)
        return nodes - len(self.cuts), offsets**2 + _CUT_WIDTH

    def visits(
        self, points: np.ndarray, sq_radius: np.ndarray, waves: range
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point index, cell) pairs for the cells in ``waves`` that are within each point's ``sq_radius``.

        The second wave extends to the intersection of the two nearest split planes of the point's own cell.
        """
        corner_distance = np.sort(self.locate(points)[1], axis=1)[:, :2].sum(axis=1)
        limits = np.broadcast_arrays(-1, 0, corner_distance, np.inf)
        lower_bound = limits[waves.start]
        sq_radius = np.minimum(sq_radius, limits[waves.stop])
        point_idx = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        distances = np.zeros(len(points))
        for coordinates in points.T:
            offsets = coordinates[point_idx] - self.cuts[nodes]
            nodes = 2 * nodes + (offsets > 0)
            far_distances = distances + (offsets**2 + _CUT_WIDTH)
            visit_far = far_distances <= sq_radius[point_idx]
            point_idx = np.append(point_idx, point_idx[visit_far])
            nodes = np.append(nodes, nodes[visit_far] ^ 1)
            distances = np.append(distances, far_distances[visit_far])
        in_waves = distances > lower_bound[point_idx]
        return point_idx[in_waves], nodes[in_waves] - len(self.cuts)


@dataclass(frozen=True)
class Projection:
    """A projection onto ``count`` Gaussian directions. A true neighbour passes a pruning test with ``probability``."""

    count: int
    probability: float
    seed: int

    def points(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Project the vectors. Padding a vector with trailing zeros does not change its projection."""
        return unit_vectors @ np.random.default_rng(self.seed).normal(
            size=(unit_vectors.shape[1], self.count)
        )

    def reach(self, cosines: np.ndarray, degrees: int) -> np.ndarray:
        """Return the squared radius in ``degrees`` dimensions that likely contains all vectors with these cosines."""
        return chi_square_quantile(self.probability, max(degrees, 1)) * (
            2 - 2 * cosines + _ROUNDING_TOLERANCE
        )


def _group_by_cell(
    indices: np.ndarray, cells: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(cells, kind="stable")
    unique_cells, starts = np.unique(cells[order], return_index=True)
    return zip(unique_cells.tolist(), np.split(indices[order], starts[1:]))


class BlockSearch:
    """Top-k search within one block. Each query's k ``scores`` are initialised to its known lower bound.

    ``rows`` holds the candidate index for each score, or the candidate count as a sentinel if none reached the bound.
    Ties go to the lower row index. ``verified`` counts the pairs that passed the pruning test.
    """

    def __init__(
        self,
        projection: Projection,
        queries: np.ndarray,
        candidates: np.ndarray,
        scores: np.ndarray,
    ):
        self._projection = projection
        self._queries = queries
        self._candidates = candidates
        self._query_points = projection.points(queries)
        self._points = projection.points(candidates)
        self.scores = scores
        self.rows = np.full(scores.shape, len(candidates))
        self.verified = 0

    def run(self, query_ids: np.ndarray, candidate_ids: np.ndarray) -> None:
        """Scan the leaves wave by wave, batching all queries in range of each leaf. Skip pairs with equal ids."""
        depth = min(
            (len(self._points) // _LEAF_POINTS).bit_length(), self._projection.count
        )
        # Blocks were partitioned on the first directions, so the last ones have the most remaining variance.
        points = self._points[:, ::-1][:, :depth]
        query_points = self._query_points[:, ::-1][:, :depth]
        tree = KdTree.of(points)
        leaves = dict(_group_by_cell(np.arange(len(points)), tree.locate(points)[0]))
        for wave in WAVES:
            sq_radius = self._projection.reach(self.scores[:, -1], depth)
            for cell, query_idx in _group_by_cell(
                *tree.visits(query_points, sq_radius, WAVES[wave : wave + 1])
            ):
                for start in range(0, len(leaves.get(cell, ())), _LEAF_POINTS):
                    rows = leaves[cell][start : start + _LEAF_POINTS]
                    self._open(
                        query_idx,
                        rows,
                        query_ids[query_idx, None] != candidate_ids[rows],
                    )

    def _open(
        self, query_idx: np.ndarray, rows: np.ndarray, pending: np.ndarray
    ) -> None:
        """Verify the nearest projected candidates first, then any others still within the tightened search radius."""
        query_pts = self._query_points[query_idx]
        leaf_pts = self._points[rows]
        distances = (
            (query_pts**2).sum(axis=1, keepdims=True)
            + (leaf_pts**2).sum(axis=1)
            - 2 * query_pts @ leaf_pts.T
        )
        kth = min(self.scores.shape[1], len(rows) - 1)
        for limit in (np.partition(distances, kth, axis=1)[:, kth], np.inf):
            sq_radius = self._projection.reach(
                self.scores[query_idx, -1], self._projection.count
            )
            pair_mask = pending & (distances <= np.minimum(limit, sq_radius)[:, None])
            pending &= ~pair_mask
            self._verify(query_idx, rows, pair_mask)

    def _verify(
        self, query_idx: np.ndarray, rows: np.ndarray, pair_mask: np.ndarray
    ) -> None:
        """Score the selected pairs. Final scores are summed per pair so that identical vectors always tie exactly."""
        counts = np.count_nonzero(pair_mask, axis=1)
        self.verified += int(counts.sum())
        if (is_dense := counts > _DENSE_SHARE * len(rows)).any():
            approx_scores = (
                self._queries[query_idx[is_dense]] @ self._candidates[rows].T
            )
            pair_mask[is_dense] &= (
                approx_scores
                >= self.scores[query_idx[is_dense], -1:] - _ROUNDING_TOLERANCE
            )
        queries, candidates = (
            indices[pos]
            for indices, pos in zip((query_idx, rows), np.nonzero(pair_mask))
        )
        batch_size = max(_CELLS_PER_BATCH // self._queries.shape[1], 1)
        for start in range(0, len(queries), batch_size):
            query_batch = queries[start : start + batch_size]
            candidate_batch = candidates[start : start + batch_size]
            scores = np.einsum(
                "ij,ij->i",
                self._queries[query_batch],
                self._candidates[candidate_batch],
            )
            meets_bound = scores >= self.scores[query_batch, -1]
            self._keep_best(
                query_batch[meets_bound],
                candidate_batch[meets_bound],
                scores[meets_bound],
            )

    def _keep_best(
        self, query_idx: np.ndarray, rows: np.ndarray, scores: np.ndarray
    ) -> None:
        unique_queries = np.unique(query_idx)
        k = self.scores.shape[1]
        query_idx = np.append(unique_queries.repeat(k), query_idx)
        rows = np.append(self.rows[unique_queries], rows)
        scores = np.append(self.scores[unique_queries], scores)
        order = np.lexsort((rows, -scores, query_idx))
        top_k = order[
            np.searchsorted(query_idx[order], unique_queries)[:, None] + np.arange(k)
        ]
        self.rows[unique_queries], self.scores[unique_queries] = (
            rows[top_k],
            scores[top_k],
        )
