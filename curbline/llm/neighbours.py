"""Approximate nearest neighbours by stable projections.

The top levels of a kd-tree over projected vectors cut the table into cells, and each cell has a tree of its own below.
A query first scouts the cells around it, and verifies only the most promising points there. Its k-th best score is then
one bound for all cells: it searches just those within the reach that this leaves, until the stopping test holds.

How much this saves depends on the data. Where neighbours are much nearer than other vectors, a query visits few cells.
Where they are not, the test cannot rule out any cell, and the work follows queries times rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from curbline.llm import arrays, vectors
from curbline.llm.learning import sample_by_hash
from curbline.llm.projected_search import WAVES, BlockSearch, KdTree, Projection
from curbline.llm.runtime import Workspace, prepare, checkpoint, repartition_and_group

_MIN_SAMPLED_PER_CELL, _SAMPLED_PER_CELL = 32, 512
_VISITS_PER_BATCH = 2**20
# A neighbour must pass by its cell, by its leaf in that cell, and by its own projected distance.
_TESTS = 3
_INITIAL_PROBE_PROBABILITY = 0.2


@dataclass(frozen=True)
class SearchResult:
    """The ``neighbours`` found, the ``visits`` of queries to the ``cells``, and the number of pairs ``verified``.

    The last also counts the work of a task that had to be repeated.
    """

    neighbours: DataFrame
    cells: int
    visits: int
    verified: int


def _project_embedding(projection: Projection, depth: int) -> Column:
    def project(embeddings: pa.Array) -> pa.Array:
        return vectors.from_matrix(
            projection.points(vectors.to_unit_vectors(embeddings))[:, :depth]
        )

    return F.arrow_udf(project, "array<double>")("embedding")


@dataclass(frozen=True)
class _Router:
    """The top of the kd-tree, which every task knows."""

    projection: Projection
    depth: int
    tree: KdTree

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        total: int,
        projection: Projection,
        rows_per_block: int,
        sample_rows: int,
    ) -> _Router:
        wanted = (max(math.ceil(total / rows_per_block), 1) - 1).bit_length()
        depth = min(
            wanted,
            max(sample_rows // _MIN_SAMPLED_PER_CELL, 1).bit_length() - 1,
            projection.count,
        )
        points = rows.select(
            F.xxhash64("*").alias("hash"),
            _project_embedding(projection, depth).alias("point"),
        )
        sample = sample_by_hash(
            points, F.col("hash"), min(sample_rows, _SAMPLED_PER_CELL << depth), total
        ).toArrow()
        return cls(
            projection, depth, KdTree.of(vectors.to_matrix(sample["point"], depth))
        )

    def cell(self) -> Column:
        """The cell of the column ``embedding``."""

        def locate(embeddings: pa.Array) -> pa.Array:
            points = self.projection.points(vectors.to_unit_vectors(embeddings))
            return pa.array(self.tree.locate(points[:, : self.depth])[0])

        return F.arrow_udf(locate, "long")("embedding")

    def cells_within_reach(self, waves: range) -> Column:
        """The cells of these waves in which a query with its ``point`` may reach its ``bound``."""

        def route(points: pa.Array, cosines: pa.Array) -> pa.Array:
            reach = self.projection.reach(cosines.to_numpy(), self.depth)
            matrix = vectors.to_matrix(points, self.depth)
            step = max(_VISITS_PER_BATCH >> self.depth, 1)
            lists = []
            for some in (
                slice(start, start + step) for start in range(0, len(matrix), step)
            ):
                asking, cells = self.tree.visits(matrix[some], reach[some], waves)
                bounds = arrays.lengths_to_offsets(
                    np.bincount(asking, minlength=len(reach[some]))
                )
                lists.append(arrays.to_lists(cells[np.argsort(asking)], bounds))
            return pa.concat_arrays(lists)

        return F.arrow_udf(route, "array<long>")("point", "bound")


def _search_tile(
    tile: pa.Table, projection: Projection, k: int
) -> tuple[pa.Table, int]:
    """What a tile's candidates add to the best of its queries, and how many pairs were verified for that."""
    asks = tile["bound"].is_valid()
    queries = tile.filter(asks)
    candidates = tile.filter(pc.invert(asks)).sort_by("vec_id")
    dimension = pc.max(pc.list_value_length(tile["embedding"])).as_py()
    units = (
        vectors.to_unit_vectors(side["embedding"], dimension)
        for side in (queries, candidates)
    )
    block = BlockSearch(
        projection, *units, queries["bound"].to_numpy()[:, None].repeat(k, axis=1)
    )
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    block.run(query_ids, candidate_ids)
    new = block.rows < len(candidate_ids)
    found = candidates.select(["vec_id", "row"]).take(block.rows[new])
    columns = [query_ids[np.nonzero(new)[0]], *found.columns, block.scores[new]]
    return pa.table(columns, ["query_id", "vec_id", "row", "score"]), block.verified


def _rows_per_cell(rows: DataFrame, cells: int) -> np.ndarray:
    counts = dict(rows.groupBy("cell").count().collect())
    return np.array([counts.get(cell, 0) for cell in range(cells)])


def _deduplicate_vectors(placed: DataFrame, crowded: np.ndarray, k: int) -> DataFrame:
    """In the ``crowded`` cells, let equal vectors be represented by those of their rows that can win a tie.

    No cut separates copies, so they would all meet each query among them. But a query skips one id and then takes the
    smallest, so it can return only k rows of each of the first k + 1 ids. Every task applies that before the shuffle.
    """
    in_crowd = F.col("cell").isin(crowded.tolist())
    equal = Window.partitionBy("embedding").orderBy("vec_id")
    repeated = Window.partitionBy("vec_id", "embedding").orderBy("row")
    crowd = placed.filter(in_crowd)
    for place, last in (
        (F.row_number().over(repeated), k),
        (F.dense_rank().over(equal), k + 1),
    ):
        crowd = (
            crowd.withColumn("place", place)
            .filter(F.col("place") <= last)
            .drop("place")
        )
    return placed.filter(~in_crowd).union(crowd)


def _build_tiles(
    placed: DataFrame, blocks: np.ndarray, visits: DataFrame, batches: np.ndarray
) -> GroupedData:
    """Deal each cell's candidates into so many blocks and its visitors into so many batches, and let all these meet."""
    parts = {"block": blocks, "batch": batches}
    counts = {
        name: arrays.long_array(values.astype(int).tolist())[F.col("cell")]
        for name, values in parts.items()
    }

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        part = F.pmod(F.xxhash64("vec_id", "embedding"), counts[own]).alias(own)
        every = F.explode_outer(F.sequence(F.lit(0), counts[other] - 1)).alias(other)
        return rows.filter(counts[other] > 0).select("*", part, every)

    rows = dealt(placed, "block", "batch").unionByName(
        dealt(visits, "batch", "block"), allowMissingColumns=True
    )
    return repartition_and_group(rows, "cell", "block", "batch")


def search(
    queries: DataFrame,
    embeddings: DataFrame,
    k: int = 5,
    confidence: float = 0.99,
    projections: int = 24,
    rows_per_block: int = 8192,
    queries_per_block: int = 8192,
    sample_rows: int = 2**19,
    seed: int = 0,
) -> SearchResult:
    """Find each query's ``k`` candidates of largest cosine: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Every row of ``embeddings`` is indexed. A true neighbour is found with a probability of at least ``confidence``, and
    its score is exact. Ties go to the smaller id, and a query is not its own neighbour. With fewer than ``k``
    candidates, all are returned.

    The cuts between cells are medians of at most ``sample_rows`` rows, which allow one cell for every 32. A cell that
    outgrows twice ``rows_per_block`` has its equal vectors merged, which changes no true neighbour. If it is still too
    large, it is searched in several blocks. Visitors come in batches of bounded size.

    Rows without an id or without a direction take no part, and a shorter vector counts as filled up with zeros.
    Repeated candidates count each time. Queries that share an id are asked once, with the smallest of their vectors.
    """

    def taking_part(rows: DataFrame) -> DataFrame:
        valid = rows.filter(F.col("vec_id").isNotNull() & vectors.is_normalisable())
        return valid.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")

    def sweep(asking: DataFrame, tests: Projection, waves: range) -> DataFrame:
        def search_tile(tile: pa.Table) -> pa.Table:
            found, pairs = _search_tile(tile, tests, k)
            verified.add(pairs)
            return found

        routed = work.store(
            asking.withColumn("cells", router.cells_within_reach(waves))
        )
        visits = routed.select(
            "vec_id", "embedding", "bound", F.explode("cells").alias("cell")
        )
        demands.append(_rows_per_cell(visits, cells))
        tiles = _build_tiles(
            placed, blocks, visits, np.ceil(demands[-1] / queries_per_block)
        )
        return tiles.applyInArrow(
            search_tile, "query_id long, vec_id long, row long, score double"
        )

    def best_of(found: DataFrame) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return found.withColumn("rank", rank).filter(F.col("rank") <= k)

    prepare(embeddings.sparkSession)
    projection = Projection(projections, 1 - (1 - confidence) / _TESTS, seed)
    candidates = taking_part(embeddings)
    router = _Router.fit(
        candidates, embeddings.count(), projection, rows_per_block, sample_rows
    )
    cells = 2**router.depth
    demands = []
    verified = embeddings.sparkSession.sparkContext.accumulator(0)
    distinct = (
        taking_part(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    with Workspace() as work:
        placed = work.store(
            candidates.withColumns(
                {"cell": router.cell(), "row": F.monotonically_increasing_id()}
            )
        )
        sizes = _rows_per_cell(placed, cells)
        if len(crowded := np.flatnonzero(sizes > 2 * rows_per_block)):
            placed = work.store(
                _deduplicate_vectors(placed, crowded, k), replacing=placed
            )
            sizes = _rows_per_cell(placed, cells)
        blocks = np.ceil(sizes / (2 * rows_per_block))
        points = work.store(
            distinct.withColumn("point", _project_embedding(projection, router.depth))
        )

        hasty = replace(projection, probability=_INITIAL_PROBE_PROBABILITY)
        scouted = work.store(
            best_of(
                sweep(points.withColumn("bound", F.lit(-math.inf)), hasty, WAVES[:2])
            )
        )
        bounds = scouted.filter(F.col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS bound"
        )
        found = sweep(
            points.join(bounds, "vec_id", "left").fillna({"bound": -math.inf}),
            projection,
            WAVES,
        )
        nearest = best_of(
            found.union(scouted.drop("rank")).dropDuplicates(["query_id", "row"])
        )
        nearest = checkpoint(nearest.select("query_id", "rank", "vec_id", "score"))
    return SearchResult(nearest, cells, int(np.sum(demands)), verified.value)
