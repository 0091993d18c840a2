"""Near-duplicate detection for embeddings using iterative quantisation (ITQ).

A learned rotation maps vectors to balanced binary codes. Substrings of each code, and their most likely variants, are
the keys of several Hamming tables. Vectors that share a key in any table are verified by exact cosine similarity, so
there are no false positives, and the tables are configured to keep false negatives rare.

The tables are first populated with compact sketches. A full vector is only sent to tables where a similar sketch shares
its key, which avoids shuffling the many vectors without a near duplicate once per table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.llm import arrays, components, skew, tiles, vectors
from curbline.llm.learning import sample_by_hash
from curbline.llm.quantiser import CODED_AXES, Quantiser, fit_quantiser, share_a_key
from curbline.llm.runtime import Workspace, prepare, checkpoint
from curbline.operators.lookup import broadcast_if_small

ROWS_PER_TILE = 2048

_BROADCAST_ROWS = 100_000
_MAX_SKETCH_WORDS = 8
_SKETCH_MISS_RATE = 1e-6
_SKETCHES_PER_VECTOR = 16


@dataclass(frozen=True)
class Sketcher:
    """Computes random hyperplane sketches, with one sign bit per hyperplane.

    A hyperplane separates two vectors with probability angle / pi, regardless of the data distribution. The Hamming
    distance between the sketches of a matching pair therefore exceeds ``radius`` with probability below 1e-6.
    """

    planes: np.ndarray
    radius: int

    @classmethod
    def of(cls, dimension: int, threshold: float, seed: int = 0) -> Sketcher:
        n_bits = 64 * min(math.ceil(dimension / 64), _MAX_SKETCH_WORDS)
        p_flip = math.acos(threshold) / math.pi
        cdf = np.cumsum(
            [
                math.comb(n_bits, n) * p_flip**n * (1 - p_flip) ** (n_bits - n)
                for n in range(n_bits + 1)
            ]
        )
        planes = np.random.default_rng([seed, dimension]).normal(
            size=(dimension, n_bits)
        )
        return cls(planes, int(np.searchsorted(cdf, 1 - _SKETCH_MISS_RATE)))

    def sketches(self, unit_vectors: np.ndarray) -> np.ndarray:
        return np.packbits(unit_vectors @ self.planes > 0, axis=1)


def _prefilter_tile(tile: pa.Table, radius: int) -> pa.Table:
    """Return the tile's rows that share a bucket with a similar sketch. Each row's search stops at its first match."""
    buckets = tile["bucket"].to_numpy()
    side = tile["side"].to_numpy()
    sketches = (
        arrays.to_bytes(tile["sketch"].combine_chunks())[0]
        .view(np.uint64)
        .reshape(tile.num_rows, -1)
    )
    has_match = np.zeros(tile.num_rows, bool)
    for probe_side, build_side in (
        (tiles.WHOLE, tiles.WHOLE),
        (tiles.LEFT, tiles.RIGHT),
        (tiles.RIGHT, tiles.LEFT),
    ):
        probe_rows, build_rows = np.flatnonzero(side == probe_side), np.flatnonzero(
            side == build_side
        )
        build_rows = build_rows[np.argsort(buckets[build_rows])]
        cursor, end = (
            np.searchsorted(buckets[build_rows], buckets[probe_rows], bound)
            for bound in ("left", "right")
        )
        while (is_active := (cursor < end) & ~has_match[probe_rows]).any():
            probe_rows, cursor, end = (
                probe_rows[is_active],
                cursor[is_active],
                end[is_active],
            )
            distances = np.bitwise_count(
                sketches[probe_rows] ^ sketches[build_rows[cursor]]
            ).sum(axis=1)
            has_match[probe_rows] = (distances <= radius) & (
                probe_rows != build_rows[cursor]
            )
            cursor = cursor + 1
    return tile.select(["node", "entry"]).filter(has_match)


def _with_keys(nodes: DataFrame, quantiser: Quantiser) -> DataFrame:
    """Add a ``keys`` column with each row's lookup keys, ordered by table."""

    def compute_keys(embeddings: pa.Array) -> pa.Array:
        keys = quantiser.keys(vectors.to_unit_vectors(embeddings, len(quantiser.mean)))
        return vectors.from_matrix(keys.reshape(len(keys), quantiser.entries))

    return nodes.withColumn(
        "keys", F.arrow_udf(compute_keys, "array<long>")("embedding")
    )


def _explode_bucket_entries(keyed_nodes: DataFrame, quantiser: Quantiser) -> DataFrame:
    """Explode ``entries`` into one row per ``entry``, adding its ``table``, ``key`` and ``bucket``."""
    bucket_cols = {
        "table": F.shiftright("entry", quantiser.radius),
        "key": F.col("keys")[F.col("entry")],
    }
    exploded = keyed_nodes.withColumn("entry", F.explode("entries")).withColumns(
        bucket_cols
    )
    return exploded.withColumn("bucket", F.xxhash64("scope", "table", "key"))


def _find_candidates(
    workspace: Workspace,
    nodes: DataFrame,
    quantiser: Quantiser,
    threshold: float,
    rows_per_tile: int,
) -> DataFrame:
    """Return the rows that may have a near duplicate, with the indices of the ``entries`` where a match is possible."""
    sketcher = Sketcher.of(len(quantiser.mean), threshold)

    def compute_sketches(embeddings: pa.Array) -> pa.Array:
        packed = sketcher.sketches(
            vectors.to_unit_vectors(embeddings, len(quantiser.mean))
        )
        return arrays.to_binary(
            packed.ravel(), np.arange(len(packed) + 1) * packed.shape[1]
        ).cast(pa.binary())

    def expand(df: DataFrame) -> DataFrame:
        new_cols = {
            "sketch": F.arrow_udf(compute_sketches, "binary")("embedding"),
            "entries": F.lit(list(range(quantiser.entries))),
        }
        exploded = _explode_bucket_entries(
            _with_keys(df, quantiser).withColumns(new_cols), quantiser
        )
        return exploded.select("bucket", "entry", "node", "sketch")

    def prefilter(tile: pa.Table) -> pa.Table:
        return _prefilter_tile(tile, sketcher.radius)

    n_nodes = nodes.count()
    grouped = tiles.group_into_tiles(
        workspace,
        nodes,
        expand,
        n_nodes * quantiser.entries,
        rows_per_tile * _SKETCHES_PER_VECTOR,
    )
    matches = grouped.applyInArrow(prefilter, "node long, entry int")
    candidate_entries = workspace.store(
        matches.groupBy("node").agg(F.collect_set("entry").alias("entries")), n_nodes
    )
    node_vectors = nodes.select("node", "scope", "copies", "embedding")
    return workspace.store(
        node_vectors.join(
            broadcast_if_small(candidate_entries, _BROADCAST_ROWS), "node"
        ),
        replacing=candidate_entries,
    )


def _rerank(tile: pa.Table, threshold: float) -> pa.Table:
    """Count each vector's matches within a tile and find the root of its local component.

    A pair may share several buckets, so it is counted only under the lowest key of the first table where it collides.
    """
    buckets, tables, keys, side = (
        tile[name].to_numpy() for name in ("bucket", "table", "key", "side")
    )
    nodes, node_indices = np.unique(tile["node"].to_numpy(), return_inverse=True)
    unit_vectors = vectors.to_unit_vectors(tile["embedding"])
    copies = tile["copies"].to_numpy()
    key_bounds = (
        pc.list_flatten(tile["corners"]).to_numpy().reshape(tile.num_rows, -1, 2)
    )
    n_links = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    order = np.argsort(buckets)
    for rows in np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1):
        if len(rows) < 2:
            continue
        left, right = rows[side[rows] != tiles.RIGHT], rows[side[rows] != tiles.LEFT]
        is_match = unit_vectors[left] @ unit_vectors[right].T >= threshold
        if side[rows[0]] == tiles.WHOLE:
            is_match &= left[:, None] < right
        if not is_match.any():
            continue
        table = tables[rows[0]]
        is_match &= (
            key_bounds[left, table, :1] | key_bounds[right, table, 0] == keys[rows[0]]
        )
        left, right = (
            members[indices]
            for members, indices in zip((left, right), np.nonzero(is_match))
        )
        for prev_table in range(table):
            is_new = ~share_a_key(
                key_bounds[:, prev_table].take(left, axis=0),
                key_bounds[:, prev_table].take(right, axis=0),
            )
            left, right = left[is_new], right[is_new]
        np.add.at(n_links, node_indices[left], copies[right])
        np.add.at(n_links, node_indices[right], copies[left])
        roots = components.union_roots(roots, node_indices[left], node_indices[right])
    return pa.table({"node": nodes, "root": nodes[roots], "n_links": n_links}).filter(
        n_links > 0
    )


def _verify_candidates(
    workspace: Workspace,
    candidates: DataFrame,
    quantiser: Quantiser,
    threshold: float,
    rows_per_tile: int,
) -> DataFrame:
    """Compare the candidates in each bucket, returning one row per node for each tile in which it has matches."""
    table_starts = range(0, quantiser.entries, 2**quantiser.radius)
    key_bounds = F.array(
        *(
            F.col("keys")[start + offset]
            for start in table_starts
            for offset in (0, 2**quantiser.radius - 1)
        )
    )

    def expand(df: DataFrame) -> DataFrame:
        exploded = _explode_bucket_entries(
            _with_keys(df, quantiser).withColumn("corners", key_bounds), quantiser
        )
        return exploded.select(
            "bucket", "table", "key", "corners", "node", "copies", "embedding"
        )

    def rerank(tile: pa.Table) -> pa.Table:
        return _rerank(tile, threshold)

    (expected_rows,) = candidates.agg(F.sum(F.size("entries"))).first()
    grouped = tiles.group_into_tiles(
        workspace, candidates, expand, expected_rows or 0, rows_per_tile
    )
    return workspace.store(
        grouped.applyInArrow(rerank, "node long, root long, n_links long")
    )


def near_duplicate_groups(
    embeddings: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    recall: float = 0.99,
    exact: bool = False,
    sample_rows: int = 10_000,
    coded_axes: int = CODED_AXES,
    rows_per_tile: int = ROWS_PER_TILE,
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links``, ``component_id`` (its component's smallest id) and ``kept`` flag.

    Two vectors match if their cosine similarity is at least ``threshold`` and they agree on the ``within`` column.
    Codes are trained on at most ``sample_rows`` vectors and applied to all. Recall is about ``recall`` or better at the
    threshold, higher for closer pairs, and 100% for identical vectors; see :func:`quantiser.fit_quantiser`. With
    ``exact``, all pairs are compared in tiles instead. That is quadratic in the row count, so it is strictly opt-in.

    A vector that cannot be normalised, or has a null in ``within``, matches nothing and is kept. Shorter vectors are
    zero-padded. Duplicate rows match each other. A row with a null id can also match, but is kept only if every id in
    its component is null.
    """
    prepare(embeddings.sparkSession)
    scope = F.col(within) if within else F.lit(0)
    digest = F.struct(
        *(
            F.xxhash64(F.lit(half), scope, "embedding").alias(f"half{half}")
            for half in range(2)
        )
    )
    digest = F.when(vectors.is_normalisable() & scope.isNotNull(), digest)
    hashed = embeddings.select(
        "vec_id", "embedding", scope.alias("scope"), digest.alias("digest")
    )
    deduplicated = (
        hashed.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("vec_id"),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in ("scope", "embedding")),
        )
    )
    with Workspace() as workspace:
        nodes = workspace.store(
            deduplicated.withColumn("node", F.monotonically_increasing_id())
        )
        n_nodes, dimension = nodes.agg(F.count("*"), F.max(F.size("embedding"))).first()
        if exact or not n_nodes:
            quantiser, candidates = Quantiser.exhaustive(
                dimension or 1
            ), nodes.withColumn("entries", F.lit([0]))
        else:
            sample = (
                sample_by_hash(nodes, F.col("digest.half0"), sample_rows)
                .select("embedding")
                .toArrow()
            )
            unit_vectors = vectors.to_unit_vectors(sample["embedding"], dimension)
            quantiser = fit_quantiser(
                unit_vectors, n_nodes, threshold, recall, coded_axes
            )
            candidates = _find_candidates(
                workspace, nodes, quantiser, threshold, rows_per_tile
            )
        links = _verify_candidates(
            workspace, candidates, quantiser, threshold, rows_per_tile
        )

        degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        with_degrees = nodes.join(degrees, "node", "left").select(
            "node",
            "digest",
            "vec_id",
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
        groups = components.connected_components(
            workspace, with_degrees, links, "vec_id"
        )
        members = workspace.store(hashed.select("vec_id", "digest"))
        assignments = skew.skew_join(
            members,
            groups.select("digest", "n_links", "component_id"),
            ["digest"],
            "left",
        ).select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
        return checkpoint(assignments).withColumn(
            "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
        )
