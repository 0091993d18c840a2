"""Connected components of a graph with 64-bit node ids, computed in a logarithmic number of rounds."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.llm import skew
from curbline.llm.runtime import Workspace, repartition_and_group

LINKS_PER_GROUP = 250_000


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union ``left`` with ``right`` pairwise and return the updated ``roots``, each the smallest index in its set."""
    roots = roots.copy()
    while len(left):
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _contract(links: pa.Table) -> pa.Table:
    """Contract a group of edges into stars, each rooted at the smallest node of its local component."""
    nodes, endpoints = np.unique(
        np.concatenate([links["node"].to_numpy(), links["root"].to_numpy()]),
        return_inverse=True,
    )
    roots = nodes[union_roots(np.arange(len(nodes)), *endpoints.reshape(2, -1))]
    return pa.table({"node": nodes[nodes != roots], "root": roots[nodes != roots]})


def _orient_edges(links: DataFrame) -> DataFrame:
    oriented = links.select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )
    return oriented.filter(F.col("node") != F.col("root"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = links.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    return skew.skew_join(links, min_neighbours, ["root"], "left").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = links.groupBy("node").agg(F.min("root").alias("lowest"))
    neighbours = skew.skew_join(links, min_neighbours, ["node"]).select(
        F.col("root").alias("node"), F.col("lowest").alias("root")
    )
    return _orient_edges(neighbours.union(min_neighbours)).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    endpoints = links.select("node", F.lit(1).alias("up")).union(
        links.select("root", F.lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("up").alias("up"), F.count("*").alias("all")
    )
    return degrees.filter((F.col("up") > 0) & (F.col("all") > 1)).isEmpty()


def components(
    workspace: Workspace, links: DataFrame, links_per_group: int = LINKS_PER_GROUP
) -> DataFrame:
    """Map each non-root ``node`` in ``links`` to its ``root``, the smallest node of its component.

    ``links`` has the same two columns. Each round contracts random groups of about ``links_per_group`` edges, then
    merges the results with a large-star and a small-star step. No step collects a node's adjacency list.
    """
    links = workspace.store(_orient_edges(links).distinct())
    while True:
        n_links = links.count()
        n_groups = max(1, math.ceil(n_links / links_per_group))
        grouped = repartition_and_group(
            links.withColumn(
                "group", F.pmod(F.xxhash64("node", "root"), F.lit(n_groups))
            ),
            "group",
        )
        links = workspace.store(
            grouped.applyInArrow(_contract, "node long, root long"), replacing=links
        )
        if _is_star_forest(links):
            return links
        for step in (_large_star, _small_star):
            links = workspace.store(step(links), n_links, replacing=links)


def connected_components(
    workspace: Workspace, nodes: DataFrame, links: DataFrame, id_column: str
) -> DataFrame:
    """Label ``nodes`` with their component's ``root`` and its minimum ``id_column`` as ``component_id``."""
    stars = components(workspace, links)
    with_roots = nodes.join(stars, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    with_roots = workspace.store(with_roots, replacing=stars)
    component_ids = with_roots.groupBy("root").agg(
        F.min(id_column).alias("component_id")
    )
    return workspace.store(
        skew.skew_join(with_roots, component_ids, ["root"]),
        with_roots.count(),
        replacing=with_roots,
    )
