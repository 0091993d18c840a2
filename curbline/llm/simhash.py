"""SimHash near-duplicate detection with an exact Hamming search based on the generalised pigeonhole principle.

Split the 64 bits into partitions and give each a threshold of -1 or more. If the sum of ``threshold + 1`` exceeds the
maximum distance, any two fingerprints within that distance are within the threshold on at least one partition. Each
fingerprint uses the thresholds that minimise its estimated candidates, so it can skip a hot bucket entirely.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.llm import arrays, components, skew, tiles
from curbline.llm.runtime import Workspace, prepare, checkpoint, task_count
from curbline.operators.lookup import broadcast_if_small

BITS = 64
SEED = 42
MAX_ROWS_PER_TILE = 32_768

# Shuffling a probe costs about as much as verifying this many candidates.
_PROBE_COST = 100
_HISTOGRAM_BITS = 11
_PAIRS_PER_BATCH = 2**20
_PROBES_PER_TASK = 4_000_000
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )


def _compute_fingerprints(
    data: np.ndarray, bounds: np.ndarray, shingle_words: int
) -> pa.Array:
    is_word_byte = ~arrays.WHITESPACE[data]
    starts, ends = arrays.find_runs(is_word_byte, bounds)
    normalised = np.insert(
        _LOWER_CASE[data[is_word_byte]], np.cumsum(ends - starts), ord(" ")
    ).tobytes()
    word_starts = arrays.lengths_to_offsets(ends - starts + 1)
    word_bounds = np.searchsorted(starts, bounds)
    widths = np.minimum(np.diff(word_bounds), shingle_words)
    counts = np.where(widths, np.diff(word_bounds) - widths + 1, 0)
    first_words = arrays.expand_ranges(word_bounds[:-1], counts)
    spans = (
        word_starts[first_words],
        word_starts[first_words + np.repeat(widths, counts)] - 1,
    )
    shingles = map(normalised.__getitem__, map(slice, *map(memoryview, spans)))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(first_words)
    )

    fingerprints = np.zeros(len(counts), np.uint64)
    for bit in np.arange(BITS, dtype=np.uint64):
        votes = np.add.reduceat(
            hashes >> bit & np.uint64(1),
            arrays.lengths_to_offsets(counts)[:-1][counts > 0],
        )
        fingerprints[counts > 0] |= (2 * votes > counts[counts > 0]).astype(
            np.uint64
        ) << bit
    return pa.array(fingerprints.view(np.int64))


def fingerprint(shingle_words: int = 4) -> Column:
    """Return the SimHash of each full ``text`` value as a signed 64-bit integer.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in more than half of the
    shingles' XXH64 hashes, counting duplicates. Text shorter than a shingle forms one shingle; no words gives zero.
    """
    return arrays.apply_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


def _build_bit_mask(bits: tuple[int, ...]) -> np.uint64:
    return np.uint64(sum(1 << bit for bit in bits))


@cache
def _build_flip_masks(bits: tuple[int, ...], threshold: int) -> np.ndarray:
    """Return all masks that flip at most ``threshold`` of the given bits."""
    return np.array(
        [
            _build_bit_mask(subset)
            for n in range(threshold + 1)
            for subset in combinations(bits, n)
        ],
        np.uint64,
    )


def _hamming_ball_size(width: int, threshold: int) -> int:
    return sum(math.comb(width, distance) for distance in range(threshold + 1))


def _plan_even_partitions(
    num_partitions: int, max_distance: int
) -> list[tuple[int, int]]:
    """Return each partition's width and probe count when thresholds are spread as evenly as possible."""
    widths = [(BITS + i) // num_partitions for i in range(num_partitions)]
    return [
        (width, _hamming_ball_size(width, (max_distance + 1 + i) // num_partitions - 1))
        for i, width in enumerate(widths)
    ]


def choose_partition_count(num_fingerprints: int, max_distance: int) -> int:
    """Return the partition count with the lowest estimated cost. Larger inputs favour fewer, wider partitions."""

    def estimate_cost(num_partitions: int) -> float:
        return sum(
            probes * (_PROBE_COST + num_fingerprints / 2**width)
            for width, probes in _plan_even_partitions(num_partitions, max_distance)
        )

    return min(range(2, max(max_distance, 2) + 1), key=estimate_cost)


def group_correlated_bits(
    correlation: np.ndarray, widths: list[int]
) -> list[tuple[int, ...]]:
    """Seed each partition with the most correlated unused bit, then greedily add the bits most correlated with it."""
    abs_correlation = np.abs(correlation) * (1 - np.eye(BITS))
    unused_bits = list(range(BITS))
    groups = []
    for width in widths:
        group = [
            unused_bits.pop(
                int(
                    abs_correlation[np.ix_(unused_bits, unused_bits)]
                    .max(axis=1)
                    .argmax()
                )
            )
        ]
        while len(group) < width:
            group.append(
                unused_bits.pop(
                    int(
                        abs_correlation[np.ix_(unused_bits, group)].sum(axis=1).argmax()
                    )
                )
            )
        groups.append(tuple(group))
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the thresholds that minimise total cost, using dynamic programming over the partitions.

    ``costs[p, t + 1, q]`` is the cost to query q of threshold t on partition p, for t from -1 to the maximum distance.
    The result is indexed by partition and query.
    """
    num_partitions, num_levels, num_queries = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: budget + 1] + min_costs[budget::-1] for budget in range(num_levels)
        ]
        min_costs = np.stack([option.min(axis=0) for option in options])
        choices.append(np.stack([option.argmin(axis=0) for option in options]))
    remaining = np.full(num_queries, num_levels - 1)
    allocation = np.empty((num_partitions, num_queries), np.int64)
    for partition in range(num_partitions - 1, 0, -1):
        allocation[partition] = choices[partition - 1][
            remaining, np.arange(num_queries)
        ]
        remaining -= allocation[partition]
    allocation[0] = remaining
    return allocation - 1


@dataclass(frozen=True)
class _DistanceHistogram:
    """The fraction of fingerprints at each Hamming distance from each value of a bit subset, sorted by value."""

    mask: np.uint64
    values: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(
        cls, bits: tuple[int, ...], counts: dict[int, int], max_distance: int
    ) -> _DistanceHistogram:
        values = np.sort(_build_flip_masks(bits, len(bits)))
        distance_counts = np.zeros((max_distance + 1, len(values)))
        distance_counts[0] = [
            counts.get(value, 0) for value in values.view(np.int64).tolist()
        ]
        for bit in range(len(bits)):
            distance_counts[1:] += distance_counts[
                :-1, np.arange(len(values)) ^ 1 << bit
            ]
        return cls(
            _build_bit_mask(bits),
            values,
            distance_counts / max(distance_counts[0].sum(), 1),
        )


@dataclass(frozen=True)
class _PartitionIndex:
    """Bit partitions and the fingerprint statistics used to estimate candidate counts."""

    partitions: list[tuple[int, ...]]
    histograms: list[list[_DistanceHistogram]]
    total: int
    max_distance: int

    def costs(self, queries: np.ndarray) -> np.ndarray:
        """Estimate the candidate count plus probe cost, assuming a partition's histograms are independent."""
        num_levels = self.max_distance + 1
        costs = np.zeros((len(self.partitions), num_levels + 1, len(queries)))
        for cost, bits, histograms in zip(costs, self.partitions, self.histograms):
            distance_pmf = np.eye(num_levels, 1)
            for histogram in histograms:
                pmf = histogram.shares[
                    :, np.searchsorted(histogram.values, queries & histogram.mask)
                ]
                distance_pmf = np.stack(
                    [
                        (distance_pmf[: d + 1] * pmf[d::-1]).sum(axis=0)
                        for d in range(num_levels)
                    ]
                )
            probes = np.array(
                [
                    [_hamming_ball_size(len(bits), threshold)]
                    for threshold in range(num_levels)
                ],
                float,
            )
            cost[1:] = self.total * distance_pmf.cumsum(axis=0) + _PROBE_COST * probes
        return costs

    def entries_and_probes(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        def build_batch(
            buckets: np.ndarray, nodes: np.ndarray, is_probe: bool
        ) -> pa.RecordBatch:
            columns = [
                buckets.ravel().view(np.int64),
                nodes.view(np.int64),
                np.full(len(nodes), is_probe),
            ]
            return pa.record_batch(columns, ["bucket", "node", "probe"])

        for batch in batches:
            nodes = batch["node"].to_numpy().view(np.uint64)
            for bits, thresholds in zip(
                self.partitions, allocate_thresholds(self.costs(nodes))
            ):
                yield build_batch(nodes & _build_bit_mask(bits), nodes, False)
                for threshold in np.unique(thresholds[thresholds >= 0]).tolist():
                    queries = nodes[thresholds == threshold]
                    flip_masks = _build_flip_masks(bits, threshold)
                    for chunk in np.array_split(
                        queries,
                        math.ceil(len(queries) * len(flip_masks) / _PAIRS_PER_BATCH),
                    ):
                        yield build_batch(
                            chunk[:, None] & _build_bit_mask(bits) ^ flip_masks,
                            chunk.repeat(len(flip_masks)),
                            True,
                        )


def _count_bit_cooccurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    cooccurrence = np.zeros((BITS, BITS), np.int64)
    for batch in batches:
        bits = _unpack_bits(batch["node"].to_numpy()).astype(float)
        cooccurrence += (bits.T @ bits).astype(np.int64)
    yield pa.record_batch(
        {"pair": np.arange(BITS * BITS), "count": cooccurrence.ravel()}
    )


def _fit_index(
    nodes_df: DataFrame, num_fingerprints: int, max_distance: int, num_partitions: int
) -> _PartitionIndex:
    """Build the index in two passes over the distinct fingerprints, collecting only fixed-size aggregates."""
    cooccurrence = np.zeros(BITS * BITS)
    for pair, count in (
        nodes_df.mapInArrow(_count_bit_cooccurrences, "pair long, count long")
        .groupBy("pair")
        .sum("count")
        .collect()
    ):
        cooccurrence[pair] = count / max(num_fingerprints, 1)
    cooccurrence = cooccurrence.reshape(BITS, BITS)
    covariance = cooccurrence - np.outer(
        cooccurrence.diagonal(), cooccurrence.diagonal()
    )
    stddev = np.sqrt(covariance.diagonal() + 1e-9)
    widths = [width for width, _ in _plan_even_partitions(num_partitions, max_distance)]
    groups = group_correlated_bits(covariance / np.outer(stddev, stddev), widths)

    blocks = [
        [
            tuple(block.tolist())
            for block in np.array_split(group, math.ceil(len(group) / _HISTOGRAM_BITS))
        ]
        for group in groups
    ]
    counts: dict[tuple[int, ...], dict[int, int]] = {
        block: {} for group in blocks for block in group
    }
    masked = F.array(
        *(
            F.col("node").bitwiseAND(int(_build_bit_mask(block).view(np.int64)))
            for block in counts
        )
    )
    counts_by_position = list(counts.values())
    for block, value, count in (
        nodes_df.select(F.posexplode(masked)).groupBy("pos", "col").count().collect()
    ):
        counts_by_position[block][value] = count
    histograms = [
        [_DistanceHistogram.of(block, counts[block], max_distance) for block in group]
        for group in blocks
    ]
    return _PartitionIndex(groups, histograms, num_fingerprints, max_distance)


def _verify(tile: pa.Table, max_distance: int) -> pa.Table:
    """Compare each probe with the entries in its bucket, and return only enough links to connect each component."""
    buckets, is_probe, side = (
        tile[name].to_numpy() for name in ("bucket", "probe", "side")
    )
    nodes, node_indices = np.unique(tile["node"].to_numpy(), return_inverse=True)
    roots = np.arange(len(nodes))
    for probe_side, entry_side in (
        (tiles.WHOLE, tiles.WHOLE),
        (tiles.LEFT, tiles.RIGHT),
        (tiles.RIGHT, tiles.LEFT),
    ):
        probes = np.flatnonzero(is_probe & (side == probe_side))
        entries = np.flatnonzero(~is_probe & (side == entry_side))
        entries = entries[np.argsort(buckets[entries])]
        starts = np.searchsorted(buckets[entries], buckets[probes])
        counts = (
            np.searchsorted(buckets[entries], buckets[probes], side="right") - starts
        )
        for start, stop in arrays.chunk_ranges(
            arrays.lengths_to_offsets(counts), _PAIRS_PER_BATCH
        ):
            left = node_indices[probes[start:stop]].repeat(counts[start:stop])
            right = node_indices[entries][
                arrays.expand_ranges(starts[start:stop], counts[start:stop])
            ]
            is_match = (left > right) & (
                np.bitwise_count((nodes[left] ^ nodes[right]).view(np.uint64))
                <= max_distance
            )
            roots = components.union_roots(roots, left[is_match], right[is_match])
    is_non_root = nodes != nodes[roots]
    return pa.table({"node": nodes[is_non_root], "root": nodes[roots][is_non_root]})


def link_fingerprints(
    workspace: Workspace,
    nodes_df: DataFrame,
    max_distance: int,
    num_partitions: int | None = None,
    rows_per_tile: int = MAX_ROWS_PER_TILE,
) -> DataFrame:
    """Return (``node``, ``root``) links with the same connectivity as all distinct pairs within ``max_distance`` bits.

    ``num_partitions`` and ``rows_per_tile`` only affect performance.
    """
    prepare(nodes_df.sparkSession)
    nodes_df = nodes_df.select("node")
    num_fingerprints = nodes_df.count()
    num_partitions = num_partitions or choose_partition_count(
        num_fingerprints, max_distance
    )
    index = _fit_index(nodes_df, num_fingerprints, max_distance, num_partitions)
    expected_rows = num_fingerprints * sum(
        1 + probes for _, probes in _plan_even_partitions(num_partitions, max_distance)
    )

    def expand_nodes(df: DataFrame) -> DataFrame:
        repartitioned_df = df.repartition(
            task_count(df.sparkSession, expected_rows, _PROBES_PER_TASK), "node"
        )
        return repartitioned_df.mapInArrow(
            partial(_PartitionIndex.entries_and_probes, index),
            "bucket long, node long, probe boolean",
        )

    def verify(tile: pa.Table) -> pa.Table:
        return _verify(tile, max_distance)

    return tiles.group_into_tiles(
        workspace, nodes_df, expand_nodes, expected_rows, rows_per_tile
    ).applyInArrow(verify, "node long, root long")


def _assign_components(
    workspace: Workspace, docs_df: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's id, text hash, fingerprint and component. Identical fingerprints share one graph node."""
    hashed_df = docs_df.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        fingerprint(shingle_words).alias("node"),
    )
    hashed_df = workspace.store(hashed_df)
    nodes_df = workspace.store(
        hashed_df.groupBy("node").agg(F.min("doc_id").alias("doc_id")),
        hashed_df.count(),
    )
    components_df = components.connected_components(
        workspace,
        nodes_df,
        link_fingerprints(workspace, nodes_df, max_distance),
        "doc_id",
    )
    return skew.skew_join(hashed_df, components_df.drop("doc_id"), ["node"])


def near_duplicate_groups(
    docs_df: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id``, the smallest id in its component.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, with no false negatives. Texts with
    no words have fingerprint zero and are linked as usual. Sharing an id does not link rows. Rows with a null id are
    linked too, and a component with only null ids has a null ``component_id``. Each text is hashed in one piece and
    needs about 30 times its size in task memory.
    """
    hex_fingerprint = F.lpad(F.lower(F.hex("node")), BITS // 4, "0").alias(
        "fingerprint"
    )
    with Workspace() as workspace:
        return checkpoint(
            _assign_components(workspace, docs_df, shingle_words, max_distance).select(
                "doc_id", hex_fingerprint, "component_id"
            )
        )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one unmodified row per near-duplicate group: the one with the smallest id, even if it is repeated.

    Texts are not shuffled unless the set of rows to drop is too large to broadcast.
    """
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_hash"
    )
    with Workspace() as workspace:
        components_df = _assign_components(
            workspace, docs_df, shingle_words, max_distance
        )
        counts_df = workspace.store(
            components_df.groupBy("root", "doc_id", "text_hash").count()
        )
        with_best_df = skew.skew_join(
            counts_df,
            counts_df.groupBy("root").agg(F.min(sort_key).alias("best")),
            ["root"],
        )
        duplicates_df = with_best_df.select(
            "doc_id", "text_hash", "count", (sort_key == F.col("best")).alias("stays")
        )
        duplicates_df = checkpoint(
            duplicates_df.filter(~F.col("stays") | (F.col("count") > 1))
        )

    def filter_docs(keys_df: DataFrame, how: str) -> DataFrame:
        same_id = F.col("row.doc_id").eqNullSafe(F.col("listed.doc_id"))
        same_text = F.xxhash64("row.text") == F.col("listed.text_hash")
        return docs_df.alias("row").join(
            broadcast_if_small(keys_df).alias("listed"), same_id & same_text, how
        )

    unique_df = filter_docs(duplicates_df, "left_anti")
    repeated_keys_df = duplicates_df.filter("stays")
    if repeated_keys_df.isEmpty():
        return unique_df
    return unique_df.union(
        filter_docs(repeated_keys_df, "left_semi").dropDuplicates(["doc_id", "text"])
    )
