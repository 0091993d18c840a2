"""Packs documents into training sequences with a grouping genetic algorithm.

Chunks are hash-partitioned into pools of bounded size. Each pool is evolved on several islands, which are separate
Spark groups, and between epochs a shuffle migrates each island's best packing to the next island. A packing is an array
with the bin index of each chunk in the pool, ordered by descending chunk length.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbline.llm import arrays, tokens
from curbline.llm.runtime import ROWS_PER_FILE, checkpoint, repartition_and_group
from curbline.sources import files

CAPACITY = 2048

_DISPLACED = -1
_INJECTED_BINS, _DISSOLVED_BINS = 3, 3
_ISLAND_SCHEMA = "pool long, island int, lengths array<int>, bins array<int>, n_bins int, evenness long"


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    eos_id: int = 0,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenise each full text, append ``eos_id``, and split it into chunks only if it exceeds ``capacity``.

    The first chunk holds the remainder, so all others are full. Each chunk has ``doc_id``, its index ``piece``, its
    ``start`` offset in the document, its ``length``, and ``ids_crc32``, the checksum of its ``ids`` as little-endian
    unsigned 32-bit integers. Set ``with_ids=False`` to omit ``ids`` when only a packing plan is needed.

    Every row is treated as a document, including duplicates and rows with a null id. A null text yields only
    ``eos_id``. A task needs about thirty times a text's size in memory.
    """
    tokenizer_broadcast = tokens.broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(tokenizer_broadcast.value)
        for batch in batches:
            for first_row, data, offsets in arrays.iter_text_chunks(batch["text"]):
                ids, id_offsets = encoder.encode(data, offsets, eos_id)
                counts = -(-np.diff(id_offsets) // capacity)
                doc_idx = arrays.row_indices(arrays.lengths_to_offsets(counts))
                chunk_idx = arrays.expand_ranges(np.zeros_like(counts), counts)
                chunk_offsets = np.append(
                    0,
                    id_offsets[doc_idx + 1]
                    - (counts[doc_idx] - 1 - chunk_idx) * capacity,
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(first_row + doc_idx),
                        "piece": chunk_idx.astype(np.int32),
                        "start": chunk_offsets[:-1] - id_offsets[doc_idx],
                        "length": np.diff(chunk_offsets),
                        "ids_crc32": [
                            zlib.crc32(chunk)
                            for chunk in np.split(ids, chunk_offsets[1:-1])
                        ],
                    }
                    | (
                        {"ids": arrays.to_binary(ids, chunk_offsets).cast(pa.binary())}
                        if with_ids
                        else {}
                    )
                )

    fields = "piece int, start long, length long, ids_crc32 long" + (
        ", ids binary" if with_ids else ""
    )
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(fields)])
    return docs.select("doc_id", arrays.clean_text().alias("text")).mapInArrow(
        chunk_batches, schema
    )


@dataclass(frozen=True)
class Pool:
    """Genetic operators for one pool of chunks. ``lengths`` must be sorted in descending order."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def fills(self, bins: np.ndarray) -> np.ndarray:
        return np.bincount(bins + 1, self.lengths)[1:].astype(np.int64)

    def cost(self, bins: np.ndarray) -> tuple[int, int]:
        """Return a sort key favouring fewer bins, then uneven loads, as a nearly empty bin is easier to eliminate."""
        loads = self.fills(bins)
        return len(loads), -int(loads @ loads)

    def best_fit(self, bins: np.ndarray, disorder: float = 0.0) -> np.ndarray:
        """Assign each displaced chunk to the fullest bin it fits in, and renumber the bins.

        Chunks are processed longest first, with each sort key reduced by a random fraction of up to ``disorder``.
        Without this jitter, chunks from removed bins would mostly form the same bins again.
        """
        bins, loads = bins.copy(), self.fills(bins)
        open_ids = np.flatnonzero((loads > 0) & (loads < self.capacity))
        open_bins = sorted(
            zip((self.capacity - loads[open_ids]).tolist(), open_ids.tolist())
        )
        next_bin = len(loads)
        displaced = np.flatnonzero(bins == _DISPLACED)
        jittered_lengths = self.lengths[displaced] * (
            1 - disorder * self.random.random(len(displaced))
        )
        displaced = displaced[np.argsort(-jittered_lengths, kind="stable")]
        for chunk_idx, length in zip(
            displaced.tolist(), self.lengths[displaced].tolist()
        ):
            if (position := bisect_left(open_bins, (length,))) < len(open_bins):
                space, bin_id = open_bins.pop(position)
            else:
                space = self.capacity
                bin_id = next_bin
                next_bin = next_bin + 1
            bins[chunk_idx] = bin_id
            if space > length:
                insort(open_bins, (space - length, bin_id))
        return (np.cumsum(np.bincount(bins) > 0) - 1)[bins].astype(np.int32)

    def tight_fit(self) -> np.ndarray:
        """Build an initial packing that starts each bin with the longest remaining chunk.

        Where possible, the bin is then completed with one or two chunks that fill it exactly.
        """
        remaining = np.bincount(self.lengths, minlength=self.capacity + 1)
        next_by_length = np.searchsorted(-self.lengths, -np.arange(self.capacity + 1))
        bins = np.empty(len(self.lengths), np.int32)
        bin_id = -1
        space = 0
        for _ in range(len(bins)):
            if not (feasible := np.flatnonzero(remaining[: space + 1])).size:
                bin_id = bin_id + 1
                space = self.capacity
                feasible = np.flatnonzero(remaining)[-1:]
            elif (
                feasible[-1] < space
                and (
                    pairs := feasible[
                        remaining[space - feasible] > (2 * feasible == space)
                    ]
                ).size
            ):
                feasible = pairs[: len(pairs) // 2 + 1 + self.random.integers(2)]
            length = feasible[-1]
            bins[next_by_length[length]] = bin_id
            next_by_length[length] += 1
            remaining[length] -= 1
            space -= length
        return bins

    def child(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Create a child by crossover, injecting well-filled donor bins that hold chunks from emptier receiver bins.

        Receiver bins that contain an injected chunk are removed, and mutation also removes a few of the emptiest.
        The displaced chunks are reinserted with :meth:`best_fit`.
        """
        loads = self.fills(receiver)
        donor_loads = self.fills(donor)
        fuller = np.unique(
            donor[
                (donor_loads[donor] >= np.median(donor_loads))
                & (donor_loads[donor] > loads[receiver])
            ]
        )
        is_injected = np.isin(donor, self.random.permutation(fuller)[:_INJECTED_BINS])
        emptiest = np.argsort((loads - self.capacity) * self.random.random(len(loads)))[
            :_DISSOLVED_BINS
        ]
        bins = np.where(
            np.isin(receiver, np.append(receiver[is_injected], emptiest)),
            _DISPLACED,
            receiver,
        )
        bins[is_injected] = len(loads) + donor[is_injected]
        return self.best_fit(bins, disorder=self.random.random())

    def evolve(
        self, population: list[np.ndarray], size: int, n_children: int
    ) -> list[np.ndarray]:
        """Evolve the population and return the ``size`` best packings, best first. Stop early at the lower bound."""
        if not population:
            initial_packings = [
                self.best_fit(np.full(len(self.lengths), _DISPLACED)),
                self.tight_fit(),
            ]
            population = [initial_packings[i % 2] for i in range(size)]
        lower_bound = max(
            math.ceil(self.lengths.sum() / self.capacity),
            np.sum(2 * self.lengths > self.capacity),
        )
        ranked = sorted((self.cost(bins), bins.tobytes()) for bins in population)
        for _ in range(n_children):
            if ranked[0][0][0] == lower_bound:
                break
            parents = self.random.integers(len(ranked), size=2)
            bins = self.child(
                *(np.frombuffer(ranked[parent][1], np.int32) for parent in parents)
            )
            ranked[parents[0]] = min(
                ranked[parents[0]], (self.cost(bins), bins.tobytes())
            )
            ranked.sort()
        return [
            np.frombuffer(packing_bytes, np.int32) for _, packing_bytes in ranked[:size]
        ]


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. The cost per pool is independent of corpus size."""

    pool_pieces: int = 4096
    islands: int = 3
    population: int = 4
    epochs: int = 2
    children: int = 60
    seed: int = 0

    def epoch(
        self, population_df: DataFrame, capacity: int, epoch_idx: int
    ) -> DataFrame:
        """Evolve each island and copy its best packing to the next. Only one row per island stores ``lengths``."""

        def evolve_island(group: pa.Table) -> pa.Table:
            pool_id = group["pool"][0].as_py()
            island_id = group["island"][0].as_py()
            lengths = group["lengths"].drop_null()[0].values.to_numpy()
            pool = Pool(
                lengths,
                capacity,
                np.random.default_rng([self.seed, pool_id, island_id, epoch_idx]),
            )
            population = [bins.values.to_numpy() for bins in group["bins"].drop_null()]
            survivors = pool.evolve(population, self.population, self.children)
            packings = [*survivors, survivors[0]]
            n_bins, evenness = zip(*map(pool.cost, packings))
            return pa.table(
                {
                    "pool": [pool_id] * len(packings),
                    "island": pa.array(
                        [island_id] * len(survivors) + [(island_id + 1) % self.islands],
                        pa.int32(),
                    ),
                    "lengths": [lengths] + [None] * len(survivors),
                    "bins": packings,
                    "n_bins": pa.array(n_bins, pa.int32()),
                    "evenness": evenness,
                }
            )

        return repartition_and_group(population_df, "pool", "island").applyInArrow(
            evolve_island, _ISLAND_SCHEMA
        )


def pack(
    chunks: DataFrame,
    capacity: int = CAPACITY,
    config: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Assign each row of ``chunks`` a ``sequence_id`` and an ``offset`` within that sequence.

    Existing columns with these names are replaced. The job fails unless every ``length`` is between 1 and ``capacity``.
    The search uses only lengths and skips full chunks, which each form a sequence of their own.

    Pool assignment and tie-breaking depend on row positions within partitions, so reordering or repartitioning the
    input changes which chunks are packed together. The number of sequences stays about the same.
    """
    passthrough_cols = [
        name for name in chunks.columns if name not in ("sequence_id", "offset")
    ]
    error = F.raise_error(f"the length of a piece must lie from 1 to {capacity}")
    keyed_df = chunks.select(
        F.struct(*(chunks[f"`{name}`"] for name in passthrough_cols)).alias("piece"),
        F.when(F.col("length").between(1, capacity), F.col("length"))
        .otherwise(error)
        .cast("int")
        .alias("length"),
        F.monotonically_increasing_id().alias("key"),
    )
    keyed_df = files.checkpoint(keyed_df)
    full_df = keyed_df.filter(F.col("length") == capacity)
    partial_df = keyed_df.filter(F.col("length") < capacity)
    n_pools = max(1, math.ceil(partial_df.count() / config.pool_pieces))
    longest_first = F.sort_array(F.collect_list(F.struct("length", "key")), asc=False)
    pools = partial_df.groupBy(
        F.pmod(F.xxhash64("key"), F.lit(n_pools)).alias("pool")
    ).agg(longest_first.alias("held"))
    pools = checkpoint(pools, math.ceil(ROWS_PER_FILE / config.pool_pieces))

    population_df = pools.select(
        "pool",
        F.explode(F.sequence(F.lit(0), F.lit(config.islands - 1))).alias("island"),
        F.col("held.length").alias("lengths"),
        F.lit(None).cast("array<int>").alias("bins"),
    )
    for epoch_idx in range(config.epochs):
        population_df = config.epoch(population_df, capacity, epoch_idx)
    best_df = population_df.groupBy("pool").agg(
        F.min(F.struct("n_bins", "evenness", "bins"))["bins"].alias("bins")
    )

    binned_df = pools.join(best_df, "pool").select(
        "pool", F.inline(F.arrays_zip("held", "bins"))
    )
    preceding = (
        Window.partitionBy("pool", "bins")
        .orderBy(F.desc("held"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assignments = binned_df.select(
        F.col("held.key").alias("key"),
        (F.col("bins").cast("long") * n_pools + F.col("pool")).alias("number"),
        F.coalesce(F.sum("held.length").over(preceding), F.lit(0)).alias("offset"),
    )
    packed = partial_df.join(assignments, "key").select(
        "piece.*", (2 * F.col("number")).alias("sequence_id"), "offset"
    )
    return packed.union(full_df.select("piece.*", 2 * F.col("key") + 1, F.lit(0)))


def sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, with the ``doc_ids`` and ``offsets`` needed for an attention mask."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("held"))
        .select(
            "sequence_id",
            F.aggregate(
                "held.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("held.doc_id").alias("doc_ids"),
            F.col("held.offset").alias("offsets"),
        )
    )
