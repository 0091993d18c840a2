"""Balanced label propagation: move documents to their neighbours' shards, subject to quotas.

Each round uses one join to gather the neighbours of all documents. A document targets the shard with most of its
neighbours, minus a penalty for that shard's load. Shards accept moves up to their free capacity, and full shards swap
equal amounts, in pairs or cycles. A document may move at a small loss to free capacity for one with a larger gain. Only
aggregates per shard pair are collected to the driver.

The same join propagates the minimum id seen by each document. Documents with the same minimum form a component (the
``party`` column), which is closed once no member has an outside neighbour. A closed component can move to any shard as
a unit without cutting an edge.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from curbline.llm import quotas, shard_rooms, skew
from curbline.llm.arrays import long_array
from curbline.llm.runtime import Workspace

# Early stopping: treat propagation as converged after this many rounds without a smaller edge cut.
PATIENCE = 4

# These sum to less than one edge, so they only break ties between shards with the same neighbour count.
_LOAD_PENALTY, _JITTER = 0.8, 0.1
_GAIN_BITS = 3
_MAX_GAIN = 2 ** (_GAIN_BITS - 1)


@dataclass(frozen=True)
class RoundStats:
    """Metrics between rounds: the total weight of cut edges and the number of documents that would gain by moving."""

    cut_links: int
    waiting: int


def _evaluate_moves(
    assignments: DataFrame, edges: DataFrame, hot_keys: list[int], loads: list[int]
) -> DataFrame:
    """Compute each document's best other shard (``target``), edge weight ``gain`` and move eligibility (``on_turn``).

    To stop two neighbours from swapping shards, one endpoint of each edge takes priority: a ``steady`` one over an
    unsteady one, with ties broken by a per-round hash. A document is eligible if the neighbour has priority on at least
    half of its edge weight to the target shard.
    """
    weight, steady = F.col("weight"), F.col("steady")
    dst_wins_tie = F.xxhash64("round", "dst") > F.xxhash64("round", "src")
    neighbours = assignments.select(
        F.col("doc_id").alias("dst"), "shard", "party", "steady", "round"
    )
    votes = skew.skew_join(edges, neighbours, ["dst"], hot=hot_keys).select(
        F.col("src").alias("doc_id"),
        "shard",
        "party",
        weight,
        F.when(steady & dst_wins_tie, weight).alias("leads_steady"),
        F.when(steady | dst_wins_tie, weight).alias("leads_unsteady"),
    )
    self_votes = assignments.withColumns(
        {"own_party": F.col("party"), "home": F.col("shard"), "weight": F.lit(0)}
    )
    passthrough_aggs = [
        F.max(name).alias(name)
        for name in ("size", "steady", "own_party", "home", "round")
    ]
    shard_votes = (
        votes.unionByName(self_votes, allowMissingColumns=True)
        .groupBy("doc_id", "shard")
        .agg(
            *passthrough_aggs,
            *(
                F.sum(name).alias(name)
                for name in ("weight", "leads_steady", "leads_unsteady")
            ),
            F.min("party").alias("lowest"),
            F.max("party").alias("highest"),
        )
    )
    penalty = _LOAD_PENALTY * long_array(loads)[F.col("shard")] / max(*loads, 1)
    score = weight - penalty + _JITTER * F.xxhash64("lowest", "shard") / 2.0**64
    is_current_shard = F.col("home").isNotNull()
    best = F.max(
        F.when(
            ~is_current_shard,
            F.struct(score, "shard", "weight", "leads_steady", "leads_unsteady"),
        )
    )
    doc_votes = shard_votes.groupBy("doc_id").agg(
        *passthrough_aggs,
        best.alias("best"),
        F.sum(weight).alias("degree"),
        F.max(F.when(is_current_shard, weight)).alias("held"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    )
    priority_weight = F.when(steady, F.col("best.leads_steady")).otherwise(
        F.col("best.leads_unsteady")
    )
    return doc_votes.filter(is_current_shard).select(
        "doc_id",
        "size",
        "degree",
        "held",
        "lowest",
        "round",
        F.col("home").alias("shard"),
        F.col("own_party").alias("party"),
        (F.col("lowest") == F.col("highest")).alias("closed"),
        F.col("best.shard").alias("target"),
        (F.col("best.weight") - F.col("held")).alias("gain"),
        (2 * F.coalesce(priority_weight, F.lit(0)) >= F.col("best.weight")).alias(
            "on_turn"
        ),
    )


def _is_move_candidate() -> Column:
    """Return whether a move has a positive gain or would free capacity at a small loss."""
    return (F.col("gain") > 0) | (F.col("gain") > -_MAX_GAIN) & (F.col("size") > 0)


def _gain_class() -> Column:
    return F.least("gain", F.lit(_MAX_GAIN))


def _apply_moves(moves: DataFrame, limits: quotas.Moves, n_shards: int) -> DataFrame:
    """Apply eligible moves up to the quotas, highest gain first. Deferred moves with a gain set ``steady`` to false."""
    gain = F.coalesce("gain", F.lit(-_MAX_GAIN))
    shard = F.col("shard")
    target = F.col("target")
    quota = long_array(
        [limits.get(divmod(i, n_shards), 0) for i in range(n_shards**2)]
    )[shard * n_shards + target]
    is_eligible = F.coalesce(F.col("on_turn") & _is_move_candidate(), F.lit(False))
    order = shard_rooms.rank(
        "round",
        "doc_id",
        "shard",
        priority=_MAX_GAIN - _gain_class(),
        priority_bits=_GAIN_BITS,
    )
    queued = shard_rooms.with_prefix_sum(
        moves.filter(is_eligible), ["shard", "target"], order, F.col("size")
    )
    within_quota = F.col("before") + F.col("size") <= quota
    state_cols = (
        "doc_id",
        "size",
        F.col("lowest").alias("party"),
        (F.col("round") + 1).alias("round"),
    )
    moved = queued.select(
        *state_cols,
        F.when(within_quota, target).otherwise(shard),
        within_quota | (gain <= 0),
    )
    return (
        moves.filter(~is_eligible)
        .select(*state_cols, shard, (gain <= 0).alias("steady"))
        .union(moved)
    )


def _build_queues(requests: list[Row], column: str) -> quotas.Queues:
    queues = defaultdict(dict)
    for row in requests:
        queues[row.wish.shard, row.wish.target][row.wish.gain] = row[column]
    return queues


def _is_trivially_partitionable(moves: DataFrame, capacity: int) -> bool:
    """Check that each component fits in a shard or is a star, which cuts one edge per node outside its hub's shard."""
    is_nontrivial = (F.sum("size") > capacity) & (F.count_if(F.col("degree") > 1) > 1)
    return (
        moves.groupBy("party")
        .agg(is_nontrivial.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )


def propagate_labels(
    workspace: Workspace,
    nodes: DataFrame,
    edges: DataFrame,
    n_shards: int,
    capacity: int,
    max_rounds: int,
) -> tuple[DataFrame, list[RoundStats], bool]:
    """Distribute ``nodes`` evenly across shards, then run label propagation for up to ``max_rounds``.

    ``nodes`` has ``doc_id``, ``size`` and ``steady``, and ``edges`` has ``src``, ``dst`` and ``weight`` in both
    directions. Return the last move evaluation, the stats of every round and a convergence flag. Convergence requires
    all components to be closed, plus one of the following: each fits in a shard or is a star, no quota allows a move
    with a positive gain, or the edge cut has not improved for :data:`PATIENCE` rounds.
    """
    count, total = nodes.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    initial = shard_rooms.distribute_rows(
        nodes, shard_rooms.rank("doc_id"), shard_rooms.water_fill([0] * n_shards, total)
    )
    assignments = workspace.store(
        initial.withColumns({"party": F.col("doc_id"), "round": F.lit(0)}), count
    )
    hot_keys = skew.find_hot_keys(edges, ["dst"])
    history = []
    move_key = F.when(
        _is_move_candidate(), F.struct("shard", "target", _gain_class().alias("gain"))
    ).alias("wish")
    aggregations = (
        F.count_if(F.col("gain") > 0).alias("waiting"),
        F.sum("size").alias("size"),
        F.min("size").alias("smallest"),
        F.sum(F.col("size") * F.col("on_turn").cast("int")).alias("on_turn"),
        F.sum(F.col("degree") - F.col("held")).alias("cut_ends"),
        F.bool_and("closed").alias("closed"),
    )
    while True:
        loads = shard_rooms.shard_loads(assignments, n_shards)
        moves = workspace.store(
            _evaluate_moves(assignments, edges, hot_keys, loads),
            count,
            replacing=assignments,
        )
        totals = moves.groupBy(move_key).agg(*aggregations).collect()
        history.append(
            RoundStats(
                sum(row.cut_ends for row in totals) // 2,
                sum(row.waiting for row in totals),
            )
        )
        requests, cuts = [row for row in totals if row.wish], [
            stats.cut_links for stats in history
        ]
        gain_limits = quotas.plan_moves(
            _build_queues(requests, "size"), loads, capacity, min_gain=1
        )
        stalled = (
            all(gain_limits[row.wish[:2]] < row.smallest for row in requests)
            or min(cuts) in cuts[:-PATIENCE]
        )
        converged = all(row.closed for row in totals) and (
            stalled or _is_trivially_partitionable(moves, capacity)
        )
        if converged or len(history) > max_rounds:
            return moves, history, converged
        limits = quotas.plan_moves(
            _build_queues(requests, "on_turn"), loads, capacity, min_gain=0
        )
        assignments = workspace.store(
            _apply_moves(moves, limits, n_shards), count, replacing=moves
        )
