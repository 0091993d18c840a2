"""Compute byte quotas for moves between shards so that no shard grows beyond its capacity."""

from __future__ import annotations

import math
from collections import Counter

# Moves maps (source, target) shard pairs to bytes. Queues further breaks those bytes down by the gain of the move.
Moves = dict[tuple[int, int], int]
Queues = dict[tuple[int, int], dict[int, int]]


def _balanced_exchanges(demand: Moves, num_shards: int) -> Counter:
    """Return the demand that leaves shard loads unchanged, matching pairwise swaps first and then longer cycles."""
    exchanged = Counter(
        {pair: min(size, demand.get(pair[::-1], 0)) for pair, size in demand.items()}
    )
    targets: list[list[int]] = [[] for _ in range(num_shards)]
    for source, target in sorted(demand):
        targets[source].append(target)
    for start in range(num_shards):
        path = [start]
        while targets[start]:
            source = path[-1]
            if not targets[source]:
                path.pop()
            elif (
                exchanged[source, target := targets[source][-1]]
                == demand[source, target]
                or not targets[target]
            ):
                targets[source].pop()
            elif target in path:
                cycle = path[path.index(target) :]
                edges = list(zip(cycle, [*cycle[1:], target]))
                exchanged.update(
                    dict.fromkeys(
                        edges, min(demand[edge] - exchanged[edge] for edge in edges)
                    )
                )
                del path[path.index(target) + 1 :]
            else:
                path.append(target)
    return exchanged


def compute_quotas(demand: Moves, loads: list[int], capacity: int) -> Moves:
    """Grant balanced exchanges, then split each target's free capacity proportionally over the remaining demand."""
    exchanged = _balanced_exchanges(demand, len(loads))
    unmet_demand = [0] * len(loads)
    for pair, size in demand.items():
        unmet_demand[pair[1]] += size - exchanged[pair]
    granted = [
        min(requested, max(capacity - load, 0))
        for requested, load in zip(unmet_demand, loads)
    ]
    return {
        pair: exchanged[pair]
        + (size - exchanged[pair]) * granted[pair[1]] // max(unmet_demand[pair[1]], 1)
        for pair, size in demand.items()
    }


def _best_remaining_gain(
    queue: dict[int, int], granted_bytes: int
) -> tuple[float, int]:
    """Return the highest gain left after consuming ``granted_bytes``, and the bytes available at that gain."""
    for gain, size in sorted(queue.items(), reverse=True):
        if granted_bytes < size:
            return gain, size - granted_bytes
        granted_bytes -= size
    return -math.inf, 0


def plan_moves(queues: Queues, loads: list[int], capacity: int, min_gain: int) -> Moves:
    """Apply :func:`compute_quotas` to positive-gain moves, then add swaps whose combined gain reaches ``min_gain``."""
    demand = {
        pair: sum(size for gain, size in queue.items() if gain > 0)
        for pair, queue in queues.items()
    }
    quotas = Counter(compute_quotas(demand, loads, capacity))
    for pair in queues:
        swap = pair, pair[::-1]
        while True:
            gains, sizes = zip(
                *(
                    _best_remaining_gain(queues.get(move, {}), quotas[move])
                    for move in swap
                )
            )
            if sum(gains) < min_gain:
                break
            quotas.update(dict.fromkeys(swap, min(sizes)))
    return quotas
