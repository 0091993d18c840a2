"""Pack rows by ``size`` into the free capacity of shards, without sorting a whole shard in one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbline.llm.arrays import long_array
from curbline.session import get_shuffle_partitions

_RANK_BITS = 62
_SPARE_BLOCK_BITS = 4


def rank(
    *columns: str | Column, priority: Column | None = None, priority_bits: int = 0
) -> Column:
    """Build a pseudo-random sort key by hashing ``columns``, with an optional ``priority`` in the top bits."""
    hashed = F.shiftrightunsigned(F.xxhash64(*columns), 64 - _RANK_BITS + priority_bits)
    return (
        hashed
        if priority is None
        else F.shiftleft(priority.cast("long"), _RANK_BITS - priority_bits) + hashed
    )


def with_prefix_sum(
    df: DataFrame, keys: list[str], sort_key: Column, value: Column
) -> DataFrame:
    """Add ``before``, the sum of ``value`` over the rows with the same keys and a lower :func:`rank`.

    The top bits of the rank split each key into roughly one block per shuffle partition, so no task sorts a whole key.
    More blocks are used when there are no keys, because most rows may share one priority.
    """
    block_bits = get_shuffle_partitions(df.sparkSession).bit_length() + (
        0 if keys else _SPARE_BLOCK_BITS
    )
    ranked_df = df.withColumns({"rank": sort_key, "value": value}).withColumn(
        "block", F.shiftright("rank", _RANK_BITS - block_bits)
    )

    def exclusive_sum(partition_cols: list[str], order_col: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("value").over(window) - F.col("value")

    totals_df = ranked_df.groupBy(*keys, "block").agg(F.sum("value").alias("value"))
    offsets_df = totals_df.select(
        *keys, "block", exclusive_sum(keys, "block").alias("offset")
    )
    sums_df = ranked_df.withColumn(
        "within", exclusive_sum([*keys, "block"], "rank")
    ).join(offsets_df, [*keys, "block"])
    return sums_df.select(
        *df.columns, (F.col("offset") + F.col("within")).alias("before")
    )


def shard_loads(assigned_df: DataFrame, num_shards: int) -> list[int]:
    """Return the total ``size`` of each ``shard``."""
    totals = dict(assigned_df.groupBy("shard").agg(F.sum("size")).collect())
    return [totals.get(shard, 0) for shard in range(num_shards)]


def water_fill(loads: list[int], amount: int) -> list[int]:
    """Allocate ``amount`` by water-filling, raising the lowest loads to a common level."""
    level = min(
        (amount + prefix_sum) / count
        for count, prefix_sum in enumerate(accumulate(sorted(loads)), 1)
    )
    return [max(0, round(level - load)) for load in loads]


def _shard_at(position: Column, free_bytes: list[int]) -> Column:
    """Return the shard whose range in the cumulative ``free_bytes`` contains ``position``."""
    ends = list(accumulate(free_bytes))
    return F.size(
        F.filter(
            long_array([end for end in ends if end < ends[-1]]),
            lambda end: end <= position,
        )
    )


def distribute_rows(
    df: DataFrame, sort_key: Column, free_bytes: list[int]
) -> DataFrame:
    """Compute cumulative row offsets and assign each row the ``shard`` whose range contains its midpoint."""
    offsets_df = with_prefix_sum(df, [], sort_key, F.col("size"))
    return offsets_df.withColumn(
        "shard", _shard_at(F.col("before") + F.col("size") / 2, free_bytes)
    ).drop("before")


def reassign_overflow(
    df: DataFrame, sort_key: Column, used_bytes: list[int], capacity: int
) -> DataFrame:
    """Keep rows that fit in their ``shard`` on top of ``used_bytes``, and move the rest to the least loaded shards."""
    free_bytes = [max(capacity - load, 0) for load in used_bytes]
    requested_bytes = shard_loads(df, len(used_bytes))
    overflow = [max(size - free, 0) for size, free in zip(requested_bytes, free_bytes)]
    if not any(overflow):
        return df
    retained_bytes = [
        load + size - excess
        for load, size, excess in zip(used_bytes, requested_bytes, overflow)
    ]
    quotas = water_fill(retained_bytes, max(sum(overflow), len(used_bytes)))
    shard, size = F.col("shard"), F.col("size")
    overrun = F.col("before") + size - long_array(free_bytes)[shard]
    position = long_array([0, *accumulate(overflow)])[shard] + F.greatest(
        overrun - size / 2, F.lit(0)
    )
    offsets_df = with_prefix_sum(df, ["shard"], sort_key, size)
    return offsets_df.withColumn(
        "shard", F.when(overrun > 0, _shard_at(position, quotas)).otherwise(shard)
    ).drop("before")


def assign_greedily(
    sizes: Sequence[int], preferences: Sequence[int | None], free_bytes: Sequence[int]
) -> list[int | None]:
    """Assign each item in order to its preferred shard, falling back to the emptiest, or ``None`` if it cannot fit."""
    free_bytes, assignments = list(free_bytes), []
    for size, preferred in zip(sizes, preferences):
        shard = (
            preferred
            if preferred is not None and free_bytes[preferred] >= size
            else free_bytes.index(max(free_bytes))
        )
        assignments.append(shard if free_bytes[shard] >= size else None)
        free_bytes[shard] -= size if free_bytes[shard] >= size else 0
    return assignments
