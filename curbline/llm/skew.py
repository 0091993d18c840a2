"""Skew-aware joins and rankings, for data where one key may hold a large share of all rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbline.session import get_shuffle_partitions

MIN_HOT_ROWS = 500

_HOT_KEYS_PER_PARTITION = 2
_FAN_IN = 64


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of keys that would fill half a shuffle partition. There are at most two per partition."""
    threshold = max(
        df.count()
        / (_HOT_KEYS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)),
        MIN_HOT_ROWS,
    )
    return [
        key
        for key, _ in df.groupBy(F.xxhash64(*keys))
        .count()
        .filter(F.col("count") > threshold)
        .collect()
    ]


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: list[int] | None = None,
) -> DataFrame:
    """Inner or left join ``df`` to ``lookup_df``, which must have unique join keys of matching types.

    Hot keys use a broadcast join against their few lookup rows, so their rows are not shuffled. This works regardless
    of downstream operations and without adaptive query execution. Both inputs are read more than once and should be
    materialised. When joining the same ``df`` repeatedly, pass the result of :func:`find_hot_keys` as ``hot``.
    """
    keys, hot = list(keys), find_hot_keys(df, keys) if hot is None else hot
    if not hot:
        return df.join(lookup_df, keys, how)
    is_hot = F.xxhash64(*keys).isin(hot)
    hot_joined_df = df.filter(is_hot).join(
        F.broadcast(lookup_df.filter(is_hot)), keys, how
    )
    return df.filter(~is_hot).join(lookup_df, keys, how).union(hot_joined_df)


def smallest_per_key(df: DataFrame, key: str, value: str, limit: int) -> DataFrame:
    """Return the ``limit`` smallest values per ``key`` with a 1-based ``rank``. Values must be distinct within a key.

    Values are first ranked within salted groups. The partial results are then merged by tree aggregation, with a
    fan-in of at most 64.
    """
    salt_counts = [get_shuffle_partitions(df.sparkSession)]
    while salt_counts[-1] > _FAN_IN:
        salt_counts.append(math.ceil(salt_counts[-1] / _FAN_IN))
    df = df.select(
        key, value, F.pmod(F.xxhash64(value), F.lit(salt_counts[0])).alias("salt")
    )
    rank = F.row_number().over(Window.partitionBy(key, "salt").orderBy(value))
    top_k_df = (
        df.withColumn("rank", rank)
        .filter(F.col("rank") <= limit)
        .withColumn(value, F.array(value))
    )
    for num_salts in [*salt_counts[1:], 1]:
        smallest = F.slice(F.sort_array(F.flatten(F.collect_list(value))), 1, limit)
        top_k_df = top_k_df.groupBy(key, (F.col("salt") % num_salts).alias("salt")).agg(
            smallest.alias(value)
        )
    return top_k_df.select(key, F.posexplode(value).alias("rank", value)).withColumn(
        "rank", F.col("rank") + 1
    )
