"""Running aggregates that stay parallel regardless of group size.

A plain window function sorts each group in a single task. Here ``with_block`` first buckets the sort key
into blocks of roughly equal size. Each block is aggregated, the aggregate of all preceding blocks is
prepended to it as a carry-in row, and the window is then partitioned by group and block.
A window partition holds at most one block of rows, or one row per block.

In all functions ``order`` is a non-null integer column that is unique within a group.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbline.session import get_shuffle_partitions

BLOCK = "block"
MIN_BLOCK_ROWS = 10_000
MAX_BLOCK_ROWS = 10_000_000
SAMPLES_PER_BLOCK = 50

# Soft cap on the total sample size, and the minimum samples per block, which overrides the cap.
AMPLE_PROBES, MIN_PROBES_PER_BLOCK = 1_000_000, 8


def compute_range_bounds(
    df: DataFrame, order: Column, get_num_ranges: Callable[[int], int]
) -> list[int]:
    """Return ascending bounds on the integer ``order`` that split ``df`` into ranges of similar size.

    ``get_num_ranges`` maps a row count to the number of ranges. The bounds are estimated from a few
    random samples per range and only affect how work is distributed.
    """
    row_count = df.count()
    num_ranges = min(get_num_ranges(row_count), row_count)
    if num_ranges < 2:
        return []
    sample_size = max(
        min(SAMPLES_PER_BLOCK * num_ranges, AMPLE_PROBES),
        MIN_PROBES_PER_BLOCK * num_ranges,
    )
    sampled_df = df.sample(min(1.0, sample_size / row_count), seed=1)
    samples = sorted(
        value for (value,) in sampled_df.select(order).collect() if value is not None
    )
    return (
        sorted({samples[len(samples) * i // num_ranges] for i in range(1, num_ranges)})
        if samples
        else []
    )


def compute_block_bounds(df: DataFrame, order: Column) -> list[int]:
    """Return bounds for a few blocks per shuffle partition, adjusted to avoid very small or very large blocks."""
    target_blocks = 4 * get_shuffle_partitions(df.sparkSession)
    return compute_range_bounds(
        df,
        order,
        lambda count: max(
            min(target_blocks, count // MIN_BLOCK_ROWS), count // MAX_BLOCK_ROWS
        ),
    )


def with_block(
    df: DataFrame, order: str, bounds: Sequence[int] | None = None
) -> DataFrame:
    """Add ``BLOCK``, a zero-based block index that is non-decreasing in ``order``.

    Computing the bounds scans ``order``, so call this on the stored table before filtering or parsing it,
    or pass ``bounds`` precomputed from that table.
    """
    bounds = compute_block_bounds(df, F.col(order)) if bounds is None else bounds
    if not bounds:
        return df.withColumn(BLOCK, F.lit(0))
    splits = [-math.inf, *sorted({float(bound) for bound in bounds}), math.inf]
    bucketizer = Bucketizer(
        splits=splits, inputCol=order, outputCol=BLOCK, handleInvalid="keep"
    )
    return bucketizer.transform(df).withColumn(BLOCK, F.col(BLOCK).cast("int"))


def _with_prefix_aggregate(
    bucketed_df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: Column,
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Add ``_before``, the aggregate over a group's preceding rows, and ``_total``, over the whole group."""
    df = bucketed_df.withColumn("_value", value)
    block_window = Window.partitionBy(*keys).orderBy(BLOCK)
    preceding_blocks = block_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carry_in_df = (
        df.groupBy(*keys, BLOCK)
        .agg(agg_func("_value").alias("_part"))
        .select(
            *keys,
            BLOCK,
            agg_func("_part").over(preceding_blocks).alias("_value"),
            agg_func("_part").over(all_blocks).alias("_total"),
        )
    )
    preceding_rows = (
        Window.partitionBy(*keys, BLOCK)
        .orderBy(F.col(order).asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.unionByName(carry_in_df, allowMissingColumns=True)
        .withColumn("_before", agg_func("_value").over(preceding_rows))
        .withColumn("_total", F.max("_total").over(preceding_rows))
        .filter(F.col(order).isNotNull())
        .drop(BLOCK, "_value")
    )


def with_earlier_max(
    bucketed_df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order: str,
) -> DataFrame:
    """Add the maximum ``value`` over a group's preceding rows, or null if there is none."""
    return (
        _with_prefix_aggregate(bucketed_df, keys, order, value, F.max)
        .withColumnRenamed("_before", output_col)
        .drop("_total")
    )


def with_running_sum(
    bucketed_df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order: str,
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each group, including the current row."""
    prefix_df = _with_prefix_aggregate(bucketed_df, keys, order, value, F.sum)
    return prefix_df.withColumn(
        output_col, F.coalesce("_before", F.lit(0)) + value
    ).drop("_before", "_total")


def with_rank(bucketed_df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Add ``rank``, the one-based row number within each group, and ``group_size``."""
    return (
        _with_prefix_aggregate(bucketed_df, keys, order, F.lit(1).cast("long"), F.sum)
        .withColumns(
            {"rank": F.coalesce("_before", F.lit(0)) + 1, "group_size": F.col("_total")}
        )
        .drop("_before", "_total")
    )
