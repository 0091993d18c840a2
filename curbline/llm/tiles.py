"""Splits hash buckets into tiles for pairwise comparison, so task size stays bounded however large a bucket is."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from curbline.llm.runtime import Workspace, repartition_and_group
from curbline.operators.lookup import broadcast_if_small

WHOLE, LEFT, RIGHT = range(3)

# At this sample size, a cell of twice the size limit is almost always detected as oversized.
_SAMPLED_ROWS_PER_TILE = 128


def group_into_tiles(
    workspace: Workspace,
    nodes: DataFrame,
    expand: Callable[[DataFrame], DataFrame],
    expected_rows: int,
    max_rows: int,
) -> GroupedData:
    """Group the rows that ``expand`` generates per ``node``, so each pair in a ``bucket`` is compared exactly once.

    Buckets are hashed into cells of about half of ``max_rows``. An oversized cell is split into parts by ``node``, giving
    one group per part and one per pair of parts. The ``side`` column is ``WHOLE`` where a group's rows are compared with
    each other. Otherwise, ``LEFT`` rows are compared with ``RIGHT`` rows.

    The full expansion runs only once, because oversized cells are detected from a sample of the nodes. Sampling affects
    group sizes but never which rows are compared.
    """
    num_cells = max(1, math.ceil(2 * expected_rows / max_rows))
    cell = F.pmod(F.xxhash64("bucket"), F.lit(num_cells)).alias("cell")
    sample_interval = max(1, max_rows // _SAMPLED_ROWS_PER_TILE)
    sample_df = expand(
        nodes.filter(F.xxhash64(F.lit("sample"), "node") % sample_interval == 0)
    )
    cell_sizes_df = sample_df.groupBy(cell).agg(
        F.ceil(F.count("*") * sample_interval / max_rows).alias("parts")
    )
    oversized_cells_df = workspace.store(
        cell_sizes_df.filter(F.col("parts") > 1), num_cells
    )

    expanded_df = expand(nodes).select("*", cell)
    num_parts = F.coalesce("parts", F.lit(1))
    part = F.col("part")
    other_part = F.col("other")
    replicated_df = (
        expanded_df.join(broadcast_if_small(oversized_cells_df), "cell", "left")
        .withColumn("part", F.pmod(F.xxhash64("node"), num_parts))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_parts - 1)))
    )
    tiled_df = replicated_df.select(
        *expanded_df.columns,
        F.least(part, other_part).alias("low"),
        F.greatest(part, other_part).alias("high"),
        F.when(part == other_part, WHOLE)
        .when(part < other_part, LEFT)
        .otherwise(RIGHT)
        .cast("byte")
        .alias("side"),
    )
    return repartition_and_group(tiled_df, "cell", "low", "high")
