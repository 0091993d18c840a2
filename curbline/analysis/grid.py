"""Zero-filled result tables for parameter sweeps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fill_parameter_grid(
    counts: DataFrame, **params: Sequence[int] | Sequence[str]
) -> DataFrame:
    """Return one row per parameter combination, filling those missing from ``counts`` with zeros."""
    grid = counts.sparkSession.range(1, numPartitions=1)
    for name, values in params.items():
        grid = grid.withColumn(name, F.explode(F.lit(list(values))))
    return grid.drop("id").join(counts, list(params), "left").fillna(0)
