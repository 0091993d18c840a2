"""Merge vendor corrections into the trips table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from curbline.operators.corrections import (
    apply_corrections,
    get_current_trips,
    get_rejected_corrections,
)
from curbline.sources.files import check_replaceable
from curbline.sources.tables import PICKUP_DATE, write_table


def merge_corrections(
    trips: DataFrame, corrections: DataFrame, table_path: str, rejected_path: str
) -> DataFrame:
    """Write the corrected table and the rejected corrections, and return the current trips.

    ``trips`` may be the output of a previous run, even one read from ``table_path``. Corrections that
    were already applied have no effect.
    """
    check_replaceable(trips.sparkSession, table_path)
    write_table(get_rejected_corrections(corrections), rejected_path)
    # Drop the partition column, since a correction may change the pickup date.
    corrected = apply_corrections(trips.drop(PICKUP_DATE), corrections)
    return get_current_trips(write_table(corrected, table_path))
