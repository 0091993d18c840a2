"""Deduplicate trips that the feed delivered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Delivery metadata, as opposed to trip data. Duplicates differ only in these columns.
DELIVERY_COLUMNS = ("seq", "received_at")


def get_dedup_columns(trips: DataFrame) -> list[str]:
    """Return the deduplication key: all columns except the delivery metadata."""
    if not set(DELIVERY_COLUMNS) <= set(trips.columns):
        raise ValueError(
            "copies can be told only in the typed feed, which has seq, received_at and the whole trip"
        )
    return [name for name in trips.columns if name not in DELIVERY_COLUMNS]


def deduplicate_trips(trips: DataFrame) -> DataFrame:
    """Return the first delivery of each trip, with its delivery count (``copies``) and ``last_seq``.

    Nulls compare as equal. Using an aggregation instead of a ranking window reduces a heavily
    duplicated trip to one row per task before the shuffle.
    """
    return (
        trips.groupBy(*get_dedup_columns(trips))
        .agg(
            F.min("seq").alias("seq"),
            F.min_by("received_at", "seq").alias("received_at"),
            F.count("*").alias("copies"),
            F.max("seq").alias("last_seq"),
        )
        .select(*trips.columns, "copies", "last_seq")
    )
