"""Partition and sort the trips table so that jobs filtering by date or rate code can skip other data.

In a table stored in arrival order, a few misdated pickups widen the min/max statistics of nearly every
Parquet row group, which defeats data skipping on pickup time. Partition pruning by date is unaffected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.sources.tables import PICKUP_DATE, write_table


def store_by_pickup_date(trips: DataFrame, path: str) -> DataFrame:
    """Write all trips partitioned by local pickup date, overwriting any existing table, and return the result.

    Rebalancing splits skewed dates across tasks and coalesces small ones. Files are sorted by rate
    code, so the airport report can skip the row groups of other rates.
    """
    rebalanced = trips.withColumn(PICKUP_DATE, F.to_date("pickup_ts")).hint(
        "rebalance", PICKUP_DATE
    )
    return write_table(
        rebalanced.sortWithinPartitions(PICKUP_DATE, "rate_code", "seq"),
        path,
        partition_by=PICKUP_DATE,
    )


def describe_dates(trips: DataFrame) -> DataFrame:
    """Return the trip count and ``seq`` range of each pickup date partition."""
    return trips.groupBy(PICKUP_DATE).agg(
        F.count("*").alias("trips"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
