"""Approximate distinct route counts for long trips, from daily sketches that can be merged over any date range."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.operators.rules import LONG, ReportRule

ROUTE = ("pickup_zone_id", "dropoff_zone_id")

# A HyperLogLog sketch with 2**13 registers has a standard error of about 1.2%.
SKETCH_BITS = 13


def routed_trips(trips: DataFrame, rule: ReportRule = LONG) -> DataFrame:
    """Return trips that match the rule and have a route, an ordered pair of non-null pickup and drop-off zones."""
    return trips.filter(
        rule.keeps() & F.col(ROUTE[0]).isNotNull() & F.col(ROUTE[1]).isNotNull()
    )


def daily_route_sketches(trips: DataFrame, rule: ReportRule = LONG) -> DataFrame:
    """Compute the exact trip count and a HyperLogLog sketch of the routes, per vendor and local day."""
    return (
        routed_trips(trips, rule)
        .groupBy("vendor_id", F.to_date("pickup_ts").alias("pickup_date"))
        .agg(
            F.count("*").alias("trips"),
            F.hll_sketch_agg(F.xxhash64(*ROUTE), SKETCH_BITS).alias("sketch"),
        )
    )


def _sketch_aggregates() -> list[Column]:
    return [
        F.sum("trips").alias("trips"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("routes"),
    ]


def routes_between(sketches: DataFrame, start: date, end: date) -> DataFrame:
    """Count trips and estimate distinct routes per vendor from ``start`` to ``end``, inclusive."""
    return (
        sketches.filter(F.col("pickup_date").between(start, end))
        .groupBy("vendor_id")
        .agg(*_sketch_aggregates())
    )


def routes_by_month(sketches: DataFrame) -> DataFrame:
    """Count trips and estimate distinct routes per vendor and month, plus vendor totals with a null ``month_start``."""
    with_month = sketches.withColumn("month_start", F.trunc("pickup_date", "month"))
    keys = ["vendor_id", "month_start"]
    return with_month.groupingSets([keys, ["vendor_id"]], *keys).agg(
        *_sketch_aggregates()
    )
