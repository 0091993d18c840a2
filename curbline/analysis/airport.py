"""Views of the airport report.

Each first aggregates trips by vendor and hour. Rankings and comparisons then run on the aggregates,
whose row count depends on the time range rather than on a vendor's trip volume.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbline.functions import clock
from curbline.operators.lookup import filter_by_allowlist
from curbline.operators.rules import (
    AIRPORT,
    LONG,
    ReportRule,
    filter_complete_trips,
    has_rate,
)
from curbline.operators.windows import WINDOW_KEYS, summarise_trips

WEEK = 7 * clock.DAY
AIRPORT_ZONE_KIND = "airport"


def rollup_report(trips: DataFrame, rule: ReportRule = AIRPORT) -> DataFrame:
    """Roll up trip, passenger and report row counts by vendor, local month and day, including a grand total."""
    hourly = summarise_trips(
        rule.kept(trips).withColumn("day", F.to_date("pickup_ts")),
        [*WINDOW_KEYS, "day"],
    )
    # A zero-count placeholder row ensures a grand total even for empty input; its other groups are dropped.
    placeholder = trips.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("trip_count"), F.lit(0).alias("passengers")
    )
    grain = (
        F.when(F.grouping("day") == 0, "day")
        .when(F.grouping("month") == 0, "month")
        .when(F.grouping("vendor_id") == 0, "vendor")
        .otherwise("total")
    )
    return (
        hourly.unionByName(placeholder, allowMissingColumns=True)
        .withColumns(
            {"month": F.trunc("day", "month"), "report_row": F.col("vendor_id")}
        )
        .rollup("vendor_id", "month", "day")
        .agg(
            grain.alias("grain"),
            F.sum("trip_count").alias("trips"),
            F.sum("passengers").alias("passengers"),
            F.count_distinct("report_row", "window_start").alias("alarm_hours"),
        )
        .filter((F.col("trips") > 0) | (F.col("grain") == "total"))
        .select(
            "grain",
            "vendor_id",
            F.coalesce("day", "month").alias("period_start"),
            "trips",
            "passengers",
            "alarm_hours",
        )
    )


def busiest_hours(
    trips: DataFrame, top_n: int = 10, rule: ReportRule = AIRPORT
) -> DataFrame:
    """Return each vendor's ``top_n`` windows by passenger count. Ties go to the earlier window."""
    rank_window = Window.partitionBy("vendor_id").orderBy(
        F.desc("passengers"), "window_start"
    )
    ranked = (
        rule.summarise(trips)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
    )
    return clock.timestamps_to_utc(
        ranked.select(
            "vendor_id",
            "place",
            "window_start",
            F.col("trip_count").alias("trips"),
            "passengers",
        )
    )


def find_surges(
    trips: DataFrame,
    weeks: int = 4,
    factor: float = 2,
    min_passengers: int = 10,
    rule: ReportRule = AIRPORT,
) -> DataFrame:
    """Return windows whose passenger count exceeds ``factor`` times the vendor's baseline.

    The baseline is the mean for the same time of week over the previous ``weeks``. Empty windows count as zero.
    """
    start = F.unix_micros("window_start")
    baseline_window = (
        Window.partitionBy("vendor_id", F.pmod(start, F.lit(WEEK)))
        .orderBy(start)
        .rangeBetween(-weeks * WEEK, -WEEK)
    )
    baseline = F.coalesce(F.sum("passengers").over(baseline_window), F.lit(0)) / weeks
    summary = rule.summarise(trips).select(
        *WINDOW_KEYS, "passengers", baseline.alias("baseline")
    )
    passengers = F.col("passengers")
    return clock.timestamps_to_utc(
        summary.filter(
            (passengers >= min_passengers) & (passengers > factor * F.col("baseline"))
        )
    )


def arrivals_by_zone(
    trips: DataFrame, zones: DataFrame, rule: ReportRule = AIRPORT
) -> DataFrame:
    """Build the report for trips that end in an airport zone, regardless of rate code.

    ``other_rate_trips`` counts those that the rate-based report misses.
    """
    airport_zones = zones.filter(F.col("zone_kind") == AIRPORT_ZONE_KIND).select(
        "zone_id"
    )
    arrivals = replace(rule, rate_code=None).kept(
        filter_by_allowlist(trips, "dropoff_zone_id", airport_zones)
    )
    keys = ["vendor_id", "dropoff_zone_id", "window_start"]
    summary = summarise_trips(
        arrivals,
        keys,
        other_rate_trips=F.count("*") - F.count_if(has_rate(rule.rate_code)),
    )
    return clock.timestamps_to_utc(
        summary.select(
            *keys, "first_pickup", "last_dropoff", "passengers", "other_rate_trips"
        )
    )


def combine_reports_by_window(
    trips: DataFrame, airport_rule: ReportRule = AIRPORT, long_rule: ReportRule = LONG
) -> DataFrame:
    """Aggregate both reports by long-trip window, keeping windows that appear in either report.

    The airport window length must divide a long-trip window evenly, into at most 63 subwindows.
    """
    num_subwindows, remainder = divmod(
        long_rule.window_minutes, airport_rule.window_minutes
    )
    if remainder or num_subwindows > 63:
        raise ValueError(
            "the airport windows must divide a long-trip window into at most 63 parts"
        )
    is_airport = airport_rule.passes()
    is_long = long_rule.passes()
    # Count airport subwindows with a bitmask (one bit each) to avoid the extra shuffle of a distinct count.
    bit_index = clock.truncate(
        clock.elapsed("window_start", "event_time"), airport_rule.window_length
    ).cast("int")
    bitmask = F.when(
        is_airport, F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    ).otherwise(0)
    combined = (
        long_rule.with_windows(
            filter_complete_trips(trips).filter(is_airport | is_long)
        )
        .groupBy(*WINDOW_KEYS)
        .agg(
            F.bit_count(F.bit_or(bitmask)).alias("alarm_hours"),
            F.sum(F.when(is_airport, F.col("passenger_count")).otherwise(0)).alias(
                "airport_passengers"
            ),
            F.count_if(is_long).alias("long_trips"),
            F.count_if(is_long & is_airport).alias("long_airport_trips"),
        )
        .withColumn("long_reported", F.col("long_trips") >= long_rule.min_trips)
    )
    return clock.timestamps_to_utc(
        combined.filter((F.col("alarm_hours") > 0) | F.col("long_reported"))
    )
