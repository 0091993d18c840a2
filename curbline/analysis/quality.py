"""Profile the trips table and check for data quality issues that distort the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.functions import clock
from curbline.operators.decode import compute_once, malformed
from curbline.operators.lateness import is_future_dated
from curbline.operators.rules import (
    AIRPORT,
    LONG,
    ReportRule,
    filter_complete_trips,
    has_passengers,
    has_rate,
)


def _counts(**conditions: Column) -> list[Column]:
    return [F.count_if(condition).alias(name) for name, condition in conditions.items()]


def with_time_columns(trips: DataFrame, time_zone: str = clock.FLEET_ZONE) -> DataFrame:
    """Add the local date, formatted pickup time, signed duration, event time and both report window starts."""
    event_time = clock.to_instant("pickup_ts", time_zone)
    return trips.withColumns(
        {
            "pickup_date": F.to_date("pickup_ts"),
            "pickup_text": clock.format_time("pickup_ts"),
            "duration_ms": clock.truncate(clock.wall_duration(), clock.MILLISECOND),
            "duration_minutes": clock.truncate(clock.wall_duration(), clock.MINUTE),
            "event_ms": F.unix_millis(event_time),
            "hour_start": clock.to_utc_clock(
                clock.window_start(event_time, AIRPORT.window_length)
            ),
            "three_hour_start": clock.to_utc_clock(
                clock.window_start(event_time, LONG.window_length)
            ),
        }
    )


def count_filter_passes(
    trips: DataFrame, airport_rule: ReportRule = AIRPORT, long_rule: ReportRule = LONG
) -> DataFrame:
    """Count the trips that pass each filter of the two reports, per vendor and local day."""
    pass_counts = _counts(
        two_plus=has_passengers(airport_rule.min_passengers),
        airport_rate=has_rate(airport_rule.rate_code),
        airport_trips=airport_rule.passes(),
        long_trips=long_rule.passes(),
        airport_and_long=airport_rule.passes() & long_rule.passes(),
    )
    by_day = filter_complete_trips(trips).groupBy(
        "vendor_id", F.to_date("pickup_ts").alias("pickup_date")
    )
    return by_day.agg(F.count("*").alias("trips"), *pass_counts)


def vendor_quality(
    trips: DataFrame, vendors: DataFrame, time_zone: str = clock.FLEET_ZONE
) -> DataFrame:
    """Count missing and implausible values per vendor id, including null, and flag registered vendors."""
    quality_checks = {
        "incomplete": malformed(
            ["pickup_ts", "dropoff_ts", "passenger_count", "rate_code"]
        ),
        "not_positive": F.col("dropoff_ts") <= F.col("pickup_ts"),
        "over_12_hours": clock.wall_duration() > 12 * clock.HOUR,
        "no_passengers": F.col("passenger_count") < 1,
        "future_pickups": is_future_dated(),
    }
    issue_counts = (
        trips.withColumn("event_time", clock.to_instant("pickup_ts", time_zone))
        .groupBy("vendor_id")
        .agg(F.count("*").alias("trips"), *_counts(**quality_checks))
    )
    registered_vendors = vendors.select("vendor_id", F.lit(True).alias("registered"))
    joined = issue_counts.join(registered_vendors, "vendor_id", "left").fillna(
        {"registered": False}
    )
    return joined.select("vendor_id", "registered", "trips", *quality_checks)


def clock_change_trips(trips: DataFrame, rule: ReportRule = LONG) -> DataFrame:
    """Return the trips that start or end in a skipped or repeated hour, or span a DST transition.

    ``flips_long`` is true when only one of the wall-clock and elapsed durations meets the rule's
    minimum duration.
    """
    elapsed = clock.elapsed(
        clock.to_instant("pickup_ts", rule.zone),
        clock.to_instant("dropoff_ts", rule.zone),
    )
    # Cheap prefilter: only trips near a transition or longer than a day can be affected.
    near_change = clock.near_clock_change("pickup_ts", rule.zone, 2 * clock.DAY)
    is_candidate = (F.abs(clock.wall_duration()) > clock.DAY) | near_change
    candidates = compute_once(
        trips.filter(
            F.col("pickup_ts").isNotNull()
            & F.col("dropoff_ts").isNotNull()
            & is_candidate
        ),
        clock.clock_kind("pickup_ts", rule.zone).alias("pickup_kind"),
        clock.clock_kind("dropoff_ts", rule.zone).alias("dropoff_kind"),
        clock.truncate(clock.wall_duration(), clock.SECOND).alias("wall_seconds"),
        clock.truncate(elapsed, clock.SECOND).alias("elapsed_seconds"),
    )
    wall_seconds = F.col("wall_seconds")
    elapsed_seconds = F.col("elapsed_seconds")
    min_seconds = rule.min_minutes * 60
    is_affected = (
        (F.col("pickup_kind") != "normal")
        | (F.col("dropoff_kind") != "normal")
        | (wall_seconds != elapsed_seconds)
    )
    flips_long = (wall_seconds >= min_seconds) != (elapsed_seconds >= min_seconds)
    return candidates.filter(is_affected).select(
        "seq",
        "pickup_kind",
        "dropoff_kind",
        wall_seconds,
        elapsed_seconds,
        flips_long.alias("flips_long"),
    )
