"""Analytical queries that build on the airport and long-trip reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbline.analysis import airport, delays, durations, long_trips, routes
from curbline.plans.common import materialise, trip_corrections, trip_records
from curbline.sources.tables import read_table


def airport_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the airport report by day, month and vendor, with a grand total."""
    return airport.rollup_report(trip_records(spark, data_dir))


def busiest_airport_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's ten busiest hours in the airport report."""
    return airport.busiest_hours(trip_records(spark, data_dir))


def airport_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours with over twice the vendor's average passengers for the same hour in the previous four weeks."""
    return airport.find_surges(trip_records(spark, data_dir))


def airport_zone_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the airport report from trips that end in an airport zone, regardless of rate code."""
    return airport.arrivals_by_zone(
        trip_records(spark, data_dir), read_table(spark, data_dir, "taxi_zones")
    )


def airport_and_long_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine both reports by vendor and three-hour window."""
    return airport.combine_reports_by_window(trip_records(spark, data_dir))


def long_trips_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the long-trip report with the earliest pickup and latest drop-off by timestamp, not arrival order."""
    return long_trips.report_with_time_bounds(trip_records(spark, data_dir))


def long_trips_local_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the long-trip report with windows aligned to local midnight."""
    return long_trips.report_by_local_window(trip_records(spark, data_dir))


def long_trip_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individual trips that contribute to each row of the long-trip report."""
    return long_trips.trips_in_reported_windows(trip_records(spark, data_dir))


def long_trip_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive windows of the long-trip report into streaks."""
    return long_trips.find_streaks(trip_records(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size of the long-trip report for each pair of duration and trip-count thresholds."""
    return long_trips.sweep_thresholds(trip_records(spark, data_dir))


def peak_long_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's daily peak number of concurrent long trips."""
    return long_trips.daily_peak_concurrency(trip_records(spark, data_dir))


def long_trips_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the long-trip report rows that corrections add, remove or change."""
    return long_trips.restate(
        trip_records(spark, data_dir), trip_corrections(spark, data_dir)
    )


def duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip duration quantiles per vendor and month."""
    return durations.monthly_quantiles(trip_records(spark, data_dir))


def clipped_duration_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's upper duration limit by iterative sigma clipping."""
    return durations.clip_durations(trip_records(spark, data_dir))


def distinct_long_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vendor's number of distinct long-trip routes from materialised daily sketches."""
    sketches = routes.daily_route_sketches(trip_records(spark, data_dir))
    return routes.routes_by_month(
        materialise(sketches.sortWithinPartitions("pickup_date"), "route-sketches")
    )


def long_trip_route_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each long-trip report window into trips on typically long routes and delayed trips."""
    return delays.route_delays(trip_records(spark, data_dir))
