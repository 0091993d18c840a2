"""Data quality and arrival order audits for the typed trip feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbline.analysis import drift, lateness, quality
from curbline.plans.common import materialise, trip_records
from curbline.sources.tables import read_table


def trip_time_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's local date, formatted pickup time, signed duration, event time and report windows."""
    trips = trip_records(spark, data_dir).select("seq", "pickup_ts", "dropoff_ts")
    return quality.with_time_columns(trips).drop("pickup_ts", "dropoff_ts")


def filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips that pass each filter per vendor and day, to explain low or high report volumes."""
    return quality.count_filter_passes(trip_records(spark, data_dir))


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing and implausible values that distort the reports, per vendor."""
    return quality.vendor_quality(
        trip_records(spark, data_dir), read_table(spark, data_dir, "taxi_vendors")
    )


def feed_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each vendor's weekly drift in rates, passengers and durations against the previous four weeks."""
    return drift.weekly_drift(drift.weekly_counts(trip_records(spark, data_dir)))


def clock_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips affected by a DST transition, and whether it moves them across the 20-minute threshold."""
    return quality.clock_change_trips(trip_records(spark, data_dir))


def late_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the side output of late trips that each report would drop with zero allowed lateness."""
    return materialise(
        lateness.find_late_trips(trip_records(spark, data_dir)), "late-trips"
    )


def lateness_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips that each report would drop at several watermark delays."""
    return lateness.sweep_delays(trip_records(spark, data_dir))


def deadline_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the report rows that would be exact, incomplete or missing if published after a fixed grace period."""
    return lateness.sweep_deadlines(trip_records(spark, data_dir))


def watermark_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's event-time watermark by day."""
    return lateness.daily_watermarks(trip_records(spark, data_dir))
