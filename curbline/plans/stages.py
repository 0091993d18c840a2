"""Standalone queries for each stage of the two reports, used to trace how a reported value is derived."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.functions import clock, fields
from curbline.operators.decode import LAYOUT, TRIP_FIELDS
from curbline.operators.rules import (
    AIRPORT,
    LONG,
    ReportRule,
    filter_complete_trips,
    has_passengers,
    has_rate,
)
from curbline.operators.windows import WINDOW_KEYS, summarise_trips
from curbline.plans.common import (
    NEW_YEAR,
    split_by_received_at,
    materialise,
    trip_lines,
    trip_records,
)
from curbline.plans.streams import read_report_feed
from curbline.sources.csv import read_csv, write_csv_file, write_csv_folder
from curbline.sources.files import new_work_folder
from curbline.sources.replay import replay_records, replay_text, replayed_files
from curbline.sources.text import read_lines
from curbline.streaming.archive import ArchiveStream
from curbline.streaming.base import StreamJob
from curbline.streaming.windows import (
    LIVE_DELAY,
    ClosedWindowCsvStream,
    LiveReportStream,
)


def scan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines through the batch text source."""
    with replayed_files(trip_lines(spark, data_dir)) as folder:
        lines = read_lines(spark, folder)
        return materialise(
            lines.select(F.col("archived_id").alias("line_id"), "file_name", "line"),
            "lines",
        )


def scan_lines_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines through the streaming file source, exactly once across restarts."""
    job = ArchiveStream(
        spark, new_work_folder(spark, "lines-stream"), "file_name string, line string"
    )
    replay_text(job.catch_up, trip_lines(spark, data_dir))
    return job.result()


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw text of each field the reports use, or null if the line has too few fields."""
    raw_fields = fields.split_fields("line", LAYOUT[-1].position + 1)
    field_columns = (
        F.get(raw_fields, field.position).alias(f"{field.name}_text")
        for field in LAYOUT
    )
    return trip_lines(spark, data_dir).select("line_id", *field_columns)


def filter_min_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with at least two passengers."""
    return (
        trip_records(spark, data_dir)
        .filter(has_passengers(AIRPORT.min_passengers))
        .select("seq", *TRIP_FIELDS)
    )


def filter_rate_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with the airport rate code."""
    return (
        trip_records(spark, data_dir)
        .filter(has_rate(AIRPORT.rate_code))
        .select("seq", *TRIP_FIELDS)
    )


def filter_airport_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that pass both airport report filters."""
    return (
        trip_records(spark, data_dir)
        .filter(AIRPORT.passes())
        .select("seq", *TRIP_FIELDS)
    )


def filter_long_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with a wall-clock duration of at least 20 minutes."""
    return (
        trip_records(spark, data_dir).filter(LONG.passes()).select("seq", *TRIP_FIELDS)
    )


def project_airport_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the airport report's input columns for each qualifying trip."""
    filtered_trips = trip_records(spark, data_dir).filter(AIRPORT.keeps())
    return filtered_trips.select(
        "seq", "vendor_id", "pickup_ts", "dropoff_ts", "passenger_count"
    )


def project_long_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the long-trip report's input columns for each qualifying trip."""
    filtered_trips = trip_records(spark, data_dir).filter(LONG.keeps())
    trip_date = F.to_date("pickup_ts").alias("trip_date")
    return filtered_trips.select(
        "seq",
        "vendor_id",
        trip_date,
        F.lit(1).alias("trip_count"),
        "pickup_ts",
        "dropoff_ts",
    )


def trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's signed wall-clock duration in milliseconds and whole minutes."""
    return trip_records(spark, data_dir).select(
        "seq",
        clock.truncate(clock.wall_duration(), clock.MILLISECOND).alias("duration_ms"),
        clock.truncate(clock.wall_duration(), clock.MINUTE).alias("duration_minutes"),
    )


def event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each pickup time to a UTC timestamp and epoch milliseconds."""
    event_times = trip_records(spark, data_dir).select(
        "seq", clock.to_instant("pickup_ts").alias("event_time")
    )
    return clock.timestamps_to_utc(
        event_times.withColumn("event_ms", F.unix_millis("event_time"))
    )


def format_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each trip's date and timestamps for report output."""
    return trip_records(spark, data_dir).select(
        "seq",
        clock.format_date("pickup_ts").alias("trip_date"),
        clock.format_time("pickup_ts").alias("pickup"),
        clock.format_time("dropoff_ts").alias("dropoff"),
    )


def _assign_windows(spark: SparkSession, data_dir: str, rule: ReportRule) -> DataFrame:
    filtered_trips = rule.kept(trip_records(spark, data_dir))
    return clock.timestamps_to_utc(
        filtered_trips.select(
            "seq", "window_start", rule.window_end().alias("window_end")
        )
    )


def hourly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each airport trip to a one-hour tumbling window."""
    return _assign_windows(spark, data_dir, AIRPORT)


def three_hour_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each long trip to a three-hour tumbling window."""
    return _assign_windows(spark, data_dir, LONG)


def group_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all complete trips by vendor, without report filters or windowing."""
    return summarise_trips(
        filter_complete_trips(trip_records(spark, data_dir)), ["vendor_id"]
    )


def _compute_window_measures(
    spark: SparkSession, data_dir: str, rule: ReportRule, *names: str
) -> DataFrame:
    return clock.timestamps_to_utc(
        rule.summarise(trip_records(spark, data_dir)).select(*WINDOW_KEYS, *names)
    )


def window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the passengers in each airport window."""
    return _compute_window_measures(spark, data_dir, AIRPORT, "passengers")


def window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the long trips in each window, including windows below the threshold."""
    return _compute_window_measures(spark, data_dir, LONG, "trip_count")


def window_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence number and pickup time of the first long trip received for each window."""
    return _compute_window_measures(
        spark, data_dir, LONG, "first_arrival", "first_pickup"
    )


def window_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence number and drop-off time of the last long trip received for each window."""
    return _compute_window_measures(
        spark, data_dir, LONG, "last_arrival", "last_dropoff"
    )


def passenger_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airport window aggregates before output formatting."""
    return _compute_window_measures(
        spark, data_dir, AIRPORT, "first_pickup", "last_dropoff", "passengers"
    )


def trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the long-trip window aggregates before the trip-count threshold is applied."""
    summary = _compute_window_measures(
        spark, data_dir, LONG, "trip_count", "first_pickup", "last_dropoff"
    )
    return summary.withColumn("trip_date", F.to_date("first_pickup"))


def having_min_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the long-trip windows that meet the trip-count threshold."""
    return _compute_window_measures(spark, data_dir, LONG, "trip_count").filter(
        LONG.is_reported()
    )


def sink_csv_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 2019 airport report to a CSV folder, overwrite it with the full report and read it back."""
    trips = trip_records(spark, data_dir)
    path = new_work_folder(spark, "csv-folder")
    for snapshot in (split_by_received_at(trips, NEW_YEAR)[0], trips):
        write_csv_folder(AIRPORT.printed(AIRPORT.summarise(snapshot)), path)
    return read_csv(spark, path, AIRPORT.printed_schema("bigint"))


def sink_csv_single_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the long-trip report for the typed trip records to a single CSV file and read it back."""
    path = f"{new_work_folder(spark, 'csv-file')}/long.csv"
    write_csv_file(LONG.printed(LONG.summarise(trip_records(spark, data_dir))), path)
    return read_csv(spark, path, LONG.printed_schema("bigint"))


def _replay_split_at_new_year(job: StreamJob, data_dir: str) -> DataFrame:
    """Replay the trips in two batches. The boundary is fixed because Spark advances the watermark between batches."""
    replay_records(
        job.catch_up,
        split_by_received_at(read_report_feed(job.spark, data_dir), NEW_YEAR),
    )
    return job.result()


def sink_csv_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airport report rows appended to CSV as a one-hour watermark closes their windows."""
    job = ClosedWindowCsvStream(
        spark, new_work_folder(spark, "csv-stream"), AIRPORT, LIVE_DELAY
    )
    return _replay_split_at_new_year(job, data_dir)


def stream_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the long-trip report rows emitted with a zero-delay watermark. Open windows are not emitted."""
    return _replay_split_at_new_year(
        ClosedWindowCsvStream(spark, new_work_folder(spark, "watermark"), LONG),
        data_dir,
    )


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the airport trips per window that a zero-delay watermark drops as late."""
    job = LiveReportStream(
        spark, new_work_folder(spark, "late-rows"), AIRPORT, timedelta(0)
    )
    return (
        _replay_split_at_new_year(job, data_dir)
        .filter(F.col("late_trips") > 0)
        .select(*WINDOW_KEYS, "late_trips")
    )
