"""Queries that replay the archive through a streaming job and return its final output.

The archive is replayed in two or more batches (deliveries). Between batches, the stream stops and
restarts from its checkpoint.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.analysis.routes import ROUTE
from curbline.operators.decode import TRIP_FIELDS
from curbline.operators.rules import AIRPORT, LONG, STANDARD_RULES, ReportRule
from curbline.plans.common import (
    card_tips_report,
    trip_corrections,
    trip_lines,
    trip_records,
)
from curbline.sources.files import new_work_folder
from curbline.sources.replay import replay_records, replay_text, split_deliveries
from curbline.streaming.activity import SessionStream, SilenceStream
from curbline.streaming.base import SUMMARY_PARTITIONS, StreamJob, await_all
from curbline.streaming.heavy_routes import HeavyRouteStream
from curbline.streaming.ordered import EarlyAlertStream, OnTimeStream
from curbline.streaming.revisions import CorrectedReportStream, DeduplicatedReportStream
from curbline.streaming.text import IngestStream, TextReportStream
from curbline.streaming.windows import (
    DeadlineStream,
    LiveReportStream,
    WindowReportStream,
)

SLIDE = timedelta(minutes=15)

# The watermark only advances between batches, so watermarked replays use more batches.
LIVE_DELIVERIES = 4


def read_report_feed(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    """Read the trip columns that the reports use, plus any extra columns in ``more``."""
    return trip_records(spark, data_dir).select(
        "seq", "received_at", *TRIP_FIELDS, *more
    )


def _run_replay(job: StreamJob, feed: DataFrame, order: str = "seq") -> DataFrame:
    replay_records(job.catch_up, split_deliveries(feed, order))
    return job.result()


def _run_text_report(spark: SparkSession, data_dir: str, rule: ReportRule) -> DataFrame:
    job = TextReportStream(spark, new_work_folder(spark, f"{rule.name}-stream"), [rule])
    replay_text(job.catch_up, trip_lines(spark, data_dir))
    return job.result()


def airport_alarms_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the full airport CSV report as text files arrive in a watched folder."""
    return _run_text_report(spark, data_dir, AIRPORT)


def long_trips_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the full long-trip CSV report as text files arrive in a watched folder."""
    return _run_text_report(spark, data_dir, LONG)


def ingest_trips_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream incoming text files into the typed table and return per-file ingestion statistics."""
    job = IngestStream(spark, new_work_folder(spark, "ingest-stream"))
    replay_text(job.catch_up, trip_lines(spark, data_dir))
    return job.result()


def custom_window_report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the card tips report as a stream, using the same definition as the batch query."""
    job = WindowReportStream(
        spark, new_work_folder(spark, "tips-stream"), card_tips_report()
    )
    feed = read_report_feed(
        spark, data_dir, "payment_type", "fare_amount", "tip_amount", "pickup_zone_id"
    )
    return _run_replay(job, feed)


def airport_sliding_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's airport totals over a one-hour window that slides every 15 minutes."""
    report = replace(AIRPORT.definition(), slide=SLIDE)
    job = WindowReportStream(
        spark, new_work_folder(spark, "sliding"), report, SUMMARY_PARTITIONS
    )
    return _run_replay(job, read_report_feed(spark, data_dir)).select(
        "vendor_id",
        "window_start",
        F.col("trip_count").alias("trips"),
        "passengers",
        "first_pickup",
        "last_dropoff",
    )


def reports_low_latency_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both reports concurrently with a one-hour watermark, counting the late trips dropped per window."""
    work_dir = new_work_folder(spark, "live")
    jobs = [
        LiveReportStream(spark, f"{work_dir}/{rule.name}", rule)
        for rule in STANDARD_RULES
    ]

    def catch_up(feed: DataFrame) -> None:
        await_all([query for job in jobs for query in job.start(feed)])

    replay_records(
        catch_up,
        split_deliveries(read_report_feed(spark, data_dir), "seq", LIVE_DELIVERIES),
    )
    return reduce(
        DataFrame.unionByName,
        (job.result().select(F.lit(job.rule.name).alias("job"), "*") for job in jobs),
    )


def long_trips_closed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each long-trip window once, six hours after it ends."""
    job = DeadlineStream(spark, new_work_folder(spark, "closed"))
    return _run_replay(job, read_report_feed(spark, data_dir), "received_at")


def airport_alarms_on_time_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the airport report, excluding late trips that arrived after their window closed."""
    job = OnTimeStream(spark, new_work_folder(spark, "on-time"))
    replay_records(
        job.catch_up, split_deliveries(read_report_feed(spark, data_dir), "seq")
    )
    job.finish()
    return job.result()


def long_trip_early_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per window when its fifth long trip arrives."""
    return _run_replay(
        EarlyAlertStream(spark, new_work_folder(spark, "alerts")),
        read_report_feed(spark, data_dir),
    )


def airport_alarms_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the airport report, deduplicating resent trips."""
    return _run_replay(
        DeduplicatedReportStream(spark, new_work_folder(spark, "dedup")),
        trip_records(spark, data_dir),
    )


def airport_alarms_corrected_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the airport report from a stream of trips and a stream of corrections."""
    job = CorrectedReportStream(spark, new_work_folder(spark, "corrected-stream"))
    trips = read_report_feed(spark, data_dir)
    corrections = trip_corrections(spark, data_dir).drop("note")
    replay_records(
        job.catch_up,
        split_deliveries(trips, "seq"),
        split_deliveries(corrections, "correction_id"),
    )
    return job.result()


def airport_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each vendor's airport pickups into session windows with a 30-minute inactivity gap."""
    return _run_replay(
        SessionStream(spark, new_work_folder(spark, "sessions")),
        read_report_feed(spark, data_dir),
    )


def vendor_silences_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps of more than six hours in which no records were received from a vendor."""
    feed = trip_records(spark, data_dir).select("received_at", "vendor_id")
    return _run_replay(
        SilenceStream(spark, new_work_folder(spark, "silences")), feed, "received_at"
    )


def heavy_long_routes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter routes with at least 0.2% of all long trips, using a fixed-size sketch."""
    return _run_replay(
        HeavyRouteStream(spark, new_work_folder(spark, "heavy")),
        read_report_feed(spark, data_dir, *ROUTE),
    )
