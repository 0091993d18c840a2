"""Queries that build, maintain and export report tables from typed trip records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.jobs.backfill import backfill_report, load_report
from curbline.jobs.correct import merge_corrections
from curbline.jobs.exports import export_by_vendor, extract_trips
from curbline.jobs.history import write_history
from curbline.jobs.layout import describe_dates, store_by_pickup_date
from curbline.jobs.refresh import StoredReport
from curbline.jobs.rule_reports import run_rule_reports
from curbline.jobs.settle import settle_feed
from curbline.operators.decode import TRIP_FIELDS
from curbline.operators.duplicates import deduplicate_trips
from curbline.operators.rules import AIRPORT, LONG, ReportRule
from curbline.plans.common import (
    NEW_YEAR,
    card_tips_report,
    split_by_received_at,
    materialise,
    trip_corrections,
    trip_records,
)
from curbline.sources.files import new_work_folder
from curbline.sources.tables import read_table

HELD_BACK = "Y"
BACKFILLED_DATES = (date(2019, 12, 1), date(2019, 12, 31))


def airport_alarms_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly airport report as a typed table with window bounds."""
    return materialise(
        AIRPORT.table(AIRPORT.summarise(trip_records(spark, data_dir))), "airport-table"
    )


def long_trips_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three-hour long-trip report as a typed table with window bounds."""
    return materialise(
        LONG.table(LONG.summarise(trip_records(spark, data_dir))), "long-table"
    )


def custom_window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a user-defined report: card tips per pickup zone and 30-minute window."""
    return card_tips_report().run(trip_records(spark, data_dir))


def rule_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reports for all rows of the rules table together and write each separately."""
    rules_df = read_table(spark, data_dir, "report_rules")
    return run_rule_reports(
        trip_records(spark, data_dir), rules_df, new_work_folder(spark, "rules")
    )


def airport_trips_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the trip-level records underlying the airport report as CSV."""
    return extract_trips(
        trip_records(spark, data_dir), new_work_folder(spark, "extract")
    )


def vendor_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the airport report by vendor and return the export manifest."""
    vendors_df = read_table(spark, data_dir, "taxi_vendors")
    return export_by_vendor(
        trip_records(spark, data_dir), vendors_df, new_work_folder(spark, "export")
    )


def _refresh_report(spark: SparkSession, data_dir: str, rule: ReportRule) -> DataFrame:
    initial_df, incremental_df = split_by_received_at(
        trip_records(spark, data_dir), NEW_YEAR
    )
    report = StoredReport(spark, new_work_folder(spark, f"{rule.name}-refresh"), rule)
    report.merge(initial_df, "until-new-year")
    report.merge(incremental_df, "since-new-year")
    return report.read()


def airport_alarms_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge later trips into the stored 2019 airport report and return each row with its merge result."""
    return _refresh_report(spark, data_dir, AIRPORT).drop("stored_count")


def long_trips_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge later trips into the stored 2019 long-trip state and return each row with its previous count."""
    return _refresh_report(spark, data_dir, LONG).drop("merge_result")


def airport_alarms_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the date-partitioned airport report without store-and-forward trips, then backfill December with them."""
    trips_df = trip_records(spark, data_dir)
    path = new_work_folder(spark, "backfill")
    load_report(trips_df.filter(~F.col("store_and_fwd").eqNullSafe(HELD_BACK)), path)
    return backfill_report(trips_df, path, *BACKFILLED_DATES).select(
        "vendor_id",
        "window_start",
        "report_date",
        "first_pickup",
        "last_dropoff",
        "passengers",
    )


def trips_by_pickup_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the trips table by pickup date for cheap backfills and summarise each partition."""
    return describe_dates(
        store_by_pickup_date(
            trip_records(spark, data_dir), new_work_folder(spark, "by-date")
        )
    )


def apply_trip_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge vendor corrections and cancellations into the trips table."""
    work_dir = new_work_folder(spark, "corrected")
    trips_df = trip_records(spark, data_dir).select("seq", *TRIP_FIELDS)
    corrections_df = trip_corrections(spark, data_dir)
    return merge_corrections(
        trips_df, corrections_df, f"{work_dir}/trips", f"{work_dir}/ignored"
    )


def trip_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every trip version with its validity period (SCD Type 2), so past reports can be rebuilt."""
    path = new_work_folder(spark, "history")
    return write_history(
        trip_records(spark, data_dir), trip_corrections(spark, data_dir), path
    )


def feed_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and correct trips, publish them with both reports, and return the reconciliation ledger."""
    work_dir = new_work_folder(spark, "settlement")
    return settle_feed(
        trip_records(spark, data_dir), trip_corrections(spark, data_dir), work_dir
    )


def dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record of each trip with its occurrence count. The stored table keeps all columns."""
    deduplicated_df = materialise(
        deduplicate_trips(trip_records(spark, data_dir)), "deduplicated"
    )
    return deduplicated_df.select(
        "seq", "vendor_id", "pickup_ts", "dropoff_ts", "copies", "last_seq"
    )
