"""Queries over the archive of raw trip lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.analysis import lines as checks
from curbline.jobs.ingest import ingest
from curbline.jobs.text_reports import run_report, run_reports
from curbline.operators.decode import (
    QUARANTINE,
    Leniency,
    decode_lines,
    get_rejected_lines,
)
from curbline.operators.rules import AIRPORT, LONG, ReportRule
from curbline.plans.common import materialise, trip_lines
from curbline.sources.files import new_work_folder, staged
from curbline.sources.replay import replayed_files


def _run_file_report(spark: SparkSession, data_dir: str, rule: ReportRule) -> DataFrame:
    output_path = f"{new_work_folder(spark, rule.name)}/{rule.name}.csv"
    with replayed_files(trip_lines(spark, data_dir)) as input_dir:
        return run_report(spark, rule, input_dir, output_path)


def airport_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a single CSV from text files with hourly passengers per vendor on shared airport-rate trips."""
    return _run_file_report(spark, data_dir, AIRPORT)


def long_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a single CSV from text files with the three-hour windows where a vendor has at least five long trips."""
    return _run_file_report(spark, data_dir, LONG)


def _run_both_reports(
    spark: SparkSession, data_dir: str, leniency: Leniency
) -> DataFrame:
    with replayed_files(trip_lines(spark, data_dir)) as input_dir:
        report_paths = run_reports(
            spark, input_dir, new_work_folder(spark, "reports"), leniency=leniency
        )
    report_dfs = [
        spark.read.text(path).select(
            F.lit(name).alias("report"), F.col("value").alias("csv_line")
        )
        for name, path in report_paths.items()
    ]
    return reduce(DataFrame.unionByName, report_dfs)


def both_reports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both reports in one scan of the text files and return their raw CSV lines."""
    return _run_both_reports(spark, data_dir, QUARANTINE)


def both_reports_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV lines of both reports after repairing timestamps such as November 31 and 24:00:00."""
    return _run_both_reports(spark, data_dir, Leniency(repair_times=True))


def ingest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the text files into a typed table, writing malformed lines to a quarantine table beside it."""
    work_dir = new_work_folder(spark, "ingest")
    with replayed_files(trip_lines(spark, data_dir)) as input_dir:
        return ingest(
            spark, input_dir, f"{work_dir}/trips", f"{work_dir}/quarantine"
        ).drop("line_number")


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quarantine table of malformed lines, each with its first invalid field and rejection reason."""
    rejected_df = get_rejected_lines(decode_lines(trip_lines(spark, data_dir)))
    return materialise(
        rejected_df.select("line_id", "file_name", "line", "bad_field", "reason"),
        "quarantine",
    )


def strict_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a strict run would fail, and at which line, for each file and job."""
    return checks.check_strict_run(trip_lines(spark, data_dir))


def recover_overflow_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that can be recovered by repairing a timestamp such as November 31 or 24:00:00."""
    return checks.recover_overflowing_times(trip_lines(spark, data_dir))


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the values at each comma-separated field position to verify the input layout."""
    return checks.profile_fields(trip_lines(spark, data_dir))


def out_of_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit table of lines whose pickup time is out of order within their file."""
    with staged(checks.pickup_instants(trip_lines(spark, data_dir))) as pickups_df:
        return materialise(checks.find_out_of_order(pickups_df), "order-audit")
