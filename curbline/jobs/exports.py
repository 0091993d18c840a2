"""CSV exports: trip-level extracts and per-vendor reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.functions import clock
from curbline.operators.rules import AIRPORT, ReportRule
from curbline.sources.csv import read_csv, write_csv_folder
from curbline.sources.tables import repartition_for_write, write_table


def extract_trips(trips: DataFrame, path: str, rule: ReportRule = AIRPORT) -> DataFrame:
    """Write the trips matching a rule to a CSV directory, overwriting any previous extract, and return them."""
    extract = trips.filter(rule.keeps()).select(
        "seq",
        "vendor_id",
        clock.format_time("pickup_ts").alias("pickup"),
        clock.format_time("dropoff_ts").alias("dropoff"),
        "passenger_count",
    )
    write_csv_folder(extract, path)
    return read_csv(trips.sparkSession, path, extract.schema)


def export_by_vendor(
    trips: DataFrame, vendors: DataFrame, output_dir: str, rule: ReportRule = AIRPORT
) -> DataFrame:
    """Write one CSV file per vendor under ``reports/vendor=<id>/``, then write the ``manifest`` table.

    The previous export is fully overwritten, so no stale vendor partitions remain. Manifest counts
    are computed from the written files, and registered vendors with no report rows are also listed.
    """
    report = rule.printed(rule.summarise(trips))
    by_vendor = repartition_for_write(
        report.withColumn("vendor", F.col("vendor_id")), "vendor"
    )
    path = f"{output_dir}/reports"
    write_csv_folder(
        by_vendor.sortWithinPartitions("vendor", "first_pickup"),
        path,
        partition_by="vendor",
    )
    export_totals = (
        read_csv(trips.sparkSession, path, report.schema)
        .groupBy("vendor_id")
        .agg(
            F.count("*").alias("report_lines"), F.sum("passengers").alias("passengers")
        )
    )
    manifest = vendors.select("vendor_id", "vendor_name").join(
        export_totals, "vendor_id", "full_outer"
    )
    return write_table(
        manifest.fillna(0, ["report_lines", "passengers"]), f"{output_dir}/manifest"
    )
