"""Full loads and date-range backfills of a date-partitioned report table."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.operators.rules import AIRPORT, ReportRule
from curbline.sources.tables import (
    repartition_for_write,
    filter_by_pickup_date,
    overwrite_date_partitions,
    write_table,
)

DATE_COLUMN = "report_date"


def _report_with_date(trips: DataFrame, rule: ReportRule) -> DataFrame:
    """Build the report with each window's UTC start date, repartitioned to write one file per date."""
    report = rule.table(rule.summarise(trips))
    return repartition_for_write(
        report.withColumn(DATE_COLUMN, F.to_date("window_start")), DATE_COLUMN
    )


def load_report(trips: DataFrame, path: str, rule: ReportRule = AIRPORT) -> DataFrame:
    """Write the full report, overwriting any existing one, and return the stored table."""
    return write_table(_report_with_date(trips, rule), path, partition_by=DATE_COLUMN)


def backfill_report(
    trips: DataFrame, path: str, start: date, end: date, rule: ReportRule = AIRPORT
) -> DataFrame:
    """Recompute the windows whose UTC start date is between ``start`` and ``end``, inclusive.

    The backfill is idempotent and leaves other partitions unchanged. Returns the stored table.
    """
    if start > end:
        raise ValueError(
            f"the range to rebuild ends on {end}, before it starts on {start}"
        )
    # Pad the range: UTC offsets are always under a day, and the last window may extend into later dates.
    margin = timedelta(days=1)
    candidates = filter_by_pickup_date(
        trips, start - margin, end + 2 * margin + timedelta(minutes=rule.window_minutes)
    )
    return overwrite_date_partitions(
        _report_with_date(candidates, rule), path, DATE_COLUMN, start, end
    )
