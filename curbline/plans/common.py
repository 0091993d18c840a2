"""Input readers, helpers and constants shared across queries."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.functions import clock
from curbline.operators.windows import WindowReport
from curbline.sources.files import new_work_folder
from curbline.sources.tables import read_table, write_table

# UTC cutoff on received_at that splits the trips into two batches.
NEW_YEAR = datetime(2020, 1, 1)

CARD_PAYMENT = 1


def trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed trip records. ``seq`` gives the arrival order."""
    return read_table(spark, data_dir, "trip_records")


def trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived raw text lines. ``line_id`` gives the arrival order."""
    return read_table(spark, data_dir, "trip_lines")


def trip_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read vendor corrections to individual trips."""
    return read_table(spark, data_dir, "trip_corrections")


def split_by_received_at(
    trips: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split trips into those received before the UTC ``cutoff`` and those received at or after it."""
    is_before_cutoff = F.col("received_at") < clock.instant(cutoff)
    return trips.filter(is_before_cutoff), trips.filter(~is_before_cutoff)


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in a new work folder and return that table."""
    return write_table(df, new_work_folder(df.sparkSession, name))


def card_tips_report() -> WindowReport:
    """Define a custom report of card tips per pickup zone and 30-minute window."""
    return WindowReport(
        keep=(F.col("payment_type") == CARD_PAYMENT)
        & (F.col("fare_amount") > 0)
        & F.col("pickup_zone_id").isNotNull(),
        derive={"tip": F.coalesce((F.col("tip_amount") * 100).cast("long"), F.lit(0))},
        keys=["pickup_zone_id"],
        length=timedelta(minutes=30),
        aggregates={
            "trip_count": F.count("*"),
            "tip_cents": F.sum("tip"),
            "top_fare": F.max("fare_amount"),
            "first_vendor_id": F.min_by("vendor_id", "seq"),
            "last_dropoff": F.max_by("dropoff_ts", "seq"),
        },
        having=F.col("trip_count") >= 2,
    )
