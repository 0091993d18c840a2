"""Views of the long-trip report."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.analysis.grid import fill_parameter_grid
from curbline.functions import clock
from curbline.operators.corrections import get_valid_corrections, get_latest_versions
from curbline.operators.lookup import broadcast_if_small
from curbline.operators.rules import LONG, ReportRule
from curbline.operators.running import (
    compute_block_bounds,
    with_block,
    with_rank,
    with_running_sum,
)
from curbline.operators.spans import with_run_start
from curbline.operators.windows import WINDOW_KEYS, summarise_trips
from curbline.sources.files import checkpoint

SWEPT_MINUTES = (10, 15, 20, 30, 45, 60)
SWEPT_TRIPS = (1, 3, 5, 10, 50)


def report_with_time_bounds(trips: DataFrame, rule: ReportRule = LONG) -> DataFrame:
    """Build the report with the earliest pickup and latest drop-off, flagging where arrival order differs."""
    summary = summarise_trips(
        rule.kept(trips),
        earliest_pickup=F.min("pickup_ts"),
        latest_dropoff=F.max("dropoff_ts"),
    )
    return clock.timestamps_to_utc(
        summary.filter(rule.is_reported()).select(
            *WINDOW_KEYS,
            "trip_count",
            "earliest_pickup",
            "latest_dropoff",
            (F.col("earliest_pickup") != F.col("first_pickup")).alias("pickup_differs"),
            (F.col("latest_dropoff") != F.col("last_dropoff")).alias("dropoff_differs"),
        )
    )


def report_by_local_window(trips: DataFrame, rule: ReportRule = LONG) -> DataFrame:
    """Build the report over wall-clock windows aligned to local midnight."""
    # Treating wall-clock time as UTC makes the windows independent of time zones and DST transitions.
    wall_clock_rule = replace(rule, zone="UTC")
    return wall_clock_rule.table(wall_clock_rule.summarise(trips)).select(
        "vendor_id",
        F.to_date("window_start").alias("trip_date"),
        F.hour("window_start").alias("start_hour"),
        "trip_count",
        "first_pickup",
        "last_dropoff",
    )


def trips_in_reported_windows(trips: DataFrame, rule: ReportRule = LONG) -> DataFrame:
    """Return the individual trips in each reported window, ranked by arrival order."""
    matching_trips = rule.kept(with_block(trips, "seq")).withColumn(
        "duration", clock.wall_duration()
    )
    ranked = with_rank(matching_trips, WINDOW_KEYS, "seq").select(
        "seq",
        *WINDOW_KEYS,
        clock.floor_to(F.col("duration"), clock.MINUTE).alias("duration_minutes"),
        F.col("rank").alias("arrival_rank"),
        F.col("group_size").alias("trip_count"),
    )
    return clock.timestamps_to_utc(ranked.filter(rule.is_reported()))


def find_streaks(trips: DataFrame, rule: ReportRule = LONG) -> DataFrame:
    """Find each vendor's maximal runs of consecutive reported windows."""
    reported = rule.summarise(trips).filter(rule.is_reported())
    spans = reported.withColumns(
        {"span_start": F.col("window_start"), "span_last": rule.window_end()}
    )
    return clock.timestamps_to_utc(
        with_run_start(spans, gap=0)
        .groupBy("vendor_id", F.col("run_start").alias("streak_start"))
        .agg(
            F.max("span_last").alias("streak_end"),
            F.count("*").alias("window_count"),
            F.sum("trip_count").alias("trip_count"),
            F.max("trip_count").alias("peak_count"),
        )
    )


def sweep_thresholds(
    trips: DataFrame,
    minute_thresholds: Sequence[int] = SWEPT_MINUTES,
    trip_thresholds: Sequence[int] = SWEPT_TRIPS,
    rule: ReportRule = LONG,
) -> DataFrame:
    """Compute the report size for every combination of minimum duration and minimum trip count.

    One pass counts each window's trips for all duration thresholds. Those rows are then exploded per combination.
    """
    duration = F.col("duration")
    counts = [
        F.struct(
            F.lit(minutes).alias("min_minutes"),
            F.count_if(duration >= minutes * clock.MINUTE).alias("trips"),
        )
        for minutes in minute_thresholds
    ]
    report_sizes = (
        replace(rule, min_minutes=min(minute_thresholds))
        .kept(trips)
        .withColumn("duration", clock.wall_duration())
        .groupBy(*WINDOW_KEYS)
        .agg(F.array(*counts).alias("counts"))
        .select("vendor_id", F.inline("counts"))
        .withColumn("min_trips", F.explode(F.lit(list(trip_thresholds))))
        .filter(F.col("trips") >= F.greatest("min_trips", F.lit(1)))
        .groupBy("min_minutes", "min_trips")
        .agg(
            F.count("*").alias("reported_windows"),
            F.count_distinct("vendor_id").alias("reported_vendors"),
            F.sum("trips").alias("reported_trips"),
        )
    )
    return fill_parameter_grid(
        report_sizes, min_minutes=minute_thresholds, min_trips=trip_thresholds
    )


def daily_peak_concurrency(trips: DataFrame, rule: ReportRule = LONG) -> DataFrame:
    """Find the peak concurrency of matching trips at any pickup, and when it first occurred, per vendor and local day.

    Uses a sweep line: concurrency is the running sum of pickups minus drop-offs, which avoids a self-join.
    Events with the same timestamp are aggregated first, and the sweep runs in blocks of similar size.
    """
    start, end = (
        F.unix_micros(clock.to_instant(name, rule.zone))
        for name in ("pickup_ts", "dropoff_ts")
    )

    def make_event(ts: Column, pickups: int) -> Column:
        return F.struct(
            ts.alias("moment"),
            F.lit(pickups).alias("pickups"),
            F.lit(1 - pickups).alias("dropoffs"),
        )

    events = F.col("events")
    event_counts = (
        trips.filter(rule.keeps())
        .select(
            "vendor_id",
            F.array(make_event(start, 1), make_event(end, 0)).alias("events"),
        )
        .select(
            "vendor_id",
            F.inline(F.when(events[0]["moment"] < events[1]["moment"], events)),
        )
        .groupBy("vendor_id", "moment")
        .agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"))
    )
    event_blocks = with_block(
        event_counts,
        "moment",
        compute_block_bounds(trips, F.explode(F.array(start, end))),
    )
    concurrency = with_running_sum(
        event_blocks,
        "load",
        F.col("pickups") - F.col("dropoffs"),
        ["vendor_id"],
        "moment",
    )
    local_date = clock.utc_date(
        F.from_utc_timestamp(F.timestamp_micros("moment"), rule.zone)
    )
    peak_micros = F.max_by("moment", F.struct("load", -F.col("moment")))
    return clock.timestamps_to_utc(
        concurrency.filter(F.col("pickups") > 0)
        .groupBy("vendor_id", local_date.alias("pickup_date"))
        .agg(
            F.max("load").alias("peak_load"),
            F.timestamp_micros(peak_micros).alias("peak_at"),
        )
    )


def restate(
    trips: DataFrame, corrections: DataFrame, rule: ReportRule = LONG
) -> DataFrame:
    """Return the report rows that are added, removed or have a different count after applying corrections.

    The corrected table is never materialised: the new count includes the original trips that no valid
    correction references, plus each upsert that is the latest version of its trip.
    """
    valid_corrections = get_valid_corrections(corrections)
    corrected_keys = checkpoint(
        valid_corrections.select("seq", F.lit(True).alias("named")).distinct()
    )
    originals = (
        rule.kept(trips)
        .join(broadcast_if_small(corrected_keys), "seq", "left")
        .select(
            *WINDOW_KEYS,
            F.lit(True).alias("before"),
            F.col("named").isNull().alias("after"),
        )
    )
    upserts = rule.kept(get_latest_versions(valid_corrections)).select(
        *WINDOW_KEYS, F.lit(False).alias("before"), F.lit(True).alias("after")
    )
    old = F.col("old_count")
    new = F.col("new_count")
    min_trips = rule.min_trips or 1
    return clock.timestamps_to_utc(
        originals.unionByName(upserts)
        .groupBy(*WINDOW_KEYS)
        .agg(
            F.count_if("before").alias("old_count"),
            F.count_if("after").alias("new_count"),
        )
        .filter((old != new) & (F.greatest(old, new) >= min_trips))
        .withColumn(
            "restatement",
            F.when(old < min_trips, "added")
            .when(new < min_trips, "removed")
            .otherwise("changed"),
        )
    )
