"""Simulate the effect of out-of-order data on streaming jobs: dropped trips and how much lateness to allow."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbline.analysis.grid import fill_parameter_grid
from curbline.functions import clock
from curbline.operators.lateness import (
    find_window_closings,
    is_late,
    valid_event_time,
    with_window_closings,
    with_watermark,
)
from curbline.operators.rules import STANDARD_RULES, ReportRule, match_rules
from curbline.operators.running import with_block
from curbline.operators.windows import WINDOW_KEYS
from curbline.sources.files import checkpoint

DELAY_MINUTES = (0, 5, 15, 60, 360, 1440)
GRACE_HOURS = (1, 3, 4, 6, 12, 24, 72, 240)


def find_late_trips(
    trips: DataFrame, rules: Sequence[ReportRule] = STANDARD_RULES
) -> DataFrame:
    """Return each job's trips that arrived after their window closed, assuming a watermark delay of zero."""
    watermarked = with_watermark(match_rules(with_block(trips, "seq"), rules))
    late_trips = watermarked.filter(F.col("window_end") <= F.col("watermark"))
    return clock.timestamps_to_utc(
        late_trips.select("job", "seq", *WINDOW_KEYS, "watermark")
    )


def sweep_delays(
    trips: DataFrame,
    rules: Sequence[ReportRule] = STANDARD_RULES,
    delays: Sequence[int] = DELAY_MINUTES,
) -> DataFrame:
    """Count dropped late trips and affected vendor windows per job and watermark delay in minutes."""
    events = match_rules(trips, rules)
    closings = checkpoint(
        find_window_closings(events, rules, [delay * clock.MINUTE for delay in delays])
    )
    late_counts = [
        F.struct(
            F.lit(delay).alias("delay_minutes"),
            F.count_if(is_late(index)).alias("late"),
        )
        for index, delay in enumerate(delays)
    ]
    counts = (
        with_window_closings(events, closings)
        .groupBy("job", *WINDOW_KEYS)
        .agg(F.count("*").alias("kept"), F.array(*late_counts).alias("losses"))
        .select("job", "kept", F.inline("losses"))
        .groupBy("job", "delay_minutes")
        .agg(
            F.sum("kept").alias("kept_trips"),
            F.sum("late").alias("late_trips"),
            F.count_if(F.col("late") > 0).alias("hit_windows"),
        )
    )
    return fill_parameter_grid(
        counts, job=[rule.name for rule in rules], delay_minutes=delays
    )


def sweep_deadlines(
    trips: DataFrame,
    rules: Sequence[ReportRule] = STANDARD_RULES,
    grace_hours: Sequence[int] = GRACE_HOURS,
) -> DataFrame:
    """Measure report completeness per job and grace period in hours, if each window were published at that deadline.

    Of the rows in the complete report, ``exact_windows`` would have all their trips by the deadline,
    ``short_windows`` would be undercounted, and ``missing_windows`` would not appear at all.
    """
    arrival_delay = clock.elapsed("window_end", "received_at")
    on_time_counts = [
        F.struct(
            F.lit(hours).alias("grace_hours"),
            F.count_if(F.col("wait") < hours * clock.HOUR).alias("in_time"),
        )
        for hours in grace_hours
    ]
    total = F.col("total")
    on_time = F.col("in_time")
    min_trips = F.greatest("min_trips", F.lit(1))
    completeness = (
        match_rules(trips, rules)
        .withColumn("wait", arrival_delay)
        .groupBy("job", "min_trips", *WINDOW_KEYS)
        .agg(F.count("*").alias("total"), F.array(*on_time_counts).alias("arrived"))
        .filter(total >= min_trips)
        .select("job", "min_trips", "total", F.inline("arrived"))
        .groupBy("job", "grace_hours")
        .agg(
            F.count_if(on_time == total).alias("exact_windows"),
            F.count_if((on_time < total) & (on_time >= min_trips)).alias(
                "short_windows"
            ),
            F.count_if(on_time < min_trips).alias("missing_windows"),
            F.sum(total - on_time).alias("missed_trips"),
        )
    )
    return fill_parameter_grid(
        completeness, job=[rule.name for rule in rules], grace_hours=grace_hours
    )


def daily_watermarks(
    trips: DataFrame, rules: Sequence[ReportRule] = STANDARD_RULES
) -> DataFrame:
    """Compute the watermark per job and UTC date received, with and without future-dated trips."""
    running_window = Window.partitionBy("job").orderBy("received_date")
    daily = (
        match_rules(trips, rules)
        .groupBy("job", clock.utc_date("received_at").alias("received_date"))
        .agg(
            F.count("*").alias("kept_trips"),
            F.max("event_time").alias("watermark"),
            F.max(valid_event_time()).alias("guarded_watermark"),
        )
    )
    watermarks = {
        name: F.max(name).over(running_window)
        for name in ("watermark", "guarded_watermark")
    }
    return clock.timestamps_to_utc(daily.withColumns(watermarks))
