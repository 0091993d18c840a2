"""Data quality checks on raw trip lines, given as a table of ``line_id``, ``file_name`` and ``line``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.functions import clock
from curbline.functions.fields import (
    parse_integer,
    parse_overflowing_time,
    parse_time,
    split_fields,
)
from curbline.operators.decode import compute_once, decode_lines
from curbline.operators.rules import STANDARD_RULES, ReportRule
from curbline.operators.running import BLOCK, with_block, with_earlier_max

# Every overflowing timestamp contains one of these: a day that is out of range for some month, or hour 24.
OVERFLOW_HINTS = ("-02-29 ", "-02-30 ", "-31 ", " 24:00:00")


def profile_fields(lines: DataFrame) -> DataFrame:
    """Profile each comma-separated field position: line count, counts by value type and maximum length."""
    text = F.col("text")
    return (
        lines.select(F.posexplode(split_fields("line")).alias("field_position", "text"))
        .groupBy("field_position")
        .agg(
            F.count("*").alias("present"),
            F.count_if(text == "").alias("empty_values"),
            F.count(parse_integer(text)).alias("integer_values"),
            F.count(parse_time(text)).alias("time_values"),
            F.max(F.length(text)).alias("max_length"),
        )
    )


def check_strict_run(
    lines: DataFrame, rules: Sequence[ReportRule] = STANDARD_RULES
) -> DataFrame:
    """For each file and job, count the lines that would fail a strict run and identify the first."""
    fatal_line_ids = [F.when(rule.is_stopped(), F.col("line_id")) for rule in rules]
    per_job = [
        F.struct(
            F.lit(rule.name).alias("job"),
            F.count("*").alias("line_count"),
            F.count(line_id).alias("fatal_lines"),
            F.min(line_id).alias("first_fatal_line_id"),
        )
        for rule, line_id in zip(rules, fatal_line_ids)
    ]
    per_file = (
        decode_lines(lines).groupBy("file_name").agg(F.array(*per_job).alias("jobs"))
    )
    return per_file.select("file_name", F.inline("jobs"))


def recover_overflowing_times(lines: DataFrame) -> DataFrame:
    """Return the lines that become parseable once a timestamp such as November 31 or 24:00:00 is repaired."""

    def parse_time_field(position: int, name: str) -> list[Column]:
        text = F.get("texts", position)
        return [
            parse_overflowing_time(text).alias(f"{name}_ts"),
            parse_time(text).isNull().alias(f"{name}_repaired"),
        ]

    candidates = lines.filter(
        F.greatest(*(F.col("line").contains(hint) for hint in OVERFLOW_HINTS))
    )
    parsed = compute_once(
        candidates.withColumn("texts", split_fields("line", 3)),
        *parse_time_field(1, "pickup"),
        *parse_time_field(2, "dropoff"),
    )
    return (
        parsed.filter(F.col("pickup_ts").isNotNull() & F.col("dropoff_ts").isNotNull())
        .filter(F.col("pickup_repaired") | F.col("dropoff_repaired"))
        .select(
            "line_id", "pickup_ts", "dropoff_ts", "pickup_repaired", "dropoff_repaired"
        )
    )


def pickup_instants(lines: DataFrame, time_zone: str = clock.FLEET_ZONE) -> DataFrame:
    """Return the ``event_time`` of every line with a valid pickup, as input for ``find_out_of_order``."""
    pickups = decode_lines(with_block(lines, "line_id"), ["pickup_ts"]).filter(
        F.col("pickup_ts").isNotNull()
    )
    return pickups.select(
        "line_id",
        "file_name",
        BLOCK,
        clock.to_instant("pickup_ts", time_zone).alias("event_time"),
    )


def find_out_of_order(pickups: DataFrame) -> DataFrame:
    """Return the lines whose pickup precedes that of an earlier line in the same file, with the lag in seconds."""
    with_running_max = with_earlier_max(
        pickups, "reached", F.col("event_time"), ["file_name"], "line_id"
    )
    lag_seconds = clock.truncate(clock.elapsed("event_time", "reached"), clock.SECOND)
    return with_running_max.filter(lag_seconds > 0).select(
        "line_id", "file_name", lag_seconds.alias("behind_seconds")
    )
