"""Sessionise each vendor's events into activity spans separated by inactivity gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbline.functions import clock

# Sentinel bounds for open-ended gaps, in microseconds.
START_OF_TIME, END_OF_TIME = -(2**63), 2**63 - 1


def aggregate_to_spans(
    events: DataFrame, time_col: str, gap: int, **aggregates: Column
) -> DataFrame:
    """Aggregate events into one span (``span_start`` to ``span_last``) per vendor and slot of length ``gap``.

    No gap within a slot can exceed ``gap`` microseconds, so no session boundary is lost. The row count
    per vendor is then bounded by the time range rather than the number of events.
    """
    return (
        events.groupBy("vendor_id", clock.window_start(time_col, gap).alias("_slot"))
        .agg(
            F.min(time_col).alias("span_start"),
            F.max(time_col).alias("span_last"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        .drop("_slot")
    )


def with_run_start(spans: DataFrame, gap: int) -> DataFrame:
    """Add ``run_start``, the session start shared by a vendor's spans that overlap or are at most ``gap`` apart."""
    window_spec = Window.partitionBy("vendor_id").orderBy("span_start", "span_last")
    prev_max_end = F.max("span_last").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = F.coalesce(
        clock.elapsed(prev_max_end, "span_start") > gap, F.lit(True)
    )
    return spans.withColumn(
        "run_start", F.when(is_run_start, F.col("span_start"))
    ).withColumn("run_start", F.max("run_start").over(window_spec))


def subtract_spans(
    gaps: DataFrame, spans: DataFrame, threshold_micros: int
) -> DataFrame:
    """Subtract each vendor's ``spans`` from its ``gaps``, keeping intervals longer than ``threshold_micros``.

    A gap runs from ``since`` to ``until``, in microseconds, and a vendor's gaps do not overlap. A zero-length
    span still splits a gap in two. Uses a single sweep-line pass in which gaps count +1 and spans count -1.
    """

    def explode_endpoints(
        intervals: DataFrame, start: Column, end: Column, step: int
    ) -> DataFrame:
        endpoints = (
            F.struct(ts.alias("since"), F.lit(delta).alias("step"))
            for ts, delta in ((start, step), (end, -step))
        )
        return intervals.select("vendor_id", F.inline(F.array(*endpoints)))

    gap_endpoints = explode_endpoints(gaps, F.col("since"), F.col("until"), 1)
    span_endpoints = explode_endpoints(
        spans, F.unix_micros("span_start"), F.unix_micros("span_last"), -1
    )
    window_spec = Window.partitionBy("vendor_id").orderBy("since")
    return (
        gap_endpoints.union(span_endpoints)
        .withColumn("depth", F.sum("step").over(window_spec))
        .withColumn("until", F.lead("since").over(window_spec))
        .filter(
            (F.col("depth") > 0)
            & (F.col("until") > F.try_add("since", F.lit(threshold_micros)))
        )
        .select("vendor_id", "since", "until")
    )
