"""Exact per-trip watermarks, computed in arrival order.

Spark's built-in watermark advances once per batch, so the rows it drops depend on batch boundaries.
This watermark depends only on ``seq`` and is deterministic across replays. The functions take ``events``
from ``match_rules``, and each ``job`` has its own watermark.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbline.functions import clock
from curbline.operators.lookup import broadcast_if_small
from curbline.operators.rules import ReportRule
from curbline.operators.running import with_earlier_max


def is_future_dated() -> Column:
    """Return whether a trip's pickup time is later than the time it was received."""
    return F.col("event_time") > F.col("received_at")


def valid_event_time() -> Column:
    """Return the event time, or null for a future-dated trip so that it cannot advance the watermark."""
    return F.when(~is_future_dated(), F.col("event_time"))


def with_watermark(bucketed_df: DataFrame) -> DataFrame:
    """Add ``watermark``: the maximum valid event time among a job's trips that arrived earlier.

    The trips must already be bucketed on ``seq`` by ``with_block``, and are all shuffled once. If you
    only need to identify late trips, ``find_window_closings`` is much cheaper.
    """
    return with_earlier_max(
        bucketed_df, "watermark", valid_event_time(), ["job"], "seq"
    )


def find_window_closings(
    events: DataFrame, rules: Sequence[ReportRule], delays: Sequence[int] = (0,)
) -> DataFrame:
    """Return the ``seq`` of the trip that closes each (``job``, ``window_end``) window, for each delay.

    A window is closed by the first trip to arrive with a valid event time at least ``delay`` microseconds
    past the window end. Trips are pre-aggregated into time slots aligned with all such deadlines, so
    the output and shuffle sizes scale with the time range rather than the number of trips.
    """
    slot_micros = math.gcd(*(rule.window_length for rule in rules), *delays)
    slots = events.groupBy(
        "job", "window_end", clock.window_start("event_time", slot_micros).alias("slot")
    ).agg(F.min(F.when(~is_future_dated(), F.col("seq"))).alias("first_seq"))
    # Add each window end to the timeline as a marker row with no trips, then search forward from it.
    timeline_entries = F.array(
        F.struct(
            F.col("slot").alias("moment"), "first_seq", F.lit(False).alias("is_end")
        ),
        F.struct(
            F.col("window_end").alias("moment"),
            F.lit(None).alias("first_seq"),
            F.lit(True).alias("is_end"),
        ),
    )
    window_spec = Window.partitionBy("job").orderBy(F.unix_micros("moment").desc())
    deadline_frames = [
        window_spec.rangeBetween(Window.unboundedPreceding, -delay) for delay in delays
    ]
    return (
        slots.select("job", F.inline(timeline_entries))
        .withColumn(
            "closed_by",
            F.array(*(F.min("first_seq").over(frame) for frame in deadline_frames)),
        )
        .filter("is_end")
        .select("job", F.col("moment").alias("window_end"), "closed_by")
        .distinct()
    )


def with_window_closings(events: DataFrame, closings: DataFrame) -> DataFrame:
    """Add ``closed_by`` from the cached or checkpointed result of ``find_window_closings``."""
    return events.join(broadcast_if_small(closings), ["job", "window_end"])


def is_late(delay_index: int = 0) -> Column:
    """Return whether a trip arrived after its window closed, for the delay at ``delay_index``."""
    return F.coalesce(F.col("closed_by")[delay_index] < F.col("seq"), F.lit(False))
