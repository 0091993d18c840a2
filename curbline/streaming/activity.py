"""Streaming jobs that sessionize airport trips and detect gaps in vendor feeds.

A late row can extend a session, merge two sessions or split a gap of any age, so no watermark is used.
Each batch is pre-aggregated into short spans, which are then merged with only the nearby stored state.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbline.functions import clock
from curbline.operators.rules import AIRPORT, ReportRule
from curbline.operators.spans import (
    END_OF_TIME,
    START_OF_TIME,
    subtract_spans,
    aggregate_to_spans,
    with_run_start,
)
from curbline.session import cached
from curbline.sources.versioned import VersionedTable
from curbline.streaming.base import MicroBatchJob

# The key includes the run's end time in microseconds so that Parquet predicate pushdown can skip older runs.
RUN_END = "last_micros"
RUN_KEYS = ("vendor_id", "span_start", RUN_END)


def _with_run_key(spans: DataFrame) -> DataFrame:
    return spans.withColumn(RUN_END, F.unix_micros("span_last"))


def find_nearby_runs(runs: DataFrame, spans: DataFrame, gap: int) -> DataFrame:
    """Return the stored runs within ``gap`` microseconds of the time range covered by ``spans``."""
    start, end = spans.agg(
        F.unix_micros(F.min("span_start")), F.unix_micros(F.max("span_last"))
    ).first()
    if start is None:
        return runs.limit(0)
    return runs.filter(
        (F.col(RUN_END) >= start - gap) & (F.unix_micros("span_start") <= end + gap)
    )


def _extend_runs(
    table: VersionedTable,
    batch_id: int,
    spans: DataFrame,
    gap: int,
    sum_cols: Sequence[str],
) -> None:
    """Merge new spans into stored runs, upserting only the changed runs and deleting those they replace."""
    with cached(_with_run_key(spans)) as new:
        existing = find_nearby_runs(
            table.read(before=batch_id, like=new), new, gap
        ).withColumn("is_new", F.lit(False))
        sessionized = with_run_start(
            new.withColumn("is_new", F.lit(True)).unionByName(existing), gap
        )
        has_changes = F.bool_or("is_new").over(
            Window.partitionBy("vendor_id", "run_start")
        )
        with cached(
            sessionized.withColumn("changes", has_changes).filter("changes")
        ) as affected_spans:
            merged = affected_spans.groupBy(
                "vendor_id", F.col("run_start").alias("span_start")
            ).agg(
                F.max("span_last").alias("span_last"),
                *(F.sum(name).alias(name) for name in sum_cols),
            )
            table.upsert(
                batch_id,
                _with_run_key(merged),
                deletes=affected_spans.filter(~F.col("is_new")),
            )


class SessionStream(MicroBatchJob):
    """Sessionizes each vendor's trips that match the rule. Inactivity longer than ``gap`` starts a new session."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: ReportRule = AIRPORT,
        gap: timedelta = timedelta(minutes=30),
    ) -> None:
        super().__init__(spark, folder)
        self.rule = rule
        self.gap = clock.micros(gap)
        self.sessions = self.table("sessions", RUN_KEYS, cluster_by=RUN_END)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return self.rule.kept(stream_df).select(
            "vendor_id", "event_time", "passenger_count"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        measures = {"trips": F.count("*"), "passengers": F.sum("passenger_count")}
        spans = aggregate_to_spans(batch_df, "event_time", self.gap, **measures)
        _extend_runs(self.sessions, batch_id, spans, self.gap, list(measures))

    def result(self) -> DataFrame:
        renames = {"span_start": "session_start", "span_last": "session_last"}
        return clock.timestamps_to_utc(
            self.sessions.read().drop(RUN_END).withColumnsRenamed(renames)
        )


class SilenceStream(MicroBatchJob):
    """Detects gaps longer than ``tolerance`` in which no rows arrived from a vendor.

    A gap is reported with a null ``resumed_at`` once the overall feed has advanced past the tolerance,
    and is closed by the vendor's next row. Rows with a null vendor only advance the feed's end time.

    The ``gaps`` table stores these intervals, plus the unbounded ones before each vendor's first row and
    after its last. New rows can only shrink or split a gap, so a batch rewrites just its vendors' gaps
    in the time range it covers.
    """

    state_format = 2

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tolerance: timedelta = timedelta(hours=6),
    ) -> None:
        super().__init__(spark, folder)
        self.tolerance = clock.micros(tolerance)
        self.gaps = self.table(
            "gaps", ["vendor_id", "since", "until"], cluster_by="until"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("vendor_id", "received_at").filter(
            F.col("received_at").isNotNull()
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            aggregate_to_spans(batch_df, "received_at", self.tolerance)
        ) as spans:
            start, end = spans.agg(
                F.unix_micros(F.min("span_start")), F.unix_micros(F.max("span_last"))
            ).first()
            end_times = (self.gaps.facts(before=batch_id).get("feed_end"), end)
            feed_end = max((ts for ts in end_times if ts is not None), default=None)

            vendor_spans = spans.filter(F.col("vendor_id").isNotNull())
            unbounded_gap = {"since": F.lit(START_OF_TIME), "until": F.lit(END_OF_TIME)}
            vendors = (
                vendor_spans.select("vendor_id").distinct().withColumns(unbounded_gap)
            )

            # Every known vendor has an open-ended gap, which distinguishes it from a new vendor.
            overlaps = (F.col("until") > start) & (F.col("since") < end)
            candidates = self.gaps.read(before=batch_id, like=vendors).filter(
                overlaps | (F.col("until") == END_OF_TIME)
            )
            with cached(candidates.join(vendors, "vendor_id", "left_semi")) as existing:
                gaps = existing.unionByName(
                    vendors.join(existing, "vendor_id", "left_anti")
                )
                remaining = subtract_spans(gaps, vendor_spans, self.tolerance)
                self.gaps.upsert(
                    batch_id, remaining, deletes=existing, facts={"feed_end": feed_end}
                )

    def result(self) -> DataFrame:
        # Read feed_end before the gaps: while the stream is running, a newer value could report a false gap.
        feed_end = F.lit(self.gaps.facts().get("feed_end")).cast("long")
        gap_start = F.when(F.col("since") > START_OF_TIME, F.col("since"))
        gap_end = F.when(F.col("until") < END_OF_TIME, F.col("until"))
        duration = F.coalesce(gap_end, feed_end) - gap_start
        gaps = (
            self.gaps.read()
            .filter(duration > self.tolerance)
            .select(
                "vendor_id",
                F.timestamp_micros(gap_start).alias("silent_since"),
                F.timestamp_micros(gap_end).alias("resumed_at"),
                clock.truncate(duration, clock.SECOND).alias("silent_seconds"),
            )
        )
        return clock.timestamps_to_utc(gaps)
