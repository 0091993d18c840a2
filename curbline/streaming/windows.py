"""Windowed reports built on Spark's native streaming aggregation and watermarks."""

from __future__ import annotations

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.functions import clock
from curbline.operators.lateness import is_future_dated, valid_event_time
from curbline.operators.rules import AIRPORT, LONG, ReportRule
from curbline.operators.windows import WINDOW_KEYS, WindowReport
from curbline.session import cached
from curbline.sources.files import staged
from curbline.sources.versioned import BY_WINDOW_DAY
from curbline.streaming.base import SUMMARY_PARTITIONS, MicroBatchJob

# Most out-of-order events are only minutes late; one hour covers them without keeping windows open for long.
LIVE_DELAY = timedelta(hours=1)

# A delay so large that no event time can advance the watermark.
UNBOUNDED_DELAY = timedelta(days=366 * 10_000)


class WindowReportStream(MicroBatchJob):
    """Incrementally upserts any ``WindowReport`` into a table. Windows never close, so no late data is dropped.

    The state store defaults to the session's shuffle partition count. A report with few keys runs faster
    with fewer ``state_partitions``, but the value cannot be changed after the first run.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        report: WindowReport,
        state_partitions: int | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self.state_partitions = state_partitions
        self.report = report
        self.windows = self.table(
            "windows", [*report.keys, "window_start"], cluster_by=BY_WINDOW_DAY
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return self.report.summarise(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.windows.upsert(batch_id, batch_df)

    def result(self) -> DataFrame:
        return clock.timestamps_to_utc(self.report.shown(self.windows.read()))


class LiveReportStream(MicroBatchJob):
    """Publishes a window as soon as it has enough trips, and updates it until the watermark closes it.

    State is kept only for open windows. The ``dropped`` table counts late and future-dated trips
    per batch and window. Spark advances the watermark between batches, so which trips are late
    depends on the batch boundaries.
    """

    output_mode = "update"
    state_partitions = SUMMARY_PARTITIONS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: ReportRule = AIRPORT,
        delay: timedelta = LIVE_DELAY,
    ) -> None:
        super().__init__(spark, folder)
        self.rule = rule
        self.delay = delay
        self.windows = self.table("windows", WINDOW_KEYS, cluster_by=BY_WINDOW_DAY)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Spark's late-row metric is measured after partial aggregation, so it does not count individual trips.
        # Union the raw trips with the aggregates instead: a trip was late if its window was not updated.
        events_df = self.rule.kept(stream_df)
        passthrough_df = events_df.select(
            *WINDOW_KEYS, is_future_dated().alias("future_dated")
        )
        valid_df = events_df.drop("window_start").filter(~is_future_dated())
        watermarked_df = valid_df.withWatermark(
            "event_time", clock.interval(self.delay)
        )
        summary_df = self.rule.definition().aggregate(watermarked_df, True)
        return summary_df.unionByName(passthrough_df, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        metric_cols = [
            name
            for name in batch_df.columns
            if name not in (*WINDOW_KEYS, "future_dated")
        ]
        per_window_df = batch_df.groupBy(*WINDOW_KEYS).agg(
            *(F.max(name).alias(name) for name in metric_cols),
            F.when(F.max("trip_count").isNull(), F.count_if(~F.col("future_dated")))
            .otherwise(0)
            .alias("late_trips"),
            F.count_if("future_dated").alias("future_trips"),
        )
        with cached(per_window_df) as windows_df:
            self.windows.upsert(
                batch_id,
                windows_df.filter(F.col("trip_count").isNotNull()).select(
                    *WINDOW_KEYS, *metric_cols
                ),
            )
            dropped_df = windows_df.filter(
                (F.col("late_trips") > 0) | (F.col("future_trips") > 0)
            )
            self.append(
                "dropped",
                batch_id,
                dropped_df.select(*WINDOW_KEYS, "late_trips", "future_trips"),
            )

    def result(self) -> DataFrame:
        """Return the metrics, ``reported`` flag and dropped-trip counts for every window that received a trip."""
        count_cols = ("trip_count", "passengers", "late_trips", "future_trips")
        merged_df = (
            self.windows.read()
            .unionByName(self.appended("dropped"), allowMissingColumns=True)
            .groupBy(*WINDOW_KEYS)
            .agg(
                *(F.max(name).alias(name) for name in ("first_pickup", "last_dropoff")),
                *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols),
            )
        )
        return clock.timestamps_to_utc(
            merged_df.withColumn(
                "reported", (F.col("trip_count") > 0) & self.rule.is_reported()
            )
        )


class _PublishOnceStream(MicroBatchJob):
    """Appends each window to the ``report`` CSV folder once ``clock_time`` passes the window end plus ``delay``.

    Closed windows are evicted from state. Every trip matching the rule is either aggregated into its window
    or written to the ``missed`` table.
    """

    state_partitions = SUMMARY_PARTITIONS

    def __init__(
        self, spark: SparkSession, folder: str, rule: ReportRule, delay: timedelta
    ) -> None:
        super().__init__(spark, folder)
        self.rule = rule
        self.delay = delay
        self.progress = self.table("progress", [])

    @abstractmethod
    def clock_time(self) -> Column:
        """Return the timestamp that drives the watermark, or null for rows that should not advance it.

        Evaluated for every input row, whether or not it matches the rule.
        """

    @abstractmethod
    def lines(self, summary_df: DataFrame) -> DataFrame:
        """Format closed windows as report lines."""

    def in_time(self) -> Column:
        """Return a predicate for matching trips that are eligible for aggregation while their window is open."""
        return F.lit(True)

    def check_late(self, late_df: DataFrame) -> None:
        """Hook to validate trips that were dropped only because their window had already closed."""

    def settings(self) -> dict[str, str]:
        return super().settings() | {
            "spark.sql.streaming.multipleWatermarkPolicy": "max"
        }

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Windows are assigned by pickup time but closed by clock_time(). The event-time watermark therefore gets
        # an unbounded delay, and a second watermark tracks clock_time() on rows that bypass the aggregation.
        eligible_df = (
            self.rule.kept(stream_df).filter(self.in_time()).drop("window_start")
        )
        summary_df = self.rule.definition().aggregate(
            eligible_df.withWatermark("event_time", clock.interval(UNBOUNDED_DELAY)),
            True,
        )
        passthrough_df = self.rule.with_windows(stream_df).select(
            F.coalesce(self.clock_time(), F.timestamp_micros(F.lit(0))).alias("clock"),
            F.when(
                self.rule.keeps(), F.struct("seq", *WINDOW_KEYS, "received_at")
            ).alias("trip"),
        )
        passthrough_df = passthrough_df.withWatermark(
            "clock", clock.interval(self.delay)
        )
        return summary_df.select(F.struct("*").alias("closed")).unionByName(
            passthrough_df, allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark's watermark is in epoch milliseconds. Windows close one batch after clock_time() advances,
        # and Spark starts dropping their late trips one batch after that.
        watermarks = self.progress.facts(before=batch_id).get("watermarks", [0, 0])
        is_late = F.unix_millis(self.rule.window_end()) <= watermarks[0]
        flattened_df = batch_df.select("closed", "clock", "trip", "trip.*")
        missed_trip = F.when(is_late | ~self.in_time(), F.col("trip"))
        with staged(
            flattened_df.groupBy("closed", missed_trip.alias("lost")).agg(
                F.max("clock").alias("clock")
            )
        ) as staged_df:
            missed_df = staged_df.filter(F.col("lost").isNotNull()).select("lost.*")
            self.check_late(missed_df.filter(self.in_time()))
            self.append("missed", batch_id, clock.timestamps_to_utc(missed_df))
            closed_df = staged_df.filter(F.col("closed").isNotNull()).select("closed.*")
            self.lines(closed_df).write.mode("overwrite").csv(
                f"{self.folder}/report/batch={batch_id}"
            )
            batch_watermark = (
                F.unix_millis(F.max("clock"))
                - clock.micros(self.delay) // clock.MILLISECOND
            )
            (next_watermark,) = staged_df.agg(
                F.greatest(batch_watermark, F.lit(watermarks[1]))
            ).first()
        self.progress.replace(
            batch_id,
            self.spark.range(0),
            {"watermarks": [watermarks[1], next_watermark]},
        )

    def missed_count(self) -> int:
        """Return the number of matching trips that arrived too late for their window."""
        return self.appended("missed").count()

    def published(self, schema: str) -> DataFrame:
        """Read the report lines published so far."""
        return self.spark.read.csv(
            f"{self.folder}/report", schema, mode="FAILFAST", recursiveFileLookup=True
        )


class ClosedWindowCsvStream(_PublishOnceStream):
    """Appends each report line once the pickup time of matching trips passes the window end plus ``delay``.

    Future-dated trips are aggregated normally but do not advance the watermark, as one would close every window.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: ReportRule,
        delay: timedelta = timedelta(0),
    ) -> None:
        super().__init__(spark, folder, rule, delay)

    def clock_time(self) -> Column:
        return F.when(self.rule.keeps(), valid_event_time())

    def lines(self, summary_df: DataFrame) -> DataFrame:
        return self.rule.printed(summary_df)

    def result(self) -> DataFrame:
        return self.published(self.rule.printed_schema("bigint"))


class DeadlineStream(_PublishOnceStream):
    """Publishes each window's final result once arrival time passes the window end plus a fixed ``grace`` period.

    Trips that miss the deadline are written to the ``missed`` table. Input must be ordered by ``received_at``:
    the stream fails on a trip that was received on time but delivered after its window closed.
    """

    COLUMNS = {
        "vendor_id": "bigint",
        "window_start": "timestamp_ntz",
        "trip_count": "bigint",
        "first_pickup": "timestamp_ntz",
        "last_dropoff": "timestamp_ntz",
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: ReportRule = LONG,
        grace: timedelta = timedelta(hours=6),
    ) -> None:
        super().__init__(spark, folder, rule, grace)

    def clock_time(self) -> Column:
        return F.col("received_at")

    def in_time(self) -> Column:
        return F.col("received_at") < clock.shift(
            self.rule.window_end(), clock.micros(self.delay)
        )

    def check_late(self, late_df: DataFrame) -> None:
        for trip in late_df.select("seq").take(1):
            raise ValueError(
                f"this stream needs rising received_at, but trip {trip.seq} came after its window closed"
            )

    def lines(self, summary_df: DataFrame) -> DataFrame:
        closed_df = clock.timestamps_to_utc(
            summary_df.filter(self.rule.is_reported()).select(*self.COLUMNS)
        )
        return closed_df.select(*(F.col(name).cast("string") for name in self.COLUMNS))

    def result(self) -> DataFrame:
        published_df = self.published(
            ", ".join(f"{name} string" for name in self.COLUMNS)
        )
        return published_df.select(
            *(F.col(name).cast(data_type) for name, data_type in self.COLUMNS.items())
        )
