"""Streaming jobs whose results are defined per trip in ``seq`` order, regardless of batch boundaries.

Input must be ordered by ``seq`` across batches. Rows within a batch can be in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbline.functions import clock
from curbline.operators.lateness import (
    find_window_closings,
    is_late,
    valid_event_time,
    with_window_closings,
)
from curbline.operators.rules import AIRPORT, LONG, ReportRule, match_rules
from curbline.operators.windows import WINDOW_KEYS, merge_summaries, summarise_trips
from curbline.session import cached
from curbline.sources.versioned import BY_WINDOW_DAY
from curbline.streaming.base import MicroBatchJob, check_order

TRIP_COLUMNS = (
    "seq",
    "received_at",
    "vendor_id",
    "pickup_ts",
    "dropoff_ts",
    "passenger_count",
)


class OnTimeStream(MicroBatchJob):
    """Builds a windowed report with a zero-delay watermark that advances with every trip.

    Late trips, whose window was closed by an earlier trip, go to the ``dropped`` table. Each window is
    appended once to the ``report`` table, when it closes or on ``finish``. Only open windows are
    kept in state.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rule: ReportRule = AIRPORT
    ) -> None:
        super().__init__(spark, folder)
        self.rule = rule
        self.open_windows = self.table("open", WINDOW_KEYS)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return match_rules(stream_df, [self.rule]).select(
            *TRIP_COLUMNS, "job", "event_time", "window_start", "window_end"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        previous = self.open_windows.facts(before=batch_id)
        progress = batch_df.agg(
            F.min("seq").alias("first_seq"),
            F.greatest(F.max("seq"), F.lit(previous.get("last_seq"))).alias("last_seq"),
            F.greatest(
                F.unix_micros(F.max(valid_event_time())),
                F.lit(previous.get("watermark")),
            ).alias("watermark"),
        ).first()
        check_order(progress.first_seq, previous.get("last_seq"))

        late = self._is_closed(previous.get("watermark")) | is_late()
        with cached(find_window_closings(batch_df, [self.rule])) as closings:
            trips = with_window_closings(batch_df, closings)
            self.append(
                "dropped",
                batch_id,
                clock.timestamps_to_utc(
                    trips.filter(late).select(*TRIP_COLUMNS, "window_start")
                ),
            )
            incoming = summarise_trips(trips.filter(~late))
            existing = self.open_windows.read(before=batch_id, like=incoming)
            with cached(merge_summaries(existing.unionByName(incoming))) as summary:
                is_closed = self._is_closed(progress.watermark)
                self.append(
                    "report", batch_id, self.rule.table(summary.filter(is_closed))
                )
                self.open_windows.replace(
                    batch_id, summary.filter(~is_closed), progress.asDict()
                )

    def _is_closed(self, watermark: int | None) -> Column:
        return (
            F.lit(False)
            if watermark is None
            else F.unix_micros(self.rule.window_end()) <= watermark
        )

    def finish(self) -> None:
        """Flush the windows that are still open at the end of the input.

        They are written under the next batch ID, so they are overwritten if the stream resumes.
        """
        metadata = self.open_windows.latest()
        if metadata:
            self.append(
                "report", metadata.number + 1, self.rule.table(self.open_windows.read())
            )

    def result(self) -> DataFrame:
        return self.appended("report").drop("batch")


class EarlyAlertStream(MicroBatchJob):
    """Appends an alert to the ``alerts`` table in the batch where a window reaches its trip threshold.

    State holds each window's first trips, up to the threshold. Spark applies that limit in every
    task before the shuffle, so a skewed window costs no more than any other.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rule: ReportRule = LONG
    ) -> None:
        super().__init__(spark, folder)
        self.rule = rule
        self.threshold = rule.min_trips or 1
        self.leaders = self.table(
            "leaders", [*WINDOW_KEYS, "seq"], cluster_by=BY_WINDOW_DAY
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return self.rule.kept(stream_df).select(
            *WINDOW_KEYS, "seq", "received_at", "pickup_ts", "dropoff_ts"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        seq_window = Window.partitionBy(*WINDOW_KEYS).orderBy("seq")

        def take_first_n(trips: DataFrame) -> DataFrame:
            return trips.withColumn("place", F.row_number().over(seq_window)).filter(
                F.col("place") <= self.threshold
            )

        prev_seq = self.leaders.facts(before=batch_id).get("last_seq")
        with cached(take_first_n(batch_df).drop("place")) as incoming:
            first_seq, last_seq = incoming.agg(
                F.min("seq"), F.greatest(F.max("seq"), F.lit(prev_seq))
            ).first()
            check_order(first_seq, prev_seq)
            existing = self.leaders.lookup(incoming, WINDOW_KEYS, before=batch_id)
            ranked = take_first_n(
                incoming.withColumn("is_new", F.lit(True)).unionByName(
                    existing, allowMissingColumns=True
                )
            )
            first_pickup = F.first("pickup_ts").over(seq_window)
            with cached(
                ranked.withColumn("first_pickup", first_pickup).filter("is_new")
            ) as new_trips:
                alerts = new_trips.filter(F.col("place") == self.threshold).select(
                    *WINDOW_KEYS,
                    F.col("seq").alias("trigger_seq"),
                    F.col("received_at").alias("alert_at"),
                    "first_pickup",
                    F.col("dropoff_ts").alias("trigger_dropoff"),
                )
                self.append("alerts", batch_id, clock.timestamps_to_utc(alerts))
                self.leaders.upsert(
                    batch_id,
                    new_trips.select(*batch_df.columns),
                    facts={"last_seq": last_seq},
                )

    def result(self) -> DataFrame:
        return self.appended("alerts").drop("batch")
