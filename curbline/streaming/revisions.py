"""Streaming jobs in which a later row can retract an earlier row's contribution.

A window's first and last trip cannot be retracted using its summary alone, so these jobs also store the
contributing trips. New trips are merged incrementally into their window's summary, and only windows with
a retraction are recomputed from the stored trips. Rows may arrive in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.operators.corrections import get_valid_corrections, get_latest_versions
from curbline.operators.decode import TRIP_FIELDS
from curbline.operators.duplicates import get_dedup_columns
from curbline.operators.rules import AIRPORT, ReportRule
from curbline.operators.windows import WINDOW_KEYS, merge_summaries, summarise_trips
from curbline.session import cached
from curbline.sources.files import staged
from curbline.sources.versioned import BY_WINDOW_DAY, VersionedTable
from curbline.streaming.base import MicroBatchJob

MEMBER_COLUMNS = (*WINDOW_KEYS, "seq", "pickup_ts", "dropoff_ts", "passenger_count")

# Cluster by sequence number range so that lookups of recent trips skip old files.
BY_SEQ_RANGE = "shiftright(seq, 27)"

# Duplicates share the original's pickup time, so lookups of recent trips skip the earlier part of a large window.
BY_PICKUP_MINUTE = (
    "timestampdiff(MINUTE, TIMESTAMP_NTZ'1970-01-01 00:00:00', pickup_ts)"
)


class DeduplicatedReportStream(MicroBatchJob):
    """Builds a report of deduplicated trips, keeping the lowest ``seq`` however late a duplicate arrives."""

    def __init__(
        self, spark: SparkSession, folder: str, rule: ReportRule = AIRPORT
    ) -> None:
        super().__init__(spark, folder)
        self.rule = rule
        self.report = self.table("report", WINDOW_KEYS, cluster_by=BY_WINDOW_DAY)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return self.rule.kept(stream_df).drop("event_time")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        dedup_keys = get_dedup_columns(batch_df)
        trips_table = self.table("trips", dedup_keys, cluster_by=BY_PICKUP_MINUTE)
        deduplicated = batch_df.groupBy(*dedup_keys).agg(
            F.min("seq").alias("seq"), F.count("*").alias("copies")
        )
        with staged(deduplicated) as incoming:
            existing = trips_table.lookup(incoming, dedup_keys, before=batch_id)
            combined = incoming.unionByName(
                existing.withColumn("stored_seq", F.col("seq")),
                allowMissingColumns=True,
            )
            merged = combined.groupBy(*dedup_keys).agg(
                F.min("seq").alias("seq"),
                F.sum("copies").alias("copies"),
                F.max("stored_seq").alias("stored_seq"),
                F.sum(F.when(F.col("stored_seq").isNull(), F.col("copies"))).alias(
                    "new_copies"
                ),
            )
            with staged(merged) as trips:
                trips_table.upsert(batch_id, trips.drop("stored_seq", "new_copies"))
                self.report.upsert(
                    batch_id, self._revised(trips, trips_table, batch_id)
                )

    def _revised(
        self, trips: DataFrame, trips_table: VersionedTable, batch_id: int
    ) -> DataFrame:
        """Return updated summaries for affected windows. A duplicate with a lower ``seq`` replaces the stored trip."""
        is_new = F.col("stored_seq").isNull()
        duplicates = trips.filter(~is_new).select(
            *WINDOW_KEYS, F.col("new_copies").alias("dropped_copies")
        )
        added = summarise_trips(
            trips.filter(is_new), dropped_copies=F.sum(F.col("copies") - 1)
        )
        existing = (
            self.report.lookup(trips, WINDOW_KEYS, before=batch_id)
            if self.report.latest(batch_id)
            else added.limit(0)
        )
        partials = existing.unionByName(added).unionByName(
            duplicates, allowMissingColumns=True
        )
        merged = merge_summaries(partials, dropped_copies=F.sum("dropped_copies"))
        reordered = trips.filter(F.col("seq") < F.col("stored_seq")).select(
            *WINDOW_KEYS
        )
        if reordered.isEmpty():
            return merged
        start, end = reordered.agg(
            F.unix_micros(F.min("window_start")), F.unix_micros(F.max("window_start"))
        ).first()
        in_range = F.col("window_start").between(
            *(F.timestamp_micros(F.lit(ts)) for ts in (start, end))
        )
        window_trips = (
            trips_table.read()
            .filter(in_range)
            .join(reordered, list(WINDOW_KEYS), "left_semi")
        )
        recomputed = summarise_trips(
            window_trips, dropped_copies=F.sum(F.col("copies") - 1)
        )
        return merged.join(reordered, list(WINDOW_KEYS), "left_anti").unionByName(
            recomputed
        )

    def result(self) -> DataFrame:
        return self.rule.table(self.report.read(), "dropped_copies")


class CorrectedReportStream(MicroBatchJob):
    """Builds a report from the trip and correction streams, using the latest version of each trip.

    ``versions`` stores the latest version per ``seq``, including corrections that arrive before their trip.
    ``members`` stores the versions that match the rule, by window. Original trips that do not match the
    rule are stored in neither, since only a correction can bring them into the report.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rule: ReportRule = AIRPORT
    ) -> None:
        super().__init__(spark, folder)
        self.rule = rule
        self.versions = self.table("versions", ["seq"], cluster_by=BY_SEQ_RANGE)
        self.members = self.table(
            "members", [*WINDOW_KEYS, "seq"], cluster_by=BY_WINDOW_DAY
        )
        self.report = self.table("report", WINDOW_KEYS, cluster_by=BY_WINDOW_DAY)

    def prepare(self, trips: DataFrame, corrections: DataFrame) -> DataFrame:
        originals = trips.filter(self.rule.keeps()).select("seq", *TRIP_FIELDS)
        return get_valid_corrections(corrections).unionByName(
            originals, allowMissingColumns=True
        )

    def _counted(self, versions: DataFrame, sign: int) -> DataFrame:
        return self.rule.kept(versions).select(
            *MEMBER_COLUMNS, F.lit(sign).alias("sign")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as incoming, cached(
            self.versions.lookup(incoming, ["seq"], before=batch_id)
        ) as existing:
            with cached(get_latest_versions(incoming.unionByName(existing))) as latest:
                self.versions.upsert(batch_id, latest)
                deltas = self._counted(latest, +1).unionByName(
                    self._counted(existing, -1)
                )
                net_deltas = (
                    deltas.groupBy(*MEMBER_COLUMNS)
                    .agg(F.sum("sign").alias("sign"))
                    .filter("sign != 0")
                )
                with cached(net_deltas) as changes:
                    self._revise(
                        *(
                            changes.filter(cond).drop("sign")
                            for cond in ("sign > 0", "sign < 0")
                        ),
                        batch_id,
                    )

    def _revise(
        self, inserts: DataFrame, retractions: DataFrame, batch_id: int
    ) -> None:
        self.members.upsert(batch_id, inserts, deletes=retractions)
        stale_windows = retractions.select(*WINDOW_KEYS).distinct()
        added = summarise_trips(inserts).join(
            stale_windows, list(WINDOW_KEYS), "left_anti"
        )
        merged = merge_summaries(
            self.report.lookup(added, WINDOW_KEYS, before=batch_id).unionByName(added)
        )
        recomputed = summarise_trips(self.members.lookup(stale_windows, WINDOW_KEYS))
        self.report.upsert(
            batch_id, merged.unionByName(recomputed), deletes=stale_windows
        )

    def result(self) -> DataFrame:
        return self.rule.table(self.report.read())
