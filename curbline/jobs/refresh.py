"""Incrementally refresh a stored report from new deliveries without rereading old trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.operators.rules import ReportRule
from curbline.operators.windows import WINDOW_KEYS, merge_summaries
from curbline.session import cached
from curbline.sources.files import claim_folder
from curbline.sources.versioned import BY_WINDOW_DAY, VersionedTable


class StoredReport:
    """A rule's window aggregates stored at ``path``, including windows below the reporting threshold.

    A merge reads and writes only the windows affected by its delivery. Readers see the previous
    version until the merge commits.
    """

    def __init__(self, spark: SparkSession, path: str, rule: ReportRule) -> None:
        self.rule = rule
        self.table = VersionedTable(spark, path, WINDOW_KEYS, BY_WINDOW_DAY)

    def deliveries(self) -> list[str]:
        """Return the names of the merged deliveries, oldest first."""
        return self.table.facts().get("deliveries", [])

    def merge(self, trips: DataFrame, delivery: str) -> bool:
        """Merge a delivery of trips into the report. Returns False and does nothing if it was already merged.

        Deliveries may arrive in any order, but ``seq`` must order the trips across all of them.
        """
        claim_folder(
            self.table.spark, self.table.path, f"StoredReport({self.rule.name})"
        )
        merged_deliveries = self.deliveries()
        if delivery in merged_deliveries:
            return False
        version = len(merged_deliveries)
        with cached(self.rule.summarise(trips)) as incoming:
            existing = self.table.lookup(incoming, WINDOW_KEYS).select(
                *incoming.columns
            )
            combined = incoming.withColumn("stored_count", F.lit(0)).unionByName(
                existing.withColumn("stored_count", F.col("trip_count"))
            )
            updates = merge_summaries(
                combined, stored_count=F.sum("stored_count")
            ).withColumn("changed_in", F.lit(version))
            self.table.upsert(
                version, updates, facts={"deliveries": [*merged_deliveries, delivery]}
            )
        return True

    def read(self) -> DataFrame:
        """Return the report, with the latest delivery's merge result for each window.

        ``stored_count`` is the window's trip count before that delivery, and ``merge_result`` is
        ``unchanged``, ``inserted`` or ``updated``.
        """
        is_changed = F.col("changed_in") == len(self.deliveries()) - 1
        result = (
            F.when(~is_changed, "unchanged")
            .when(F.col("stored_count") == 0, "inserted")
            .otherwise("updated")
        )
        stored_count = F.when(is_changed, F.col("stored_count")).otherwise(
            F.col("trip_count")
        )
        return self.rule.table(
            self.table.read(),
            stored_count.alias("stored_count"),
            result.alias("merge_result"),
        )
