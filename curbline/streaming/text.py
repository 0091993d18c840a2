"""Streaming jobs over a directory of trip text files, read with ``read_lines_stream``.

Line positions are only defined within a batch, so these jobs aggregate per batch and merge the summaries.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from curbline.jobs.ingest import accepted_trips, decode_for_loading, quarantined_lines
from curbline.jobs.text_reports import (
    REJECTS,
    summarize_lines,
    rejected_lines,
    split_summaries,
    materialize_summary,
)
from curbline.operators.decode import QUARANTINE, Leniency, malformed
from curbline.operators.rules import ReportRule
from curbline.operators.windows import WINDOW_KEYS, merge_summaries
from curbline.session import run_concurrently
from curbline.sources.csv import read_csv, write_csv_file, write_empty_csv_file
from curbline.sources.text import numbered_lines, with_split_row
from curbline.sources.versioned import BY_WINDOW_DAY
from curbline.streaming.base import MicroBatchJob

LEDGER_SCHEMA = (
    "file_name string, accepted bigint, rejected bigint, passengers bigint, "
    "earliest_pickup timestamp_ntz, latest_pickup timestamp_ntz"
)


def _summary_stats(rule: ReportRule) -> Column:
    """Aggregate a rule's batch summaries into their distinct days, their count and how many are reportable alone."""
    matches_rule = F.col("job") == rule.name
    days = F.collect_set(F.when(matches_rule, F.expr(BY_WINDOW_DAY)))
    reported_count = F.count_if(matches_rule & rule.is_reported())
    return F.struct(
        days.alias("clusters"),
        F.count_if(matches_rule).alias("size"),
        reported_count.alias("reported"),
    )


class TextReportStream(MicroBatchJob):
    """Maintains a complete ``<name>.csv`` for each rule as files arrive, including late lines and open windows.

    After every batch, each CSV matches the batch job's output for the files seen so far. Malformed lines
    are appended to the ``rejected`` table or, in strict mode, fail the stream before their batch. A batch
    reads and writes only the affected windows, and rewrites a CSV only if one of its rows changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Sequence[ReportRule],
        leniency: Leniency = QUARANTINE,
    ) -> None:
        super().__init__(spark, folder)
        self.leniency = leniency
        self.summaries = {
            rule: self.table(f"summaries/{rule.name}", WINDOW_KEYS, BY_WINDOW_DAY)
            for rule in rules
        }

    def report_path(self, rule: ReportRule) -> str:
        """Return the path of a rule's CSV report."""
        return f"{self.folder}/{rule.name}.csv"

    def title(self) -> str:
        return f"{type(self).__name__}({', '.join(sorted(rule.name for rule in self.summaries))})"

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        # No batch runs when there are no input files, so write the empty report up front.
        for rule, table in self.summaries.items():
            if table.latest() is None:
                write_empty_csv_file(self.spark, self.report_path(rule))
        return super().writers(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        summary = summarize_lines(
            with_split_row(batch_df), list(self.summaries), self.leniency.repair_times
        )
        # Observe the statistics the merges need while the summary is written, to avoid an extra Spark job.
        observation = Observation()
        metrics = F.to_json(F.array(*map(_summary_stats, self.summaries))).alias(
            "extents"
        )
        with materialize_summary(summary.observe(observation, metrics)) as summary:
            rule_stats = zip(self.summaries, json.loads(observation.get["extents"]))
            write_rejects = partial(
                self.append,
                REJECTS,
                batch_id,
                rejected_lines(summary, self.leniency.strict),
            )
            merge_tasks = (
                partial(self._merge, rule, summary, Row(**stats), batch_id)
                for rule, stats in rule_stats
            )
            run_concurrently(self.spark, write_rejects, *merge_tasks)

    def _merge(
        self, rule: ReportRule, summary: DataFrame, stats: Row, batch_id: int
    ) -> None:
        table = self.summaries[rule]
        incoming = split_summaries(summary, rule)
        observation = Observation()
        existing = table.lookup(incoming, WINDOW_KEYS, before=batch_id, extent=stats)
        updated = merge_summaries(existing.unionByName(incoming))
        updated = updated.observe(
            observation, F.count_if(rule.is_reported()).alias("reported")
        )

        def write_report() -> None:
            all_summaries = merge_summaries(
                table.read(before=batch_id, like=incoming).unionByName(incoming)
            )
            write_csv_file(rule.printed(all_summaries), self.report_path(rule))

        if stats.reported:
            run_concurrently(
                self.spark, write_report, partial(table.upsert, batch_id, updated)
            )
            return
        table.upsert(batch_id, updated)
        if stats.size and observation.get["reported"]:
            write_report()

    def result(self, rule: ReportRule | None = None) -> DataFrame:
        """Read the CSV report for ``rule``, which defaults to the first rule."""
        rule = rule or next(iter(self.summaries))
        return read_csv(self.spark, self.report_path(rule), rule.printed_schema())


class IngestStream(MicroBatchJob):
    """Appends each line exactly once to the ``trips`` or ``quarantine`` table, with per-file stats in ``ledger``.

    ``line_id`` keeps increasing across batches. In strict mode, a malformed line fails the stream before
    any of its batch is written.
    """

    def __init__(
        self, spark: SparkSession, folder: str, leniency: Leniency = QUARANTINE
    ) -> None:
        super().__init__(spark, folder)
        self.leniency = leniency
        self.ledger = self.table("ledger", ["file_name"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        line_offset = self.ledger.facts(before=batch_id).get("lines", 0)
        decoded = decode_for_loading(
            with_split_row(batch_df), self.leniency.repair_times
        )
        with numbered_lines(decoded, after=line_offset) as lines:
            self.append(
                "quarantine", batch_id, quarantined_lines(lines, self.leniency.strict)
            )
            self.append("trips", batch_id, accepted_trips(lines))
            is_valid = ~malformed()
            entries = lines.groupBy("file_name").agg(
                F.count_if(is_valid).alias("accepted"),
                F.count_if(~is_valid).alias("rejected"),
                F.sum(F.when(is_valid, F.col("passenger_count")).otherwise(0)).alias(
                    "passengers"
                ),
                F.min(F.when(is_valid, F.col("pickup_ts"))).alias("earliest_pickup"),
                F.max(F.when(is_valid, F.col("pickup_ts"))).alias("latest_pickup"),
            )
            entries = _merge_ledger_entries(
                entries.unionByName(
                    self.ledger.lookup(entries, ["file_name"], before=batch_id)
                )
            )
            self.ledger.upsert(
                batch_id, entries, facts={"lines": line_offset + lines.count()}
            )

    def result(self) -> DataFrame:
        """Return each file's accepted and rejected line counts, passenger total and pickup time range."""
        return (
            self.ledger.read()
            if self.ledger.latest()
            else self.spark.createDataFrame([], LEDGER_SCHEMA)
        )


def _merge_ledger_entries(entries: DataFrame) -> DataFrame:
    """Aggregate ledger entries by ``file_name``, for example when a file was delivered in several parts."""
    return entries.groupBy("file_name").agg(
        *(F.sum(name).alias(name) for name in ("accepted", "rejected", "passengers")),
        F.min("earliest_pickup").alias("earliest_pickup"),
        F.max("latest_pickup").alias("latest_pickup"),
    )
