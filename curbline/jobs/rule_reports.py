"""Run multiple window reports together, configured by a rules table."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.functions import clock
from curbline.operators.rules import ReportRule, match_rules
from curbline.operators.windows import WINDOW_KEYS, summarise_trips
from curbline.sources.tables import read_with_schema, write_table

SETTINGS = ("window_minutes", "min_passengers", "rate_code", "min_minutes", "min_trips")

# Maximum number of rules per scan. Rules are evaluated as inline predicates rather than through a join.
RULES_PER_SCAN = 50


def _has_valid_window() -> Column:
    return F.coalesce(F.col("window_minutes") >= 1, F.lit(False))


def skipped_rules(rules: DataFrame) -> DataFrame:
    """Return the rules with a missing or invalid window duration, along with the ``reason``."""
    reason = F.when(F.col("window_minutes").isNull(), "no_window").otherwise(
        "window_too_short"
    )
    return rules.filter(~_has_valid_window()).withColumn("reason", reason)


def _batch_rules(rules: DataFrame, batch_size: int) -> Iterator[list[ReportRule]]:
    rows = (
        rules.filter(_has_valid_window()).select("rule_id", *SETTINGS).toLocalIterator()
    )
    while batch := list(islice(rows, batch_size)):
        yield [
            ReportRule(str(row.rule_id), **{name: row[name] for name in SETTINGS})
            for row in batch
        ]


def evaluate_rules(trips: DataFrame, rules: Sequence[ReportRule]) -> DataFrame:
    """Compute the qualifying windows for all rules in one scan and one shuffle, with the rule name in ``job``."""
    summary = summarise_trips(
        match_rules(trips, rules), ["job", "min_trips", *WINDOW_KEYS]
    )
    qualifying_windows = summary.filter(
        F.col("trip_count") >= F.coalesce("min_trips", F.lit(0))
    )
    return clock.timestamps_to_utc(
        qualifying_windows.drop("min_trips", "first_arrival", "last_arrival")
    )


def run_rule_reports(
    trips: DataFrame,
    rules: DataFrame,
    output_dir: str,
    rules_per_scan: int = RULES_PER_SCAN,
) -> DataFrame:
    """Write ``reports/rule_id=<id>/`` for each valid rule, plus the ``skipped`` table, and return all reports."""

    def build_reports(batch: Sequence[ReportRule]) -> DataFrame:
        df = evaluate_rules(trips, batch)
        return df.withColumn("job", F.col("job").cast("long")).withColumnRenamed(
            "job", "rule_id"
        )

    write_table(skipped_rules(rules), f"{output_dir}/skipped")
    path = f"{output_dir}/reports"
    batches = _batch_rules(rules, rules_per_scan)
    first_batch = next(batches, None)
    first_df = (
        build_reports(first_batch)
        if first_batch
        else build_reports([ReportRule("0", window_minutes=1)]).limit(0)
    )
    write_table(first_df, path, partition_by="rule_id")
    for batch in batches:
        build_reports(batch).write.mode("append").parquet(path, partitionBy="rule_id")
    return read_with_schema(trips.sparkSession, path, first_df.schema)
