"""File-to-file reports: read trip text files and write one headerless CSV file per report.

The input is scanned once, regardless of the number of reports. Each task aggregates its file split
into window summaries plus any malformed lines. All outputs are derived from that summary, which
is staged once in the shared folder, partitioned into valid and malformed rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.operators.decode import (
    QUARANTINE,
    Leniency,
    decode_lines,
    raise_on_malformed_line,
    rejection_reason,
    first_bad_field,
    malformed,
)
from curbline.operators.rules import STANDARD_RULES, ReportRule, check_unique_names
from curbline.operators.windows import (
    SUMMARY_COLUMNS,
    WINDOW_KEYS,
    merge_summaries,
    summarise_trips,
)
from curbline.session import run_concurrently
from curbline.sources.csv import check_csv_file, read_csv, write_csv_file
from curbline.sources.files import check_replaceable, staged
from curbline.sources.tables import write_table
from curbline.sources.text import arrival_order, read_lines

# Name of the malformed-lines table written alongside the reports.
REJECTS = "rejected"


def _counted(rule: ReportRule) -> Column:
    """Return a decoded line's job and window, or null if it is malformed or filtered out by the rule."""
    entry = F.struct(
        F.lit(rule.name).alias("job"),
        rule.window_start().alias("window_start"),
        F.lit(False).alias("is_bad"),
    )
    return F.when(~malformed(rule.fields) & rule.passes(), entry)


def _error_struct(rule: ReportRule) -> Column:
    return F.struct(
        F.lit(rule.name).alias("job"),
        first_bad_field(rule.fields).alias("bad_field"),
        rule.is_stopped().alias("stops_job"),
    )


def summarize_lines(
    lines: DataFrame, rules: Sequence[ReportRule], repair_times: bool = False
) -> DataFrame:
    """Aggregate each split into one trip summary per ``job`` and window, plus one ``is_bad`` row per malformed line.

    Within a split the arrival order is a numeric column, so Spark uses hash aggregation and avoids a sort.
    Each malformed line appears once, with the errors for all jobs in ``faults``.
    """
    check_unique_names(rules)
    fields = set().union(*(rule.fields for rule in rules))
    decoded = decode_lines(lines, fields, repair_times)
    if "passenger_count" not in fields:
        decoded = decoded.withColumn("passenger_count", F.lit(None).cast("int"))
    malformed_entry = F.expr(
        "struct(string(NULL) AS job, timestamp(NULL) AS window_start, true AS is_bad)"
    )
    error_cols = {name: F.col(name) for name in ("file_name", "line")}
    error_cols |= {
        "bad_row": F.col("split_row"),
        "faults": F.array(*map(_error_struct, rules)),
    }
    entries = (
        decoded.select(
            "*",
            F.inline(
                F.array(
                    *map(_counted, rules), F.when(malformed(fields), malformed_entry)
                )
            ),
        )
        .filter(F.col("is_bad").isNotNull())
        .withColumns(
            {name: F.when(F.col("is_bad"), value) for name, value in error_cols.items()}
        )
    )
    return summarise_trips(
        entries,
        ["is_bad", "job", "path", "split_start", *WINDOW_KEYS, *error_cols],
        "split_row",
    )


def materialize_summary(summary: DataFrame) -> AbstractContextManager[DataFrame]:
    """Stage the summary for a ``with`` block. It is not cached on executors, as malformed lines grow with the input."""
    return staged(summary, partition_by="is_bad")


def rejected_lines(summary: DataFrame, strict: bool = False) -> DataFrame:
    """Return, for each job, the lines with an invalid value in a field that the job reads.

    ``stops_job`` flags lines that would have been included in the report, or for which that cannot be
    determined. With ``strict``, the first such line raises ``MalformedLineError``.
    """
    per_job = summary.filter("is_bad").select(
        "path", "split_start", "bad_row", "file_name", "line", F.inline("faults")
    )
    rejects = per_job.filter(F.col("bad_field").isNotNull()).withColumn(
        "reason", rejection_reason()
    )
    if strict:
        raise_on_malformed_line(rejects.filter("stops_job"), arrival_order("bad_row"))
    return rejects.select(
        "job", "file_name", "line", "bad_field", "reason", "stops_job"
    )


def split_summaries(summary: DataFrame, rule: ReportRule) -> DataFrame:
    """Return the rule's per-split summaries, with the arrival keys that ``merge_summaries`` needs."""
    return (
        summary.filter(~F.col("is_bad") & (F.col("job") == rule.name))
        .withColumns(
            {name: arrival_order(name) for name in ("first_arrival", "last_arrival")}
        )
        .select(*WINDOW_KEYS, *SUMMARY_COLUMNS)
    )


def _require_paths(usage: str, *paths: str | None) -> None:
    if not all(paths):
        raise ValueError(f"both paths must be given; usage: {usage}")


def _run(
    spark: SparkSession,
    input_path: str,
    outputs: Mapping[ReportRule, str],
    rejects_path: str,
    leniency: Leniency,
) -> None:
    for path in outputs.values():
        check_csv_file(spark, path)
    check_replaceable(spark, rejects_path)
    with materialize_summary(
        summarize_lines(
            read_lines(spark, input_path), list(outputs), leniency.repair_times
        )
    ) as summary:
        writes = [
            partial(write_table, rejected_lines(summary, leniency.strict), rejects_path)
        ]
        for rule, path in outputs.items():
            writes.append(
                partial(
                    write_csv_file,
                    rule.printed(merge_summaries(split_summaries(summary, rule))),
                    path,
                )
            )
        run_concurrently(spark, *writes)


def run_report(
    spark: SparkSession,
    rule: ReportRule,
    input_path: str,
    output_path: str,
    rejects_path: str | None = None,
    leniency: Leniency = QUARANTINE,
) -> DataFrame:
    """Write one report to the file ``output_path``, overwriting any previous report, and return its rows.

    Malformed lines go to a Parquet table, by default ``<output_path>.rejected``. A strict run fails
    on those that could change the report.
    """
    _require_paths(
        "run_report(spark, rule, input_path, output_path)", input_path, output_path
    )
    _run(
        spark,
        input_path,
        {rule: output_path},
        rejects_path or f"{output_path}.{REJECTS}",
        leniency,
    )
    return read_csv(spark, output_path, rule.printed_schema())


def run_reports(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    rules: Sequence[ReportRule] = STANDARD_RULES,
    leniency: Leniency = QUARANTINE,
) -> dict[str, str]:
    """Write several reports from a single scan and return their paths, keyed by report name.

    Writes ``<name>.csv`` for each report and the ``rejected`` table, overwriting any previous output.
    """
    _require_paths(
        "run_reports(spark, input_path, output_folder)", input_path, output_folder
    )
    outputs = {rule: f"{output_folder}/{rule.name}.csv" for rule in rules}
    _run(spark, input_path, outputs, f"{output_folder}/{REJECTS}", leniency)
    return {rule.name: path for rule, path in outputs.items()}
