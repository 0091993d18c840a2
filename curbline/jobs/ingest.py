"""Ingest trip text files into a typed table shared by downstream reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.operators.decode import (
    QUARANTINE,
    TRIP_FIELDS,
    Leniency,
    decode_lines,
    raise_on_malformed_line,
    malformed,
    get_rejected_lines,
)
from curbline.session import run_concurrently
from curbline.sources.files import check_replaceable
from curbline.sources.tables import write_table
from curbline.sources.text import numbered_lines, read_lines

ORIGIN_COLUMNS = ("line_id", "file_name", "line_number")


def decode_for_loading(lines: DataFrame, repair_times: bool = False) -> DataFrame:
    """Decode all lines, keeping the raw text only for malformed ones."""
    return decode_lines(lines, repair_times=repair_times).withColumn(
        "line", F.when(malformed(), F.col("line"))
    )


def accepted_trips(decoded: DataFrame) -> DataFrame:
    """Return the rows whose five fields all parsed successfully. No plausibility checks are applied."""
    return decoded.filter(~malformed()).select(*ORIGIN_COLUMNS, *TRIP_FIELDS)


def quarantined_lines(decoded: DataFrame, strict: bool) -> DataFrame:
    """Return the malformed lines with their raw text, first invalid field and rejection reason.

    If ``strict`` is set, raise ``MalformedLineError`` for the first malformed line.
    """
    quarantine = get_rejected_lines(decoded).select(
        *ORIGIN_COLUMNS, "line", "bad_field", "reason"
    )
    if strict:
        raise_on_malformed_line(quarantine, "line_id")
    return quarantine


def ingest(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    quarantine_path: str,
    leniency: Leniency = QUARANTINE,
) -> DataFrame:
    """Load text files into a typed trips table and a quarantine table, overwriting both.

    ``line_id`` numbers the input lines in arrival order, and reports use it as their ``order`` column.
    Strict mode fails on any malformed line. Returns the trips table.
    """
    for path in (table_path, quarantine_path):
        check_replaceable(spark, path)
    with numbered_lines(
        decode_for_loading(read_lines(spark, input_path), leniency.repair_times)
    ) as decoded:
        write_quarantine = partial(
            write_table, quarantined_lines(decoded, leniency.strict), quarantine_path
        )
        return run_concurrently(
            spark,
            partial(write_table, accepted_trips(decoded), table_path),
            write_quarantine,
        )[0]
