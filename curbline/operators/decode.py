"""Parse raw trip lines into typed columns."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.functions.fields import (
    parse_integer,
    parse_overflowing_time,
    parse_time,
    split_fields,
)


@dataclass(frozen=True)
class Field:
    """The position, name and type (timestamp or integer) of a field in a trip line."""

    position: int
    name: str
    is_time: bool = False

    def parse(self, text: Column, repair_times: bool = False) -> Column:
        """Parse the field's value, returning null if the text is invalid."""
        if not self.is_time:
            return parse_integer(text)
        return (
            F.coalesce(parse_time(text), parse_overflowing_time(text))
            if repair_times
            else parse_time(text)
        )


# The field positions used by the reports. All other fields are ignored and may be missing.
LAYOUT = (
    Field(0, "vendor_id"),
    Field(1, "pickup_ts", is_time=True),
    Field(2, "dropoff_ts", is_time=True),
    Field(3, "passenger_count"),
    Field(5, "rate_code"),
)
TRIP_FIELDS = tuple(field.name for field in LAYOUT)


@dataclass(frozen=True)
class Leniency:
    """Policy for handling malformed lines. By default they are quarantined and the job continues.

    Attributes:
        strict: Raise ``MalformedLineError`` instead, before any output is modified.
        repair_times: First try to repair out-of-range timestamps, parsing a date such as November 31
            as the last day of the month, and 24:00:00 as the start of the next day.
    """

    strict: bool = False
    repair_times: bool = False


QUARANTINE = Leniency()
STRICT = Leniency(strict=True)


class MalformedLineError(ValueError):
    """Raised when a line cannot be parsed in strict mode."""


def _get_fields(field_names: Collection[str]) -> list[Field]:
    return [field for field in LAYOUT if field.name in field_names]


def compute_once(df: DataFrame, *columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters reuse them instead of recomputing them.

    Catalyst pushes a predicate below a plain projection by inlining the expressions it references, which
    here would split each line once per predicate. A generator acts as a barrier to this pushdown.
    """
    return df.select("*", F.inline(F.array(F.struct(*columns))))


def decode_lines(
    lines: DataFrame,
    field_names: Collection[str] = TRIP_FIELDS,
    repair_times: bool = False,
) -> DataFrame:
    """Parse the given fields of ``line`` into typed columns. Missing or invalid values become null."""
    fields = _get_fields(field_names)
    split_df = lines.withColumn("_texts", split_fields("line", fields[-1].position + 1))
    parsed_cols = [
        field.parse(F.get("_texts", field.position), repair_times).alias(field.name)
        for field in fields
    ]
    return compute_once(split_df, *parsed_cols).drop("_texts")


def malformed(field_names: Collection[str] = TRIP_FIELDS) -> Column:
    """Return whether any of the given decoded fields is invalid."""
    return F.expr(
        " OR ".join(f"{field.name} IS NULL" for field in _get_fields(field_names))
        or "false"
    )


def first_bad_field(field_names: Collection[str] = TRIP_FIELDS) -> Column:
    """Return the first invalid position among the given decoded fields, or null if all are valid."""
    return F.coalesce(
        *(
            F.when(F.isnull(field.name), field.position)
            for field in _get_fields(field_names)
        )
    )


def rejection_reason() -> Column:
    """Return why field ``bad_field`` of ``line`` is invalid: missing, empty, bad_time or bad_integer."""
    position = F.col("bad_field")
    text = F.get(split_fields("line", LAYOUT[-1].position + 1), position)
    return (
        F.when(text.isNull(), "missing")
        .when(text == "", "empty")
        .when(
            position.isin([field.position for field in LAYOUT if field.is_time]),
            "bad_time",
        )
        .otherwise("bad_integer")
    )


def get_rejected_lines(
    decoded_df: DataFrame, field_names: Collection[str] = TRIP_FIELDS
) -> DataFrame:
    """Return the malformed lines with ``bad_field`` (the first invalid position) and ``reason``."""
    malformed_df = decoded_df.filter(malformed(field_names)).withColumn(
        "bad_field", first_bad_field(field_names)
    )
    return malformed_df.withColumn("reason", rejection_reason())


def raise_on_malformed_line(rejected_df: DataFrame, order: Column | str) -> None:
    """Raise ``MalformedLineError`` for the first rejected line, if any."""
    for row in rejected_df.orderBy(order).take(1):
        raise MalformedLineError(
            f"{row.file_name}: field {row.bad_field} is {row.reason} in line {row.line!r}"
        )
