"""Strict parsers for the fields of a trip line.

Spark's casts are lenient: they trim whitespace and accept many timestamp formats. Each parser therefore
validates the format with a regex and relies on the cast only for range checks. Invalid input returns null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line format: every comma is a delimiter, integers are optionally signed ASCII digits, and timestamps
# are yyyy-MM-dd HH:mm:ss in the years 0001 to 9999.
SEPARATOR = ","
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
TIME_LENGTH = len("yyyy-MM-dd HH:mm:ss")

# Also accepts overflowing timestamps: days up to 31 in any month, and 24:00:00 as the time of day.
OVERFLOWING_TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01]) "
    r"(([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]|24:00:00)\z"
)


def split_fields(line: Column | str, max_fields: int | None = None) -> Column:
    """Split a line on every comma, without quote handling, keeping trailing empty fields.

    If ``max_fields`` is set, anything after that many fields is ignored.
    """
    if max_fields is not None:
        line = F.substring_index(line, SEPARATOR, max_fields)
    return F.split(line, SEPARATOR, -1)


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer. ``+2`` and ``02`` are valid; spaces and decimals are not."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def parse_time(text: Column) -> Column:
    """Parse a ``TIMESTAMP_NTZ`` with a valid calendar date and a time of day up to 23:59:59."""
    return F.when(
        (F.octet_length(text) == TIME_LENGTH) & text.rlike(TIME_PATTERN),
        text.try_cast("timestamp_ntz"),
    )


def parse_overflowing_time(text: Column) -> Column:
    """Parse a ``TIMESTAMP_NTZ``, repairing an overflowing day or time of day.

    The day is first clamped to the last day of the month, then 24:00:00 rolls over to the start
    of the next day. Results after the year 9999 are invalid.
    """
    month_start = F.concat(text.substr(1, 8), F.lit("01")).try_cast("date")
    day = F.least(
        F.date_add(month_start, text.substr(9, 2).try_cast("int") - 1),
        F.last_day(month_start),
    )
    time_part = text.substr(11, 9)
    repaired = F.when(
        time_part == " 24:00:00",
        F.concat(F.date_add(day, 1).cast("string"), F.lit(" 00:00:00")),
    ).otherwise(F.concat(day.cast("string"), time_part))
    return F.when(text.rlike(OVERFLOWING_TIME_PATTERN), parse_time(repaired))
