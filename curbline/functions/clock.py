"""Helpers for wall-clock timestamps, instants and time windows.

Taxi meters record wall-clock times without a time zone (``TIMESTAMP_NTZ``). Durations and formatted
times use those values directly. Windows are computed from instants (``TIMESTAMP``), obtained by
interpreting wall-clock times in the fleet's time zone. These expressions avoid ``date_format``,
``date_trunc`` and ``timestampdiff`` to stay independent of ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

# Time zone of the taxi meters' timestamps.
FLEET_ZONE = "America/New_York"

# Durations in microseconds, matching Spark's timestamp precision.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _microsecond() -> Column:
    return F.expr("INTERVAL '0.000001' SECOND")


def micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{micros(duration)} microseconds"


def instant(dt: datetime) -> Column:
    """Return a ``TIMESTAMP`` literal. Naive datetimes are treated as UTC."""
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return F.timestamp_micros(
        F.lit(micros(dt - datetime(1970, 1, 1, tzinfo=timezone.utc)))
    )


def wall_clock(dt: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal."""
    return F.lit(dt.isoformat(sep=" ")).cast("timestamp_ntz")


def truncate(duration: Column, unit: int) -> Column:
    """Convert microseconds to whole units, truncating toward zero."""
    return F.call_function("div", duration, F.lit(unit))


def floor_to(duration: Column, unit: int) -> Column:
    """Convert microseconds to whole units, rounding down."""
    return truncate(duration - F.pmod(duration, F.lit(unit)), unit)


def wall_duration(
    start: Column | str = "pickup_ts", end: Column | str = "dropoff_ts"
) -> Column:
    """Return the signed microseconds between two wall-clock times, ignoring DST transitions."""
    return F.call_function("div", _to_column(end) - _to_column(start), _microsecond())


def elapsed(start: Column | str, end: Column | str) -> Column:
    """Return the signed microseconds between two instants."""
    return F.unix_micros(end) - F.unix_micros(start)


def shift(ts: Column | str, duration: int | Column) -> Column:
    """Add ``duration`` microseconds to an instant."""
    return F.timestamp_micros(F.unix_micros(ts) + duration)


def _as_if_utc(local_ts: Column | str) -> Column:
    return F.timestamp_micros(wall_duration(_epoch(), local_ts))


def to_instant(local_ts: Column | str, zone: str = FLEET_ZONE) -> Column:
    """Convert a wall-clock time in ``zone`` to an instant.

    A nonexistent time (DST gap) is shifted forward by the length of the gap. An ambiguous time
    (DST overlap) resolves to the earlier instant.
    """
    return F.to_utc_timestamp(_as_if_utc(local_ts), zone)


def to_utc_clock(ts: Column | str) -> Column:
    """Convert an instant to a ``TIMESTAMP_NTZ`` in UTC."""
    return _epoch() + _microsecond() * F.unix_micros(ts)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of an instant."""
    return F.date_from_unix_date(floor_to(F.unix_micros(ts), DAY).cast("int"))


def timestamps_to_utc(df: DataFrame) -> DataFrame:
    """Convert all ``TIMESTAMP`` columns to ``TIMESTAMP_NTZ`` in UTC, so every reader sees the same values."""
    timestamp_cols = [
        field.name for field in df.schema if isinstance(field.dataType, TimestampType)
    ]
    return df.withColumns({name: to_utc_clock(name) for name in timestamp_cols})


def window_start(ts: Column | str, duration: int | Column) -> Column:
    """Return the start of the epoch-aligned, end-exclusive window of ``duration`` microseconds containing ``ts``."""
    epoch_micros = F.unix_micros(ts)
    return F.timestamp_micros(epoch_micros - F.pmod(epoch_micros, F.lit(duration)))


def _offset_at(ts: Column, zone: str) -> Column:
    return elapsed(ts, F.from_utc_timestamp(ts, zone))


def near_clock_change(
    local_ts: Column | str, zone: str = FLEET_ZONE, margin: int = DAY
) -> Column:
    """Check whether the zone's UTC offset differs between ``margin`` microseconds before and after a time."""
    as_utc = _as_if_utc(local_ts)
    return _offset_at(shift(as_utc, -margin), zone) != _offset_at(
        shift(as_utc, margin), zone
    )


def clock_kind(local_ts: Column | str, zone: str = FLEET_ZONE) -> Column:
    """Classify a wall-clock time in ``zone`` as ``skipped``, ``repeated`` or ``normal``.

    A skipped time (DST gap) does not round-trip through its instant. A repeated time (DST overlap)
    also maps to a second instant, using the UTC offset in effect one day later.
    """
    as_utc = _as_if_utc(local_ts)
    first_ts = to_instant(local_ts, zone)
    second_ts = shift(as_utc, -_offset_at(shift(first_ts, DAY), zone))
    return (
        F.when(F.from_utc_timestamp(first_ts, zone) != as_utc, "skipped")
        .when(
            (second_ts > first_ts) & (F.from_utc_timestamp(second_ts, zone) == as_utc),
            "repeated",
        )
        .when(as_utc.isNotNull(), "normal")
    )


def format_time(local_ts: Column | str) -> Column:
    """Format a wall-clock time as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return F.substring_index(_to_column(local_ts).cast("string"), ".", 1)


def format_date(local_ts: Column | str) -> Column:
    """Format the date of a wall-clock time as ``yyyy-MM-dd``."""
    return _to_column(local_ts).cast("date").cast("string")
