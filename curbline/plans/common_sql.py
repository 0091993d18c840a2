"""DuckDB SQL fragments shared by the reference queries."""

from __future__ import annotations

from collections.abc import Callable

MINUTE = 60_000_000
NEW_YEAR = "TIMESTAMP '2020-01-01 00:00:00'"
FIRST_PICKUP = "arg_min(pickup_ts, seq) AS first_pickup"
LAST_DROPOFF = "arg_max(dropoff_ts, seq) AS last_dropoff"
PASSENGERS = "CAST(sum(passenger_count) AS BIGINT) AS passengers"


def to_local(utc_ts: str) -> str:
    """Return SQL that converts a UTC timestamp to New York local time."""
    return f"timezone('America/New_York', timezone('UTC', {utc_ts}))"


def to_utc(local_ts: str) -> str:
    """Return SQL that converts New York local time to UTC.

    DuckDB resolves an ambiguous DST time to the later instant, so the hour before is tried first.
    """
    later = f"timezone('UTC', timezone('America/New_York', {local_ts}))"
    earlier = f"({later} - INTERVAL 1 HOUR)"
    return (
        f"(CASE WHEN {to_local(earlier)} = {local_ts} THEN {earlier} ELSE {later} END)"
    )


def window_start(ts: str, minutes: int | str) -> str:
    """Return SQL for the start of the epoch-aligned window containing ``ts``."""
    length_us = f"(CAST({minutes} AS BIGINT) * {MINUTE})"
    return f"make_timestamp(epoch_us({ts}) - (epoch_us({ts}) % {length_us} + {length_us}) % {length_us})"


def printed(local_ts: str) -> str:
    """Return SQL that formats a timestamp for report output."""
    return f"strftime({local_ts}, '%Y-%m-%d %H:%M:%S')"


def parse_integer(text: str) -> str:
    """Return SQL that parses a field as an integer, yielding null if it is invalid."""
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS INTEGER) END"


def time(text: str) -> str:
    """Return SQL that parses a field as a timestamp, yielding null if it is invalid."""
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    return (
        f"CASE WHEN regexp_full_match({text}, '{pattern}') AND NOT starts_with({text}, '0000') "
        f"THEN try_cast({text} AS TIMESTAMP) END"
    )


def repaired_time(text: str) -> str:
    """Return SQL that leniently parses a field as a timestamp, yielding null if it cannot be repaired.

    The day is clamped to the end of the month, and 24:00:00 rolls over to the next day.
    """
    pattern = "[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01]) (([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]|24:00:00)"
    month_start = f"try_cast({text}[1:8] || '01' AS DATE)"
    hour, minute, second = (
        f"try_cast({text}[{start}:{start + 1}] AS INTEGER)" for start in (12, 15, 18)
    )
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}') AND NOT starts_with({text}, '0000')
        AND {text} <> '9999-12-31 24:00:00' THEN
        CAST(least({month_start} + (try_cast({text}[9:10] AS INTEGER) - 1), last_day({month_start})) AS TIMESTAMP)
        + to_seconds({hour} * 3600 + {minute} * 60 + {second}) END"""


def trip_views(source: str, prefix: str = "") -> str:
    """Build the ``timed``, ``trips`` (complete trips only), ``airport`` and ``long`` CTEs over a trip table."""
    return f"""
{prefix}timed AS (
    SELECT *, {to_utc("pickup_ts")} AS event_time, epoch_us(dropoff_ts) - epoch_us(pickup_ts) AS duration
    FROM {source}
),
{prefix}trips AS (
    SELECT * FROM {prefix}timed WHERE vendor_id IS NOT NULL AND pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL
),
{prefix}airport AS (
    SELECT *, {window_start("event_time", 60)} AS window_start
    FROM {prefix}trips WHERE rate_code = 2 AND passenger_count >= 2
),
{prefix}long AS (
    SELECT *, {window_start("event_time", 180)} AS window_start FROM {prefix}trips WHERE duration >= 20 * {MINUTE}
)"""


def line_views(parse_timestamp: Callable[[str], str]) -> str:
    """Build the CTEs over the raw lines: ``fields``, ``decoded`` and the trip CTEs derived from it."""
    return f"""
fields AS (SELECT *, string_split(line, ',') AS f FROM trip_lines),
decoded AS (
    SELECT *, line_id AS seq, {parse_integer("f[1]")} AS vendor_id, {parse_timestamp("f[2]")} AS pickup_ts,
           {parse_timestamp("f[3]")} AS dropoff_ts, {parse_integer("f[4]")} AS passenger_count, {parse_integer("f[6]")} AS rate_code,
           CASE WHEN vendor_id IS NULL THEN 0 WHEN pickup_ts IS NULL THEN 1 WHEN dropoff_ts IS NULL THEN 2
                WHEN passenger_count IS NULL THEN 3 WHEN rate_code IS NULL THEN 5 END AS bad_field
    FROM fields
),
{trip_views("decoded")}"""


RECORDS_CTES = f"""
records AS (SELECT * REPLACE (timezone('UTC', received_at) AS received_at) FROM trip_records),
{trip_views("records")}"""

LINES_CTES = line_views(time)

CORRECTED_CTES = """
standing AS (
    SELECT * FROM trip_corrections WHERE seq IS NOT NULL AND change_kind IN ('upsert', 'void')
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY issued_at DESC NULLS LAST, correction_id DESC) = 1
),
corrected AS (
    SELECT seq, vendor_id, pickup_ts, dropoff_ts, passenger_count, rate_code, 'original' AS origin
    FROM trip_records WHERE seq NOT IN (SELECT seq FROM standing)
    UNION ALL
    SELECT seq, vendor_id, pickup_ts, dropoff_ts, passenger_count, rate_code,
           CASE WHEN seq IN (SELECT seq FROM trip_records) THEN 'updated' ELSE 'inserted' END
    FROM standing WHERE change_kind = 'upsert'
)"""

# The filtered trips of both jobs, each with the watermark in effect when it arrived.
WATERMARK_CTES = """
jobs AS (
    SELECT 'airport' AS job, *, window_start + INTERVAL 1 HOUR AS window_end FROM airport
    UNION ALL
    SELECT 'long', *, window_start + INTERVAL 3 HOUR FROM long
),
marked AS (
    SELECT *, max(CASE WHEN event_time <= received_at THEN event_time END) OVER (
        PARTITION BY job ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS watermark
    FROM jobs
)"""


def airport_table(source: str = "airport", more: str = "") -> str:
    """Return SQL for the typed airport report over a CTE of filtered trips."""
    return f"""
SELECT vendor_id, window_start, {FIRST_PICKUP}, {LAST_DROPOFF}, {PASSENGERS}{more}
FROM {source} GROUP BY vendor_id, window_start"""


def long_table(source: str = "long", more: str = "", least: int = 5) -> str:
    """Return SQL for the typed long-trip report over a CTE of filtered trips."""
    return f"""
SELECT vendor_id, window_start, CAST(arg_min(pickup_ts, seq) AS DATE) AS trip_date, count(*) AS trip_count,
       {FIRST_PICKUP}, {LAST_DROPOFF}{more}
FROM {source} GROUP BY vendor_id, window_start HAVING count(*) >= {least}"""


def airport_lines(source: str = "airport") -> str:
    """Return SQL for the formatted airport report."""
    return f"""
SELECT vendor_id, {printed("first_pickup")} AS first_pickup, {printed("last_dropoff")} AS last_dropoff, passengers
FROM ({airport_table(source)})"""


def long_lines(source: str = "long") -> str:
    """Return SQL for the formatted long-trip report."""
    return f"""
SELECT vendor_id, strftime(trip_date, '%Y-%m-%d') AS trip_date, trip_count,
       {printed("first_pickup")} AS first_pickup, {printed("last_dropoff")} AS last_dropoff
FROM ({long_table(source)})"""
