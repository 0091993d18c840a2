"""DuckDB reference SQL for the individual stages of the two reports."""

from curbline.plans.common_sql import (
    FIRST_PICKUP,
    LAST_DROPOFF,
    LINES_CTES,
    MINUTE,
    NEW_YEAR,
    PASSENGERS,
    RECORDS_CTES,
    airport_lines,
    airport_table,
    long_lines,
    long_table,
    printed,
)

_REPLAYED_LINE = "translate(line, chr(10) || chr(13), '␊␍') AS line"
_TRIP = "seq, vendor_id, pickup_ts, dropoff_ts, passenger_count, rate_code"

SCAN_LINES = "SELECT line_id, file_name, line FROM trip_lines"

SCAN_LINES_STREAM = "SELECT file_name, line FROM trip_lines"

SPLIT_FIELDS = f"""
WITH {LINES_CTES}
SELECT line_id, f[1] AS vendor_id_text, f[2] AS pickup_ts_text, f[3] AS dropoff_ts_text,
       f[4] AS passenger_count_text, f[6] AS rate_code_text
FROM fields
"""

FILTER_MIN_PASSENGERS = f"SELECT {_TRIP} FROM trip_records WHERE passenger_count >= 2"

FILTER_RATE_CODE = f"SELECT {_TRIP} FROM trip_records WHERE rate_code = 2"

FILTER_AIRPORT_TRIPS = (
    f"SELECT {_TRIP} FROM trip_records WHERE passenger_count >= 2 AND rate_code = 2"
)

FILTER_LONG_TRIPS = f"SELECT {_TRIP} FROM trip_records WHERE dropoff_ts >= pickup_ts + INTERVAL 20 MINUTE"

PROJECT_AIRPORT_TRIPS = f"WITH {RECORDS_CTES} SELECT seq, vendor_id, pickup_ts, dropoff_ts, passenger_count FROM airport"

PROJECT_LONG_TRIPS = f"""
WITH {RECORDS_CTES}
SELECT seq, vendor_id, CAST(pickup_ts AS DATE) AS trip_date, 1 AS trip_count, pickup_ts, dropoff_ts FROM long
"""

TRIP_DURATION = f"""
WITH {RECORDS_CTES} SELECT seq, duration // 1000 AS duration_ms, duration // {MINUTE} AS duration_minutes FROM timed
"""

EVENT_TIME = f"""
WITH {RECORDS_CTES}
SELECT seq, event_time, (epoch_us(event_time) - (epoch_us(event_time) % 1000 + 1000) % 1000) // 1000 AS event_ms
FROM timed
"""

FORMAT_TIMES = f"""
SELECT seq, strftime(pickup_ts, '%Y-%m-%d') AS trip_date, {printed("pickup_ts")} AS pickup,
       {printed("dropoff_ts")} AS dropoff
FROM trip_records
"""

HOURLY_WINDOWS = f"WITH {RECORDS_CTES} SELECT seq, window_start, window_start + INTERVAL 1 HOUR AS window_end FROM airport"

THREE_HOUR_WINDOWS = f"WITH {RECORDS_CTES} SELECT seq, window_start, window_start + INTERVAL 3 HOUR AS window_end FROM long"

GROUP_BY_VENDOR = f"""
WITH {RECORDS_CTES}
SELECT vendor_id, count(*) AS trip_count, CAST(coalesce(sum(passenger_count), 0) AS BIGINT) AS passengers,
       min(seq) AS first_arrival, {FIRST_PICKUP}, max(seq) AS last_arrival, {LAST_DROPOFF}
FROM trips GROUP BY vendor_id
"""

WINDOW_SUM = f"WITH {RECORDS_CTES} SELECT vendor_id, window_start, {PASSENGERS} FROM airport GROUP BY 1, 2"

WINDOW_COUNT = f"WITH {RECORDS_CTES} SELECT vendor_id, window_start, count(*) AS trip_count FROM long GROUP BY 1, 2"

WINDOW_FIRST = f"""
WITH {RECORDS_CTES} SELECT vendor_id, window_start, min(seq) AS first_arrival, {FIRST_PICKUP} FROM long GROUP BY 1, 2
"""

WINDOW_LAST = f"""
WITH {RECORDS_CTES} SELECT vendor_id, window_start, max(seq) AS last_arrival, {LAST_DROPOFF} FROM long GROUP BY 1, 2
"""

PASSENGER_SUMMARY = f"WITH {RECORDS_CTES} {airport_table()}"

TRIP_SUMMARY = f"""
WITH {RECORDS_CTES}
SELECT vendor_id, window_start, trip_count, first_pickup, last_dropoff, trip_date FROM ({long_table(least=1)})
"""

HAVING_MIN_TRIPS = f"WITH {RECORDS_CTES} SELECT vendor_id, window_start, trip_count FROM ({long_table()})"

SINK_CSV_OVERWRITE = f"WITH {RECORDS_CTES} {airport_lines()}"

SINK_CSV_SINGLE_FILE = f"WITH {RECORDS_CTES} {long_lines()}"


def _two_batch_views(source: str, window_hours: int, delay_hours: int) -> str:
    """Build the ``late`` and ``emitted`` CTEs for a stream whose second batch starts at ``NEW_YEAR``.

    Spark initialises the watermark to the epoch, so pre-epoch windows are closed from the start. Only
    ``trusted`` trips (``event_time <= received_at``) advance it, but the others are still aggregated.
    """
    closes_at = f"window_start + INTERVAL {window_hours + delay_hours} HOUR"
    return f"""
trusted AS (SELECT * FROM {source} WHERE event_time <= received_at),
verdicts AS (
    SELECT *, coalesce(
        window_start + INTERVAL {window_hours} HOUR <= TIMESTAMP '1970-01-01'
        OR received_at >= {NEW_YEAR}
           AND {closes_at} <= (SELECT max(event_time) FROM trusted WHERE received_at < {NEW_YEAR}),
        false
    ) AS is_late
    FROM {source}
),
late AS (SELECT * FROM verdicts WHERE is_late),
emitted AS (SELECT * FROM verdicts WHERE NOT is_late AND {closes_at} <= (SELECT max(event_time) FROM trusted))"""


SINK_CSV_STREAM = f"WITH {RECORDS_CTES}, {_two_batch_views('airport', 1, 1)} {airport_lines('emitted')}"

STREAM_WATERMARK = (
    f"WITH {RECORDS_CTES}, {_two_batch_views('long', 3, 0)} {long_lines('emitted')}"
)

STREAM_LATE_ROWS = f"""
WITH {RECORDS_CTES}, {_two_batch_views("airport", 1, 0)}
SELECT vendor_id, window_start, count(*) AS late_trips FROM late WHERE event_time <= received_at GROUP BY 1, 2
"""
