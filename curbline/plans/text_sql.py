"""DuckDB SQL equivalents of the queries over raw trip lines."""

from curbline.plans.common_sql import (
    LINES_CTES,
    MINUTE,
    airport_lines,
    parse_integer,
    line_views,
    long_lines,
    repaired_time,
    time,
)

AIRPORT_ALARMS = f"WITH {LINES_CTES} {airport_lines()}"

LONG_TRIPS = f"WITH {LINES_CTES} {long_lines()}"

_REPORT_LINES = f"""
SELECT 'airport' AS report, concat_ws(',', vendor_id, first_pickup, last_dropoff, passengers) AS csv_line
FROM ({airport_lines()})
UNION ALL
SELECT 'long', concat_ws(',', vendor_id, trip_date, trip_count, first_pickup, last_dropoff)
FROM ({long_lines()})
"""

BOTH_REPORTS_RUN = f"WITH {LINES_CTES} {_REPORT_LINES}"

BOTH_REPORTS_REPAIRED = f"WITH {line_views(repaired_time)} {_REPORT_LINES}"

INGEST_TRIPS = f"""
WITH {LINES_CTES}
SELECT line_id, file_name, vendor_id, pickup_ts, dropoff_ts, passenger_count, rate_code
FROM decoded WHERE bad_field IS NULL
"""

REJECTED_LINES = f"""
WITH {LINES_CTES}
SELECT line_id, file_name, line, bad_field,
       CASE WHEN len(f) <= bad_field THEN 'missing' WHEN f[bad_field + 1] = '' THEN 'empty'
            WHEN bad_field IN (1, 2) THEN 'bad_time' ELSE 'bad_integer' END AS reason
FROM decoded WHERE bad_field IS NOT NULL
"""

STRICT_INPUT_CHECK = f"""
WITH {LINES_CTES},
verdicts AS (
    SELECT file_name, line_id, 'airport' AS job,
           passenger_count IS NULL OR rate_code IS NULL
           OR (rate_code = 2 AND passenger_count >= 2 AND bad_field IS NOT NULL) AS fatal
    FROM timed
    UNION ALL
    SELECT file_name, line_id, 'long', duration IS NULL OR (duration >= 20 * {MINUTE} AND vendor_id IS NULL)
    FROM timed
)
SELECT file_name, job, count(*) AS line_count, count(*) FILTER (fatal) AS fatal_lines,
       min(line_id) FILTER (fatal) AS first_fatal_line_id
FROM verdicts GROUP BY file_name, job
"""

RECOVER_OVERFLOW_TIMES = f"""
WITH {LINES_CTES},
repaired AS (
    SELECT line_id, {repaired_time("f[2]")} AS pickup, {repaired_time("f[3]")} AS dropoff,
           pickup_ts IS NULL AS pickup_repaired, dropoff_ts IS NULL AS dropoff_repaired
    FROM decoded
)
SELECT line_id, pickup AS pickup_ts, dropoff AS dropoff_ts, pickup_repaired, dropoff_repaired
FROM repaired WHERE year(pickup) <= 9999 AND year(dropoff) <= 9999 AND (pickup_repaired OR dropoff_repaired)
"""

FIELD_PROFILE = f"""
WITH {LINES_CTES},
cells AS (SELECT unnest(f) AS text, generate_subscripts(f, 1) - 1 AS field_position FROM fields)
SELECT CAST(field_position AS INTEGER) AS field_position, count(*) AS present,
       count(*) FILTER (text = '') AS empty_values, count({parse_integer("text")}) AS integer_values,
       count({time("text")}) AS time_values, CAST(max(length(text)) AS INTEGER) AS max_length
FROM cells GROUP BY field_position
"""

OUT_OF_ORDER_AUDIT = f"""
WITH {LINES_CTES}
SELECT line_id, file_name,
       (max(epoch_us(event_time)) OVER (PARTITION BY file_name ORDER BY line_id) - epoch_us(event_time)) // 1000000
           AS behind_seconds
FROM timed WHERE pickup_ts IS NOT NULL QUALIFY behind_seconds > 0
"""
