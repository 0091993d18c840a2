"""DuckDB reference SQL for the final output of the streaming queries.

Streams whose final output must match a batch query are validated against that query's SQL. Streams
whose results are approximate or depend on batch boundaries are omitted.
"""

from curbline.plans.common_sql import (
    CORRECTED_CTES,
    FIRST_PICKUP,
    LAST_DROPOFF,
    LINES_CTES,
    WATERMARK_CTES,
    PASSENGERS,
    RECORDS_CTES,
    airport_table,
    long_table,
    trip_views,
    window_start,
)

INGEST_TRIPS_STREAM = f"""
WITH {LINES_CTES}
SELECT file_name, count(*) FILTER (bad_field IS NULL) AS accepted, count(bad_field) AS rejected,
       CAST(coalesce(sum(passenger_count) FILTER (bad_field IS NULL), 0) AS BIGINT) AS passengers,
       min(pickup_ts) FILTER (bad_field IS NULL) AS earliest_pickup,
       max(pickup_ts) FILTER (bad_field IS NULL) AS latest_pickup
FROM decoded GROUP BY file_name
"""

AIRPORT_SLIDING_STREAM = f"""
WITH {RECORDS_CTES},
spread AS (SELECT *, unnest([0, 15, 30, 45]) AS back FROM airport)
SELECT vendor_id, {window_start("event_time", 15)} - to_minutes(back) AS window_start, count(*) AS trips, {PASSENGERS},
       {FIRST_PICKUP}, {LAST_DROPOFF}
FROM spread GROUP BY 1, 2
"""

LONG_TRIPS_CLOSED_STREAM = f"""
WITH {RECORDS_CTES},
counted AS (
    SELECT * FROM long
    WHERE received_at < window_start + INTERVAL 9 HOUR
      AND window_start + INTERVAL 9 HOUR <= (SELECT max(received_at) FROM records)
)
SELECT * EXCLUDE (trip_date) FROM ({long_table("counted")})
"""

AIRPORT_ALARMS_ON_TIME_STREAM = f"""
WITH {RECORDS_CTES}, {WATERMARK_CTES},
on_time AS (SELECT * FROM marked WHERE job = 'airport' AND (watermark IS NULL OR window_end > watermark))
{airport_table("on_time")}
"""

LONG_TRIP_EARLY_ALERTS_STREAM = f"""
WITH {RECORDS_CTES}
SELECT vendor_id, window_start, seq AS trigger_seq, received_at AS alert_at,
       first_value(pickup_ts) OVER by_arrival AS first_pickup, dropoff_ts AS trigger_dropoff
FROM long WINDOW by_arrival AS (PARTITION BY vendor_id, window_start ORDER BY seq)
QUALIFY row_number() OVER by_arrival = 5
"""

AIRPORT_ALARMS_DEDUP_STREAM = f"""
WITH {RECORDS_CTES},
once AS (SELECT * EXCLUDE (seq, received_at), min(seq) AS seq, count(*) AS copies FROM airport GROUP BY ALL)
{airport_table("once", ", CAST(sum(copies - 1) AS BIGINT) AS dropped_copies")}
"""

AIRPORT_ALARMS_CORRECTED_STREAM = (
    f"WITH {CORRECTED_CTES}, {trip_views('corrected')} {airport_table()}"
)

AIRPORT_SESSIONS_STREAM = f"""
WITH {RECORDS_CTES},
opened AS (
    SELECT *, coalesce(event_time > lag(event_time) OVER (PARTITION BY vendor_id ORDER BY event_time)
                                    + INTERVAL 30 MINUTE, true) AS opens
    FROM airport
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY vendor_id ORDER BY event_time) AS session FROM opened)
SELECT vendor_id, min(event_time) AS session_start, max(event_time) AS session_last, count(*) AS trips, {PASSENGERS}
FROM numbered GROUP BY vendor_id, session
"""

VENDOR_SILENCES_STREAM = f"""
WITH {RECORDS_CTES},
gaps AS (
    SELECT vendor_id, received_at AS silent_since,
           lead(received_at) OVER (PARTITION BY vendor_id ORDER BY received_at) AS resumed_at
    FROM (SELECT DISTINCT vendor_id, received_at FROM records WHERE vendor_id IS NOT NULL)
),
measured AS (
    SELECT *, epoch_us(coalesce(resumed_at, (SELECT max(received_at) FROM records))) - epoch_us(silent_since) AS gap
    FROM gaps
)
SELECT vendor_id, silent_since, resumed_at, gap // 1000000 AS silent_seconds FROM measured WHERE gap > 21600000000
"""
