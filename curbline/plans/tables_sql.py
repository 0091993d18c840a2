"""DuckDB SQL equivalents of the queries that build and maintain report tables."""

from curbline.plans.common_sql import (
    CORRECTED_CTES,
    FIRST_PICKUP,
    LAST_DROPOFF,
    MINUTE,
    NEW_YEAR,
    PASSENGERS,
    RECORDS_CTES,
    airport_lines,
    airport_table,
    long_lines,
    long_table,
    printed,
    trip_views,
    window_start,
)

AIRPORT_ALARMS_FROM_TABLE = f"WITH {RECORDS_CTES} {airport_table()}"

LONG_TRIPS_FROM_TABLE = f"WITH {RECORDS_CTES} {long_table()}"

CUSTOM_WINDOW_REPORT = f"""
WITH {RECORDS_CTES}
SELECT pickup_zone_id, {window_start("event_time", 30)} AS window_start, count(*) AS trip_count,
       CAST(sum(coalesce(tip_amount, 0)) * 100 AS BIGINT) AS tip_cents, max(fare_amount) AS top_fare,
       first(vendor_id ORDER BY seq) AS first_vendor_id, last(dropoff_ts ORDER BY seq) AS last_dropoff
FROM timed
WHERE payment_type = 1 AND fare_amount > 0 AND pickup_zone_id IS NOT NULL AND pickup_ts IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 2
"""

RULE_REPORTS = f"""
WITH {RECORDS_CTES}
SELECT rule_id, vendor_id, {window_start("event_time", "window_minutes")} AS window_start, count(*) AS trip_count,
       CAST(sum(coalesce(passenger_count, 0)) AS BIGINT) AS passengers, {FIRST_PICKUP}, {LAST_DROPOFF}
FROM trips JOIN (SELECT * FROM report_rules WHERE window_minutes >= 1) AS rules
  ON (min_passengers IS NULL OR passenger_count >= min_passengers)
 AND (rules.rate_code IS NULL OR trips.rate_code = rules.rate_code)
 AND (min_minutes IS NULL OR duration >= CAST(min_minutes AS BIGINT) * {MINUTE})
GROUP BY 1, 2, 3, min_trips HAVING count(*) >= coalesce(min_trips, 0)
"""

AIRPORT_TRIPS_EXTRACT = f"""
WITH {RECORDS_CTES}
SELECT seq, vendor_id, {printed("pickup_ts")} AS pickup, {printed("dropoff_ts")} AS dropoff, passenger_count
FROM airport
"""

VENDOR_REPORT_EXPORT = f"""
WITH {RECORDS_CTES},
delivered AS (SELECT vendor_id, count(DISTINCT window_start) AS report_lines, {PASSENGERS} FROM airport GROUP BY 1)
SELECT vendor_id, vendor_name, coalesce(report_lines, 0) AS report_lines, coalesce(passengers, 0) AS passengers
FROM taxi_vendors FULL JOIN delivered USING (vendor_id)
"""

_MERGE_RESULT = f""",
    CASE WHEN max(received_at) < {NEW_YEAR} THEN 'unchanged' WHEN min(received_at) >= {NEW_YEAR} THEN 'inserted'
         ELSE 'updated' END AS merge_result"""

AIRPORT_ALARMS_REFRESH = f"WITH {RECORDS_CTES} {airport_table(more=_MERGE_RESULT)}"

_STORED_COUNT = f", count(*) FILTER (received_at < {NEW_YEAR}) AS stored_count"

LONG_TRIPS_REFRESH = f"WITH {RECORDS_CTES} {long_table(more=_STORED_COUNT)}"

AIRPORT_ALARMS_BACKFILL = f"""
WITH {RECORDS_CTES},
loaded AS (
    SELECT * FROM airport WHERE store_and_fwd IS DISTINCT FROM 'Y' OR strftime(window_start, '%Y-%m') = '2019-12'
)
SELECT vendor_id, window_start, CAST(window_start AS DATE) AS report_date, first_pickup, last_dropoff, passengers
FROM ({airport_table("loaded")})
"""

TRIPS_BY_PICKUP_DATE = """
SELECT CAST(pickup_ts AS DATE) AS pickup_date, count(*) AS trips, min(seq) AS first_seq, max(seq) AS last_seq
FROM trip_records GROUP BY 1
"""

APPLY_TRIP_CORRECTIONS = f"WITH {CORRECTED_CTES} SELECT * FROM corrected"

DEDUPE_TRIPS = """
SELECT seq, vendor_id, pickup_ts, dropoff_ts, copies, last_seq
FROM (
    SELECT * EXCLUDE (seq, received_at), min(seq) AS seq, count(*) AS copies, max(seq) AS last_seq
    FROM trip_records GROUP BY ALL
)
"""

_FIVE_FIELDS = "vendor_id, pickup_ts, dropoff_ts, passenger_count, rate_code"

# For each trip and change timestamp, select the highest-priority record as of that timestamp.
TRIP_VERSION_HISTORY = f"""
WITH known AS (
    SELECT seq, timezone('UTC', received_at) AS since, NULL AS correction_id, true AS present, {_FIVE_FIELDS}
    FROM trip_records
    UNION ALL
    SELECT seq, coalesce(timezone('UTC', issued_at), TIMESTAMP '-infinity'), correction_id, change_kind = 'upsert',
           {_FIVE_FIELDS}
    FROM trip_corrections WHERE seq IS NOT NULL AND change_kind IN ('upsert', 'void')
),
standing AS (
    SELECT moments.seq, moments.since, CASE WHEN present THEN [row({_FIVE_FIELDS})] END AS state, {_FIVE_FIELDS}
    FROM (SELECT DISTINCT seq, since FROM known) AS moments
    JOIN known ON known.seq = moments.seq AND known.since <= moments.since
    QUALIFY row_number() OVER (
        PARTITION BY moments.seq, moments.since ORDER BY correction_id IS NULL, known.since DESC, correction_id DESC
    ) = 1
),
turns AS (SELECT * FROM standing QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY seq ORDER BY since)),
periods AS (SELECT *, lead(since) OVER (PARTITION BY seq ORDER BY since) AS valid_to FROM turns)
SELECT seq, CAST(row_number() OVER (PARTITION BY seq ORDER BY since) AS INTEGER) AS version,
       nullif(since, TIMESTAMP '-infinity') AS valid_from, valid_to, {_FIVE_FIELDS}
FROM periods WHERE state IS NOT NULL
"""

# Duplicate trips match on every column except seq and received_at.
_SETTLEMENT = f"""
contents AS (SELECT seq, struct_pack(*COLUMNS(* EXCLUDE (seq, received_at))) AS content FROM trip_records),
deliveries AS (
    SELECT *, min(seq) OVER (PARTITION BY content) AS trip FROM trip_records JOIN contents USING (seq)
),
standing AS (
    SELECT coalesce(trip, seq) AS trip, trip IS NOT NULL AS recorded, change_kind, {_FIVE_FIELDS}
    FROM trip_corrections LEFT JOIN (SELECT seq, trip FROM deliveries) AS known USING (seq)
    WHERE seq IS NOT NULL AND change_kind IN ('upsert', 'void')
    QUALIFY row_number() OVER (
        PARTITION BY coalesce(known.trip, seq) ORDER BY issued_at DESC NULLS LAST, correction_id DESC
    ) = 1
),
settled AS (
    SELECT seq, {_FIVE_FIELDS} FROM deliveries ANTI JOIN standing USING (trip) WHERE seq = trip
    UNION ALL
    SELECT trip, {_FIVE_FIELDS} FROM standing WHERE change_kind = 'upsert'
),
{trip_views("deliveries", "raw_")},
{trip_views("settled")}"""

SETTLED_TRIPS = f"WITH {_SETTLEMENT} SELECT * FROM settled"

SETTLED_AIRPORT_REPORT = f"WITH {_SETTLEMENT} {airport_lines()}"

SETTLED_LONG_REPORT = f"WITH {_SETTLEMENT} {long_lines()}"

FEED_SETTLEMENT = f"""
WITH {_SETTLEMENT},
earlier AS (
    SELECT job, vendor_id, CAST(pickup_ts AS DATE) AS pickup_date, trip, count(*) AS records
    FROM (SELECT 'airport' AS job, * FROM raw_airport UNION ALL SELECT 'long', * FROM raw_long) GROUP BY ALL
),
later AS (
    SELECT job, vendor_id, CAST(pickup_ts AS DATE) AS pickup_date, seq AS trip, true AS stands
    FROM (SELECT 'airport' AS job, * FROM airport UNION ALL SELECT 'long', * FROM long)
)
SELECT job, vendor_id, pickup_date, CAST(coalesce(sum(records), 0) AS BIGINT) AS delivered,
       CAST(coalesce(sum(records - 1), 0) AS BIGINT) AS copies, count(*) FILTER (change_kind = 'void') AS voided,
       count(*) FILTER (change_kind = 'upsert' AND stands IS NULL) AS moved_out,
       count(*) FILTER (records IS NULL AND recorded) AS moved_in, count(*) FILTER (NOT recorded) AS added,
       count(stands) AS settled
FROM earlier FULL JOIN later USING (job, vendor_id, pickup_date, trip)
LEFT JOIN (SELECT trip, recorded, change_kind FROM standing) USING (trip)
GROUP BY ALL
"""
