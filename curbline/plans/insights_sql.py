"""DuckDB reference SQL for the analytical queries. Queries with approximate results are omitted."""

from curbline.plans.common_sql import (
    CORRECTED_CTES,
    FIRST_PICKUP,
    LAST_DROPOFF,
    MINUTE,
    PASSENGERS,
    RECORDS_CTES,
    to_utc,
    long_table,
    trip_views,
    window_start,
)

_TOTALS = """count(*) AS trips, CAST(coalesce(sum(passenger_count), 0) AS BIGINT) AS passengers,
       count(DISTINCT (vendor_id, window_start)) AS alarm_hours"""

AIRPORT_ROLLUP = f"""
WITH {RECORDS_CTES}
SELECT 'day' AS grain, vendor_id, CAST(pickup_ts AS DATE) AS period_start, {_TOTALS} FROM airport GROUP BY 2, 3
UNION ALL
SELECT 'month', vendor_id, CAST(date_trunc('month', pickup_ts) AS DATE), {_TOTALS} FROM airport GROUP BY 2, 3
UNION ALL
SELECT 'vendor', vendor_id, NULL, {_TOTALS} FROM airport GROUP BY 2
UNION ALL
SELECT 'total', NULL, NULL, {_TOTALS} FROM airport
"""

_HOURS = f"hours AS (SELECT vendor_id, window_start, count(*) AS trips, {PASSENGERS} FROM airport GROUP BY 1, 2)"

BUSIEST_AIRPORT_HOURS = f"""
WITH {RECORDS_CTES}, {_HOURS}
SELECT vendor_id,
       CAST(row_number() OVER (PARTITION BY vendor_id ORDER BY passengers DESC, window_start) AS INTEGER) AS place,
       window_start, trips, passengers
FROM hours QUALIFY place <= 10
"""

AIRPORT_SURGES = f"""
WITH {RECORDS_CTES}, {_HOURS},
compared AS (
    SELECT now.vendor_id, now.window_start, now.passengers, coalesce(sum(earlier.passengers), 0) / 4 AS baseline
    FROM hours AS now LEFT JOIN hours AS earlier
      ON earlier.vendor_id = now.vendor_id
     AND date_diff('hour', earlier.window_start, now.window_start) IN (168, 336, 504, 672)
    GROUP BY 1, 2, 3
)
SELECT * FROM compared WHERE passengers >= 10 AND passengers > 2 * baseline
"""

AIRPORT_ZONE_ALARMS = f"""
WITH {RECORDS_CTES}
SELECT vendor_id, dropoff_zone_id, {window_start("event_time", 60)} AS window_start, {FIRST_PICKUP}, {LAST_DROPOFF},
       {PASSENGERS}, count(*) FILTER (rate_code IS DISTINCT FROM 2) AS other_rate_trips
FROM trips
WHERE passenger_count >= 2 AND dropoff_zone_id IN (SELECT zone_id FROM taxi_zones WHERE zone_kind = 'airport')
GROUP BY 1, 2, 3
"""

AIRPORT_AND_LONG_WINDOWS = f"""
WITH {RECORDS_CTES},
flagged AS (
    SELECT *, rate_code = 2 AND passenger_count >= 2 AS is_airport, duration >= 20 * {MINUTE} AS is_long FROM trips
)
SELECT vendor_id, {window_start("event_time", 180)} AS window_start,
       CAST(count(DISTINCT {window_start("event_time", 60)}) FILTER (is_airport) AS INTEGER) AS alarm_hours,
       CAST(coalesce(sum(passenger_count) FILTER (is_airport), 0) AS BIGINT) AS airport_passengers,
       count(*) FILTER (is_long) AS long_trips, count(*) FILTER (is_long AND is_airport) AS long_airport_trips,
       count(*) FILTER (is_long) >= 5 AS long_reported
FROM flagged GROUP BY 1, 2 HAVING alarm_hours > 0 OR long_reported
"""

LONG_TRIPS_BY_TIME = f"""
WITH {RECORDS_CTES}
SELECT vendor_id, window_start, count(*) AS trip_count, min(pickup_ts) AS earliest_pickup,
       max(dropoff_ts) AS latest_dropoff, min(pickup_ts) <> arg_min(pickup_ts, seq) AS pickup_differs,
       max(dropoff_ts) <> arg_max(dropoff_ts, seq) AS dropoff_differs
FROM long GROUP BY 1, 2 HAVING count(*) >= 5
"""

LONG_TRIPS_LOCAL_WINDOWS = f"""
WITH {RECORDS_CTES}
SELECT vendor_id, CAST(pickup_ts AS DATE) AS trip_date, CAST(hour(pickup_ts) // 3 * 3 AS INTEGER) AS start_hour,
       count(*) AS trip_count, {FIRST_PICKUP}, {LAST_DROPOFF}
FROM long GROUP BY 1, 2, 3 HAVING count(*) >= 5
"""

LONG_TRIP_MEMBERS = f"""
WITH {RECORDS_CTES}
SELECT seq, vendor_id, window_start, duration // {MINUTE} AS duration_minutes,
       row_number() OVER (PARTITION BY vendor_id, window_start ORDER BY seq) AS arrival_rank,
       count(*) OVER (PARTITION BY vendor_id, window_start) AS trip_count
FROM long QUALIFY trip_count >= 5
"""

LONG_TRIP_STREAKS = f"""
WITH {RECORDS_CTES},
numbered AS (
    SELECT *, window_start - to_hours(3 * row_number() OVER (PARTITION BY vendor_id ORDER BY window_start)) AS streak
    FROM ({long_table()})
)
SELECT vendor_id, min(window_start) AS streak_start, max(window_start) + INTERVAL 3 HOUR AS streak_end,
       count(*) AS window_count, CAST(sum(trip_count) AS BIGINT) AS trip_count, max(trip_count) AS peak_count
FROM numbered GROUP BY vendor_id, streak
"""

THRESHOLD_SWEEP = f"""
WITH {RECORDS_CTES},
durations AS (SELECT unnest([10, 15, 20, 30, 45, 60]) AS min_minutes),
grid AS (SELECT min_minutes, unnest([1, 3, 5, 10, 50]) AS min_trips FROM durations),
windows AS (
    SELECT min_minutes, vendor_id, {window_start("event_time", 180)} AS window_start, count(*) AS size
    FROM trips JOIN durations ON duration >= CAST(min_minutes AS BIGINT) * {MINUTE} GROUP BY 1, 2, 3
)
SELECT grid.min_minutes, min_trips, count(size) AS reported_windows, count(DISTINCT vendor_id) AS reported_vendors,
       CAST(coalesce(sum(size), 0) AS BIGINT) AS reported_trips
FROM grid LEFT JOIN windows ON windows.min_minutes = grid.min_minutes AND size >= min_trips GROUP BY 1, 2
"""

PEAK_LONG_TRIPS_IN_PROGRESS = f"""
WITH {RECORDS_CTES},
spans AS (SELECT *, {to_utc("dropoff_ts")} AS end_time FROM long WHERE end_time > event_time),
changes AS (
    SELECT vendor_id, event_time AS moment, 1 AS change, CAST(pickup_ts AS DATE) AS pickup_date FROM spans
    UNION ALL
    SELECT vendor_id, end_time, -1, NULL FROM spans
),
loads AS (SELECT *, sum(change) OVER (PARTITION BY vendor_id ORDER BY moment) AS trip_load FROM changes)
SELECT vendor_id, pickup_date, CAST(max(trip_load) AS BIGINT) AS peak_load,
       first(moment ORDER BY trip_load DESC, moment) AS peak_at
FROM loads WHERE change = 1 GROUP BY 1, 2
"""

LONG_TRIPS_RESTATEMENT = f"""
WITH {RECORDS_CTES}, {CORRECTED_CTES}, {trip_views("corrected", "new_")},
counts AS (
    SELECT vendor_id, window_start, coalesce(old.size, 0) AS old_count, coalesce(new.size, 0) AS new_count
    FROM (SELECT vendor_id, window_start, count(*) AS size FROM long GROUP BY 1, 2) AS old
    FULL JOIN (SELECT vendor_id, window_start, count(*) AS size FROM new_long GROUP BY 1, 2) AS new
    USING (vendor_id, window_start)
)
SELECT *, CASE WHEN old_count < 5 THEN 'added' WHEN new_count < 5 THEN 'removed' ELSE 'changed' END AS restatement
FROM counts WHERE old_count <> new_count AND greatest(old_count, new_count) >= 5
"""

# A duration x is at most three standard deviations above the mean if n * x - total is not positive
# or its square is at most 9 * (n * squares - total * total).
CLIPPED_DURATION_LIMITS = f"""
WITH RECURSIVE {RECORDS_CTES},
durations AS (SELECT vendor_id, CAST(duration // 1000000 AS HUGEINT) AS x FROM trips WHERE duration >= 1000000),
steps AS (
    SELECT vendor_id, 0 AS step, count(*) AS n, sum(x) AS total, sum(x * x) AS squares, max(x) AS longest
    FROM durations GROUP BY vendor_id
    UNION ALL
    SELECT vendor_id, step + 1, count(*), sum(x), sum(x * x), max(x)
    FROM steps JOIN durations USING (vendor_id)
    WHERE x <= longest AND (n * x <= total OR (n * x - total) * (n * x - total) <= 9 * (n * squares - total * total))
    GROUP BY vendor_id, step, n HAVING count(*) < n
)
SELECT vendor_id, max(n) AS trips, min(n) AS kept_trips, CAST(min(longest) AS BIGINT) AS limit_seconds,
       CAST(min(total) AS DOUBLE) / min(n) AS mean_seconds, max(step) AS rounds
FROM steps GROUP BY vendor_id
"""

LONG_TRIP_ROUTE_DELAYS = f"""
WITH {RECORDS_CTES},
usual AS (
    SELECT pickup_zone_id, dropoff_zone_id, quantile_disc(duration // 1000000, 0.5) AS usual
    FROM trips WHERE duration >= 1000000 GROUP BY ALL
)
SELECT vendor_id, window_start, count(*) AS trip_count, count(*) FILTER (usual >= 1200) AS usually_long_trips,
       count(*) FILTER (usual < 1200) AS delayed_trips, count(*) FILTER (usual IS NULL) AS unrouted_trips,
       CAST(coalesce(sum(duration // 1000000 - usual), 0) AS BIGINT) AS excess_seconds
FROM long LEFT JOIN usual USING (pickup_zone_id, dropoff_zone_id)
GROUP BY ALL HAVING count(*) >= 5
"""
