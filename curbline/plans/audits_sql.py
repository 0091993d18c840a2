"""DuckDB reference SQL for the feed's data quality and arrival order audits."""

from curbline.plans.common_sql import (
    WATERMARK_CTES,
    MINUTE,
    RECORDS_CTES,
    to_utc,
    to_local,
    printed,
    window_start,
)

TRIP_TIME_COLUMNS = f"""
WITH {RECORDS_CTES}
SELECT seq, CAST(pickup_ts AS DATE) AS pickup_date, {printed("pickup_ts")} AS pickup_text,
       duration // 1000 AS duration_ms, duration // {MINUTE} AS duration_minutes,
       (epoch_us(event_time) - (epoch_us(event_time) % 1000 + 1000) % 1000) // 1000 AS event_ms,
       {window_start("event_time", 60)} AS hour_start, {window_start("event_time", 180)} AS three_hour_start
FROM timed
"""

FILTER_FUNNEL = f"""
WITH {RECORDS_CTES}
SELECT vendor_id, CAST(pickup_ts AS DATE) AS pickup_date, count(*) AS trips,
       count(*) FILTER (passenger_count >= 2) AS two_plus,
       count(*) FILTER (rate_code = 2) AS airport_rate,
       count(*) FILTER (passenger_count >= 2 AND rate_code = 2) AS airport_trips,
       count(*) FILTER (duration >= 20 * {MINUTE}) AS long_trips,
       count(*) FILTER (passenger_count >= 2 AND rate_code = 2 AND duration >= 20 * {MINUTE}) AS airport_and_long
FROM trips GROUP BY 1, 2
"""

TRIP_QUALITY_REPORT = f"""
WITH {RECORDS_CTES}
SELECT vendor_id, coalesce(vendor_id IN (SELECT vendor_id FROM taxi_vendors), false) AS registered, count(*) AS trips,
       count(*) FILTER (duration IS NULL OR passenger_count IS NULL OR rate_code IS NULL) AS incomplete,
       count(*) FILTER (duration <= 0) AS not_positive,
       count(*) FILTER (duration > CAST(720 AS BIGINT) * {MINUTE}) AS over_12_hours,
       count(*) FILTER (passenger_count < 1) AS no_passengers,
       count(*) FILTER (event_time > received_at) AS future_pickups
FROM timed GROUP BY vendor_id
"""


def _dst_kind_sql(wall: str, utc: str) -> str:
    local_one_hour_later = to_local(f"{utc} + INTERVAL 1 HOUR")
    return f"""CASE WHEN {to_local(utc)} <> {wall} THEN 'skipped'
        WHEN {local_one_hour_later} = {wall} THEN 'repeated' ELSE 'normal' END"""


CLOCK_CHANGE_AUDIT = f"""
WITH {RECORDS_CTES},
ended AS (SELECT *, {to_utc("dropoff_ts")} AS end_time FROM timed WHERE duration IS NOT NULL),
audited AS (
    SELECT seq, {_dst_kind_sql("pickup_ts", "event_time")} AS pickup_kind, {_dst_kind_sql("dropoff_ts", "end_time")} AS dropoff_kind,
           duration // 1000000 AS wall_seconds,
           (epoch_us(end_time) - epoch_us(event_time)) // 1000000 AS elapsed_seconds
    FROM ended
)
SELECT *, (wall_seconds >= 1200) <> (elapsed_seconds >= 1200) AS flips_long
FROM audited WHERE pickup_kind <> 'normal' OR dropoff_kind <> 'normal' OR wall_seconds <> elapsed_seconds
"""

LATE_TRIPS = f"""
WITH {RECORDS_CTES}, {WATERMARK_CTES}
SELECT job, seq, vendor_id, window_start, watermark FROM marked WHERE window_end <= watermark
"""

LATENESS_SWEEP = f"""
WITH {RECORDS_CTES}, {WATERMARK_CTES},
grid AS (SELECT job, unnest([0, 5, 15, 60, 360, 1440]) AS delay_minutes FROM (VALUES ('airport'), ('long')) AS t(job)),
verdicts AS (
    SELECT *, window_end + to_minutes(delay_minutes) <= watermark AS late FROM grid LEFT JOIN marked USING (job)
)
SELECT job, delay_minutes, count(seq) AS kept_trips, count(*) FILTER (late) AS late_trips,
       count(DISTINCT (vendor_id, window_start)) FILTER (late) AS hit_windows
FROM verdicts GROUP BY 1, 2
"""

DEADLINE_SWEEP = f"""
WITH {RECORDS_CTES}, {WATERMARK_CTES},
grid AS (
    SELECT job, needed, unnest([1, 3, 4, 6, 12, 24, 72, 240]) AS grace_hours
    FROM (VALUES ('airport', 1), ('long', 5)) AS t(job, needed)
),
windows AS (
    SELECT job, grace_hours, count(*) AS total,
           count(*) FILTER (received_at < window_end + to_hours(grace_hours)) AS in_time
    FROM grid JOIN jobs USING (job) GROUP BY job, grace_hours, needed, vendor_id, window_start HAVING total >= needed
)
SELECT job, grace_hours, count(*) FILTER (in_time = total) AS exact_windows,
       count(*) FILTER (in_time < total AND in_time >= needed) AS short_windows,
       count(*) FILTER (in_time < needed) AS missing_windows,
       CAST(coalesce(sum(total - in_time), 0) AS BIGINT) AS missed_trips
FROM grid LEFT JOIN windows USING (job, grace_hours) GROUP BY 1, 2
"""

WATERMARK_PROGRESS = f"""
WITH {RECORDS_CTES}, {WATERMARK_CTES}
SELECT job, CAST(received_at AS DATE) AS received_date, count(*) AS kept_trips,
       max(max(event_time)) OVER so_far AS watermark,
       max(max(event_time) FILTER (event_time <= received_at)) OVER so_far AS guarded_watermark
FROM jobs GROUP BY 1, 2 WINDOW so_far AS (PARTITION BY job ORDER BY CAST(received_at AS DATE))
"""

FEED_DRIFT_CHECK = f"""
WITH {RECORDS_CTES},
observed AS (
    SELECT vendor_id, CAST(date_trunc('week', received_at) AS DATE) AS arrived,
           unnest(['rate_code', 'passenger_count', 'duration']) AS feature,
           unnest([rate_code, passenger_count, CAST(floor(duration / (5 * {MINUTE})) AS BIGINT)]) AS value
    FROM timed WHERE vendor_id IS NOT NULL
),
compared AS (
    SELECT vendor_id, week_start, feature, count(*) FILTER (arrived = week_start) AS now,
           count(*) FILTER (arrived < week_start) AS earlier,
           sum(now) OVER whole AS trips, sum(earlier) OVER whole AS baseline
    FROM (SELECT DISTINCT vendor_id, arrived AS week_start FROM observed) JOIN observed USING (vendor_id)
    WHERE arrived BETWEEN week_start - 28 AND week_start
    GROUP BY vendor_id, week_start, feature, value WINDOW whole AS (PARTITION BY vendor_id, week_start, feature)
)
SELECT vendor_id, week_start, feature, CAST(trips AS BIGINT) AS trips, CAST(baseline AS BIGINT) AS baseline_trips,
       sum(abs(now * baseline - earlier * trips)) / nullif(2 * trips * baseline, 0) AS distance,
       CASE WHEN baseline > 0 THEN CAST(sum(if(earlier = 0, now, 0)) AS BIGINT) END AS unseen_trips
FROM compared GROUP BY vendor_id, week_start, feature, trips, baseline
"""
