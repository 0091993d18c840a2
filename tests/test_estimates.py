"""Tests that estimates stay within their error bounds and iterative results match reference implementations."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from curbline.analysis.durations import clip_durations
from curbline.analysis.long_trips import daily_peak_concurrency
from curbline.analysis.routes import daily_route_sketches, routes_between
from curbline.plans import insights, streams
from curbline.plans.common_sql import RECORDS_CTES
from curbline.sources.replay import replay_records
from curbline.sources.tables import read_table
from curbline.streaming.heavy_routes import HeavyRouteStream
from tests.support import (
    local_ts,
    collect_sorted_rows,
    fetch_sql_rows,
    make_trip,
    make_trips_df,
)

LONG_TRIPS_WITH_ZONES = (
    "long WHERE pickup_zone_id IS NOT NULL AND dropoff_zone_id IS NOT NULL"
)


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_routes_close(estimated, exact):
    assert estimated.keys() == exact.keys()
    for key, (trip_count, route_count) in exact.items():
        assert estimated[key][0] == trip_count
        assert estimated[key][1] >= 1 and abs(estimated[key][1] - route_count) <= max(
            2, 0.08 * route_count
        )


def assert_heavy_routes(rows, exact_counts):
    total = sum(exact_counts.values())
    estimates = {
        (pickup_zone, dropoff_zone): estimate
        for pickup_zone, dropoff_zone, estimate, _ in rows
    }
    assert len(estimates) == len(rows) and {row[3] for row in rows} <= {total}
    assert {
        route for route, count in exact_counts.items() if count >= 0.002 * total
    } <= estimates.keys()
    for route, estimate in estimates.items():
        assert (
            exact_counts[route] >= 0.001 * total
            and abs(estimate - exact_counts[route]) <= 0.001 * total
        )


def test_quantile_rank_error_is_within_half_percent(spark, data_dir):
    groups = defaultdict(list)
    sql = f"WITH {RECORDS_CTES} SELECT vendor_id, pickup_ts, duration // 1000000 AS s FROM trips WHERE s > 0 ORDER BY s"
    for vendor, pickup, seconds in fetch_sql_rows(data_dir, sql):
        groups[vendor, pickup.date().replace(day=1)].append(seconds)
    rows = collect_sorted_rows(insights.duration_quantiles(spark, data_dir))
    assert [row[:3] for row in rows] == sorted(
        (*key, len(group)) for key, group in groups.items()
    )
    for vendor, month, size, *estimates in rows:
        group = groups[vendor, month]
        assert estimates == sorted(estimates) and set(estimates) <= set(group)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert bisect_left(group, estimate) <= (quantile + 0.005) * size
            assert bisect_right(group, estimate) >= (quantile - 0.005) * size


def test_distinct_routes_per_month_and_overall(spark, data_dir):
    sql = f"""
        WITH {RECORDS_CTES} SELECT vendor_id, CAST(date_trunc('month', pickup_ts) AS DATE) AS month, count(*),
        count(DISTINCT (pickup_zone_id, dropoff_zone_id)) FROM {LONG_TRIPS_WITH_ZONES}
        GROUP BY GROUPING SETS ((vendor_id, month), (vendor_id))
    """
    estimated = collect_sorted_rows(insights.distinct_long_routes(spark, data_dir))
    exact = fetch_sql_rows(data_dir, sql)
    assert_routes_close(
        {row[:2]: row[2:] for row in estimated}, {row[:2]: row[2:] for row in exact}
    )


def test_daily_sketches_merge_over_date_range(spark, sample_dir):
    sketches_df = daily_route_sketches(read_table(spark, sample_dir, "trip_records"))
    sql = f"""
        WITH {RECORDS_CTES} SELECT vendor_id, count(*), count(DISTINCT (pickup_zone_id, dropoff_zone_id)) FROM {LONG_TRIPS_WITH_ZONES}
        AND CAST(pickup_ts AS DATE) BETWEEN '2019-12-20' AND '2020-01-10' GROUP BY 1
    """
    estimated = collect_sorted_rows(
        routes_between(sketches_df, date(2019, 12, 20), date(2020, 1, 10))
    )
    assert_routes_close(
        {row[0]: row[1:] for row in estimated},
        {row[0]: row[1:] for row in fetch_sql_rows(sample_dir, sql)},
    )


def test_heavy_routes_are_within_error_bounds(spark, data_dir):
    exact_counts = Counter(
        fetch_sql_rows(
            data_dir,
            f"WITH {RECORDS_CTES} SELECT pickup_zone_id, dropoff_zone_id FROM {LONG_TRIPS_WITH_ZONES}",
        )
    )
    assert_heavy_routes(
        collect_sorted_rows(streams.heavy_long_routes_stream(spark, data_dir)),
        exact_counts,
    )


def test_heavy_routes_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    row_id = F.col("id")
    pickup_zone = (
        F.when(row_id % 3 == 0, 0)
        .when(row_id % 3 == 1, row_id % 400 % 130 + 1)
        .otherwise(row_id)
    )
    trips_df = spark.range(150_000).select(
        row_id.alias("seq"),
        F.lit(1).alias("vendor_id"),
        F.expr("TIMESTAMP_NTZ '2019-06-01 10:00:00'").alias("pickup_ts"),
        F.expr("TIMESTAMP_NTZ '2019-06-01 11:00:00'").alias("dropoff_ts"),
        pickup_zone.alias("pickup_zone_id"),
        F.lit(-1).cast("long").alias("dropoff_zone_id"),
    )
    job = HeavyRouteStream(spark, str(tmp_path), shards=2)
    replay_records(
        job.catch_up,
        [trips_df.filter(F.col("seq") % 2 == batch_id) for batch_id in range(2)],
    )
    assert_heavy_routes(
        collect_sorted_rows(job.result()),
        Counter(collect_sorted_rows(trips_df, "pickup_zone_id", "dropoff_zone_id")),
    )


def reference_sigma_clipping(durations):
    inliers, iterations = durations, 0
    while True:
        mean = Fraction(sum(inliers), len(inliers))
        variance = sum((value - mean) ** 2 for value in inliers) / len(inliers)
        next_inliers = [
            value
            for value in inliers
            if value <= mean or (value - mean) ** 2 <= 9 * variance
        ]
        if next_inliers == inliers:
            return len(durations), len(inliers), max(inliers), float(mean), iterations
        inliers, iterations = next_inliers, iterations + 1


def test_sigma_clipping_matches_reference_implementation(spark):
    rng = random.Random(3)
    durations_by_vendor = {
        1: [600],
        2: [100] * 9 + [1001],
        3: [100] * 10 + [1001],
        4: [int(1.3**step) + 1 for step in range(95)] + [5] * 200,
        5: [int(rng.paretovariate(1.2) * 300) for _ in range(600)],
        6: [10**9 + int(rng.paretovariate(1.5) * 50) for _ in range(300)],
    }
    records = [
        make_trip(
            0,
            "2019-06-01 10:00",
            vendor=vendor,
            dropoff_ts=local_ts("2019-06-01 10:00") + timedelta(seconds=seconds),
        )
        for vendor, durations in durations_by_vendor.items()
        for seconds in durations
    ]
    expected = [
        (vendor, *reference_sigma_clipping(durations))
        for vendor, durations in durations_by_vendor.items()
    ]
    assert (
        [row[-1] for row in expected[:3]] == [0, 0, 1]
        and expected[3][-1] > 10
        and expected[5][-1] > 2
    )
    assert (
        collect_sorted_rows(clip_durations(make_trips_df(spark, records))) == expected
    )


def test_peak_concurrency_matches_brute_force(spark):
    rng = random.Random(5)
    start = local_ts("2019-06-01 20:00")
    pickups = [
        str(start + timedelta(minutes=10 * rng.randrange(200))) for _ in range(300)
    ]
    records = [
        make_trip(0, pickup, rng.choice([10, 20, 30, 60, 1500]), rng.choice([1, 2]))
        for pickup in pickups
    ]
    long_trips = [
        record
        for record in records
        if record["dropoff_ts"] - record["pickup_ts"] >= timedelta(minutes=20)
    ]
    concurrency_by_vendor_day = defaultdict(list)
    for trip in long_trips:
        pickup_ts, vendor_trips = trip["pickup_ts"], [
            other for other in long_trips if other["vendor_id"] == trip["vendor_id"]
        ]
        concurrency = sum(
            other["pickup_ts"] <= pickup_ts < other["dropoff_ts"]
            for other in vendor_trips
        )
        concurrency_by_vendor_day[trip["vendor_id"], pickup_ts.date()].append(
            (-concurrency, pickup_ts + timedelta(hours=4))
        )
    expected = sorted(
        (*key, -min(candidates)[0], min(candidates)[1])
        for key, candidates in concurrency_by_vendor_day.items()
    )
    assert (
        collect_sorted_rows(daily_peak_concurrency(make_trips_df(spark, records)))
        == expected
    )


def test_peak_concurrency_accumulates_across_blocks_within_one_second(spark):
    pickup = F.expr(
        "TIMESTAMP_NTZ '2019-06-01 10:00:00' + id * INTERVAL '0.00001' SECOND"
    )
    burst_df = spark.range(50_000).select(
        F.lit(1).alias("vendor_id"), pickup.alias("pickup_ts")
    )
    peaks_df = daily_peak_concurrency(
        burst_df.withColumn("dropoff_ts", F.expr("pickup_ts + INTERVAL 30 MINUTES"))
    )
    assert collect_sorted_rows(peaks_df, "peak_load", "peak_at") == [
        (50_000, local_ts("2019-06-01 14:00:00.49999"))
    ]
