"""Tests for weekly drift, using synthetic trips and hand-computed expected results."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from curbline.analysis import drift
from curbline.plans import audits
from tests.support import (
    get_physical_plan,
    collect_sorted_rows,
    make_trip,
    make_trips_df,
)

PICKUP = "2020-01-01 10:00"
METRIC_COLUMNS = "week_start", "trips", "baseline_trips", "distance", "unseen_trips"


def compute_weekly_rate_counts(spark, rates_by_arrival):
    rows = [
        make_trip(0, PICKUP, rate=rate, received=received_at)
        for received_at, rates in rates_by_arrival.items()
        for rate in rates
    ]
    return drift.weekly_counts(make_trips_df(spark, rows), {"rate": F.col("rate_code")})


def test_baseline_covers_four_calendar_weeks_ending_sunday_utc(spark):
    counts_df = compute_weekly_rate_counts(
        spark,
        {
            "2020-01-05 23:59:59": [1, 1, 1, 2],
            "2020-01-06 00:00:00": [1, None],
            "2020-02-03 12:00:00": [2, None, None, None],
            "2020-03-09 12:00:00": [1],
        },
    )
    assert collect_sorted_rows(drift.weekly_drift(counts_df), *METRIC_COLUMNS) == [
        (date(2019, 12, 30), 4, 0, None, None),
        (date(2020, 1, 6), 2, 4, 0.5, 1),
        (date(2020, 2, 3), 4, 2, 0.5, 1),
        (date(2020, 3, 9), 1, 0, None, None),
    ]
    assert collect_sorted_rows(
        drift.weekly_drift(counts_df, baseline_weeks=5), *METRIC_COLUMNS
    )[-1] == (date(2020, 3, 9), 1, 4, 1.0, 1)
    comparison_df = drift.compare_to_baseline(counts_df).filter(
        "week_start = DATE '2020-02-03'"
    )
    assert collect_sorted_rows(comparison_df, "value", "in_week", "in_baseline") == [
        (None, 3, 1),
        (1, 0, 1),
        (2, 1, 0),
    ]


def test_batch_counts_are_summed_and_identical_distributions_have_zero_distance(spark):
    first_batch_df = compute_weekly_rate_counts(
        spark, {"2020-01-06 12:00": [1, 1, 2], "2020-01-13 12:00": [1, 1, 1]}
    )
    second_batch_df = compute_weekly_rate_counts(spark, {"2020-01-14 12:00": [1, 2, 2]})
    # Scale the counts so that their products exceed 64 bits.
    scaled_counts_df = first_batch_df.union(second_batch_df).withColumn(
        "trips", F.col("trips") * 10**12
    )
    expected = date(2020, 1, 13), 6 * 10**12, 3 * 10**12, 0.0, 0
    assert (
        collect_sorted_rows(drift.weekly_drift(scaled_counts_df), *METRIC_COLUMNS)[-1]
        == expected
    )


def test_duration_buckets_floor_positive_and_negative_values(spark):
    rows = [make_trip(0, PICKUP, minutes) for minutes in (-5.5, -5, -0.5, 0, 4.5, 5)]
    rows += [make_trip(0, PICKUP, dropoff_ts=None), make_trip(0, PICKUP, vendor=None)]
    counts_df = drift.weekly_counts(make_trips_df(spark, rows)).filter(
        "feature = 'duration'"
    )
    assert collect_sorted_rows(counts_df, "value", "trips") == [
        (None, 1),
        (-2, 1),
        (-1, 2),
        (0, 2),
        (1, 1),
    ]


def test_rejects_zero_baseline_weeks(spark):
    with pytest.raises(ValueError, match="at least one week"):
        drift.weekly_drift(compute_weekly_rate_counts(spark, {}), baseline_weeks=0)


def test_scans_trips_once_and_aggregates_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(audits.feed_drift_check(spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 2)
    assert "partial_count" in plan.rsplit("Exchange", 1)[1]
