"""Tests for timestamp conversion and windowing, verified against ``zoneinfo`` across all supported years."""

from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curbline.functions import clock
from curbline.session import session_settings
from tests.odd_data import NEW_YORK
from tests.support import local_ts, from_arrow, collect_sorted_rows

EPOCH = datetime(1970, 1, 1)
CLOCK_CHANGE_NIGHTS = [
    "1883-11-18 11:00",
    "1974-01-06 01:00",
    "2019-11-03 00:00",
    "2020-03-08 01:00",
    "2099-11-01 00:00",
]


def make_timestamps_df(spark, timestamps):
    return from_arrow(
        spark, pa.table({"wall": pa.array(timestamps, pa.timestamp("us"))})
    )


def to_utc(local_time, fold=0):
    return (
        local_time.replace(tzinfo=NEW_YORK, fold=fold)
        .astimezone(timezone.utc)
        .replace(tzinfo=None)
    )


def kind(local_time):
    fold0_utc = to_utc(local_time)
    fold1_utc = to_utc(local_time, fold=1)
    return (
        "normal"
        if fold0_utc == fold1_utc
        else "repeated" if fold0_utc < fold1_utc else "skipped"
    )


def assert_matches_zoneinfo(spark, timestamps):
    instant = clock.to_instant("wall")
    actual = collect_sorted_rows(
        make_timestamps_df(spark, timestamps),
        "wall",
        clock.to_utc_clock(instant),
        clock.to_utc_clock(clock.window_start(instant, 3 * clock.HOUR)),
        clock.utc_date(instant),
        clock.clock_kind("wall"),
        clock.format_time("wall"),
        clock.format_date("wall"),
    )
    assert actual == sorted(
        (
            local_time,
            to_utc(local_time),
            to_utc(local_time) - (to_utc(local_time) - EPOCH) % timedelta(hours=3),
            to_utc(local_time).date(),
            kind(local_time),
            local_time.isoformat(" ", "seconds"),
            local_time.date().isoformat(),
        )
        for local_time in timestamps
    )


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_matches_zoneinfo_around_utc_offset_transitions(spark, session_zone):
    offsets = [
        timedelta(minutes=minutes, microseconds=-micros)
        for minutes in range(0, 200, 2)
        for micros in (0, 1)
    ]
    timestamps = [
        local_ts(start) + offset for start in CLOCK_CHANGE_NIGHTS for offset in offsets
    ]
    assert {kind(local_time) for local_time in timestamps} == {
        "normal",
        "skipped",
        "repeated",
    }
    with session_settings(spark, {"spark.sql.session.timeZone": session_zone}):
        assert_matches_zoneinfo(spark, timestamps)


@settings(
    max_examples=10,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.datetimes(datetime(1, 1, 2), datetime(9999, 12, 30)),
        min_size=20,
        max_size=60,
    )
)
def test_matches_zoneinfo_for_any_year(spark, timestamps):
    assert_matches_zoneinfo(spark, timestamps)


def test_propagates_nulls(spark):
    columns = (
        clock.to_instant("wall"),
        clock.clock_kind("wall"),
        clock.format_time("wall"),
    )
    assert collect_sorted_rows(make_timestamps_df(spark, [None]), *columns) == [
        (None, None, None)
    ]


def test_truncate_and_floor_differ_for_negative_durations(spark):
    durations_df = spark.range(-61, 62, 61).select(
        (F.col("id") * clock.SECOND).alias("length")
    )
    minute_columns = (
        clock.truncate(F.col("length"), clock.MINUTE),
        clock.floor_to(F.col("length"), clock.MINUTE),
    )
    assert collect_sorted_rows(durations_df, *minute_columns) == [
        (-1, -2),
        (0, 0),
        (1, 1),
    ]
