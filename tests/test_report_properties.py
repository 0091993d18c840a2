"""Property-based tests comparing both reports with a Python reference across file boundaries and input split sizes."""

from collections import defaultdict, namedtuple
from datetime import datetime, timedelta
from itertools import pairwise

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from curbline import run_reports
from curbline.session import session_settings
from tests.odd_data import NEW_YORK
from tests.support import read_sorted_lines, write_lines

Trip = namedtuple("Trip", "vendor pickup dropoff passengers rate")

CLOCK_CHANGE_NIGHTS = [datetime(2019, 11, 3), datetime(2020, 3, 8)]
TRIPS = st.tuples(
    st.sampled_from([1, 1, 1, -2]),
    st.integers(-2, 14).map(
        lambda quarter_hours: timedelta(minutes=15 * quarter_hours)
    ),
    st.sampled_from([1200, 3600, 1199, 90_000, -1200]).map(
        lambda seconds: timedelta(seconds=seconds)
    ),
    st.sampled_from([2, 5, 1]),
    st.sampled_from([2, 2, 1]),
)


def windows(trips, hours):
    """Group trips by vendor and tumbling window, returning (first, last, trips) per group in input order."""
    groups = defaultdict(list)
    for trip in trips:
        groups[
            trip.vendor,
            trip.pickup.replace(tzinfo=NEW_YORK).timestamp() // (hours * 3600),
        ].append(trip)
    return [(group[0], group[-1], group) for group in groups.values()]


def reference_airport_report(trips):
    return [
        f"{first.vendor},{first.pickup},{last.dropoff},{sum(trip.passengers for trip in group)}"
        for first, last, group in windows(
            [trip for trip in trips if trip.passengers >= 2 and trip.rate == 2], 1
        )
    ]


def reference_long_trip_report(trips):
    long_trips = [
        trip for trip in trips if trip.dropoff - trip.pickup >= timedelta(minutes=20)
    ]
    return [
        f"{first.vendor},{first.pickup.date()},{len(group)},{first.pickup},{last.dropoff}"
        for first, last, group in windows(long_trips, 3)
        if len(group) >= 5
    ]


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    night=st.sampled_from(CLOCK_CHANGE_NIGHTS),
    drawn=st.lists(TRIPS, min_size=40, max_size=80),
    cuts=st.lists(st.integers(0, 40), max_size=3),
    split_bytes=st.integers(100, 2000),
)
def test_reports_match_reference_implementation(
    spark, tmp_path_factory, night, drawn, cuts, split_bytes
):
    trips = [
        Trip(vendor, night + offset, night + offset + duration, *rest)
        for vendor, offset, duration, *rest in drawn
    ]
    lines = [
        f"{vendor},{pickup},{dropoff},{passengers},1.0,{rate}"
        for vendor, pickup, dropoff, passengers, rate in trips
    ]
    work_dir = tmp_path_factory.mktemp("lines")
    for file_index, (start, end) in enumerate(pairwise([0, *sorted(cuts), len(lines)])):
        write_lines(work_dir / f"in/{file_index}.csv", lines[start:end])

    split_conf = {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.openCostInBytes": "0",
    }
    with session_settings(spark, split_conf):
        paths = run_reports(spark, str(work_dir / "in"), str(work_dir / "out"))
    assert read_sorted_lines(paths["airport"]) == sorted(
        reference_airport_report(trips)
    )
    assert read_sorted_lines(paths["long"]) == sorted(reference_long_trip_report(trips))
