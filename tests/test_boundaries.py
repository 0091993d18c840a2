"""Boundary tests for report audits and views, using synthetic trips and hand-computed expected results."""

from datetime import date

from pyspark.sql import functions as F

from curbline.analysis import airport, delays, lateness, lines, long_trips
from curbline.jobs.history import reports_as_of, version_history, write_history
from curbline.operators.rules import AIRPORT, LONG
from tests.support import (
    local_ts,
    make_correction,
    collect_sorted_rows,
    table,
    make_trip,
    make_trips_df,
)


def make_trip_sequence(*groups):
    """Build trips in arrival order from ``(count, pickup[, overrides])`` tuples."""
    trip_specs = [
        (pickup, dict(*overrides))
        for count, pickup, *overrides in groups
        for _ in range(count)
    ]
    return [
        make_trip(seq, pickup, **overrides)
        for seq, (pickup, overrides) in enumerate(trip_specs)
    ]


def test_surge_requires_ten_passengers_and_over_twice_four_week_mean(spark):
    history = {"2019-05-25": 99, "2019-06-01": 12, "2019-06-22": 8}
    rows = make_trip_sequence(
        *(
            (1, f"{day} 10:00", {"vendor": vendor, "passengers": n})
            for day, n in history.items()
            for vendor in (1, 2)
        ),
        *(
            (1, "2019-06-29 10:00", {"vendor": v, "passengers": n})
            for v, n in {1: 10, 2: 11, 3: 9, 4: 10}.items()
        ),
    )
    surges_df = airport.find_surges(make_trips_df(spark, rows)).filter(
        "window_start >= TIMESTAMP_NTZ'2019-06-29 00:00:00'"
    )
    assert collect_sorted_rows(surges_df, "vendor_id", "passengers", "baseline") == [
        (2, 11, 5.0),
        (4, 10, 0.0),
    ]


def test_rollup_groups_by_local_day_and_month(spark):
    rows = make_trip_sequence(
        (2, "2019-06-30 23:59:59"),
        (1, "2019-07-01 00:00"),
        (1, "2019-06-30 23:00", {"vendor": 2}),
    )
    assert collect_sorted_rows(airport.rollup_report(make_trips_df(spark, rows))) == [
        ("day", 1, date(2019, 6, 30), 2, 4, 1),
        ("day", 1, date(2019, 7, 1), 1, 2, 1),
        ("day", 2, date(2019, 6, 30), 1, 2, 1),
        ("month", 1, date(2019, 6, 1), 2, 4, 1),
        ("month", 1, date(2019, 7, 1), 1, 2, 1),
        ("month", 2, date(2019, 6, 1), 1, 2, 1),
        ("total", None, None, 4, 8, 3),
        ("vendor", 1, None, 3, 6, 2),
        ("vendor", 2, None, 1, 2, 1),
    ]


def test_window_with_four_trips_ends_streak(spark):
    pickups = {"10:59:59": 5, "11:00": 6, "14:00": 4, "17:00": 5}
    rows = make_trip_sequence(
        *((count, f"2019-06-01 {time}") for time, count in pickups.items())
    )
    columns = (
        F.hour("streak_start"),
        F.hour("streak_end"),
        "window_count",
        "trip_count",
        "peak_count",
    )
    assert collect_sorted_rows(
        long_trips.find_streaks(make_trips_df(spark, rows)), *columns
    ) == [(12, 18, 2, 11, 6), (21, 0, 1, 5, 5)]


def test_trip_is_late_once_watermark_reaches_window_end_plus_delay(spark):
    pickups = ("11:09:59", "10:59:59", "11:10:00", "10:00:00", "11:00:00")
    rows = make_trip_sequence(*((1, f"2019-06-01 {time}") for time in pickups))
    result_df = lateness.sweep_delays(
        make_trips_df(spark, rows), [AIRPORT], [0, 10, 11]
    )
    columns = ("delay_minutes", "kept_trips", "late_trips", "hit_windows")
    assert collect_sorted_rows(result_df, *columns) == [
        (0, 5, 2, 1),
        (10, 5, 1, 1),
        (11, 5, 0, 0),
    ]


def test_trip_received_exactly_at_deadline_is_late(spark):
    def make_window_groups(vendor, on_time_count, at_deadline_count):
        arrivals = {"18:59:59.999999": on_time_count, "19:00": at_deadline_count}
        return [
            (n, "2019-06-01 11:00", {"vendor": vendor, "received": f"2019-06-01 {t}"})
            for t, n in arrivals.items()
        ]

    rows = make_trip_sequence(
        *make_window_groups(1, 5, 0),
        *make_window_groups(2, 5, 1),
        *make_window_groups(3, 4, 1),
        *make_window_groups(4, 3, 1),
    )
    columns = ("grace_hours", "exact_windows", "short_windows", "missing_windows")
    assert collect_sorted_rows(
        lateness.sweep_deadlines(make_trips_df(spark, rows), [LONG], [1, 2]), *columns
    ) == [(1, 1, 1, 1), (2, 3, 0, 0)]


def test_restatement_includes_only_changes_to_reported_counts(spark):
    rows = make_trip_sequence(
        *(
            (n, "2019-06-01 11:00", {"vendor": v})
            for v, n in {1: 5, 2: 4, 3: 6, 4: 4, 5: 5}.items()
        )
    )
    corrections = [
        make_correction(
            1, 0, "upsert", becomes=make_trip(0, "2019-06-01 11:00", minutes=19.99)
        ),
        make_correction(
            2,
            99,
            "upsert",
            becomes=make_trip(99, "2019-06-01 13:59:59", minutes=20, vendor=2),
        ),
        make_correction(3, 9, "void"),
        make_correction(4, 15, "void"),
        make_correction(
            5, 19, "upsert", becomes=make_trip(19, "2019-06-01 12:00", vendor=5)
        ),
    ]
    restated_df = long_trips.restate(
        make_trips_df(spark, rows), table(spark, "trip_corrections", corrections)
    )
    columns = ("vendor_id", "old_count", "new_count", "restatement")
    assert collect_sorted_rows(restated_df, *columns) == [
        (1, 5, 4, "removed"),
        (2, 4, 5, "added"),
        (3, 6, 5, "changed"),
    ]


def test_detects_lines_at_least_one_second_out_of_order_per_file(spark):
    pickups = zip(
        "aabaaa", ("10:00:00", "10:00:00", "09:00:00", "09:59:59", "x", "09:00:00")
    )
    rows = [
        {"line_id": i, "file_name": name, "line": f"1,2019-06-01 {time}"}
        for i, (name, time) in enumerate(pickups)
    ]
    audit_df = lines.find_out_of_order(
        lines.pickup_instants(table(spark, "trip_lines", rows))
    )
    assert collect_sorted_rows(audit_df) == [(3, "a", 1), (5, "a", 3600)]


def test_version_history_tracks_point_in_time_state(spark):
    def make_updated_trip(passengers):
        return make_trip(0, "2019-06-01 10:00", passengers=passengers)

    trips_df = make_trips_df(
        spark,
        [
            make_trip(seq, "2019-06-01 10:00", received="2019-06-02")
            for seq in (1, 2, 3, 4)
        ],
    )
    corrections = [
        make_correction(1, 1, "upsert", "2019-06-03", make_updated_trip(2)),
        make_correction(2, 1, "upsert", "2019-06-04", make_updated_trip(9)),
        make_correction(3, 1, "upsert", "2019-06-04", make_updated_trip(5)),
        make_correction(4, 1, "void", "2019-06-05"),
        make_correction(5, 1, "upsert", "2019-06-06", make_updated_trip(5)),
        make_correction(6, 2, "void", "2019-06-02"),
        make_correction(7, 3, "upsert", None, make_updated_trip(None)),
        make_correction(8, 4, "Void", "2019-06-03"),
        make_correction(9, 5, "upsert", "2019-06-01", make_updated_trip(3)),
    ]
    history_df = version_history(
        trips_df, table(spark, "trip_corrections", corrections + corrections[:3])
    )
    assert collect_sorted_rows(
        history_df,
        "seq",
        "version",
        F.day("valid_from"),
        F.day("valid_to"),
        "passenger_count",
    ) == [
        (1, 1, 2, 4, 2),
        (1, 2, 4, 5, 5),
        (1, 3, 6, None, 5),
        (3, 1, None, None, None),
        (4, 1, 2, None, 2),
        (5, 1, 1, None, 3),
    ]


def test_rebuilds_point_in_time_reports_from_persisted_history(spark, tmp_path):
    trips_df = make_trips_df(
        spark,
        [make_trip(seq, "2019-06-01 10:00", received="2019-06-02") for seq in range(5)],
    )
    corrections_df = table(
        spark, "trip_corrections", [make_correction(1, 0, "void", "2019-06-03")]
    )
    history_df = write_history(trips_df, corrections_df, str(tmp_path / "history"))
    as_of_times = ("2019-06-01 23:59:59", "2019-06-02", "2019-06-03")
    reports = [reports_as_of(history_df, local_ts(as_of)) for as_of in as_of_times]
    assert [
        collect_sorted_rows(report["airport"], "passengers") for report in reports
    ] == [[], [(10,)], [(8,)]]
    assert [
        collect_sorted_rows(report["long"], "trip_count") for report in reports
    ] == [[], [(5,)], []]


def test_route_is_typically_long_when_lower_median_reaches_twenty_minutes(spark):
    durations_by_route = {
        (1, 2): [20, 30],
        (2, 1): [19, 25, 0],
        (3, 3): [10, 10, 40],
        (1, None): [50],
    }
    rows = [
        make_trip(
            100 * route_index + seq,
            "2019-06-01 10:00",
            minutes,
            pickup_zone_id=pickup_zone,
            dropoff_zone_id=dropoff_zone,
        )
        for route_index, ((pickup_zone, dropoff_zone), durations) in enumerate(
            durations_by_route.items()
        )
        for seq, minutes in enumerate(durations)
    ]
    excess_seconds = 60 * (0 + 10 + 6 + 30)
    assert collect_sorted_rows(delays.route_delays(make_trips_df(spark, rows))) == [
        (1, local_ts("2019-06-01 12:00"), 5, 2, 2, 1, excess_seconds)
    ]
    assert (
        collect_sorted_rows(delays.route_delays(make_trips_df(spark, rows[1:]))) == []
    )
