"""Tests for the outputs and rerun behavior of batch jobs over typed trip records."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from curbline.jobs.backfill import backfill_report, load_report
from curbline.jobs.correct import merge_corrections
from curbline.jobs.exports import export_by_vendor, extract_trips
from curbline.jobs.layout import store_by_pickup_date
from curbline.jobs.refresh import StoredReport
from curbline.jobs.rule_reports import run_rule_reports
from curbline.operators.corrections import apply_corrections, get_current_trips
from curbline.operators.decode import TRIP_FIELDS
from curbline.operators.duplicates import deduplicate_trips
from curbline.operators.rules import AIRPORT, LONG
from curbline.plans import tables_sql
from curbline.sources.tables import filter_by_pickup_date, read_table
from tests.support import (
    assert_matches_sql,
    local_ts,
    make_correction,
    read_sorted_lines,
    get_physical_plan,
    collect_sorted_rows,
    table,
    make_trip,
    make_trips_df,
)


def list_data_files(directory, pattern="**/part-*"):
    return sorted(directory.glob(pattern))


def test_window_is_reported_once_merged_batches_reach_threshold(spark, tmp_path):
    report = StoredReport(spark, str(tmp_path), LONG)
    assert report.merge(
        make_trips_df(
            spark, [make_trip(seq, f"2019-06-01 12:{seq}") for seq in (20, 21, 22)]
        ),
        "monday",
    )
    assert collect_sorted_rows(report.read()) == []

    tuesday_df = make_trips_df(
        spark, [make_trip(10, "2019-06-01 12:50"), make_trip(30, "2019-06-01 12:01")]
    )
    assert report.merge(tuesday_df, "tuesday")
    expected = [
        (5, local_ts("2019-06-01 12:50"), local_ts("2019-06-01 12:31"), 3, "updated")
    ]
    columns = (
        "trip_count",
        "first_pickup",
        "last_dropoff",
        "stored_count",
        "merge_result",
    )
    assert collect_sorted_rows(report.read(), *columns) == expected

    reopened_report = StoredReport(spark, str(tmp_path), LONG)
    files_before = list_data_files(tmp_path)
    assert not reopened_report.merge(tuesday_df, "tuesday")
    assert (
        collect_sorted_rows(reopened_report.read(), *columns) == expected
        and list_data_files(tmp_path) == files_before
    )


def test_out_of_order_merges_match_full_refresh(spark, tmp_path, odd_dir):
    records_df = read_table(spark, odd_dir, "trip_records")
    report = StoredReport(spark, str(tmp_path), AIRPORT)
    for bucket in range(3):
        report.merge(
            records_df.filter(F.pmod(F.hash("seq"), 3) == bucket), f"part {bucket}"
        )
    merged_df = report.read().drop("stored_count", "merge_result")
    assert_matches_sql(merged_df, odd_dir, tables_sql.AIRPORT_ALARMS_FROM_TABLE)


def test_backfill_overwrites_only_partitions_in_date_range(spark, tmp_path):
    def make_daily_trips(days, passengers):
        return make_trips_df(
            spark,
            [
                make_trip(day, f"2019-12-{day:02} 12:00", passengers=passengers)
                for day in days
            ],
        )

    load_report(make_daily_trips([1, 2, 3, 5], passengers=2), str(tmp_path))
    out_of_range_files = list_data_files(tmp_path, "*=2019-12-0[15]/part-*")
    revised_df = make_daily_trips([1, 2, 4, 6], passengers=9)
    for _ in range(2):
        stored_df = backfill_report(
            revised_df, str(tmp_path), date(2019, 12, 2), date(2019, 12, 4)
        )
        assert collect_sorted_rows(stored_df, F.day("report_date"), "passengers") == [
            (1, 2),
            (2, 9),
            (4, 9),
            (5, 2),
        ]
    assert (
        len(out_of_range_files) == 2
        and list_data_files(tmp_path, "*=2019-12-0[15]/part-*") == out_of_range_files
    )


def test_date_partitioned_table_preserves_trips_and_prunes_partitions(
    spark, tmp_path, odd_dir
):
    records_df = read_table(spark, odd_dir, "trip_records")
    stored_df = store_by_pickup_date(records_df, str(tmp_path))
    assert collect_sorted_rows(stored_df, *records_df.columns) == collect_sorted_rows(
        records_df
    )
    date_range = date(2019, 11, 30), date(2019, 12, 7)
    filtered_df = filter_by_pickup_date(stored_df, *date_range)
    assert (
        collect_sorted_rows(filtered_df, "seq")
        == collect_sorted_rows(filter_by_pickup_date(records_df, *date_range), "seq")
        != []
    )
    assert "PartitionFilters: [isnotnull(pickup_date" in get_physical_plan(filtered_df)


def test_export_writes_one_file_per_vendor_and_removes_stale_files(spark, tmp_path):
    vendors_df = table(
        spark,
        "taxi_vendors",
        [{"vendor_id": 1, "vendor_name": "One"}, {"vendor_id": 2}],
    )
    export_by_vendor(
        make_trips_df(spark, [make_trip(1, "2019-06-01 12:00", vendor=2)]),
        vendors_df,
        str(tmp_path),
    )
    new_trips = [
        make_trip(1, "2019-06-01 12:00"),
        make_trip(2, "2019-06-01 14:00"),
        make_trip(3, "2019-06-01 12:00", vendor=9),
    ]
    manifest_df = export_by_vendor(
        make_trips_df(spark, new_trips), vendors_df, str(tmp_path)
    )
    assert collect_sorted_rows(manifest_df) == [
        (1, "One", 2, 4),
        (2, None, 0, 0),
        (9, None, 1, 2),
    ]
    assert {
        path.parent.name: read_sorted_lines(path)
        for path in list_data_files(tmp_path / "reports")
    } == {
        "vendor=1": [
            "1,2019-06-01 12:00:00,2019-06-01 12:30:00,2",
            "1,2019-06-01 14:00:00,2019-06-01 14:30:00,2",
        ],
        "vendor=9": ["9,2019-06-01 12:00:00,2019-06-01 12:30:00,2"],
    }
    assert len(list_data_files(tmp_path / "reports")) == 2


def test_extract_overwrites_previous_output(spark, tmp_path):
    for seq in (1, 2):
        extract_trips(
            make_trips_df(spark, [make_trip(seq, "2020-03-08 02:30:00.9")]),
            str(tmp_path),
        )
    output_lines = [
        line for path in list_data_files(tmp_path) for line in read_sorted_lines(path)
    ]
    assert output_lines == ["2,1,2020-03-08 02:30:00,2020-03-08 03:00:00,2"]


def test_rules_run_across_multiple_scans_and_output_is_partitioned_by_rule(
    spark, tmp_path, odd_dir
):
    records_df, rules_df = (
        read_table(spark, odd_dir, name) for name in ("trip_records", "report_rules")
    )
    reports_df = run_rule_reports(records_df, rules_df, str(tmp_path), rules_per_scan=4)
    assert_matches_sql(reports_df, odd_dir, tables_sql.RULE_REPORTS)
    partition_dirs = {
        path.parent.name for path in list_data_files(tmp_path / "reports")
    }
    assert partition_dirs == {f"rule_id={rule_id}" for rule_id in (-4, 1, 2, 3, 6)}
    skipped_df = spark.read.parquet(str(tmp_path / "skipped"))
    assert collect_sorted_rows(skipped_df, "rule_id", "reason") == [
        (7, "no_window"),
        (8, "window_too_short"),
    ]


def test_corrections_are_order_independent_and_idempotent(spark, odd_dir):
    corrected_df, corrections_df = (
        read_table(spark, odd_dir, name)
        for name in ("trip_records", "trip_corrections")
    )
    for predicate in (
        F.col("correction_id") % 2 == 0,
        F.lit(True),
        F.col("correction_id") % 2 != 0,
    ):
        corrected_df = apply_corrections(corrected_df, corrections_df.filter(predicate))
    current_df = get_current_trips(corrected_df).select("seq", *TRIP_FIELDS, "origin")
    assert_matches_sql(current_df, odd_dir, tables_sql.APPLY_TRIP_CORRECTIONS)


def test_corrected_table_preserves_other_columns_and_supports_reports(spark):
    records_df = make_trips_df(
        spark, [make_trip(seq, "2019-06-01 12:00", payment_type=seq) for seq in (1, 2)]
    )
    updated_trip = make_trip(0, "2019-06-01 12:00", passengers=5)
    kind_by_seq = {1: "upsert", 2: "void", 3: "upsert"}
    corrections = [
        make_correction(seq, seq, kind, becomes=updated_trip)
        for seq, kind in kind_by_seq.items()
    ]
    corrected_df = apply_corrections(
        records_df, table(spark, "trip_corrections", corrections)
    )
    assert collect_sorted_rows(
        get_current_trips(corrected_df), "seq", "payment_type"
    ) == [(1, 1), (3, None)]
    assert collect_sorted_rows(AIRPORT.summarise(corrected_df), "passengers") == [(10,)]


def test_date_filter_uses_corrected_pickup_date(spark, tmp_path):
    stored_df = store_by_pickup_date(
        make_trips_df(spark, [make_trip(1, "2019-06-01 12:00")]),
        str(tmp_path / "by-date"),
    )
    corrections_df = table(
        spark,
        "trip_corrections",
        [make_correction(1, 1, "upsert", becomes=make_trip(1, "2019-07-01 12:00"))],
    )
    current_df = merge_corrections(
        stored_df, corrections_df, str(tmp_path / "trips"), str(tmp_path / "ignored")
    )
    assert collect_sorted_rows(
        filter_by_pickup_date(current_df, date(2019, 7, 1), date(2019, 7, 1)), "seq"
    ) == [(1,)]


def test_deduplication_requires_full_feed_schema(spark):
    with pytest.raises(ValueError, match="typed feed"):
        deduplicate_trips(make_trips_df(spark, []).select("seq", *TRIP_FIELDS))


def test_invalid_corrections_are_quarantined(spark, tmp_path):
    corrections = [
        make_correction(1, None, "void"),
        make_correction(2, 1, "VOID"),
        make_correction(3, 1, None),
        make_correction(4, 2, "void"),
    ]
    records_df = make_trips_df(
        spark, [make_trip(seq, "2019-06-01 12:00") for seq in (1, 2)]
    )
    ignored_path = str(tmp_path / "ignored")
    current_df = merge_corrections(
        records_df,
        table(spark, "trip_corrections", corrections),
        str(tmp_path / "trips"),
        ignored_path,
    )
    assert collect_sorted_rows(current_df, "seq", "origin") == [(1, "original")]
    assert collect_sorted_rows(
        spark.read.parquet(ignored_path), "correction_id", "reason"
    ) == [
        (1, "no_trip"),
        (2, "unknown_kind"),
        (3, "unknown_kind"),
    ]


def test_merging_corrections_in_place_is_idempotent(spark, tmp_path, odd_dir):
    corrections_df = read_table(spark, odd_dir, "trip_corrections")
    paths = str(tmp_path / "trips"), str(tmp_path / "ignored")
    first_result = collect_sorted_rows(
        merge_corrections(
            read_table(spark, odd_dir, "trip_records"), corrections_df, *paths
        ),
        "seq",
        "origin",
    )
    assert (
        first_result
        and collect_sorted_rows(
            merge_corrections(spark.read.parquet(paths[0]), corrections_df, *paths),
            "seq",
            "origin",
        )
        == first_result
    )
