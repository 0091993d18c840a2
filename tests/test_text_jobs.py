"""Tests for jobs that turn text files into CSV files and tables, using synthetic valid and malformed lines."""

import gzip
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from curbline.analysis.lines import check_strict_run
from curbline.jobs.ingest import ingest
from curbline.jobs.text_reports import (
    summarize_lines,
    run_report,
    run_reports,
    materialize_summary,
)
from curbline.operators.decode import STRICT, Leniency, MalformedLineError
from curbline.operators.rules import AIRPORT, LONG, STANDARD_RULES
from curbline.session import session_settings
from curbline.sources.replay import replayed_files
from curbline.sources.tables import read_table
from curbline.sources.text import numbered_lines, read_lines
from tests.support import read_sorted_lines, collect_sorted_rows, table, write_lines

SMALL_SPLITS = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "0",
}
HEADER = "vendor,pickup,dropoff,passengers,miles,rate"
AIRPORT_LINE = "1,2019-06-01 00:05:00,2019-06-01 01:30:00,2,17.1,2"
AIRPORT_ROW = "1,2019-06-01 00:05:00,2019-06-01 01:30:00,2"

CASES = {
    "filters, the end of an hour, and a last trip that does not end last": (
        AIRPORT,
        """
        1,2019-06-01 00:05:00,2019-06-01 01:30:00,2,17.1,2
        1,2019-06-01 00:10:00,2019-06-01 00:50:00,1,18.0,2
        2,2019-06-01 00:20:00,2019-06-01 00:55:00,3,16.4,2
        1,2019-06-01 00:30:00,2019-06-01 00:40:00,4,1.2,1
        1,2019-06-01 00:59:59,2019-06-01 01:20:00,5,17.9,2
        1,2019-06-01 01:00:00,2019-06-01 01:45:00,2,19.3,2,N,132,48
        """,
        """
        1,2019-06-01 00:05:00,2019-06-01 01:20:00,7
        2,2019-06-01 00:20:00,2019-06-01 00:55:00,3
        1,2019-06-01 01:00:00,2019-06-01 01:45:00,2
        """,
    ),
    "both thresholds, and a window across local midnight": (
        LONG,
        """
        1,2019-06-01 23:00:00,2019-06-01 23:20:00,1,3.0,1
        2,2019-06-01 23:05:00,2019-06-01 23:45:00,1,3.0,1
        1,2019-06-01 23:10:30,2019-06-01 23:30:29,1,3.0,1
        2,2019-06-01 23:15:00,2019-06-01 23:55:00,1,3.0,1
        1,2019-06-01 23:40:00,2019-06-02 00:15:00,1,3.0,1
        1,2019-06-02 00:10:00,2019-06-02 03:00:00,1,3.0,1
        2,2019-06-02 00:15:00,2019-06-02 00:55:00,1,3.0,1
        1,2019-06-02 00:40:00,2019-06-02 00:10:00,1,3.0,1
        1,2019-06-02 01:00:00,2019-06-02 01:25:00,1,3.0,1
        2,2019-06-02 01:15:00,2019-06-02 01:55:00,1,3.0,1
        1,2019-06-02 01:59:59,2019-06-02 02:30:00,1,3.0,1
        1,2019-06-02 02:00:00,2019-06-02 02:40:00,1,3.0,1
        """,
        "1,2019-06-01,5,2019-06-01 23:00:00,2019-06-02 02:30:00",
    ),
    "disorder and a repeated line": (
        AIRPORT,
        """
        1,2019-06-01 10:40:00,2019-06-01 11:30:00,2,17.0,2
        1,2019-06-01 10:05:00,2019-06-01 10:45:00,3,17.0,2
        1,2019-06-01 10:20:00,2019-06-01 11:00:00,4,17.0,2
        1,2019-06-01 10:20:00,2019-06-01 11:00:00,4,17.0,2
        """,
        "1,2019-06-01 10:40:00,2019-06-01 11:00:00,13",
    ),
    "the hour that spring skips": (
        AIRPORT,
        """
        1,2019-03-10 01:30:00,2019-03-10 01:55:00,2,17.0,2
        1,2019-03-10 02:30:00,2019-03-10 03:10:00,3,17.0,2
        1,2019-03-10 03:40:00,2019-03-10 04:20:00,4,17.0,2
        """,
        """
        1,2019-03-10 01:30:00,2019-03-10 01:55:00,2
        1,2019-03-10 02:30:00,2019-03-10 04:20:00,7
        """,
    ),
    "the hour that autumn repeats, on lines of three fields": (
        LONG,
        """
        1,2019-11-03 00:10:00,2019-11-03 00:40:00
        1,2019-11-03 00:20:00,2019-11-03 00:50:00
        1,2019-11-03 00:30:00,2019-11-03 00:55:00
        1,2019-11-03 01:10:00,2019-11-03 01:40:00
        1,2019-11-03 01:30:00,2019-11-03 01:55:00
        """,
        "1,2019-11-03,5,2019-11-03 00:10:00,2019-11-03 01:55:00",
    ),
    "signs, zeros, the first year, and a total beyond 32 bits": (
        AIRPORT,
        """
        +07,0001-01-01 00:05:00,9999-12-31 23:59:59,2147483647,,02
        7,0001-01-01 00:06:00,0001-01-01 00:00:00,+2147483647,,+2
        """,
        "7,0001-01-01 00:05:00,0001-01-01 00:00:00,4294967294",
    ),
}


def split_and_strip_lines(text):
    return [line.strip() for line in text.strip().splitlines()]


@pytest.mark.parametrize("case", CASES)
def test_report_matches_expected_lines(spark, tmp_path, case):
    rule, input_text, expected = CASES[case]
    run_report(
        spark,
        rule,
        write_lines(tmp_path / "trips.csv", split_and_strip_lines(input_text)),
        str(tmp_path / "report.csv"),
    )
    assert read_sorted_lines(tmp_path / "report.csv") == sorted(
        split_and_strip_lines(expected)
    )


def test_lines_are_ordered_by_file_name_and_position_across_splits(spark, tmp_path):
    file_names = ["a b.csv", "a!.csv", "b+%41é.csv", "c/inner.csv", "d.csv"]
    lines_by_file = {
        name: [f"{name} {number}" for number in range(size)]
        for name, size in zip(file_names, [3, 400, 1, 90, 250])
    }
    for name in reversed(file_names):
        write_lines(tmp_path / "in put" / name, lines_by_file[name])
    with session_settings(spark, SMALL_SPLITS):
        lines_df = read_lines(spark, str(tmp_path / "in put"))
        assert lines_df.select("file_name", "split_start").distinct().count() > 10
        with numbered_lines(lines_df) as numbered_df:
            numbered_rows = collect_sorted_rows(
                numbered_df, "line_id", "file_name", "line_number", "line"
            )
    expected_lines = [
        (name, number, line)
        for name in file_names
        for number, line in enumerate(lines_by_file[name], 1)
    ]
    assert numbered_rows == [
        (line_id, *line) for line_id, line in enumerate(expected_lines, 1)
    ]


def test_first_pickup_and_last_dropoff_follow_file_order(spark, tmp_path):
    def make_line(minute):
        return f"1,2019-06-01 10:{minute:02}:00,2019-06-01 11:{minute:02}:00,2,1.0,2"

    write_lines(tmp_path / "in/a.csv", [make_line(30)])
    write_lines(
        tmp_path / "in/b.csv", [make_line(minute) for minute in range(59, 19, -1)]
    )
    with session_settings(spark, SMALL_SPLITS):
        report_df = run_report(
            spark, AIRPORT, str(tmp_path / "in/*.csv"), str(tmp_path / "report.csv")
        )
    assert collect_sorted_rows(report_df) == [
        (1, "2019-06-01 10:30:00", "2019-06-01 11:20:00", 82)
    ]


def test_reads_gzip_files_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "trips.csv.gz").write_bytes(
        gzip.compress(f"{AIRPORT_LINE}\r\n".encode())
    )
    run_report(
        spark,
        AIRPORT,
        str(tmp_path / "trips.csv.gz"),
        str(tmp_path / "report.csv"),
        leniency=STRICT,
    )
    assert read_sorted_lines(tmp_path / "report.csv") == [AIRPORT_ROW]


def test_malformed_lines_are_rejected_per_job(spark, tmp_path):
    truncated_line = "1,2019-06-01 00:05:00,2019-06-01 00:06:00"
    bad_vendor_line = "?,2019-06-01 00:05:00,2019-06-01 00:06:00,1,1.0,2"
    write_lines(
        tmp_path / "in/week.csv",
        [HEADER, AIRPORT_LINE, truncated_line, bad_vendor_line],
    )
    paths = run_reports(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert read_sorted_lines(paths["airport"]) == [AIRPORT_ROW]
    assert (tmp_path / "out/long.csv").read_bytes() == b""
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out/rejected")),
        "job",
        "file_name",
        "line",
        "stops_job",
    ) == [
        ("airport", "week.csv", truncated_line, True),
        ("airport", "week.csv", bad_vendor_line, False),
        ("airport", "week.csv", HEADER, True),
        ("long", "week.csv", bad_vendor_line, False),
        ("long", "week.csv", HEADER, True),
    ]
    visible_names = sorted(
        path.name
        for path in (tmp_path / "out").iterdir()
        if not path.name.startswith(".")
    )
    assert visible_names == ["airport.csv", "long.csv", "rejected"]


@pytest.mark.parametrize(
    "line",
    [
        "",
        "1,2019-06-01 00:05:00,2019-06-01 00:06:00",
        "?,2019-06-01 00:05:00,2019-06-01 00:06:00,2,1.0,2",
        "?,2019-06-01 00:05:00,2019-06-01 01:06:00,1,1.0,2",
        "1,2019-06-31 00:05:00,2019-06-01 00:06:00,2,1.0,1",
    ],
)
def test_check_strict_run_predicts_strict_mode_failures(spark, tmp_path, line):
    archive_df = table(
        spark, "trip_lines", [{"line_id": 1, "file_name": "week.csv", "line": line}]
    )
    fatal_counts = dict(
        collect_sorted_rows(check_strict_run(archive_df), "job", "fatal_lines")
    )
    assert any(fatal_counts.values())
    input_path = write_lines(tmp_path / "week.csv", [AIRPORT_LINE, line])
    for rule in (AIRPORT, LONG):
        output_path = write_lines(tmp_path / f"{rule.name}.csv", ["the earlier report"])
        if fatal_counts[rule.name]:
            with pytest.raises(MalformedLineError, match="week.csv"):
                run_report(spark, rule, input_path, output_path, leniency=STRICT)
            assert read_sorted_lines(output_path) == ["the earlier report"]
        else:
            run_report(spark, rule, input_path, output_path, leniency=STRICT)
            assert "the earlier report" not in read_sorted_lines(output_path)


def test_rejected_lines_are_not_deduplicated(spark, tmp_path):
    run_report(
        spark,
        LONG,
        write_lines(tmp_path / "a.csv", ["", "1,", "", "1,?"]),
        str(tmp_path / "report.csv"),
    )
    rejected_df = spark.read.parquet(str(tmp_path / "report.csv.rejected"))
    assert collect_sorted_rows(rejected_df, "line", "bad_field", "reason") == [
        ("", 0, "empty"),
        ("", 0, "empty"),
        ("1,", 1, "empty"),
        ("1,?", 1, "bad_time"),
    ]


def test_out_of_range_timestamps_are_included_when_repaired(spark, tmp_path):
    lines = [
        "1,2019-06-31 23:10:00,2019-06-31 24:00:00,2,,2",
        "1,2019-06-30 23:20:00,2019-06-30 24:00:00,3,,2",
    ]
    input_path = write_lines(tmp_path / "a.csv", lines)
    output_path = str(tmp_path / "report.csv")
    assert (
        collect_sorted_rows(run_report(spark, AIRPORT, input_path, output_path)) == []
    )
    repaired_df = run_report(
        spark,
        AIRPORT,
        input_path,
        output_path,
        leniency=Leniency(strict=True, repair_times=True),
    )
    assert collect_sorted_rows(repaired_df) == [
        (1, "2019-06-30 23:10:00", "2019-07-01 00:00:00", 5)
    ]


def test_rerun_with_empty_input_overwrites_report(spark, tmp_path):
    output_path = str(tmp_path / "report.csv")
    assert (
        run_report(
            spark, AIRPORT, write_lines(tmp_path / "a.csv", [AIRPORT_LINE]), output_path
        ).count()
        == 1
    )
    report_df = run_report(
        spark, AIRPORT, write_lines(tmp_path / "b.csv", []), output_path
    )
    assert (report_df.count(), report_df.columns) == (0, list(AIRPORT.columns))


def test_job_fails_before_writing_when_output_dir_has_unrelated_files(spark, tmp_path):
    existing_file = write_lines(tmp_path / "out/notes.txt", ["keep me"])
    with pytest.raises(IsADirectoryError):
        run_report(
            spark,
            AIRPORT,
            write_lines(tmp_path / "a.csv", [AIRPORT_LINE]),
            str(tmp_path / "out"),
        )
    with pytest.raises(FileExistsError):
        ingest(
            spark,
            str(tmp_path / "a.csv"),
            str(tmp_path / "out"),
            str(tmp_path / "quarantine"),
        )
    assert read_sorted_lines(existing_file) == ["keep me"] and sorted(
        path.name for path in tmp_path.iterdir()
    ) == ["a.csv", "out"]


def test_report_supports_custom_rule(spark, tmp_path):
    custom_rule = replace(
        AIRPORT, name="any", min_passengers=None, window_minutes=1440, zone="UTC"
    )
    lines = [
        AIRPORT_LINE,
        "1,2019-06-01 23:00:00,2019-06-01 23:10:00,1,,2",
        "1,2019-06-01 23:30:00,2019-06-01 23:40:00,?,,2",
    ]
    report_df = run_report(
        spark,
        custom_rule,
        write_lines(tmp_path / "a.csv", lines),
        str(tmp_path / "report.csv"),
    )
    assert collect_sorted_rows(report_df) == [
        (1, "2019-06-01 00:05:00", "2019-06-01 23:10:00", 3)
    ]


def test_run_reports_rejects_duplicate_rule_names(spark, tmp_path):
    input_path = write_lines(tmp_path / "a.csv", [AIRPORT_LINE])
    with pytest.raises(ValueError, match="different names"):
        run_reports(
            spark,
            input_path,
            str(tmp_path / "out"),
            [AIRPORT, replace(AIRPORT, min_passengers=1)],
        )


def test_ingest_accounts_for_every_line_and_supports_reports(spark, tmp_path):
    write_lines(tmp_path / "in/a.csv", [HEADER, AIRPORT_LINE])
    write_lines(tmp_path / "in/b.csv", ["", AIRPORT_LINE])
    paths = [str(tmp_path / name) for name in ("in", "trips", "quarantine")]
    for _ in range(2):
        ingested_df = ingest(spark, *paths)
    assert collect_sorted_rows(ingested_df, "line_id", "file_name", "line_number") == [
        (2, "a.csv", 2),
        (4, "b.csv", 2),
    ]
    assert collect_sorted_rows(spark.read.parquet(paths[2])) == [
        (1, "a.csv", 1, HEADER, 0, "bad_integer"),
        (3, "b.csv", 1, "", 0, "empty"),
    ]
    assert collect_sorted_rows(
        AIRPORT.summarise(ingested_df, order="line_id"), "passengers"
    ) == [(4,)]
    with pytest.raises(MalformedLineError, match="a.csv"):
        ingest(spark, *paths, leniency=STRICT)
    assert spark.read.parquet(paths[1]).count() == 2


def test_missing_path_raises_usage_error(spark, tmp_path):
    with pytest.raises(ValueError, match="usage"):
        run_reports(spark, str(tmp_path), "")


def test_replay_preserves_file_names_line_ids_and_text(spark, tmp_path, odd_dir):
    archive_df = read_table(spark, odd_dir, "trip_lines")
    quarantine_path = str(tmp_path / "quarantine")
    with replayed_files(archive_df) as replay_dir:
        ingested_df = ingest(
            spark, replay_dir, str(tmp_path / "trips"), quarantine_path
        )
        run_report(spark, AIRPORT, replay_dir, str(tmp_path / "airport.csv"))
    quarantine_df = spark.read.parquet(quarantine_path)
    stored_df = ingested_df.select("line_id", "file_name").union(
        quarantine_df.select("line_id", "file_name")
    )
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        archive_df, "line_id", "file_name"
    )
    expected = collect_sorted_rows(
        archive_df.join(quarantine_df, "line_id", "left_semi"), "file_name", "line"
    )
    assert (
        any("\n" in line for _, line in expected)
        and collect_sorted_rows(quarantine_df, "file_name", "line") == expected
    )
    assert (
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "airport.csv.rejected")),
            "file_name",
            "line",
        )
        == expected
    )


def test_summary_stores_malformed_line_once_for_all_reports_without_caching(
    spark, tmp_path
):
    lines_df = read_lines(spark, write_lines(tmp_path / "a.csv", ["broken on purpose"]))
    with materialize_summary(summarize_lines(lines_df, STANDARD_RULES)) as summary_df:
        assert (
            collect_sorted_rows(summary_df, "line", F.size("faults"))
            == [("broken on purpose", 2)]
            and not summary_df.is_cached
        )
