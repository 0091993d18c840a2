"""Tests for streaming jobs, checked batch by batch. Each delivery restarts from the checkpoint."""

import os
import time
import random
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from curbline.operators.lateness import valid_event_time
from curbline.operators.rules import AIRPORT, LONG
from curbline.plans import streams, streams_sql, tables_sql, text_sql
from curbline.plans.common_sql import WATERMARK_CTES, RECORDS_CTES
from curbline.session import session_settings
from curbline.sources.replay import replay_records, replay_text, split_deliveries
from curbline.sources.tables import read_table, read_table_stream
from curbline.sources.text import read_lines_stream
from curbline.streaming.activity import SessionStream, SilenceStream, find_nearby_runs
from curbline.streaming.base import SUMMARY_PARTITIONS
from curbline.streaming.ordered import EarlyAlertStream, OnTimeStream
from curbline.streaming.revisions import CorrectedReportStream, DeduplicatedReportStream
from curbline.streaming.text import IngestStream, TextReportStream
from curbline.streaming.windows import (
    ClosedWindowCsvStream,
    DeadlineStream,
    LiveReportStream,
    WindowReportStream,
)
from tests.support import (
    assert_matches_sql,
    local_ts,
    make_correction,
    read_sorted_lines,
    collect_sorted_rows,
    fetch_sql_rows,
    table,
    make_trip,
    make_trips_df,
    write_lines,
)


class FileStreamSource:
    """A streaming source backed by a directory of Parquet files for one table."""

    def __init__(self, spark, base_dir, name="trip_records"):
        self.spark = spark
        self.folder = str(base_dir / name)
        self.name = name

    def deliver(self, *rows):
        df = table(self.spark, self.name, list(rows))
        df.coalesce(1).write.mode("append").parquet(self.folder)
        return self.spark.readStream.schema(df.schema).parquet(self.folder)


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamSource(spark, tmp_path)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def make_fail_once_runner(job):
    """Fail the second batch once, after its writes. Return a retrying runner and the failed batch IDs."""
    original_apply, failed_batches = job.apply, []

    def apply_and_fail_once(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        if batch_id == 1 and not failed_batches:
            failed_batches.append(batch_id)
            raise RuntimeError("lost before the commit")

    def run(*sources):
        try:
            job.catch_up(*sources)
        except StreamingQueryException as error:
            assert "lost before the commit" in str(error)
            job.catch_up(*sources)

    job.apply = apply_and_fail_once
    return run, failed_batches


def split_by_hash(df, column):
    return [df.filter(F.pmod(F.hash(column), 3) == bucket) for bucket in range(3)]


@pytest.mark.parametrize(
    "job_type, sql",
    [
        (DeduplicatedReportStream, streams_sql.AIRPORT_ALARMS_DEDUP_STREAM),
        (SessionStream, streams_sql.AIRPORT_SESSIONS_STREAM),
        (SilenceStream, streams_sql.VENDOR_SILENCES_STREAM),
    ],
    ids=["copies", "sessions", "silences"],
)
def test_streams_handle_out_of_order_input_and_batch_retry(
    spark, out, odd_dir, job_type, sql
):
    job = job_type(spark, out)
    run, failed_batches = make_fail_once_runner(job)
    replay_records(
        run, split_by_hash(read_table(spark, odd_dir, "trip_records"), "seq")
    )
    assert failed_batches and assert_matches_sql(job.result(), odd_dir, sql)


def test_window_report_handles_out_of_order_input_and_batch_retry(spark, out, odd_dir):
    job = WindowReportStream(spark, out, AIRPORT.definition())
    run, failed_batches = make_fail_once_runner(job)
    replay_records(
        run, split_by_hash(read_table(spark, odd_dir, "trip_records"), "seq")
    )
    report_df = job.result().select(
        "vendor_id", "window_start", "first_pickup", "last_dropoff", "passengers"
    )
    assert failed_batches and assert_matches_sql(
        report_df, odd_dir, tables_sql.AIRPORT_ALARMS_FROM_TABLE
    )


def test_corrected_report_handles_out_of_order_input_and_batch_retry(
    spark, out, odd_dir
):
    job = CorrectedReportStream(spark, out)
    run, failed_batches = make_fail_once_runner(job)
    records_df, corrections_df = (
        read_table(spark, odd_dir, name)
        for name in ("trip_records", "trip_corrections")
    )
    replay_records(
        run,
        split_by_hash(records_df, "seq"),
        split_by_hash(corrections_df, "correction_id"),
    )
    assert failed_batches and assert_matches_sql(
        job.result(), odd_dir, streams_sql.AIRPORT_ALARMS_CORRECTED_STREAM
    )


@pytest.mark.parametrize(
    "job_type, sql",
    [
        (OnTimeStream, streams_sql.AIRPORT_ALARMS_ON_TIME_STREAM),
        (EarlyAlertStream, streams_sql.LONG_TRIP_EARLY_ALERTS_STREAM),
    ],
    ids=["on time", "alerts"],
)
def test_ordered_streams_handle_extra_batches_and_batch_retry(
    spark, out, odd_dir, job_type, sql
):
    job = job_type(spark, out)
    run, failed_batches = make_fail_once_runner(job)
    replay_records(
        run,
        split_deliveries(
            read_table(spark, odd_dir, "trip_records"), "seq", deliveries=4
        ),
    )
    if job_type is OnTimeStream:
        job.finish()
    assert failed_batches and assert_matches_sql(job.result(), odd_dir, sql)


def test_text_streams_handle_batch_retry(spark, tmp_path, odd_dir):
    lines_df = read_table(spark, odd_dir, "trip_lines")
    report_job = TextReportStream(spark, str(tmp_path / "reports"), [AIRPORT, LONG])
    ingest_job = IngestStream(spark, str(tmp_path / "load"))
    for job in (report_job, ingest_job):
        run, failed_batches = make_fail_once_runner(job)
        replay_text(run, lines_df)
        assert failed_batches
    assert_matches_sql(report_job.result(AIRPORT), odd_dir, text_sql.AIRPORT_ALARMS)
    assert_matches_sql(report_job.result(LONG), odd_dir, text_sql.LONG_TRIPS)
    ingested_df = (
        ingest_job.appended("trips")
        .select("line_id")
        .union(ingest_job.appended("quarantine").select("line_id"))
    )
    assert collect_sorted_rows(ingested_df) == collect_sorted_rows(lines_df, "line_id")
    assert_matches_sql(ingest_job.result(), odd_dir, streams_sql.INGEST_TRIPS_STREAM)
    rejected_df = report_job.appended("rejected").filter("job = 'airport'")
    assert collect_sorted_rows(rejected_df, "file_name", "line") == collect_sorted_rows(
        ingest_job.appended("quarantine"), "file_name", "line"
    )
    assert set(collect_sorted_rows(rejected_df, "file_name", "line")) <= set(
        collect_sorted_rows(lines_df, "file_name", "line")
    )


def test_reports_on_streaming_ingest_preserve_source_order(spark, out, sample_dir):
    job = IngestStream(spark, out)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "12"}):
        with session_settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            replay_text(job.catch_up, read_table(spark, sample_dir, "trip_lines"))
    report_df = AIRPORT.printed(
        AIRPORT.summarise(job.appended("trips"), order="line_id")
    )
    assert_matches_sql(report_df, sample_dir, text_sql.AIRPORT_ALARMS)


def test_streaming_ingest_continues_line_ids_across_batches(spark, tmp_path, out):
    job = IngestStream(spark, out)
    input_dir = tmp_path / "inbox"
    for name in ("a.csv", "b.csv"):
        write_lines(
            input_dir / name, ["1,2019-06-01 00:10:00,2019-06-01 00:50:00,2,,2"] * 2
        )
        job.catch_up(read_lines_stream(spark, str(input_dir)))
    numbered_rows = collect_sorted_rows(
        job.appended("trips"), "line_id", "file_name", "line_number"
    )
    assert numbered_rows == [
        (1, "a.csv", 1),
        (2, "a.csv", 2),
        (3, "b.csv", 1),
        (4, "b.csv", 2),
    ]


def read_latest_layer(spark, keyed_table):
    """Return the rows written by the latest version of a keyed table."""
    return spark.read.parquet(
        f"{keyed_table.path}/{list(keyed_table.latest().layers)[-1]}"
    )


def test_text_batch_writes_only_affected_windows_and_changed_reports(
    spark, tmp_path, out
):
    def process_file(name, days):
        write_lines(
            input_dir / name,
            [
                f"1,2019-06-{day:02} 00:10:00,2019-06-{day:02} 00:50:00,2,,2"
                for day in days
            ],
        )
        job.catch_up(read_lines_stream(spark, str(input_dir)))
        return [os.stat(job.report_path(rule)).st_mtime_ns for rule in (AIRPORT, LONG)]

    input_dir = tmp_path / "inbox"
    job = TextReportStream(spark, out, [AIRPORT, LONG])
    mtimes_before = process_file("a.csv", range(1, 31))
    mtimes_after = process_file("b.csv", [7])
    assert [
        collect_sorted_rows(read_latest_layer(spark, table), "trip_count")
        for table in job.summaries.values()
    ] == [[(2,)], [(2,)]]
    assert (
        mtimes_after[0] > mtimes_before[0]
        and mtimes_after[1] == mtimes_before[1]
        and job.result(AIRPORT).count() == 30
    )


@pytest.mark.parametrize("job_type", [DeduplicatedReportStream, CorrectedReportStream])
def test_new_trip_is_merged_without_recomputing_window(
    spark, tmp_path, feed, out, job_type
):
    def process_batch(*rows):
        job.catch_up(
            feed.deliver(*rows),
            *(
                [corrections_feed.deliver()]
                if job_type is CorrectedReportStream
                else []
            ),
        )

    job = job_type(spark, out)
    corrections_feed = FileStreamSource(spark, tmp_path, "trip_corrections")
    process_batch(
        *(make_trip(seq, f"2019-06-{seq % 2 + 1:02} 10:{seq:02}") for seq in range(40))
    )
    # Truncate the stored trips so only an incremental merge into the stored summary gives the right total.
    (trips_dir,) = (
        str(path)
        for name in ("trips", "members")
        for path in Path(out).glob(f"{name}/slot-0")
    )
    for part_file in Path(trips_dir).glob("part-*"):
        pq.write_table(
            pq.read_table(part_file).slice(0, 0),
            part_file,
            use_deprecated_int96_timestamps=True,
        )
        (part_file.parent / f".{part_file.name}.crc").unlink()
    process_batch(make_trip(50, "2019-06-01 10:50"))
    assert collect_sorted_rows(read_latest_layer(spark, job.report), "trip_count") == [
        (21,)
    ]


def test_running_stream_updates_csv_report(spark, tmp_path, out):
    def process_file(name, lines, age_seconds=0):
        staged_path = write_lines(tmp_path / name, lines)
        os.utime(staged_path, (time.time() - age_seconds, time.time() - age_seconds))
        os.rename(staged_path, input_dir / name)
        query.processAllAvailable()
        return read_sorted_lines(job.report_path(AIRPORT))

    input_dir = tmp_path / "inbox"
    job = TextReportStream(spark, out, [AIRPORT])
    input_dir.mkdir()
    (query,) = job.start(
        read_lines_stream(spark, str(input_dir)), every=timedelta(milliseconds=100)
    )
    try:
        assert read_sorted_lines(job.report_path(AIRPORT)) == []
        first_report = process_file(
            "b.csv",
            ["1,2019-06-01 00:10:00,2019-06-01 00:50:00,2,,2", "broken on purpose"],
        )
        assert first_report == ["1,2019-06-01 00:10:00,2019-06-01 00:50:00,2"]
        second_report = process_file(
            "a.csv",
            ["1,2019-06-01 00:20:00,2019-06-01 00:55:00,3,,2"],
            age_seconds=400 * 86_400,
        )
        assert second_report == ["1,2019-06-01 00:20:00,2019-06-01 00:50:00,5"]
    finally:
        query.stop()
    assert collect_sorted_rows(job.appended("rejected"), "file_name", "line") == [
        ("b.csv", "broken on purpose")
    ]


def test_live_report_updates_open_windows_and_counts_late_trips(spark, feed, out):
    job = LiveReportStream(spark, out, AIRPORT, delay=timedelta(minutes=10))
    columns = (
        F.hour("window_start"),
        "trip_count",
        "late_trips",
        "future_trips",
        "reported",
    )
    future_trip = make_trip(3, "2030-06-01 09:00", received="2019-06-01 08:00")
    job.catch_up(
        feed.deliver(
            make_trip(1, "2019-06-01 00:10"),
            make_trip(2, "2019-06-01 01:09"),
            future_trip,
        )
    )
    assert collect_sorted_rows(job.result(), *columns) == [
        (4, 1, 0, 0, True),
        (5, 1, 0, 0, True),
        (13, 0, 0, 1, False),
    ]
    job.catch_up(
        feed.deliver(make_trip(4, "2019-06-01 00:20"), make_trip(5, "2019-06-01 01:10"))
    )
    job.catch_up(
        feed.deliver(
            *(make_trip(seq, "2019-06-01 00:30") for seq in (6, 7, 8)),
            make_trip(9, "2019-06-01 01:01"),
        )
    )
    assert collect_sorted_rows(job.result(), *columns) == [
        (4, 2, 3, 0, True),
        (5, 3, 0, 0, True),
        (13, 0, 0, 1, False),
    ]


def test_live_reports_account_for_every_trip(spark, odd_dir):
    live_df = streams.reports_low_latency_stream(spark, odd_dir)
    total_trips = F.col("trip_count") + F.col("late_trips")
    sql = f"""
        WITH {RECORDS_CTES}, {WATERMARK_CTES} SELECT job, vendor_id, window_start, count(*) FILTER (event_time <= received_at),
        count(*) FILTER (event_time > received_at) FROM jobs GROUP BY ALL
    """
    assert collect_sorted_rows(
        live_df, "job", "vendor_id", "window_start", total_trips, "future_trips"
    ) == sorted(fetch_sql_rows(odd_dir, sql))
    assert not live_df.filter("late_trips > 0").isEmpty()


def test_append_only_report_emits_only_closed_windows(spark, feed, out):
    job = ClosedWindowCsvStream(spark, out, AIRPORT)
    job.catch_up(
        feed.deliver(
            make_trip(1, "2019-06-01 00:10"), make_trip(2, "2019-06-01 00:59:59")
        )
    )
    assert collect_sorted_rows(job.result()) == []
    job.catch_up(feed.deliver(make_trip(3, "2019-06-01 01:00")))
    job.catch_up(feed.deliver(make_trip(4, "2019-06-01 00:30")))
    assert collect_sorted_rows(job.result()) == [
        (1, "2019-06-01 00:10:00", "2019-06-01 01:29:59", 4)
    ]


def test_future_dated_trip_is_counted_without_advancing_watermark(spark, feed, out):
    job = ClosedWindowCsvStream(spark, out, LONG)
    early_trip = make_trip(5, "2019-06-01 11:30", received="2019-06-01 15:29")
    far_future_trip = make_trip(6, "2030-06-01 09:00", received="2019-06-01 18:00")
    job.catch_up(
        feed.deliver(
            *(make_trip(seq, "2019-06-01 11:00") for seq in range(1, 5)),
            early_trip,
            far_future_trip,
        )
    )
    assert collect_sorted_rows(job.result()) == []
    job.catch_up(feed.deliver(make_trip(7, "2019-06-01 14:00")))
    job.catch_up(
        feed.deliver(
            make_trip(8, "2019-06-01 13:59:59"), make_trip(9, "2019-06-01 14:00")
        )
    )
    assert collect_sorted_rows(job.result()) == [
        (1, "2019-06-01", 5, "2019-06-01 11:00:00", "2019-06-01 12:00:00")
    ]
    assert collect_sorted_rows(job.appended("missed"), "seq") == [(8,)]


@pytest.mark.parametrize("files_per_batch", [None, 1], ids=["restarting", "in one run"])
def test_published_missed_and_open_counts_reconcile(
    spark, tmp_path, out, odd_dir, files_per_batch
):
    rule = replace(LONG, min_trips=1)
    input_dir = str(tmp_path / "inbox")
    job = ClosedWindowCsvStream(spark, out, rule)
    records_df = read_table(spark, odd_dir, "trip_records")
    for index, batch_df in enumerate(split_deliveries(records_df, "seq", deliveries=4)):
        batch_df.coalesce(1).write.mode("append").parquet(input_dir)
        if not files_per_batch or index == 3:
            job.catch_up(read_table_stream(spark, input_dir, files_per_batch))
    filtered_df = rule.kept(records_df).withColumn("window_end", rule.window_end())
    max_event_micros = filtered_df.agg(
        F.unix_micros(F.max(valid_event_time()))
    ).first()[0]
    open_count = filtered_df.filter(
        F.unix_micros("window_end") > max_event_micros
    ).count()
    published_count = job.result().agg(F.sum("trip_count")).first()[0]
    assert (
        job.missed_count() > 0
        and published_count + job.missed_count() + open_count == filtered_df.count()
    )


def test_deadline_stream_fails_instead_of_dropping_out_of_order_trips(spark, feed, out):
    job = DeadlineStream(spark, out)
    job.catch_up(feed.deliver(make_trip(9, "2019-06-05 11:00")))
    with pytest.raises(StreamingQueryException, match="rising received_at"):
        job.catch_up(
            feed.deliver(*(make_trip(seq, "2019-06-01 11:00") for seq in range(6)))
        )


def test_any_row_can_trigger_deadline_and_evict_state(spark, feed, out):
    job = DeadlineStream(spark, out, replace(LONG, min_trips=2))
    early_trip = make_trip(1, "2019-06-01 11:00", received="2019-06-01 10:00")
    boundary_trip = make_trip(
        2, "2019-06-01 13:59:59", received="2019-06-01 23:59:59.999999"
    )
    job.catch_up(feed.deliver(early_trip, boundary_trip))
    assert collect_sorted_rows(job.result()) == []

    queries = job.start(
        feed.deliver(
            make_trip(3, "2019-06-01 20:00", vendor=None, received="2019-06-02 00:00")
        )
    )
    for query in queries:
        query.awaitTermination()
    expected = [
        (
            1,
            local_ts("2019-06-01 15:00"),
            2,
            local_ts("2019-06-01 11:00"),
            local_ts("2019-06-01 14:29:59"),
        )
    ]
    assert collect_sorted_rows(job.result()) == expected
    assert [state.numRowsTotal for state in queries[0].lastProgress.stateOperators] == [
        0
    ]

    job.catch_up(
        feed.deliver(make_trip(4, "2019-06-01 12:00", received="2019-06-02 00:00"))
    )
    assert (collect_sorted_rows(job.result()), job.missed_count()) == (expected, 1)
    assert spark.conf.get("spark.sql.streaming.multipleWatermarkPolicy") == "min"


def test_on_time_stream_writes_windows_once_and_records_dropped_trips(spark, feed, out):
    job = OnTimeStream(spark, out)
    columns = (F.hour("window_start"), "passengers")
    future_trip = make_trip(2, "2030-06-01 09:00", received="2019-06-01 08:00")
    closing_trip = make_trip(3, "2019-06-01 01:00")
    late_trip = make_trip(4, "2019-06-01 00:59")
    job.catch_up(
        feed.deliver(
            make_trip(1, "2019-06-01 00:10"), future_trip, closing_trip, late_trip
        )
    )
    assert collect_sorted_rows(job.result(), *columns) == [(4, 2)]
    job.finish()
    assert collect_sorted_rows(job.result(), *columns) == [(4, 2), (5, 2), (13, 2)]
    job.catch_up(
        feed.deliver(make_trip(5, "2019-06-01 00:30"), make_trip(6, "2019-06-01 01:30"))
    )
    job.finish()
    assert collect_sorted_rows(job.result(), *columns) == [(4, 2), (5, 4), (13, 2)]
    assert collect_sorted_rows(job.appended("dropped"), "seq") == [(4,), (5,)]
    with pytest.raises(StreamingQueryException, match="rising seq"):
        job.catch_up(feed.deliver(make_trip(0, "2019-06-01 01:30")))


def test_alert_fires_once_on_fifth_trip(spark, feed, out):
    job = EarlyAlertStream(spark, out)
    for batch_seqs in ([3, 1, 2], [6, 5, 4], range(7, 13)):
        job.catch_up(
            feed.deliver(
                *(make_trip(seq, f"2019-06-01 12:{60 - seq}") for seq in batch_seqs)
            )
        )
    assert collect_sorted_rows(
        job.appended("alerts"), "batch", "trigger_seq", "first_pickup"
    ) == [(1, 5, local_ts("2019-06-01 12:59"))]


def test_late_trip_merges_two_sessions(spark, feed, out):
    job = SessionStream(spark, out)
    columns = ("session_start", "session_last", "trips")
    job.catch_up(
        feed.deliver(
            make_trip(1, "2019-06-01 10:00"),
            make_trip(2, "2019-06-01 11:00"),
            make_trip(3, "2019-06-01 11:30:01"),
        )
    )
    assert job.result().count() == 3
    job.catch_up(feed.deliver(make_trip(4, "2019-06-01 10:30")))
    assert collect_sorted_rows(job.result(), *columns) == [
        (local_ts("2019-06-01 14:00"), local_ts("2019-06-01 15:00"), 3),
        (local_ts("2019-06-01 15:30:01"), local_ts("2019-06-01 15:30:01"), 1),
    ]


def test_session_merge_reads_only_sessions_within_gap(spark, feed, out):
    job = SessionStream(spark, out)
    job.catch_up(
        feed.deliver(
            *(make_trip(day, f"2019-06-{day:02} 10:00") for day in range(1, 21))
        )
    )
    job.catch_up(
        feed.deliver(
            make_trip(21, "2019-06-10 10:30"), make_trip(22, "2019-06-10 09:30")
        )
    )
    job.catch_up(feed.deliver(make_trip(23, "2019-06-10 10:00")))
    assert collect_sorted_rows(
        job.result().filter("trips > 1"), "session_start", "session_last", "trips"
    ) == [(local_ts("2019-06-10 13:30"), local_ts("2019-06-10 14:30"), 4)]
    assert job.result().count() == 20

    nearby_df = find_nearby_runs(
        job.sessions.read(), job.sessions.read().filter("trips > 1"), job.gap
    )
    assert nearby_df.count() == 1
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert (
            "GreaterThanOrEqual(last_micros,"
            in nearby_df._jdf.queryExecution().executedPlan().toString()
        )


def test_ongoing_silence_is_reported_then_closed_when_vendor_resumes(spark, feed, out):
    def process_arrival(seq, vendor, hour):
        job.catch_up(
            feed.deliver(
                make_trip(
                    seq,
                    "2019-06-01 00:00",
                    vendor=vendor,
                    received=f"2019-06-01 {hour:02}:00",
                )
            )
        )
        return collect_sorted_rows(
            job.result(), "vendor_id", "resumed_at", "silent_seconds"
        )

    job = SilenceStream(spark, out)
    assert process_arrival(1, 1, hour=0) == []
    assert process_arrival(2, None, hour=7) == [(1, None, 7 * 3600)]
    assert process_arrival(3, 1, hour=9) == [
        (1, local_ts("2019-06-01 09:00"), 9 * 3600)
    ]


def test_late_row_rewrites_only_the_silence_it_splits(spark, feed, out):
    def make_arrival(seq, received, vendor=1):
        return make_trip(seq, "2019-06-01 00:00", vendor=vendor, received=received)

    job = SilenceStream(spark, out)
    daily_trips = [
        make_arrival(2 * day + vendor, f"2019-06-{day:02} 00:00", vendor)
        for day in range(1, 21)
        for vendor in (1, 2)
    ]
    job.catch_up(feed.deliver(*daily_trips))
    assert job.result().count() == 2 * 19

    job.catch_up(
        feed.deliver(
            make_arrival(50, "2019-06-10 06:00"), make_arrival(51, "2019-06-10 13:00")
        )
    )
    assert collect_sorted_rows(job.result().filter("silent_seconds < 86400")) == [
        (1, local_ts("2019-06-10 06:00"), local_ts("2019-06-10 13:00"), 7 * 3600),
        (1, local_ts("2019-06-10 13:00"), local_ts("2019-06-11 00:00"), 11 * 3600),
    ]
    assert job.result().count() == 2 * 19 + 1
    written_df = spark.read.parquet(f"{job.gaps.path}/slot-1/part-*").filter("_live")
    assert collect_sorted_rows(written_df, "vendor_id") == [(1,)] * 3


def test_silences_are_independent_of_delivery_order(spark, feed, out):
    rng = random.Random(5)
    start = local_ts("2019-06-01 00:00")
    arrivals = [
        (rng.choice([1, 2, 3, 4, None]), start + timedelta(hours=rng.randrange(100)))
        for _ in range(60)
    ]
    rows = [
        make_trip(seq, str(start), vendor=vendor, received=str(ts))
        for seq, (vendor, ts) in enumerate(arrivals)
    ]
    job = SilenceStream(spark, out)
    for batch_start, batch_end in ((0, 2), (2, 3), (3, 30), (30, 31), (31, 60)):
        job.catch_up(feed.deliver(*rows[batch_start:batch_end]))

    feed_end = max(ts for _, ts in arrivals)
    expected = []
    for vendor in (1, 2, 3, 4):
        timestamps = sorted({ts for vendor_id, ts in arrivals if vendor_id == vendor})
        for last_seen_at, resumed_at in zip(timestamps, [*timestamps[1:], None]):
            if (gap := (resumed_at or feed_end) - last_seen_at) > timedelta(hours=6):
                expected.append(
                    (vendor, last_seen_at, resumed_at, gap // timedelta(seconds=1))
                )
    assert collect_sorted_rows(job.result()) == expected


def test_corrections_can_precede_trips_and_empty_windows(spark, tmp_path, feed, out):
    def process_batch(new_trips, new_corrections):
        job.catch_up(
            feed.deliver(*new_trips), corrections_feed.deliver(*new_corrections)
        )
        return collect_sorted_rows(job.result(), F.hour("window_start"), "passengers")

    job = CorrectedReportStream(spark, out)
    corrections_feed = FileStreamSource(spark, tmp_path, "trip_corrections")
    updated_trip = make_trip(1, "2019-06-01 12:00", passengers=5)
    assert process_batch(
        [make_trip(1, "2019-06-01 10:00")], [make_correction(1, 2, "void")]
    ) == [(14, 2)]
    assert process_batch(
        [make_trip(2, "2019-06-01 10:00")],
        [make_correction(2, 1, "upsert", "2019-06-03", updated_trip)],
    ) == [(16, 5)]
    assert process_batch([], [make_correction(3, 1, "void", "2019-06-02")]) == [(16, 5)]
    assert process_batch([], [make_correction(4, 1, "void", "2019-06-03")]) == []


def test_small_state_uses_limited_partitions(spark, feed, tmp_path):
    stream_df = feed.deliver(
        *(make_trip(vendor, "2019-06-01 10:00", vendor=vendor) for vendor in range(300))
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "500"}):
        SessionStream(spark, str(tmp_path / "sessions")).catch_up(stream_df)
        WindowReportStream(
            spark, str(tmp_path / "windows"), AIRPORT.definition(), SUMMARY_PARTITIONS
        ).catch_up(stream_df)
        assert (
            WindowReportStream(
                spark, str(tmp_path / "many keys"), AIRPORT.definition()
            ).settings()
            == {}
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "500"
    assert len(list(tmp_path.glob("sessions/**/part-*"))) == 1
    assert (
        len(list(tmp_path.glob("windows/checkpoints/main/state/0/[0-9]*")))
        == SUMMARY_PARTITIONS
    )


def test_replay_removes_temp_directories(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    replay_records(
        lambda stream_df: None,
        [make_trips_df(spark, [make_trip(1, "2019-06-01 10:00")])],
    )
    assert not list(checkpoint_dir.glob("replay-*"))
