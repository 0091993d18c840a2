"""Check the physical plan properties that affect performance on a large cluster."""

import re

import pytest

from curbline.analysis.long_trips import daily_peak_concurrency
from curbline.jobs.rule_reports import evaluate_rules
from curbline.jobs.text_reports import summarize_lines
from curbline.operators.rules import AIRPORT, LONG, STANDARD_RULES
from curbline.plans import audits, insights, tables, text
from curbline.plans.common import trip_records
from curbline.session import session_settings
from curbline.sources.text import read_lines
from tests.support import get_physical_plan, write_lines

SINGLE_SHUFFLE_QUERIES = [
    audits.filter_funnel,
    insights.airport_and_long_windows,
    insights.airport_zone_alarms,
    insights.duration_quantiles,
    insights.long_trips_by_time,
    insights.long_trips_local_windows,
    tables.custom_window_report,
    text.field_profile,
    text.strict_input_check,
]
NO_SHUFFLE_QUERIES = [
    audits.clock_change_audit,
    audits.trip_time_columns,
    text.recover_overflow_times,
]
MULTI_SHUFFLE_QUERIES = [
    audits.deadline_sweep,
    audits.feed_drift_check,
    audits.lateness_sweep,
    audits.trip_quality_report,
    audits.watermark_progress,
    insights.airport_rollup,
    insights.airport_surges,
    insights.busiest_airport_hours,
    insights.long_trip_members,
    insights.long_trip_streaks,
    insights.long_trips_restatement,
    insights.peak_long_trips_in_progress,
    insights.threshold_sweep,
]


@pytest.fixture(autouse=True)
def unabridged(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


@pytest.mark.parametrize(
    "query",
    NO_SHUFFLE_QUERIES + SINGLE_SHUFFLE_QUERIES + MULTI_SHUFFLE_QUERIES,
    ids=lambda query: query.__name__,
)
def test_plan_avoids_python_udfs_cross_joins_and_single_partitions(
    spark, sample_dir, query
):
    plan = get_physical_plan(query(spark, sample_dir))
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)
    if query not in MULTI_SHUFFLE_QUERIES:
        assert plan.count("Exchange") == (query in SINGLE_SHUFFLE_QUERIES)


@pytest.mark.parametrize("rule", STANDARD_RULES, ids=lambda rule: rule.name)
def test_report_uses_hash_aggregation_with_single_shuffle(spark, sample_dir, rule):
    plan = get_physical_plan(
        rule.table(rule.summarise(trip_records(spark, sample_dir)))
    )
    assert re.findall(r"\w+Aggregate|Exchange|Sort\b", plan) == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]
    assert set(
        re.findall(r"(\w+):", re.search("ReadSchema: struct<(.*)>", plan)[1])
    ) == {"seq", *rule.fields}


def test_airport_filter_is_pushed_down_to_scan(spark, sample_dir):
    pushed_filters = re.search(
        r"PushedFilters: \[(.*?)\]",
        get_physical_plan(AIRPORT.summarise(trip_records(spark, sample_dir))),
    )[1]
    assert (
        "GreaterThanOrEqual(passenger_count,2)" in pushed_filters
        and "EqualTo(rate_code,2)" in pushed_filters
    )


def test_lines_are_split_once_for_all_reports_without_sorting(spark, tmp_path):
    plan = get_physical_plan(
        summarize_lines(
            read_lines(spark, write_lines(tmp_path / "a.csv", [])), STANDARD_RULES
        )
    )
    assert plan.count("split(") == 1
    assert re.findall(r"\w+Aggregate|Exchange|Sort\b", plan) == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]


def test_rules_share_one_scan_and_one_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        evaluate_rules(trip_records(spark, sample_dir), [AIRPORT, LONG])
    )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_daily_peak_concurrency_scans_trips_once(spark, sample_dir):
    peaks_df = daily_peak_concurrency(trip_records(spark, sample_dir))
    peaks_df.collect()
    assert get_physical_plan(peaks_df).split("Initial Plan")[0].count("FileScan") == 1
