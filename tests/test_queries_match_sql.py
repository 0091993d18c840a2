"""Check that every query with reference SQL returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from curbline.plans import (
    audits_sql,
    insights_sql,
    stages,
    stages_sql,
    streams_sql,
    tables_sql,
    text_sql,
)
from curbline.plans.catalog import discover_queries
from tests.support import assert_matches_sql

QUERIES = discover_queries()

# Reference SQL is named after its query, except for streams whose final output must match a batch job.
REFERENCE_SQL = {
    name: getattr(module, name.upper())
    for module in (
        text_sql,
        tables_sql,
        audits_sql,
        insights_sql,
        streams_sql,
        stages_sql,
    )
    for name in QUERIES
    if hasattr(module, name.upper())
} | {
    "airport_alarms_stream": text_sql.AIRPORT_ALARMS,
    "long_trips_stream": text_sql.LONG_TRIPS,
    "custom_window_report_stream": tables_sql.CUSTOM_WINDOW_REPORT,
}

# Approximate queries, models and a stream that depends on micro-batch boundaries. Other tests check their bounds.
QUERIES_WITHOUT_SQL = {
    "airport_passenger_forecast",
    "airport_rate_imputation",
    "distinct_long_routes",
    "duration_quantiles",
    "heavy_long_routes_stream",
    "long_trip_classifier",
    "reports_low_latency_stream",
    "vendor_day_clusters",
}

END_TO_END_QUERIES = [
    name for name in REFERENCE_SQL if QUERIES[name].__module__ != stages.__name__
]
CASES = [(name, "odd") for name in REFERENCE_SQL] + [
    (name, tables) for tables in ("sample", "empty") for name in END_TO_END_QUERIES
]


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_dir, sample_dir, empty_dir):
    """Run the selected cases concurrently, since a single query on small tables leaves most cores idle."""
    data_dirs = {"odd": odd_dir, "sample": sample_dir, "empty": empty_dir}

    def compare(name, tables):
        return assert_matches_sql(
            QUERIES[name](spark.newSession(), data_dirs[tables]),
            data_dirs[tables],
            REFERENCE_SQL[name],
        )

    # The first foreachBatch call in a process sets up its callbacks. Call it up front to avoid a race between threads.
    spark.readStream.format("rate").load().writeStream.foreachBatch(print)
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


def test_every_query_has_reference_sql_or_is_exempt():
    assert QUERIES.keys() - REFERENCE_SQL.keys() == QUERIES_WITHOUT_SQL


@pytest.mark.parametrize("name, tables", CASES)
def test_query_matches_reference_sql(comparisons, name, tables):
    row_count = comparisons[name, tables].result()
    assert row_count > 0 or tables == "empty"
