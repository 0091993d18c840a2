"""Tests for strict field parsing. All malformed values are synthetic."""

import re
from datetime import datetime

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curbline.functions.fields import parse_integer, parse_overflowing_time, parse_time
from curbline.operators.decode import decode_lines, get_rejected_lines
from curbline.session import session_settings
from tests.odd_data import INVALID_INTEGERS, INVALID_TIMESTAMPS, EDGE_CASE_INTEGERS
from tests.support import local_ts, collect_sorted_rows

VALID_TIMESTAMP = "2019-06-01 00:05:00"


def run_parser(spark, parser, raw_values):
    df = spark.createDataFrame(pa.table({"text": pa.array(raw_values, pa.string())}))
    return dict(collect_sorted_rows(df, "text", parser(F.col("text"))))


def reference_parse_integer(text):
    return (
        int(text)
        if re.fullmatch("[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31
        else None
    )


def reference_parse_timestamp(text):
    match = re.fullmatch(
        "([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})", text
    )
    try:
        return match and datetime(*map(int, match.groups()))
    except ValueError:
        return None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_edge_cases_and_rejects_invalid_values(spark, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert set(
            run_parser(spark, parse_integer, [*INVALID_INTEGERS, "2\n"]).values()
        ) == {None}
        assert run_parser(spark, parse_integer, EDGE_CASE_INTEGERS) == {
            text: int(text) for text in EDGE_CASE_INTEGERS
        }
        assert set(
            run_parser(
                spark, parse_time, [*INVALID_TIMESTAMPS, VALID_TIMESTAMP + "\n"]
            ).values()
        ) == {None}
        edge_cases = [
            "0001-01-01 00:00:00",
            "1582-10-10 12:00:00",
            "2020-02-29 23:59:59",
            "9999-12-31 23:59:59",
        ]
        assert run_parser(spark, parse_time, edge_cases) == {
            text: local_ts(text) for text in edge_cases
        }


@settings(
    max_examples=10,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(st.text("0123456789+- .", max_size=12), min_size=30, max_size=60),
    st.lists(
        st.tuples(st.integers(0, 18), st.sampled_from("01239 -:T.Z")),
        min_size=30,
        max_size=60,
    ),
)
def test_matches_reference_parsers(spark, raw_integers, mutations):
    raw_timestamps = [
        VALID_TIMESTAMP[:index] + char + VALID_TIMESTAMP[index + 1 :]
        for index, char in mutations
    ]
    assert run_parser(spark, parse_integer, raw_integers) == {
        text: reference_parse_integer(text) for text in raw_integers
    }
    assert run_parser(spark, parse_time, raw_timestamps) == {
        text: reference_parse_timestamp(text) for text in raw_timestamps
    }


def test_repairs_day_overflow_before_hour_overflow(spark):
    expected = {
        "2019-06-31 10:00:00": local_ts("2019-06-30 10:00:00"),
        "2019-06-01 24:00:00": local_ts("2019-06-02 00:00:00"),
        "2020-02-31 24:00:00": local_ts("2020-03-01 00:00:00"),
        "1900-02-29 01:02:03": local_ts("1900-02-28 01:02:03"),
        "9999-12-31 24:00:00": None,
        "2019-06-32 10:00:00": None,
        "2019-06-01 24:00:01": None,
        VALID_TIMESTAMP: local_ts(VALID_TIMESTAMP),
    }
    assert run_parser(spark, parse_overflowing_time, list(expected)) == expected


def test_reports_first_invalid_field(spark):
    valid_prefix = f"1,{VALID_TIMESTAMP},{VALID_TIMESTAMP}"
    expected_errors = {
        "": (0, "empty"),
        "vendor,pickup": (0, "bad_integer"),
        "1": (1, "missing"),
        "1,,soon": (1, "empty"),
        f'1,{VALID_TIMESTAMP},"{VALID_TIMESTAMP}"': (2, "bad_time"),
        f"{valid_prefix},2,1.0": (5, "missing"),
        f"{valid_prefix},2,1.0,": (5, "empty"),
    }
    lines_df = spark.createDataFrame(
        pa.table(
            {
                "line": [
                    *expected_errors,
                    f"{valid_prefix},2,,2",
                    f"{valid_prefix},2,x,2,,,y",
                ]
            }
        )
    )
    rejected_rows = collect_sorted_rows(
        get_rejected_lines(decode_lines(lines_df)), "line", "bad_field", "reason"
    )
    assert {
        line: (field, reason) for line, field, reason in rejected_rows
    } == expected_errors
