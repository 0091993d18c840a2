"""Test data builders and assertion helpers. All trips are synthetic."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from curbline.sources import files
from tests.odd_data import NEW_YORK, SCHEMAS


def local_ts(text):
    """Parse an ISO string as a naive local timestamp."""
    return datetime.fromisoformat(text)


def utc_ts(text):
    """Parse an ISO string as a timezone-aware UTC timestamp."""
    return local_ts(text).replace(tzinfo=timezone.utc)


def make_trip(
    seq, pickup, minutes=30, vendor=1, passengers=2, rate=2, received=None, **more
):
    """Build a trip record. By default it qualifies for both reports and is received three hours after pickup."""
    pickup_ts = local_ts(pickup)
    default_received_at = pickup_ts.replace(tzinfo=NEW_YORK).astimezone(
        timezone.utc
    ) + timedelta(hours=3)
    return {
        "seq": seq,
        "received_at": utc_ts(received) if received else default_received_at,
        "vendor_id": vendor,
        "pickup_ts": pickup_ts,
        "dropoff_ts": pickup_ts + timedelta(minutes=minutes),
        "passenger_count": passengers,
        "rate_code": rate,
    } | more


def make_correction(correction_id, seq, change_kind, issued_at=None, becomes=None):
    """Build a correction record for trip ``seq``. For an upsert, ``becomes`` holds the new trip values."""
    metadata = {
        "correction_id": correction_id,
        "seq": seq,
        "change_kind": change_kind,
        "issued_at": issued_at and utc_ts(issued_at),
    }
    return (becomes or {}) | metadata


def from_arrow(spark, arrow_table):
    """Convert an Arrow table to a DataFrame, keeping naive timestamps as NTZ (Spark adds a time zone by default)."""
    return spark.createDataFrame(
        arrow_table, from_arrow_schema(arrow_table.schema, prefer_timestamp_ntz=True)
    )


def table(spark, name, rows):
    """Create a DataFrame with the schema of the named table."""
    return from_arrow(spark, pa.Table.from_pylist(rows, SCHEMAS[name]))


def make_trips_df(spark, rows):
    return table(spark, "trip_records", rows)


def collect_sorted_rows(df, *columns):
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        _arrow_to_tuples(selected_df.toArrow()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def _arrow_to_tuples(arrow_table):
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def write_lines(path, lines):
    """Write lines to a text file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def read_sorted_lines(path):
    """Return the sorted lines of a text file."""
    return sorted(Path(path).read_text().splitlines())


@contextmanager
def stopping_before_rename_to(path):
    """Inject an ``InterruptedError`` just before a rename to ``path`` and assert that the block raises it."""
    original_move = files.move_into_place

    def move_or_raise(spark, source, target):
        if target == str(path):
            raise InterruptedError
        original_move(spark, source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move_into_place", move_or_raise)
        yield


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(data_dir, sql):
    return _arrow_to_tuples(run_sql(data_dir, sql))


def _to_row_multiset(arrow_table):
    """Return rows as a multiset. Naive timestamps are cast to int64 because they can exceed Python's year range."""
    columns = [
        column.cast("int64") if column.type == pa.timestamp("us") else column
        for column in arrow_table.columns
    ]
    return Counter(zip(*(column.to_pylist() for column in columns)))


def assert_matches_sql(df, data_dir, sql):
    """Assert that ``df`` and the SQL result have the same columns and rows, counting duplicates and ignoring row order."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    actual_rows = _to_row_multiset(actual)
    expected_rows = _to_row_multiset(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not extra and not missing
    ), f"{len(extra)} extra: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"
    return actual.num_rows


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
