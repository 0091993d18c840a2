"""Check running aggregates against a sequential Python reference for arbitrary block boundaries."""

from collections import Counter, defaultdict

import pyarrow as pa
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curbline.operators.lookup import broadcast_if_small, full_join, filter_by_allowlist
from curbline.operators.running import (
    BLOCK,
    with_block,
    with_earlier_max,
    with_rank,
    with_running_sum,
)
from curbline.session import session_settings
from tests.support import get_physical_plan, collect_sorted_rows

ORDERS = (
    st.integers(-50, 50)
    | st.integers(2**62, 2**62 + 9)
    | st.integers(-(2**63), 2**63 - 1)
)
KEYS = st.sampled_from(["hot", "hot", "cold", None])


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.dictionaries(
        ORDERS, st.tuples(KEYS, st.integers(-9, 9)), min_size=15, max_size=60
    ),
    st.lists(ORDERS, max_size=8),
)
def test_running_aggregates_match_reference_implementation(spark, rows, cuts):
    schema = pa.schema(
        {"position": pa.int64(), "key": pa.string(), "value": pa.int64()}
    )
    records = [
        {"position": position, "key": key, "value": value}
        for position, (key, value) in rows.items()
    ]
    blocked_df = with_block(
        spark.createDataFrame(pa.Table.from_pylist(records, schema)), "position", cuts
    )
    positive_value = F.when(F.col("value") > 0, F.col("value"))

    values_by_key = defaultdict(list)
    group_sizes = Counter(key for key, _ in rows.values())
    maxima, sums, ranks = [], [], []
    for position, (key, value) in sorted(rows.items()):
        maxima.append(
            (
                position,
                max(
                    (previous for previous in values_by_key[key] if previous > 0),
                    default=None,
                ),
            )
        )
        values_by_key[key].append(value)
        sums.append((position, sum(values_by_key[key])))
        ranks.append((position, len(values_by_key[key]), group_sizes[key]))

    assert (
        collect_sorted_rows(
            with_earlier_max(blocked_df, "top", positive_value, ["key"], "position"),
            "position",
            "top",
        )
        == maxima
    )
    assert (
        collect_sorted_rows(
            with_running_sum(blocked_df, "sum", F.col("value"), ["key"], "position"),
            "position",
            "sum",
        )
        == sums
    )
    assert (
        collect_sorted_rows(
            with_rank(blocked_df, ["key"], "position"), "position", "rank", "group_size"
        )
        == ranks
    )


def test_blocks_are_balanced_despite_large_sort_key_gaps(spark):
    offset = F.when(F.col("id") > 140_000, 10**15).otherwise(0)
    skewed_df = spark.range(150_000).select((F.col("id") + offset).alias("seq"))
    block_sizes = [
        size
        for _, size in collect_sorted_rows(
            with_block(skewed_df, "seq").groupBy(BLOCK).count()
        )
    ]
    assert len(block_sizes) == 12 and max(block_sizes) < 2 * 150_000 / 12


def test_broadcasts_only_within_row_limit(spark):
    df, lookup_df = spark.range(100), spark.range(10)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in get_physical_plan(
            df.join(broadcast_if_small(lookup_df, max_rows=10), "id")
        )
        assert "Broadcast" not in get_physical_plan(
            df.join(broadcast_if_small(lookup_df, max_rows=9), "id")
        )


def test_full_join_returns_same_rows_with_and_without_broadcast(spark):
    base_df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (2, "c"), (None, "d")], "key long, old string"
    )
    changes_df = spark.createDataFrame(
        [(2, "x"), (3, None), (None, "z")], "key long, new string"
    )
    expected = [
        (None, None, "z"),
        (None, "d", None),
        (1, "a", None),
        (2, "b", "x"),
        (2, "c", "x"),
        (3, None, None),
    ]
    for max_rows in (2, 3):
        joined_df = full_join(base_df, changes_df, "key", max_rows)
        assert collect_sorted_rows(joined_df) == expected
        assert ("FullOuter" in get_physical_plan(joined_df)) == (max_rows == 2)


def test_allowlist_filter_returns_same_rows_above_and_below_size_limit(spark):
    df = spark.range(10)
    allowlist_df = spark.createDataFrame(
        [(3,), (3,), (5,), (77,), (None,)], "zone long"
    )
    for max_values in (1, 100):
        assert collect_sorted_rows(
            filter_by_allowlist(df, "id", allowlist_df, max_values)
        ) == [(3,), (5,)]
    assert (
        collect_sorted_rows(filter_by_allowlist(df, "id", allowlist_df.limit(0))) == []
    )
