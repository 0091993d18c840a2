"""Join helpers that choose a strategy based on the size of a typically small lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 1_000_000
MAX_IN_LIST_VALUES = 1_000


def _is_small(df: DataFrame, max_rows: int) -> bool:
    # Avoid limit(), which would send up to max_rows rows from every partition to a single task.
    return df.count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a narrow ``df`` with at most ``max_rows`` rows. Otherwise the join shuffles."""
    return F.broadcast(df) if _is_small(df, max_rows) else df


def full_join(
    df: DataFrame, changes: DataFrame, join_key: str, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Perform a full outer join, without shuffling ``df`` if the narrow ``changes`` table can be broadcast.

    Spark cannot broadcast a full outer join, so this unions a left join with the unmatched changes, found
    by a second scan of the join key. ``changes`` is read several times and should be materialised.
    """
    if not _is_small(changes, max_rows):
        return df.join(changes, join_key, "full_outer")
    matched_keys = df.select(join_key).join(
        F.broadcast(changes.select(join_key)), join_key, "left_semi"
    )
    unmatched_df = changes.join(matched_keys, join_key, "left_anti")
    return df.join(F.broadcast(changes), join_key, "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )


def filter_by_allowlist(
    df: DataFrame,
    column: str,
    allowlist_df: DataFrame,
    max_values: int = MAX_IN_LIST_VALUES,
) -> DataFrame:
    """Keep the rows whose ``column`` value appears in the single-column ``allowlist_df``.

    A short allowlist becomes an IN filter that is pushed down to the scan; a longer one uses a semi join.
    """
    allowlist_df = allowlist_df.toDF(column).dropna()
    values = [row[0] for row in allowlist_df.take(max_values + 1)]
    if len(values) <= max_values:
        return df.filter(F.col(column).isin(values))
    return df.join(broadcast_if_small(allowlist_df), column, "left_semi")
