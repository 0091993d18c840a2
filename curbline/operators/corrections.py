"""Apply vendor corrections and cancellations to trips.

A correction identifies a trip by its ``seq``. An ``upsert`` overwrites the trip's five fields, nulls
included, or inserts the trip; a ``void`` deletes it. When a trip has several corrections, the latest
``issued_at`` takes precedence (nulls sort first), with ties broken by the highest ``correction_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.operators.decode import TRIP_FIELDS
from curbline.operators.lookup import full_join
from curbline.sources.files import checkpoint

UPSERT = "upsert"
VOID = "void"

# Metadata that a corrected table stores for the latest correction applied to each trip.
MESSAGE_COLUMNS = ("change_kind", "issued_at", "correction_id")


def is_valid_correction() -> Column:
    """Return whether a correction has a non-null ``seq`` and a supported ``change_kind``."""
    return F.col("seq").isNotNull() & F.coalesce(
        F.col("change_kind").isin(UPSERT, VOID), F.lit(False)
    )


def get_rejected_corrections(corrections: DataFrame) -> DataFrame:
    """Return the invalid corrections with their rejection ``reason``."""
    reason = F.when(F.col("seq").isNull(), "no_trip").otherwise("unknown_kind")
    return corrections.filter(~is_valid_correction()).withColumn("reason", reason)


def get_valid_corrections(corrections: DataFrame) -> DataFrame:
    """Return valid corrections without their notes. Voids get null trip fields, so no report counts them."""
    trip_cols = (
        F.when(F.col("change_kind") == UPSERT, F.col(name)).alias(name)
        for name in TRIP_FIELDS
    )
    return corrections.filter(is_valid_correction()).select(
        "seq", *trip_cols, *MESSAGE_COLUMNS
    )


def precedence(prefix: str = "") -> Column:
    """Return the sort key for a trip's versions. The original has no correction metadata and sorts first."""
    return F.struct(f"{prefix}issued_at", f"{prefix}correction_id")


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the version with the highest precedence for each ``seq``."""
    payload = F.struct(*(name for name in versions.columns if name != "seq"))
    return (
        versions.groupBy("seq")
        .agg(F.max_by(payload, precedence()).alias("_best"))
        .select("seq", "_best.*")
    )


def apply_corrections(trips: DataFrame, corrections: DataFrame) -> DataFrame:
    """Merge corrections into a trips table, or into an earlier result of this function.

    The result stores each trip's latest correction metadata and keeps cancelled trips as tombstones,
    so duplicate or stale corrections are no-ops regardless of arrival order. Use ``get_current_trips``
    to read the active trips. Other trip columns are preserved, and are null for inserted trips.
    """
    latest_df = get_latest_versions(get_valid_corrections(corrections))
    if "delivered" not in trips.columns:
        null_metadata = {
            name: F.lit(None).cast(latest_df.schema[name].dataType)
            for name in MESSAGE_COLUMNS
        }
        trips = trips.withColumns(null_metadata | {"delivered": F.lit(True)})

    # Both sides have one row per seq, so the join cannot be skewed.
    update_cols = (*TRIP_FIELDS, *MESSAGE_COLUMNS)
    joined_df = full_join(
        trips,
        checkpoint(latest_df.select("seq", F.struct(*update_cols).alias("newest"))),
        "seq",
    )
    should_apply = F.isnull("delivered") | (
        F.isnotnull("newest") & (precedence("newest.") > precedence())
    )
    merged_cols = (
        F.when(should_apply, F.col("newest")[name]).otherwise(F.col(name)).alias(name)
        for name in update_cols
    )
    other_cols = (
        name for name in trips.columns if name not in ("seq", *update_cols, "delivered")
    )
    return joined_df.select(
        "seq",
        *merged_cols,
        *other_cols,
        F.coalesce("delivered", F.lit(False)).alias("delivered"),
    )


def get_current_trips(corrected_df: DataFrame) -> DataFrame:
    """Return the active trips of a corrected table, with their ``origin``: original, updated or inserted."""
    origin = (
        F.when(F.col("change_kind").isNull(), "original")
        .when(F.col("delivered"), "updated")
        .otherwise("inserted")
    )
    active_df = corrected_df.filter(~F.col("change_kind").eqNullSafe(VOID))
    return active_df.withColumn("origin", origin).drop(*MESSAGE_COLUMNS, "delivered")
