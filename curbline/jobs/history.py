"""Trip version history with validity periods (SCD Type 2), used to reproduce point-in-time reports.

A trip takes effect when it is received. A correction takes effect when it is issued, or has no lower bound if its
issue time is null. Corrections in effect override the original trip, even if the trip arrives after them.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.functions import clock
from curbline.operators.corrections import UPSERT, get_valid_corrections
from curbline.operators.decode import TRIP_FIELDS
from curbline.operators.lookup import broadcast_if_small
from curbline.operators.rules import STANDARD_RULES, ReportRule
from curbline.operators.running import (
    compute_block_bounds,
    with_block,
    with_earlier_max,
    with_running_sum,
)
from curbline.sources.files import checkpoint
from curbline.sources.tables import write_table

# Sentinel for an unbounded start time, in epoch microseconds.
_MIN_TIME = -(2**62)


def _state(is_present: Column) -> Column:
    return F.struct(is_present.alias("present"), *TRIP_FIELDS).alias("state")


def _period_columns(version: Column, end: Column) -> list[Column | str]:
    start = F.nullif(F.col("at"), F.lit(_MIN_TIME))
    bounds = {"valid_from": start, "valid_to": end.cast("long")}
    utc_bounds = (
        clock.to_utc_clock(F.timestamp_micros(micros)).alias(name)
        for name, micros in bounds.items()
    )
    return [
        "seq",
        version.cast("int").alias("version"),
        *utc_bounds,
        *(f"state.{name}" for name in TRIP_FIELDS),
    ]


def _build_validity_periods(events: DataFrame) -> DataFrame:
    """Collapse consecutive trip states into validity periods, partitioning by time block to avoid skew on one trip."""
    bounds = compute_block_bounds(events, F.col("at"))
    lagged = with_earlier_max(
        with_block(events, "at", bounds),
        "earlier",
        F.struct("at", "state"),
        ["seq"],
        "at",
    )
    changes = checkpoint(
        lagged.filter(~F.col("earlier.state").eqNullSafe(F.col("state"))).drop(
            "earlier"
        )
    )
    is_present = F.col("state.present")
    versioned = with_running_sum(
        with_block(changes, "at", bounds),
        "version",
        is_present.cast("long"),
        ["seq"],
        "at",
    )
    descending = with_block(
        checkpoint(versioned).withColumn("ago", -F.col("at")),
        "ago",
        [-bound for bound in bounds],
    )
    periods = with_earlier_max(descending, "next_ago", F.col("ago"), ["seq"], "ago")
    return periods.filter(is_present).select(
        *_period_columns(F.col("version"), -F.col("next_ago"))
    )


def version_history(trips: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return one row per contiguous period in which a trip existed with the same five field values.

    ``valid_from`` is inclusive and ``valid_to`` exclusive, both in UTC and null if unbounded. ``version`` starts at 1
    for each trip. Uncorrected trips are not shuffled as long as the corrected keys are few enough to broadcast.
    """
    issued_at = F.coalesce(F.unix_micros("issued_at"), F.lit(_MIN_TIME)).alias("at")
    state = F.max_by(_state(F.col("change_kind") == UPSERT), "correction_id").alias(
        "state"
    )
    changes = checkpoint(
        get_valid_corrections(corrections).groupBy("seq", issued_at).agg(state)
    )
    override_times = checkpoint(
        changes.groupBy("seq").agg(F.min("at").alias("overridden_at"))
    )
    originals = trips.select(
        "seq", F.unix_micros("received_at").alias("at"), _state(F.lit(True))
    )
    originals = originals.join(broadcast_if_small(override_times), "seq", "left")
    events = changes.unionByName(
        originals.filter(F.col("at") < F.col("overridden_at")).drop("overridden_at")
    )
    uncorrected = originals.filter(F.col("overridden_at").isNull()).select(
        *_period_columns(F.lit(1), F.lit(None))
    )
    return uncorrected.unionByName(_build_validity_periods(checkpoint(events)))


def write_history(trips: DataFrame, corrections: DataFrame, path: str) -> DataFrame:
    """Overwrite the history table at ``path`` and return it."""
    return write_table(version_history(trips, corrections), path)


def trips_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return a snapshot of the trips as of a UTC timestamp."""
    ts = clock.wall_clock(as_of)
    started = F.col("valid_from").isNull() | (F.col("valid_from") <= ts)
    return history.filter(
        started & (F.col("valid_to").isNull() | (F.col("valid_to") > ts))
    ).select("seq", *TRIP_FIELDS)


def reports_as_of(
    history: DataFrame, as_of: datetime, rules: Sequence[ReportRule] = STANDARD_RULES
) -> dict[str, DataFrame]:
    """Return each report as of a UTC timestamp, keyed by rule name."""
    return {
        rule.name: rule.table(rule.summarise(trips_as_of(history, as_of)))
        for rule in rules
    }
