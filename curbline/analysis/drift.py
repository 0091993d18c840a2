"""Weekly data drift in each vendor's trips, measured against the preceding weeks.

If a vendor changes how it encodes rates, passengers or times, both reports change silently.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbline.functions import clock

BASELINE_WEEKS = 4
DURATION_STEP = 5 * clock.MINUTE

_KEYS = ("vendor_id", "week_start", "feature")


def report_features() -> dict[str, Column]:
    """Return the features the reports filter on: rate code, passenger count and floor-binned wall-clock duration."""
    duration = clock.floor_to(clock.wall_duration(), DURATION_STEP)
    return {
        "rate_code": F.col("rate_code"),
        "passenger_count": F.col("passenger_count"),
        "duration": duration,
    }


def weekly_counts(
    trips: DataFrame, features: Mapping[str, Column] | None = None
) -> DataFrame:
    """Count the ``trips`` for each ``value`` of each integer ``feature``, per vendor and week received.

    ``week_start`` is a Monday in UTC. Null counts as its own value, trips are not deduplicated, and trips without
    a vendor are excluded. Counts from multiple batches can be appended to one table and compared from there.
    """
    day = clock.utc_date("received_at")
    feature_structs = (
        F.struct(F.lit(name).alias("feature"), value.cast("long").alias("value"))
        for name, value in (features or report_features()).items()
    )
    observations = trips.filter(F.col("vendor_id").isNotNull()).select(
        "vendor_id",
        F.date_sub(day, F.weekday(day)).alias("week_start"),
        F.inline(F.array(*feature_structs)),
    )
    return observations.groupBy(*_KEYS, "value").agg(F.count("*").alias("trips"))


def compare_to_baseline(
    counts: DataFrame, baseline_weeks: int = BASELINE_WEEKS
) -> DataFrame:
    """Return each value's ``in_week`` and ``in_baseline`` counts, plus both totals, for every week with trips.

    The baseline is the vendor's preceding calendar weeks, including empty ones. This shows which values drifted.
    """
    if baseline_weeks < 1:
        raise ValueError("the baseline needs at least one week")
    week_offset = F.col("age")
    week_window = Window.partitionBy(*_KEYS)
    exploded = counts.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(baseline_weeks)))
    )
    # The rows are pre-aggregated. Repartition once so the sums, totals and distances share a single shuffle.
    shifted = exploded.withColumn(
        "week_start", F.date_add("week_start", 7 * week_offset)
    ).repartition(*_KEYS)
    periods = {"in_week": week_offset == 0, "in_baseline": week_offset > 0}
    comparison = shifted.groupBy(*_KEYS, "value").agg(
        *(
            F.sum(F.when(condition, F.col("trips")).otherwise(0)).alias(name)
            for name, condition in periods.items()
        )
    )
    totals = {
        "trips": F.sum("in_week").over(week_window),
        "baseline_trips": F.sum("in_baseline").over(week_window),
    }
    return comparison.withColumns(totals).filter(F.col("trips") > 0)


def weekly_drift(counts: DataFrame, baseline_weeks: int = BASELINE_WEEKS) -> DataFrame:
    """Compute the total variation ``distance`` from the baseline per vendor, week and feature of :func:`weekly_counts`.

    This is the fraction of the week's trips, from 0 to 1, that would have to change value to match the baseline.
    ``unseen_trips`` counts trips whose value is absent from the baseline. Both are null if the baseline is empty.
    """
    # A common denominator keeps the sum exact, so the result does not depend on row order.
    week_total, baseline_total = (
        F.col(name).cast("decimal(38, 0)") for name in ("trips", "baseline_trips")
    )
    abs_diff_sum = F.sum(
        F.abs(F.col("in_week") * baseline_total - F.col("in_baseline") * week_total)
    )
    unseen_count = F.sum(
        F.when(F.col("in_baseline") == 0, F.col("in_week")).otherwise(0)
    )
    return (
        compare_to_baseline(counts, baseline_weeks)
        .groupBy(*_KEYS, "trips", "baseline_trips")
        .agg(
            F.try_divide(
                abs_diff_sum.cast("double"),
                (2 * week_total * baseline_total).cast("double"),
            ).alias("distance"),
            F.when(baseline_total > 0, unseen_count).alias("unseen_trips"),
        )
    )
