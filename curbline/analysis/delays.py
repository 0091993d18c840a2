"""Attribute each window's long trips to either long routes or delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbline.analysis.durations import positive_durations
from curbline.analysis.routes import ROUTE
from curbline.functions import clock
from curbline.operators.lookup import broadcast_if_small
from curbline.operators.rules import LONG, ReportRule
from curbline.operators.windows import WINDOW_KEYS
from curbline.sources.files import checkpoint


def median_route_durations(trips: DataFrame) -> DataFrame:
    """Return each route's exact median positive duration as ``usual_seconds``, using the lower median for even counts.

    The median is computed from a histogram, so a busy route needs one row per distinct duration rather than per trip.
    """
    histogram = (
        positive_durations(trips)
        .dropna(subset=list(ROUTE))
        .groupBy(*ROUTE, "seconds")
        .count()
    )
    route_window = Window.partitionBy(*ROUTE)
    at_or_above_median = 2 * F.sum("count").over(
        route_window.orderBy("seconds")
    ) >= F.sum("count").over(route_window)
    upper_half = histogram.withColumn("reaches_middle", at_or_above_median).filter(
        "reaches_middle"
    )
    return upper_half.groupBy(*ROUTE).agg(F.min("seconds").alias("usual_seconds"))


def route_delays(trips: DataFrame, rule: ReportRule = LONG) -> DataFrame:
    """Count each reported window's trips by category: on a typically long route, delayed, or missing a route.

    ``excess_seconds`` sums the difference from the route median over trips with a route, and may be negative.
    """
    route_medians = broadcast_if_small(checkpoint(median_route_durations(trips)))
    per_route = (
        rule.kept(positive_durations(trips))
        .groupBy(*WINDOW_KEYS, *ROUTE)
        .agg(F.count("*").alias("trips"), F.sum("seconds").alias("seconds"))
    )
    min_seconds = (rule.min_minutes or 0) * clock.MINUTE // clock.SECOND
    categories = {
        "trip_count": F.lit(True),
        "usually_long_trips": F.col("usual_seconds") >= min_seconds,
        "delayed_trips": F.col("usual_seconds") < min_seconds,
        "unrouted_trips": F.col("usual_seconds").isNull(),
    }
    excess = F.coalesce(
        F.col("seconds") - F.col("trips") * F.col("usual_seconds"), F.lit(0)
    )
    per_window = (
        per_route.join(route_medians, list(ROUTE), "left")
        .groupBy(*WINDOW_KEYS)
        .agg(
            *(
                F.sum(F.when(condition, F.col("trips")).otherwise(0)).alias(name)
                for name, condition in categories.items()
            ),
            F.sum(excess).alias("excess_seconds"),
        )
    )
    return clock.timestamps_to_utc(per_window.filter(rule.is_reported()))
