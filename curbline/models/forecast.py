"""Seasonal forecast of the airport report's hourly passenger total across all vendors.

Each hour's forecast is the historical mean for that local hour of day, multiplied by a weekday factor.
Using local time keeps the daily seasonality aligned across DST transitions. Outliers are capped
first so that a one-off spike does not recur in every day of the forecast.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.functions import clock
from curbline.operators.rules import AIRPORT, ReportRule
from curbline.sources.files import checkpoint
from curbline.sources.tables import filter_by_pickup_date

# Hourly totals are capped at this multiple of the 90th percentile of hours with passengers.
OUTLIER_FACTOR = 4


def compute_hourly_totals(
    trips: DataFrame, start: datetime, hours: int, rule: ReportRule = AIRPORT
) -> DataFrame:
    """Sum ``passengers`` per UTC hour for ``hours`` hours from ``start``, filling gaps with zero."""
    hour_start = clock.shift(clock.instant(start), F.col("id") * clock.HOUR)
    calendar = trips.sparkSession.range(hours).select(hour_start.alias("window_start"))
    # Pad the date filter by a day on each side, which covers any UTC offset.
    scan_start = start - timedelta(days=1)
    scan_end = start + timedelta(days=1, hours=hours)
    totals = (
        rule.kept(filter_by_pickup_date(trips, scan_start.date(), scan_end.date()))
        .groupBy(clock.window_start("event_time", clock.HOUR).alias("window_start"))
        .agg(F.sum("passenger_count").alias("passengers"))
    )
    local_ts = clock.to_utc_clock(F.from_utc_timestamp("window_start", rule.zone))
    return (
        calendar.join(totals, "window_start", "left")
        .fillna({"passengers": 0})
        .withColumns(
            {
                "day": F.to_date(local_ts),
                "hour": F.hour(local_ts),
                "weekday": F.weekday(F.to_date(local_ts)),
            }
        )
    )


def _cap_outliers(history: DataFrame) -> DataFrame:
    (p90,) = (
        history.filter(F.col("passengers") > 0)
        .agg(F.percentile("passengers", 0.9))
        .first()
    )
    return history.withColumn(
        "passengers", F.least("passengers", F.lit(OUTLIER_FACTOR * (p90 or 0.0)))
    )


def _estimate_weekday_factors(history: DataFrame, hourly_means: DataFrame) -> DataFrame:
    """Estimate each weekday's factor relative to the hourly means, shrunk toward one according to the uncertainty.

    Shrinkage uses the James-Stein weight: the squared deviation expected from sampling noise, as a fraction
    of the observed squared deviation.
    """
    daily_totals = (
        history.join(hourly_means, "hour")
        .groupBy("day", "weekday")
        .agg(
            F.sum("passengers").alias("passengers"),
            F.sum("hour_mean").alias("expected"),
        )
        .withColumn("level", F.try_divide("passengers", "expected"))
    )
    weekday_stats = daily_totals.groupBy("weekday").agg(
        (F.try_divide(F.sum("passengers"), F.sum("expected")) - 1).alias("deviation"),
        F.try_divide(F.var_samp("level"), F.count("level")).alias("noise"),
    )
    signal_weight = F.greatest(
        1 - F.try_divide(F.avg("noise"), F.avg(F.col("deviation") ** 2)), F.lit(0.0)
    )
    return (
        weekday_stats.agg(
            signal_weight.alias("trust"),
            F.collect_list(F.struct("weekday", "deviation")).alias("week"),
        )
        .select("trust", F.inline("week"))
        .select("weekday", (1 + F.col("trust") * F.col("deviation")).alias("factor"))
    )


def forecast_passengers(
    trips: DataFrame,
    train_start: datetime,
    train_end: datetime,
    hours: int,
    rule: ReportRule = AIRPORT,
) -> DataFrame:
    """Return the hourly ``forecast`` and ``actual`` totals for ``hours`` hours after the UTC training period."""
    train_hours = (train_end - train_start) // timedelta(hours=1)
    totals = checkpoint(
        compute_hourly_totals(trips, train_start, train_hours + hours, rule)
    )
    is_history = F.col("window_start") < clock.instant(train_end)
    history = _cap_outliers(totals.filter(is_history))
    hourly_means = history.groupBy("hour").agg(F.avg("passengers").alias("hour_mean"))
    forecast = F.coalesce("hour_mean", F.lit(0.0)) * F.coalesce("factor", F.lit(1.0))
    return clock.timestamps_to_utc(
        totals.filter(~is_history)
        .join(hourly_means, "hour", "left")
        .join(_estimate_weekday_factors(history, hourly_means), "weekday", "left")
        .select(
            "window_start",
            F.col("passengers").alias("actual"),
            forecast.alias("forecast"),
        )
    )
