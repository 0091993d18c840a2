"""Report rules: the trip filters, windowing and output format of each report."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.functions import clock
from curbline.operators.decode import malformed
from curbline.operators.windows import WINDOW_KEYS, WindowReport, trip_measures

# Required fields. A trip missing any of them is excluded from every report.
CORE_FIELDS = ("vendor_id", "pickup_ts", "dropoff_ts")


def is_complete() -> Column:
    """Return whether a trip has a vendor, a pickup time and a dropoff time."""
    return ~malformed(CORE_FIELDS)


def filter_complete_trips(trips: DataFrame) -> DataFrame:
    """Return the trips that have a vendor, a pickup time and a dropoff time."""
    return trips.filter(is_complete())


def has_passengers(at_least: int) -> Column:
    """Return whether a trip carried at least the given number of passengers."""
    return F.col("passenger_count") >= at_least


def has_rate(code: int) -> Column:
    """Return whether a trip has the given rate code."""
    return F.col("rate_code") == code


def lasts(minutes: int) -> Column:
    """Return whether a trip's wall-clock duration is at least ``minutes``. There is no upper bound."""
    return clock.wall_duration() >= minutes * clock.MINUTE


@dataclass(frozen=True)
class ReportRule:
    """Configuration for a per-vendor windowed report. Setting a filter to ``None`` disables it.

    Attributes:
        name: Identifies the report in file names and in results that cover several reports.
        window_minutes: Window length. Windows align to the UTC epoch, not to local midnight.
        min_passengers: Minimum passenger count for a trip to be included.
        rate_code: Rate code required for a trip to be included.
        min_minutes: Minimum wall-clock duration for a trip to be included.
        min_trips: Minimum number of included trips for a window to be reported.
        columns: The columns of the CSV report, in order.
        zone: Time zone of the taxi meters.
    """

    name: str
    window_minutes: int
    min_passengers: int | None = None
    rate_code: int | None = None
    min_minutes: int | None = None
    min_trips: int | None = None
    columns: tuple[str, ...] = (
        "vendor_id",
        "trip_count",
        "passengers",
        "first_pickup",
        "last_dropoff",
    )
    zone: str = clock.FLEET_ZONE

    @property
    def window_length(self) -> int:
        """The window length in microseconds."""
        return self.window_minutes * clock.MINUTE

    @property
    def tested_fields(self) -> set[str]:
        """The fields referenced by the enabled trip filters."""
        filter_values = {
            "passenger_count": self.min_passengers,
            "rate_code": self.rate_code,
            "pickup_ts": self.min_minutes,
            "dropoff_ts": self.min_minutes,
        }
        return {name for name, value in filter_values.items() if value is not None}

    @property
    def fields(self) -> set[str]:
        """All fields that the report reads."""
        agg_fields = {"passenger_count"} if "passengers" in self.columns else set()
        return self.tested_fields | set(CORE_FIELDS) | agg_fields

    def passes(self) -> Column:
        """Return whether a trip passes all enabled filters. A null value fails its filter."""
        checks = (
            (has_passengers, self.min_passengers),
            (has_rate, self.rate_code),
            (lasts, self.min_minutes),
        )
        return reduce(
            operator.and_,
            (check(value) for check, value in checks if value is not None),
            F.lit(True),
        )

    def keeps(self) -> Column:
        """Return whether a trip is complete and passes the report's filters."""
        return is_complete() & self.passes()

    def is_stopped(self) -> Column:
        """Return whether a decoded line aborts a strict run.

        It does if a filter field is invalid, or if it passes the filters but another report field is invalid.
        """
        return malformed(self.tested_fields) | (self.passes() & malformed(self.fields))

    def is_reported(self) -> Column:
        """Return whether an aggregated window meets the ``min_trips`` threshold."""
        return (
            F.lit(True)
            if self.min_trips is None
            else F.col("trip_count") >= self.min_trips
        )

    def window_start(self) -> Column:
        """Return the start instant of the window containing a trip's pickup."""
        return clock.window_start(
            clock.to_instant("pickup_ts", self.zone), self.window_length
        )

    def window_end(self) -> Column:
        """Return the end instant of the window beginning at ``window_start``."""
        return clock.shift("window_start", self.window_length)

    def with_windows(self, trips: DataFrame) -> DataFrame:
        """Add ``event_time`` (the pickup instant) and the corresponding ``window_start``."""
        return trips.withColumn(
            "event_time", clock.to_instant("pickup_ts", self.zone)
        ).withColumn(
            "window_start", clock.window_start("event_time", self.window_length)
        )

    def kept(self, trips: DataFrame) -> DataFrame:
        """Return the trips included in the report, with ``event_time`` and ``window_start``."""
        return self.with_windows(trips.filter(self.keeps()))

    def definition(self, order: Column | str = "seq") -> WindowReport:
        """Build the equivalent ``WindowReport``, using ``order`` to determine the first and last trips."""
        return WindowReport(
            keys=["vendor_id"],
            length=timedelta(minutes=self.window_minutes),
            aggregates=trip_measures(order),
            keep=self.keeps(),
            having=self.is_reported(),
            zone=self.zone,
        )

    def summarise(self, trips: DataFrame, order: Column | str = "seq") -> DataFrame:
        """Return a mergeable trip summary per vendor and window, including windows below ``min_trips``."""
        return self.definition(order).summarise(trips)

    def table(self, summary: DataFrame, *extra_cols: Column | str) -> DataFrame:
        """Return the reported windows as typed columns, with ``window_start`` in UTC."""
        reported_df = summary.filter(self.is_reported()).withColumn(
            "trip_date", F.to_date("first_pickup")
        )
        value_cols = [name for name in self.columns if name not in WINDOW_KEYS]
        return clock.timestamps_to_utc(
            reported_df.select(*WINDOW_KEYS, *value_cols, *extra_cols)
        )

    def printed(self, summary: DataFrame) -> DataFrame:
        """Format the reported windows for CSV output."""
        formatted_cols = {
            "trip_date": clock.format_date("first_pickup"),
            "first_pickup": clock.format_time("first_pickup"),
            "last_dropoff": clock.format_time("last_dropoff"),
        }
        return (
            summary.filter(self.is_reported())
            .withColumns(formatted_cols)
            .select(*self.columns)
        )

    def printed_schema(self, vendor_type: str = "int") -> str:
        """Return the DDL schema for reading the CSV report. Vendor IDs in text files are 32-bit."""
        numeric_types = {
            "vendor_id": vendor_type,
            "trip_count": "bigint",
            "passengers": "bigint",
        }
        return ", ".join(
            f"{name} {numeric_types.get(name, 'string')}" for name in self.columns
        )


# The two standard reports. Rate code 2 is the airport flat rate; there is no location filter.
AIRPORT = ReportRule(
    name="airport",
    window_minutes=60,
    min_passengers=2,
    rate_code=2,
    columns=("vendor_id", "first_pickup", "last_dropoff", "passengers"),
)
LONG = ReportRule(
    name="long",
    window_minutes=180,
    min_minutes=20,
    min_trips=5,
    columns=("vendor_id", "trip_date", "trip_count", "first_pickup", "last_dropoff"),
)
STANDARD_RULES = (AIRPORT, LONG)


def any_of(conditions: Sequence[Column]) -> Column:
    """Return whether at least one of the conditions is true."""
    return reduce(operator.or_, conditions, F.lit(False))


def check_unique_names(rules: Sequence[ReportRule]) -> None:
    """Raise ``ValueError`` if ``rules`` is empty or contains duplicate names."""
    names = [rule.name for rule in rules]
    if not names or len(set(names)) < len(names):
        raise ValueError(
            f"one or more rules with different names are needed, not {names}"
        )


def match_rules(trips: DataFrame, rules: Sequence[ReportRule]) -> DataFrame:
    """Return one row per trip and matching rule, using a single scan.

    Adds the rule's name as ``job``, its ``min_trips``, and ``event_time``, ``window_start`` and
    ``window_end``. All rules must use the same time zone.
    """
    check_unique_names(rules)
    zone = rules[0].zone
    if any(rule.zone != zone for rule in rules):
        raise ValueError("rules that share a scan of trips must share their zone")
    matches = [
        F.when(
            rule.passes(),
            F.struct(
                F.lit(rule.name).alias("job"),
                F.lit(rule.min_trips).cast("int").alias("min_trips"),
                F.lit(rule.window_length).cast("long").alias("_length"),
            ),
        )
        for rule in rules
    ]
    return (
        filter_complete_trips(trips)
        .filter(any_of([rule.passes() for rule in rules]))
        .withColumn("event_time", clock.to_instant("pickup_ts", zone))
        .select("*", F.inline(F.array(*matches)))
        .filter(F.col("job").isNotNull())
        .withColumn("window_start", clock.window_start("event_time", F.col("_length")))
        .withColumn("window_end", clock.shift("window_start", F.col("_length")))
        .drop("_length")
    )
