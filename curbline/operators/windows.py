"""Keyed aggregations over event-time windows, for both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.functions import clock

WINDOW_KEYS = ("vendor_id", "window_start")
SUMMARY_COLUMNS = (
    "trip_count",
    "passengers",
    "first_arrival",
    "first_pickup",
    "last_arrival",
    "last_dropoff",
)


@dataclass(frozen=True)
class WindowReport:
    """A windowed report definition: input filter, grouping, aggregates and post-aggregation filter.

    Attributes:
        keys: Grouping columns that, together with the window, identify a report row.
        length: Window length. Windows are end-exclusive and align to the UTC epoch.
        aggregates: Aggregate expression for each output column.
        keep: Row filter, applied first.
        derive: Columns to compute on the filtered rows, for use in keys and aggregates.
        having: Filter on the aggregated rows.
        slide: Interval between window starts, for sliding windows.
        time_column: The wall-clock column used as event time. Rows where it is null are dropped.
        zone: Time zone of ``time_column``.
    """

    keys: Sequence[str]
    length: timedelta
    aggregates: Mapping[str, Column]
    keep: Column | None = None
    derive: Mapping[str, Column] = field(default_factory=dict)
    having: Column | None = None
    slide: timedelta | None = None
    time_column: str = "pickup_ts"
    zone: str = clock.FLEET_ZONE

    def __post_init__(self) -> None:
        if self.length <= timedelta(0):
            raise ValueError(f"a window must have a positive length, not {self.length}")

    def events(self, df: DataFrame) -> DataFrame:
        """Filter the input and add the derived columns and ``event_time``."""
        filtered_df = df if self.keep is None else df.filter(self.keep)
        return (
            filtered_df.withColumns(dict(self.derive))
            .filter(F.col(self.time_column).isNotNull())
            .withColumn("event_time", clock.to_instant(self.time_column, self.zone))
        )

    def aggregate(self, events: DataFrame, has_watermark: bool = False) -> DataFrame:
        """Aggregate to one row per key and ``window_start`` (an instant), without applying ``having``."""
        agg_exprs = [expr.alias(name) for name, expr in self.aggregates.items()]
        if self.slide is None and not has_watermark:
            # A plain timestamp key hashes faster than the struct returned by Spark's window().
            start = clock.window_start("event_time", clock.micros(self.length))
            return events.groupBy(*self.keys, start.alias("window_start")).agg(
                *agg_exprs
            )
        slide = clock.interval(self.slide or self.length)
        return (
            events.groupBy(
                *self.keys, F.window("event_time", clock.interval(self.length), slide)
            )
            .agg(*agg_exprs)
            .select(
                *self.keys,
                F.col("window.start").alias("window_start"),
                *self.aggregates,
            )
        )

    def summarise(self, df: DataFrame, delay: timedelta | None = None) -> DataFrame:
        """Aggregate every non-empty window, including those that ``having`` would filter out.

        On a stream, ``delay`` sets a watermark that only rows passing the filter advance. A window closes
        once the event time has passed its end by ``delay``, after which late rows for it are dropped.
        """
        events = self.events(df)
        if delay is None:
            return self.aggregate(events)
        return self.aggregate(
            events.withWatermark("event_time", clock.interval(delay)), True
        )

    def shown(self, summary: DataFrame) -> DataFrame:
        """Return the summary rows that pass ``having``."""
        return summary if self.having is None else summary.filter(self.having)

    def run(self, df: DataFrame, delay: timedelta | None = None) -> DataFrame:
        """Compute the report on a batch or streaming DataFrame, converting its instants to UTC."""
        return clock.timestamps_to_utc(self.shown(self.summarise(df, delay)))


def trip_measures(order: Column | str = "seq") -> dict[str, Column]:
    """Return the trip summary aggregates. First and last are determined by ``order``, the unique arrival key.

    The summary keeps the arrival keys of its first and last trip so that it can be merged with
    other summaries. Spark prunes the aggregates that a query does not use.
    """
    return {
        "trip_count": F.count("*"),
        "passengers": F.sum(F.coalesce("passenger_count", F.lit(0))),
        "first_arrival": F.min(order),
        "first_pickup": F.min_by("pickup_ts", order),
        "last_arrival": F.max(order),
        "last_dropoff": F.max_by("dropoff_ts", order),
    }


def summarise_trips(
    trips: DataFrame,
    keys: Sequence[str] = WINDOW_KEYS,
    order: Column | str = "seq",
    **extra_aggs: Column,
) -> DataFrame:
    """Compute the trip summary and any extra aggregates. ``trips`` must already contain the key columns."""
    aggregates = trip_measures(order) | extra_aggs
    return trips.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )


def merge_summaries(summaries: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Merge partial summaries of disjoint sets of trips. Equivalent to aggregating all the trips in one pass."""
    aggregates = {
        "trip_count": F.sum("trip_count"),
        "passengers": F.sum("passengers"),
        "first_arrival": F.min("first_arrival"),
        "first_pickup": F.min_by("first_pickup", "first_arrival"),
        "last_arrival": F.max("last_arrival"),
        "last_dropoff": F.max_by("last_dropoff", "last_arrival"),
    } | extra_aggs
    return summaries.groupBy(*WINDOW_KEYS).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
