"""Trip duration statistics: quantiles and an upper outlier threshold per vendor."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Callable
from functools import reduce
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.functions import clock
from curbline.operators.lookup import broadcast_if_small
from curbline.operators.rules import filter_complete_trips
from curbline.sources.files import checkpoint

PERCENTILES = (50, 90, 99)

# The relative rank error of an approximate quantile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_000

# Durations up to this many seconds each get their own histogram band. Longer ones share bands of 0.07% width,
# which caps a vendor at about 155,000 bands regardless of trip count or outliers.
EXACT_SECONDS = 2**17
BANDS_PER_DOUBLING = 1_024

CLIPPING_SCHEMA = "vendor_id long, trips long, kept_trips long, limit_seconds long, mean_seconds double, rounds int, done boolean"


def positive_durations(trips: DataFrame) -> DataFrame:
    """Return complete trips lasting at least one second, with their wall-clock duration in whole ``seconds``."""
    seconds = clock.truncate(clock.wall_duration(), clock.SECOND)
    return (
        filter_complete_trips(trips)
        .withColumn("seconds", seconds)
        .where(F.col("seconds") > 0)
    )


def monthly_quantiles(trips: DataFrame) -> DataFrame:
    """Compute approximate duration quantiles per vendor and local month. Each is an observed duration."""
    quantiles = F.percentile_approx(
        "seconds", [percent / 100 for percent in PERCENTILES], RANK_ACCURACY
    )
    return (
        positive_durations(trips)
        .groupBy(
            "vendor_id", F.trunc(F.to_date("pickup_ts"), "month").alias("month_start")
        )
        .agg(
            F.count("*").alias("trips"),
            *(
                quantiles[index].alias(f"p{percent}_seconds")
                for index, percent in enumerate(PERCENTILES)
            ),
        )
    )


def _aggregate_bands(histogram: DataFrame, exact_seconds: int) -> DataFrame:
    """Compute the exact count, sum and sum of squares per vendor and duration band."""
    seconds = F.col("seconds")
    log_band = exact_seconds + F.floor(F.log2(seconds) * BANDS_PER_DOUBLING)
    weighted_seconds = seconds.cast("decimal(38,0)") * F.col("frequency")
    return histogram.groupBy(
        "vendor_id",
        "trips",
        "rounds",
        F.when(seconds <= exact_seconds, seconds).otherwise(log_band).alias("band"),
    ).agg(
        F.min(seconds).alias("least"),
        F.max(seconds).alias("greatest"),
        F.sum("frequency").alias("size"),
        F.sum(weighted_seconds).alias("total"),
        F.sum(weighted_seconds * seconds).alias("squares"),
    )


def _make_clip_function(num_stddevs: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build the per-vendor sigma-clipping function as a closure, so executors need not import this package."""

    def clip(bands: pd.DataFrame) -> pd.DataFrame:
        bands = bands.sort_values("least")
        band_mins = bands["least"].tolist()
        band_maxes = bands["greatest"].tolist()
        counts, sums, sq_sums = (
            list(accumulate(map(int, bands[name])))
            for name in ("size", "total", "squares")
        )
        last_band = len(bands) - 1
        rounds = int(bands["rounds"].iloc[0])
        resume_threshold = None
        while resume_threshold is None:
            # Use integer arithmetic throughout: a duration exactly at the threshold must be kept.
            scaled_margin = math.isqrt(
                num_stddevs**2
                * (counts[last_band] * sq_sums[last_band] - sums[last_band] ** 2)
            )
            threshold = (sums[last_band] + scaled_margin) // counts[last_band]
            if band_maxes[last_band] <= threshold:
                break
            rounds += 1
            last_band = bisect_right(band_mins, threshold) - 1
            if band_maxes[last_band] > threshold:
                resume_threshold = threshold
        row = {
            "vendor_id": bands["vendor_id"].iloc[0],
            "trips": int(bands["trips"].iloc[0]) or counts[-1],
            "kept_trips": counts[last_band],
            "limit_seconds": (
                band_maxes[last_band] if resume_threshold is None else resume_threshold
            ),
            "mean_seconds": sums[last_band] / counts[last_band],
            "rounds": rounds,
            "done": resume_threshold is None,
        }
        return pd.DataFrame([row])

    return clip


def clip_durations(
    trips: DataFrame, num_stddevs: int = 3, exact_seconds: int = EXACT_SECONDS
) -> DataFrame:
    """Sigma-clip per vendor: drop durations above the mean plus ``num_stddevs`` standard deviations until convergence.

    Spark aggregates each vendor into a bounded number of bands, which a single task clips iteratively.
    If the threshold falls inside a band of several durations, that vendor gets another pass in which Spark
    applies the threshold to the individual durations. The result is exact and usually takes one pass.
    """
    histogram = (
        positive_durations(trips)
        .groupBy("vendor_id", "seconds")
        .agg(F.count("*").alias("frequency"))
    )
    histogram = checkpoint(histogram)
    # A vendor's first pass counts its trips; later passes carry forward that count and the number of rounds.
    remaining = histogram.withColumns({"trips": F.lit(0), "rounds": F.lit(0)})
    converged = []
    while True:
        bands_by_vendor = _aggregate_bands(remaining, exact_seconds).groupBy(
            "vendor_id"
        )
        clipped = checkpoint(
            bands_by_vendor.applyInPandas(
                _make_clip_function(num_stddevs), CLIPPING_SCHEMA
            )
        )
        converged.append(clipped.where("done").drop("done"))
        pending = clipped.where(~F.col("done")).select(
            "vendor_id", "trips", "rounds", "limit_seconds"
        )
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, converged)
        remaining = histogram.join(broadcast_if_small(pending), "vendor_id").where(
            "seconds <= limit_seconds"
        )
