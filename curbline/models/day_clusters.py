"""Cluster vendor-days by the time-of-day distribution of their long-trip pickups."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.operators.rules import LONG, ReportRule
from curbline.session import cached
from curbline.sources.files import checkpoint
from curbline.sources.tables import write_table

SLOT_HOURS = 3
SLOTS = 24 // SLOT_HOURS

# k-means finds a local optimum, so keep the best of several initialisations and try more if a cluster stays empty.
KMEANS_STARTS = 2
MAX_KMEANS_STARTS = 20


def build_day_profiles(trips: DataFrame, rule: ReportRule = LONG) -> DataFrame:
    """Compute the ``profile`` for each vendor and local date: the fraction of qualifying trips in each time slot.

    Vendor-days with fewer than ``rule.min_trips`` qualifying trips are dropped.
    """
    slot = F.floor(F.hour("pickup_ts") / SLOT_HOURS)
    slot_fractions = [
        F.count_if(F.col("slot") == index) / F.count("*") for index in range(SLOTS)
    ]
    return (
        trips.filter(rule.keeps())
        .withColumn("slot", slot)
        .groupBy("vendor_id", F.to_date("pickup_ts").alias("pickup_date"))
        .agg(
            F.count("*").alias("long_trips"), F.array(*slot_fractions).alias("profile")
        )
        .filter(F.col("long_trips") >= rule.min_trips)
    )


def _fit_best_kmeans(points: DataFrame, k: int) -> KMeansModel:
    """Run k-means to convergence on distinct, weighted points from several seeds, and return the best model."""
    models: list[KMeansModel] = []
    for seed in range(MAX_KMEANS_STARTS):
        init_mode = "k-means||" if seed < KMEANS_STARTS else "random"
        model = KMeans(
            k=k,
            weightCol="weight",
            predictionCol="cluster_id",
            initMode=init_mode,
            maxIter=300,
            tol=1e-9,
            seed=seed,
        ).fit(points)
        if len(model.clusterCenters()) == k and min(model.summary.clusterSizes) > 0:
            models.append(model)
        if models and seed + 1 >= KMEANS_STARTS:
            break
    return min(models or [model], key=lambda model: model.summary.trainingCost)


def cluster_days(
    trips: DataFrame, centres_path: str, num_clusters: int = 4, rule: ReportRule = LONG
) -> DataFrame:
    """Assign each vendor-day a ``cluster_id``, and write each cluster's size and centroid."""
    days = checkpoint(build_day_profiles(trips, rule)).withColumn(
        "features", array_to_vector("profile")
    )
    weighted_profiles = days.groupBy("profile").agg(
        F.count("*").cast("double").alias("weight")
    )
    with cached(
        weighted_profiles.withColumn("features", array_to_vector("profile"))
    ) as points:
        k = min(num_clusters, points.count())
        model = _fit_best_kmeans(points, k) if k > 1 else None
    assigned = (
        model.transform(days) if model else days.withColumn("cluster_id", F.lit(0))
    )
    centre = F.array(*(F.avg(F.col("profile")[index]) for index in range(SLOTS)))
    write_table(
        assigned.groupBy("cluster_id").agg(
            F.count("*").alias("days"), centre.alias("centre")
        ),
        centres_path,
    )
    return assigned.select("vendor_id", "pickup_date", "long_trips", "cluster_id")
