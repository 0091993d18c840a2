"""Heavy-hitter detection for the routes with the most long trips, using fixed-size state."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbline.analysis.routes import ROUTE, routed_trips
from curbline.operators.rules import LONG, ReportRule
from curbline.streaming.base import MicroBatchJob


class HeavyRouteStream(MicroBatchJob):
    """Maintains a table of the routes that account for at least ``share`` of the trips matching the rule.

    Routes are hashed into ``shards``, and the only state is one frequent-items sketch per shard. Each task
    partially aggregates its own rows, so a hot route shuffles just one count per task. Sketches are sized
    to limit the count error to ``share / 8`` of the total. The reporting threshold is ``0.75 * share``,
    so every route at or above ``share`` is included and none below ``share / 2`` is.
    """

    output_mode = "complete"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: ReportRule = LONG,
        share: float = 0.002,
        shards: int = 16,
    ) -> None:
        super().__init__(spark, folder)
        self.rule = rule
        self.share = share
        self.shards = self.state_partitions = shards
        self.routes = self.table("routes", ROUTE)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # A sketch that tracks n items has a maximum error of 2.625 / n of the total.
        k = math.ceil(2 / self.share)
        max_tracked = math.ceil(8 * 2.625 / self.share)
        top_k = F.call_function(
            "approx_top_k", F.concat_ws(" ", *ROUTE), F.lit(k), F.lit(max_tracked)
        )
        shard = F.pmod(F.hash(*ROUTE), F.lit(self.shards)).alias("shard")
        return (
            routed_trips(stream_df, self.rule)
            .groupBy(shard)
            .agg(top_k.alias("top"), F.count("*").alias("trips"))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        zones = F.split("item", " ")
        heavy_hitters = (
            batch_df.withColumn(
                "total_trips", F.sum("trips").over(Window.partitionBy())
            )
            .select("total_trips", F.inline("top"))
            .filter(F.col("count") >= 0.75 * self.share * F.col("total_trips"))
            .select(
                *(
                    zones[index].cast("long").alias(name)
                    for index, name in enumerate(ROUTE)
                ),
                F.col("count").alias("estimated_trips"),
                "total_trips",
            )
        )
        self.routes.replace(batch_id, heavy_hitters)

    def result(self) -> DataFrame:
        return self.routes.read()
