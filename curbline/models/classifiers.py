"""Binary trip classifiers using logistic regression on hashed categorical features.

A model is a plain table with one ``weight`` per ``term``, such as ``pickup_zone#4711``: a feature name
and the hash bucket of its value. Feature hashing bounds the model size regardless of cardinality, without
dropping any values. A model can be stored, read and compared like any other table, and scoring takes a few
broadcast joins that stay within whole-stage codegen. Unseen terms have zero weight,
so every trip gets a score.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.operators.lookup import broadcast_if_small
from curbline.operators.rules import AIRPORT, LONG, filter_complete_trips, has_rate
from curbline.session import cached
from curbline.sources.tables import read_with_schema, write_table

WEIGHTS_SCHEMA = "term string, weight double"
INTERCEPT = "intercept"

SLOTS_PER_FEATURE = 2**19


@dataclass(frozen=True)
class TripClassifier:
    """A classifier defined by categorical features (SQL expressions over trip columns) and hyperparameters.

    ``penalty`` is the L2 regularisation strength. It is divided by the trip count, so it weakens as the data grows.
    """

    features: Mapping[str, str]
    penalty: float = 1.0
    max_iterations: int = 30
    slots: int = SLOTS_PER_FEATURE

    def _term(self, feature: str, value: Column) -> Column:
        return F.concat_ws(
            "#",
            F.lit(feature),
            F.pmod(F.xxhash64(value.cast("string")), F.lit(self.slots)),
        )

    def fit(self, trips: DataFrame, label: Column) -> DataFrame:
        """Fit the weights for ``label``, first aggregating trips with the same features and label into one row."""
        spark = trips.sparkSession
        feature_cols = [F.expr(sql).alias(name) for name, sql in self.features.items()]
        counts = trips.groupBy(
            *feature_cols, label.cast("double").alias("label")
        ).count()
        # Add one pseudo-observation with null features per class, so the fit is defined on empty or single-class data.
        prior = spark.range(2, numPartitions=1).selectExpr(
            "double(id) AS label", "1 AS count"
        )
        terms = F.array(
            *(self._term(name, F.col(name)) for name in self.features)
        ).alias("terms")
        with cached(
            counts.unionByName(prior, allowMissingColumns=True).select(
                terms, "label", "count"
            )
        ) as train_df:
            (n_samples,) = train_df.agg(F.sum("count")).first()
            vocab_size = self.slots * len(self.features)
            encoder = CountVectorizer(
                inputCol="terms", outputCol="features", vocabSize=vocab_size
            ).fit(train_df)
            model = LogisticRegression(
                weightCol="count",
                regParam=self.penalty / n_samples,
                standardization=False,
                maxIter=self.max_iterations,
            ).fit(encoder.transform(train_df))
        weights = [model.intercept, *model.coefficients.toArray()]
        return spark.createDataFrame(
            pa.table({"term": [INTERCEPT, *encoder.vocabulary], "weight": weights})
        )

    def score(self, trips: DataFrame, weights: DataFrame) -> DataFrame:
        """Score each trip with ``weights``, adding a ``probability`` column."""
        model = broadcast_if_small(weights)
        (intercept,) = (
            weights.filter(F.col("term") == INTERCEPT).select("weight").first()
        )
        scored = trips.withColumn("_odds", F.lit(intercept))
        for term in (
            self._term(name, F.expr(sql)) for name, sql in self.features.items()
        ):
            scored = (
                scored.withColumn("term", term)
                .join(model, "term", "left")
                .withColumn("_odds", F.col("_odds") + F.coalesce("weight", F.lit(0.0)))
                .drop("term", "weight")
            )
        return scored.withColumn("probability", 1 / (1 + F.exp(-F.col("_odds")))).drop(
            "_odds"
        )


# Use only features known at pickup. Routes are undirected, as durations are similar in both directions.
LONG_TRIP_MODEL = TripClassifier(
    features={
        "route": "struct(least(pickup_zone_id, dropoff_zone_id), greatest(pickup_zone_id, dropoff_zone_id))",
        "pickup_zone": "pickup_zone_id",
        "dropoff_zone": "dropoff_zone_id",
        "rate": "rate_code",
        "hour": "hour(pickup_ts) + if(weekday(to_date(pickup_ts)) >= 5, 24, 0)",
    }
)

# The fare identifies a flat rate. Zones, distance and tolls act as proxies when the fare is missing.
AIRPORT_RATE_MODEL = TripClassifier(
    features={
        "fare": "abs(fare_amount)",
        "pickup_zone": "pickup_zone_id",
        "dropoff_zone": "dropoff_zone_id",
        "distance": "floor(log2(1 + abs(trip_distance)))",
        "tolls": "tolls_amount > 0",
    },
    max_iterations=15,
)


def train_long_trip_model(history: DataFrame, path: str) -> None:
    """Train the long-trip classifier and save it to ``path``, overwriting any existing model."""
    write_table(
        LONG_TRIP_MODEL.fit(filter_complete_trips(history), LONG.passes()), path
    )


def predict_long_trips(trips: DataFrame, path: str) -> DataFrame:
    """Add the ``probability`` that each trip will be long, using the saved model."""
    return LONG_TRIP_MODEL.score(
        trips, read_with_schema(trips.sparkSession, path, WEIGHTS_SCHEMA)
    )


def estimate_airport_rate(history: DataFrame, trips: DataFrame) -> DataFrame:
    """Add the ``probability`` of the airport rate, training on historical trips with a known rate code."""
    labelled = history.filter(F.col("rate_code").isNotNull())
    return AIRPORT_RATE_MODEL.score(
        trips, AIRPORT_RATE_MODEL.fit(labelled, has_rate(AIRPORT.rate_code))
    )
