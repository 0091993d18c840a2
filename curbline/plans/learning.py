"""Machine learning queries. Models are trained on historical trips, and predictions are out of sample."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.functions import clock
from curbline.models.classifiers import (
    estimate_airport_rate,
    predict_long_trips,
    train_long_trip_model,
)
from curbline.models.day_clusters import cluster_days
from curbline.models.forecast import forecast_passengers
from curbline.operators.rules import AIRPORT, LONG, filter_complete_trips, has_rate
from curbline.plans.common import split_by_received_at, trip_records
from curbline.sources.files import new_work_folder

# All timestamps are UTC. The classifiers are trained on trips received before TRAINING_CUTOFF.
TRAINING_CUTOFF = datetime(2020, 2, 17)
FORECAST_HISTORY = (datetime(2019, 10, 29), datetime(2020, 3, 1))
FORECAST_HOURS = 14 * 24


def long_trip_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holdout trip's probability of being long, as predicted at pickup, with its actual label."""
    training_trips, holdout_trips = split_by_received_at(
        trip_records(spark, data_dir), TRAINING_CUTOFF
    )
    model_path = new_work_folder(spark, "long-trip-model")
    train_long_trip_model(training_trips, model_path)
    predictions = predict_long_trips(filter_complete_trips(holdout_trips), model_path)
    return predictions.select("seq", LONG.passes().alias("is_long"), "probability")


def airport_rate_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the airport-rate probability for trips with no rate code and, for validation, holdout trips."""
    trips = trip_records(spark, data_dir)
    training_trips, _ = split_by_received_at(trips, TRAINING_CUTOFF)
    is_rate_missing = F.col("rate_code").isNull()
    trips_to_score = trips.filter(
        is_rate_missing | (F.col("received_at") >= clock.instant(TRAINING_CUTOFF))
    )
    return estimate_airport_rate(training_trips, trips_to_score).select(
        "seq",
        F.when(is_rate_missing, "missing").otherwise("holdout").alias("subset"),
        has_rate(AIRPORT.rate_code).alias("is_airport_rate"),
        "probability",
    )


def vendor_day_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vendor-days into four clusters by the time-of-day distribution of their long trips."""
    return cluster_days(
        trip_records(spark, data_dir), new_work_folder(spark, "day-centres")
    )


def airport_passenger_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a two-week forecast of hourly airport passengers alongside the actual counts."""
    return forecast_passengers(
        trip_records(spark, data_dir), *FORECAST_HISTORY, FORECAST_HOURS
    )
