"""Evaluate models on holdout trips and check that they handle edge-case and empty training data."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from curbline.models.classifiers import (
    TripClassifier,
    estimate_airport_rate,
    predict_long_trips,
    train_long_trip_model,
)
from curbline.models.day_clusters import cluster_days, build_day_profiles
from curbline.models.forecast import forecast_passengers
from curbline.plans import learning
from curbline.plans.common import split_by_received_at, trip_records
from curbline.plans.common_sql import RECORDS_CTES
from tests.support import (
    get_physical_plan,
    collect_sorted_rows,
    fetch_sql_rows,
    make_trip,
    make_trips_df,
)

HISTORY_FILTER = "received_at < '2020-02-17'"


def assert_prediction_quality(labels, probability, base_rate, least_auc, most_error):
    labels = labels.astype(int)
    ranks = probability.rank()
    positives = labels.sum()
    negatives = (1 - labels).sum()
    assert len(labels) >= 2000
    assert (ranks[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    ) >= least_auc
    assert ((probability - labels) ** 2).mean() <= most_error * (
        (base_rate - labels) ** 2
    ).mean()


def test_long_trip_classifier_meets_quality_thresholds(spark, sample_dir):
    scored = learning.long_trip_classifier(spark, sample_dir).toPandas()
    label_sql = "duration >= 1200000000"
    ((base_rate,),) = fetch_sql_rows(
        sample_dir,
        f"WITH {RECORDS_CTES} SELECT avg(({label_sql})::INT) FROM trips WHERE {HISTORY_FILTER}",
    )
    expected = fetch_sql_rows(
        sample_dir,
        f"WITH {RECORDS_CTES} SELECT seq, {label_sql} FROM trips WHERE NOT {HISTORY_FILTER}",
    )
    assert sorted(zip(scored.seq, scored.is_long)) == sorted(expected)
    assert_prediction_quality(
        scored.is_long, scored.probability, base_rate, least_auc=0.9, most_error=0.6
    )


def test_saved_model_uses_only_pickup_time_features(spark, tmp_path, odd_dir):
    train_df, holdout_df = split_by_received_at(
        trip_records(spark, odd_dir), learning.TRAINING_CUTOFF
    )
    train_long_trip_model(train_df, str(tmp_path))
    features_df = holdout_df.select(
        "seq", "pickup_ts", "rate_code", "pickup_zone_id", "dropoff_zone_id"
    )
    scores = collect_sorted_rows(
        predict_long_trips(features_df, str(tmp_path)), "seq", "probability"
    )
    assert scores == collect_sorted_rows(
        predict_long_trips(holdout_df, str(tmp_path)), "seq", "probability"
    )
    assert len(scores) == holdout_df.count() and all(
        0 < probability < 1 for _, probability in scores
    )


@pytest.mark.parametrize(
    "minutes, side",
    [([], 0), ([30] * 20, 1), ([5] * 20, -1)],
    ids=["none", "long", "short"],
)
def test_trains_on_empty_or_single_class_data(spark, tmp_path, minutes, side):
    train_long_trip_model(
        make_trips_df(
            spark, [make_trip(0, "2019-06-01 10:00", duration) for duration in minutes]
        ),
        str(tmp_path),
    )
    scored_df = predict_long_trips(
        make_trips_df(spark, [make_trip(1, "2019-06-03 10:00")]), str(tmp_path)
    )
    ((probability,),) = collect_sorted_rows(scored_df, "probability")
    assert np.sign(round(probability - 0.5, 3)) == side


def test_airport_rate_imputation_meets_quality_thresholds(spark, sample_dir):
    scored = learning.airport_rate_imputation(spark, sample_dir).toPandas()
    sql = f"""
        WITH {RECORDS_CTES} SELECT seq, if(rate_code IS NULL, 'missing', 'holdout'), rate_code = 2
        FROM records WHERE rate_code IS NULL OR NOT {HISTORY_FILTER}
    """
    assert set(zip(scored.seq, scored.subset, scored.is_airport_rate)) == set(
        fetch_sql_rows(sample_dir, sql)
    )
    assert scored.seq.is_unique and scored.probability.between(0, 1).all()
    base_rate_sql = f"WITH {RECORDS_CTES} SELECT avg((rate_code = 2)::INT) FROM records WHERE {HISTORY_FILTER}"
    ((base_rate,),) = fetch_sql_rows(sample_dir, base_rate_sql)
    holdout = scored[scored.subset == "holdout"]
    assert_prediction_quality(
        holdout.is_airport_rate,
        holdout.probability,
        base_rate,
        least_auc=0.99,
        most_error=0.1,
    )


def test_edge_case_trips_are_scored_without_leaking_holdout_rate_codes(spark, odd_dir):
    train_df, holdout_df = split_by_received_at(
        trip_records(spark, odd_dir), learning.TRAINING_CUTOFF
    )
    flipped_df = holdout_df.withColumn(
        "rate_code", F.when(F.col("rate_code") == 2, 1).otherwise(2)
    )
    scores_by_seq = estimate_airport_rate(
        train_df, holdout_df.unionByName(flipped_df)
    ).groupBy("seq")
    score_stats = collect_sorted_rows(
        scores_by_seq.agg(
            F.count("probability"), F.min("probability"), F.max("probability")
        )
    )
    assert len(score_stats) == holdout_df.count() > 0
    assert all(
        score_count == 2 and 0 < min_score == max_score < 1
        for _, score_count, min_score, max_score in score_stats
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_days_are_assigned_to_nearest_centroid(request, spark, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    records_df = trip_records(spark, data_dir)
    days_df = cluster_days(records_df, str(tmp_path)).join(
        build_day_profiles(records_df), ["vendor_id", "pickup_date", "long_trips"]
    )
    sql = f"WITH {RECORDS_CTES} SELECT vendor_id, pickup_ts::DATE, count(*) AS n FROM long GROUP BY 1, 2 HAVING n >= 5"
    assert collect_sorted_rows(
        days_df, "vendor_id", "pickup_date", "long_trips"
    ) == sorted(fetch_sql_rows(data_dir, sql))

    labels, profiles = map(
        np.array, zip(*collect_sorted_rows(days_df, "cluster_id", "profile"))
    )
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert (
        distances.min(axis=1).sum()
        <= 0.75 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )
    saved_centroids = collect_sorted_rows(
        spark.read.parquet(str(tmp_path)), "cluster_id", "centre"
    )
    assert np.allclose([centroid for _, centroid in saved_centroids], centroids)


@pytest.mark.parametrize(
    "hours",
    [[], [1, 1, 1], [1, 4, 4], [1] * 25 + [4, 7, 10]],
    ids=["none", "one", "two", "four"],
)
def test_few_distinct_profiles_each_get_a_cluster(spark, tmp_path, hours):
    records = [
        make_trip(0, f"2019-06-{day:02} {hour:02}:00")
        for day, hour in enumerate(hours, 1)
        for _ in range(5)
    ]
    days_df = cluster_days(make_trips_df(spark, records), str(tmp_path))
    labels = [
        label for _, label in collect_sorted_rows(days_df, "pickup_date", "cluster_id")
    ]
    assert len(labels) == len(hours)
    assert len(set(zip(hours, labels))) == len(set(hours)) == len(set(labels))


def test_forecast_is_no_worse_than_hourly_mean_baseline(spark, sample_dir):
    sql = f"WITH {RECORDS_CTES} SELECT window_start, sum(passenger_count)::DOUBLE FROM airport GROUP BY 1"
    hours = pd.date_range("2019-10-29", "2020-03-14 23:00", freq="h")
    totals = pd.Series(dict(fetch_sql_rows(sample_dir, sql))).reindex(hours).fillna(0)
    history = totals[:"2020-02-29"]
    holdout = totals["2020-03-01":]
    result = (
        learning.airport_passenger_forecast(spark, sample_dir)
        .toPandas()
        .sort_values("window_start")
    )
    assert list(zip(result.window_start, result.actual)) == list(holdout.items())
    baseline = history.groupby(history.index.hour).mean()[holdout.index.hour].to_numpy()
    assert result.forecast.min() >= 0
    assert ((result.forecast - result.actual) ** 2).sum() <= (
        (baseline - holdout.to_numpy()) ** 2
    ).sum()


def test_forecast_uses_local_time_and_ignores_outliers_and_future_data(spark):
    start = datetime(2020, 2, 8)
    end = datetime(2020, 3, 7)
    noon_trips = [
        make_trip(0, str(start + timedelta(days=day, hours=12))) for day in range(28)
    ]
    outlier_trip = make_trip(0, "2020-02-20 03:00", passengers=10**6)
    future_trip = make_trip(0, "2020-03-09 12:00", passengers=50)
    forecast_df = forecast_passengers(
        make_trips_df(spark, [*noon_trips, outlier_trip, future_trip]),
        start,
        end,
        hours=72,
    )
    peaks = collect_sorted_rows(
        forecast_df.where("forecast > 1"),
        F.day("window_start"),
        F.hour("window_start"),
        "actual",
        "forecast",
    )
    assert [row[:3] for row in peaks] == [(7, 17, 0), (8, 16, 0), (9, 16, 50)]
    assert [row[3] for row in peaks] == pytest.approx([2, 2, 2], rel=0.1)


def test_forecast_is_zero_for_empty_history(spark, empty_dir):
    assert (
        collect_sorted_rows(
            learning.airport_passenger_forecast(spark, empty_dir), "actual", "forecast"
        )
        == [(0, 0.0)] * 336
    )


def test_feature_hashing_gives_every_value_a_weight_in_fixed_size_model(spark):
    model = TripClassifier({"fare": "id"}, slots=4)
    weights_df = model.fit(
        spark.range(1000), F.xxhash64(F.col("id").cast("string")) % 4 == 0
    )
    scored_df = model.score(spark.range(1000), weights_df)
    assert weights_df.count() == 5 and "NestedLoop" not in get_physical_plan(scored_df)
    assert scored_df.where("probability BETWEEN 0.1 AND 0.9").isEmpty()
