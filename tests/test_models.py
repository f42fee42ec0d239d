"""Tests for model accuracy on held-out data and agreement with reference computations."""

from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barolake.functions.clock import timestamp_literal
from barolake.models import faults, next_hour, outliers, profiles
from barolake.plans import models, sql
from barolake.plans.defaults import AS_OF, TEST_FROM
from barolake.sources.snapshot import SENSOR_READINGS
from barolake.sources.tables import Lake
from tests.builders import (
    frame,
    make_message,
    reading,
    make_kafka_record,
    write_snapshot,
)
from tests.compare import (
    assert_same_rows,
    collect_dicts,
    connect_duckdb,
    collect_tuples,
)

HOUR = timedelta(hours=1)


def mean_absolute_error(df, prediction_col, actual_col):
    return df.agg(F.avg(F.abs(F.col(prediction_col) - F.col(actual_col)))).first()[0]


def run_duckdb_query(data_dir, query):
    return collect_tuples(connect_duckdb(data_dir).sql(query).to_arrow_table())


HOURLY_MEANS_SQL = f"(SELECT chip_id, {sql.HOUR} AS h, avg(temp_c) AS c FROM {sql.PLAUSIBLE} GROUP BY ALL)"


def test_next_hour_model_beats_naive_baseline_and_is_saved(spark, lake, medium_dir):
    forecasts = models.temperature_forecast(spark, medium_dir, lake.base)
    query = f"""
        SELECT chip_id, now.h, now.c, past.c FROM {HOURLY_MEANS_SQL} now JOIN {HOURLY_MEANS_SQL} past USING (chip_id)
        WHERE now.h = past.h + INTERVAL 1 HOUR AND now.h >= {sql.TEST_FROM}"""
    assert_same_rows(forecasts.drop("predicted_c"), run_duckdb_query(medium_dir, query))

    (metrics,) = collect_dicts(
        spark.read.parquet((lake.folder / "next_hour_errors").uri)
    )
    assert (
        metrics["test_rows"] >= 500 and metrics["model_rmse"] < metrics["baseline_rmse"]
    )
    assert set(next_hour.NextHourModel.load(lake).weights) == set(next_hour.FEATURES)


def test_next_hour_features_do_not_leak_target_or_future_data(spark, small_dir):
    readings = SENSOR_READINGS.read(spark, small_dir)
    target_hour = timestamp_literal(TEST_FROM + 5 * HOUR)
    doubled_temps = F.when(
        F.col("event_timestamp") >= target_hour,
        F.transform("temperature", lambda c: c * 2),
    )
    perturbed = readings.withColumn(
        "temperature", F.coalesce(doubled_temps, "temperature")
    )
    original_features, perturbed_features = (
        collect_tuples(
            examples.filter(F.col("hour_start") == target_hour).drop("actual_c")
        )
        for examples in map(next_hour.forecast_examples, (readings, perturbed))
    )
    assert original_features
    assert_same_rows(perturbed_features, original_features)


def test_forecast_falls_back_to_previous_hour_without_training_data(spark, tmp_path):
    rows = [reading(TEST_FROM + n * HOUR / 2, 20.0 + n) for n in range(4)]
    forecasts = models.temperature_forecast(
        spark, write_snapshot(tmp_path, sensor_readings=rows)
    )
    assert collect_tuples(forecasts) == [("a", TEST_FROM + HOUR, 22.5, 20.5, 20.5)]


def test_day_ahead_forecast_beats_mean_baseline_and_meets_interval_coverage(
    spark, medium_dir
):
    forecast = models.day_ahead_forecast(spark, medium_dir)
    query = f"""
        SELECT chip_id, avg(c), 24 FROM {HOURLY_MEANS_SQL} WHERE h < {sql.TEST_FROM}
        GROUP BY 1 HAVING count(*) >= 48"""
    assert_same_rows(
        forecast.groupBy("chip_id", "baseline_c").count(),
        run_duckdb_query(medium_dir, query),
    )
    baseline_mae = mean_absolute_error(forecast, "baseline_c", "actual_c")
    assert (
        mean_absolute_error(forecast, "predicted_c", "actual_c") <= 0.9 * baseline_mae
    )
    in_interval = F.col("actual_c").between(F.col("lower_c"), F.col("upper_c"))
    assert 0.6 <= forecast.agg(F.avg(in_interval.cast("int"))).first()[0] <= 0.95
    assert forecast.filter("predicted_c NOT BETWEEN lower_c AND upper_c").isEmpty()


def test_stream_scoring_covers_all_valid_readings_and_beats_mean_baseline(
    spark, medium_dir
):
    scored = models.stream_forecast_scoring(spark, medium_dir)
    query = f"""
        SELECT {sql.RECORD}, chip_id, event_timestamp, temp_c,
            coalesce(c, (SELECT avg(temp_c) FROM {sql.PLAUSIBLE}))
        FROM {sql.TOPIC_READINGS}
        LEFT JOIN (SELECT chip_id, avg(temp_c) AS c FROM {sql.PLAUSIBLE} GROUP BY 1) USING (chip_id)
        WHERE {sql.IS_IDENTIFIED} AND {sql.IS_PLAUSIBLE}"""
    assert_same_rows(scored.drop("expected_c"), run_duckdb_query(medium_dir, query))
    baseline_mae = mean_absolute_error(scored, "baseline_c", "temp_c")
    assert mean_absolute_error(scored, "expected_c", "temp_c") <= 0.9 * baseline_mae


def test_stream_scoring_predicts_null_without_training_data(spark, tmp_path):
    data_dir = write_snapshot(
        tmp_path, topic_messages=[make_kafka_record(0, make_message())]
    )
    scored = models.stream_forecast_scoring(spark, data_dir)
    assert collect_tuples(scored.select("temp_c", "baseline_c", "expected_c")) == [
        (20.0, None, None)
    ]


def test_model_version_is_promoted_only_if_error_improves(spark, tmp_path):
    # Day two is an outlier: the version trained on it does worse, until normal days outweigh it.
    daily_temps = (20.0, 26.0, 21.0, 21.0)
    rows = [reading(AS_OF + (n - 96) * HOUR, daily_temps[n // 24]) for n in range(96)]
    registry = models.stream_model_refresh(
        spark, write_snapshot(tmp_path, sensor_readings=rows)
    )
    assert_same_rows(
        registry,
        [
            (1, 24, 24, 6.0, None, None, True),
            (2, 48, 24, 2.0, 1, 1.0, False),
            (3, 72, 24, 0.0, 1, 1.0, True),
        ],
    )


def test_outlier_scores_match_numpy_reference(awkward_spark, tmp_path, small_dir):
    columns = ", ".join(("chip_id", "event_timestamp", *outliers.FEATURES))
    rows = run_duckdb_query(
        small_dir,
        f"SELECT {columns} FROM {sql.apply_rules(sql.with_previous_reading(sql.PLAUSIBLE))}",
    )
    features = np.array([row[2:] for row in rows])
    centred = features - features.mean(axis=0)
    covariance = np.cov(features.T, bias=True)
    scores = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1).tolist()
    expected = [
        (*row[:4], score)
        for row, score in zip(rows, scores, strict=True)
        if score > 18.47
    ]

    assert expected
    lake = Lake(awkward_spark, str(tmp_path))
    assert_same_rows(
        models.multivariate_outlier_scores(lake.spark, small_dir, lake.base), expected
    )
    assert np.allclose(outliers.FeatureDistribution.load(lake).covariance, covariance)


def test_constant_feature_yields_no_outliers(spark):
    rows = [reading(n, 20.0 + n % 3) for n in range(50)] + [reading(50, 90.0)]
    features = outliers.build_outlier_features(frame(spark, rows))
    assert outliers.FeatureDistribution.fit(features).outliers(features).isEmpty()


def test_clusters_are_compact_and_report_distance_to_centroid(spark, lake, medium_dir):
    assignments = collect_dicts(
        models.daily_profile_clusters(spark, medium_dir, lake.base)
    )
    query = f"""
        WITH zoned AS MATERIALIZED (
            SELECT * FROM {sql.PLAUSIBLE} WHERE timezone IN (SELECT name FROM pg_timezone_names()))
        SELECT chip_id, list(c ORDER BY h) FROM (
            SELECT chip_id, hour(event_timestamp AT TIME ZONE timezone) AS h, avg(temp_c) AS c
            FROM zoned GROUP BY ALL)
        GROUP BY 1 HAVING count(*) = 24"""
    hourly_means = dict(run_duckdb_query(medium_dir, query))
    assert sorted(row["chip_id"] for row in assignments) == sorted(hourly_means)

    vectors = np.array([hourly_means[row["chip_id"]] for row in assignments])
    vectors -= vectors.mean(axis=1, keepdims=True)
    labels = np.array([row["cluster"] for row in assignments])
    distances = np.linalg.norm(
        vectors - [vectors[labels == n].mean(axis=0) for n in labels], axis=1
    )
    assert [row["distance"] for row in assignments] == pytest.approx(
        distances, abs=1e-9
    )
    assert [row["amplitude"] for row in assignments] == pytest.approx(
        np.ptp(vectors, axis=1)
    )
    assert (distances**2).sum() <= 0.7 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    assert spark.read.parquet((lake.folder / "cluster_profiles").uri).count() == len(
        set(labels)
    )

    shuffled = profiles.build_daily_profiles(
        SENSOR_READINGS.read(spark, medium_dir).repartition(5)
    )
    reassigned = profiles.assign_clusters(shuffled).select("chip_id", "cluster")
    assert_same_rows(
        reassigned, [(row["chip_id"], row["cluster"]) for row in assignments]
    )


def test_fault_classifier_meets_auc_threshold_without_label_leakage(
    spark, lake, tmp_path, medium_dir
):
    scored = models.fault_classifier(spark, medium_dir, lake.base)
    labels, probabilities = map(
        np.array, zip(*collect_tuples(scored.select("is_fault", "fault_probability")))
    )
    positives = probabilities[labels][:, None]
    negatives = probabilities[~labels]
    assert np.mean((positives > negatives) + 0.5 * (positives == negatives)) >= 0.75

    features = faults.compute_hourly_features(SENSOR_READINGS.read(spark, medium_dir))
    test_features = features.join(scored, list(faults.HOUR_KEY), "left_semi")
    reloaded_scores = faults.FaultClassifier.load(lake).predict(test_features)
    assert_same_rows(
        reloaded_scores.select(scored.drop("is_fault").columns), scored.drop("is_fault")
    )

    readings, reviews = (
        pq.read_table(f"{medium_dir}/{name}.parquet").to_pylist()[::-1]
        for name in ("sensor_readings", "fault_reviews")
    )
    for review in reviews:
        if review["hour_start"] >= TEST_FROM and review["is_fault"] is not None:
            review["is_fault"] = not review["is_fault"]
    flipped_dir = write_snapshot(
        tmp_path / "flipped", sensor_readings=readings, fault_reviews=reviews
    )
    rescored = models.fault_classifier(spark, flipped_dir)
    assert_same_rows(rescored.drop("is_fault"), scored.drop("is_fault"))
