"""Jobs that train a model on a snapshot, save it, and return its predictions or scores."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barolake.functions.clock import DAY, timestamp_literal
from barolake.models import (
    chip_norms,
    daily_cycle,
    drift,
    faults,
    next_hour,
    outliers,
    profiles,
)
from barolake.operators.decode import to_bronze
from barolake.operators.readings import select_climate_columns
from barolake.operators.tuning import get_hourly_verdicts
from barolake.plans import sql
from barolake.plans.defaults import AS_OF, TEST_FROM, TOPIC_NAME
from barolake.plans.detection import READING
from barolake.sources.replay import split_at_times, replay
from barolake.sources.scratch import materialize
from barolake.sources.snapshot import FAULT_REVIEWS, SENSOR_READINGS, TOPIC_MESSAGES
from barolake.sources.tables import Lake
from barolake.streaming import forecasts
from barolake.streaming.sinks import AVAILABLE_NOW
from barolake.streaming.supervision import finish


def temperature_forecast(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    test_from: datetime = TEST_FROM,
) -> DataFrame:
    """Train a model of a chip's next hourly mean, and return forecasts from ``test_from`` on."""
    lake = Lake.at(spark, base)
    examples = materialize(
        next_hour.forecast_examples(SENSOR_READINGS.read(spark, data_dir))
    )
    train, test = _split_by_time(examples, "hour_start", test_from)
    model = next_hour.NextHourModel.fit(train)
    model.save(lake)
    predictions = model.predict(test)
    lake.save("next_hour_errors", next_hour.compute_forecast_rmse(predictions))
    return predictions


def day_ahead_forecast(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    test_from: datetime = TEST_FROM,
) -> DataFrame:
    """Save and return each chip's 24-hour forecast from ``test_from``, with an 80% interval."""
    chip_hours = materialize(
        daily_cycle.aggregate_chip_hours(SENSOR_READINGS.read(spark, data_dir))
    )
    forecast = daily_cycle.forecast_day_ahead(chip_hours, test_from)
    return Lake.at(spark, base).save("day_ahead_forecast", forecast).read()


def stream_forecast_scoring(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Fit each chip's daily cycle on silver, and add the expected value to streamed readings."""
    lake = Lake.at(spark, base)
    chip_hours = daily_cycle.aggregate_chip_hours(SENSOR_READINGS.read(spark, data_dir))
    forecasts.model_table(lake).replace(daily_cycle.fit_cycles(chip_hours))
    messages = to_bronze(TOPIC_MESSAGES.read_stream(spark, data_dir), TOPIC_NAME)
    finish(forecasts.start_scoring(messages, lake, AVAILABLE_NOW))
    return forecasts.scored_table(lake).read()


def stream_model_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Replay silver with a batch for each of its last three days, and return the model registry.

    Each batch trains a challenger on all earlier batches. The challenger is promoted only if it
    forecasts the current batch better than the champion does.
    """
    lake = Lake.scratch(spark)
    batch_boundaries = [as_of - days_ago * DAY for days_ago in (3, 2, 1)]
    for readings in replay(
        select_climate_columns(SENSOR_READINGS.read(spark, data_dir)),
        split_at_times(batch_boundaries),
    ):
        finish(forecasts.start_model_refresh(readings, lake, AVAILABLE_NOW))
    return forecasts.registry_table(lake).read()


def chip_trends(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Fit each chip's 30-day linear trend in temperature and pressure to detect sensor drift."""
    return chip_norms.fit_chip_trends(SENSOR_READINGS.read(spark, data_dir), as_of)


CHIP_TRENDS_SQL = f"""
SELECT chip_id, count(*) AS readings, regr_slope(temp_c, days) AS c_per_day,
    regr_slope(pressure, days) AS hpa_per_day, regr_intercept(temp_c, days) AS fitted_c
FROM (SELECT *, {sql.micros_between(sql.AS_OF, "event_timestamp")} / 86400e6 AS days FROM {sql.PLAUSIBLE})
WHERE days >= -30 AND days < 0
GROUP BY chip_id
HAVING count(DISTINCT event_timestamp) >= 2
"""


def learned_chip_limits(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    test_from: datetime = TEST_FROM,
) -> DataFrame:
    """Learn and save per-chip threshold bands, and compare alert counts with the fixed bands."""
    train, test = _split_by_time(
        SENSOR_READINGS.read(spark, data_dir), "event_timestamp", test_from
    )
    lake = Lake.at(spark, base)
    bands_table = lake.save("learned_bands", chip_norms.learn_bands(train))
    return chip_norms.compare_bands(bands_table.read(), test)


LEARNED_CHIP_LIMITS_SQL = f"""
WITH readings AS (
    SELECT *, event_timestamp >= {sql.TEST_FROM} AS is_test,
        if(is_test, NULL, temp_c) AS c, if(is_test, NULL, pressure) AS p
    FROM {sql.PLAUSIBLE}),
bands AS (
    SELECT chip_id, count(c) AS train_rows, count(*) - count(c) AS test_rows,
        if(train_rows >= 100, {sql.percentile("c", 1)}, 18) AS temp_min,
        if(train_rows >= 100, {sql.percentile("c", 99)}, 23) AS temp_max,
        if(train_rows >= 100, {sql.percentile("p", 1)}, 1005) AS pressure_min,
        if(train_rows >= 100, {sql.percentile("p", 99)}, 1018) AS pressure_max
    FROM readings GROUP BY chip_id)
SELECT bands.*,
    count(*) FILTER (is_test AND (temp_c NOT BETWEEN temp_min AND temp_max
        OR pressure NOT BETWEEN pressure_min AND pressure_max)) AS learned_alerts,
    count(*) FILTER (is_test AND {sql.IS_OUT_OF_BAND}) AS default_alerts
FROM bands JOIN readings USING (chip_id)
GROUP BY ALL
"""


def multivariate_outlier_scores(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Fit and save the joint distribution of four features, and return the scored outliers."""
    features = materialize(
        outliers.build_outlier_features(SENSOR_READINGS.read(spark, data_dir))
    )
    model = outliers.FeatureDistribution.fit(features)
    model.save(Lake.at(spark, base))
    return model.outliers(features).select(*READING, "score")


def daily_profile_clusters(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Cluster the chips by their daily temperature cycle, and save the cluster centroids."""
    assignments = profiles.assign_clusters(
        materialize(
            profiles.build_daily_profiles(SENSOR_READINGS.read(spark, data_dir))
        )
    )
    lake = Lake.at(spark, base)
    centroids_table = lake.save(
        "cluster_profiles", profiles.cluster_profiles(assignments)
    )
    return profiles.describe_cluster_members(assignments, centroids_table.read())


def fault_classifier(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    test_from: datetime = TEST_FROM,
) -> DataFrame:
    """Train on the reviewed hours before ``test_from``, and score the remaining reviewed hours.

    ``fault_probability`` separates hardware faults from benign changes such as an open window.
    """
    lake = Lake.at(spark, base)
    features = faults.compute_hourly_features(SENSOR_READINGS.read(spark, data_dir))
    labels = get_hourly_verdicts(FAULT_REVIEWS.read(spark, data_dir))
    examples = materialize(features.join(labels, list(faults.HOUR_KEY)))
    train, test = _split_by_time(examples, "hour_start", test_from)
    model = faults.FaultClassifier.fit(train)
    model.save(lake)
    predictions = model.predict(test)
    lake.save("fault_classifier_quality", faults.evaluate_classifier(predictions))
    return predictions.select(
        *faults.HOUR_KEY, "readings", "is_fault", "fault_probability"
    )


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure day-over-day temperature distribution drift per country, as a signal to retrain."""
    return drift.compute_distribution_drift(SENSOR_READINGS.read(spark, data_dir))


DISTRIBUTION_DRIFT_SQL = f"""
WITH days AS MATERIALIZED (
    SELECT country, {sql.DATE} AS event_date, list(temp_c) AS temps
    FROM {sql.PLAUSIBLE} GROUP BY ALL),
steps AS (
    SELECT now.country, now.event_date, now.temps AS own, past.temps AS previous,
        unnest(list_distinct(now.temps || past.temps)) AS step
    FROM days now JOIN days past
        ON now.country IS NOT DISTINCT FROM past.country AND now.event_date = past.event_date + 1)
SELECT country, event_date, len(own) AS readings, len(previous) AS previous_readings,
    max(abs(len([b FOR b IN own IF b <= step]) / len(own)
        - len([b FOR b IN previous IF b <= step]) / len(previous))) AS ks_distance
FROM steps
GROUP BY 1, 2, 3, 4
"""


def _split_by_time(
    rows: DataFrame, time: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    return rows.filter(F.col(time) < timestamp_literal(cutoff)), rows.filter(
        F.col(time) >= timestamp_literal(cutoff)
    )
