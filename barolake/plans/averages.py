"""Averages and rollups by time and location."""

from pyspark.sql import DataFrame, SparkSession

from barolake.operators import averages
from barolake.operators.readings import CHIP_KEY
from barolake.plans import sql
from barolake.schemas import GOLD, STRING
from barolake.sources.snapshot import SENSOR_READINGS
from barolake.sources.tables import Lake, by_column


def window_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet-wide average Celsius, Fahrenheit, altitude and pressure per five-minute window."""
    return averages.window_averages(SENSOR_READINGS.read(spark, data_dir)).select(
        *GOLD.names
    )


WINDOW_AVERAGES_SQL = f"""
SELECT {sql.WINDOW} AS window_start, {sql.WINDOW} + INTERVAL 5 MINUTES AS window_end, {sql.MEANS}
FROM {sql.READINGS}
WHERE event_timestamp IS NOT NULL
GROUP BY ALL
"""


def chip_window_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute averages per chip."""
    return averages.window_averages(
        SENSOR_READINGS.read(spark, data_dir), keys=CHIP_KEY
    )


CHIP_WINDOW_AVERAGES_SQL = f"""
SELECT chip_id, {sql.WINDOW} AS window_start, {sql.WINDOW} + INTERVAL 5 MINUTES AS window_end,
    count(*) AS readings, {sql.MEANS}
FROM {sql.READINGS}
WHERE event_timestamp IS NOT NULL
GROUP BY ALL
"""


def clean_window_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet-wide five-minute averages excluding anomalies, and count the excluded readings."""
    return averages.compute_clean_window_averages(SENSOR_READINGS.read(spark, data_dir))


CLEAN_WINDOW_AVERAGES_SQL = f"""
SELECT {sql.WINDOW} AS window_start, count(*) AS readings,
    {sql.count_if("is_anomaly")} AS anomalies,
    avg(temp_c) FILTER (NOT is_anomaly) AS avg_c,
    avg({sql.finite("temp_f")}) FILTER (NOT is_anomaly) AS avg_f,
    avg({sql.finite("altitude")}) FILTER (NOT is_anomaly) AS avg_altitude,
    avg(pressure) FILTER (NOT is_anomaly) AS avg_pressure
FROM (
    SELECT *, abs({sql.fill_zero("temp_c - prev_temp_c")}) > 3
        OR abs({sql.fill_zero("pressure - prev_pressure")}) > 15 OR {sql.IS_OUT_OF_BAND} AS is_anomaly
    FROM {sql.WITH_PREVIOUS})
WHERE event_timestamp IS NOT NULL
GROUP BY ALL
"""


def time_rollups(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Write five-minute, hourly and daily rollups per chip, for charting at each granularity."""
    rollups = averages.roll_up_by_time(SENSOR_READINGS.read(spark, data_dir))
    table = Lake.at(spark, base).table(
        "time_rollups", rollups.schema, by_column("grain", STRING)
    )
    table.replace(rollups, regroup=False)
    return table.read()


TIME_ROLLUPS_SQL = " UNION ALL ".join(f"""
SELECT chip_id, '{grain}' AS grain,
    time_bucket(INTERVAL {minutes} MINUTES, event_timestamp) AS bucket_start,
    count(*) AS readings, avg(temp_c) AS avg_c, min(temp_c) AS min_c, max(temp_c) AS max_c,
    first(temp_c ORDER BY event_timestamp, temp_c) AS first_c,
    last(temp_c ORDER BY event_timestamp, temp_c) AS last_c,
    avg(pressure) AS avg_pressure
FROM {sql.PLAUSIBLE}
GROUP BY ALL
""" for grain, minutes in (("5min", 5), ("hour", 60), ("day", 1440)))


def location_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily room climate metrics at city, region, country and fleet level."""
    return averages.roll_up_by_location(SENSOR_READINGS.read(spark, data_dir))


LOCATION_ROLLUP_SQL = f"""
SELECT {sql.DATE} AS event_date,
    CASE grouping(country, region, city)
        WHEN 0 THEN 'city' WHEN 1 THEN 'region' WHEN 3 THEN 'country' ELSE 'all' END AS level,
    country, region, city, count(*) AS readings, count(DISTINCT chip_id) AS chips,
    avg(temp_c) AS avg_c, avg(pressure) AS avg_pressure,
    {sql.count_if(sql.IS_OUT_OF_BAND)} AS out_of_band
FROM {sql.PLAUSIBLE}
GROUP BY event_date, ROLLUP (country, region, city)
"""


def local_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's temperature profile by local hour, split by weekday and weekend."""
    return averages.compute_local_hour_profile(SENSOR_READINGS.read(spark, data_dir))


LOCAL_HOUR_PROFILE_SQL = f"""
WITH zoned AS MATERIALIZED (
    SELECT * FROM {sql.PLAUSIBLE} WHERE timezone IN (SELECT name FROM pg_timezone_names()))
SELECT country, isodow(event_timestamp AT TIME ZONE timezone) >= 6 AS is_weekend,
    CAST(hour(event_timestamp AT TIME ZONE timezone) AS INT) AS local_hour,
    count(*) AS readings, avg(temp_c) AS avg_c, min(temp_c) AS min_c, max(temp_c) AS max_c
FROM zoned
GROUP BY ALL
"""
