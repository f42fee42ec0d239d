"""Time series processing of each chip's readings."""

from pyspark.sql import DataFrame, SparkSession

from barolake.operators import signals
from barolake.plans import sql
from barolake.sources.snapshot import SENSOR_READINGS


def resample_interpolate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each chip's readings to a five-minute grid, interpolating gaps of up to an hour."""
    return signals.resample_interpolate(SENSOR_READINGS.read(spark, data_dir))


RESAMPLE_INTERPOLATE_SQL = f"""
WITH points AS (
    SELECT chip_id, epoch_us(event_timestamp) AS t, epoch_us({sql.WINDOW}) AS tick_before,
        avg(temp_c) AS c, avg(pressure) AS p
    FROM {sql.PLAUSIBLE} GROUP BY ALL),
segments AS (
    SELECT *, lead(t) OVER w AS t2, lead(c) OVER w AS c2, lead(p) OVER w AS p2
    FROM points WINDOW w AS (PARTITION BY chip_id ORDER BY t)),
ticks AS (
    SELECT *, unnest(range(tick_before + 300000000, t2, 300000000)) AS tick
    FROM segments WHERE t2 - t <= 3600000000)
SELECT chip_id, make_timestamptz(t) AS grid_time, c AS temp_c, p AS pressure, false AS interpolated
FROM points WHERE t = tick_before
UNION ALL
SELECT chip_id, make_timestamptz(tick),
    c + (c2 - c) * (tick - t) / (t2 - t), p + (p2 - p) * (tick - t) / (t2 - t), true
FROM ticks
"""


def time_weighted_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each chip's daily time-weighted mean temperature and time spent out of band."""
    return signals.time_weighted_daily(SENSOR_READINGS.read(spark, data_dir))


TIME_WEIGHTED_DAILY_SQL = f"""
WITH points AS (
    SELECT chip_id, epoch_us(event_timestamp) AS t, {sql.DATE} AS day, max(temp_c) AS c
    FROM {sql.PLAUSIBLE} GROUP BY ALL),
spans AS (
    SELECT *, epoch_us(day + 1) AS midnight,
        least(t + 3600000000, lead(t) OVER (PARTITION BY chip_id ORDER BY t)) AS t2
    FROM points),
pieces AS (
    SELECT chip_id, c, day AS event_date, least(t2, midnight) - t AS held FROM spans
    UNION ALL
    SELECT chip_id, c, day + 1, t2 - midnight FROM spans WHERE t2 > midnight)
SELECT chip_id, event_date, sum(held) / 1e6 AS covered_seconds,
    sum(if(c < 18, held, 0)) / 1e6 AS cold_seconds, sum(if(c > 23, held, 0)) / 1e6 AS warm_seconds,
    sum(c * held) / sum(held) AS avg_c
FROM pieces
GROUP BY ALL
"""


def pressure_tendency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pressure change over the preceding three hours for each reading."""
    return signals.pressure_tendency(SENSOR_READINGS.read(spark, data_dir))


PRESSURE_TENDENCY_SQL = f"""
WITH points AS MATERIALIZED (
    SELECT chip_id, event_timestamp, max(pressure) AS pressure FROM {sql.PLAUSIBLE} GROUP BY ALL)
SELECT now.*,
    if(old.event_timestamp >= now.event_timestamp - INTERVAL 4 HOURS, old.event_timestamp, NULL)
        AS earlier_timestamp,
    if(earlier_timestamp IS NULL, NULL, now.pressure - old.pressure) AS change_3h
FROM points now
ASOF LEFT JOIN points old
    ON now.chip_id = old.chip_id AND now.event_timestamp - INTERVAL 3 HOURS >= old.event_timestamp
"""


def smoothed_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each chip's temperature with an exponential moving average (30-minute half-life)."""
    return signals.smoothed_temperature(SENSOR_READINGS.read(spark, data_dir))


SMOOTHED_TEMPERATURE_SQL = f"""
WITH RECURSIVE points AS MATERIALIZED (
    SELECT *, row_number() OVER w AS n,
        pow(0.5, {sql.micros_between("lag(event_timestamp) OVER w", "event_timestamp")} / 1800e6) AS kept
    FROM (SELECT chip_id, event_timestamp, avg(temp_c) AS temp_c FROM {sql.PLAUSIBLE} GROUP BY ALL)
    WINDOW w AS (PARTITION BY chip_id ORDER BY event_timestamp)),
smoothed AS (
    SELECT chip_id, n, temp_c AS smoothed_c FROM points WHERE n = 1
    UNION ALL
    SELECT p.chip_id, p.n, kept * smoothed_c + (1 - kept) * temp_c
    FROM smoothed s JOIN points p ON p.chip_id = s.chip_id AND p.n = s.n + 1)
SELECT chip_id, event_timestamp, temp_c, smoothed_c FROM points JOIN smoothed USING (chip_id, n)
"""
