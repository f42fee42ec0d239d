"""Reports on faults that the detector's rules miss."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barolake.operators import peers, sensor_health
from barolake.plans import sql
from barolake.plans.defaults import AS_OF
from barolake.sources.snapshot import SENSOR_READINGS


def reading_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate timestamps, missing values and unit mismatches per chip and day."""
    return sensor_health.build_quality_report(SENSOR_READINGS.read(spark, data_dir))


READING_QUALITY_REPORT_SQL = f"""
SELECT chip_id, {sql.DATE} AS event_date, count(*) AS readings,
    count(event_timestamp) - count(DISTINCT event_timestamp) AS repeated_times,
    count(*) FILTER (isnan(temp_c) IS NOT FALSE) AS missing_celsius,
    count(*) FILTER (isnan(pressure) IS NOT FALSE) AS missing_pressure,
    count(*) FILTER (isnan(altitude) IS NOT FALSE) AS missing_altitude,
    count(*) FILTER (coalesce({sql.PLACE}) IS NULL) AS missing_location,
    count(*) FILTER (isfinite(temp_c) AND isfinite(temp_f)
        AND abs(temp_f - (1.8 * temp_c + 32)) > 0.025) AS unit_mismatches
FROM {sql.READINGS}
GROUP BY ALL
"""


def reporting_gaps(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find outages longer than an hour, including those still ongoing at ``as_of``."""
    return sensor_health.find_reporting_gaps(
        SENSOR_READINGS.read(spark, data_dir), as_of
    )


REPORTING_GAPS_SQL = f"""
SELECT *, {sql.micros_between("gap_start", f"coalesce(gap_end, {sql.AS_OF})")} / 1e6 AS gap_seconds
FROM (
    SELECT chip_id, event_timestamp AS gap_start,
        lead(event_timestamp) OVER (PARTITION BY chip_id ORDER BY event_timestamp) AS gap_end
    FROM {sql.IDENTIFIED} WHERE event_timestamp <= {sql.AS_OF})
WHERE gap_seconds > 3600
"""


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of at least 30 minutes in which a sensor reported constant values."""
    return sensor_health.find_stuck_sensor_runs(SENSOR_READINGS.read(spark, data_dir))


STUCK_SENSOR_RUNS_SQL = f"""
WITH points AS (
    SELECT DISTINCT ON (chip_id, event_timestamp) chip_id, event_timestamp, temp_c, pressure
    FROM {sql.PLAUSIBLE} ORDER BY temp_c DESC, pressure DESC),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY chip_id ORDER BY event_timestamp)
        - row_number() OVER (PARTITION BY chip_id, temp_c, pressure ORDER BY event_timestamp) AS run
    FROM points)
SELECT chip_id, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
    count(*) AS readings, temp_c, pressure
FROM islands
GROUP BY chip_id, temp_c, pressure, run
HAVING readings >= 5 AND ended_at >= started_at + INTERVAL 30 MINUTES
"""


def rolling_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperatures over three standard deviations from the chip's trailing six-hour mean."""
    return sensor_health.detect_zscore_outliers(SENSOR_READINGS.read(spark, data_dir))


ROLLING_ZSCORES_SQL = f"""
SELECT *, (temp_c - mean_c) / spread AS zscore
FROM (
    SELECT chip_id, event_timestamp, temp_c, count(*) OVER w AS history_rows,
        avg(temp_c) OVER w AS mean_c, greatest(stddev_pop(temp_c) OVER w, 0.1) AS spread
    FROM {sql.PLAUSIBLE}
    WINDOW w AS (
        PARTITION BY chip_id ORDER BY epoch_us(event_timestamp)
        RANGE BETWEEN 21599999999 PRECEDING AND 1 PRECEDING))
WHERE history_rows >= 10 AND abs(zscore) > 3.000001
"""


def drift_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which a chip's drift from its baseline temperature raised a CUSUM alarm."""
    return sensor_health.detect_sensor_drift(SENSOR_READINGS.read(spark, data_dir))


DRIFT_ALARMS_SQL = f"""
WITH RECURSIVE hours AS MATERIALIZED (
    SELECT *, median(avg_c) OVER (PARTITION BY chip_id) AS baseline_c,
        row_number() OVER (PARTITION BY chip_id ORDER BY hour_start) AS n
    FROM (
        SELECT chip_id, {sql.HOUR} AS hour_start, avg(temp_c) AS avg_c
        FROM {sql.PLAUSIBLE} GROUP BY ALL)),
sums AS (
    SELECT DISTINCT chip_id, CAST(0 AS BIGINT) AS n, 0e0 AS up, 0e0 AS down FROM hours
    UNION ALL
    SELECT h.chip_id, h.n,
        greatest(0, if(greatest(up, down) > 5.000001, 0, up) + (avg_c - baseline_c) - 1),
        greatest(0, if(greatest(up, down) > 5.000001, 0, down) - (avg_c - baseline_c) - 1)
    FROM sums s JOIN hours h ON h.chip_id = s.chip_id AND h.n = s.n + 1)
SELECT chip_id, hour_start, if(up > down, 'up', 'down') AS direction,
    avg_c, baseline_c, greatest(up, down) AS score
FROM sums JOIN hours USING (chip_id, n)
WHERE score > 5.000001
"""


def city_peer_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which a chip's pressure deviated from the median for its city."""
    return peers.detect_city_peer_deviations(SENSOR_READINGS.read(spark, data_dir))


_CELL = "country, region, city, hour_start"
_OBSERVATIONS = f"""(
    SELECT chip_id, country, region, city, {sql.HOUR} AS hour_start, avg(pressure) AS avg_pressure
    FROM {sql.PLAUSIBLE} WHERE city <> '' GROUP BY ALL)"""
CITY_PEER_DEVIATION_SQL = f"""
SELECT *, avg_pressure - city_median AS deviation
FROM (
    SELECT chip_id, {_CELL}, count(*) OVER w AS chips,
        avg_pressure, median(avg_pressure) OVER w AS city_median
    FROM {_OBSERVATIONS} WINDOW w AS (PARTITION BY {_CELL}))
WHERE chips >= 3 AND abs(deviation) > 3.000001
"""


def peer_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each chip's constant pressure offset relative to peers in the same city and hour."""
    return peers.fit_pressure_offsets(SENSOR_READINGS.read(spark, data_dir))


_CALIBRATION_STEP = f"""
step_{{next}} AS (
    SELECT * EXCLUDE (level)
        REPLACE (avg(avg_pressure - level) OVER (PARTITION BY chip_id) AS offset_hpa)
    FROM (
        SELECT *, avg(avg_pressure - offset_hpa) OVER (PARTITION BY {_CELL}) AS level
        FROM step_{{last}}))"""
PEER_CALIBRATION_SQL = f"""
WITH step_0 AS (
    SELECT *, 0e0 AS offset_hpa FROM {_OBSERVATIONS}
    QUALIFY count(*) OVER (PARTITION BY {_CELL}) >= 2),
{",".join(_CALIBRATION_STEP.format(last=step, next=step + 1) for step in range(10))}
SELECT chip_id, count(*) AS cells, any_value(offset_hpa) AS offset_hpa FROM step_10 GROUP BY chip_id
"""
