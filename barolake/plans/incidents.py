"""Reports that group anomalous readings into incidents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barolake.operators import incidents
from barolake.operators.decode import decode, to_bronze
from barolake.operators.detector import detect_anomalies
from barolake.operators.readings import filter_identified
from barolake.plans import sql
from barolake.plans.defaults import TOPIC_NAME
from barolake.sources.snapshot import SENSOR_READINGS, TOPIC_ARCHIVE


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each run of consecutive anomalous readings from a chip."""
    return incidents.find_anomaly_episodes(SENSOR_READINGS.read(spark, data_dir))


_WITH_KNOWN_C = (
    f"(SELECT *, if(isnan(temp_c), NULL, temp_c) AS c FROM {sql.IDENTIFIED})"
)
ANOMALY_EPISODES_SQL = f"""
WITH numbered AS (
    SELECT *, count(*) FILTER (NOT is_anomaly) OVER (
        PARTITION BY chip_id ORDER BY position ROWS UNBOUNDED PRECEDING) AS run
    FROM {sql.apply_rules(sql.with_previous_reading(_WITH_KNOWN_C))})
SELECT chip_id, row_number() OVER (PARTITION BY chip_id ORDER BY run) AS episode,
    min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
    count(*) AS readings, min(c) AS min_c, max(c) AS max_c
FROM numbered
WHERE is_anomaly
GROUP BY chip_id, run
"""


def spike_or_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each temperature jump as a spike, recovery, level shift or open (no next reading yet)."""
    return incidents.spike_or_shift(SENSOR_READINGS.read(spark, data_dir))


SPIKE_OR_SHIFT_SQL = f"""
WITH points AS (
    SELECT chip_id, event_timestamp, max(temp_c) AS c
    FROM {sql.IDENTIFIED} WHERE isfinite(temp_c) GROUP BY ALL),
around AS (
    SELECT *, lag(c, 2) OVER w AS a, lag(c) OVER w AS b, lead(c) OVER w AS d
    FROM points WINDOW w AS (PARTITION BY chip_id ORDER BY event_timestamp))
SELECT chip_id, event_timestamp, c AS temp_c, b AS prev_temp_c,
    CASE WHEN abs(b - a) > 3 AND abs(c - a) <= 3 THEN 'recovery'
         WHEN d IS NULL THEN 'open'
         WHEN abs(d - c) > 3 AND abs(d - b) <= 3 THEN 'spike' ELSE 'shift' END AS kind
FROM around
WHERE abs(c - b) > 3
"""


def top_anomalous_chips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten chips with the most anomalies per day, to prioritise repairs."""
    readings = filter_identified(SENSOR_READINGS.read(spark, data_dir))
    return incidents.rank_anomalous_chips(detect_anomalies(readings, tie_break=()))


TOP_ANOMALOUS_CHIPS_SQL = f"""
WITH daily AS (
    SELECT {sql.DATE} AS event_date, chip_id,
        count(*) AS readings, {sql.count_if("is_anomaly")} AS anomalies
    FROM {sql.apply_rules(sql.with_previous_reading(sql.IDENTIFIED))} GROUP BY ALL)
SELECT event_date, CAST(row_number() OVER w AS INT) AS position,
    chip_id, readings, anomalies, anomalies / readings AS anomaly_rate
FROM daily
WHERE anomalies > 0
WINDOW w AS (PARTITION BY event_date ORDER BY anomalies DESC, chip_id)
QUALIFY position <= 10
"""


def city_wide_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which most of a city's chips reported out-of-band readings."""
    return incidents.detect_city_wide_events(SENSOR_READINGS.read(spark, data_dir))


CITY_WIDE_EVENTS_SQL = f"""
SELECT country, region, city, {sql.HOUR} AS hour_start, count(DISTINCT chip_id) AS chips,
    count(DISTINCT chip_id) FILTER ({sql.IS_OUT_OF_BAND}) AS affected_chips
FROM {sql.IDENTIFIED}
WHERE city <> ''
GROUP BY ALL
HAVING affected_chips >= 3 AND affected_chips > chips / 2
"""


def carrier_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in the archive when a carrier's chips stopped reporting, and flag whether most did."""
    records = TOPIC_ARCHIVE.read(spark, data_dir)
    readings = decode(to_bronze(records, TOPIC_NAME), keep=["kafka_timestamp"])
    return incidents.detect_carrier_outages(
        readings, records.agg(F.max("kafka_timestamp")).scalar()
    )


CARRIER_OUTAGES_SQL = f"""
WITH hours AS MATERIALIZED (
    SELECT chip_id, time_bucket(INTERVAL 1 HOUR, kafka_timestamp) AS h,
        last(org ORDER BY kafka_timestamp, org) FILTER (org <> '') AS org
    FROM {sql.ARCHIVE_READINGS} WHERE chip_id IS NOT NULL GROUP BY 1, 2)
SELECT past.org, past.h + INTERVAL 1 HOUR AS hour_start, count(*) AS chips,
    count(*) - count(now.h) AS silent_chips,
    silent_chips >= 3 AND 2 * silent_chips > chips AS is_shared
FROM hours past
LEFT JOIN hours now ON now.chip_id = past.chip_id AND now.h = past.h + INTERVAL 1 HOUR
WHERE past.org <> ''
    AND past.h + INTERVAL 2 HOURS <= (SELECT max(kafka_timestamp) FROM topic_archive)
GROUP BY 1, 2
HAVING silent_chips > 0
"""
