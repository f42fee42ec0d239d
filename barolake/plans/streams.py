"""Streaming jobs that process all available data in a snapshot and then stop."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from barolake.functions.clock import DAY, period_index
from barolake.operators.decode import decode, to_bronze
from barolake.operators.readings import select_climate_columns
from barolake.operators.runs import INTERVAL_SCHEMA
from barolake.plans import sql
from barolake.plans.averages import WINDOW_AVERAGES_SQL
from barolake.plans.defaults import BATCH_CUTS, TOPIC_NAME
from barolake.plans.detection import EVIDENCE, READING
from barolake.sources.replay import split_at_times, split_at_midpoint, replay
from barolake.sources.snapshot import SENSOR_READINGS, TOPIC_MESSAGES
from barolake.sources.tables import Lake
from barolake.sources.topics import FolderTopic
from barolake.streaming import alerts, anomalies, chips, incidents, windows
from barolake.streaming.layers import start_gold
from barolake.streaming.sinks import AVAILABLE_NOW
from barolake.streaming.supervision import finish


def stream_averages(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Aggregate the readings stream into fleet-wide five-minute averages and return the table.

    The table is overwritten after each micro-batch, and late readings always update their window.
    """
    lake = Lake.at(spark, base)
    finish(
        start_gold(SENSOR_READINGS.read_stream(spark, data_dir), lake, AVAILABLE_NOW)
    )
    return lake.gold.read()


STREAM_AVERAGES_SQL = WINDOW_AVERAGES_SQL


def stream_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the readings in three micro-batches and detect anomalies in each independently.

    A chip's first reading in a batch has no previous value, so jumps across batches are missed.
    """
    lake = Lake.scratch(spark)
    for readings in replay(
        SENSOR_READINGS.read(spark, data_dir), split_at_times(BATCH_CUTS)
    ):
        finish(anomalies.start_anomalies(readings, lake, AVAILABLE_NOW))
    return lake.anomalies.read().select(*EVIDENCE, "is_anomaly")


STREAM_ANOMALIES_SQL = f"""
SELECT {", ".join(EVIDENCE)}, is_anomaly
FROM {sql.apply_rules(sql.with_previous_reading(sql.READINGS, series=f"chip_id, {sql.BATCH}"))}
WHERE is_anomaly
"""


def stream_anomalies_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the readings in event-time order and detect anomalies with a six-hour lookback.

    The lookback catches jumps across batches, so the result is independent of batch boundaries.
    """
    lake = Lake.scratch(spark)
    for readings in replay(
        SENSOR_READINGS.read(spark, data_dir), split_at_times(BATCH_CUTS)
    ):
        finish(anomalies.start_anomalies_with_lookback(readings, lake, AVAILABLE_NOW))
    return lake.anomalies.read().select(*EVIDENCE)


_PAIRED_WITHIN_SIX_HOURS = f"""(
    SELECT * REPLACE (
        if(is_near, prev_temp_c, NULL) AS prev_temp_c,
        if(is_near, prev_pressure, NULL) AS prev_pressure)
    FROM (
        SELECT *, event_timestamp < prev_timestamp + INTERVAL 6 HOURS AS is_near
        FROM {sql.WITH_PREVIOUS}))"""
STREAM_ANOMALIES_LOOKBACK_SQL = f"""
SELECT {", ".join(EVIDENCE)} FROM {sql.apply_rules(_PAIRED_WITHIN_SIX_HOURS)} WHERE is_anomaly
"""


def stream_anomalies_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic in four-hour arrival batches and detect anomalies using retained history.

    This reproduces a live detector's output: late readings never change earlier results.
    """
    lake = Lake.scratch(spark)
    topic = TOPIC_MESSAGES.read(spark, data_dir)
    for records in replay(
        topic, period_index("kafka_timestamp", anomalies.ARRIVAL_PERIOD)
    ):
        readings = decode(to_bronze(records, TOPIC_NAME), keep=["kafka_timestamp"])
        finish(
            anomalies.start_anomalies_in_arrival_order(readings, lake, AVAILABLE_NOW)
        )
    return lake.anomalies.read().select(*READING)


STREAM_ANOMALIES_LATE_ARRIVALS_SQL = f"""
WITH arrived AS MATERIALIZED (
    SELECT {sql.FLAT_SILVER}, time_bucket(INTERVAL 4 HOURS, kafka_timestamp) AS batch
    FROM {sql.TOPIC_READINGS}),
together AS (
    SELECT *, true AS is_new FROM arrived
    UNION ALL
    SELECT old.* REPLACE (now.batch AS batch), false
    FROM (SELECT DISTINCT batch FROM arrived) now
    JOIN arrived old ON old.batch < now.batch AND event_timestamp > now.batch - INTERVAL 6 HOURS
    QUALIFY row_number() OVER (
        PARTITION BY now.batch, chip_id ORDER BY event_timestamp DESC, temp_c DESC, pressure DESC
        ) <= 1000)
SELECT {", ".join(READING)}
FROM {sql.apply_rules(sql.with_previous_reading("together", series="batch, chip_id", ties="is_new"))}
WHERE is_new AND is_anomaly
"""


def stream_anomaly_context(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Summarize a chip's readings in the 15 minutes before and after each implausible reading."""
    lake = Lake.at(spark, base)
    readings = SENSOR_READINGS.read_stream(spark, data_dir)
    finish(incidents.start_incident_context(readings, lake, AVAILABLE_NOW, period=DAY))
    return incidents.incident_table(lake).read()


STREAM_ANOMALY_CONTEXT_SQL = f"""
WITH incidents AS (
    SELECT DISTINCT chip_id, event_timestamp FROM {sql.IDENTIFIED}
    WHERE {sql.finite("temp_c")} NOT BETWEEN -50 AND 100
        OR {sql.finite("pressure")} NOT BETWEEN 800 AND 1200)
SELECT i.chip_id, i.event_timestamp,
    count(*) FILTER (c.event_timestamp < i.event_timestamp) AS rows_before,
    count(*) FILTER (c.event_timestamp > i.event_timestamp) AS rows_after,
    avg(temp_c) FILTER (c.event_timestamp < i.event_timestamp) AS avg_c_before,
    avg(temp_c) FILTER (c.event_timestamp > i.event_timestamp) AS avg_c_after
FROM incidents i
LEFT JOIN {sql.PLAUSIBLE} c ON c.chip_id = i.chip_id AND c.event_timestamp
    BETWEEN i.event_timestamp - INTERVAL 15 MINUTES AND i.event_timestamp + INTERVAL 15 MINUTES
GROUP BY 1, 2
"""


def stream_sustained_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay readings in event-time order and alert when a chip is out of band for 30 minutes.

    Each consecutive run raises one alert, whereas the anomaly detector flags every reading in it.
    """
    lake = Lake.scratch(spark)
    for readings in replay(
        select_climate_columns(SENSOR_READINGS.read(spark, data_dir)),
        split_at_times(BATCH_CUTS),
    ):
        finish(alerts.start_sustained_alerts(readings, lake, AVAILABLE_NOW))
    return alerts.sustained_alerts_table(lake).read()


STREAM_SUSTAINED_ALERTS_SQL = f"""
WITH times AS (
    SELECT chip_id, event_timestamp AS t, bool_and({sql.IS_OUT_OF_BAND}) AS is_bad
    FROM {sql.IDENTIFIED} GROUP BY ALL),
marked AS (
    SELECT *, lag(is_bad) OVER w AND t <= lag(t) OVER w + INTERVAL 1 HOUR AS goes_on
    FROM times WINDOW w AS (PARTITION BY chip_id ORDER BY t)),
runs AS (
    SELECT *, max(if(goes_on, NULL, t)) OVER (PARTITION BY chip_id ORDER BY t) AS started_at
    FROM marked WHERE is_bad)
SELECT chip_id, started_at, min(t) FILTER (t >= started_at + INTERVAL 30 MINUTES) AS alerted_at,
    count(*) FILTER (t < started_at + INTERVAL 30 MINUTES) + 1 AS readings
FROM runs
GROUP BY 1, 2
HAVING alerted_at IS NOT NULL
"""


def stream_silent_chips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic in arrival order and alert once whenever a chip is inactive for an hour."""
    lake = Lake.scratch(spark)
    for messages in _topic_in_two_batches(spark, data_dir):
        finish(alerts.start_silence_alerts(messages, lake, AVAILABLE_NOW))
    return alerts.silence_alerts_table(lake).read()


def _sessions_sql(events_sql: str) -> str:
    return f"""
WITH marked AS (
    SELECT *, t > lag(t) OVER (PARTITION BY chip_id ORDER BY t) + INTERVAL 1 HOUR AS breaks
    FROM {events_sql})
SELECT chip_id, min(t) AS started_at, max(t) AS ended_at, count(*) AS readings
FROM (SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY chip_id ORDER BY t) AS n FROM marked)
GROUP BY chip_id, n
"""


_HEARD = f"(SELECT chip_id, kafka_timestamp AS t FROM {sql.TOPIC_READINGS} WHERE chip_id NOT NULL)"
STREAM_SILENT_CHIPS_SQL = f"""
{_sessions_sql(_HEARD)} HAVING ended_at < (SELECT max(t) FROM marked) - INTERVAL 1 HOUR
"""


def stream_alert_messages(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Publish out-of-band readings as keyed JSON messages, then read them back from the topic."""
    lake = Lake.at(spark, base)
    alert_topic = FolderTopic("anomalies", (lake.folder / "anomalies_topic").uri)
    readings = SENSOR_READINGS.read_stream(spark, data_dir)
    finish(alerts.start_alert_messages(readings, alert_topic, lake, AVAILABLE_NOW))
    return alerts.from_alert_messages(alert_topic.read_published(spark))


STREAM_ALERT_MESSAGES_SQL = f"""
SELECT chip_id AS message_key, chip_id, event_timestamp,
    {sql.finite("temp_c")} AS temp_c, {sql.finite("pressure")} AS pressure, city
FROM {sql.READINGS}
WHERE {sql.IS_OUT_OF_BAND}
"""


def stream_dedup_readings(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Decode the topic stream, deduplicate redelivered readings and store the result."""
    lake = Lake.at(spark, base)
    messages = to_bronze(TOPIC_MESSAGES.read_stream(spark, data_dir), TOPIC_NAME)
    finish(chips.start_deduplication(messages, lake, AVAILABLE_NOW))
    return chips.distinct_readings_table(lake).read()


STREAM_DEDUP_READINGS_SQL = f"""
SELECT DISTINCT chip_id, event_timestamp, altitude, pressure, temp_c, temp_f
FROM {sql.TOPIC_READINGS}
WHERE {sql.IS_IDENTIFIED}
"""


def stream_latest_state(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Maintain and return a table of the latest reading per chip from the topic stream."""
    lake = Lake.at(spark, base)
    messages = to_bronze(TOPIC_MESSAGES.read_stream(spark, data_dir), TOPIC_NAME)
    finish(chips.start_latest_state(messages, lake, AVAILABLE_NOW))
    return chips.read_latest_state(lake)


STREAM_LATEST_STATE_SQL = f"""
SELECT DISTINCT ON (chip_id) chip_id, event_timestamp, temp_c, pressure, city,
    count(*) OVER (PARTITION BY chip_id) AS messages
FROM {sql.TOPIC_READINGS}
WHERE {sql.IS_IDENTIFIED} AND event_timestamp <= kafka_timestamp + INTERVAL 1 HOUR
ORDER BY event_timestamp DESC, kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC
"""


def stream_chip_sessions(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Sessionize each chip's readings, starting a new session after a gap of over an hour."""
    lake = Lake.at(spark, base)
    finish(
        chips.start_sessions(
            SENSOR_READINGS.read_stream(spark, data_dir), lake, AVAILABLE_NOW
        )
    )
    return chips.sessions_table(lake).read().select(*INTERVAL_SCHEMA.names)


STREAM_CHIP_SESSIONS_SQL = _sessions_sql(
    f"(SELECT chip_id, event_timestamp AS t FROM {sql.IDENTIFIED})"
)


def stream_ontime_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic in arrival order and maintain five-minute averages of on-time messages.

    Only recent windows are updated. Late and future-dated messages are routed to a side table.
    """
    lake = Lake.scratch(spark)
    for messages in _topic_in_two_batches(spark, data_dir):
        finish(
            windows.start_ontime_averages(messages, lake, AVAILABLE_NOW),
            windows.start_untimely_messages(messages, lake, AVAILABLE_NOW),
        )
    return windows.ontime_means(lake).read().drop("deliveries")


STREAM_ONTIME_AVERAGES_SQL = f"""
SELECT {sql.WINDOW} AS window_start, count(*) AS readings, {sql.MEANS}
FROM {sql.TOPIC_READINGS}
WHERE abs({sql.micros_between("event_timestamp", "kafka_timestamp")}) <= 3600000000
GROUP BY 1
"""


def stream_sliding_averages(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Maintain and return per-chip averages over one-hour windows that slide every 15 minutes."""
    lake = Lake.at(spark, base)
    readings = SENSOR_READINGS.read_stream(spark, data_dir)
    finish(windows.start_sliding_averages(readings, lake, AVAILABLE_NOW, period=DAY))
    return windows.read_sliding_averages(lake)


STREAM_SLIDING_AVERAGES_SQL = f"""
SELECT chip_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS readings, avg(temp_c) AS avg_c, avg(pressure) AS avg_pressure
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, event_timestamp)
        - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM {sql.PLAUSIBLE})
GROUP BY ALL
"""


def _topic_in_two_batches(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    batch_index = split_at_midpoint(
        TOPIC_MESSAGES.read(spark, data_dir), "kafka_timestamp"
    )
    for records in replay(TOPIC_MESSAGES.read(spark, data_dir), batch_index):
        yield to_bronze(records, TOPIC_NAME)
