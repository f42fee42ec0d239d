"""Health reports for the ingestion path from devices to bronze."""

from pyspark.sql import DataFrame, SparkSession

from barolake.operators import ingest_health
from barolake.plans import sql
from barolake.sources.snapshot import BRONZE_MESSAGES, TOPIC_MESSAGES


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON keys and types that devices send, to show what the fixed schemas drop."""
    return ingest_health.detect_schema_drift(BRONZE_MESSAGES.read(spark, data_dir))


PAYLOAD_SCHEMA_DRIFT_SQL = " UNION ALL ".join(f"""
SELECT '{level}' AS level, field,
    CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'number' WHEN 'BIGINT' THEN 'number'
        WHEN 'UBIGINT' THEN 'number' ELSE lower(kind) END AS json_type,
    count(*) AS messages, min(kafka_timestamp) AS first_seen,
    field IN {tuple(schema.names)} AS is_known
FROM (
    SELECT kafka_timestamp,
        unnest(json_keys({level})) AS field, unnest(json_type({level}, '$.*')) AS kind
    FROM {sql.levels("bronze_messages")})
GROUP BY ALL
""" for level, schema in ingest_health.MESSAGE_LEVELS.items())


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges missing from bronze and count the records recoverable from the topic."""
    bronze = BRONZE_MESSAGES.read(spark, data_dir)
    return ingest_health.find_offset_gaps(bronze, TOPIC_MESSAGES.read(spark, data_dir))


OFFSET_GAPS_SQL = """
SELECT *, last_missing - first_missing + 1 AS missing,
    (SELECT count(*) FROM topic_messages t
     WHERE t.kafka_partition = g.kafka_partition
        AND t.kafka_offset BETWEEN first_missing AND last_missing) AS recoverable
FROM (
    SELECT kafka_partition, kafka_offset + 1 AS first_missing,
        lead(kafka_offset) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset) - 1
            AS last_missing
    FROM bronze_messages) g
WHERE first_missing <= last_missing
"""


def topic_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consumer lag and the number of duplicate bronze records per Kafka partition."""
    bronze = BRONZE_MESSAGES.read(spark, data_dir)
    return ingest_health.compute_topic_backlog(
        bronze, TOPIC_MESSAGES.read(spark, data_dir)
    )


TOPIC_BACKLOG_SQL = """
WITH stored AS (
    SELECT kafka_partition, max(kafka_offset) AS stored_offset,
        count(*) - count(DISTINCT kafka_offset) AS repeats
    FROM bronze_messages GROUP BY ALL)
SELECT kafka_partition, stored_offset, max(kafka_offset) AS latest_offset,
    count(kafka_offset) FILTER (stored_offset IS NULL OR kafka_offset > stored_offset) AS pending,
    min(kafka_timestamp) FILTER (stored_offset IS NULL OR kafka_offset > stored_offset)
        AS oldest_pending,
    coalesce(repeats, 0) AS replayed
FROM stored FULL JOIN topic_messages USING (kafka_partition)
GROUP BY ALL
"""


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly percentiles of device-to-broker and broker-to-bronze latency."""
    return ingest_health.compute_ingest_latency(BRONZE_MESSAGES.read(spark, data_dir))


INGEST_LATENCY_SQL = f"""
SELECT hour_start, count(*) AS messages,
    {sql.percentile("device", 50)} AS device_p50_us,
    {sql.percentile("device", 95)} AS device_p95_us,
    {sql.percentile("ingest", 50)} AS ingest_p50_us,
    {sql.percentile("ingest", 95)} AS ingest_p95_us,
    max(ingest) AS ingest_max_us
FROM (
    SELECT time_bucket(INTERVAL 1 HOUR, mqtt_enqueued_timestamp) AS hour_start,
        {sql.micros_between("event_timestamp", "mqtt_enqueued_timestamp")} AS device,
        {sql.micros_between("mqtt_enqueued_timestamp", "ingress_timestamp")} AS ingest
    FROM {sql.BRONZE_READINGS})
GROUP BY hour_start
"""


def late_arrival_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late readings each of six watermark delays, from a minute to a day, would drop."""
    return ingest_health.compute_late_arrival_loss(
        BRONZE_MESSAGES.read(spark, data_dir)
    )


LATE_ARRIVAL_LOSS_SQL = f"""
WITH arrivals AS MATERIALIZED (
    SELECT event_timestamp, max(event_timestamp) OVER (
        ORDER BY epoch_us(kafka_timestamp) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS newest
    FROM {sql.BRONZE_READINGS} WHERE event_timestamp <= kafka_timestamp + INTERVAL 5 MINUTES)
""" + " UNION ALL ".join(
    f"""
SELECT {minutes} AS delay_minutes, count(*) AS readings, count(*) FILTER (is_late) AS late_readings,
    count(DISTINCT {sql.WINDOW}) FILTER (is_late) AS windows_affected
FROM (SELECT *, newest > event_timestamp + INTERVAL {minutes} MINUTES AS is_late FROM arrivals)
""" for minutes in (1, 5, 15, 60, 360, 1440)
)


def chip_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each chip's clock skew relative to the broker and its out-of-order reading count."""
    return ingest_health.compute_clock_skew(BRONZE_MESSAGES.read(spark, data_dir))


CHIP_CLOCK_SKEW_SQL = f"""
WITH arrivals AS (
    SELECT chip_id, event_timestamp, min(kafka_timestamp) AS arrival
    FROM {sql.BRONZE_READINGS} WHERE {sql.IS_IDENTIFIED} GROUP BY ALL)
SELECT chip_id, count(*) AS readings, {sql.percentile("skew", 50)} AS median_skew_us,
    count(*) FILTER (overtaken) AS out_of_order
FROM (
    SELECT chip_id, {sql.micros_between("arrival", "event_timestamp")} AS skew,
        EXISTS (SELECT 1 FROM arrivals b WHERE b.chip_id = a.chip_id
            AND b.event_timestamp > a.event_timestamp AND b.arrival < a.arrival) AS overtaken
    FROM arrivals a)
GROUP BY chip_id
"""
