"""Reports on device message traffic and broker load."""

from pyspark.sql import DataFrame, SparkSession

from barolake.operators import traffic
from barolake.operators.decode import to_bronze
from barolake.plans import sql
from barolake.plans.defaults import TOPIC_NAME
from barolake.sources.snapshot import TOPIC_ARCHIVE, TOPIC_MESSAGES


def partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's hourly share of topic traffic and its most frequent key."""
    return traffic.compute_partition_balance(TOPIC_MESSAGES.read(spark, data_dir))


PARTITION_BALANCE_SQL = """
WITH records AS (
    SELECT *, time_bucket(INTERVAL 1 HOUR, kafka_timestamp) AS hour_start,
        count(kafka_key) OVER (PARTITION BY hour_start, kafka_partition, kafka_key) AS of_key
    FROM topic_messages)
SELECT hour_start, kafka_partition, count(*) AS records,
    CAST(coalesce(sum(octet_length(kafka_value)), 0) AS BIGINT) AS bytes,
    count(DISTINCT kafka_key) AS keys,
    count(*) * (SELECT count(DISTINCT kafka_partition) FROM topic_messages)
        / sum(count(*)) OVER (PARTITION BY hour_start) AS load,
    hex(first(kafka_key ORDER BY of_key DESC, kafka_key DESC)) AS busiest_key_hex,
    nullif(max(of_key), 0) / count(*) AS busiest_key_share
FROM records
GROUP BY 1, 2
"""


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per chip how many readings were redelivered or changed, and the longest delay."""
    messages = to_bronze(TOPIC_MESSAGES.read(spark, data_dir), TOPIC_NAME)
    return traffic.build_redelivery_report(messages)


REDELIVERY_REPORT_SQL = f"""
SELECT chip_id, CAST(sum(copies) AS BIGINT) AS messages, count(*) AS readings,
    count(*) FILTER (copies > 1) AS resent, count(*) FILTER (versions > 1) AS changed,
    max(span) AS longest_resend_us
FROM (
    SELECT chip_id, count(*) AS copies,
        count(DISTINCT [altitude, pressure, temp_c, temp_f]) AS versions,
        {sql.micros_between("min(kafka_timestamp)", "max(kafka_timestamp)")} AS span
    FROM {sql.TOPIC_READINGS} WHERE {sql.IS_IDENTIFIED} GROUP BY chip_id, event_timestamp)
GROUP BY chip_id
"""


def firmware_defect_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rate of invalid archived messages by firmware version and rejection reason."""
    return traffic.compute_firmware_defect_rates(
        to_bronze(TOPIC_ARCHIVE.read(spark, data_dir), TOPIC_NAME)
    )


FIRMWARE_DEFECT_RATES_SQL = f"""
SELECT *, messages / sum(messages) OVER (PARTITION BY firmware) AS share
FROM (
    SELECT json_extract_string(envelope, '$.firmware') AS firmware,
        coalesce({sql.REJECTION_REASON}, 'usable') AS outcome,
        count(*) AS messages, count(DISTINCT chip_id) AS chips
    FROM {sql.ARCHIVE_READINGS} GROUP BY 1, 2)
"""
