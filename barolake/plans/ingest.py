"""Ingestion from the topic to typed readings: individual steps, plus the bronze and silver streams."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barolake import schemas
from barolake.functions import messages
from barolake.maintenance.silver import load_validated, quarantine_table
from barolake.operators.decode import (
    RECORD_KEY,
    decode,
    to_bronze,
    with_event_time,
    with_levels,
)
from barolake.operators.readings import flatten_temperature
from barolake.plans import sql
from barolake.plans.defaults import AS_OF, TOPIC_NAME
from barolake.sources.snapshot import BRONZE_MESSAGES, TOPIC_MESSAGES
from barolake.sources.tables import Lake
from barolake.sources.topics import FolderTopic
from barolake.streaming.layers import start_bronze, start_silver
from barolake.streaming.sinks import AVAILABLE_NOW, append_stream
from barolake.streaming.supervision import finish


def message_source(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Subscribe to the topic and return every consumed record, with its key and value hex-encoded."""
    topic = FolderTopic(TOPIC_NAME, TOPIC_MESSAGES.stream_path(spark, data_dir))
    archive = Lake.at(spark, base).table("records", schemas.TOPIC)
    finish(append_stream(topic.read_stream(spark), archive, AVAILABLE_NOW))
    return archive.read().withColumns(
        {name: F.hex(name) for name in ("kafka_key", "kafka_value")}
    )


MESSAGE_SOURCE_SQL = """
SELECT topic, kafka_partition, kafka_offset, kafka_timestamp, timestamp_type,
    hex(kafka_key) AS kafka_key, hex(kafka_value) AS kafka_value
FROM topic_messages
"""


def payload_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each record's value as UTF-8, replacing invalid bytes."""
    records = TOPIC_MESSAGES.read(spark, data_dir)
    return records.select(
        *RECORD_KEY, messages.decode_payload("kafka_value").alias("payload")
    )


def bronze_enrich(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Convert topic records to bronze rows, using ``as_of`` as the ingestion time."""
    return to_bronze(TOPIC_MESSAGES.read(spark, data_dir), TOPIC_NAME, as_of)


def stream_bronze(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Stream the topic into the bronze table and return its contents.

    Records are not parsed or filtered, so downstream tables can be rebuilt even after the broker's
    retention period has expired.
    """
    lake = Lake.at(spark, base)
    topic = FolderTopic(TOPIC_NAME, TOPIC_MESSAGES.stream_path(spark, data_dir))
    finish(start_bronze(topic, lake, AVAILABLE_NOW))
    return lake.bronze.read()


def nested_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of each message's three JSON levels parse, and extract one field from each."""
    depth = sum(
        F.isnotnull(level).cast("int") for level in ("envelope", "reading", "location")
    )
    return with_levels(BRONZE_MESSAGES.read(spark, data_dir)).select(
        *RECORD_KEY,
        depth.alias("levels"),
        "event_timestamp",
        "reading.chip_id",
        "location.city",
    )


NESTED_JSON_SQL = f"""
SELECT kafka_partition, kafka_offset,
    CAST(envelope IS NOT NULL AS INT) + CAST(reading IS NOT NULL AS INT)
        + CAST(location IS NOT NULL AS INT) AS levels,
    event_timestamp, chip_id, city
FROM {sql.BRONZE_READINGS}
"""


def epoch_nanos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message's event timestamp from epoch nanoseconds."""
    timestamped = with_event_time(BRONZE_MESSAGES.read(spark, data_dir))
    return timestamped.select(*RECORD_KEY, "event_timestamp")


EPOCH_NANOS_SQL = f"SELECT {sql.RECORD}, event_timestamp FROM {sql.BRONZE_READINGS}"


def temperature_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract Celsius and Fahrenheit from each message's temperature array, regardless of its size."""
    readings = decode(BRONZE_MESSAGES.read(spark, data_dir), keep=RECORD_KEY)
    return flatten_temperature(readings.select(*RECORD_KEY, "temperature"))


TEMPERATURE_PAIR_SQL = f"SELECT {sql.RECORD}, temp_c, temp_f FROM {sql.BRONZE_READINGS}"


def location_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each message's location into nine columns."""
    readings = decode(BRONZE_MESSAGES.read(spark, data_dir), keep=RECORD_KEY)
    return readings.select(*RECORD_KEY, *schemas.PLACE_COLUMNS)


LOCATION_FLATTEN_SQL = f"SELECT {sql.RECORD}, {sql.PLACE} FROM {sql.BRONZE_READINGS}"


def silver_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each bronze row into one typed reading, in batch mode."""
    return flatten_temperature(decode(BRONZE_MESSAGES.read(spark, data_dir)))


def stream_silver(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Stream bronze rows into the silver table of typed readings and return its contents.

    Each message produces one row. Unparseable values become null and do not fail the stream.
    """
    lake = Lake.at(spark, base)
    finish(
        start_silver(BRONZE_MESSAGES.read_stream(spark, data_dir), lake, AVAILABLE_NOW)
    )
    return flatten_temperature(lake.silver.read())


SILVER_DECODE_SQL = f"SELECT {sql.FLAT_SILVER} FROM {sql.BRONZE_READINGS}"
STREAM_SILVER_SQL = SILVER_DECODE_SQL


def silver_quarantine(
    spark: SparkSession, data_dir: str, base: str | None = None, strict: bool = False
) -> DataFrame:
    """Split bronze into valid readings and quarantined messages, and return the quarantine table.

    Quarantined messages keep their payload, partition and offset so they can be fixed and reprocessed.
    """
    lake = Lake.at(spark, base)
    load_validated(BRONZE_MESSAGES.read(spark, data_dir), lake, strict)
    return quarantine_table(lake).read()


SILVER_QUARANTINE_SQL = f"""
SELECT kafka_partition, kafka_offset, {sql.REJECTION_REASON} AS reason, payload
FROM {sql.BRONZE_READINGS}
WHERE reason IS NOT NULL
"""
