"""Jobs that exercise each table source and sink with the sensor readings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barolake.functions.clock import event_date
from barolake.functions.rules import is_out_of_band
from barolake.operators.readings import flatten_temperature
from barolake.plans import sql
from barolake.plans.defaults import BATCH_CUTS
from barolake.sources.replay import split_at_times, replay
from barolake.sources.snapshot import SENSOR_READINGS
from barolake.sources.tables import Lake, by_date
from barolake.streaming.layers import audit_table, start_audit
from barolake.streaming.sinks import (
    AVAILABLE_NOW,
    append_if_any,
    append_stream,
    for_each_batch,
    overwrite_stream,
    small_state,
)
from barolake.streaming.supervision import finish


def table_snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current silver table as a batch, using its declared schema."""
    return flatten_temperature(SENSOR_READINGS.read(spark, data_dir))


def table_location(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Copy the readings to a table under a base path, then read the table back by name."""
    lake = Lake.at(spark, base)
    SENSOR_READINGS.copy_to(lake.silver, data_dir)
    return flatten_temperature(Lake(spark, lake.base).silver.read())


def table_stream_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream from a table across two appends and return all rows the stream consumed."""
    lake = Lake.scratch(spark)
    mirror = lake.table("mirror", lake.silver.schema)
    readings = SENSOR_READINGS.read(spark, data_dir)
    for batch_index in (0, 1):
        lake.silver.append(
            readings.filter(split_at_times(BATCH_CUTS[-1:]) == batch_index)
        )
        finish(append_stream(lake.silver.read_stream(), mirror, AVAILABLE_NOW))
    return flatten_temperature(mirror.read())


def append_sink(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Append the readings stream to a date-partitioned table and return the table."""
    table = Lake.at(spark, base).silver.partitioned(by_date())
    finish(
        append_stream(
            SENSOR_READINGS.read_stream(spark, data_dir), table, AVAILABLE_NOW
        )
    )
    return flatten_temperature(table.read())


TABLE_SNAPSHOT_SCAN_SQL = f"SELECT * FROM {sql.READINGS}"
TABLE_LOCATION_SQL = TABLE_SNAPSHOT_SCAN_SQL
TABLE_STREAM_SCAN_SQL = TABLE_SNAPSHOT_SCAN_SQL
APPEND_SINK_SQL = TABLE_SNAPSHOT_SCAN_SQL


def complete_sink(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Count readings by date and country, overwriting the table after each micro-batch."""
    readings = SENSOR_READINGS.read_stream(spark, data_dir)
    counts = readings.groupBy(event_date(), "country").agg(
        F.count("*").alias("readings")
    )
    table = Lake.at(spark, base).table("daily_counts", counts.schema)
    with small_state(spark):
        query = overwrite_stream(counts, table, AVAILABLE_NOW)
    finish(query)
    return table.read()


COMPLETE_SINK_SQL = f"""
SELECT {sql.DATE} AS event_date, country, count(*) AS readings FROM sensor_readings GROUP BY ALL
"""


def nonempty_batch_sink(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Append out-of-band readings, skipping empty micro-batches, and return the table."""
    table = Lake.at(spark, base).table("out_of_band", SENSOR_READINGS.schema)
    readings = SENSOR_READINGS.read_stream(spark, data_dir).filter(is_out_of_band())
    finish(
        for_each_batch(readings, table, partial(append_if_any, table), AVAILABLE_NOW)
    )
    return flatten_temperature(table.read())


NONEMPTY_BATCH_SINK_SQL = f"SELECT * FROM {sql.READINGS} WHERE {sql.IS_OUT_OF_BAND}"


def batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the readings in three micro-batches and return the audited IDs and row counts."""
    lake = Lake.scratch(spark)
    timestamps = SENSOR_READINGS.read(spark, data_dir).select("event_timestamp")
    for readings in replay(timestamps, split_at_times(BATCH_CUTS)):
        finish(start_audit(readings, lake, AVAILABLE_NOW))
    return audit_table(lake).read()


BATCH_AUDIT_SQL = f"""
SELECT row_number() OVER (ORDER BY batch) - 1 AS batch_id, count(*) AS row_count
FROM (SELECT {sql.BATCH} AS batch FROM sensor_readings)
GROUP BY batch
"""
