"""Table maintenance jobs, run on stored copies so that the snapshot is not modified."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barolake.functions.clock import DAY, timestamp_literal
from barolake.maintenance.bronze import catch_up, rebuild
from barolake.maintenance.derived import add_to_gold, incremental_gold, repair_anomalies
from barolake.maintenance.erasure import erase_chips
from barolake.maintenance.fields import add_fields, extended_silver_table
from barolake.maintenance.silver import (
    roll_up_and_expire,
    compact,
    hourly_history,
    summary_table,
    upsert_readings,
)
from barolake.operators.decode import RECORD_KEY, AddedField, decode
from barolake.operators.detector import detect_anomalies, filter_anomalies
from barolake.operators.joins import join_skewed
from barolake.operators.readings import READING_KEY, flatten_temperature
from barolake.operators.totals import count_rows_per_window
from barolake.plans import sql
from barolake.plans.defaults import AS_OF, NEWER_FIELDS, TOPIC_NAME
from barolake.plans.detection import EVIDENCE
from barolake.sources.scratch import materialize
from barolake.sources.snapshot import BRONZE_MESSAGES, SENSOR_READINGS, TOPIC_MESSAGES
from barolake.sources.tables import Lake, by_date, by_offset
from barolake.sources.topics import FolderTopic
from barolake.streaming.app import TelemetryApp
from barolake.streaming.layers import start_silver_append
from barolake.streaming.sinks import AVAILABLE_NOW
from barolake.streaming.supervision import finish


def rebuild_from_bronze(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Backfill silver, gold and anomalies from the raw payloads, and return the anomalies.

    Run this after changing the decoder or the rules. The full history is scored in one batch. If
    ``data_dir`` and ``base`` point to a stopped application's lake, the application can resume
    streaming afterwards.
    """
    lake = Lake.at(spark, base)
    if (
        BRONZE_MESSAGES.is_table(lake.bronze, data_dir)
        and lake.bronze.checkpoint.exists()
    ):
        TelemetryApp(FolderTopic(TOPIC_NAME, data_dir), lake).rebuild()
    else:
        rebuild(BRONZE_MESSAGES.read(spark, data_dir), lake)
    return lake.anomalies.read().select(*EVIDENCE)


REBUILD_FROM_BRONZE_SQL = f"""
SELECT {", ".join(EVIDENCE)} FROM {sql.apply_rules(sql.with_previous_reading(sql.BRONZE_READINGS))} WHERE is_anomaly
"""


def bronze_catchup_merge(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Merge the topic into bronze after a lost checkpoint, and return each record's origin.

    Offset gaps are backfilled and duplicates dropped, leaving one row per partition and offset.
    """
    bronze = Lake.at(spark, base).bronze.partitioned(by_offset())
    BRONZE_MESSAGES.copy_to(bronze, data_dir)
    now = datetime.now(UTC)
    catch_up(bronze, TOPIC_MESSAGES.read(spark, data_dir), TOPIC_NAME, now)
    origin = F.when(
        F.col("ingress_timestamp") == timestamp_literal(now), "topic"
    ).otherwise("bronze")
    return bronze.read().select(
        *RECORD_KEY, "kafka_timestamp", "payload", origin.alias("origin")
    )


def silver_upsert(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Upsert the decoded bronze rows into silver, and return silver with each row's merge action.

    The merge key is chip ID and event time, so a re-sent or corrected reading replaces the old one.
    """
    silver = Lake.at(spark, base).silver.partitioned(by_date())
    SENSOR_READINGS.copy_to(silver, data_dir)
    changes = upsert_readings(silver, BRONZE_MESSAGES.read(spark, data_dir))
    merged = silver.join_by_partition(changes, READING_KEY, "left", silver.partitions())
    merged = merged.fillna({"action": "kept"})
    return flatten_temperature(merged.select(*silver.schema.names, "action"))


SILVER_UPSERT_SQL = f"""
WITH winners AS MATERIALIZED (
    SELECT DISTINCT ON (chip_id, event_timestamp) {sql.FLAT_SILVER}
    FROM {sql.BRONZE_READINGS} WHERE {sql.IS_IDENTIFIED}
    ORDER BY kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC, ingress_timestamp DESC)
SELECT r.*, 'kept' AS action
FROM {sql.READINGS} r ANTI JOIN winners USING (chip_id, event_timestamp)
UNION ALL
SELECT w.*, 'updated' FROM winners w SEMI JOIN sensor_readings USING (chip_id, event_timestamp)
UNION ALL
SELECT w.*, 'inserted' FROM winners w ANTI JOIN sensor_readings USING (chip_id, event_timestamp)
"""

_BOTH_INPUTS = f"""(
    SELECT *, false AS is_delivered FROM {sql.READINGS}
    UNION ALL
    SELECT {sql.FLAT_SILVER}, true FROM {sql.BRONZE_READINGS})"""


def gold_incremental_upsert(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Build gold from silver, merge in the decoded bronze rows, and flag the changed windows.

    Windows are stored as sums and counts, so late readings are added without rereading old ones.
    Silver is read only on the first run for a given ``base``. ``delivery`` is an idempotency key:
    each one is applied once. By default it is derived from a checksum of the bronze rows.
    """
    gold = incremental_gold(Lake.at(spark, base))
    messages = BRONZE_MESSAGES.read(spark, data_dir)
    if not (backfill_marker := gold.table.checkpoint / "history").exists():
        add_to_gold(gold, SENSOR_READINGS.read(spark, data_dir), "history")
        backfill_marker.create()
    checksum = F.sum(F.xxhash64("*").cast("decimal(38)"))
    delivery = delivery or f"rows-{messages.agg(checksum).first()[0]}"
    add_to_gold(gold, decode(messages), delivery)
    action = (
        F.when(~F.array_contains("deliveries", delivery), "kept")
        .when(F.size("deliveries") == 1, "inserted")
        .otherwise("updated")
    )
    return gold.read().select(
        "window_start", "readings", *gold.means, action.alias("action")
    )


GOLD_INCREMENTAL_UPSERT_SQL = f"""
SELECT {sql.WINDOW} AS window_start, count(*) AS readings, {sql.MEANS},
    CASE WHEN bool_and(is_delivered) THEN 'inserted'
         WHEN bool_or(is_delivered) THEN 'updated' ELSE 'kept' END AS action
FROM {_BOTH_INPUTS}
WHERE event_timestamp IS NOT NULL
GROUP BY 1
"""


def anomaly_late_repair(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Store silver's anomalies, repair them using the decoded bronze rows, and return the changes.

    A late reading changes what its successor is compared with, so it can add or remove anomalies.
    """
    anomalies = Lake.at(spark, base).anomalies.partitioned(by_date())
    existing_readings = SENSOR_READINGS.read(spark, data_dir)
    anomalies.replace(filter_anomalies(detect_anomalies(existing_readings)))
    incoming_readings = decode(BRONZE_MESSAGES.read(spark, data_dir))
    changes = repair_anomalies(anomalies, existing_readings, incoming_readings)
    return changes.filter(F.col("anomalies_before") != F.col("anomalies_after"))


ANOMALY_LATE_REPAIR_SQL = f"""
SELECT chip_id, event_timestamp,
    count(*) FILTER (NOT is_after) AS anomalies_before,
    count(*) FILTER (is_after) AS anomalies_after
FROM (
    SELECT chip_id, event_timestamp, false AS is_after FROM {sql.SCORED} WHERE is_anomaly
    UNION ALL
    SELECT chip_id, event_timestamp, true FROM {sql.apply_rules(sql.with_previous_reading(_BOTH_INPUTS))}
    WHERE is_anomaly)
GROUP BY ALL
HAVING anomalies_before <> anomalies_after
"""


def silver_compaction(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Compact silver by date, dropping exact duplicates, and return the row counts per date."""
    return compact(SENSOR_READINGS.read(spark, data_dir), Lake.at(spark, base))


SILVER_COMPACTION_SQL = f"""
SELECT {sql.DATE} AS event_date, CAST(sum(copies) AS BIGINT) AS rows_before,
    count(*) AS rows_after, count(DISTINCT chip_id) AS chips
FROM (SELECT *, count(*) AS copies FROM sensor_readings GROUP BY ALL)
GROUP BY 1
"""


def silver_retention(
    spark: SparkSession, data_dir: str, base: str | None = None, as_of: datetime = AS_OF
) -> DataFrame:
    """Replace readings over two days old with hourly summaries, and return both tiers by hour.

    Later runs with the same ``base`` reuse the stored copy, so nothing is double-counted.
    """
    silver = Lake.at(spark, base).silver.partitioned(by_date())
    if summary_table(silver.lake).is_empty():
        SENSOR_READINGS.copy_to(silver, data_dir)
    roll_up_and_expire(silver, as_of - 2 * DAY)
    return hourly_history(silver)


SILVER_RETENTION_SQL = f"""
SELECT chip_id, {sql.HOUR} AS hour_start,
    if(event_timestamp < {sql.AS_OF} - INTERVAL 48 HOURS, 'summary', 'raw') AS tier,
    count(*) AS readings, avg(c) AS avg_c, min(c) AS min_c, max(c) AS max_c,
    avg({sql.finite("pressure")}) AS avg_pressure
FROM (SELECT *, {sql.finite("temp_c")} AS c FROM {sql.READINGS})
GROUP BY ALL
"""


def chip_erasure(
    spark: SparkSession, data_dir: str, base: str | None = None, country: str = "XD"
) -> DataFrame:
    """Build bronze, silver, gold and anomalies, then erase every chip ever seen in ``country``.

    Return the erased reading count, remaining row counts and updated means per five-minute window.
    """
    lake = Lake.at(spark, base)
    BRONZE_MESSAGES.copy_to(lake.bronze, data_dir)
    rebuild(lake.bronze.read(), lake)
    readings = lake.silver.read()
    country_readings = readings.filter(
        (F.col("country") == country) & (F.col("chip_id") != "")
    )
    chips_to_erase = materialize(country_readings.select("chip_id").distinct())
    erased = join_skewed(readings, chips_to_erase, ["chip_id"], "left_semi").select(
        "event_timestamp"
    )
    erased = materialize(erased)

    erase_chips(lake, chips_to_erase)
    counts = count_rows_per_window(
        erased=erased,
        bronze_rows=decode(lake.bronze.read()),
        readings=lake.silver.read(),
        anomalies=lake.anomalies.read(),
    )
    means = lake.gold.read().select("window_start", "avg_c", "avg_pressure")
    return counts.join(means, "window_start", "left")


CHIP_ERASURE_SQL = f"""
WITH marked AS (
    SELECT *, coalesce(chip_id <> '' AND bool_or(country = 'XD') OVER (PARTITION BY chip_id), false)
        AS is_erased, temp_c AS c, pressure AS p
    FROM {sql.BRONZE_READINGS})
SELECT {sql.WINDOW} AS window_start, {sql.count_if("is_erased")} AS erased,
    {sql.count_if("NOT is_erased")} AS bronze_rows, {sql.count_if("NOT is_erased")} AS readings,
    {sql.count_if("is_anomaly AND NOT is_erased")} AS anomalies,
    avg(c) FILTER (NOT is_erased AND event_timestamp IS NOT NULL) AS avg_c,
    avg(p) FILTER (NOT is_erased AND event_timestamp IS NOT NULL) AS avg_pressure
FROM {sql.apply_rules(sql.with_previous_reading("marked"))}
GROUP BY 1
"""


def silver_schema_evolution(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    fields: Sequence[AddedField] = NEWER_FIELDS,
) -> DataFrame:
    """Add columns for newer firmware fields to a copy of silver, and stream bronze into it.

    Existing rows are not rewritten and have nulls in the new columns.
    """
    lake = Lake.at(spark, base)
    if not lake.silver.checkpoint.exists():
        SENSOR_READINGS.copy_to(lake.silver, data_dir)
    add_fields(lake, fields)
    finish(
        start_silver_append(
            BRONZE_MESSAGES.read_stream(spark, data_dir), lake, AVAILABLE_NOW
        )
    )
    readings = flatten_temperature(extended_silver_table(lake).read())
    return readings.select(
        *READING_KEY, "temp_c", "pressure", "city", *[f.name for f in fields]
    )


SILVER_SCHEMA_EVOLUTION_SQL = f"""
SELECT chip_id, event_timestamp, temp_c, pressure, city, {sql.number("$.humidity")} AS humidity,
    CASE WHEN json_type(reading, '$.on_battery') = 'BOOLEAN'
         THEN json_extract_string(reading, '$.on_battery') = 'true' END AS on_battery,
    json_extract_string(envelope, '$.firmware') AS firmware
FROM {sql.BRONZE_READINGS}
UNION ALL
SELECT chip_id, event_timestamp, temp_c, pressure, city, NULL, NULL, NULL FROM {sql.READINGS}
"""
