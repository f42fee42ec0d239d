"""End-to-end jobs that run the four core streams from a topic snapshot into four tables."""

from dataclasses import replace
from datetime import UTC, datetime
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barolake.functions.clock import FIVE_MINUTES, HOUR, floor_time, period_index
from barolake.functions.rules import is_out_of_band
from barolake.maintenance.audit import audit_anomalies
from barolake.operators.decode import decode, to_bronze
from barolake.operators.joins import join_skewed
from barolake.operators.totals import count_rows_per_window
from barolake.plans import sql
from barolake.plans.defaults import TOPIC_NAME
from barolake.schemas import MEANS, TOPIC
from barolake.sources.replay import split_at_times, split_at_midpoint, staged
from barolake.sources.scratch import temporary_folder
from barolake.sources.snapshot import BRONZE_MESSAGES, TOPIC_MESSAGES
from barolake.sources.tables import ORC, Lake, by_date
from barolake.sources.topics import FolderTopic
from barolake.streaming.anomalies import ARRIVAL_PERIOD
from barolake.streaming.app import TelemetryApp
from barolake.streaming.layers import start_gold
from barolake.streaming.sinks import AVAILABLE_NOW, append_stream, every
from barolake.streaming.supervision import finish, wait_until_idle

_EVENING = datetime(2025, 3, 31, 18, tzinfo=UTC)


def telemetry_app(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Run the four streams concurrently and summarise their tables by five-minute window.

    ``band_anomalies`` counts the stored anomalies outside the normal bands. The rest are jumps,
    whose count depends on micro-batch boundaries.
    """
    lake = Lake.at(spark, base)
    source = FolderTopic(TOPIC_NAME, TOPIC_MESSAGES.stream_path(spark, data_dir))
    with TelemetryApp(source, lake, lake.checkpoints.uri).running(
        every(0.1)
    ) as streams:
        wait_until_idle(streams)

    window_start = floor_time("event_timestamp", FIVE_MINUTES).alias("window_start")
    anomalies = lake.anomalies.read().select(
        window_start, is_out_of_band().alias("out_of_band")
    )
    return (
        lake.silver.read()
        .select(window_start)
        .unionByName(anomalies, allowMissingColumns=True)
        .groupBy("window_start")
        .agg(
            F.count_if(F.isnull("out_of_band")).alias("readings"),
            F.count_if("out_of_band").alias("band_anomalies"),
            F.count("out_of_band").alias("anomalies"),
        )
        .join(lake.gold.read(), "window_start", "left")
        .select("window_start", "readings", *MEANS.names, "band_anomalies", "anomalies")
    )


def checkpoint_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the four streams halfway, restart them twice and return hourly row counts per table.

    This simulates an outage. The first restart consumes the rest of the topic and the second has no
    new data, so lost or duplicated rows show up in the counts. Only out-of-band anomalies are
    counted, because jumps depend on where the streams stopped.
    """
    lake = Lake.scratch(spark)
    records = TOPIC_MESSAGES.read(spark, data_dir)
    with staged(records, split_at_midpoint(records, "kafka_timestamp")) as batches:
        app = TelemetryApp(FolderTopic(TOPIC_NAME, batches.pattern), lake)
        for _ in batches:
            app.catch_up()
        app.catch_up()

    timestamps_by_table = {
        "bronze": lake.bronze.read().select("kafka_timestamp"),
        "silver": lake.silver.read().select("event_timestamp"),
        "gold": lake.gold.read().select("window_start"),
        "anomalies": lake.anomalies.read()
        .filter(is_out_of_band())
        .select("event_timestamp"),
    }
    labelled_dfs = [
        df.select(F.lit(name), "*") for name, df in timestamps_by_table.items()
    ]
    return (
        reduce(DataFrame.union, labelled_dfs)
        .toDF("table_name", "time")
        .groupBy("table_name", floor_time("time", HOUR).alias("hour_start"))
        .agg(F.count("*").alias("row_count"))
    )


CHECKPOINT_RESUME_SQL = f"""
WITH readings AS MATERIALIZED {sql.TOPIC_READINGS}
SELECT table_name, time_bucket(INTERVAL 1 HOUR, t) AS hour_start, count(*) AS row_count
FROM (
    SELECT 'bronze' AS table_name, kafka_timestamp AS t FROM readings
    UNION ALL SELECT 'silver', event_timestamp FROM readings
    UNION ALL SELECT DISTINCT 'gold', {sql.WINDOW} FROM readings WHERE event_timestamp IS NOT NULL
    UNION ALL SELECT 'anomalies', event_timestamp FROM readings WHERE {sql.IS_OUT_OF_BAND})
GROUP BY ALL
"""


def resume_after_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover a lake from checkpoint loss, resume streaming and count each table's rows per window.

    To simulate the loss, the streams build a lake from the snapshot's bronze rows using temporary
    checkpoints. During recovery, the topic only contains records up to bronze's highest offsets.
    The remaining records are then delivered and the application is restarted twice.
    """
    lake = Lake.scratch(spark)
    records = TOPIC_MESSAGES.read(spark, data_dir)
    max_offsets = BRONZE_MESSAGES.read(spark, data_dir).groupBy("kafka_partition")
    max_offsets = max_offsets.agg(F.max("kafka_offset").alias("stored_offset"))
    batch_index = F.when(F.col("kafka_offset") <= F.col("stored_offset"), 0).otherwise(
        1
    )
    with staged(
        join_skewed(records, max_offsets, ["kafka_partition"], "left"), batch_index
    ) as batches:
        app = TelemetryApp(FolderTopic(TOPIC_NAME, batches.pattern), lake)
        with temporary_folder(lake.folder, "_lost") as checkpoints:
            backfill_lake = replace(lake, checkpoint_base=checkpoints.uri)
            history = BRONZE_MESSAGES.read_stream(spark, data_dir)
            finish(append_stream(history, backfill_lake.bronze, AVAILABLE_NOW))
            replace(app, lake=backfill_lake).derive()
        batches.deliver(0)
        app.recover()
        batches.deliver(1)
        app.catch_up()
        app.catch_up()

    counts = count_rows_per_window(
        bronze_rows=decode(lake.bronze.read()),
        readings=lake.silver.read(),
        band_anomalies=lake.anomalies.read().filter(is_out_of_band()),
    )
    return counts.join(lake.gold.read(), "window_start", "left").select(
        "window_start",
        "bronze_rows",
        "readings",
        "avg_c",
        "avg_pressure",
        "band_anomalies",
    )


_EACH_RECORD_ONCE = f"""(
    SELECT DISTINCT ON ({sql.RECORD}) {sql.RECORD}, payload
    FROM (SELECT * FROM bronze_messages UNION ALL BY NAME SELECT * FROM {sql.TOPIC_TEXT})
    ORDER BY ingress_timestamp NULLS LAST)"""

RESUME_AFTER_BACKFILL_SQL = f"""
SELECT {sql.WINDOW} AS window_start, count(*) AS bronze_rows, count(*) AS readings,
    avg(temp_c) FILTER (event_timestamp IS NOT NULL) AS avg_c,
    avg(pressure) FILTER (event_timestamp IS NOT NULL) AS avg_pressure,
    {sql.count_if(sql.IS_OUT_OF_BAND)} AS band_anomalies
FROM {sql.decode_messages(_EACH_RECORD_ONCE)}
GROUP BY 1
"""


def lake_anomaly_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored anomalies with those recomputed from the full silver table.

    An existing lake is audited in place. Given a snapshot, the application first builds an ORC lake
    with silver partitioned by date, replaying the topic in four-hour batches.
    """
    if (lake := Lake.at(spark, data_dir)).silver.folder.exists():
        return audit_anomalies(lake)
    lake = replace(Lake.scratch(spark), format=ORC, silver_layout=by_date())
    batch_index = period_index("kafka_timestamp", ARRIVAL_PERIOD)
    with staged(TOPIC_MESSAGES.read(spark, data_dir), batch_index) as batches:
        for _ in batches:
            TelemetryApp(FolderTopic(TOPIC_NAME, batches.pattern), lake).catch_up()
    return audit_anomalies(lake)


_BY_ARRIVAL = "chip_id, time_bucket(INTERVAL 4 HOURS, kafka_timestamp)"

LAKE_ANOMALY_AUDIT_SQL = f"""
WITH readings AS MATERIALIZED {sql.TOPIC_READINGS}
SELECT chip_id, event_timestamp, {sql.count_if("is_stored")} AS stored_anomalies,
    {sql.count_if("NOT is_stored")} AS batch_anomalies
FROM (
    SELECT *, true AS is_stored FROM {sql.apply_rules(sql.with_previous_reading("readings", _BY_ARRIVAL))}
    UNION ALL
    SELECT *, false FROM {sql.apply_rules(sql.with_previous_reading("readings"))})
WHERE is_anomaly
GROUP BY 1, 2
"""


def gold_live_reads(
    spark: SparkSession, data_dir: str, as_of: datetime = _EVENING
) -> DataFrame:
    """Inject a gold write failure, restart the stream and return what a reader sees at each stage.

    This simulates a dashboard reading the table. The topic is split into two batches at ``as_of``,
    and the second write fails after its files are written but before they are published.
    """
    lake, snapshots = Lake.scratch(spark), {}

    def capture_snapshot(read_point: str) -> None:
        snapshots[read_point] = Lake(spark, lake.base).gold.snapshot()

    def capture_and_fail(_: DataFrame) -> None:
        capture_snapshot("during")
        raise OSError("rehearsed failure")

    topic_records = TOPIC_MESSAGES.read(spark, data_dir)
    with staged(topic_records, split_at_times([as_of], "kafka_timestamp")) as batches:
        batches.deliver(0)
        records = spark.readStream.schema(TOPIC).parquet(batches.pattern)
        readings = decode(to_bronze(records, TOPIC_NAME))
        finish(start_gold(readings, lake, AVAILABLE_NOW))
        capture_snapshot("before")
        batches.deliver(1)
        try:
            finish(start_gold(readings, lake, AVAILABLE_NOW, audit=capture_and_fail))
            capture_snapshot("during")
        except StreamingQueryException:
            if "during" not in snapshots:
                raise
        capture_snapshot("failed")
        finish(start_gold(readings, lake, AVAILABLE_NOW))
        capture_snapshot("after")
    labelled_dfs = [
        df.select(F.lit(point).alias("read_point"), "*")
        for point, df in snapshots.items()
    ]
    return reduce(DataFrame.union, labelled_dfs)


GOLD_LIVE_READS_SQL = f"""
SELECT read_point, {sql.WINDOW} AS window_start, window_start + INTERVAL 5 MINUTES AS window_end,
    {sql.MEANS}
FROM (
    SELECT *, unnest(
        if(kafka_timestamp < TIMESTAMPTZ '{_EVENING}', ['before', 'during', 'failed'], [])
        || ['after']) AS read_point
    FROM {sql.TOPIC_READINGS})
WHERE event_timestamp IS NOT NULL
GROUP BY 1, 2
"""
