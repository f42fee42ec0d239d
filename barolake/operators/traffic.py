"""Traffic reports: Kafka partition skew, redelivered readings and firmware defect rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barolake.functions.clock import HOUR, floor_time, micros_between
from barolake.operators.decode import decode, validate
from barolake.operators.readings import READING_KEY, filter_identified
from barolake.schemas import MEASURES


def compute_partition_balance(
    records: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Compute hourly traffic per Kafka partition and the share from its busiest key.

    ``load`` is the partition's record count divided by that hour's average across
    ``num_partitions``, including idle partitions. The default is the number of distinct partitions
    in ``records``. High load from one hot key calls for a different partition key; high load from
    many keys calls for more partitions.
    """
    num_partitions = (
        num_partitions or records.select("kafka_partition").distinct().count() or 1
    )
    hour = floor_time("kafka_timestamp", HOUR).alias("hour_start")
    count_and_key = F.when(F.isnotnull("kafka_key"), F.struct("records", "kafka_key"))
    avg_records = (
        F.sum("records").over(Window.partitionBy("hour_start")) / num_partitions
    )
    return (
        records.groupBy(hour, "kafka_partition", "kafka_key")
        .agg(
            F.count("*").alias("records"), F.sum(F.length("kafka_value")).alias("bytes")
        )
        .groupBy("hour_start", "kafka_partition")
        .agg(
            F.max(count_and_key).alias("busiest"),
            F.sum("records").alias("records"),
            F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"),
            F.count("kafka_key").alias("keys"),
        )
        .withColumn("load", F.col("records") / avg_records)
        .withColumn("busiest_key_hex", F.hex("busiest.kafka_key"))
        .withColumn("busiest_key_share", F.col("busiest.records") / F.col("records"))
        .drop("busiest")
    )


def build_redelivery_report(messages: DataFrame) -> DataFrame:
    """Count each chip's redelivered readings and how many of them have conflicting values.

    ``longest_resend_us`` is the state retention that bounded-state deduplication would need.
    """
    resend_span_us = micros_between(F.min("kafka_timestamp"), F.max("kafka_timestamp"))
    return (
        filter_identified(decode(messages, keep=["kafka_timestamp"]))
        .groupBy(*READING_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct(F.struct(*MEASURES.names)).alias("versions"),
            resend_span_us.alias("span"),
        )
        .groupBy("chip_id")
        .agg(
            F.sum("copies").alias("messages"),
            F.count("*").alias("readings"),
            F.count_if(F.col("copies") > 1).alias("resent"),
            F.count_if(F.col("versions") > 1).alias("changed"),
            F.max("span").alias("longest_resend_us"),
        )
    )


def compute_firmware_defect_rates(messages: DataFrame) -> DataFrame:
    """Compute each firmware version's share of messages by outcome: usable or a rejection reason.

    The version comes from the envelope's ``firmware`` key. Messages without one are grouped under null.
    """
    firmware = F.when(
        F.isnotnull("envelope"), F.get_json_object("payload", "$.firmware")
    )
    firmware_total = F.sum("messages").over(Window.partitionBy("firmware"))
    return (
        validate(messages, keep=["payload", "envelope"])
        .groupBy(
            firmware.alias("firmware"),
            F.coalesce("reason", F.lit("usable")).alias("outcome"),
        )
        .agg(F.count("*").alias("messages"), F.count_distinct("chip_id").alias("chips"))
        .withColumn("share", F.col("messages") / firmware_total)
    )
