"""Ingestion health checks for completeness, duplicates, latency and schema drift."""

from collections.abc import Sequence
from datetime import timedelta
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barolake import schemas
from barolake.functions.clock import (
    FIVE_MINUTES,
    HOUR,
    MINUTE,
    floor_time,
    to_micros,
    micros_between,
    shift_timestamp,
)
from barolake.functions.columns import any_of, explode_rows, with_pushdown_barrier
from barolake.functions.messages import (
    extract_json_object,
    json_type,
    mark_strings,
    parse_json,
)
from barolake.operators.decode import decode, with_event_time
from barolake.operators.joins import join_skewed
from barolake.operators.quantiles import exact_percentiles
from barolake.operators.readings import CHIP_KEY, filter_identified
from barolake.operators.series import Series, running_max, running_min
from barolake.sources.scratch import materialize

MESSAGE_LEVELS = {
    "envelope": schemas.ENVELOPE,
    "reading": schemas.READING,
    "location": schemas.LOCATION,
}


def detect_schema_drift(bronze: DataFrame) -> DataFrame:
    """Report observed fields and JSON types per nesting level, and whether each field is declared.

    Messages are aggregated by shape first, so keys are exploded per shape rather than per message.
    """
    is_known = any_of(
        (F.col("level") == name) & F.col("field").isin(schema.names)
        for name, schema in MESSAGE_LEVELS.items()
    )
    type_marker = _last_value_for_key(F.col("keys"), F.col("marks"), F.col("field"))
    return (
        _extract_message_shapes(bronze)
        .groupBy("level", "keys", "marks")
        .agg(
            F.count("*").alias("messages"), F.min("kafka_timestamp").alias("first_seen")
        )
        .withColumn("field", F.explode(F.array_distinct("keys")))
        .groupBy("level", "field", json_type(type_marker).alias("json_type"))
        .agg(
            F.sum("messages").alias("messages"), F.min("first_seen").alias("first_seen")
        )
        .withColumn("is_known", is_known)
    )


def find_offset_gaps(bronze: DataFrame, records: DataFrame) -> DataFrame:
    """Find offset ranges missing from bronze and count the offsets recoverable from ``records``.

    A gap spans the offsets between two consecutive ranges of stored offsets.
    """
    boundaries = materialize(
        _find_offset_boundaries(_build_offset_bitmaps(bronze, records))
    )
    kind, offset = F.col("kind"), F.col("offset")
    first = F.col("first_missing")
    last = F.col("last_missing")
    return (
        Series.of_rows(boundaries, ["kafka_partition"], ["offset", "kind"])
        .with_running(first_missing=running_max(F.when(kind == "ends", offset + 1)))
        .rows.groupBy("kafka_partition", "first_missing")
        .agg(
            F.max(F.when(kind == "resumes", offset)).alias("last_missing"),
            F.sum(F.when(kind == "on_topic", F.col("records")).otherwise(0)).alias(
                "recoverable"
            ),
        )
        .filter(first <= last)
        .select(
            "kafka_partition",
            first,
            last,
            (last - first + 1).alias("missing"),
            "recoverable",
        )
    )


def compute_topic_backlog(bronze: DataFrame, records: DataFrame) -> DataFrame:
    """Compute bronze's consumer lag and replayed row count for each Kafka partition."""
    bronze_stats = materialize(
        bronze.groupBy("kafka_partition", _offset_word_index())
        .agg(
            F.max("kafka_offset").alias("highest"),
            (F.count("*") - F.bit_count(F.bit_or(_offset_bit_mask()))).alias("repeats"),
        )
        .groupBy("kafka_partition")
        .agg(
            F.max("highest").alias("stored_offset"), F.sum("repeats").alias("replayed")
        )
    )
    is_pending = F.coalesce(F.col("kafka_offset") > F.col("stored_offset"), F.lit(True))
    topic_stats = (
        join_skewed(records, bronze_stats, ["kafka_partition"], "left")
        .groupBy("kafka_partition")
        .agg(
            F.max("kafka_offset").alias("latest_offset"),
            F.count_if(is_pending).alias("pending"),
            F.min(F.when(is_pending, F.col("kafka_timestamp"))).alias("oldest_pending"),
        )
    )
    lag_cols = ("stored_offset", "latest_offset", "pending", "oldest_pending")
    return (
        bronze_stats.join(topic_stats, "kafka_partition", "full")
        .fillna(0, subset=["pending", "replayed"])
        .select("kafka_partition", *lag_cols, "replayed")
    )


def compute_ingest_latency(bronze: DataFrame) -> DataFrame:
    """Compute exact hourly percentiles of device-to-broker and broker-to-bronze latency."""
    enqueued_col = "mqtt_enqueued_timestamp"
    latencies = with_event_time(bronze).select(
        floor_time(enqueued_col, HOUR).alias("hour_start"),
        micros_between("event_timestamp", enqueued_col).alias("device"),
        micros_between(enqueued_col, "ingress_timestamp").alias("ingest"),
    )
    percentiles = {
        "device_p50_us": ("device", 50),
        "device_p95_us": ("device", 95),
        "ingest_p50_us": ("ingest", 50),
        "ingest_p95_us": ("ingest", 95),
        "ingest_max_us": ("ingest", 100),
    }
    hourly_df = exact_percentiles(materialize(latencies), ["hour_start"], percentiles)
    return hourly_df.select(
        "hour_start", F.col("ingest_count").alias("messages"), *percentiles
    )


def compute_late_arrival_loss(
    bronze: DataFrame,
    delay_minutes: Sequence[int] = (1, 5, 15, 60, 360, 1440),
    max_lead: timedelta = FIVE_MINUTES,
) -> DataFrame:
    """Count dropped readings and affected five-minute windows for each candidate watermark delay.

    Lateness is measured against the maximum event time seen before a reading arrived. Readings
    more than ``max_lead`` ahead of broker time are excluded as device clock errors.
    """
    arrivals = (
        with_event_time(bronze)
        .filter(
            F.col("event_timestamp") <= shift_timestamp("kafka_timestamp", max_lead)
        )
        .select(F.lit("all").alias("fleet"), "kafka_timestamp", "event_timestamp")
    )
    # Break ties by event time so that rows arriving together never make each other late.
    order_cols = ["kafka_timestamp", "event_timestamp"]
    arrival_series = Series.of_counted_rows(
        materialize(arrivals), ["fleet"], order_cols
    )
    lateness = micros_between("event_timestamp", "newest")
    delays = {f"late_{minutes}": minutes for minutes in delay_minutes}
    late_counts = [
        F.sum(F.when(lateness > to_micros(minutes * MINUTE), F.col("copies"))).alias(
            name
        )
        for name, minutes in delays.items()
    ]
    totals = (
        arrival_series.with_running(newest=running_max("event_timestamp"))
        .rows.groupBy(floor_time("event_timestamp", FIVE_MINUTES))
        .agg(F.sum("copies").alias("readings"), *late_counts)
        .agg(
            *[
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("readings", *delays)
            ],
            *[F.count(name).alias(f"{name}_windows") for name in delays],
        )
    )
    result_rows = [
        {
            "delay_minutes": F.lit(minutes),
            "readings": "readings",
            "late_readings": name,
            "windows_affected": f"{name}_windows",
        }
        for name, minutes in delays.items()
    ]
    return totals.select(explode_rows(*result_rows))


def compute_clock_skew(bronze: DataFrame) -> DataFrame:
    """Compute each chip's median clock skew (device minus broker) and out-of-order count."""
    arrivals = materialize(
        filter_identified(decode(bronze, keep=["kafka_timestamp"]))
        .groupBy("chip_id", "event_timestamp")
        .agg(F.min("kafka_timestamp").alias("arrival"))
    )
    skews = arrivals.withColumn("skew", micros_between("arrival", "event_timestamp"))
    medians = exact_percentiles(skews, CHIP_KEY, {"median_skew_us": ("skew", 50)})
    arrivals_with_age = arrivals.withColumn("age", -F.unix_micros("event_timestamp"))
    out_of_order_counts = (
        Series.of_rows(arrivals_with_age, CHIP_KEY, ["age"])
        .with_running(first_arrival=running_min("arrival"))
        .rows.groupBy("chip_id")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(F.col("first_arrival") < F.col("arrival")).alias("out_of_order"),
        )
    )
    return out_of_order_counts.join(medians, "chip_id").select(
        "chip_id", "readings", "median_skew_us", "out_of_order"
    )


def _extract_message_shapes(bronze: DataFrame) -> DataFrame:
    """Return one row per message and nesting level, with ``keys`` and type markers (``marks``)."""
    parsed_df, shapes = bronze, []
    raw = F.col("payload")
    marked = mark_strings("payload")
    for level, next_level in zip_longest(MESSAGE_LEVELS, list(MESSAGE_LEVELS)[1:]):
        parsed_json = F.struct(
            parse_json(raw).alias("plain"), parse_json(marked).alias("marked")
        )
        parsed_df = parsed_df.withColumn(level, with_pushdown_barrier(parsed_json))
        fields = extract_json_object(f"{level}.plain")
        keys = F.map_keys(fields)
        values = F.map_values(extract_json_object(f"{level}.marked"))
        type_markers = F.transform(values, lambda value: F.substring(value, 1, 1))
        shapes.append({"level": F.lit(level), "keys": keys, "marks": type_markers})

        raw = _last_value_for_key(keys, F.map_values(fields), F.lit(next_level))
        marked = _last_value_for_key(keys, values, F.lit(next_level))
        # Nested objects are already marked. Re-mark strings, whose quotes may have been escaped.
        marked = F.when(marked.startswith(" "), mark_strings(marked)).otherwise(marked)
    return parsed_df.select("kafka_timestamp", explode_rows(*shapes))


def _last_value_for_key(keys: Column, values: Column, key: Column) -> Column:
    """Return the value for ``key``, resolving duplicate JSON keys to the last occurrence."""
    return F.get(
        values, F.array_size(keys) - F.array_position(F.reverse(keys), key).cast("int")
    )


def _offset_word_index() -> Column:
    return F.shiftright("kafka_offset", 6).alias("word")


def _offset_bit_mask() -> Column:
    return F.expr("shiftleft(1L, cast(kafka_offset & 63 AS int))")


def _build_offset_bitmaps(bronze: DataFrame, records: DataFrame) -> DataFrame:
    """Encode bronze and topic offsets as 64-bit bitmaps so that only the bitmaps are shuffled."""
    bronze_bits = bronze.select(
        "kafka_partition", _offset_word_index(), _offset_bit_mask().alias("stored")
    )
    topic_bits = records.select(
        "kafka_partition", _offset_word_index(), _offset_bit_mask().alias("on_topic")
    )
    return (
        bronze_bits.unionByName(topic_bits, allowMissingColumns=True)
        .groupBy("kafka_partition", "word")
        .agg(
            *[
                F.coalesce(F.bit_or(name), F.lit(0)).alias(name)
                for name in ("stored", "on_topic")
            ]
        )
    )


def _find_offset_boundaries(bitmaps: DataFrame) -> DataFrame:
    """Return the boundaries of stored offset ranges and the offsets found only ``on_topic``.

    ``ends`` marks the last offset of a range and ``resumes`` the offset just before one starts.
    The ``kind`` values sort in the order in which they must be processed at the same offset.
    """
    stored, bit = F.col("stored"), F.col("bit")
    offset = F.col("word") * 64 + bit

    def and_not(bits: Column, other: Column) -> Column:
        return F.bit_get(bits.bitwiseAND(F.bitwise_not(other)), bit).cast("int")

    # A bitmap word with no stored offsets lies entirely within one gap, so count it in one row.
    is_empty = stored == 0
    topic_only = F.when(is_empty, F.bit_count("on_topic")).otherwise(
        and_not(F.col("on_topic"), stored)
    )
    is_range_end = and_not(stored, F.shiftrightunsigned(stored, 1))
    is_range_start = and_not(stored, F.shiftleft(stored, 1))
    boundaries = explode_rows(
        {"offset": offset, "kind": F.lit("ends"), "records": is_range_end},
        {"offset": offset, "kind": F.lit("on_topic"), "records": topic_only},
        {"offset": offset - 1, "kind": F.lit("resumes"), "records": is_range_start},
    )
    return (
        bitmaps.withColumn(
            "bit", F.explode(F.sequence(F.lit(0), F.when(is_empty, 0).otherwise(63)))
        )
        .select("kafka_partition", boundaries)
        .filter(F.col("records") > 0)
    )
