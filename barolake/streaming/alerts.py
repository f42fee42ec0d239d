"""Streaming alerts for out-of-band readings, sustained out-of-band runs and inactive chips."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barolake.functions.clock import HOUR, to_micros
from barolake.functions.measures import celsius, finite_or_null
from barolake.functions.rules import DEFAULT_LIMITS, Limits, is_out_of_band
from barolake.operators.decode import decode
from barolake.operators.readings import select_climate_columns
from barolake.operators.runs import (
    INTERVAL_SCHEMA,
    merge_sessions,
    track_out_of_band_runs,
    build_session_fragments,
    select_open_runs,
    select_sustained_alerts,
)
from barolake.schemas import DOUBLE, LONG, STRING, TIMESTAMP, schema
from barolake.sources.scratch import cached
from barolake.sources.tables import Lake, Table
from barolake.sources.topics import Topic
from barolake.streaming.carryover import BatchStateStore
from barolake.streaming.sinks import (
    DEFAULT_TRIGGER,
    Trigger,
    append_if_any,
    for_each_batch,
    publish_stream,
)

ALERT_MESSAGE = schema(
    chip_id=STRING,
    event_timestamp=TIMESTAMP,
    temp_c=DOUBLE,
    pressure=DOUBLE,
    city=STRING,
)
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}


def to_alert_messages(
    readings: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Serialize each out-of-band reading as a JSON message keyed by chip. NaN is sent as null."""
    alerts = readings.filter(is_out_of_band(limits)).withColumns(
        {"temp_c": finite_or_null(celsius()), "pressure": finite_or_null("pressure")}
    )
    body = F.to_json(F.struct(*ALERT_MESSAGE.names), _JSON_OPTIONS)
    return alerts.select(F.col("chip_id").cast("binary"), body.cast("binary")).toDF(
        "key", "value"
    )


def from_alert_messages(messages: DataFrame) -> DataFrame:
    """Deserialize ``to_alert_messages`` output into ``message_key`` and the alert fields."""
    body = F.from_json(F.col("value").cast("string"), ALERT_MESSAGE, _JSON_OPTIONS)
    parsed_df = messages.select(
        F.col("key").cast("string").alias("message_key"), body.alias("body")
    )
    return parsed_df.select("message_key", "body.*")


def start_alert_messages(
    readings: DataFrame,
    destination: Topic,
    lake: Lake,
    trigger: Trigger = DEFAULT_TRIGGER,
    limits: Limits = DEFAULT_LIMITS,
) -> StreamingQuery:
    """Publish every out-of-band reading to ``destination``. The lake holds only the checkpoint."""
    checkpoint = lake.checkpoints / "alert_messages"
    return publish_stream(
        to_alert_messages(readings, limits), destination, checkpoint, trigger
    )


def sustained_alerts_table(lake: Lake) -> Table:
    """Return the table with one row per out-of-band run that reached the minimum duration."""
    alert_schema = schema(
        chip_id=STRING, started_at=TIMESTAMP, alerted_at=TIMESTAMP, readings=LONG
    )
    return lake.table("sustained_alerts", alert_schema)


def start_sustained_alerts(
    readings: DataFrame,
    lake: Lake,
    trigger: Trigger = DEFAULT_TRIGGER,
    length: timedelta = timedelta(minutes=30),
    gap: timedelta = HOUR,
    limits: Limits = DEFAULT_LIMITS,
) -> StreamingQuery:
    """Alert once when a chip has been out of band for ``length``. Assumes event-time order.

    State between batches is limited to a few rows per chip. A reading from a faulty device clock
    forms a separate run and does not affect the actual one.
    """
    table = sustained_alerts_table(lake)
    state_store = BatchStateStore(table.checkpoint, INTERVAL_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(
            track_out_of_band_runs(
                batch, state_store.load(batch_id), length, gap, limits
            )
        ) as runs:
            append_if_any(table, select_sustained_alerts(runs), batch_id)
            state_store.save(select_open_runs(runs), batch_id)

    return for_each_batch(
        select_climate_columns(readings), table, process_batch, trigger
    )


def silence_alerts_table(lake: Lake) -> Table:
    """Return the table with one row per chip inactivity alert, holding the session that ended."""
    return lake.table("silence_alerts", INTERVAL_SCHEMA)


def start_silence_alerts(
    messages: DataFrame,
    lake: Lake,
    trigger: Trigger = DEFAULT_TRIGGER,
    silence: timedelta = HOUR,
) -> StreamingQuery:
    """Alert once when a chip is inactive for longer than ``silence`` while others keep reporting.

    Assumes messages are in arrival order. Only broker timestamps are used, so neither clock skew
    nor a stalled stream raises an alert. State between batches is one row per active chip.
    """
    table = silence_alerts_table(lake)
    state_store = BatchStateStore(table.checkpoint, INTERVAL_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        fragments = build_session_fragments(batch, silence).unionByName(
            state_store.load(batch_id)
        )
        with cached(merge_sessions(fragments, silence)) as sessions:
            last_seen_micros = F.unix_micros("ended_at")
            stream_time_micros = sessions.agg(F.max(last_seen_micros)).first()[0]
            is_inactive = F.lit(stream_time_micros) - last_seen_micros > to_micros(
                silence
            )
            append_if_any(table, sessions.filter(is_inactive), batch_id)
            state_store.save(sessions.filter(~is_inactive), batch_id)

    arrival_time = F.col("kafka_timestamp").alias("event_timestamp")
    arrivals = decode(messages, keep=["kafka_timestamp"]).select(
        "chip_id", arrival_time
    )
    return for_each_batch(arrivals, table, process_batch, trigger)
