"""Convert broker records to bronze rows and decode them into typed readings.

All steps are shuffle-free and support streaming.
"""

from collections.abc import Sequence
from datetime import datetime
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from barolake.functions.clock import timestamp_literal
from barolake.functions.columns import with_pushdown_barrier
from barolake.functions.measures import celsius, fahrenheit, is_missing
from barolake.functions.messages import (
    unquoted_number,
    parse_epoch_nanos,
    extract_json_object,
    parse_json,
    decode_payload,
    temperature_pair,
)
from barolake.schemas import (
    BRONZE,
    DOUBLE,
    ENVELOPE,
    PLACE,
    PLACE_COLUMNS,
    READING,
    SILVER,
    schema,
)

RECORD_KEY = ("kafka_partition", "kafka_offset")

# Base schema and source text column for each JSON nesting level.
LEVELS = {
    "envelope": (ENVELOPE, "payload"),
    "reading": (READING, "envelope.reading"),
    "location": (PLACE, "reading.location"),
}


class AddedField(NamedTuple):
    """An extra field sent by newer boards, with its JSON nesting level and Spark DDL type."""

    name: str
    level: Literal["envelope", "reading", "location"]
    data_type: str


def to_bronze(records: DataFrame, topic: str, now: datetime | None = None) -> DataFrame:
    """Convert broker records to bronze rows with a text payload, topic and ingestion timestamp."""
    bronze_cols = {
        "topic": F.lit(topic),
        "payload": decode_payload("kafka_value"),
        "mqtt_enqueued_timestamp": F.col("kafka_timestamp"),
        "ingress_timestamp": (
            F.current_timestamp() if now is None else timestamp_literal(now)
        ),
    }
    return records.withColumns(bronze_cols).select(*BRONZE.names)


def with_event_time(messages: DataFrame, added: Sequence[AddedField] = ()) -> DataFrame:
    """Add ``envelope`` and ``event_timestamp``, parsing only the outermost JSON level."""
    envelopes = _with_parsed_level(
        messages, "envelope", with_pushdown_barrier(_parse_level("envelope", added))
    )
    return envelopes.withColumn(
        "event_timestamp", parse_epoch_nanos("envelope.timestamp")
    )


def with_levels(messages: DataFrame, added: Sequence[AddedField] = ()) -> DataFrame:
    """Add the event time and the structs ``envelope``, ``reading`` and ``location``.

    A level that is not a JSON object is null, as are the levels nested in it. Each level is parsed
    once, and ``location`` is only parsed if it is used.
    """
    reading = with_pushdown_barrier(_parse_level("reading", added))
    readings = _with_parsed_level(with_event_time(messages, added), "reading", reading)
    return _with_parsed_level(readings, "location", _parse_level("location", added))


def decode(
    messages: DataFrame,
    keep: Sequence[str] = (),
    strict: bool = False,
    added: Sequence[AddedField] = (),
) -> DataFrame:
    """Decode each ``payload`` to a silver row, plus ``added`` fields and ``keep`` columns or levels.

    Unparseable fields become null, so malformed messages do not fail the job. With ``strict``, a
    non-integer timestamp or a temperature array with fewer than two values raises an error instead.
    """
    added_cols = [
        _extract_field(field.level, field.name, field.data_type).alias(field.name)
        for field in added
    ]
    return _with_silver_columns(messages, strict, added).select(
        *SILVER.names, *added_cols, *keep
    )


def validate(
    messages: DataFrame, keep: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Decode messages as in ``decode`` and add the first rejection ``reason``, or null if valid.

    Only unusable readings are rejected. Anomalous values are handled by the detector.
    """
    reason = (
        F.when(F.coalesce(F.trim("payload"), F.lit("")) == "", "empty")
        .when(F.isnull("envelope"), "bad_envelope")
        .when(F.isnull("reading"), "bad_reading")
        .when(F.isnull("event_timestamp"), "bad_timestamp")
        .when(F.coalesce("chip_id", F.lit("")) == "", "no_chip")
        .when(is_missing(celsius()) | is_missing(fahrenheit()), "bad_temperature")
        .when(is_missing("pressure"), "bad_pressure")
    )
    readings = _with_silver_columns(messages, strict)
    return readings.select(*SILVER.names, *keep, reason.alias("reason"))


def _with_parsed_level(df: DataFrame, level: str, parsed: Column) -> DataFrame:
    return df.withColumn(level, parsed).withColumn(level, extract_json_object(level))


def _parse_level(level: str, added: Sequence[AddedField]) -> Column:
    base_schema, json_col = LEVELS[level]
    added_types = {
        f.name: DataType.fromDDL(f.data_type) for f in added if f.level == level
    }
    return parse_json(json_col, schema(base_schema, **added_types))


def _with_silver_columns(
    messages: DataFrame, strict: bool, added: Sequence[AddedField] = ()
) -> DataFrame:
    parsed = with_levels(messages, added)
    if strict:
        parsed = parsed.filter(_fail_if_malformed())
    return parsed.withColumns(
        {
            "chip_id": F.col("reading.chip_id"),
            "altitude": _extract_field("reading", "altitude", "double"),
            "pressure": _extract_field("reading", "pressure", "double"),
            "temperature": temperature_pair("reading.temperature", "payload"),
            **{name: F.col(f"location.{name}") for name in PLACE_COLUMNS},
        }
    )


def _extract_field(level: str, name: str, data_type: str) -> Column:
    value = F.col(level)[name]
    path = *list(LEVELS)[1 : list(LEVELS).index(level) + 1], name
    return (
        unquoted_number(value, "payload", path)
        if data_type == DOUBLE.simpleString()
        else value
    )


def _fail_if_malformed() -> Column:
    has_invalid_timestamp = F.isnotnull("envelope.timestamp") & F.isnull(
        "event_timestamp"
    )
    has_too_few_temperatures = F.array_size("reading.temperature") < 2

    def raise_with_payload(reason: str) -> Column:
        return F.raise_error(F.concat(F.lit(f"{reason} in message: "), "payload"))

    return (
        F.when(has_invalid_timestamp, raise_with_payload("timestamp is not an integer"))
        .when(
            has_too_few_temperatures, raise_with_payload("fewer than two temperatures")
        )
        .otherwise(True)
    )
