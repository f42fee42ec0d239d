"""Explicit schemas for messages and core tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema(*bases: StructType, **fields: DataType) -> StructType:
    """Concatenate the ``bases`` schemas and append ``fields`` as nullable columns."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


# Location fields from a device's IP geolocation lookup.
PLACE_COLUMNS = (
    "ip",
    "hostname",
    "city",
    "region",
    "country",
    "loc",
    "org",
    "postal",
    "timezone",
)
PLACE = schema(**dict.fromkeys(PLACE_COLUMNS, STRING))

# Sensor measurements; temperature is a [Celsius, Fahrenheit] array.
MEASURES = schema(altitude=DOUBLE, pressure=DOUBLE, temperature=ArrayType(DOUBLE))

# The three nesting levels of a message. Each embeds the next as a JSON string.
ENVELOPE = schema(timestamp=STRING, reading=STRING)
READING = schema(schema(chip_id=STRING), MEASURES, location=STRING)
LOCATION = schema(PLACE, readme=STRING)

BROKER_FIELDS = schema(
    topic=STRING,
    kafka_partition=INT,
    kafka_offset=LONG,
    kafka_timestamp=TIMESTAMP,
    timestamp_type=INT,
)
TOPIC = schema(BROKER_FIELDS, kafka_key=BINARY, kafka_value=BINARY)
BRONZE = schema(
    BROKER_FIELDS,
    payload=STRING,
    mqtt_enqueued_timestamp=TIMESTAMP,
    ingress_timestamp=TIMESTAMP,
)
SILVER = schema(schema(event_timestamp=TIMESTAMP, chip_id=STRING), MEASURES, PLACE)
MEANS = schema(avg_c=DOUBLE, avg_f=DOUBLE, avg_altitude=DOUBLE, avg_pressure=DOUBLE)
GOLD = schema(schema(window_start=TIMESTAMP, window_end=TIMESTAMP), MEANS)
ANOMALIES = schema(
    SILVER,
    temp_c=DOUBLE,
    temp_f=DOUBLE,
    prev_temp_c=DOUBLE,
    temp_change_rate=DOUBLE,
    pressure_change_rate=DOUBLE,
    is_anomaly=BOOLEAN,
)

CHIP_LIMITS = schema(
    limit_id=LONG,
    chip_id=STRING,
    valid_from=TIMESTAMP,
    temp_min=DOUBLE,
    temp_max=DOUBLE,
    pressure_min=DOUBLE,
    pressure_max=DOUBLE,
    temp_jump=DOUBLE,
    pressure_jump=DOUBLE,
)
FAULT_REVIEWS = schema(
    review_id=LONG,
    chip_id=STRING,
    hour_start=TIMESTAMP,
    is_fault=BOOLEAN,
    reviewed_at=TIMESTAMP,
)
