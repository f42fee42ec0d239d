"""DuckDB SQL fragments shared by the jobs. Each relation is a subquery in parentheses."""

from barolake.schemas import PLACE_COLUMNS

AS_OF = "TIMESTAMPTZ '2025-03-31 00:00:00+00'"
TEST_FROM = "TIMESTAMPTZ '2025-03-30 00:00:00+00'"

RECORD = "kafka_partition, kafka_offset"
PLACE = ", ".join(PLACE_COLUMNS)
FLAT_SILVER = f"event_timestamp, chip_id, altitude, pressure, temp_c, temp_f, {PLACE}"

WINDOW = "time_bucket(INTERVAL 5 MINUTES, event_timestamp)"
HOUR = "time_bucket(INTERVAL 1 HOUR, event_timestamp)"
DATE = "CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE)"
BATCH = """
    CASE WHEN event_timestamp >= TIMESTAMPTZ '2025-03-30 00:00:00+00' THEN 2
         WHEN event_timestamp >= TIMESTAMPTZ '2025-03-28 00:00:00+00' THEN 1 ELSE 0 END"""
MEANS = """
    avg(temp_c) AS avg_c, avg(temp_f) AS avg_f,
    avg(altitude) AS avg_altitude, avg(pressure) AS avg_pressure"""

IS_IDENTIFIED = "chip_id IS NOT NULL AND event_timestamp IS NOT NULL"
IS_PLAUSIBLE = (
    "temp_c <> 0 AND temp_c BETWEEN -50 AND 100 AND pressure BETWEEN 800 AND 1200"
)
IS_OUT_OF_BAND = (
    "((temp_c BETWEEN 18 AND 23 AND pressure BETWEEN 1005 AND 1018) IS NOT TRUE)"
)

READINGS = f"""(
    SELECT {FLAT_SILVER}
    FROM (SELECT *, temperature[1] AS temp_c, temperature[2] AS temp_f FROM sensor_readings))"""
IDENTIFIED = f"(SELECT * FROM {READINGS} WHERE {IS_IDENTIFIED})"
PLAUSIBLE = f"(SELECT * FROM {IDENTIFIED} WHERE {IS_PLAUSIBLE})"
TOPIC_TEXT = "(SELECT *, try(decode(kafka_value)) AS payload FROM topic_messages)"
VERDICTS = """(
    SELECT chip_id, time_bucket(INTERVAL 1 HOUR, hour_start) AS hour_start,
        last(is_fault ORDER BY reviewed_at, review_id) AS is_fault
    FROM fault_reviews WHERE fault_reviews.is_fault IS NOT NULL GROUP BY 1, 2)"""


def fill_zero(value: str) -> str:
    """Build an expression that replaces null and NaN with 0."""
    return f"coalesce(CASE WHEN NOT isnan({value}) THEN {value} END, 0)"


def finite(value: str) -> str:
    """Build an expression that replaces non-finite values with null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def count_if(condition: str) -> str:
    """Build a conditional count that returns 0, not null, when there are no rows."""
    return f"count(*) FILTER ({condition})"


def micros_between(start: str, end: str) -> str:
    """Build an expression for the microseconds from ``start`` to ``end``."""
    return f"(epoch_us({end}) - epoch_us({start}))"


def percentile(value: str, percent: int) -> str:
    """Build a nearest-rank percentile aggregate: rank ceil(n * percent / 100) of n non-nulls."""
    return f"list_sort(list({value}))[(count({value}) * {percent} + 99) // 100]"


def number(path: str) -> str:
    """Build an expression for the JSON number at ``path`` in ``reading``, null if not numeric."""
    return f"""
        CASE WHEN json_type(reading, '{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
             THEN CAST(json_extract_string(reading, '{path}') AS DOUBLE) END"""


def levels(messages: str) -> str:
    """Build a subquery that adds each payload nesting level as JSON text, null if not an object."""

    def json_object_or_null(text: str) -> str:
        return f"CASE WHEN try(json_type({text})) = 'OBJECT' THEN {text} END"

    return f"""(
    SELECT *, {json_object_or_null("json_extract_string(reading, '$.location')")} AS location FROM (
    SELECT *, {json_object_or_null("json_extract_string(envelope, '$.reading')")} AS reading FROM (
    SELECT *, {json_object_or_null("payload")} AS envelope FROM {messages})))"""


def decode_messages(messages: str) -> str:
    """Build a subquery that adds each message's nesting levels and flattened silver columns."""
    nanos = "json_extract_string(envelope, '$.timestamp')"
    location_columns = (
        f"json_extract_string(location, '$.{name}') AS {name}" for name in PLACE_COLUMNS
    )
    return f"""(
    SELECT *,
        CASE WHEN regexp_full_match({nanos}, '-?[0-9]+')
             THEN make_timestamptz(TRY_CAST({nanos} AS BIGINT) // 1000) END AS event_timestamp,
        json_extract_string(reading, '$.chip_id') AS chip_id,
        {number("$.altitude")} AS altitude, {number("$.pressure")} AS pressure,
        {number("$.temperature[0]")} AS temp_c, {number("$.temperature[1]")} AS temp_f,
        {", ".join(location_columns)}
    FROM {levels(messages)})"""


BRONZE_READINGS = decode_messages("bronze_messages")
TOPIC_READINGS = decode_messages(TOPIC_TEXT)
# Invalid UTF-8 falls back to its escaped blob literal form, which is text but not valid JSON.
ARCHIVE_READINGS = decode_messages("""(
    SELECT *, coalesce(try(decode(kafka_value)), CAST(kafka_value AS VARCHAR)) AS payload
    FROM topic_archive)""")
REJECTION_REASON = """
    CASE WHEN coalesce(trim(payload, ' '), '') = '' THEN 'empty'
         WHEN envelope IS NULL THEN 'bad_envelope'
         WHEN reading IS NULL THEN 'bad_reading'
         WHEN event_timestamp IS NULL THEN 'bad_timestamp'
         WHEN coalesce(chip_id, '') = '' THEN 'no_chip'
         WHEN coalesce(isnan(temp_c) OR isnan(temp_f), true) THEN 'bad_temperature'
         WHEN coalesce(isnan(pressure), true) THEN 'bad_pressure' END"""


def with_previous_reading(
    readings: str, series: str = "chip_id", ties: str = "temp_f NULLS FIRST"
) -> str:
    """Build a subquery that adds the previous reading's values, partitioned by ``series``."""
    return f"""(
    SELECT *, lag(temp_c) OVER w AS prev_temp_c, lag(pressure) OVER w AS prev_pressure,
        lag(event_timestamp) OVER w AS prev_timestamp, row_number() OVER w AS position
    FROM {readings}
    WINDOW w AS (
        PARTITION BY {series}
        ORDER BY event_timestamp NULLS FIRST, temp_c NULLS FIRST, pressure NULLS FIRST,
            {ties}, altitude NULLS FIRST))"""


def apply_rules(lagged_readings: str) -> str:
    """Build a subquery that adds the detector's features and anomaly flag to lagged readings."""
    measures = ("altitude", "pressure", "temp_c", "temp_f", "prev_temp_c")
    return f"""(
    SELECT *, abs(temp_change_rate) > 3 OR abs(pressure_change_rate) > 15 OR {IS_OUT_OF_BAND}
        AS is_anomaly
    FROM (
        SELECT * REPLACE ({", ".join(f"{fill_zero(name)} AS {name}" for name in measures)}),
            {fill_zero("temp_c - prev_temp_c")} AS temp_change_rate,
            {fill_zero("pressure - prev_pressure")} AS pressure_change_rate
        FROM {lagged_readings}))"""


WITH_PREVIOUS = with_previous_reading(READINGS)
SCORED = apply_rules(WITH_PREVIOUS)
