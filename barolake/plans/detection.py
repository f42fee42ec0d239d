"""Rule-based anomaly detection over all readings: individual steps, single rules and the full detector."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barolake.functions.rules import JUMP_RULES, anomaly_rules
from barolake.operators import detector
from barolake.operators.readings import READING_ORDER, split_temperature
from barolake.plans import sql
from barolake.sources.snapshot import SENSOR_READINGS

READING = ("chip_id", *READING_ORDER)
CHANGES = ("temp_change_rate", "pressure_change_rate")
EVIDENCE = (*READING, "prev_temp_c", *CHANGES)
VERDICT = ("chip_id", "event_timestamp", *detector.FEATURES, "is_anomaly")


def temperature_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each temperature array into Celsius and Fahrenheit columns, and include its size."""
    readings = split_temperature(SENSOR_READINGS.read(spark, data_dir))
    element_count = F.array_size("temperature").alias("elements")
    return readings.select(
        "chip_id", "event_timestamp", "temp_c", "temp_f", element_count
    )


TEMPERATURE_SPLIT_SQL = """
SELECT chip_id, event_timestamp, temperature[1] AS temp_c, temperature[2] AS temp_f,
    CAST(len(temperature) AS INT) AS elements
FROM sensor_readings
"""


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace null and NaN with 0 in the four measures, as the detector does before applying rules."""
    readings = split_temperature(SENSOR_READINGS.read(spark, data_dir))
    return detector.fill_missing(readings).select(*READING, *detector.OTHER_MEASURES)


FILL_MISSING_SQL = f"""
SELECT chip_id, event_timestamp,
    {sql.fill_zero("temp_c")} AS temp_c, {sql.fill_zero("pressure")} AS pressure,
    {sql.fill_zero("temp_f")} AS temp_f, {sql.fill_zero("altitude")} AS altitude
FROM {sql.READINGS}
"""


def previous_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with the timestamp and Celsius value of its chip's previous reading."""
    lagged = detector.with_previous_reading(SENSOR_READINGS.read(spark, data_dir))
    return lagged.select(*READING, "prev_timestamp", "prev_temp_c")


PREVIOUS_READING_SQL = (
    f"SELECT {', '.join(READING)}, prev_timestamp, prev_temp_c FROM {sql.WITH_PREVIOUS}"
)


def reading_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's signed Celsius and pressure deltas, before missing values are filled."""
    lagged = detector.with_previous_reading(SENSOR_READINGS.read(spark, data_dir))
    return detector.with_deltas(lagged).select(*READING, *CHANGES)


READING_DELTAS_SQL = f"""
SELECT {", ".join(READING)},
    temp_c - prev_temp_c AS temp_change_rate, pressure - prev_pressure AS pressure_change_rate
FROM {sql.WITH_PREVIOUS}
"""


def reading_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deltas and per-minute rates of change between each chip's consecutive readings."""
    return detector.compute_reading_rates(SENSOR_READINGS.read(spark, data_dir))


READING_RATES_SQL = f"""
SELECT {", ".join(READING)}, prev_temp_c,
    temp_c - prev_temp_c AS temp_change, pressure - prev_pressure AS pressure_change,
    {sql.micros_between("prev_timestamp", "event_timestamp")} / 1e6 AS elapsed_seconds,
    temp_change / (nullif(elapsed_seconds, 0) / 60) AS temp_per_minute,
    pressure_change / (nullif(elapsed_seconds, 0) / 60) AS pressure_per_minute
FROM {sql.WITH_PREVIOUS}
"""


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every reading with its detector features and ``is_anomaly`` flag.

    A reading is anomalous if it is outside a normal band or jumped from its chip's previous reading.
    Missing values are treated as 0, so they are also flagged.
    """
    return detector.detect_anomalies(SENSOR_READINGS.read(spark, data_dir)).select(
        *VERDICT
    )


DETECT_ANOMALIES_SQL = f"SELECT {', '.join(VERDICT)} FROM {sql.SCORED}"


def anomaly_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the readings flagged as anomalous."""
    return detector.filter_anomalies(detect_anomalies(spark, data_dir))


ANOMALY_FILTER_SQL = f"{DETECT_ANOMALIES_SQL} WHERE is_anomaly"


def anomaly_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each anomalous reading with the rules it triggered."""
    return detector.explain_anomalies(SENSOR_READINGS.read(spark, data_dir))


_RULES_SQL = {
    "temperature_jump": "abs(temp_change_rate) > 3",
    "pressure_jump": "abs(pressure_change_rate) > 15",
    "temperature_band": "temp_c NOT BETWEEN 18 AND 23",
    "pressure_band": "pressure NOT BETWEEN 1005 AND 1018",
    "impossible_value": "temp_c NOT BETWEEN -50 AND 100 OR pressure NOT BETWEEN 800 AND 1200",
    "zero_value": "0 IN (temp_c, pressure)",
    "negative_value": "temp_c < 0 OR pressure < 0",
}
ANOMALY_REASONS_SQL = f"""
SELECT {", ".join(READING)}, {", ".join(f"({rule}) AS {name}" for name, rule in _RULES_SQL.items())}
FROM {sql.SCORED}
WHERE is_anomaly
"""


def temperature_jump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings whose temperature changed by more than 3 Celsius since the previous reading."""
    return _flagged_by("temperature_jump", spark, data_dir)


def pressure_jump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings whose pressure changed by more than 15 hPa since the previous reading."""
    return _flagged_by("pressure_jump", spark, data_dir)


def temperature_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings with a temperature below 18 or above 23 Celsius."""
    return _flagged_by("temperature_band", spark, data_dir)


def pressure_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings with a pressure below 1005 or above 1018 hPa."""
    return _flagged_by("pressure_band", spark, data_dir)


def impossible_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings with a value outside the plausible range for a working sensor."""
    return _flagged_by("impossible_value", spark, data_dir)


def zero_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings whose Celsius temperature or pressure is 0 or missing."""
    return _flagged_by("zero_value", spark, data_dir)


def negative_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings whose Celsius temperature or pressure is negative."""
    return _flagged_by("negative_value", spark, data_dir)


def _flagged_by(rule: str, spark: SparkSession, data_dir: str) -> DataFrame:
    readings = SENSOR_READINGS.read(spark, data_dir)
    if rule in JUMP_RULES:
        features = detector.with_features(detector.with_previous_reading(readings))
    else:
        features = detector.fill_missing(split_temperature(readings))
    return features.filter(anomaly_rules()[rule]).select(*READING)


def _flagged_by_sql(rule: str) -> str:
    return f"SELECT {', '.join(READING)} FROM {sql.SCORED} WHERE {_RULES_SQL[rule]}"


TEMPERATURE_JUMP_SQL = _flagged_by_sql("temperature_jump")
PRESSURE_JUMP_SQL = _flagged_by_sql("pressure_jump")
TEMPERATURE_BAND_SQL = _flagged_by_sql("temperature_band")
PRESSURE_BAND_SQL = _flagged_by_sql("pressure_band")
IMPOSSIBLE_VALUE_SQL = _flagged_by_sql("impossible_value")
ZERO_VALUE_SQL = _flagged_by_sql("zero_value")
NEGATIVE_VALUE_SQL = _flagged_by_sql("negative_value")
