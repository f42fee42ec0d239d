"""Rule-based anomaly detection using fixed thresholds and each chip's previous reading."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barolake.functions.clock import SECOND, to_micros, micros_between
from barolake.functions.columns import any_of, alias_columns
from barolake.functions.rules import anomaly_rules
from barolake.operators.history import IS_NEW
from barolake.operators.readings import CHIP_KEY, READING_ORDER, split_temperature
from barolake.operators.series import Series

Rules = Mapping[str, Column]

# Not used by the rules; these columns break ties when sorting otherwise equal rows.
OTHER_MEASURES = ("temp_f", "altitude")

# Numeric columns of the detector output. Missing values are filled with 0.
FEATURES = (
    "altitude",
    "pressure",
    "temp_c",
    "temp_f",
    "prev_temp_c",
    "temp_change_rate",
    "pressure_change_rate",
)

_LAG_COLUMNS = {
    "prev_temp_c": "temp_c",
    "prev_pressure": "pressure",
    "prev_timestamp": "event_timestamp",
}


def with_previous_reading(
    readings: DataFrame,
    tie_break: Sequence[str] = (),
    max_gap: timedelta | None = None,
    all_short: bool = False,
) -> DataFrame:
    """Split the temperature and add ``prev_temp_c``, ``prev_pressure`` and ``prev_timestamp``.

    Readings with a null chip ID form one series. On ties, history sorts before the new batch (if
    rows are tagged), then ``tie_break`` applies. If ``max_gap`` is set, the lag columns are null
    unless the gap is strictly smaller. ``all_short`` skips skew detection, assuming that each
    chip's series fits in one task.
    """
    tag_cols = [IS_NEW] if IS_NEW in readings.columns else []
    order_cols = [*READING_ORDER, *tag_cols, *tie_break]
    series = Series.of_rows(
        split_temperature(readings), CHIP_KEY, order_cols, all_short
    )
    lagged_df = series.with_previous(**_LAG_COLUMNS).rows
    if max_gap is None:
        return lagged_df
    within_gap = micros_between("prev_timestamp", "event_timestamp") < to_micros(
        max_gap
    )
    return lagged_df.withColumns(
        {name: F.when(within_gap, F.col(name)) for name in _LAG_COLUMNS}
    )


def with_deltas(lagged_df: DataFrame) -> DataFrame:
    """Add Celsius and pressure deltas from the previous reading, not normalized by time."""
    return lagged_df.withColumns(
        {
            "temp_change_rate": F.col("temp_c") - F.col("prev_temp_c"),
            "pressure_change_rate": F.col("pressure") - F.col("prev_pressure"),
        }
    )


def fill_missing(df: DataFrame) -> DataFrame:
    """Replace null and NaN with 0 in the feature columns only."""
    return df.fillna(0.0, subset=[name for name in FEATURES if name in df.columns])


def with_features(lagged_df: DataFrame) -> DataFrame:
    """Compute the rule features from the output of ``with_previous_reading``.

    Missing values are filled after computing deltas, so they are flagged as anomalies without
    triggering a jump rule.
    """
    return fill_missing(with_deltas(lagged_df).drop("prev_pressure", "prev_timestamp"))


def apply_rules(lagged_df: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Add the features and a non-null ``is_anomaly`` flag that is true if any rule matches."""
    rules = anomaly_rules() if rules is None else rules
    is_anomaly = F.coalesce(any_of(rules.values()), F.lit(False))
    return with_features(lagged_df).withColumn("is_anomaly", is_anomaly)


def detect_anomalies(
    readings: DataFrame,
    rules: Rules | None = None,
    max_gap: timedelta | None = None,
    tie_break: Sequence[str] = OTHER_MEASURES,
    all_short: bool = False,
) -> DataFrame:
    """Add features and ``is_anomaly`` to all readings. Spikes and their recoveries are flagged."""
    return apply_rules(
        with_previous_reading(readings, tie_break, max_gap, all_short), rules
    )


def filter_anomalies(scored_df: DataFrame) -> DataFrame:
    """Return the rows flagged as anomalies."""
    return scored_df.filter("is_anomaly")


def explain_anomalies(readings: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Return anomalous readings with one boolean column per rule."""
    rules = anomaly_rules() if rules is None else rules
    anomalies = filter_anomalies(detect_anomalies(readings, rules, tie_break=()))
    return anomalies.select("chip_id", *READING_ORDER, *alias_columns(rules))


def count_anomalies(scored_df: DataFrame, keys: Sequence[str] = CHIP_KEY) -> DataFrame:
    """Count readings and anomalies per key, adding new-batch counts if the rows are tagged."""
    is_anomaly = F.col("is_anomaly")
    counts = {
        "readings": F.count("*"),
        "new_readings": F.count_if(IS_NEW),
        "total_anomalies": F.count_if(is_anomaly),
        "new_anomalies": F.count_if(is_anomaly & F.col(IS_NEW)),
    }
    if IS_NEW not in scored_df.columns:
        del counts["new_readings"], counts["new_anomalies"]
    return scored_df.groupBy(*keys).agg(*alias_columns(counts))


def compute_reading_rates(readings: DataFrame) -> DataFrame:
    """Compute deltas and per-minute rates between readings, without filling missing values."""
    seconds = micros_between("prev_timestamp", "event_timestamp") / to_micros(SECOND)
    return with_deltas(with_previous_reading(readings)).select(
        "chip_id",
        *READING_ORDER,
        "prev_temp_c",
        F.col("temp_change_rate").alias("temp_change"),
        F.col("pressure_change_rate").alias("pressure_change"),
        seconds.alias("elapsed_seconds"),
        F.try_divide("temp_change_rate", seconds / 60).alias("temp_per_minute"),
        F.try_divide("pressure_change_rate", seconds / 60).alias("pressure_per_minute"),
    )
