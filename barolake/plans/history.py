"""Jobs that use recent readings as context for detecting anomalies in newly decoded messages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barolake.operators import detector
from barolake.operators.decode import decode
from barolake.operators.history import (
    IS_NEW,
    LOOKBACK,
    get_latest_per_chip,
    filter_recent,
    union_with_history,
)
from barolake.operators.readings import (
    READING_ORDER,
    select_climate_columns,
    flatten_temperature,
)
from barolake.plans import sql
from barolake.plans.defaults import AS_OF
from barolake.plans.detection import EVIDENCE
from barolake.sources.scratch import materialize
from barolake.sources.snapshot import BRONZE_MESSAGES, SENSOR_READINGS


def recent_filter(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return readings with an event time later than ``as_of`` minus six hours.

    These provide the history for scoring new readings. Readings after ``as_of`` are also included.
    """
    return flatten_temperature(_read_recent_readings(spark, data_dir, as_of))


RECENT_FILTER_SQL = f"""
SELECT * FROM {sql.READINGS} WHERE event_timestamp > {sql.AS_OF} - INTERVAL 6 HOURS
"""


def history_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 1,000 readings per chip, ranked newest first.

    This caps the history the detector keeps per chip, regardless of reporting frequency.
    """
    latest_readings = get_latest_per_chip(SENSOR_READINGS.read(spark, data_dir))
    return latest_readings.select("chip_id", "recency", *READING_ORDER)


HISTORY_LIMIT_SQL = f"""
SELECT chip_id, CAST(row_number() OVER w AS INT) AS recency, event_timestamp, temp_c, pressure
FROM {sql.READINGS}
WINDOW w AS (PARTITION BY chip_id ORDER BY event_timestamp DESC, temp_c DESC, pressure DESC)
QUALIFY recency <= 1000
"""


def history_union(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Union recent readings with the decoded bronze rows, flagging each row as historical or new."""
    history = _read_recent_readings(spark, data_dir, as_of)
    batch = decode(BRONZE_MESSAGES.read(spark, data_dir))
    return flatten_temperature(union_with_history(batch, history))


HISTORY_UNION_SQL = f"""
SELECT *, false AS is_new_batch FROM ({RECENT_FILTER_SQL})
UNION ALL
SELECT {sql.FLAT_SILVER}, true FROM {sql.BRONZE_READINGS}
"""
_JUDGED_TOGETHER = sql.apply_rules(
    sql.with_previous_reading(f"({HISTORY_UNION_SQL})", ties="is_new_batch")
)


def new_row_tag(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Score the decoded bronze rows with recent history and return only the rows flagged as new."""
    return (
        _detect_with_history(spark, data_dir, as_of)
        .filter(IS_NEW)
        .select(*EVIDENCE, "is_anomaly")
    )


NEW_ROW_TAG_SQL = f"""
SELECT {", ".join(EVIDENCE)}, is_anomaly FROM {_JUDGED_TOGETHER} WHERE is_new_batch
"""


def anomaly_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Score bronze rows with recent history, then count total and new readings and anomalies per chip."""
    return detector.count_anomalies(_detect_with_history(spark, data_dir, as_of))


ANOMALY_COUNTS_SQL = f"""
SELECT chip_id, count(*) AS readings, {sql.count_if("is_new_batch")} AS new_readings,
    {sql.count_if("is_anomaly")} AS total_anomalies,
    {sql.count_if("is_anomaly AND is_new_batch")} AS new_anomalies
FROM {_JUDGED_TOGETHER}
GROUP BY chip_id
"""


def _read_recent_readings(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    return filter_recent(
        SENSOR_READINGS.read(spark, data_dir, since=as_of - LOOKBACK), as_of
    )


def _detect_with_history(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    batch = materialize(
        select_climate_columns(decode(BRONZE_MESSAGES.read(spark, data_dir)))
    )
    history = select_climate_columns(_read_recent_readings(spark, data_dir, as_of))
    return detector.detect_anomalies(union_with_history(batch, history), tie_break=())
