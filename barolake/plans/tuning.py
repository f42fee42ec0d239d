"""Reports for tuning anomaly detection thresholds."""

from pyspark.sql import DataFrame, SparkSession

from barolake.operators import tuning
from barolake.plans import sql
from barolake.sources.snapshot import CHIP_LIMITS, FAULT_REVIEWS, SENSOR_READINGS


def chip_limit_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies using the operator-defined chip limits in effect at each event time."""
    readings = SENSOR_READINGS.read(spark, data_dir)
    return tuning.detect_chip_limit_anomalies(
        readings, CHIP_LIMITS.read(spark, data_dir)
    )


CHIP_LIMIT_ANOMALIES_SQL = f"""
WITH entries AS (
    SELECT * FROM chip_limits
    QUALIFY limit_id = max(limit_id) OVER (PARTITION BY chip_id, valid_from))
SELECT r.chip_id, event_timestamp, temp_c, pressure, limit_id
FROM {sql.SCORED} r
ASOF LEFT JOIN entries e ON r.chip_id = e.chip_id AND r.event_timestamp >= e.valid_from
WHERE temp_c NOT BETWEEN coalesce(temp_min, 18) AND coalesce(temp_max, 23)
    OR pressure NOT BETWEEN coalesce(pressure_min, 1005) AND coalesce(pressure_max, 1018)
    OR abs(temp_change_rate) > coalesce(temp_jump, 3)
    OR abs(pressure_change_rate) > coalesce(pressure_jump, 15)
    OR temp_c <= 0 OR temp_c > 100 OR pressure NOT BETWEEN 800 AND 1200
"""


def limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalies and affected chips for 16 combinations of temperature limits."""
    return tuning.sweep_limits(SENSOR_READINGS.read(spark, data_dir))


LIMIT_SWEEP_SQL = f"WITH judged AS MATERIALIZED {sql.SCORED}" + " UNION ALL ".join(f"""
SELECT {jump} AS temp_jump, {margin} AS band_margin, count(*) AS readings,
    count(*) FILTER (flagged) AS anomalies, count(DISTINCT chip_id) FILTER (flagged) AS chips
FROM (
    SELECT chip_id, abs(temp_change_rate) > {jump} OR abs(pressure_change_rate) > 15
        OR temp_c NOT BETWEEN {18 - margin} AND {23 + margin}
        OR pressure NOT BETWEEN 1005 AND 1018 AS flagged
    FROM judged)
""" for jump in (1, 2, 3, 5) for margin in (0, 1, 2, 5))


def rule_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's precision and recall against technicians' fault labels."""
    readings = SENSOR_READINGS.read(spark, data_dir)
    return tuning.compute_rule_precision_recall(
        readings, FAULT_REVIEWS.read(spark, data_dir)
    )


RULE_PRECISION_RECALL_SQL = f"""
WITH hours AS (
    SELECT chip_id, {sql.HOUR} AS hour_start,
        bool_or(abs(temp_change_rate) > 3) AS temperature_jump,
        bool_or(abs(pressure_change_rate) > 15) AS pressure_jump,
        bool_or(temp_c NOT BETWEEN 18 AND 23) AS temperature_band,
        bool_or(pressure NOT BETWEEN 1005 AND 1018) AS pressure_band,
        bool_or(is_anomaly) AS "any"
    FROM {sql.SCORED} GROUP BY ALL),
labelled AS MATERIALIZED (SELECT * FROM hours JOIN {sql.VERDICTS} USING (chip_id, hour_start))
""" + " UNION ALL ".join(
    f"""
SELECT '{rule}' AS rule,
    count(*) FILTER ("{rule}" AND is_fault) AS tp,
    count(*) FILTER ("{rule}" AND NOT is_fault) AS fp,
    count(*) FILTER (is_fault) - tp AS fn, count(*) FILTER (NOT is_fault) - fp AS tn,
    tp / nullif(tp + fp, 0) AS rule_precision, tp / nullif(tp + fn, 0) AS rule_recall
FROM labelled
""" for rule in (*tuning.MAIN_RULES, "any")
)
