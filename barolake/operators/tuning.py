"""Detector threshold tuning: per-chip overrides, backtests and evaluation against technician reviews."""

from collections.abc import Sequence
from dataclasses import asdict, replace
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barolake.functions.clock import HOUR, event_hour, floor_time
from barolake.functions.columns import any_of, explode_rows, alias_columns
from barolake.functions.rules import (
    DEFAULT_LIMITS,
    Limits,
    anomaly_rules,
    pressure_band,
    pressure_jump,
    temperature_band,
    temperature_jump,
)
from barolake.operators.as_of import join_as_of
from barolake.operators.detector import (
    apply_rules,
    filter_anomalies,
    with_features,
    with_previous_reading,
)
from barolake.operators.readings import CHIP_KEY, READING_ORDER

# The other standard rules only fire when one of the two band rules also fires.
MAIN_RULES = ("temperature_jump", "pressure_jump", "temperature_band", "pressure_band")


def detect_chip_limit_anomalies(
    readings: DataFrame, chip_limits: DataFrame, defaults: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return readings that violate their chip's limits as of the event time.

    Ties on ``valid_from`` are broken by the highest ``limit_id``. A null limit falls back to the
    default and is not inherited from an older override.
    """
    fallback = asdict(defaults)
    overrides = chip_limits.groupBy(
        "chip_id", F.col("valid_from").alias("event_timestamp")
    ).agg(F.max(F.struct("limit_id", *fallback)).alias("entry"))
    joined = join_as_of(
        with_previous_reading(readings), overrides, CHIP_KEY, "event_timestamp", "entry"
    )
    limits = Limits(
        **{name: F.coalesce(f"entry.{name}", F.lit(v)) for name, v in fallback.items()}
    )
    anomalies = filter_anomalies(apply_rules(joined, anomaly_rules(limits)))
    return anomalies.select("chip_id", *READING_ORDER, "entry.limit_id")


def sweep_limits(
    readings: DataFrame,
    temp_jumps: Sequence[int] = (1, 2, 3, 5),
    band_margins: Sequence[int] = (0, 1, 2, 5),
    base: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Count anomalies for each combination of temperature jump limit and temperature band margin.

    All combinations are aggregated as separate columns in one pass, without duplicating readings.
    """

    def is_anomaly(jump: int, margin: int) -> Column:
        return jump_rules[jump] | band_rules[margin] | pressure_rule

    def widen_band(margin: int) -> Limits:
        return replace(
            base, temp_min=base.temp_min - margin, temp_max=base.temp_max + margin
        )

    jump_rules = {
        jump: temperature_jump(replace(base, temp_jump=jump)) for jump in temp_jumps
    }
    band_rules = {
        margin: temperature_band(widen_band(margin)) for margin in band_margins
    }
    pressure_rule = pressure_jump(base) | pressure_band(base)
    trials = {
        f"trial_{n}": trial for n, trial in enumerate(product(temp_jumps, band_margins))
    }
    chip_counts = (
        with_features(with_previous_reading(readings))
        .groupBy("chip_id")
        .agg(
            F.count("*").alias("readings"),
            *[
                F.count_if(is_anomaly(*trial)).alias(name)
                for name, trial in trials.items()
            ],
        )
    )
    fleet_totals = chip_counts.agg(
        *[
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ("readings", *trials)
        ],
        *[
            F.count(F.when(F.col(n) > 0, F.col("chip_id"))).alias(f"{n}_chips")
            for n in trials
        ],
    )
    result_rows = [
        {
            "temp_jump": F.lit(jump),
            "band_margin": F.lit(margin),
            "readings": "readings",
            "anomalies": name,
            "chips": f"{name}_chips",
        }
        for name, (jump, margin) in trials.items()
    ]
    return fleet_totals.select(explode_rows(*result_rows))


def get_hourly_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null ``is_fault`` verdict per chip and UTC hour."""
    latest_verdict = F.max_by("is_fault", F.struct("reviewed_at", "review_id"))
    return (
        reviews.filter(F.isnotnull("is_fault"))
        .groupBy("chip_id", floor_time("hour_start", HOUR).alias("hour_start"))
        .agg(latest_verdict.alias("is_fault"))
    )


def compute_rule_precision_recall(
    readings: DataFrame, reviews: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute precision and recall for each main rule and for their logical OR, ``any``.

    Only chip-hours with both readings and a review verdict are evaluated.
    """
    standard_rules = anomaly_rules(limits)
    rules = {name: standard_rules[name] for name in MAIN_RULES}
    rules["any"] = any_of(rules.values())
    labelled_hours = (
        with_features(with_previous_reading(readings))
        .groupBy("chip_id", event_hour())
        .agg(*[F.bool_or(rule).alias(name) for name, rule in rules.items()])
        .join(get_hourly_verdicts(reviews), ["chip_id", "hour_start"])
    )

    def build_confusion_matrix(name: str) -> Column:
        predicted, actual = F.col(name), F.col("is_fault")
        fields = {
            "rule": F.lit(name),
            "tp": F.count_if(predicted & actual),
            "fp": F.count_if(predicted & ~actual),
            "fn": F.count_if(~predicted & actual),
            "tn": F.count_if(~predicted & ~actual),
        }
        return F.struct(*alias_columns(fields))

    tp = F.col("tp")
    return (
        labelled_hours.agg(F.array(*map(build_confusion_matrix, rules)).alias("rules"))
        .select(F.inline("rules"))
        .withColumn("rule_precision", F.try_divide(tp, tp + F.col("fp")))
        .withColumn("rule_recall", F.try_divide(tp, tp + F.col("fn")))
    )
