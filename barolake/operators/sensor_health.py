"""Checks for faults the detector's rules miss: gaps, stuck values, drift and inconsistent rows."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barolake.functions.clock import (
    HOUR,
    SECOND,
    event_date,
    timestamp_literal,
    to_micros,
    micros_between,
    period_index,
    shift_timestamp,
)
from barolake.functions.columns import explode_rows, alias_columns
from barolake.functions.measures import (
    ROOM_CELSIUS,
    celsius,
    has_unit_mismatch,
    is_missing,
)
from barolake.operators.history import LOOKBACK
from barolake.operators.readings import (
    TIME_ORDER,
    CHIP_KEY,
    compute_hourly_celsius,
    filter_identified,
    filter_plausible,
)
from barolake.operators.series import Series, running_max, running_sum
from barolake.schemas import PLACE_COLUMNS


def build_quality_report(readings: DataFrame) -> DataFrame:
    """Count duplicate timestamps, missing values and unit mismatches per chip and UTC date.

    Pre-aggregating by timestamp spreads a high-volume chip's daily rows across all tasks.
    """
    checks = {
        "missing_celsius": is_missing(celsius()),
        "missing_pressure": is_missing("pressure"),
        "missing_altitude": is_missing("altitude"),
        "missing_location": F.coalesce(*PLACE_COLUMNS).isNull(),
        "unit_mismatches": has_unit_mismatch(),
    }
    duplicate_count = F.when(
        F.isnotnull("event_timestamp"), F.col("rows") - 1
    ).otherwise(0)
    return (
        readings.groupBy("chip_id", "event_timestamp")
        .agg(
            F.count("*").alias("rows"),
            *[F.count_if(cond).alias(name) for name, cond in checks.items()],
        )
        .groupBy("chip_id", event_date())
        .agg(
            F.sum("rows").alias("readings"),
            F.sum(duplicate_count).alias("repeated_times"),
            *[F.sum(name).alias(name) for name in checks],
        )
    )


def find_reporting_gaps(
    readings: DataFrame, as_of: datetime, max_gap: timedelta = HOUR
) -> DataFrame:
    """Find gaps longer than ``max_gap`` up to ``as_of``; ``gap_end`` is null for an ongoing gap.

    Such a gap cannot fit inside a ``max_gap``-sized time bucket, so only each bucket's first and
    last timestamps are shuffled. Even a high-volume chip is reduced to one row per bucket.
    """
    chip_window = Window.partitionBy("chip_id").orderBy("period")
    gap_micros = micros_between(
        "gap_start", F.coalesce("gap_end", timestamp_literal(as_of))
    )
    return (
        filter_identified(readings)
        .filter(F.col("event_timestamp") <= timestamp_literal(as_of))
        .groupBy("chip_id", period_index("event_timestamp", max_gap).alias("period"))
        .agg(
            F.min("event_timestamp").alias("first"),
            F.max("event_timestamp").alias("gap_start"),
        )
        .withColumn("gap_end", F.lead("first").over(chip_window))
        .filter(gap_micros > to_micros(max_gap))
        .select(
            "chip_id",
            "gap_start",
            "gap_end",
            (gap_micros / to_micros(SECOND)).alias("gap_seconds"),
        )
    )


def find_stuck_sensor_runs(
    readings: DataFrame,
    min_readings: int = 5,
    min_duration: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Find intervals in which a chip kept reporting identical temperature and pressure."""
    state = F.max(F.struct("temp_c", "pressure"))
    is_unchanged = F.col("state").eqNullSafe(F.col("prev_state"))
    unchanged_readings = (
        Series.of_points(filter_plausible(readings), CHIP_KEY, TIME_ORDER, state=state)
        .with_previous(prev_state="state")
        .with_running(
            started_at=running_max(F.when(~is_unchanged, F.col("event_timestamp")))
        )
        .rows.filter(is_unchanged)
    )
    return (
        unchanged_readings.groupBy("chip_id", "started_at")
        .agg(
            F.max("event_timestamp").alias("ended_at"),
            (F.count("*") + 1).alias("readings"),
            F.max("state.temp_c").alias("temp_c"),
            F.max("state.pressure").alias("pressure"),
        )
        .filter(F.col("readings") >= min_readings)
        .filter(micros_between("started_at", "ended_at") >= to_micros(min_duration))
    )


def detect_zscore_outliers(
    readings: DataFrame,
    lookback: timedelta = LOOKBACK,
    threshold: float = 3.000001,
    min_history: int = 10,
    min_stddev: float = 0.1,
) -> DataFrame:
    """Detect z-score outliers against each chip's strictly earlier readings within ``lookback``.

    A sliding window frame would be quadratic in a chip's row count. Instead each reading is scored,
    then added to running sums, and subtracted after ``lookback``, which takes a single sort.
    """
    expire_event, score_event, add_event = -1, 0, 1
    event_time = F.col("event_timestamp")
    temp_c = F.col("temp_c")
    sign = F.col("sign")
    events = filter_plausible(readings).select(
        "chip_id",
        "temp_c",
        explode_rows(
            {"event_timestamp": event_time, "sign": F.lit(score_event)},
            {"event_timestamp": event_time, "sign": F.lit(add_event)},
            {
                "event_timestamp": shift_timestamp(event_time, lookback),
                "sign": F.lit(expire_event),
            },
        ),
    )
    weight = sign * F.col("copies")
    offset = temp_c - ROOM_CELSIUS
    running_sums = Series.of_counted_rows(
        events, CHIP_KEY, ["event_timestamp", "sign", "temp_c"]
    ).with_running(
        history_rows=running_sum(weight),
        total=running_sum(weight * offset),
        squares=running_sum(weight * offset * offset),
    )

    mean = F.try_divide("total", "history_rows")
    variance = F.greatest(
        F.try_divide("squares", "history_rows") - mean * mean, F.lit(0.0)
    )
    outliers = (
        running_sums.rows.filter(
            (sign == score_event) & (F.col("history_rows") >= min_history)
        )
        .withColumn("mean_c", mean + ROOM_CELSIUS)
        .withColumn("spread", F.greatest(F.sqrt(variance), F.lit(min_stddev)))
        .withColumn("zscore", (temp_c - F.col("mean_c")) / F.col("spread"))
        .filter(F.abs("zscore") > threshold)
    )
    return _replicate_rows(outliers, "copies").select(
        "chip_id",
        "event_timestamp",
        "temp_c",
        "history_rows",
        "mean_c",
        "spread",
        "zscore",
    )


def detect_sensor_drift(
    readings: DataFrame, slack: float = 1.0, threshold: float = 5.000001
) -> DataFrame:
    """Run a two-sided CUSUM (Page, 1954) on each chip's hourly means, against their median.

    An alarm resets both sums, which makes the scan sequential. It runs over hourly means, so its
    length is bounded by the time range (8,760 hours a year) rather than by reading volume.
    """
    per_chip = (
        compute_hourly_celsius(readings)
        .groupBy("chip_id")
        .agg(
            F.median("avg_c").alias("baseline_c"),
            F.sort_array(F.collect_list(F.struct("hour_start", "avg_c"))).alias(
                "hours"
            ),
        )
    )

    def build_state(up: Column, down: Column, alarms: Column) -> Column:
        return F.struct(up.alias("up"), down.alias("down"), alarms.alias("alarms"))

    def update_state(acc: Column, hour: Column) -> Column:
        deviation = hour["avg_c"] - F.col("baseline_c")
        up = F.greatest(zero, acc["up"] + deviation - slack)
        down = F.greatest(zero, acc["down"] - deviation - slack)
        alarm = {
            "hour_start": hour["hour_start"],
            "direction": F.when(up > threshold, "up").otherwise("down"),
            "avg_c": hour["avg_c"],
            "score": F.greatest(up, down),
        }
        alarm_state = build_state(
            zero, zero, F.array_append(acc["alarms"], F.struct(*alias_columns(alarm)))
        )
        return F.when(alarm["score"] > threshold, alarm_state).otherwise(
            build_state(up, down, acc["alarms"])
        )

    zero = F.lit(0.0)
    empty_alarms = F.array().cast(
        "array<struct<hour_start timestamp, direction string, avg_c double, score double>>"
    )
    final_state = F.aggregate(
        "hours", build_state(zero, zero, empty_alarms), update_state
    )
    return per_chip.select(
        "chip_id", "baseline_c", F.inline(final_state["alarms"])
    ).select("chip_id", "hour_start", "direction", "avg_c", "baseline_c", "score")


def _replicate_rows(
    df: DataFrame, count_col: str, chunk_size: int = 10_000
) -> DataFrame:
    """Repeat each row ``count_col`` times, exploding in chunks that are spread across tasks."""
    chunks = df.withColumn(
        "_left", F.explode(F.sequence(count_col, F.lit(1), F.lit(-chunk_size)))
    )
    num_copies = F.least("_left", F.lit(chunk_size))
    return (
        chunks.repartition(*chunks.columns)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), num_copies)))
        .select(*df.columns)
    )
