"""Derive incidents from readings: anomaly episodes, chip rankings, city-wide events and outages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barolake.functions.clock import (
    HOUR,
    event_date,
    event_hour,
    floor_time,
    shift_timestamp,
)
from barolake.functions.columns import any_of
from barolake.functions.measures import celsius, is_finite
from barolake.functions.rules import (
    DEFAULT_LIMITS,
    JUMP_RULES,
    Limits,
    anomaly_rules,
    is_out_of_band,
)
from barolake.operators.detector import apply_rules
from barolake.operators.readings import (
    TIME_ORDER,
    CHIP_KEY,
    CITY_KEY,
    READING_ORDER,
    filter_identified,
)
from barolake.operators.series import Series, top_n_per_group, running_sum
from barolake.operators.slices import repartition_for_join
from barolake.sources.scratch import materialize


def find_anomaly_episodes(
    readings: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return one numbered episode for each run of a chip's consecutive anomalous readings.

    Uses gaps-and-islands grouping: only a normal reading ends a run, so the count of preceding
    normal readings serves as the run ID.
    """
    identified_df = filter_identified(readings).withColumn("temp_c", celsius())
    series = Series.of_counted_rows(identified_df, CHIP_KEY, READING_ORDER)
    scored_series = series.with_previous(
        prev_temp_c="temp_c", prev_pressure="pressure"
    ).transform(
        lambda df: _with_anomalous_duplicate_count(df, limits),
        order=["unfilled", "normal"],
    )
    normal_count = F.col("normal")
    observed_temp_c = F.nanvl("unfilled.temp_c", F.lit(None))
    episodes = (
        scored_series.with_running(normal_so_far=running_sum(normal_count))
        .rows.filter(F.col("anomalous") > 0)
        .groupBy("chip_id", (F.col("normal_so_far") - normal_count).alias("run"))
        .agg(
            F.min("event_timestamp").alias("started_at"),
            F.max("event_timestamp").alias("ended_at"),
            F.sum("anomalous").alias("readings"),
            F.min(observed_temp_c).alias("min_c"),
            F.max(observed_temp_c).alias("max_c"),
        )
    )
    episode_series = Series.of_rows(materialize(episodes), CHIP_KEY, ["run"])
    return episode_series.with_running(episode=running_sum(F.lit(1))).rows.select(
        "chip_id", "episode", "started_at", "ended_at", "readings", "min_c", "max_c"
    )


def spike_or_shift(
    readings: DataFrame, jump: float = DEFAULT_LIMITS.temp_jump
) -> DataFrame:
    """Classify temperature jumps as ``spike``, ``recovery``, sustained ``shift`` or still ``open``.

    A spike and its recovery are adjacent jumps, so the self-joins only need the jump rows.
    """
    valid_df = filter_identified(readings).filter(is_finite(celsius()))
    series = Series.of_points(valid_df, CHIP_KEY, TIME_ORDER, temp_c=F.max(celsius()))
    lagged_df = series.with_previous(
        prev_temp_c="temp_c", prev_timestamp="event_timestamp"
    ).rows
    temp_c = F.col("temp_c")
    prev_temp_c = F.col("prev_temp_c")
    jumps = materialize(lagged_df.filter(F.abs(temp_c - prev_temp_c) > jump))

    prev_jumps = jumps.select(
        "chip_id",
        F.col("event_timestamp").alias("prev_timestamp"),
        prev_temp_c.alias("before_c"),
    )
    next_jumps = jumps.select(
        "chip_id",
        F.col("prev_timestamp").alias("event_timestamp"),
        temp_c.alias("after_c"),
    )
    last_readings = valid_df.groupBy("chip_id").agg(
        F.max("event_timestamp").alias("event_timestamp"), F.lit(True).alias("is_last")
    )
    kind = (
        F.when(F.abs(temp_c - F.col("before_c")) <= jump, "recovery")
        .when(F.col("is_last"), "open")
        .when(F.abs(F.col("after_c") - prev_temp_c) <= jump, "spike")
        .otherwise("shift")
    )
    # With noisy sensors most readings are jumps, and both sides of each self-join hold all of them.
    row_count = 2 * jumps.count()
    start_key = ["chip_id", "prev_timestamp"]
    end_key = ["chip_id", "event_timestamp"]
    joined_df = repartition_for_join(jumps, start_key, row_count).join(
        prev_jumps, start_key, "left"
    )
    return (
        repartition_for_join(joined_df, end_key, row_count)
        .join(next_jumps, end_key, "left")
        .join(last_readings, end_key, "left")
        .select(
            "chip_id", "event_timestamp", "temp_c", "prev_temp_c", kind.alias("kind")
        )
    )


def rank_anomalous_chips(scored_df: DataFrame, n: int = 10) -> DataFrame:
    """Return each day's top ``n`` chips by anomaly count. Tasks emit only their local top ``n``."""
    daily_df = (
        scored_df.groupBy("chip_id", event_date())
        .agg(
            F.count("*").alias("readings"), F.count_if("is_anomaly").alias("anomalies")
        )
        .filter(F.col("anomalies") > 0)
    )
    top_df = top_n_per_group(
        daily_df, ["event_date"], [F.desc("anomalies"), "chip_id"], n, "position"
    )
    rate = (F.col("anomalies") / F.col("readings")).alias("anomaly_rate")
    return top_df.select(
        "event_date", "position", "chip_id", "readings", "anomalies", rate
    )


def detect_city_wide_events(
    readings: DataFrame, min_affected: int = 3, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Find hours when most of a city's chips were out of range, suggesting weather, not faults."""
    affected_chips = F.col("affected_chips")
    return (
        filter_identified(readings)
        .filter(F.col("city") != "")
        .groupBy(*CITY_KEY, event_hour(), "chip_id")
        .agg(F.bool_or(is_out_of_band(limits)).alias("is_affected"))
        .groupBy(*CITY_KEY, "hour_start")
        .agg(
            F.count("*").alias("chips"),
            F.count_if("is_affected").alias("affected_chips"),
        )
        .filter(
            (affected_chips >= min_affected) & (2 * affected_chips > F.col("chips"))
        )
    )


def detect_carrier_outages(
    readings: DataFrame, until: Column, min_silent: int = 3
) -> DataFrame:
    """Find complete hours before ``until`` in which chips on a carrier stopped reporting.

    ``readings`` must include ``kafka_timestamp``. Gaps are measured in broker time, so a device
    clock reset does not create one and a late backlog does not hide one. ``chips`` counts the chips
    that reported through the carrier in the previous hour. ``is_shared`` is true if most of them
    (at least ``min_silent``) stopped together, which suggests a network rather than a device fault.
    """
    latest_org = F.max(F.when(F.col("org") != "", F.struct("kafka_timestamp", "org")))[
        "org"
    ]
    next_hour = shift_timestamp("hour_start", HOUR)
    next_seen_hour = F.lead("hour_start").over(
        Window.partitionBy("chip_id").orderBy("hour_start")
    )
    silent_chips = F.col("silent_chips")
    return (
        readings.filter(F.isnotnull("chip_id"))
        .groupBy("chip_id", floor_time("kafka_timestamp", HOUR).alias("hour_start"))
        .agg(latest_org.alias("org"))
        .withColumn("falls_silent", ~next_seen_hour.eqNullSafe(next_hour))
        .filter(F.isnotnull("org") & (shift_timestamp(next_hour, HOUR) <= until))
        .groupBy("org", next_hour.alias("hour_start"))
        .agg(
            F.count("*").alias("chips"),
            F.count_if("falls_silent").alias("silent_chips"),
        )
        .filter(silent_chips > 0)
        .withColumn(
            "is_shared",
            (silent_chips >= min_silent) & (2 * silent_chips > F.col("chips")),
        )
    )


def _with_anomalous_duplicate_count(lagged_df: DataFrame, limits: Limits) -> DataFrame:
    """Count the anomalous and normal occurrences of each distinct reading.

    Only the first occurrence can trigger a jump rule, since its duplicates have a zero delta.
    """
    rules = anomaly_rules(limits)
    is_bad_value = any_of(
        rule for name, rule in rules.items() if name not in JUMP_RULES
    )
    anomaly_count = F.when(is_bad_value, F.col("copies")).otherwise(
        F.col("is_anomaly").cast("long")
    )
    return (
        apply_rules(lagged_df.withColumn("unfilled", F.struct(*READING_ORDER)), rules)
        .withColumn("anomalous", anomaly_count)
        .withColumn("normal", F.col("copies") - F.col("anomalous"))
    )
