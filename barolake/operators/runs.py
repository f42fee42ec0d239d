"""Per-chip time intervals that span batches: reporting sessions and out-of-band runs."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barolake.functions.clock import HOUR, to_micros, micros_between, period_index
from barolake.functions.rules import DEFAULT_LIMITS, Limits, is_out_of_band
from barolake.operators.readings import TIME_ORDER, CHIP_KEY, filter_identified
from barolake.operators.series import Series, running_max
from barolake.schemas import LONG, STRING, TIMESTAMP, schema

INTERVAL_SCHEMA = schema(
    chip_id=STRING, started_at=TIMESTAMP, ended_at=TIMESTAMP, readings=LONG
)

# Clock skew can start a run far from the real one, so a chip may have several open runs.
MAX_OPEN_RUNS_PER_CHIP = 4


def build_session_fragments(readings: DataFrame, gap: timedelta = HOUR) -> DataFrame:
    """Build one interval per chip and ``gap``-sized time bucket, within which no session splits."""
    return (
        filter_identified(readings)
        .groupBy("chip_id", period_index("event_timestamp", gap))
        .agg(
            F.min("event_timestamp").alias("started_at"),
            F.max("event_timestamp").alias("ended_at"),
            F.count("*").alias("readings"),
        )
        .select(*INTERVAL_SCHEMA.names)
    )


def merge_sessions(intervals: DataFrame, gap: timedelta = HOUR) -> DataFrame:
    """Merge each chip's fragments and sessions that overlap or are at most ``gap`` apart.

    A chip has at most one fragment and one session per ``gap``, regardless of its reading volume.
    """
    chip_window = Window.partitionBy("chip_id").orderBy("started_at", "ended_at")
    prev_max_end = F.max("ended_at").over(
        chip_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "breaks", micros_between(prev_max_end, "started_at") > to_micros(gap)
        )
        .withColumn("session", F.count_if("breaks").over(chip_window))
        .groupBy("chip_id", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("readings").alias("readings"),
        )
        .drop("session")
    )


def track_out_of_band_runs(
    readings: DataFrame,
    open_runs: DataFrame,
    min_duration: timedelta,
    gap: timedelta = HOUR,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Track each chip's out-of-band runs in ``readings``, resuming from ``open_runs``.

    A timestamp is out of band if all its readings are. A run ends at an in-band timestamp or a gap
    longer than ``gap``. Returns one interval per run, with ``alerted_at`` set if the run first
    reaches ``min_duration`` in this batch, and ``has_recovered`` if an in-band timestamp ends it.
    """
    new_readings = filter_identified(readings).select(
        *CHIP_KEY, *TIME_ORDER, is_out_of_band(limits).alias("is_bad")
    )
    resumed_runs = open_runs.withColumnRenamed(
        "ended_at", "event_timestamp"
    ).withColumn("is_bad", F.lit(True))
    points = Series.of_points(
        new_readings.unionByName(resumed_runs, allowMissingColumns=True),
        CHIP_KEY,
        TIME_ORDER,
        is_bad=F.bool_and("is_bad"),
        since=F.min(F.coalesce("started_at", "event_timestamp")),
        carried=F.max("readings"),
    )
    is_within_gap = micros_between("prev_timestamp", "event_timestamp") <= to_micros(
        gap
    )
    continues_run = F.coalesce(F.col("was_bad") & is_within_gap, F.lit(False))
    is_sustained = micros_between("run", "event_timestamp") >= to_micros(min_duration)
    first_sustained_at = F.min(
        F.when(F.col("is_bad") & is_sustained, F.col("event_timestamp"))
    )
    was_alerted = F.bool_or(is_sustained & F.isnotnull("carried"))
    weight = F.coalesce("carried", F.lit(1))
    return (
        points.with_previous(prev_timestamp="event_timestamp", was_bad="is_bad")
        .with_running(run=running_max(F.when(~continues_run, F.col("since"))))
        .rows.filter(F.col("is_bad") | continues_run)
        .groupBy("chip_id", F.col("run").alias("started_at"))
        .agg(
            F.bool_or(~F.col("is_bad")).alias("has_recovered"),
            F.bool_or(F.isnull("carried")).alias("has_grown"),
            F.max("event_timestamp").alias("ended_at"),
            F.sum(weight).alias("readings"),
            F.when(~was_alerted, first_sustained_at).alias("alerted_at"),
            (F.sum(F.when(is_sustained, 0).otherwise(weight)) + 1).alias(
                "readings_to_alert"
            ),
        )
    )


def select_sustained_alerts(runs: DataFrame) -> DataFrame:
    """Select new alerts from ``track_out_of_band_runs``, with the timestamp count up to each."""
    return runs.filter(F.isnotnull("alerted_at")).select(
        "chip_id",
        "started_at",
        "alerted_at",
        F.col("readings_to_alert").alias("readings"),
    )


def select_open_runs(runs: DataFrame) -> DataFrame:
    """Select each chip's latest unrecovered runs from ``track_out_of_band_runs``.

    A reading with a much later timestamp does not close a run, as its clock may be wrong.
    """
    latest_first = Window.partitionBy("chip_id").orderBy(
        F.desc("has_grown"), F.desc("ended_at")
    )
    rank = F.row_number().over(latest_first)
    ranked = runs.filter(~F.col("has_recovered")).withColumn("rank", rank)
    return ranked.filter(F.col("rank") <= MAX_OPEN_RUNS_PER_CHIP).select(
        *INTERVAL_SCHEMA.names
    )
