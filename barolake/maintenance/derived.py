"""Incrementally update the gold and anomaly tables from a batch that may contain late readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barolake.functions.clock import FIVE_MINUTES, event_hour, shift_timestamp
from barolake.functions.measures import averaged_measures
from barolake.maintenance.stored_means import StoredMeans
from barolake.operators.detector import Rules, detect_anomalies, filter_anomalies
from barolake.operators.history import IS_NEW, union_with_history
from barolake.operators.joins import join_null_safe, join_skewed
from barolake.operators.readings import CHIP_KEY, READING_KEY
from barolake.operators.totals import compute_window_totals
from barolake.schemas import MEANS
from barolake.sources.scratch import materialize, passing_steps
from barolake.sources.tables import Lake, Table


def incremental_gold(lake: Lake) -> StoredMeans:
    """Return the incrementally updated store of fleet-wide five-minute means."""
    return StoredMeans(lake, "sensor_readings_window_totals", MEANS.names)


def add_to_gold(gold: StoredMeans, readings: DataFrame, batch_id: str) -> None:
    """Merge a batch into the affected windows, once per ``batch_id``, and publish gold."""
    gold.add(
        compute_window_totals(readings, FIVE_MINUTES, averaged_measures()), batch_id
    )
    means = gold.read().withColumn(
        "window_end", shift_timestamp("window_start", FIVE_MINUTES)
    )
    gold.lake.gold.swap(means.repartition(1))


def repair_anomalies(
    anomalies: Table, history: DataFrame, batch: DataFrame, rules: Rules | None = None
) -> DataFrame:
    """Update ``anomalies``, partitioned ``by_date``, to match detection over ``history`` and ``batch``.

    A late reading changes the next reading's jump, so anomalies may be added, updated or removed.
    Only the hours around each chip's new readings are recomputed, and only keys whose rows differ
    are written. Returns those chip and timestamp keys with ``anomalies_before`` and ``anomalies_after``.
    """
    anomalies.finish_rewrite()
    with passing_steps(batch.sparkSession) as step:
        batch = step(batch)
        chips = step(batch.select(*CHIP_KEY).distinct())
        readings = union_with_history(
            batch, join_skewed(history, chips, CHIP_KEY, "left_semi")
        )
        hours = step(_find_hours_to_recompute(readings))
        evaluated = detect_anomalies(
            step(_filter_to_hours(readings.drop(IS_NEW), hours)), rules
        )
        columns = anomalies.schema.names
        affected_hours = hours.filter("may_change")
        recomputed = step(
            filter_anomalies(evaluated).filter("may_change").select(*columns)
        )
        stored = anomalies.read_touched(
            affected_hours.select("hour_start").toDF("event_timestamp")
        )

        changes = materialize(
            _diff_rows(
                _filter_to_hours(stored, affected_hours).select(*columns), recomputed
            )
        )
        corrected = join_null_safe(recomputed, changes, READING_KEY, "left_semi")
        anomalies.substitute(changes, corrected, READING_KEY)
    return changes


def _find_hours_to_recompute(readings: DataFrame) -> DataFrame:
    """Return each chip's hours whose anomalies ``may_change``, plus the hour preceding each.

    Hours without readings are skipped. A new reading can affect its own hour and the next, and the
    preceding hour provides the previous reading to compare against.
    """
    chip_window = Window.partitionBy("chip_id").orderBy("hour_start")
    return (
        readings.groupBy("chip_id", event_hour())
        .agg(F.bool_or(IS_NEW).alias("has_news"))
        .withColumn(
            "may_change", F.bool_or("has_news").over(chip_window.rowsBetween(-1, 0))
        )
        .withColumn(
            "is_needed", F.bool_or("has_news").over(chip_window.rowsBetween(-1, 1))
        )
        .filter("is_needed")
        .select("chip_id", "hour_start", "may_change")
    )


def _filter_to_hours(df: DataFrame, hours: DataFrame) -> DataFrame:
    return join_skewed(df.select("*", event_hour()), hours, ["chip_id", "hour_start"])


def _diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the before and after row counts for each chip and timestamp whose rows differ."""
    is_after = F.col("is_after")
    return (
        before.withColumn("is_after", F.lit(False))
        .unionByName(after.withColumn("is_after", F.lit(True)))
        .groupBy(*before.columns)
        .agg(F.count_if(~is_after).alias("before"), F.count_if(is_after).alias("after"))
        .groupBy(*READING_KEY)
        .agg(
            F.sum("before").alias("anomalies_before"),
            F.sum("after").alias("anomalies_after"),
            F.bool_or(F.col("before") != F.col("after")).alias("differs"),
        )
        .filter("differs")
        .drop("differs")
    )
