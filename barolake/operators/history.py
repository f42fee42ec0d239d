"""Retain historical readings for the detector and combine them with new batches."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barolake.functions.clock import timestamp_literal, shift_timestamp
from barolake.functions.measures import celsius
from barolake.operators.readings import CHIP_KEY, READING_ORDER
from barolake.operators.series import MAX_EARLY_LIMIT, top_n_per_group, keep_last_slices
from barolake.operators.slices import get_max_task_rows

# Per-chip retention limits for the history used in anomaly detection.
LOOKBACK = timedelta(hours=6)
MAX_HISTORY_ROWS = 1000

IS_NEW = "is_new_batch"


def filter_recent(
    readings: DataFrame, as_of: datetime | None = None, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return readings strictly after ``as_of - lookback``. ``as_of`` defaults to now."""
    end = F.current_timestamp() if as_of is None else timestamp_literal(as_of)
    return readings.filter(F.col("event_timestamp") > shift_timestamp(end, -lookback))


def get_latest_per_chip(
    readings: DataFrame, rows: int = MAX_HISTORY_ROWS, all_short: bool = False
) -> DataFrame:
    """Return each chip's latest ``rows`` readings, with ``temp_c`` and ``recency`` (1 is newest).

    Each task emits at most ``rows`` readings per chip. If their combined output could overload a
    single task, older rows of skewed chips are pruned first. ``all_short`` skips this size check.
    """
    max_shuffled_rows = 0 if all_short else readings.rdd.getNumPartitions() * rows
    readings = readings.withColumn("temp_c", celsius())
    if rows > MAX_EARLY_LIMIT or max_shuffled_rows > get_max_task_rows(
        readings.sparkSession
    ):
        readings = keep_last_slices(readings, CHIP_KEY, READING_ORDER, rows)
    return top_n_per_group(
        readings, CHIP_KEY, [F.desc(name) for name in READING_ORDER], rows, "recency"
    )


def tag_batch(readings: DataFrame, is_new: bool) -> DataFrame:
    """Mark all rows as newly arrived or as history."""
    return readings.withColumn(IS_NEW, F.lit(is_new))


def union_with_history(batch: DataFrame, history: DataFrame) -> DataFrame:
    """Tag and union the batch and history, keeping duplicates. Missing columns are set to null."""
    return tag_batch(batch, True).unionByName(
        tag_batch(history, False), allowMissingColumns=True
    )


def compute_next_history(
    tagged_df: DataFrame,
    lookback: timedelta = LOOKBACK,
    rows: int = MAX_HISTORY_ROWS,
    all_short: bool = False,
) -> DataFrame:
    """Retain up to ``rows`` readings per chip within ``lookback`` of its latest reading.

    ``tagged_df`` is the output of ``union_with_history``. History that is ``lookback`` or more
    ahead of the chip's latest new reading is dropped. Otherwise a single future-dated reading
    would permanently evict the chip's valid history.
    """
    event_time = F.col("event_timestamp")
    chip_window = Window.partitionBy(*CHIP_KEY)
    cutoff = shift_timestamp(
        F.max(F.when(F.col(IS_NEW), event_time)).over(chip_window), lookback
    )
    return (
        get_latest_per_chip(tagged_df.filter(event_time.isNotNull()), rows, all_short)
        .withColumn("_too_new", cutoff)
        .filter(F.isnull("_too_new") | (event_time < F.col("_too_new")))
        .withColumn(
            "_too_old", shift_timestamp(F.max(event_time).over(chip_window), -lookback)
        )
        .filter(event_time > F.col("_too_old"))
        .select(*tagged_df.columns)
    )
