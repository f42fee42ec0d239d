"""Rule-based anomaly detection on a stream of readings, with three strategies for history.

All three append to the lake's anomaly table and use the same ``anomalies`` checkpoint folder,
so only one can run per lake.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barolake import schemas
from barolake.functions.clock import HOUR, floor_time, to_micros
from barolake.operators.detector import Rules, detect_anomalies, filter_anomalies
from barolake.operators.history import (
    MAX_HISTORY_ROWS,
    IS_NEW,
    LOOKBACK,
    get_latest_per_chip,
    compute_next_history,
    union_with_history,
)
from barolake.operators.joins import join_null_safe
from barolake.operators.readings import CHIP_KEY
from barolake.operators.slices import repartition_by_row_count, get_max_task_rows
from barolake.sources.folders import Folder
from barolake.sources.scratch import cached
from barolake.sources.tables import Lake
from barolake.streaming.carryover import BatchStateStore
from barolake.streaming.sinks import Trigger, append_if_any, every, for_each_batch

ANOMALY_TRIGGER = every(10)
ARRIVAL_PERIOD = 4 * HOUR

_HISTORY_SCHEMA = schemas.schema(
    schemas.schema(event_timestamp=schemas.TIMESTAMP, chip_id=schemas.STRING),
    schemas.MEASURES,
)


def start_anomalies(
    readings: DataFrame,
    lake: Lake,
    trigger: Trigger = ANOMALY_TRIGGER,
    checkpoint_location: str | None = None,
    rules: Rules | None = None,
) -> StreamingQuery:
    """Detect anomalies within each micro-batch. Stateless, so it misses jumps between batches."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        append_if_any(
            lake.anomalies, filter_anomalies(detect_anomalies(batch, rules)), batch_id
        )

    checkpoint = _get_checkpoint_folder(lake, checkpoint_location)
    return for_each_batch(readings, lake.anomalies, process_batch, trigger, checkpoint)


def start_anomalies_with_lookback(
    readings: DataFrame,
    lake: Lake,
    trigger: Trigger = ANOMALY_TRIGGER,
    checkpoint_location: str | None = None,
    rules: Rules | None = None,
    lookback: timedelta = LOOKBACK,
    history_rows: int = MAX_HISTORY_ROWS,
) -> StreamingQuery:
    """Detect anomalies using each chip's history within ``lookback`` of its latest reading.

    If readings arrive in event-time order, the result matches the batch detector's with
    ``max_gap=lookback`` regardless of batch boundaries, and one history row per chip is enough.
    History for chips absent from a batch is carried forward unchanged.
    """
    checkpoint = _get_checkpoint_folder(lake, checkpoint_location)
    state_store = BatchStateStore(checkpoint, _HISTORY_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with _split_history(batch, state_store.load(batch_id), history_rows) as split:
            combined_df, trimmed_df, inactive_history, all_short = split
            evaluated_df = detect_anomalies(
                combined_df, rules, max_gap=lookback, all_short=all_short
            )
            append_if_any(
                lake.anomalies, filter_anomalies(evaluated_df).filter(IS_NEW), batch_id
            )
            next_history = compute_next_history(
                trimmed_df, lookback, history_rows, all_short=True
            )
            state_store.save(
                next_history.select(*_HISTORY_SCHEMA.names).union(inactive_history),
                batch_id,
            )

    return for_each_batch(readings, lake.anomalies, process_batch, trigger, checkpoint)


def start_anomalies_in_arrival_order(
    readings: DataFrame,
    lake: Lake,
    trigger: Trigger = ANOMALY_TRIGGER,
    checkpoint_location: str | None = None,
    rules: Rules | None = None,
    period: timedelta = ARRIVAL_PERIOD,
    lookback: timedelta = LOOKBACK,
    history_rows: int = MAX_HISTORY_ROWS,
) -> StreamingQuery:
    """Detect anomalies in arrival order, including late data, without revising earlier results.

    ``readings`` must include ``kafka_timestamp``. History expires by broker time, which is immune
    to device clock skew: the cutoff is ``lookback`` before the start of the ``period`` containing
    the batch's earliest arrival.
    """
    checkpoint = _get_checkpoint_folder(lake, checkpoint_location)
    state_store = BatchStateStore(checkpoint, _HISTORY_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with _split_history(batch, state_store.load(batch_id), history_rows) as split:
            combined_df, trimmed_df, inactive_history, all_short = split
            in_lookback = _is_within_lookback(batch, period, lookback)
            input_df = combined_df.filter(F.col(IS_NEW) | in_lookback)
            evaluated_df = detect_anomalies(input_df, rules, all_short=all_short)
            append_if_any(
                lake.anomalies, filter_anomalies(evaluated_df).filter(IS_NEW), batch_id
            )
            next_history = get_latest_per_chip(
                trimmed_df.filter(in_lookback), history_rows, all_short=True
            )
            state_store.save(
                next_history.select(*_HISTORY_SCHEMA.names).union(
                    inactive_history.filter(in_lookback)
                ),
                batch_id,
            )

    return for_each_batch(readings, lake.anomalies, process_batch, trigger, checkpoint)


def _get_checkpoint_folder(lake: Lake, location: str | None) -> Folder:
    parent = lake.checkpoints if location is None else Folder(lake.spark, location)
    return parent / lake.anomalies.versioned("anomalies")


class _HistorySplit(NamedTuple):
    """A batch and its history, split by whether each chip appears in the batch.

    ``rows`` is the batch plus its chips' history, and ``silent`` is the history of all other chips.
    ``shortened`` is ``rows`` repartitioned by chip, keeping only the latest rows of any chip that
    exceeds the per-task row limit. ``all_short`` is true if no chip exceeds it.
    """

    rows: DataFrame
    shortened: DataFrame
    silent: DataFrame
    all_short: bool


@contextmanager
def _split_history(
    batch: DataFrame, history: DataFrame, history_rows: int
) -> Iterator[_HistorySplit]:
    """Split history by whether each chip appears in the batch, which is read only once.

    The split needs no shuffle if the batch's set of chips is small enough to broadcast.
    """
    with cached(batch), cached(batch.groupBy(*CHIP_KEY).count()) as chip_counts:
        is_hot_key = F.col("count") + history_rows > get_max_task_rows(
            batch.sparkSession
        )
        batch_size, num_hot_keys = chip_counts.agg(
            F.sum("count"), F.count_if(is_hot_key)
        ).first()
        active_history, inactive_history = (
            join_null_safe(history, chip_counts, CHIP_KEY, how)
            for how in ("semi", "anti")
        )
        combined_df = trimmed_df = union_with_history(batch, active_history)
        if num_hot_keys:
            hot_keys = F.broadcast(chip_counts.filter(is_hot_key))
            skewed_df, regular_df = (
                join_null_safe(combined_df, hot_keys, CHIP_KEY, how)
                for how in ("semi", "anti")
            )
            trimmed_df = regular_df.union(
                get_latest_per_chip(skewed_df, history_rows).select(
                    *combined_df.columns
                )
            )
        trimmed_df = repartition_by_row_count(
            trimmed_df, CHIP_KEY, (batch_size or 0) + history.count()
        )
        yield _HistorySplit(
            combined_df if num_hot_keys else trimmed_df,
            trimmed_df,
            inactive_history,
            not num_hot_keys,
        )


def _is_within_lookback(
    batch: DataFrame, period: timedelta, lookback: timedelta
) -> Column:
    """Return a predicate for rows within the lookback window. An empty batch expires nothing."""
    period_start = batch.agg(
        F.unix_micros(floor_time(F.min("kafka_timestamp"), period))
    ).first()[0]
    if period_start is None:
        return F.lit(True)
    return F.unix_micros("event_timestamp") > period_start - to_micros(lookback)
