"""Streaming window averages for fleets that require bounded state."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barolake.functions.clock import (
    FIVE_MINUTES,
    HOUR,
    to_micros,
    micros_between,
    shift_timestamp,
)
from barolake.functions.measures import averaged_measures
from barolake.maintenance.stored_means import StoredMeans
from barolake.operators.decode import decode, with_event_time
from barolake.operators.readings import CHIP_KEY, READING_ORDER, filter_plausible
from barolake.operators.totals import compute_sliding_totals, compute_window_totals
from barolake.schemas import BRONZE, MEANS, MEASURES, STRING, TIMESTAMP, schema
from barolake.sources.tables import Lake, Table
from barolake.streaming.sinks import (
    DEFAULT_TRIGGER,
    Trigger,
    append_stream,
    for_each_batch,
)

ON_TIME_TOLERANCE = HOUR
SLIDING_WIDTH = HOUR
SLIDE = timedelta(minutes=15)
SLIDING_PERIOD = HOUR


def ontime_means(lake: Lake) -> StoredMeans:
    """Return the store of fleet-wide window averages for on-time messages."""
    return StoredMeans(lake, "ontime_averages", MEANS.names, streamed=True)


def out_of_tolerance_table(lake: Lake) -> Table:
    """Return the table of raw messages excluded from ``ontime_means``, retained for backfill."""
    return lake.table("untimely_messages", schema(BRONZE, event_timestamp=TIMESTAMP))


def start_ontime_averages(
    messages: DataFrame,
    lake: Lake,
    trigger: Trigger = DEFAULT_TRIGGER,
    tolerance: timedelta = ON_TIME_TOLERANCE,
    width: timedelta = FIVE_MINUTES,
) -> StreamingQuery:
    """Average the messages whose event time is within ``tolerance`` of their Kafka timestamp.

    Each batch is merged into the stored totals for its windows, so no state is held between
    batches. No watermark is needed, so a lagging partition never loses records.
    """
    means_store = ontime_means(lake)

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        means_store.add(
            compute_window_totals(batch_df, width, averaged_measures()), str(batch_id)
        )

    on_time_df = decode(messages, keep=["kafka_timestamp"]).filter(
        _is_on_time(tolerance)
    )
    input_df = on_time_df.select("event_timestamp", *MEASURES.names)
    return for_each_batch(input_df, means_store.table, update_totals, trigger)


def start_untimely_messages(
    messages: DataFrame,
    lake: Lake,
    trigger: Trigger = DEFAULT_TRIGGER,
    tolerance: timedelta = ON_TIME_TOLERANCE,
) -> StreamingQuery:
    """Quarantine every message that is excluded from the on-time averages."""
    out_of_tolerance_df = with_event_time(messages).filter(~_is_on_time(tolerance))
    return append_stream(out_of_tolerance_df, out_of_tolerance_table(lake), trigger)


def sliding_means(lake: Lake, period: timedelta = SLIDING_PERIOD) -> StoredMeans:
    """Return the store of per-chip sliding window averages."""
    mean_columns = ["avg_c", "avg_pressure"]
    key_schema = schema(chip_id=STRING)
    return StoredMeans(
        lake, "sliding_averages", mean_columns, key_schema, period, streamed=True
    )


def read_sliding_averages(lake: Lake, width: timedelta = SLIDING_WIDTH) -> DataFrame:
    """Return the current sliding window averages with the start and end of each window."""
    window_end = shift_timestamp("window_start", width).alias("window_end")
    means_store = sliding_means(lake)
    return means_store.read().select(
        "chip_id", "window_start", window_end, "readings", *means_store.means
    )


def start_sliding_averages(
    readings: DataFrame,
    lake: Lake,
    trigger: Trigger = DEFAULT_TRIGGER,
    width: timedelta = SLIDING_WIDTH,
    slide: timedelta = SLIDE,
    period: timedelta = SLIDING_PERIOD,
) -> StreamingQuery:
    """Maintain per-chip sliding window averages, including arbitrarily late readings.

    A streaming aggregation would retain state for every chip and window indefinitely. Instead, each
    batch is merged into the stored totals of each affected ``period``, so the stream is stateless.
    """
    means_store = sliding_means(lake, period)

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        measures = {"avg_c": F.col("temp_c"), "avg_pressure": F.col("pressure")}
        means_store.add(
            compute_sliding_totals(batch_df, width, slide, measures, CHIP_KEY),
            str(batch_id),
        )

    input_df = filter_plausible(readings).select(*CHIP_KEY, *READING_ORDER)
    return for_each_batch(input_df, means_store.table, update_totals, trigger)


def _is_on_time(tolerance: timedelta) -> Column:
    time_diff_micros = F.abs(micros_between("event_timestamp", "kafka_timestamp"))
    return F.coalesce(time_diff_micros <= to_micros(tolerance), F.lit(False))
