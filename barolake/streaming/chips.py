"""Streaming jobs that maintain per-chip tables: distinct readings, latest state and sessions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barolake.functions.clock import DAY, HOUR, period_index, shift_timestamp
from barolake.functions.columns import any_of
from barolake.operators.decode import RECORD_KEY, decode
from barolake.operators.joins import join_null_safe
from barolake.operators.readings import CHIP_KEY, filter_identified, split_temperature
from barolake.operators.runs import (
    INTERVAL_SCHEMA,
    merge_sessions,
    build_session_fragments,
)
from barolake.schemas import DOUBLE, LONG, STRING, TIMESTAMP, schema
from barolake.sources.scratch import measured, passing_steps
from barolake.sources.tables import Lake, PartitionLayout, Table, by_column, by_period
from barolake.streaming.sinks import DEFAULT_TRIGGER, Trigger, for_each_batch

# Maximum number of time ranges pushed down to a scan as individual predicates.
MAX_PUSHED_SPANS = 32
# Number of batches between full state snapshots. The batches in between write only changes.
STATE_SLOTS = 64

_READING_KEY = schema(chip_id=STRING, event_timestamp=TIMESTAMP)


def distinct_readings_table(lake: Lake) -> Table:
    """Return the table of deduplicated readings."""
    table_schema = schema(
        _READING_KEY, altitude=DOUBLE, pressure=DOUBLE, temp_c=DOUBLE, temp_f=DOUBLE
    )
    return lake.table(
        "distinct_readings", table_schema, by_period("event_timestamp", HOUR)
    )


def start_deduplication(
    messages: DataFrame, lake: Lake, trigger: Trigger = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Start a stream that deduplicates readings, however far apart the duplicates arrive.

    Each batch is anti-joined against the target table, scanning only the files in its hourly
    partitions that overlap its time range. This needs no streaming state and makes retries
    idempotent.
    """
    table = distinct_readings_table(lake)
    columns = table.schema.names

    def append_new_readings(batch_df: DataFrame, _: int) -> None:
        with measured(batch_df.distinct()) as readings:
            # Only the right side of these joins can be broadcast, so keep full partitions off it.
            stored_df = table.read_touched(readings).filter(
                _build_time_range_filter(readings)
            )
            duplicates_df = join_null_safe(stored_df, readings, columns, "left_semi")
            table.append(join_null_safe(readings, duplicates_df, columns, "left_anti"))

    readings = split_temperature(filter_identified(decode(messages))).select(*columns)
    return for_each_batch(readings, table, append_new_readings, trigger)


def latest_state_table(lake: Lake) -> Table:
    """Return the chip state table. Slot 0 is a full snapshot; others hold one batch's changes."""
    state_schema = schema(
        _READING_KEY, temp_c=DOUBLE, pressure=DOUBLE, city=STRING, messages=LONG
    )
    return lake.table(
        "latest_state", schema(state_schema, slot=LONG), by_column("slot", LONG)
    )


def read_latest_state(lake: Lake) -> DataFrame:
    """Return the latest reading and the message count for each chip."""
    return _get_latest_states(latest_state_table(lake).read().drop("slot"))


def start_latest_state(
    messages: DataFrame,
    lake: Lake,
    trigger: Trigger = DEFAULT_TRIGGER,
    max_lead: timedelta = HOUR,
) -> StreamingQuery:
    """Maintain the latest state of each chip, writing only changed chips between snapshots.

    Events more than ``max_lead`` ahead of the broker timestamp are dropped, because a future
    timestamp would block later updates to that chip.
    """
    arrival_columns = ["kafka_timestamp", *RECORD_KEY]
    latest_reading = F.max(
        F.struct("event_timestamp", *arrival_columns, "temp_c", "pressure", "city")
    )
    states_df = (
        split_temperature(filter_identified(decode(messages, keep=arrival_columns)))
        .filter(
            F.col("event_timestamp") <= shift_timestamp("kafka_timestamp", max_lead)
        )
        .groupBy("chip_id")
        .agg(latest_reading.alias("newest"), F.count("*").alias("messages"))
        .select("chip_id", "newest.*", "messages")
    )
    table = latest_state_table(lake)

    def write_states(changes_df: DataFrame, batch_id: int) -> None:
        slot = F.lit(batch_id % STATE_SLOTS).cast(LONG)
        if batch_id % STATE_SLOTS:
            table.replace_partitions(changes_df.withColumn("slot", slot))
        else:
            table.finish_rewrite()
            snapshot_df = _get_latest_states(
                table.read().drop("slot").unionByName(changes_df)
            )
            table.rewrite(snapshot_df.withColumn("slot", slot), partitions=())

    states_df = states_df.select(*table.schema.names[:-1])
    return for_each_batch(states_df, table, write_states, trigger, mode="update")


def sessions_table(lake: Lake) -> Table:
    """Return the table of continuous reporting sessions, with the batch that last wrote each."""
    layout = PartitionLayout("days", STRING, _session_day_range)
    return lake.table("chip_sessions", schema(INTERVAL_SCHEMA, written_by=LONG), layout)


def start_sessions(
    readings: DataFrame,
    lake: Lake,
    trigger: Trigger = DEFAULT_TRIGGER,
    gap: timedelta = HOUR,
) -> StreamingQuery:
    """Sessionize readings incrementally. A late reading may extend or merge stored sessions.

    Only partitions that overlap the batch's days are read. Only sessions within ``gap`` of a
    chip's new readings are merged, and only their partitions are rewritten. Merged sessions are
    tagged with the batch ID, which makes retries idempotent.
    """
    table = sessions_table(lake)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.finish_rewrite()
        with passing_steps(lake.spark) as materialize_step:
            fragments_df = materialize_step(build_session_fragments(batch_df, gap))
            since = shift_timestamp("started_at", -gap)
            until = shift_timestamp("ended_at", gap)
            days = F.explode(
                F.sequence(period_index(since, DAY), period_index(until, DAY))
            )
            days = [day for (day,) in fragments_df.select(days).distinct().collect()]
            if not days:
                return
            stored_df = table.read_partitions(
                [p for p in table.partitions() if _overlaps_any_day(p, days)]
            )
            bounds_df = fragments_df.select("chip_id", since, until).toDF(
                "chip", "since", "until"
            )
            is_within_gap = F.expr(
                "chip_id = chip AND ended_at >= since AND started_at <= until"
            )
            affected_df = materialize_step(
                stored_df.join(bounds_df, is_within_gap, "left_semi")
            )
            if affected_df.filter(F.col("written_by") == batch_id).isEmpty():
                sessions_df = merge_sessions(
                    affected_df.drop("written_by").unionByName(fragments_df), gap
                )
                sessions_df = materialize_step(
                    sessions_df.withColumn("written_by", F.lit(batch_id).cast(LONG))
                )
                table.substitute(
                    affected_df, sessions_df, [*CHIP_KEY, "started_at", "ended_at"]
                )

    return for_each_batch(
        readings.select(*_READING_KEY.names), table, merge_batch, trigger
    )


def _session_day_range() -> Column:
    """Build a session's partition value: its epoch day range, padded to a power-of-two length."""
    first_day = period_index("started_at", DAY)
    last_day = period_index("ended_at", DAY)
    padded_length = F.pow(2, F.ceil(F.log2(last_day - first_day + 1))).cast(LONG)
    return F.concat_ws("_", last_day - padded_length + 1, last_day)


def _overlaps_any_day(partition: str, days: list[int]) -> bool:
    first_day, last_day = map(int, partition.split("_"))
    return any(first_day <= day <= last_day for day in days)


def _build_time_range_filter(readings: DataFrame) -> Column:
    """Build a predicate on the readings' time range in each hour, so that scans can skip files."""
    event_micros = F.unix_micros("event_timestamp")
    hourly_bounds_df = readings.groupBy(period_index("event_timestamp", HOUR)).agg(
        F.min(event_micros), F.max(event_micros)
    )
    if len(spans := hourly_bounds_df.take(MAX_PUSHED_SPANS + 1)) > MAX_PUSHED_SPANS:
        return F.lit(True)
    bounds = (
        [F.timestamp_micros(F.lit(bound)) for bound in span] for _, *span in spans
    )
    return any_of(F.col("event_timestamp").between(start, end) for start, end in bounds)


def _get_latest_states(states_df: DataFrame) -> DataFrame:
    """Return the latest state per chip, ranked by its monotonically increasing message count."""
    latest_state = F.max_by(F.struct(*states_df.columns), "messages").alias("state")
    return states_df.groupBy(*CHIP_KEY).agg(latest_state).select("state.*")
