"""Join incidents (impossible readings) with their context, regardless of arrival order."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barolake.functions.clock import HOUR, to_micros, period_index, shift_timestamp
from barolake.operators.context import (
    INCIDENT_SCHEMA,
    OBSERVATION_SCHEMA,
    compute_incident_context,
    filter_near_incidents,
    select_observations,
)
from barolake.operators.joins import join_skewed
from barolake.operators.readings import READING_KEY
from barolake.sources.scratch import cached
from barolake.sources.tables import Lake, Table, by_date, by_period
from barolake.streaming.sinks import DEFAULT_TRIGGER, Trigger, for_each_batch


def incident_table(lake: Lake) -> Table:
    """Return the incident table: one row per incident, with the context received so far."""
    return lake.table("incident_context", INCIDENT_SCHEMA, by_date())


def start_incident_context(
    readings: DataFrame,
    lake: Lake,
    trigger: Trigger = DEFAULT_TRIGGER,
    span: timedelta = timedelta(minutes=15),
    period: timedelta = HOUR,
) -> StreamingQuery:
    """Store each batch's observations, then recompute the incidents within ``span`` of any of them.

    A stream-stream join would need either a watermark, which drops late rows, or unbounded state.
    Instead, history is stored in a narrow table partitioned by ``period``, and only the required
    partitions are read. The period cannot change once the table exists.
    """
    if span > period:
        raise ValueError("context can reach at most one period from an incident")
    table = incident_table(lake)
    observations_table = lake.table(
        "incident_observations",
        OBSERVATION_SCHEMA,
        by_period("event_timestamp", period),
    )

    def upsert_incidents(batch_df: DataFrame, batch_id: int) -> None:
        observations_table.append_batch(batch_df, batch_id)
        with (
            cached(_get_affected_periods(batch_df, span)) as periods_df,
            cached(
                filter_near_incidents(
                    _read_context_and_incidents(periods_df, observations_table, span),
                    span,
                )
            ) as nearby_df,
            cached(compute_incident_context(nearby_df, span)) as updates_df,
        ):
            table.upsert(updates_df, READING_KEY)

    return for_each_batch(
        select_observations(readings), table, upsert_incidents, trigger
    )


def _get_affected_periods(batch_df: DataFrame, span: timedelta) -> DataFrame:
    """Return the batch's periods plus two on either side.

    Incidents up to one period away ``may_change``, and their context extends one period further.
    """
    return (
        batch_df.select(period_index("event_timestamp", span).alias("own"))
        .distinct()
        .withColumn("step", F.explode(F.lit([-2, -1, 0, 1, 2])))
        .groupBy((F.col("own") + F.col("step")).alias("period"))
        .agg(F.bool_or(F.abs("step") <= 1).alias("may_change"))
    )


def _read_context_and_incidents(
    periods_df: DataFrame, observations_table: Table, span: timedelta
) -> DataFrame:
    """Read all context rows in the given periods, plus the incidents that may change."""
    period_start = F.timestamp_micros(F.col("period") * to_micros(span))
    period_bounds = F.explode(
        F.array(period_start, shift_timestamp(period_start, span))
    ).alias("event_timestamp")
    stored_df = observations_table.read_touched(periods_df.select(period_bounds))
    bucketed_df = stored_df.withColumn("period", period_index("event_timestamp", span))
    is_relevant = F.col("may_change") | ~F.col("is_incident")
    return join_skewed(bucketed_df, periods_df, ["period"]).filter(is_relevant)
