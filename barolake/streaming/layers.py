"""Streaming jobs that populate the bronze, silver and gold tables and audit micro-batches."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barolake.functions.clock import FIVE_MINUTES
from barolake.maintenance.fields import get_added_fields, extended_silver_table
from barolake.operators.averages import window_averages
from barolake.operators.decode import decode, to_bronze
from barolake.schemas import BRONZE, INT, LONG, schema
from barolake.sources.tables import Lake, Table, by_column, create_single_row_df
from barolake.sources.topics import Topic, stream_after
from barolake.streaming.sinks import (
    DEFAULT_TRIGGER,
    Trigger,
    append_stream,
    append_stream_to_batch_table,
    for_each_batch,
    overwrite_stream,
    small_state,
)


def recovered_records_table(lake: Lake, generation: int) -> Table:
    """Return the staging table that holds recovered records until bronze has ingested them."""
    return lake.table(f"_recovery/{generation}/records", BRONZE)


def recovered_offsets_table(lake: Lake, generation: int) -> Table:
    """Return the table of maximum offsets per Kafka partition in ``recovered_records_table``."""
    table_schema = schema(kafka_partition=INT, kafka_offset=LONG)
    return lake.table(f"_recovery/{generation}/offsets", table_schema)


def start_bronze(
    topic: Topic, lake: Lake, trigger: Trigger = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Ingest every raw topic record into bronze, so that downstream tables can be rebuilt from it.

    After a recovery, the stream reads the recovered records and resumes the topic after their
    offsets.
    """
    if generation := lake.bronze.generation:
        offsets = dict(recovered_offsets_table(lake, generation).read().collect())
        recovered_df = recovered_records_table(lake, generation).read_stream(
            skipChangeCommits="true"
        )
        bronze_df = to_bronze(
            stream_after(topic, lake.spark, offsets), topic.name
        ).union(recovered_df)
    else:
        bronze_df = to_bronze(topic.read_stream(lake.spark), topic.name)
    return append_stream(bronze_df, lake.bronze, trigger)


def start_silver(
    bronze: DataFrame,
    lake: Lake,
    trigger: Trigger = DEFAULT_TRIGGER,
    strict: bool = False,
) -> StreamingQuery:
    """Append one decoded reading per bronze row, including fields added to the silver schema."""
    added_fields = get_added_fields(lake)
    readings = decode(bronze, strict=strict, added=added_fields)
    return append_stream(readings, extended_silver_table(lake, added_fields), trigger)


def start_silver_append(
    bronze: DataFrame, lake: Lake, trigger: Trigger = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Like ``start_silver``, but append to a batch-loaded table and preserve its history."""
    added_fields = get_added_fields(lake)
    return append_stream_to_batch_table(
        decode(bronze, added=added_fields),
        extended_silver_table(lake, added_fields),
        trigger,
    )


def start_gold(
    readings: DataFrame,
    lake: Lake,
    trigger: Trigger = DEFAULT_TRIGGER,
    width: timedelta = FIVE_MINUTES,
    audit: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """Maintain fleet-wide window averages, including arbitrarily late readings.

    No watermark is used. The state is one row per window, regardless of fleet size.
    ``audit`` validates each result before it is published and can fail the batch.
    """
    with small_state(readings.sparkSession):
        return overwrite_stream(
            window_averages(readings, width), lake.gold, trigger, audit
        )


def audit_table(lake: Lake) -> Table:
    """Return the audit table, which has one row per micro-batch of the audited stream."""
    table_schema = schema(batch_id=LONG, row_count=LONG)
    return lake.table("batch_audit", table_schema, by_column("batch_id", LONG))


def start_audit(
    rows: DataFrame, lake: Lake, trigger: Trigger = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Record the ID and row count of each micro-batch. A retried batch overwrites its own row."""
    table = audit_table(lake)

    def write_audit_record(batch_df: DataFrame, batch_id: int) -> None:
        audit_df = create_single_row_df(
            lake.spark, table.schema, batch_id=batch_id, row_count=batch_df.count()
        )
        table.replace_partitions(audit_df, regroup=False)

    return for_each_batch(rows.select(), table, write_audit_record, trigger)
