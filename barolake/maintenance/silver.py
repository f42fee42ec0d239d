"""Load, upsert, compaction and retention jobs for the silver table."""

import math
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barolake.functions.clock import event_date, event_hour, timestamp_literal
from barolake.functions.measures import celsius, finite_or_null, has_reading_key
from barolake.operators.decode import RECORD_KEY, decode, validate
from barolake.operators.readings import TIME_ORDER, CHIP_KEY, READING_KEY
from barolake.operators.series import collapse_hot_duplicates
from barolake.operators.slices import plan_slice_boundaries
from barolake.operators.totals import (
    combine_totals,
    means_from_totals,
    total_aggregates,
    totals_schema,
)
from barolake.schemas import DOUBLE, INT, LONG, SILVER, STRING, TIMESTAMP, schema
from barolake.sources.scratch import materialize
from barolake.sources.tables import Lake, PartitionLayout, Table, by_date

# Target number of readings per compaction task. Each task writes one file per date.
ROWS_PER_FILE = 600_000

_SUMMARY_MEANS = ["avg_c", "avg_pressure"]


def quarantine_table(lake: Lake) -> Table:
    """Return the table of invalid messages, with their raw payloads and rejection reasons."""
    table_schema = schema(
        kafka_partition=INT, kafka_offset=LONG, reason=STRING, payload=STRING
    )
    return lake.table("sensor_readings_quarantine", table_schema)


def load_validated(bronze: DataFrame, lake: Lake, strict: bool = False) -> None:
    """Overwrite silver with the valid readings and the quarantine table with all other messages.

    Messages are parsed once, and the raw payload is kept only for rejected rows.
    """
    is_rejected = F.isnotnull("reason")
    validated = validate(bronze, [*RECORD_KEY, "payload"], strict)
    validated = materialize(
        validated.withColumn("payload", F.when(is_rejected, F.col("payload")))
    )
    lake.silver.replace(validated.filter(~is_rejected))
    quarantine_table(lake).replace(validated.filter(is_rejected))


def reject_table(lake: Lake) -> Table:
    """Return the table of readings the latest upsert rejected for a missing chip ID or timestamp.

    Each row includes the Kafka partition and offset of its source record.
    """
    table_schema = schema(SILVER, kafka_partition=INT, kafka_offset=LONG)
    return lake.table("sensor_readings_rejects", table_schema)


def upsert_readings(silver: Table, bronze: DataFrame) -> DataFrame:
    """Upsert decoded messages into ``silver``, partitioned ``by_date``, keyed on chip and timestamp.

    The latest message for a key replaces all its existing rows. Returns the keys that were written,
    with an ``action`` of ``updated`` or ``inserted``.
    """
    arrival_order = ["kafka_timestamp", *RECORD_KEY, "ingress_timestamp"]
    incoming = materialize(decode(bronze, keep=arrival_order))
    reject_table(silver.lake).replace(incoming.filter(~has_reading_key()))

    latest_readings = materialize(
        incoming.filter(has_reading_key())
        .groupBy(*READING_KEY)
        .agg(F.max_by(F.struct(*SILVER.names), F.struct(*arrival_order)).alias("row"))
        .select("row.*")
    )
    key_cols = list(READING_KEY)
    keys = latest_readings.select(*READING_KEY)
    silver.finish_rewrite()
    matched_keys = (
        silver.join_by_partition(keys, key_cols, "left_semi")
        .select(*key_cols)
        .distinct()
    )
    actions = materialize(
        keys.join(matched_keys.withColumn("action", F.lit("updated")), key_cols, "left")
    )
    silver.upsert(latest_readings, key_cols, regroup=False)
    return actions.fillna({"action": "inserted"})


def compacted_table(lake: Lake) -> Table:
    """Return the deduplicated, date-partitioned silver table; ``copies`` counts identical source rows.

    Files are sorted by chip, so the repeated location columns compress well.
    """
    table_schema = schema(SILVER, copies=LONG)
    return lake.table(
        "sensor_readings_compacted", table_schema, by_date(order=READING_KEY)
    )


def compact(
    readings: DataFrame, lake: Lake, file_rows: int = ROWS_PER_FILE
) -> DataFrame:
    """Overwrite the compacted table with distinct readings and return row and chip counts per date.

    Raises ``RuntimeError`` if the written ``copies`` do not sum to the input row count for each date.
    """
    table = compacted_table(lake)
    table.replace(
        _deduplicate_and_sort(readings, table.layout, file_rows), regroup=False
    )
    compacted = table.read().select(event_date(), "chip_id", "copies")
    report = materialize(
        readings.select(event_date())
        .unionByName(compacted, allowMissingColumns=True)
        .groupBy("event_date")
        .agg(
            F.count_if(F.isnull("copies")).alias("rows_before"),
            F.count("copies").alias("rows_after"),
            F.count_distinct("chip_id").alias("chips"),
            F.sum("copies").alias("accounted_for"),
        )
    )
    if mismatch := report.filter(
        ~F.col("rows_before").eqNullSafe(F.col("accounted_for"))
    ).first():
        raise RuntimeError(f"{table.name} does not match its input: {mismatch}")
    return report.drop("accounted_for")


def summary_table(lake: Lake) -> Table:
    """Return the table of hourly totals per chip for expired readings. Each run appends its own rows."""
    key_schema = schema(chip_id=STRING, hour_start=TIMESTAMP)
    table_schema = schema(
        key_schema, totals_schema(_SUMMARY_MEANS), min_c=DOUBLE, max_c=DOUBLE
    )
    return lake.table("sensor_readings_hourly", table_schema)


def roll_up_and_expire(silver: Table, cutoff: datetime) -> None:
    """Aggregate readings before ``cutoff`` by chip and hour, then delete them from silver.

    Each run has a sequential batch ID, committed as soon as the deletion is staged. If a run fails
    before the commit, the next run overwrites its summaries. If it fails afterwards, the next run
    completes the deletion first. This prevents data loss and double counting, even if the cutoff
    changes. If ``silver`` is partitioned ``by_date``, later partitions are neither read nor written.
    """
    summaries = summary_table(silver.lake)
    commit_log = summaries.checkpoint

    def commit_batch() -> None:
        (commit_log / str(len(commit_log.names()))).create()

    silver.finish_rewrite(commit_batch)
    is_expired = F.col("event_timestamp") < timestamp_literal(cutoff)
    cutoff_date = cutoff.astimezone(UTC).date().isoformat()
    dates = (
        [date for date in silver.partitions() if date <= cutoff_date]
        if silver.layout
        else None
    )
    readings = silver.read() if dates is None else silver.read_partitions(dates)
    if not readings.filter(is_expired).isEmpty():
        summaries.append_batch(
            _compute_hourly_totals(readings.filter(is_expired)), len(commit_log.names())
        )
        retained = readings.filter(~is_expired | F.isnull("event_timestamp"))
        silver.rewrite(retained, dates, regroup=False, once_staged=commit_batch)


def hourly_history(silver: Table) -> DataFrame:
    """Return hourly statistics per chip over the full history, with a ``tier`` of summary or raw."""
    summary_totals = (
        summary_table(silver.lake).read().withColumn("tier", F.lit("summary"))
    )
    raw_totals = _compute_hourly_totals(silver.read()).withColumn("tier", F.lit("raw"))
    min_max_aggs = F.min("min_c").alias("min_c"), F.max("max_c").alias("max_c")
    avg_c, avg_pressure = means_from_totals(_SUMMARY_MEANS)
    return (
        summary_totals.unionByName(raw_totals)
        .groupBy("chip_id", "hour_start", "tier")
        .agg(*combine_totals(_SUMMARY_MEANS), *min_max_aggs)
        .select(
            "chip_id",
            "hour_start",
            "tier",
            "readings",
            avg_c,
            "min_c",
            "max_c",
            avg_pressure,
        )
    )


def _deduplicate_and_sort(
    readings: DataFrame, layout: PartitionLayout, file_rows: int
) -> DataFrame:
    """Deduplicate readings and cluster them into files with one range shuffle on the layout's sort key.

    A row hash breaks ties in the sort key, and heavily duplicated rows are pre-aggregated to limit skew.
    """
    n_rows = readings.count()
    collapsed = collapse_hot_duplicates(
        readings.select(*SILVER.names),
        plan_slice_boundaries(readings, CHIP_KEY, TIME_ORDER, n_rows),
    )
    sort_cols = [layout.name, *layout.order]
    return (
        collapsed.withColumns(
            {layout.name: layout.value(), "_digest": F.hash(*SILVER.names)}
        )
        .repartitionByRange(
            max(1, math.ceil(n_rows / file_rows)), *sort_cols, "_digest"
        )
        .groupBy(layout.name, "_digest", *SILVER.names)
        .agg(F.sum("copies").alias("copies"))
        .sortWithinPartitions(*sort_cols)
    )


def _compute_hourly_totals(readings: DataFrame) -> DataFrame:
    temp_c = finite_or_null(celsius())
    return readings.groupBy("chip_id", event_hour()).agg(
        *total_aggregates(
            {"avg_c": temp_c, "avg_pressure": finite_or_null("pressure")}
        ),
        F.min(temp_c).alias("min_c"),
        F.max(temp_c).alias("max_c"),
    )
