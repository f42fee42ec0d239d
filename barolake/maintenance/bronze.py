"""Recovery jobs that backfill bronze from Kafka and rebuild the downstream tables from bronze."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barolake.operators.averages import window_averages
from barolake.operators.decode import RECORD_KEY, decode, to_bronze
from barolake.operators.detector import Rules, detect_anomalies, filter_anomalies
from barolake.operators.joins import join_skewed
from barolake.sources.scratch import materialize
from barolake.sources.tables import Lake, Table


def catch_up(
    bronze: Table, records: DataFrame, topic: str, now: datetime | None = None
) -> None:
    """Backfill missing topic ``records`` into bronze and remove duplicates caused by replays.

    Keeps the earliest copy of each record and compares keys only. ``bronze`` must be partitioned
    ``by_offset``, and only partitions that gain or lose rows are rewritten.
    """
    bronze.finish_rewrite()
    duplicate_keys = _find_duplicate_keys(bronze.read())
    earliest_records = _get_earliest_records(
        bronze.read_touched(duplicate_keys), duplicate_keys
    )
    missing_records = _find_missing_records(
        bronze.read_touched(records), to_bronze(records, topic, now)
    )
    bronze.upsert(
        materialize(earliest_records.unionByName(missing_records)),
        RECORD_KEY,
        regroup=False,
    )


def preview_catch_up(
    bronze: DataFrame, records: DataFrame, topic: str, merged_offsets: DataFrame
) -> DataFrame:
    """Return the rows bronze would contain after ``catch_up``, without modifying any table.

    Records at or below each Kafka partition's offset in ``merged_offsets`` were already merged and
    are skipped, so that records erased since then are not restored.
    """
    duplicate_keys = _find_duplicate_keys(bronze)
    merged_offsets = merged_offsets.withColumnRenamed("kafka_offset", "settled")
    pending_records = join_skewed(
        records, merged_offsets, ["kafka_partition"], "left"
    ).filter(F.isnull("settled") | (F.col("kafka_offset") > F.col("settled")))
    return (
        join_skewed(bronze, duplicate_keys, RECORD_KEY, "left_anti")
        .unionByName(_get_earliest_records(bronze, duplicate_keys))
        .unionByName(
            materialize(
                _find_missing_records(bronze, to_bronze(pending_records, topic))
            )
        )
    )


def rebuild(bronze: DataFrame, lake: Lake, rules: Rules | None = None) -> None:
    """Rebuild the silver, gold and anomaly tables from bronze, parsing each payload only once."""
    lake.silver.replace(decode(bronze))
    readings = lake.silver.read()
    lake.gold.replace(window_averages(readings))
    lake.anomalies.replace(filter_anomalies(detect_anomalies(readings, rules)))


def _find_duplicate_keys(bronze: DataFrame) -> DataFrame:
    return materialize(
        bronze.groupBy(*RECORD_KEY).count().filter(F.col("count") > 1).drop("count")
    )


def _get_earliest_records(bronze: DataFrame, keys: DataFrame) -> DataFrame:
    return (
        join_skewed(bronze, keys, RECORD_KEY, "left_semi")
        .groupBy(*RECORD_KEY)
        .agg(F.min_by(F.struct(*bronze.columns), "ingress_timestamp").alias("row"))
        .select("row.*")
    )


def _find_missing_records(bronze: DataFrame, incoming: DataFrame) -> DataFrame:
    return incoming.join(
        bronze.select(*RECORD_KEY).distinct(), list(RECORD_KEY), "left_anti"
    )
