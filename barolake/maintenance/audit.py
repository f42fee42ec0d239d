"""Reconcile a lake's stored anomalies with batch detection over its full history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barolake.operators.detector import Rules, detect_anomalies, filter_anomalies
from barolake.operators.readings import READING_KEY
from barolake.sources.tables import Lake


def audit_anomalies(lake: Lake, rules: Rules | None = None) -> DataFrame:
    """Count ``stored_anomalies`` and ``batch_anomalies`` for each chip and timestamp with either.

    The counts differ where a stream missed a jump across micro-batches, or where a reading's
    predecessor has changed since it was processed. The lake is not modified.
    """
    stored = lake.anomalies.read().select(*READING_KEY, F.lit(True).alias("is_stored"))
    recomputed = filter_anomalies(detect_anomalies(lake.silver.read(), rules))
    return (
        stored.union(recomputed.select(*READING_KEY, F.lit(False)))
        .groupBy(*READING_KEY)
        .agg(
            F.count_if("is_stored").alias("stored_anomalies"),
            F.count_if(~F.col("is_stored")).alias("batch_anomalies"),
        )
    )
