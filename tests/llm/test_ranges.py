"""Test that sample-based range partitions are ordered and balanced."""

from pyspark.sql import functions as F

from barolake.llm.ranges import Ranges
from tests.compare import collect_tuples


def test_ranges_follow_key_order_with_nulls_first(spark):
    df = spark.range(4000).select(F.when(F.col("id") >= 100, F.col("id")).alias("id"))
    ranges = Ranges.of(df, F.col("id"), F.lit(1), range_weight=400)
    range_ids = [
        range_id
        for (range_id,) in collect_tuples(
            df.orderBy("id").select(ranges.number(F.col("id")))
        )
    ]
    assert range_ids == sorted(range_ids)
    assert max(map(range_ids.count, set(range_ids))) < 800
