"""As-of join: match each row to the latest record with the same key at or before its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barolake.operators.joins import join_skewed
from barolake.operators.series import Series, running_sum
from barolake.sources.scratch import materialize

_BLOCK = "_block"


def join_as_of(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    block_size: int = 32,
) -> DataFrame:
    """As-of join ``value_col`` from ``right`` onto ``left``; it is null before a key's first record.

    Each left row scans one array of at most ``block_size`` candidates, so left rows are never
    sorted or duplicated. Keys with more candidates are split into consecutive blocks, and each row
    finds its block through a recursive as-of join on the block start times. Right rows with a null
    key or timestamp are ignored, and timestamp ties are broken by the greatest value.
    """
    candidates = right.dropna(subset=[*keys, time_col]).select(
        *keys, time_col, F.struct(time_col, value_col).alias("_offer")
    )
    keyed_left, join_keys = left, list(keys)
    if (
        not candidates.groupBy(*keys)
        .count()
        .filter(F.col("count") > block_size)
        .isEmpty()
    ):
        candidates = materialize(_assign_blocks(candidates, keys, time_col, block_size))
        join_keys.append(_BLOCK)
        block_starts = (
            candidates.filter(F.isnotnull(_BLOCK))
            .groupBy(*join_keys)
            .agg(F.min(time_col).alias(time_col))
        )
        keyed_left = join_as_of(left, block_starts, keys, time_col, _BLOCK, block_size)

    newest_first = F.sort_array(F.collect_list("_offer"), asc=False).alias("_offers")
    latest_match = F.get(
        F.filter("_offers", lambda candidate: candidate[time_col] <= F.col(time_col)), 0
    )
    joined = join_skewed(
        keyed_left, candidates.groupBy(*join_keys).agg(newest_first), join_keys, "left"
    )
    return joined.select(*left.columns, latest_match[value_col].alias(value_col))


def _assign_blocks(
    candidates: DataFrame, keys: Sequence[str], time_col: str, block_size: int
) -> DataFrame:
    """Assign block IDs per key. The first is null, to match rows that precede all other blocks."""
    series = Series.of_points(candidates, keys, [time_col], _offer=F.max("_offer"))
    numbered = series.with_running(_number=running_sum(F.lit(1))).rows
    return numbered.withColumn(
        _BLOCK, F.nullif(F.floor((F.col("_number") - 1) / block_size), F.lit(0))
    )
