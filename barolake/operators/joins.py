"""Join helpers for nullable and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barolake.functions.columns import all_of


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the key columns from the left side."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def join_skewed(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to a ``lookup`` table with one row per key.

    Adaptive query execution broadcasts a small lookup and otherwise splits skewed partitions
    across tasks. However, it will not split a shuffle shared with an aggregation before or after
    the join. Null-safe keys are hashed differently, so the join always gets its own shuffles.
    """
    return join_null_safe(df, lookup, keys, how)
