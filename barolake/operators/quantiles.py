"""Exact percentiles and medians for groups of any size.

Spark's built-in ``percentile`` and ``median`` hold all of a group's values in one task's memory.
This module instead counts each distinct value and looks up ranks in the cumulative counts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barolake.functions.columns import explode_rows, alias_columns
from barolake.operators.series import Series, running_sum, series_sum


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], percentiles: Mapping[str, tuple[str, int]]
) -> DataFrame:
    """Compute nearest-rank percentiles per group, using rank ceil(n * p / 100) of n values.

    ``percentiles`` maps each output column to an input column and an integer percentile p. Input
    columns must have the same type. Nulls are ignored, and ``<column>_count`` holds n per column.
    """
    measures = list(dict.fromkeys(measure for measure, _ in percentiles.values()))
    unpivoted = [
        {"_measure": F.lit(index), "_value": name}
        for index, name in enumerate(measures)
    ]
    ranked_df = _rank_distinct_values(
        df.select(*keys, explode_rows(*unpivoted)), [*keys, "_measure"]
    )

    def max_for(measure: str, value: Column) -> Column:
        return F.max(F.when(F.col("_measure") == measures.index(measure), value))

    def to_rank(percentile: int) -> Column:
        return F.call_function("div", F.col("_count") * percentile + 99, F.lit(100))

    counts = {
        f"{measure}_count": max_for(measure, F.col("_count")) for measure in measures
    }
    values = {
        name: max_for(measure, _value_at(to_rank(p)))
        for name, (measure, p) in percentiles.items()
    }
    return ranked_df.groupBy(*keys).agg(*alias_columns(values | counts))


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute ``median`` and ``count`` per group, averaging the middle values for even counts."""
    ranked_df = _rank_distinct_values(
        df.select(*keys, F.col(value_col).alias("_value")), keys
    )
    lower = F.max(_value_at(F.shiftright(F.col("_count") + 1, 1)))
    upper = F.max(_value_at(F.shiftright("_count", 1) + 1))
    return ranked_df.groupBy(*keys).agg(
        ((lower + upper) / 2).alias("median"), F.max("_count").alias("count")
    )


def _rank_distinct_values(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each distinct non-null value with its frequency, cumulative count and group total."""
    non_null_df = df.filter(F.isnotnull("_value"))
    series = Series.of_points(non_null_df, keys, ["_value"], _copies=F.count("*"))
    return series.with_running(
        _last=running_sum("_copies"), _count=series_sum("_copies")
    ).rows


def _value_at(rank: Column) -> Column:
    last_rank = F.col("_last")
    return F.when(
        rank.between(last_rank - F.col("_copies") + 1, last_rank), F.col("_value")
    )
