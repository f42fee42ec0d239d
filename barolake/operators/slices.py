"""Range-partition long series into slices, so that no task has to sort an entire hot key.

A series is the ordered rows that share a key. One chip can account for a third of all rows, and a
window partitioned by chip alone would put them in one task. Fixed time buckets do not help when a
clock is stuck or missing, so boundaries are sampled from the sort key itself, as in a sample sort.
A series gets one boundary for every slice's worth of rows, and most series get none.

The sample only affects partitioning. Results never depend on it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barolake.functions.columns import all_of, explode_rows, alias_columns
from barolake.operators.joins import join_null_safe

# A series shorter than this is faster to sort in one task than to slice.
MIN_SLICE_ROWS_SETTING = "spark.barolake.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 50_000

# Target number of rows per shuffle task, regardless of input size.
TASK_ROWS_SETTING = "spark.barolake.taskRows"
DEFAULT_TASK_ROWS = 400_000

# Together these bound the sorted sample and the broadcast boundary table, regardless of input size.
MAX_SLICES = 100_000
SAMPLED_ROWS_PER_SLICE = 32

# Several slices per shuffle partition reduce skew from hash partitioning. An input with at most
# this many slices already fits in one partition.
SLICES_PER_PARTITION = 8

SLICE = "_slice"
ON_BOUNDARY = "_on_cut"
IS_HOT_DUPLICATE = "_flooded"
IS_OVERLAP = "_echo"


@dataclass(frozen=True)
class SliceBoundaries:
    """Range boundaries that split long series into slices.

    ``table`` has one row per long series, with its sorted boundaries and the leading sort value of
    each. ``most_cuts`` is the maximum number of boundaries in a series, and ``most_ties`` the
    maximum that share a leading value. When more than a slice's worth of rows tie on a boundary
    they are hot duplicates, and ``may_flood`` is true for all rows of a series that has any.
    """

    keys: Sequence[str]
    order: Sequence[str]
    table: DataFrame
    most_cuts: int
    most_ties: int
    has_floods: bool
    may_flood: Column

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's slice index, and flag upper-boundary rows and hot duplicates.

        The index is the number of boundaries below the row, or null in a series without any.
        """
        slice_columns = explode_rows(
            {name: name for name in (SLICE, ON_BOUNDARY, IS_HOT_DUPLICATE)}
        )
        return self._search(df).select(*df.columns, slice_columns)

    def assign_with_echoes(self, df: DataFrame) -> DataFrame:
        """Apply ``assign`` and ``replicate_boundary_rows`` in one step."""
        return replicate_boundary_rows(self._search(df))

    def split_floods(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Apply ``assign`` and return the regular rows and the hot duplicates separately.

        The hot duplicates need a second scan, which is filtered to the affected keys.
        """
        candidates = df.filter(self.may_flood)
        return self.assign(df).filter(~F.col(IS_HOT_DUPLICATE)), self.assign(
            candidates
        ).filter(IS_HOT_DUPLICATE)

    def _search(self, df: DataFrame) -> DataFrame:
        """Find each row's slice by leading sort value, comparing full sort keys only on rare ties.

        The result must go through a generator, or Catalyst inlines the search into later filters.
        """
        leading_col = F.col(self.order[0])
        sort_key = F.struct(*self.order)
        slice_index = F.col(SLICE)
        start_index = F.when(F.isnull(leading_col) & F.isnotnull("_cuts"), 0).otherwise(
            F.col("_null_leads")
        )
        sliced_df = join_null_safe(df, F.broadcast(self.table), self.keys, "left")
        sliced_df = sliced_df.withColumn(SLICE, start_index)
        sliced_df = _binary_search_boundaries(
            sliced_df, self.most_cuts, lambda i: F.get("_leads", i) < leading_col
        )

        is_tied = F.isnotnull(slice_index) & F.get("_leads", slice_index).eqNullSafe(
            leading_col
        )
        sliced_df = _binary_search_boundaries(
            sliced_df,
            self.most_ties,
            lambda i: is_tied & (F.get("_cuts", i)["point"] < sort_key),
        )
        upper_boundary = F.get("_cuts", slice_index)
        is_on_boundary = is_tied & upper_boundary["point"].eqNullSafe(sort_key)
        flags = {
            ON_BOUNDARY: is_on_boundary,
            IS_HOT_DUPLICATE: is_on_boundary & upper_boundary["flooded"],
        }
        return sliced_df.select(*df.columns, SLICE, *alias_columns(flags))


def replicate_boundary_rows(sliced_df: DataFrame) -> DataFrame:
    """Copy each slice's upper-boundary rows into the next slice, flagged as overlap rows."""
    slice_index = F.col(SLICE)
    target_slices = F.when(
        F.col(ON_BOUNDARY), F.array(slice_index, slice_index + 1)
    ).otherwise(F.array(slice_index))
    data_columns = sliced_df.drop(SLICE, ON_BOUNDARY, IS_HOT_DUPLICATE).columns
    replicated_df = sliced_df.select(
        *data_columns, F.posexplode(target_slices).alias(IS_OVERLAP, SLICE)
    )
    return replicated_df.withColumn(IS_OVERLAP, F.col(IS_OVERLAP) == 1)


def get_min_slice_rows(spark: SparkSession) -> int:
    """Return the configured row count below which a series stays in one task."""
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows that one task may process without slicing."""
    return SLICES_PER_PARTITION * get_min_slice_rows(spark)


def compute_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed for ``row_count`` rows."""
    return math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the approximate ``row_count``.

    Spark uses a fixed number of partitions and coalesces them by compressed size. Readings compress
    so well that a task would get millions of rows, each buffered by several sorts and hash tables.
    """
    spark = df.sparkSession
    if (num_tasks := compute_task_count(spark, row_count)) <= 1:
        return df.repartition(*keys)
    return df.repartition(max(num_tasks, spark.sparkContext.defaultParallelism), *keys)


def repartition_for_join(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition one side of a join of ``row_count`` total rows; see ``repartition_by_row_count``.

    Spark partitions the other side to match. At least the session's shuffle partition count is
    used, or Spark would shuffle the rows again.
    """
    spark = df.sparkSession
    if (num_tasks := compute_task_count(spark, row_count)) <= 1:
        return df
    return df.repartition(
        max(num_tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))), *keys
    )


def plan_slice_boundaries(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    row_count: int | None = None,
) -> SliceBoundaries | None:
    """Choose boundaries from a sample of ``df``, or return None if every series fits in a task.

    Pass ``row_count`` if it is already known, to avoid counting again.
    """
    spark = df.sparkSession
    row_count = df.count() if row_count is None else row_count
    min_rows = get_min_slice_rows(spark)
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        compute_task_count(spark, row_count),
    )
    target_slices = min(SLICES_PER_PARTITION * num_partitions, MAX_SLICES)
    stride = min(SAMPLED_ROWS_PER_SLICE, min_rows)
    possible_slices = row_count / min_rows
    if possible_slices <= SLICES_PER_PARTITION:
        return None

    points = df.select(*keys, F.struct(*order).alias("point"))
    sample_df = points.sample(
        stride / min_rows * min(1.0, target_slices / possible_slices), seed=0
    )
    boundaries_df = _select_boundaries(stride, sample_df, keys, lead=order[0])
    # Collect to the driver so that every use and every task retry sees the same boundaries.
    arrow_table = boundaries_df.toArrow()
    if not arrow_table.num_rows:
        return None
    return SliceBoundaries(
        keys,
        order,
        table=spark.createDataFrame(arrow_table, boundaries_df.schema),
        most_cuts=pc.max(pc.list_value_length(arrow_table["_cuts"])).as_py(),
        most_ties=pc.max(arrow_table["_most_ties"]).as_py(),
        has_floods=pc.any(arrow_table["_has_floods"]).as_py(),
        may_flood=_build_pushdown_filter(
            arrow_table.filter(arrow_table["_has_floods"]).select(list(keys))
        ),
    )


def _build_pushdown_filter(keys: pa.Table) -> Column:
    """Build a string-column predicate that matches all ``keys`` and pushes down to a file scan."""
    return all_of(
        F.col(name).isin(values.drop_null().unique().to_pylist())
        | (F.isnull(name) & F.lit(values.null_count > 0))
        for name, values in zip(keys.column_names, keys.columns, strict=True)
        if pa.types.is_string(values.type)
    )


def _select_boundaries(
    stride: int, sample_df: DataFrame, keys: Sequence[str], lead: str
) -> DataFrame:
    tie_window = Window.partitionBy(*keys, F.col("point")[lead])
    boundaries = F.sort_array(F.collect_list(F.struct("point", "flooded")))
    return (
        sample_df.withColumn(
            "_rank", F.row_number().over(Window.partitionBy(*keys).orderBy("point"))
        )
        .filter(F.col("_rank") % stride == 0)
        .groupBy(*keys, "point")
        .agg((F.count("*") > 1).alias("flooded"))
        .withColumn("_ties", F.count("*").over(tie_window))
        .groupBy(*keys)
        .agg(
            boundaries.alias("_cuts"),
            boundaries["point"][lead].alias("_leads"),
            F.count_if(F.col("point")[lead].isNull()).cast("int").alias("_null_leads"),
            F.max("_ties").alias("_most_ties"),
            F.bool_or("flooded").alias("_has_floods"),
        )
    )


def _binary_search_boundaries(
    df: DataFrame, max_boundaries: int, is_below: Callable[[Column], Column]
) -> DataFrame:
    """Advance the slice index by up to ``max_boundaries``, via a binary search unrolled for codegen."""
    for bit in reversed(range(max_boundaries.bit_length())):
        next_index = F.col(SLICE) + 2**bit
        df = df.withColumn(
            SLICE, F.when(is_below(next_index - 1), next_index).otherwise(F.col(SLICE))
        )
    return df
