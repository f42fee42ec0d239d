"""Skew-tolerant lag, running aggregates and last-N selection for series of any length.

The results match those of a window partitioned by the key alone. Each series is processed in
slices (see ``slices``), with a single shuffle of the rows:

* A boundary row is replicated into the next slice as an overlap row that precedes its first row.
* A running aggregate starts each slice from a small broadcast table of the earlier slices' totals.
* Hot duplicates (huge numbers of rows with one sort key) cannot be split by range, so they are
  reduced where they are read.

When no series is long, the plan is a plain window. In both cases the number of shuffle tasks scales
with the row count, so per-task memory does not grow with the input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barolake.functions.columns import ColumnOrName, column, alias_columns
from barolake.operators.joins import join_null_safe
from barolake.operators.slices import (
    IS_OVERLAP,
    ON_BOUNDARY,
    SLICE,
    SliceBoundaries,
    repartition_by_row_count,
    replicate_boundary_rows,
    plan_slice_boundaries,
)

# Largest per-group limit that Spark applies in each task before the shuffle.
MAX_EARLY_LIMIT = 1000

_SALT = "_lane"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a series up to the current row, or over the entire series if ``whole``.

    ``combine`` merges the slice-local result with the slice's carry value, which may be null.
    """

    value: Column
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]
    whole: bool = False

    def over(self, value: ColumnOrName, window: WindowSpec, frame_end: int) -> Column:
        """Aggregate ``value`` from the start of the window partition."""
        end = Window.unboundedFollowing if self.whole else frame_end
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, end)
        )


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Define a cumulative sum that includes the current row."""
    return RunningAggregate(column(value), F.sum, lambda a, b: F.coalesce(a + b, a, b))


def running_max(value: ColumnOrName) -> RunningAggregate:
    """Define a cumulative maximum that includes the current row."""
    return RunningAggregate(column(value), F.max, F.greatest)


def running_min(value: ColumnOrName) -> RunningAggregate:
    """Define a cumulative minimum that includes the current row."""
    return RunningAggregate(column(value), F.min, F.least)


def series_sum(value: ColumnOrName) -> RunningAggregate:
    """Define a sum over the entire series."""
    return RunningAggregate(
        column(value), F.sum, lambda local, total: F.coalesce(total, local), whole=True
    )


@dataclass(frozen=True)
class Series:
    """Rows in ascending ``order`` within ``keys``: nulls first, NaN last, null keys in one group.

    Create one with an ``of_`` method, chain transformations and read ``rows``. Construction samples
    the input, which should therefore be cheap to scan: a table rather than a complex query plan.
    """

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of_rows(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        skip_slicing: bool = False,
    ) -> Series:
        """Create series that keep duplicates. Set ``skip_slicing`` if each is known to fit a task.

        Hot duplicates are salted only for ``with_previous``. For running aggregates where millions
        of rows may share a sort key, use ``of_counted_rows`` or ``of_points``.
        """
        if skip_slicing:
            return cls(df, keys, order)
        row_count = df.count()
        boundaries = plan_slice_boundaries(df, keys, order, row_count)
        if boundaries is not None and boundaries.has_floods:
            return cls(
                replicate_boundary_rows(_salt_hot_duplicates(df, boundaries)),
                keys,
                order,
            )._dealt(row_count)
        return cls(_assign_slices(df, boundaries), keys, order)._dealt(row_count)

    @classmethod
    def of_counted_rows(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Series:
        """Create series of the key and order columns; each row represents ``copies`` equal rows.

        Only hot duplicates are collapsed, as collapsing the others is not worth the cost.
        """
        row_count = df.count()
        boundaries = plan_slice_boundaries(df, keys, order, row_count)
        counted_df = collapse_hot_duplicates(df.select(*keys, *order), boundaries)
        return cls(_assign_slices(counted_df, boundaries), keys, order)._dealt(
            row_count
        )

    @classmethod
    def of_points(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        /,
        **aggregates: Column,
    ) -> Series:
        """Create series of distinct points by aggregating rows that tie on ``order``."""
        row_count = df.count()
        boundaries = plan_slice_boundaries(df, keys, order, row_count)
        if boundaries is not None and boundaries.has_floods:
            regular_df, hot_df = boundaries.split_floods(df)
            regular_df, hot_df = (
                subset.groupBy(*keys, *order, SLICE, ON_BOUNDARY).agg(
                    *alias_columns(aggregates)
                )
                for subset in (
                    repartition_by_row_count(regular_df, [*keys, *order], row_count),
                    hot_df,
                )
            )
            return cls(
                replicate_boundary_rows(regular_df.union(hot_df)), keys, order
            )._dealt(row_count)

        # Without hot duplicates, map-side aggregation saves little, so reuse the window's shuffle.
        series = cls(_assign_slices(df, boundaries), keys, order)._dealt(row_count)
        grouped = series.frame.groupBy(
            *series._parts(), *order, *series._present(IS_OVERLAP)
        )
        return replace(series, frame=grouped.agg(*alias_columns(aggregates)))

    @property
    def rows(self) -> DataFrame:
        """The result DataFrame, without overlap rows or internal columns."""
        return self._without_echoes().drop(SLICE, _SALT)

    def transform(
        self, func: Callable[[DataFrame], DataFrame], order: Sequence[str] | None = None
    ) -> Series:
        """Apply a row-wise transformation that keeps all columns, preserving the slices.

        If ``func`` changes the order columns, ``order`` names columns with an equivalent ordering.
        """
        return replace(
            self, frame=func(self._without_echoes()), order=order or self.order
        )

    def with_previous(self, **columns: str) -> Series:
        """Add the preceding row's values under new names; they are null in a series' first row."""
        if self._present(SLICE) and not self._present(IS_OVERLAP):
            raise ValueError("with_previous must be the first step on a series")
        overlap_first = [F.desc(name) for name in self._present(IS_OVERLAP)]
        window = Window.partitionBy(*self._parts(), *self._present(_SALT))
        window = window.orderBy(*self.order, *overlap_first)

        def lag_column(name: str) -> Column:
            lagged = F.lag(name).over(window)
            if not self._present(_SALT):
                return lagged
            return F.when(F.isnull(_SALT), lagged).otherwise(F.col(name))

        df = self.frame.withColumns(
            {alias: lag_column(source) for alias, source in columns.items()}
        )
        return replace(self, frame=replace(self, frame=df)._without_echoes())

    def with_running(self, *extra_keys: str, **aggregates: RunningAggregate) -> Series:
        """Add running aggregates, partitioned by ``extra_keys`` as well as the series keys."""
        df = self._without_echoes()
        window = Window.partitionBy(*self._parts(), *extra_keys).orderBy(*self.order)
        partial_df = df.withColumns(
            {name: agg.over(agg.value, window, 0) for name, agg in aggregates.items()}
        )
        if not self._present(SLICE):
            return replace(self, frame=partial_df)

        group_keys = [*self.keys, *extra_keys]
        carry_aggregates = {f"_carried_{name}": agg for name, agg in aggregates.items()}
        totals = {
            name: agg.combine(F.col(name), F.col(f"_carried_{name}"))
            for name, agg in aggregates.items()
        }
        carry_df = _compute_slice_carry(df, group_keys, F.asc(SLICE), carry_aggregates)
        # With ``extra_keys`` the carry table is unbounded, so let Spark choose the join by size.
        carry_df = carry_df if extra_keys else F.broadcast(carry_df)
        joined_df = join_null_safe(partial_df, carry_df, [*group_keys, SLICE], "left")
        return replace(
            self, frame=joined_df.withColumns(totals).drop(*carry_aggregates)
        )

    def _dealt(self, row_count: int) -> Series:
        return replace(
            self,
            frame=repartition_by_row_count(
                self.frame, [*self._parts(), *self._present(_SALT)], row_count
            ),
        )

    def _present(self, name: str) -> list[str]:
        return [name] if name in self.frame.columns else []

    def _parts(self) -> list[str]:
        return [*self.keys, *self._present(SLICE)]

    def _without_echoes(self) -> DataFrame:
        return (
            self.frame.filter(~F.col(IS_OVERLAP)).drop(IS_OVERLAP)
            if self._present(IS_OVERLAP)
            else self.frame
        )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def keep_last_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int
) -> DataFrame:
    """Prune each long series to the slices that contain its last ``n`` rows."""
    boundaries = plan_slice_boundaries(df, keys, order)
    if boundaries is None:
        return df
    sliced_df = boundaries.assign(df)
    later_counts = _compute_slice_carry(
        sliced_df, keys, F.desc(SLICE), {"_later": running_sum(F.lit(1))}
    )
    slices_to_drop = F.broadcast(later_counts.filter(F.col("_later") >= n))
    return join_null_safe(
        sliced_df, slices_to_drop, [*keys, SLICE], "left_anti"
    ).select(*df.columns)


def collapse_hot_duplicates(
    df: DataFrame, boundaries: SliceBoundaries | None
) -> DataFrame:
    """Collapse identical hot duplicates and count them in ``copies``, which is 1 for other rows."""
    default_copies = F.lit(1).cast("long").alias("copies")
    if boundaries is None or not boundaries.has_floods:
        return df.select("*", default_copies)
    regular_df, hot_df = boundaries.split_floods(df)
    return regular_df.select(*df.columns, default_copies).union(
        hot_df.groupBy(*df.columns).count()
    )


def _assign_slices(df: DataFrame, boundaries: SliceBoundaries | None) -> DataFrame:
    return df if boundaries is None else boundaries.assign_with_echoes(df)


def _compute_slice_carry(
    sliced_df: DataFrame,
    group_keys: Sequence[str],
    slice_order: Column,
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """Compute the aggregates carried into each slice of a long series, one row per slice."""
    slice_totals = (
        sliced_df.filter(F.isnotnull(SLICE))
        .groupBy(*group_keys, SLICE)
        .agg(
            *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
        )
    )
    window = Window.partitionBy(*group_keys).orderBy(slice_order)
    carry_columns = {
        name: agg.over(name, window, -1) for name, agg in aggregates.items()
    }
    return slice_totals.withColumns(carry_columns)


def _salt_hot_duplicates(df: DataFrame, boundaries: SliceBoundaries) -> DataFrame:
    """Salt hot duplicates, leaving one row per slice and input partition unsalted.

    A salted row follows a row with the same sort key, so it acts as its own predecessor. The
    unsalted row is chosen by content hash, so the choice is deterministic across task retries.
    """
    regular_df, hot_df = boundaries.split_floods(df)
    hot_df = hot_df.withColumn(_SALT, F.spark_partition_id())
    hash_window = Window.partitionBy(*boundaries.keys, SLICE, _SALT).orderBy(
        F.xxhash64(*regular_df.columns)
    )
    is_first = F.row_number().over(hash_window) == 1
    hot_df = hot_df.withColumn(ON_BOUNDARY, is_first).withColumn(
        _SALT, F.when(~F.col(ON_BOUNDARY), F.col(_SALT))
    )
    return regular_df.unionByName(hot_df, allowMissingColumns=True)
