"""Exact k-nearest-neighbour search on the sphere that scales linearly, even in dense cities.

Co-located chips are grouped into a site, and only its k + 1 lowest chip IDs are candidates. Sites
are indexed in a hierarchical grid whose cell size halves at each level, down to about a metre.
Each site queries the finest level at which its own cell contains enough chips, since that cell's
diagonal then bounds the search radius. A cell can have only a few dozen querying sites, or they
would use a finer level, so the number of comparisons per site is bounded.
"""

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barolake.functions.columns import alias_columns
from barolake.functions.geo import to_cartesian_m, haversine_distance_m
from barolake.operators.joins import join_skewed
from barolake.operators.series import top_n_per_group
from barolake.sources.scratch import materialize

_AXES = ("x", "y", "z")

# Distances are rounded to whole metres, so extend the search radius to include ties.
_TIE_MARGIN_M = 1.0


def find_nearest_chips(
    positions: DataFrame, k: int = 3, radius_m: int = 50_000
) -> DataFrame:
    """Find up to ``k`` nearest neighbours of each chip within ``radius_m``.

    Neighbours are ordered by distance in whole metres, then by ID. ``positions`` must have one row
    per ``chip_id``, with a ``position`` struct of ``lat`` and ``lon``.
    """
    chips = materialize(positions.select("chip_id", F.col("position").alias("site")))
    limit = k + 1
    top_chips = top_n_per_group(chips, ["site"], ["chip_id"], limit, "rank")
    sites = materialize(
        top_chips.groupBy("site").agg(F.collect_list("chip_id").alias("ids"))
    )

    candidates = (
        _find_candidate_sites(sites, limit, radius_m)
        .filter(F.col("distance_m") <= radius_m)
        .select("site", "distance_m", F.explode("ids").alias("neighbour_id"))
    )
    nearest_by_site = (
        top_n_per_group(
            candidates, ["site"], ["distance_m", "neighbour_id"], limit, "rank"
        )
        .groupBy("site")
        .agg(
            F.sort_array(F.collect_list(F.struct("distance_m", "neighbour_id"))).alias(
                "nearest"
            )
        )
    )
    neighbours = F.filter(
        "nearest", lambda entry: entry["neighbour_id"] != F.col("chip_id")
    )
    return (
        join_skewed(chips, nearest_by_site, ["site"])
        .select(
            "chip_id", F.posexplode(F.slice(neighbours, 1, k)).alias("index", "entry")
        )
        .withColumn("position", F.col("index") + 1)
        .select("chip_id", "position", "entry.neighbour_id", "entry.distance_m")
    )


def _find_candidate_sites(sites: DataFrame, min_chips: int, radius_m: int) -> DataFrame:
    """Pair each ``site`` with the chip ``ids`` of its candidate sites, including itself."""
    max_level = max(0, math.ceil(math.log2(radius_m)))
    site_levels = sites.withColumn(
        "level", F.explode(F.sequence(F.lit(0), F.lit(max_level)))
    )
    diagonal = radius_m / F.pow(2.0, "level")
    search_radius = diagonal + _TIE_MARGIN_M

    site_cells = site_levels.select(
        "site", "ids", "level", *_grid_cell(diagonal / math.sqrt(3))
    )
    dense_cells = (
        site_cells.groupBy("level", *_AXES)
        .agg(F.sum(F.array_size("ids")).alias("chips"))
        .filter(F.col("chips") >= min_chips)
    )
    query_levels = (
        site_cells.join(dense_cells, ["level", *_AXES], "left")
        .groupBy("site")
        .agg(
            F.max(F.when(F.isnotnull("chips"), F.col("level")).otherwise(0)).alias(
                "level"
            )
        )
    )

    offsets = F.lit([list(offset) for offset in product((-1, 0, 1), repeat=len(_AXES))])
    query_cells = (
        query_levels.select(
            "site",
            "level",
            *_grid_cell(search_radius),
            F.explode(offsets).alias("step"),
        )
        .withColumns(
            {axis: F.col(axis) + F.col("step")[i] for i, axis in enumerate(_AXES)}
        )
        .drop("step")
    )
    targets = site_levels.select(
        F.col("site").alias("target"), "ids", "level", *_grid_cell(search_radius)
    )
    return (
        query_cells.join(targets, ["level", *_AXES])
        .withColumn("distance", haversine_distance_m(F.col("site"), F.col("target")))
        .filter(F.col("distance") <= search_radius)
        .select("site", "ids", F.floor(F.col("distance") + 0.5).alias("distance_m"))
    )


def _grid_cell(size_m: Column) -> list[Column]:
    return alias_columns(
        {
            axis: F.floor(coord / size_m)
            for axis, coord in to_cartesian_m(F.col("site")).items()
        }
    )
