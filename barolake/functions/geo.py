"""Geospatial expressions based on a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barolake.functions.columns import ColumnOrName, column

EARTH_RADIUS_M = 6_371_000.0

_DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"


def parse_position(loc: ColumnOrName) -> Column:
    """Parse ``latitude,longitude`` into a struct of ``lat`` and ``lon``, or null if invalid."""
    lat = F.substring_index(loc, ",", 1).try_cast("double")
    lon = F.substring_index(loc, ",", -1).try_cast("double")
    well_formed = column(loc).rlike(rf"\A{_DECIMAL_PATTERN},{_DECIMAL_PATTERN}\z")
    in_range = (F.abs(lat) <= 90) & (F.abs(lon) <= 180)
    return F.when(well_formed & in_range, F.struct(lat.alias("lat"), lon.alias("lon")))


def haversine_distance_m(start: Column, end: Column) -> Column:
    """Return the haversine distance between two positions, in metres."""
    lat_term = F.sin(F.radians(end["lat"] - start["lat"]) / 2)
    lon_term = F.sin(F.radians(end["lon"] - start["lon"]) / 2)
    lon_scale = F.cos(F.radians(start["lat"])) * F.cos(F.radians(end["lat"]))
    half_chord = F.sqrt(
        F.least(lat_term * lat_term + lon_scale * lon_term * lon_term, F.lit(1.0))
    )
    return 2 * EARTH_RADIUS_M * F.asin(half_chord)


def to_cartesian_m(position: Column) -> dict[str, Column]:
    """Convert a position to Earth-centred ``x``, ``y`` and ``z`` coordinates, in metres.

    These coordinates have no discontinuities at the antimeridian or the poles.
    """
    lat = F.radians(position["lat"])
    lon = F.radians(position["lon"])
    return {
        "x": EARTH_RADIUS_M * F.cos(lat) * F.cos(lon),
        "y": EARTH_RADIUS_M * F.cos(lat) * F.sin(lon),
        "z": EARTH_RADIUS_M * F.sin(lat),
    }
