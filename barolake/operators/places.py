"""Derive current and historical chip locations from the readings' denormalized location columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barolake.functions.clock import event_date
from barolake.functions.columns import explode_rows
from barolake.functions.geo import parse_position
from barolake.operators.components import connected_components
from barolake.operators.joins import join_skewed
from barolake.operators.readings import (
    TIME_ORDER,
    CHIP_KEY,
    CITY_KEY,
    READING_KEY,
    filter_identified,
)
from barolake.operators.series import Series, running_sum
from barolake.sources.scratch import materialize

_PLACE = ("ip", *CITY_KEY)


def location_history(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 table of chip locations, with a new version for each location change."""
    candidates = materialize(
        _find_candidate_moves(filter_identified(readings).filter(F.isnotnull("ip")))
    )
    changes = (
        Series.of_points(
            candidates, CHIP_KEY, TIME_ORDER, place=F.max(F.struct(*_PLACE))
        )
        .with_previous(prev_place="place")
        .transform(
            lambda df: df.filter(~F.col("place").eqNullSafe(F.col("prev_place")))
        )
        .with_running(version=running_sum(F.lit(1)))
        .rows
    )
    # Each location change opens a new version and closes the previous one.
    version = F.col("version")
    event_time = F.col("event_timestamp")
    null = F.lit(None)
    version_bounds = explode_rows(
        {
            "version": version,
            "place": "place",
            "valid_from": event_time,
            "valid_to": null,
        },
        {
            "version": version - 1,
            "place": "prev_place",
            "valid_from": null,
            "valid_to": event_time,
        },
    )
    return (
        changes.select("chip_id", version_bounds)
        .filter(version > 0)
        .select("chip_id", version.cast("int"), "place.*", "valid_from", "valid_to")
        .groupBy("chip_id", "version", *_PLACE)
        .agg(
            F.max("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to")
        )
    )


def get_latest_positions(readings: DataFrame) -> DataFrame:
    """Return each chip's latest valid ``position``, parsing only its distinct ``loc`` values."""
    return (
        filter_identified(readings)
        .groupBy("chip_id", "loc")
        .agg(F.max("event_timestamp").alias("seen_at"))
        .withColumn(
            "position", F.explode(F.array_compact(F.array(parse_position("loc"))))
        )
        .groupBy("chip_id")
        .agg(F.max_by("position", F.struct("seen_at", "loc")).alias("position"))
    )


def group_by_shared_address(readings: DataFrame) -> DataFrame:
    """Group chips into sites using connected components over shared IP addresses.

    A site's ID is its minimum chip ID. Each chip is linked only to the minimum chip ID at each of
    its addresses, which avoids generating an edge for every pair.
    """
    chip_ips = materialize(
        readings.filter(F.col("chip_id") != "")
        .select("chip_id", F.nullif("ip", F.lit("")).alias("ip"))
        .distinct()
    )
    chips_with_ip = chip_ips.filter(F.isnotnull("ip"))
    hubs = chips_with_ip.groupBy("ip").agg(F.min("chip_id").alias("b"))
    edges = join_skewed(chips_with_ip, hubs, ["ip"]).select(
        F.col("chip_id").alias("a"), "b"
    )
    components = connected_components(edges).withColumnRenamed("node", "chip_id")
    members = materialize(
        chip_ips.select("chip_id")
        .distinct()
        .join(components, "chip_id", "left")
        .select("chip_id", F.coalesce("component", "chip_id").alias("component"))
    )
    sites = members.groupBy("component").agg(
        F.min("chip_id").alias("site_id"), F.count("*").alias("site_chips")
    )
    return join_skewed(members, sites, ["component"]).drop("component")


def _find_candidate_moves(readings: DataFrame) -> DataFrame:
    """Keep each chip's first reading on single-location days and all its readings on other days."""
    day_key = ["chip_id", "event_date"]
    dated_df = readings.select(*READING_KEY, *_PLACE, event_date())
    first_seen = F.min("event_timestamp").alias("event_timestamp")
    first_readings = materialize(dated_df.groupBy(*day_key, *_PLACE).agg(first_seen))
    change_days = materialize(
        first_readings.groupBy(*day_key).count().filter(F.col("count") > 1)
    )
    return join_skewed(first_readings, change_days, day_key, "left_anti").unionByName(
        join_skewed(dated_df, change_days, day_key, "left_semi")
    )
