"""Chip location jobs: location history, nearest neighbours and site grouping."""

from pyspark.sql import DataFrame, SparkSession

from barolake.operators import neighbours, places
from barolake.plans import sql
from barolake.sources.snapshot import SENSOR_READINGS
from barolake.sources.tables import Lake


def location_history(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Save and return each chip's location history as an SCD Type 2 table."""
    history = places.location_history(SENSOR_READINGS.read(spark, data_dir))
    return Lake.at(spark, base).save("location_history", history).read()


LOCATION_HISTORY_SQL = f"""
WITH points AS (
    SELECT DISTINCT ON (chip_id, event_timestamp) *, [ip, country, region, city] AS place
    FROM {sql.IDENTIFIED} WHERE ip IS NOT NULL
    ORDER BY ip DESC, country DESC, region DESC, city DESC),
moves AS (
    SELECT * FROM points
    QUALIFY place IS DISTINCT FROM lag(place) OVER (PARTITION BY chip_id ORDER BY event_timestamp))
SELECT chip_id, CAST(row_number() OVER w AS INT) AS version, ip, country, region, city,
    event_timestamp AS valid_from, lead(event_timestamp) OVER w AS valid_to
FROM moves
WINDOW w AS (PARTITION BY chip_id ORDER BY event_timestamp)
"""


def nearest_chips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each chip's three nearest neighbours within 50 km, for cross-checking its readings."""
    return neighbours.find_nearest_chips(
        places.get_latest_positions(SENSOR_READINGS.read(spark, data_dir))
    )


NEAREST_CHIPS_SQL = f"""
WITH positions AS (
    SELECT DISTINCT ON (chip_id) chip_id,
        TRY_CAST(split_part(loc, ',', 1) AS DOUBLE) AS lat,
        TRY_CAST(split_part(loc, ',', 2) AS DOUBLE) AS lon
    FROM {sql.IDENTIFIED}
    WHERE regexp_full_match(loc, '-?[0-9]+([.][0-9]+)?,-?[0-9]+([.][0-9]+)?')
        AND abs(lat) <= 90 AND abs(lon) <= 180
    ORDER BY event_timestamp DESC, loc DESC),
distances AS (
    SELECT a.chip_id, b.chip_id AS neighbour_id,
        CAST(floor(0.5 + 2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
        )))) AS BIGINT) AS distance_m
    FROM positions a
    JOIN positions b ON b.lat BETWEEN a.lat - 0.5 AND a.lat + 0.5 AND a.chip_id <> b.chip_id)
SELECT chip_id, CAST(row_number() OVER w AS INT) AS position, neighbour_id, distance_m
FROM distances
WHERE distance_m <= 50000
WINDOW w AS (PARTITION BY chip_id ORDER BY distance_m, neighbour_id)
QUALIFY position <= 3
"""


def shared_address_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each chip to a site: a connected component of chips linked by shared IP addresses."""
    return places.group_by_shared_address(SENSOR_READINGS.read(spark, data_dir))


SHARED_ADDRESS_SITES_SQL = """
WITH RECURSIVE uses AS MATERIALIZED (
    SELECT DISTINCT chip_id, nullif(ip, '') AS ip FROM sensor_readings WHERE chip_id <> ''),
reached AS (
    SELECT chip_id, chip_id AS other FROM uses
    UNION
    SELECT r.chip_id, b.chip_id
    FROM reached r JOIN uses a ON a.chip_id = r.other JOIN uses b ON b.ip = a.ip)
SELECT chip_id, min(other) AS site_id, count(*) AS site_chips FROM reached GROUP BY chip_id
"""
