"""Tests for nearest neighbours and sites against brute force, using synthetic positions and IPs."""

import math
import random

from pyspark.sql import functions as F

from barolake.functions.geo import EARTH_RADIUS_M, parse_position
from barolake.operators.neighbours import find_nearest_chips
from barolake.operators.places import get_latest_positions, group_by_shared_address
from tests.builders import frame, reading
from tests.compare import assert_same_rows, collect_tuples


def distance_metres(origin, destination):
    (lat1, lon1), (lat2, lon2) = (
        map(math.radians, point) for point in (origin, destination)
    )
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    angle = 2 * math.asin(
        math.sqrt(min(1, math.sin((lat2 - lat1) / 2) ** 2 + lon_term))
    )
    return math.floor(EARTH_RADIUS_M * angle + 0.5)


def test_nearest_chips_match_brute_force_at_every_density(spark):
    rng = random.Random(3)
    points = [(48.0, 11.0)] * 60 + [(-33.0, 20.0)]
    for stddev in (0.00002, 0.002, 0.05, 1.5):
        points += [(rng.gauss(48, stddev), rng.gauss(11, stddev)) for _ in range(50)]
    points += [
        (rng.gauss(0, 0.3), sign * rng.uniform(179.6, 180)) for sign in (-1, 1) * 15
    ]
    points += [(rng.uniform(89.5, 90), rng.uniform(-180, 180)) for _ in range(30)]
    positions = {
        f"c{n}": (round(lat, 7), round(lon, 7)) for n, (lat, lon) in enumerate(points)
    }

    expected = []
    for chip, origin in positions.items():
        neighbours = sorted(
            (distance_metres(origin, point), id_)
            for id_, point in positions.items()
            if id_ != chip
        )
        expected += [
            (chip, rank, id_, metres)
            for rank, (metres, id_) in enumerate(neighbours[:3], 1)
            if metres <= 50_000
        ]

    rows = [
        reading(chip=chip, loc=f"{lat:.7f},{lon:.7f}")
        for chip, (lat, lon) in positions.items()
    ]
    assert_same_rows(
        find_nearest_chips(get_latest_positions(frame(spark, rows))), expected
    )


def test_parse_position_accepts_only_in_range_decimal_pairs(spark):
    valid = ["0,0", "-90,180", "12.5,-0.25"]
    invalid = [
        "",
        "1",
        "1,2,3",
        "1, 2",
        "1,2\n",
        "+1,2",
        "1e1,2",
        ".5,2",
        "90.1,0",
        "0,-181",
        None,
    ]
    readings = frame(spark, [reading(loc=loc) for loc in valid + invalid])
    parsed = readings.filter(F.isnotnull(parse_position("loc"))).select("loc")
    assert sorted(loc for (loc,) in collect_tuples(parsed)) == sorted(valid)


def test_site_grouping_handles_long_chains_and_high_degree_addresses(spark):
    chain_chips = [f"chain{n:03}" for n in random.Random(1).sample(range(100), 100)]
    gateway_chips = [f"crowd{n:03}" for n in range(150)]
    rows = [
        reading(chip=c, ip=f"link{n + step}")
        for n, c in enumerate(chain_chips)
        for step in (0, 1)
    ]
    rows += [reading(chip=chip, ip="gateway") for chip in gateway_chips]
    rows += [reading(chip=chip, ip=ip) for chip in ("x", "y") for ip in ("", None)]
    rows += [
        reading(chip=chip, ip=ip) for chip in ("", None) for ip in ("gateway", "link0")
    ]
    expected = [(chip, "chain000", 100) for chip in chain_chips] + [
        ("x", "x", 1),
        ("y", "y", 1),
    ]
    expected += [(chip, "crowd000", 150) for chip in gateway_chips]
    assert_same_rows(group_by_shared_address(frame(spark, rows)), expected)
