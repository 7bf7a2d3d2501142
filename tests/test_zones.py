"""Tests for zone lookups and visits against a ray-casting point-in-polygon reference using exact arithmetic."""

from __future__ import annotations

from fractions import Fraction
from itertools import groupby, product

import numpy as np
import pyarrow.parquet as pq

from tests.support import (
    assert_same_rows,
    at,
    get_data_dir,
    history,
    make_position_row,
    run_sql,
    table,
    to_sorted_tuples,
)
from wakeline import schemas
from wakeline.operators.timeline import Timeline
from wakeline.operators.zones import ZoneIndex, detect_zone_visits
from wakeline.plans import movement
from wakeline.plans.common_sql import TRACK


def unwrap_longitude(longitude: float, reference_longitude: float) -> Fraction:
    return Fraction(longitude) + 360 * round((reference_longitude - longitude) / 360)


def unwrap_rings(zone: dict) -> list[list[tuple]]:
    """Return the zone's rings as (x, y) vertices unwrapped across the antimeridian, or [] if the zone is invalid."""
    rings = []
    for ring in zone["rings"] or []:
        vertices = [
            (vertex["longitude"], vertex["latitude"]) if vertex else (None, None)
            for vertex in ring or []
        ]
        if len(vertices) < 3 or not all(
            None not in (x, y) and abs(x) <= 180 and abs(y) <= 90 for x, y in vertices
        ):
            return []
        rings.append(
            [(unwrap_longitude(x, vertices[0][0]), Fraction(y)) for x, y in vertices]
        )
    return rings if all(max(ring)[0] - min(ring)[0] < 180 for ring in rings) else []


def contains_point(rings: list[list[tuple]], latitude: float, longitude: float) -> bool:
    crossings, y = 0, Fraction(latitude)
    for ring in rings:
        x = unwrap_longitude(longitude, float(ring[0][0]))
        ring_lats = [float(vertex[1]) for vertex in ring]
        for i in range(len(ring)):
            if (
                min(ring_lats[i - 1], ring_lats[i])
                <= latitude
                <= max(ring_lats[i - 1], ring_lats[i])
            ):
                (x0, y0), (x1, y1) = ring[i - 1], ring[i]
                if (x1 - x0) * (y - y0) == (x - x0) * (y1 - y0) and min(
                    x0, x1
                ) <= x <= max(x0, x1):
                    return True
                crossings += (y0 > y) != (y1 > y) and x < x0 + (y - y0) * (x1 - x0) / (
                    y1 - y0
                )
    return crossings % 2 == 1


def make_zone(zone_id: int, *rings: list | None) -> dict:
    ring_records = [
        ring and [xy and {"longitude": xy[0], "latitude": xy[1]} for xy in ring]
        for ring in rings
    ]
    return {
        "zone_id": zone_id,
        "zone_name": f"Zone {zone_id}",
        "zone_type": None,
        "rings": ring_records,
    }


SQUARE = [(177, 0), (-177, 0), (-177, 6), (177, 6)]
ZONES = [
    make_zone(1, SQUARE, [(179, 2), (179, 4), (-179, 4), (-179, 2), (179, 2)]),
    make_zone(
        2,
        [(176, 1), (180, 1), (180, 5), (178, 3), (178, 3), (176, 5)],
        [(-180, 1), (-178, 1), (-180, 3)],
    ),
    make_zone(3, [(177, -1), (-177, 5), (-177, -1), (177, 5)]),
    make_zone(4, SQUARE, SQUARE[:2]),
    make_zone(5, SQUARE, None),
    make_zone(6, [*SQUARE, None]),
    make_zone(7, [*SQUARE, (181, 91)]),
    make_zone(8, [(0, 3), (120, 3), (-120, 4)]),
    make_zone(9),
]


def test_locate_handles_edges_holes_and_antimeridian(spark):
    longitudes = [sign * (175.5 + step / 2) for sign in (1, -1) for step in range(10)]
    points = list(product(np.arange(-1.5, 7, 0.5).tolist(), longitudes))
    index = ZoneIndex(table(spark, schemas.SEA_ZONE_SCHEMA, ZONES))
    located_df = index.locate(table(spark, "latitude double, longitude double", points))
    expected = [
        (
            *point,
            [
                zone["zone_id"]
                for zone in ZONES
                if contains_point(unwrap_rings(zone), *point)
            ],
        )
        for point in points
    ]
    assert_same_rows(
        located_df.selectExpr("latitude", "longitude", "array_sort(zone_ids)"), expected
    )


def test_visit_ends_at_first_point_outside_zone(spark, any_size):
    latitudes = [-1, *[1] * 30, 3, 5, 9, 9, *[5] * 20]
    rows = [
        make_position_row(1, hour, float(latitude), 180.0)
        for hour, latitude in enumerate(latitudes)
    ]
    visits_df = detect_zone_visits(
        Timeline(history(spark, rows * 2)),
        table(spark, schemas.SEA_ZONE_SCHEMA, ZONES[:1]),
    )
    expected_visits = [
        (at(1), at(30), at(31), 30),
        (at(32), at(32), at(33), 1),
        (at(35), at(54), None, 20),
    ]
    assert_same_rows(
        visits_df, [(1, 1, "Zone 1", None, *visit) for visit in expected_visits]
    )


def test_zone_visits_match_reference_on_realistic_data(spark):
    data_dir, expected = get_data_dir("sf0.001"), []
    points = to_sorted_tuples(run_sql(data_dir, f"FROM {TRACK}"))
    latitudes, longitudes = (
        np.array([point[axis] for point in points]) for axis in (2, 3)
    )
    for zone in pq.read_table(f"{data_dir}/sea_zones.parquet").to_pylist():
        rings, in_bbox = unwrap_rings(zone), np.zeros(len(points), bool)
        for ring in rings:
            (west, south), (east, north) = np.min(np.array(ring, float), 0), np.max(
                np.array(ring, float), 0
            )
            in_lon_range = (longitudes - west + 1e-9) % 360 <= east - west + 2e-9
            in_bbox |= in_lon_range & (latitudes >= south) & (latitudes <= north)
        inside_indices = [
            i
            for i in np.flatnonzero(in_bbox).tolist()
            if contains_point(rings, *points[i][2:])
        ]
        for (imo, _), visit in groupby(
            enumerate(inside_indices),
            lambda pair: (points[pair[1]][0], pair[1] - pair[0]),
        ):
            visit = [i for _, i in visit]
            exit_time = next(
                (
                    point[1]
                    for point in points[visit[-1] + 1 : visit[-1] + 2]
                    if point[0] == imo
                ),
                None,
            )
            zone_fields = zone["zone_id"], zone["zone_name"], zone["zone_type"]
            expected.append(
                (
                    imo,
                    *zone_fields,
                    points[visit[0]][1],
                    points[visit[-1]][1],
                    exit_time,
                    len(visit),
                )
            )
    assert len(expected) > 50
    assert_same_rows(movement.zone_visits(spark, data_dir), expected)
