"""Check grid-based searches against brute-force comparisons to verify that no pair is missed."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    haversine_km,
    history,
    make_position_row,
    table,
)
from wakeline import schemas
from wakeline.functions.destinations import last_leg
from wakeline.operators.destinations import fuzzy_match_destinations
from wakeline.operators.encounters import close_passes
from wakeline.operators.enrichment import Enricher, Rules, get_closest_approaches
from wakeline.operators.ports import BoxIndex, RadiusIndex, find_k_nearest_ports
from wakeline.operators.reports import flatten_archive
from wakeline.plans import inputs

POSITION_SCHEMA = "latitude double, longitude double"


def generate_positions(
    seed: int, count: int, spread: float = 3
) -> list[tuple[float, float]]:
    """Generate random positions worldwide, concentrated around the poles, the antimeridian and the origin."""
    rng = random.Random(seed)

    def sample_position():
        latitude = rng.choice([-90, 90, 0, 70, rng.uniform(-90, 90)]) + rng.uniform(
            -spread, spread
        )
        longitude = rng.choice([180, 180, 0, rng.uniform(-180, 180)]) + rng.uniform(
            -spread, spread
        )
        reflected_latitude = math.copysign(180, latitude) - latitude
        return latitude if abs(latitude) <= 90 else reflected_latitude, (
            longitude + 180
        ) % 360 - 180

    return [sample_position() for _ in range(count)]


@pytest.fixture
def positions():
    return generate_positions(1, 500) + [
        (90.0, 0.0),
        (-90.0, 180.0),
        (0.0, 180.0),
        (0.0, -180.0),
    ]


def create_ports_df(spark, port_coords):
    return table(
        spark,
        schemas.PORT_SCHEMA,
        [
            (f"P{index:03}", None, "X", *coords)
            for index, coords in enumerate(port_coords)
        ],
    )


def by_distance(position, port_coords):
    return sorted(
        (haversine_km(*position, *coords), f"P{index:03}", coords)
        for index, coords in enumerate(port_coords)
    )


@pytest.mark.parametrize("degrees", [0.7, 1.0, 130.0])
def test_nearest_port_within_bounding_box(spark, positions, degrees):
    port_coords = generate_positions(2, 300)

    def expected_row(position):
        def in_box(coords):
            delta_lon = abs(position[1] - coords[1])
            return (
                abs(position[0] - coords[0]) < degrees
                and min(delta_lon, 360 - delta_lon) < degrees
            )

        candidates = [
            city
            for _, city, coords in by_distance(position, port_coords)
            if in_box(coords)
        ]
        return (*position, candidates[0] if candidates else None, len(candidates))

    result_df = BoxIndex(create_ports_df(spark, port_coords), degrees).nearest(
        table(spark, POSITION_SCHEMA, positions)
    )
    assert_same_rows(
        result_df.select("latitude", "longitude", "port.city", "n_candidates"),
        map(expected_row, positions),
    )


@pytest.mark.parametrize("radius_km", [25, 200, 3000])
def test_nearest_port_within_radius(spark, positions, radius_km):
    port_coords = generate_positions(2, 300)
    result_df = RadiusIndex(create_ports_df(spark, port_coords), radius_km).nearest(
        table(spark, POSITION_SCHEMA, positions)
    )
    nearest = {
        position: by_distance(position, port_coords)[0] for position in positions
    }
    expected = [
        (*position, city if km <= radius_km else None)
        for position, (km, city, _) in nearest.items()
    ]
    assert_same_rows(result_df.select("latitude", "longitude", "port.city"), expected)


@pytest.mark.parametrize("n_ports", [2, 7, 300])
def test_three_nearest_ports_at_any_distance(spark, positions, n_ports):
    port_coords = generate_positions(3, n_ports)
    ranked_df = find_k_nearest_ports(
        table(spark, POSITION_SCHEMA, positions * 2),
        create_ports_df(spark, port_coords),
        3,
    )
    expected = [
        (*position, rank, city, "X", km)
        for position in positions
        for rank, (km, city, _) in enumerate(by_distance(position, port_coords)[:3], 1)
    ]
    assert_same_rows(ranked_df, expected)


def test_close_encounters_match_brute_force(spark):
    rng = random.Random(4)
    points = [
        (rng.randrange(6), rng.randrange(-300, 300), *position)
        for position in generate_positions(5, 700, spread=0.008)
    ]
    rows = [
        make_position_row(imo, 24 + second / 3600, *position, speed=10.0)
        for imo, second, *position in points
    ]
    expected = Counter(
        (a[0], b[0], a[1] >= 0)
        for a, b in combinations(sorted(points), 2)
        if a[0] < b[0]
        and abs(a[1] - b[1]) <= 60
        and haversine_km(*a[2:], *b[2:]) <= 0.5
    )
    result_df = close_passes(history(spark, rows * 2)).select(
        "imo_a", "imo_b", F.day("day") == 2, "n_contacts"
    )
    assert sum(expected.values()) > 100
    assert_same_rows(result_df, [(*key, count) for key, count in expected.items()])


def test_contacts_are_counted_once_across_block_boundaries(spark):
    # Three ships sail north across the equator for seven hours, and one of them reports three times as often.
    points = [
        (imo, second, -1 + second / 12_000 + imo / 1000, 10.0)
        for imo, interval_seconds in ((1, 45), (2, 15), (3, 45))
        for second in range(imo, 7 * 3600, interval_seconds)
    ]
    expected = Counter(
        (a[0], b[0])
        for a, b in combinations(points, 2)
        if a[0] < b[0]
        and abs(a[1] - b[1]) <= 60
        and haversine_km(*a[2:], *b[2:]) <= 0.5
    )
    rows = [
        make_position_row(imo, second / 3600, *position, speed=18.0)
        for imo, second, *position in points
    ]
    result_df = close_passes(history(spark, rows)).select(
        "imo_a", "imo_b", "n_contacts"
    )
    assert len(expected) == 3
    assert_same_rows(result_df, [(*pair, count) for pair, count in expected.items()])


def test_close_encounters_ignore_invalid_and_duplicate_rows(spark):
    valid_row = make_position_row(2, 1, 0.0, 0.0, speed=10.0)
    invalid_overrides = [{name: None} for name in valid_row] + [
        {"time_stamp": ""},
        {"latitude": math.nan},
        {"speed": 102.3},
    ]
    rows = [
        valid_row,
        valid_row,
        valid_row | {"latitude": -0.0},
        valid_row | {"imo": -(2**63)},
    ]
    result_df = close_passes(
        history(
            spark,
            rows
            + [valid_row | {"imo": 3} | override for override in invalid_overrides],
        )
    )
    assert_same_rows(
        result_df.select("imo_a", "imo_b", "n_contacts", "min_distance_km"),
        [(-(2**63), 2, 1, 0.0)],
    )


def test_fuzzy_match_finds_closest_name_within_two_edits(spark):
    rng = random.Random(6)

    def generate_words(count):
        return sorted(
            {"".join(rng.choices("ABC", k=rng.randint(4, 11))) for _ in range(count)}
        )

    def levenshtein(a, b):
        row = range(len(b) + 1)
        for i, char_a in enumerate(a, 1):
            prev_row, row = row, [i]
            for j, char_b in enumerate(b):
                row.append(
                    min(
                        prev_row[j] + (char_a != char_b),
                        prev_row[j + 1] + 1,
                        row[j] + 1,
                    )
                )
        return row[-1]

    names = generate_words(60)
    destinations = [word for word in generate_words(800) if len(word) >= 6]
    codes_df = table(
        spark,
        schemas.LOCATION_CODE_SCHEMA,
        [("XA", name, name, None, "1-------", None) for name in names],
    )
    matched_df = fuzzy_match_destinations(
        table(spark, "destination_from_ais string", zip(destinations)), codes_df
    )
    best_matches = {
        text: min((levenshtein(text, name), name) for name in names)
        for text in destinations
    }
    expected = [
        (text, name, edits) if edits <= 2 else (text, None, None)
        for text, (edits, name) in best_matches.items()
    ]
    assert_same_rows(matched_df.select("typed", "place_name", "edits"), expected)


class TestEnrichmentRules:
    PORTS = [
        *(
            ("Alpha", "X", 10.0, 10.0),
            ("Beta", "X", 10.5, 10.0),
            ("Gamma", "Y", 0.0, -179.9),
        ),
        *(
            ("North", "Z", 70.9, 0.0),
            ("East", "Z", 70.0, 1.5),
            (None, None, -30.0, -30.0),
        ),
    ]
    # IMO number, latitude, longitude, status code and expected port.
    CASES = [
        (1, 10.1, 10.0, 5, "Alpha - X"),
        (2, 10.4, 10.0, 0, None),
        (3, 10.4, 10.0, 8, "Beta - X"),
        (4, 10.4, 10.0, 99, "Beta - X"),
        (5, 40.0, 40.0, 1, None),
        (6, 9.0, 10.0, 5, None),
        (7, 0.0, 179.9, 1, "Gamma - Y"),
        (8, 70.0, 0.0, 5, "North - Z"),
        (9, 10.25, 10.0, 5, "Alpha - X"),
        (10, 10.01, 10.0, 5, "Alpha - X"),
        (10, 10.2, 10.0, 1, "Alpha - X"),
        (11, -30.0, -30.0, 5, ""),
        (12, None, None, 5, None),
    ]

    @pytest.fixture
    def reports(self, spark):
        rows = [
            (imo, None, (lat, lon, None, None, code, None), "SG SIN > NL RTM")
            for imo, lat, lon, code, _ in self.CASES
        ]
        return flatten_archive(table(spark, schemas.ARCHIVED_REPORT_SCHEMA, rows))

    def enricher(self, spark, **config_overrides):
        codes_df = table(
            spark,
            schemas.LOCATION_CODE_SCHEMA,
            [("SG", "SIN", "Singapore"), ("NL", "RTM", "Rotterdam")],
        )
        ports_df = table(
            spark,
            schemas.PORT_SCHEMA,
            [(city, None, *rest) for city, *rest in self.PORTS],
        )
        return Enricher(codes_df, ports_df, Rules(**config_overrides))

    def test_preserves_all_reports(self, spark, reports):
        silver_df = (
            self.enricher(spark)
            .enrich(reports)
            .select("imo", "destination", "current_port")
        )
        assert_same_rows(
            silver_df, [(imo, "Singapore", port) for imo, *_, port in self.CASES]
        )

    def test_applies_last_leg_and_stationary_only_options(self, spark, reports):
        silver_df = self.enricher(spark, leg=last_leg, stationary_only=True).enrich(
            reports
        )
        expected = [
            (imo, "Rotterdam", port if code in (1, 5) else None)
            for imo, _, _, code, port in self.CASES
        ]
        assert_same_rows(
            silver_df.select("imo", "destination", "current_port"), expected
        )

    def test_closest_approach_keeps_one_report_per_ship_near_port(self, spark, reports):
        closest_df = get_closest_approaches(
            self.enricher(spark, on_globe=False).approaches(reports)
        )
        expected = [
            (imo, lat, port)
            for imo, lat, _, _, port in self.CASES
            if imo not in (5, 6, 7, 12) and lat != 10.2
        ]
        assert_same_rows(closest_df.select("imo", "latitude", "current_port"), expected)


def test_fuzzy_match_raises_when_min_length_is_too_short_for_max_edits(spark, awkward):
    with pytest.raises(ValueError, match="at least 7"):
        fuzzy_match_destinations(
            inputs.read_reports(spark, awkward),
            inputs.location_codes(spark, awkward),
            max_edits=3,
        )
