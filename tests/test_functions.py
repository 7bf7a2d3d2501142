"""Unit tests for column functions, using hand-computed expected values."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import to_records, table
from wakeline.functions import destinations, display, geo, instants, status
from wakeline.functions.columns import unicode_lower, decode_utf8
from wakeline.functions.ship_numbers import imo_validation_error


def evaluate_expressions(spark, data_type: str, values, *expressions):
    """Evaluate expressions over a column ``v`` and map each input value to its result.

    Each result is a scalar for a single expression and a tuple for multiple expressions.
    """
    input_df = table(spark, f"n int, v {data_type}", enumerate(values))
    results = to_records(
        input_df.orderBy("n").select(
            *(expr.alias(f"c{index}") for index, expr in enumerate(expressions))
        )
    )
    return dict(
        zip(
            values,
            (tuple(row.values()) if len(row) > 1 else row["c0"] for row in results),
        )
    )


def test_parse_iso_timestamp_accepts_only_full_iso_strings(spark):
    ten_am = datetime(2025, 3, 1, 10)
    valid_cases = {
        "2025-03-01T10:00:00Z": ten_am,
        "2025-03-01T10:00:00": ten_am,
        "2025-03-01T12:00:00+02:00": ten_am,
        "2025-02-28T22:30:00-11:30": ten_am,
        "2025-03-01T10:00:00.5": ten_am.replace(microsecond=500_000),
        "2025-03-01T11:00:00.123456789+01:00": ten_am.replace(microsecond=123_456),
        "2024-02-29T23:59:59Z": datetime(2024, 2, 29, 23, 59, 59),
        "1969-12-31T23:59:59.999Z": datetime(1969, 12, 31, 23, 59, 59, 999_000),
    }
    invalid_inputs = [
        *(
            None,
            "",
            "N/A",
            "2025-03-01",
            "2025-03-01T10:00Z",
            "2025-03-01 10:00:00",
            " 2025-03-01T10:00:00Z",
        ),
        *(
            "2025-03-01T10:00:00Z\n",
            "2025-03-01T10:00:00z",
            "2025-03-01T10:00:00.Z",
            "2025-03-01T10:00:00+0200",
        ),
        *(
            "2025-02-29T10:00:00Z",
            "2025-03-01T24:00:00Z",
            "2025-03-01T10:00:60Z",
            "0000-00-00T00:00:00Z",
        ),
        *(
            "2025-03-01T10:00:00+02:60",
            "2025-03-01T10:00:00+25:00",
            "2025-03-01T10:00:00UTC",
            "2025-3-01T10:00:000Z",
        ),
        *(
            "2025-03-01T10:00:5 Z",
            "2025-03-01T10:00:5.Z",
            "2025-03-01T1:00:00.5Z",
            "2025-03-01T10:00:00.1.2Z",
        ),
        *(
            "٢٠٢٥-03-01T10:00:00Z",
            "0000-01-01T00:00:00Z",
            "2025-03-01 10:00:00Z",
            "+2025-03-1T10:00:00Z",
        ),
    ]
    expected = {**valid_cases, **dict.fromkeys(invalid_inputs)}
    assert (
        evaluate_expressions(
            spark, "string", list(expected), instants.parse_iso_timestamp("v")
        )
        == expected
    )


def test_date_and_hour_truncation_use_utc(spark):
    expected = {
        datetime(2025, 3, 1, 0, 30): (date(2025, 3, 1), datetime(2025, 3, 1)),
        datetime(1969, 12, 31, 23, 59, 59, 500): (
            date(1969, 12, 31),
            datetime(1969, 12, 31, 23),
        ),
    }
    assert (
        evaluate_expressions(
            spark,
            "timestamp",
            list(expected),
            instants.utc_date("v"),
            instants.floor_timestamp("v", instants.SECONDS_PER_HOUR),
        )
        == expected
    )


def test_parse_location_code_does_not_normalize_input(spark):
    expected = {
        "SG SIN": ("SG", "SIN"),
        "SGSIN": ("SG", "SIN"),
        "SG SIN > NL RTM": ("SG", "SIN"),
        "SGSIN > NLRTM": ("SG", "SIN"),
        "SG SIN ANCH": ("SG", "SIN"),
        "SGSIN>NLRTM": ("SGSIN>NLRTM", None),
        "SG SIN>NL RTM": ("SG", "SIN>NL"),
        "SGSIN ANCH": ("SGSIN", "ANCH"),
        "sgsin": ("sg", "sin"),
        "DUBAI": ("DU", "BAI"),
        "ROTTERDAM": ("ROTTERDAM", None),
        "SG  SIN": ("SG", ""),
        "SGSIN ": ("SGSIN", ""),
        "": ("", None),
        None: (None, None),
    }
    assert (
        evaluate_expressions(
            spark,
            "string",
            list(expected),
            *destinations.parse_location_code(destinations.first_leg("v")),
        )
        == expected
    )


def test_parse_route_codes_is_lenient(spark):
    expected = {
        "xa bcd": (None, "XABCD"),
        "XABCD ANCH": (None, "XABCD"),
        " sg  sin>x > nlrtm ": ("SGSIN", "NLRTM"),
        "SG SIN >": ("SGSIN", None),
        "XABCDE": (None, None),
        "XABCD\n": (None, None),
        "1ABCD": (None, None),
    }
    assert (
        evaluate_expressions(
            spark, "string", list(expected), *destinations.parse_route_codes("v")
        )
        == expected
    )


def test_normalize_place_name_strips_accents_and_keeps_base_letters(spark):
    expected = {
        "São Paulo": "SAOPAULO",
        "Việt-3": "VIET3",
        "e\u0301": "E",
        "Køge": "KGE",
        "Straße": "STRAE",
        "丸": "",
    }
    assert (
        evaluate_expressions(
            spark, "string", list(expected), destinations.normalize_place_name("v")
        )
        == expected
    )


def test_great_circle_distances(spark):
    actual = evaluate_expressions(
        spark,
        "double",
        [0.0, 1.0, 180.0, 359.0, math.nan, None],
        geo.great_circle_km(F.lit(0), F.lit(0), F.lit(0), "v"),
    )
    assert list(actual.values()) == pytest.approx(
        [0, 111.195, 20015.087, 111.195, None, None], abs=1e-3
    )


def test_track_offsets_round_trip(spark):
    points_df = table(
        spark,
        "latitude double, longitude double",
        [(61.0, 178.0), (64.5, -175.0), (58.0, -179.0)],
    )
    start = F.struct(F.lit(60.0).alias("latitude"), F.lit(179.0).alias("longitude"))
    offsets = geo.to_track_offsets(start, F.lit(1.1), F.struct("latitude", "longitude"))
    round_tripped = geo.from_track_offsets(
        start, F.lit(1.1), offsets["along"], offsets["across"]
    )
    assert (
        points_df.agg(
            F.max(geo.distance_km(round_tripped, F.struct("latitude", "longitude")))
        ).first()[0]
        < 1e-6
    )


def test_parse_coordinates_in_degrees_and_minutes(spark):
    expected = {
        "5130N 00415E": (51.5, 4.25),
        "0030S 17945W": (-0.5, -179.75),
        "5160N 00415E": (None, None),
        "": (None, None),
    }
    assert (
        evaluate_expressions(
            spark, "string", list(expected), *geo.parse_coordinates("v")
        )
        == expected
    )


def test_status_codes_map_to_labels_and_colors(spark):
    label = status.status_label("v")
    expected = {
        0: ("Under way using engine", "#059669", "green"),
        8: ("Under way sailing", "#059669", "green"),
        1: ("At anchor", "#eab308", "yellow"),
        5: ("Moored", "#ea580c", "orange"),
        2: ("Not under command", "#7c3aed", "gray"),
        15: ("Not defined (default)", "#4b5563", "gray"),
        **dict.fromkeys([16, -1, None], (None, "#4b5563", "gray")),
    }
    assert (
        evaluate_expressions(
            spark,
            "int",
            list(expected),
            label,
            display.marker_color(label),
            display.badge_name(label),
        )
        == expected
    )


def test_formats_measurements_and_coordinates(spark):
    expected = {
        12.0: ("12 kts", "12.000000"),
        100.0: ("100 kts", "100.000000"),
        87.5: ("87.5 kts", "87.500000"),
        -0.0: ("0 kts", "0.000000"),
        0.0001: ("0.0001 kts", "0.000100"),
        1e7: ("10000000 kts", "10000000.000000"),
        -10.1234564: ("-10.1234564 kts", "-10.123456"),
        9.9999996: ("9.9999996 kts", "10.000000"),
        math.nan: ("N/A", "N/A"),
        None: ("N/A", "N/A"),
    }
    assert (
        evaluate_expressions(
            spark,
            "double",
            list(expected),
            display.format_measurement("v", " kts"),
            display.format_coordinate("v"),
        )
        == expected
    )


def test_imo_number_validation(spark):
    expected = {
        9074729: None,
        9074728: "wrong_check_digit",
        907472: "not_seven_digits",
        -9074729: "not_seven_digits",
    }
    assert (
        evaluate_expressions(spark, "bigint", list(expected), imo_validation_error("v"))
        == expected
    )


def test_unicode_lower_handles_non_ascii(spark):
    assert evaluate_expressions(
        spark, "string", ["ÉLAN I", "ЗОРЯ"], unicode_lower("v")
    ) == {"ÉLAN I": "élan i", "ЗОРЯ": "зоря"}


def test_decode_utf8_replaces_invalid_bytes(spark):
    # The second value is deliberately invalid UTF-8.
    expected = {"é".encode(): "é", b"a\xffb": "a\ufffdb", b"": "", None: None}
    assert (
        evaluate_expressions(spark, "binary", list(expected), decode_utf8("v"))
        == expected
    )
