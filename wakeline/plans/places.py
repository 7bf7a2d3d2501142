"""Jobs for destination resolution and nearest-port lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import destinations, fleet, ports
from wakeline.plans import inputs

_DESTINATION_COLUMNS = ("imo", "time_stamp", "destination_from_ais")
_POSITION_COLUMNS = ("imo", "time_stamp", "latitude", "longitude")


def resolve_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each report's raw destination into a country and location code, and look up the place name.

    Uses the same strict parsing as silver: only the text before the first ' > ', in the form 'XA BCD' or 'XABCD',
    with no case or whitespace normalization. Returns one row per report.
    """
    place_lookup = destinations.PlaceNameLookup(inputs.location_codes(spark, data_dir))
    return place_lookup.resolve(inputs.read_reports(spark, data_dir)).select(
        *_DESTINATION_COLUMNS, "country", "locode", "destination"
    )


def resolve_route_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the origin and final destination of route strings such as 'A > B'.

    Parsing is lenient: it ignores case, spaces around '>' and words after the code. By contrast, strict parsing
    returns the first leg, which is the origin of a route. Returns one row per report.
    """
    place_lookup = destinations.PlaceNameLookup(inputs.location_codes(spark, data_dir))
    return place_lookup.resolve_route(
        inputs.read_reports(spark, data_dir).select(*_DESTINATION_COLUMNS)
    )


def match_destination_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match free-text destinations to the closest seaport name.

    Returns one row per distinct string of at least six alphanumeric characters, after normalizing accents, case and
    punctuation. The maximum edit distance is two. Unmatched strings are kept to show what is still unresolved.
    """
    return destinations.fuzzy_match_destinations(
        inputs.read_reports(spark, data_dir), inputs.location_codes(spark, data_dir)
    )


def distance_to_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the remaining distance and hours at the current speed for each report with a known destination.

    The destination is the last leg of the raw string, with coordinates from the location code list. The great-circle
    distance is a lower bound. ``hours_to_go`` is null for ships slower than one knot.
    """
    remaining_df = destinations.compute_remaining_distance(
        inputs.read_reports(spark, data_dir), inputs.location_codes(spark, data_dir)
    )
    return remaining_df.select(
        "imo", "time_stamp", "country", "locode", "remaining_km", "hours_to_go"
    )


def approx_top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent raw destination strings, which are the spellings the lookup must handle.

    Returns the unnormalized strings that account for at least 0.2% of the reports with a destination.
    """
    return destinations.find_frequent_destinations(inputs.read_reports(spark, data_dir))


def port_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every port within each report's one-degree bounding box, with its distance.

    Returns one row per report-port pair, showing the candidates for the current port. Coordinates are compared by
    plain subtraction, with no antimeridian wrapping or range validation.
    """
    return ports.join_ports_in_box(
        inputs.read_reports(spark, data_dir).select(*_POSITION_COLUMNS),
        inputs.ports(spark, data_dir),
    )


def nearest_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each report's nearest port within the one-degree bounding box, keeping reports with no match.

    The box wraps across the antimeridian, and navigational status is ignored. The candidate count indicates how
    ambiguous the match is where ports are close together.
    """
    nearest_df = ports.BoxIndex(inputs.ports(spark, data_dir)).nearest(
        inputs.read_reports(spark, data_dir, costly=True)
    )
    return nearest_df.select(
        *_POSITION_COLUMNS,
        "port.city",
        "port.country",
        "port.distance_km",
        "n_candidates",
    )


def three_nearest_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest ports of refuge for every reported position, with no distance limit.

    Returns one row per distinct position and rank. Unlike the current-port lookup, this uses no bounding box, so it
    works in mid-ocean, across the antimeridian and over the poles.
    """
    return ports.find_k_nearest_ports(
        inputs.read_reports(spark, data_dir), inputs.ports(spark, data_dir), k=3
    )


def vessels_in_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ships currently at anchor or moored, each with its port.

    Only a ship's latest valid position is used, so ships that have since departed are excluded.
    """
    return fleet.find_ships_in_port(
        inputs.read_reports(spark, data_dir), inputs.ports(spark, data_dir)
    )
