"""Resolve free-text AIS destinations against the UN/LOCODE list."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.columns import null_if_empty, evaluate_once
from wakeline.functions.destinations import (
    first_leg,
    last_leg,
    normalize_place_name,
    parse_location_code,
    parse_route_codes,
)
from wakeline.functions.geo import (
    KMH_PER_KNOT,
    great_circle_km,
    is_valid_position,
    parse_coordinates,
    plausible_speed,
)
from wakeline.operators.lookup import LookupTable

LOCODE_KEYS = ["country", "locode"]
RAW_DESTINATION_COL = "destination_from_ais"


def build_locode_table(location_codes: DataFrame) -> DataFrame:
    """Deduplicate to one row per location code, keeping the minimum name, so that joins do not fan out."""
    valid_codes = location_codes.filter(
        (F.col("country") != "") & (F.col("locode") != "")
    )
    return valid_codes.groupBy(*LOCODE_KEYS).agg(
        F.min(null_if_empty("place_name")).alias("destination_name"),
        F.count("*").alias("n_rows"),
    )


class PlaceNameLookup:
    """Lookup from location code to place name, for batch and streaming DataFrames."""

    def __init__(self, location_codes: DataFrame) -> None:
        names = (
            location_codes.dropna(subset=LOCODE_KEYS)
            .groupBy(*LOCODE_KEYS)
            .agg(F.min(null_if_empty("place_name")).alias("_name"))
        )
        self._names = LookupTable(names, LOCODE_KEYS)

    def lookup(
        self, df: DataFrame, country: Column, locode: Column, output_col: str
    ) -> DataFrame:
        """Add ``country``, ``locode`` and the place name as ``output_col``, which is null without an exact match."""
        joined = self._names.join(
            df.withColumns({"country": country, "locode": locode})
        )
        return joined.withColumn(output_col, F.col("_name")).drop("_name")

    def resolve(
        self, reports: DataFrame, extract_leg: Callable[[str], Column] = first_leg
    ) -> DataFrame:
        """Parse one leg of the raw text strictly as a location code and set ``destination`` to its place name."""
        return self.lookup(
            reports,
            *parse_location_code(extract_leg(RAW_DESTINATION_COL)),
            "destination",
        )

    def resolve_route(self, reports: DataFrame) -> DataFrame:
        """Parse the raw text leniently as a route and add the codes and names of its origin and target."""
        for endpoint, code in zip(
            ("origin", "target"), parse_route_codes(RAW_DESTINATION_COL)
        ):
            reports = reports.select("*", evaluate_once(code).alias(f"{endpoint}_code"))
            country = F.substring(f"{endpoint}_code", 1, 2)
            locode = F.substring(f"{endpoint}_code", 3, 3)
            reports = self.lookup(reports, country, locode, f"{endpoint}_name").drop(
                *LOCODE_KEYS
            )
        return reports


def fuzzy_match_destinations(
    reports: DataFrame,
    location_codes: DataFrame,
    max_edits: int = 2,
    min_length: int = 6,
) -> DataFrame:
    """Match each distinct destination text to the closest seaport name within edit distance ``max_edits``.

    Each name is split into ``max_edits + 1`` segments. By the pigeonhole principle, a matching text contains at
    least one segment unchanged, shifted by at most ``max_edits`` characters. An equi-join on segments therefore
    finds candidates with no false negatives, and edit distance is computed only for those. This requires texts
    longer than ``2 * max_edits`` characters, so a lower ``min_length`` raises ``ValueError``.
    """
    if min_length <= 2 * max_edits:
        raise ValueError(
            f"With {max_edits} edits, min_length must be at least {2 * max_edits + 1}."
        )
    raw_counts = reports.groupBy(RAW_DESTINATION_COL).count()
    normalized = (
        raw_counts.select(
            evaluate_once(normalize_place_name(RAW_DESTINATION_COL)).alias("typed"),
            "count",
        )
        .filter(F.length("typed") >= min_length)
        .groupBy("typed")
        .agg(F.sum("count").alias("n_reports"))
    )
    seaports = (
        location_codes.filter(F.col("function_codes").startswith("1"))
        .dropna(subset=["locode", "place_name"])
        .groupBy(normalize_place_name("place_name").alias("_name"))
        .agg(F.min(F.struct(*LOCODE_KEYS, "place_name")).alias("_place"))
    )
    n_segments = max_edits + 1

    def segment_key(
        text_col: str, length: Column, segment: int, shift: int = 0
    ) -> Column:
        start = F.floor(length * segment / n_segments)
        end = F.floor(length * (segment + 1) / n_segments)
        content = F.substr(F.col(text_col), start + shift + 1, end - start)
        return F.struct(
            length.alias("_length"),
            F.lit(segment).alias("_part"),
            content.alias("_content"),
        )

    segments = F.array(
        *(
            segment_key("_name", F.length("_name"), segment)
            for segment in range(n_segments)
        )
    )
    index = LookupTable(
        seaports.select("*", F.inline(segments)), ["_length", "_part", "_content"]
    )
    # Prune the probes: some unchanged segment has no more edits than segments before it, and likewise after it.
    probes = F.array(
        *(
            segment_key("typed", F.length("typed") - length_diff, segment, shift)
            for length_diff in range(-max_edits, max_edits + 1)
            for segment in range(n_segments)
            for shift in range(-segment, segment + 1)
            if abs(length_diff - shift) <= max_edits - segment
        )
    )
    edit_distance = F.levenshtein("typed", "_name", max_edits)
    best_match = F.min(
        F.when(edit_distance >= 0, F.struct(edit_distance.alias("edits"), "_place"))
    )
    matches = (
        index.join(normalized.select("*", F.inline(probes)))
        .groupBy("typed", "n_reports")
        .agg(best_match.alias("_best"))
    )
    return matches.select("typed", "n_reports", "_best._place.*", "_best.edits")


def compute_remaining_distance(
    reports: DataFrame, location_codes: DataFrame
) -> DataFrame:
    """Compute the remaining distance and hours at current speed for reports whose destination has coordinates."""
    geocoded = location_codes.withColumns(
        dict(zip(("latitude", "longitude"), parse_coordinates("coordinates")))
    )
    place = F.struct(*LOCODE_KEYS, "coordinates", "latitude", "longitude")
    code_variants = F.array(
        F.concat(*LOCODE_KEYS), F.concat("country", F.lit(" "), "locode")
    )
    places = (
        geocoded.filter(is_valid_position())
        .dropna(subset=LOCODE_KEYS)
        .select(F.explode(code_variants).alias("_target"), place.alias("_place"))
        .groupBy("_target")
        .agg(F.min("_place").alias("_place"))
    )
    matched_reports = LookupTable(places, ["_target"]).join(
        reports.filter(is_valid_position()).withColumn(
            "_target", last_leg(RAW_DESTINATION_COL)
        ),
        "inner",
    )
    remaining_km = great_circle_km(
        "latitude", "longitude", "_place.latitude", "_place.longitude"
    )
    return matched_reports.select(
        *reports.columns,
        "_place.country",
        "_place.locode",
        remaining_km.alias("remaining_km"),
        (remaining_km / (KMH_PER_KNOT * plausible_speed(at_least=1))).alias(
            "hours_to_go"
        ),
    )


def find_frequent_destinations(
    reports: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find raw destination texts that account for at least ``min_share`` of the reports with a non-empty one.

    Partial aggregation emits one count per text and task, so hot keys are cheap and the counts are exact.
    """
    counts = (
        reports.filter(F.col(RAW_DESTINATION_COL) != "")
        .groupBy(F.col(RAW_DESTINATION_COL).alias("destination_text"))
        .count()
    )
    with_total = counts.select(
        "destination_text",
        F.col("count").alias("approx_reports"),
        counts.agg(F.sum("count")).scalar().alias("n_total"),
    )
    return with_total.filter(F.col("approx_reports") / F.col("n_total") >= min_share)
