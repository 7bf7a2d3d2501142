"""Point-in-polygon matching of positions to maritime zones, and zone visit detection.

Containment uses ray casting: a position is inside a zone if it lies on an edge, or if a ray cast due north crosses
the zone's edges an odd number of times. The ray has constant longitude, so the antimeridian needs no special
handling and only edges in the position's longitude strip can intersect it. Edges are indexed by strip, so each
position is tested against only the few edges stored for its grid cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.columns import bind, evaluate_once
from wakeline.functions.geo import is_valid_position, longitude_delta, wrap_longitude
from wakeline.operators.lookup import LookupTable
from wakeline.operators.slicing import SlicePlan
from wakeline.operators.timeline import Timeline
from wakeline.sources.scratch import materialize_to_scratch

_STRIPS_PER_DEGREE = 8
_BAND_DEGREES = 4
_CELL_KEYS = ["_strip", "_band"]


def filter_valid_zones(zones: DataFrame) -> DataFrame:
    """Keep non-empty zones whose rings all have 3+ vertices, valid coordinates and a longitude span under 180."""

    def is_valid_ring(ring: Column) -> Column:
        start = wrap_longitude(F.get(ring, 0)["longitude"])
        offsets = F.transform(
            ring,
            lambda vertex: longitude_delta(start, wrap_longitude(vertex["longitude"])),
        )
        has_valid_vertices = F.forall(
            ring,
            lambda vertex: is_valid_position(vertex["latitude"], vertex["longitude"]),
        )
        return (
            (F.size(ring) >= 3)
            & has_valid_vertices
            & (F.array_max(offsets) - F.array_min(offsets) < 180)
        )

    return zones.filter((F.size("rings") > 0) & F.forall("rings", is_valid_ring))


class ZoneIndex:
    """A spatial index of the edges of valid zones, keyed by grid cell."""

    def __init__(self, zones: DataFrame) -> None:
        edges = _extract_edges(filter_valid_zones(zones))
        west = _strip_index(F.col("west"))
        east = _strip_index(F.col("east"))
        n_strips = 360 * _STRIPS_PER_DEGREE
        strips = edges.withColumn(
            "_strip",
            F.explode(F.sequence(west, west + F.pmod(east - west, F.lit(n_strips)))),
        )
        edges_by_strip = strips.groupBy(
            "zone_id", (F.col("_strip") % n_strips).alias("_strip")
        ).agg(
            F.collect_list(
                F.struct("west", "west_latitude", "east", "east_latitude")
            ).alias("edges"),
            F.min(F.least("west_latitude", "east_latitude")).alias("south"),
            F.max(F.greatest("west_latitude", "east_latitude")).alias("north"),
        )
        cells = edges_by_strip.withColumn(
            "_band",
            F.explode(
                F.sequence(_band_index(F.col("south")), _band_index(F.col("north")))
            ),
        )
        boundary = F.struct("zone_id", "south", "north", "edges")
        self._cells = LookupTable(
            cells.groupBy(*_CELL_KEYS).agg(F.collect_list(boundary).alias("_outlines")),
            _CELL_KEYS,
        )

    def locate(self, positions: DataFrame) -> DataFrame:
        """Add ``zone_ids``, an array of the zones containing each valid position. The row count is preserved."""
        x = wrap_longitude(F.col("longitude"))
        y = F.col("latitude")

        def contains_point(boundary: Column) -> Column:
            flags = F.aggregate(
                boundary["edges"],
                F.lit(0),
                lambda acc, edge: _update_ray_cast_flags(acc, edge, x, y),
            )
            return y.between(boundary["south"], boundary["north"]) & (flags != 0)

        joined = self._cells.join(
            positions.withColumns({"_strip": _strip_index(x), "_band": _band_index(y)})
        )
        zone_ids = F.coalesce(
            F.filter("_outlines", contains_point)["zone_id"],
            F.array().cast("array<bigint>"),
        )
        return joined.select(
            *positions.columns, evaluate_once(zone_ids).alias("zone_ids")
        )


def detect_zone_visits(timeline: Timeline, zones: DataFrame) -> DataFrame:
    """Return one row per run of a ship's consecutive track points inside a zone, regardless of reporting gaps.

    Each run is reduced to its first and last points, which are then paired per ship and zone.
    """
    slicing = timeline.slicing
    points = ZoneIndex(zones).locate(timeline.track()).drop("latitude", "longitude")
    points = materialize_to_scratch(points) if slicing.is_cut else points
    points = slicing.with_previous(points, "before", F.struct("zone_ids"))
    points = slicing.with_next(points, "after", F.struct("event_time", "zone_ids"))
    zone_points = slicing.with_row_number(points, "point_no").withColumn(
        "zone_id", F.explode("zone_ids")
    )

    def is_outside(neighbour_col: str) -> Column:
        return ~F.array_contains(
            f"{neighbour_col}.zone_ids", F.col("zone_id")
        ).eqNullSafe(True)

    endpoints = zone_points.withColumns(
        {"opens": is_outside("before"), "closes": is_outside("after")}
    ).filter("opens OR closes")
    left_at = F.col("after.event_time").alias("left_at")
    endpoints = materialize_to_scratch(
        endpoints.select(
            "imo", "zone_id", "event_time", "point_no", "opens", "closes", left_at
        )
    )
    entry = F.when(F.col("opens"), F.struct("event_time", "point_no"))
    visits = (
        SlicePlan.plan(endpoints, ["imo", "zone_id"], ["event_time"])
        .with_last_known(endpoints, "entry", entry)
        .filter("closes")
    )
    return (
        LookupTable(zones.select("zone_id", "zone_name", "zone_type"), ["zone_id"])
        .join(visits)
        .select(
            "imo",
            "zone_id",
            "zone_name",
            "zone_type",
            F.col("entry.event_time").alias("entered_at"),
            F.col("event_time").alias("last_inside_at"),
            "left_at",
            (F.col("point_no") - F.col("entry.point_no") + 1).alias("n_points"),
        )
    )


def _extract_edges(zones: DataFrame) -> DataFrame:
    """Return one row per polygon edge, oriented west to east regardless of the ring's winding order."""

    def get_vertex(ring: Column, index: Column) -> Column:
        vertex = F.get(ring, index % F.size(ring))
        return F.struct(
            wrap_longitude(vertex["longitude"]).alias("x"),
            vertex["latitude"].alias("y"),
        )

    ring = F.col("ring")
    pairs = F.transform(
        ring,
        lambda _, i: F.struct(
            get_vertex(ring, i).alias("a"), get_vertex(ring, i + 1).alias("b")
        ),
    )
    edges = zones.select("zone_id", F.explode("rings").alias("ring")).select(
        "zone_id", F.inline(pairs)
    )
    is_eastward = longitude_delta(F.col("a.x"), F.col("b.x")) >= 0
    west, east = (
        F.when(is_eastward, F.col(first)).otherwise(F.col(second))
        for first, second in ("ab", "ba")
    )
    return edges.select(
        "zone_id",
        west["x"].alias("west"),
        west["y"].alias("west_latitude"),
        east["x"].alias("east"),
        east["y"].alias("east_latitude"),
    )


def _update_ray_cast_flags(flags: Column, edge: Column, x: Column, y: Column) -> Column:
    """Toggle the parity flag (1) if the edge is north of the point; set the boundary flag (2) if the point is on it."""
    west, east, west_y, east_y = (
        edge[name] for name in ("west", "east", "west_latitude", "east_latitude")
    )
    in_longitude_range = F.when(west <= east, x.between(west, east)).otherwise(
        (x >= west) | (x <= east)
    )
    cross_product = longitude_delta(west, east) * (y - west_y) - longitude_delta(
        west, x
    ) * (east_y - west_y)

    def update_flags(cross_product: Column) -> Column:
        on_edge = (cross_product == 0) & y.between(
            F.least(west_y, east_y), F.greatest(west_y, east_y)
        )
        # To avoid double counting, a vertex belongs only to the edge east of it.
        return (
            F.when(on_edge, flags.bitwiseOR(2))
            .when((cross_product < 0) & (x != east), flags.bitwiseXOR(1))
            .otherwise(flags)
        )

    return F.when(in_longitude_range, bind(cross_product, update_flags)).otherwise(
        flags
    )


def _strip_index(longitude: Column) -> Column:
    return F.pmod(
        F.floor(longitude * _STRIPS_PER_DEGREE), F.lit(360 * _STRIPS_PER_DEGREE)
    )


def _band_index(latitude: Column) -> Column:
    return F.floor(latitude / _BAND_DEGREES)
