"""Match positions to ports.

Ports are indexed by grid cell once. Each position is joined to its cell and compared with the few candidate
ports there, so positions are neither shuffled nor exploded, and streaming queries stay stateless.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.columns import bind
from wakeline.functions.display import format_port_label
from wakeline.functions.geo import (
    KM_PER_DEGREE,
    great_circle_km,
    is_valid_position,
    unit_vector,
    within_box,
)
from wakeline.operators.grid import CELL_KEYS, BoxGrid, RadiusGrid
from wakeline.operators.lookup import LookupTable
from wakeline.session import materialize

BOX_DEGREES = 1.0

# The k-nearest-neighbour search starts with 45-degree cells and subdivides them 4 × 4 at each of three further levels.
_COARSEST_DEGREES = 45
_SPLIT_BITS = 2
_LEVELS = 4
# Excludes infinities and extreme values that would overflow a cell index in searches without range validation.
_MAX_FINITE_DEGREES = 1e9
# Well above the rounding error of a unit-vector dot product, but equivalent to at most a few metres.
_DOT_PRODUCT_EPSILON = 1e-13
_AXES = ("_x", "_y", "_z")
_TIEBREAK_COLUMNS = ("city", "country")


def prepare_port_table(ports: DataFrame) -> DataFrame:
    """Rename port columns to avoid collisions with report columns, and add a label and a valid-position flag."""
    return ports.select(
        F.col("latitude").alias("port_latitude"),
        F.col("longitude").alias("port_longitude"),
        "city",
        F.col("country").alias("current_country"),
        format_port_label("city", "country").alias("port_label"),
        F.coalesce(is_valid_position(), F.lit(False)).alias("has_position"),
    )


def join_ports_in_box(
    positions: DataFrame, ports: DataFrame, degrees: float = BOX_DEGREES
) -> DataFrame:
    """Join each position to every port less than ``degrees`` away on both axes, without antimeridian wrapping."""
    grid = BoxGrid(degrees)
    finite_ports = ports.filter(_is_finite()).select(
        "city",
        "country",
        F.col("latitude").alias("port_latitude"),
        F.col("longitude").alias("port_longitude"),
    )
    cell_lookup = LookupTable(
        grid.cover(finite_ports, F.col("port_latitude"), F.col("port_longitude")),
        CELL_KEYS,
    )
    with_cell = grid.locate(
        positions.filter(_is_finite()), F.col("latitude"), F.col("longitude")
    )
    coordinates = ("latitude", "longitude", "port_latitude", "port_longitude")
    pairs = cell_lookup.join(with_cell, "inner").filter(
        within_box(*coordinates, degrees)
    )
    return pairs.withColumn("distance_km", great_circle_km(*coordinates)).drop(
        *CELL_KEYS
    )


class BoxIndex:
    """Spatial index for finding the nearest port within a bounding box around a position.

    With ``on_globe``, both positions and ports need valid coordinates and the box wraps at the antimeridian.
    Otherwise coordinates are treated as plain numbers, with no range validation or wrapping.
    """

    def __init__(
        self, ports: DataFrame, degrees: float = BOX_DEGREES, on_globe: bool = True
    ) -> None:
        self._grid = BoxGrid(degrees)
        self._on_globe = on_globe
        self._usable = is_valid_position() if on_globe else _is_finite()
        self._cells = _index_ports_by_cell(ports.filter(self._usable), self._grid)

    def nearest(self, positions: DataFrame, wanted: Column | None = None) -> DataFrame:
        """Add ``port``, a nullable struct of distance_km, city and country, and ``n_candidates``.

        Rows that do not satisfy the ``wanted`` predicate skip the search and are treated as having no port nearby.
        """
        should_search = self._usable if wanted is None else self._usable & wanted
        with_candidates = _with_candidate_ports(
            positions, self._cells, self._grid, should_search
        )

        def is_in_box(candidate: Column) -> Column:
            coordinates = (
                "latitude",
                "longitude",
                candidate["latitude"],
                candidate["longitude"],
            )
            return within_box(*coordinates, self._grid.degrees, wrap=self._on_globe)

        n_candidates = F.aggregate(
            F.filter("_spots", is_in_box)["n_ports"],
            F.lit(0),
            lambda total, n: total + n,
        )
        match_columns = {
            "port": F.get(_nearest_candidates(1, _TIEBREAK_COLUMNS, is_in_box), 0),
            "n_candidates": F.coalesce(n_candidates, F.lit(0)),
        }
        return with_candidates.withColumns(match_columns).drop("_spots", *_AXES)


class RadiusIndex:
    """Spatial index for finding the nearest port at most ``radius_km`` from a position."""

    def __init__(self, ports: DataFrame, radius_km: float) -> None:
        self._grid = RadiusGrid(radius_km, cell_km=2 * radius_km)
        self._cells = _index_ports_by_cell(
            ports.filter(is_valid_position()), self._grid
        )

    def nearest(self, positions: DataFrame, wanted: Column | None = None) -> DataFrame:
        """Add ``port``, a nullable struct of distance_km, city and country. See :meth:`BoxIndex.nearest`."""
        should_search = (
            is_valid_position() if wanted is None else is_valid_position() & wanted
        )
        with_port = _with_candidate_ports(
            positions, self._cells, self._grid, should_search
        ).withColumn("port", F.get(_nearest_candidates(1, _TIEBREAK_COLUMNS), 0))
        is_within_radius = F.col("port.distance_km") <= self._grid.radius_km
        return with_port.withColumn(
            "port", F.when(is_within_radius, F.col("port"))
        ).drop("_spots", *_AXES)


def find_k_nearest_ports(positions: DataFrame, ports: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` nearest ports for each distinct valid position, with no distance limit.

    If a cell has radius ``r`` and the k-th nearest port to its centre is at distance ``d``, the k nearest ports of
    any point in the cell lie within ``d + 2r`` of the centre. Pruning by this bound from coarse cells to fine ones,
    for occupied cells only, leaves each cell with a short candidate list that misses no match.
    """
    finest_degrees = _COARSEST_DEGREES / (1 << (_SPLIT_BITS * (_LEVELS - 1)))
    with_cell = positions.filter(is_valid_position()).select(
        "latitude",
        "longitude",
        F.least(
            F.floor((F.col("latitude") + 90) / finest_degrees),
            F.lit(round(180 / finest_degrees) - 1),
        ).alias(CELL_KEYS[0]),
        F.least(
            F.floor((F.col("longitude") + 180) / finest_degrees),
            F.lit(round(360 / finest_degrees) - 1),
        ).alias(CELL_KEYS[1]),
    )
    occupied_cells = materialize(with_cell.select(*CELL_KEYS).distinct())
    distinct_ports = (
        ports.filter(is_valid_position())
        .select("city", "country", "latitude", "longitude")
        .distinct()
    )
    with_candidates = _build_candidate_lookup(
        occupied_cells, _with_unit_vector(distinct_ports), k
    ).join(_with_unit_vector(with_cell.distinct()), "inner")
    ranked = with_candidates.select(
        "latitude",
        "longitude",
        F.posexplode(
            _nearest_candidates(k, (*_TIEBREAK_COLUMNS, "latitude", "longitude"))
        ),
    )
    return ranked.select(
        "latitude",
        "longitude",
        (F.col("pos") + 1).alias("port_rank"),
        "col.city",
        "col.country",
        "col.distance_km",
    )


def _build_candidate_lookup(
    occupied_cells: DataFrame, ports: DataFrame, k: int
) -> LookupTable:
    y, x = map(F.col, CELL_KEYS)
    parent_keys = ["_parent_y", "_parent_x"]
    candidates = ports.select(F.struct(*ports.columns).alias("_port"))
    for name, span in zip(CELL_KEYS, (180, 360)):
        candidates = candidates.withColumn(
            name, F.explode(F.sequence(F.lit(0), F.lit(span // _COARSEST_DEGREES - 1)))
        )

    for level in range(1, _LEVELS):
        degrees = _COARSEST_DEGREES / (1 << (_SPLIT_BITS * level))
        shift_bits = _SPLIT_BITS * (_LEVELS - 1 - level)
        cells = occupied_cells.select(
            *(F.shiftright(name, shift_bits).alias(name) for name in CELL_KEYS)
        ).distinct()
        cells = cells.withColumns(
            {
                parent_key: F.shiftright(name, _SPLIT_BITS)
                for parent_key, name in zip(parent_keys, CELL_KEYS)
            }
        )
        latitude = (y + 0.5) * degrees - 90
        longitude = (x + 0.5) * degrees - 180
        # Upper bound: a path along the centre's parallel and then a meridian is never shorter than the great circle.
        cell_radius = KM_PER_DEGREE * degrees / 2 * (1 + F.cos(F.radians(latitude)))
        distance_window = Window.partitionBy(*CELL_KEYS).orderBy("_km")
        kth_km = F.nth_value("_km", k).over(
            distance_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        candidates = (
            candidates.withColumnsRenamed(dict(zip(CELL_KEYS, parent_keys)))
            .join(cells, parent_keys)
            .withColumn(
                "_km",
                great_circle_km(
                    latitude, longitude, "_port.latitude", "_port.longitude"
                ),
            )
            .withColumn("_kth_km", kth_km)
            .filter(
                F.col("_kth_km").isNull()
                | (F.col("_km") <= F.col("_kth_km") + 2 * cell_radius)
            )
            .select(*CELL_KEYS, "_port")
        )
    return LookupTable(
        candidates.groupBy(*CELL_KEYS).agg(F.collect_list("_port").alias("_spots")),
        CELL_KEYS,
    )


def _is_finite() -> Column:
    return (F.abs("latitude") < _MAX_FINITE_DEGREES) & (
        F.abs("longitude") < _MAX_FINITE_DEGREES
    )


def _index_ports_by_cell(ports: DataFrame, grid: BoxGrid | RadiusGrid) -> LookupTable:
    """Index candidate port locations by cell. Co-located ports always tie, so only the smallest (city, country) is kept."""
    locations = ports.groupBy("latitude", "longitude").agg(
        F.min(F.struct("city", "country")).alias("name"),
        F.count("*").cast("int").alias("n_ports"),
    )
    candidate = F.struct(
        "latitude", "longitude", "name.city", "name.country", "n_ports", *_AXES
    )
    port_cells = grid.cover(
        _with_unit_vector(locations), F.col("latitude"), F.col("longitude")
    )
    return LookupTable(
        port_cells.groupBy(*CELL_KEYS).agg(F.collect_list(candidate).alias("_spots")),
        CELL_KEYS,
    )


def _with_candidate_ports(
    positions: DataFrame,
    cell_lookup: LookupTable,
    grid: BoxGrid | RadiusGrid,
    should_search: Column,
) -> DataFrame:
    with_cell = grid.locate(
        positions,
        F.when(should_search, F.col("latitude")),
        F.when(should_search, F.col("longitude")),
    )
    return cell_lookup.join(_with_unit_vector(with_cell)).drop(*CELL_KEYS)


def _with_unit_vector(df: DataFrame) -> DataFrame:
    # Use a generator (F.inline) so Spark does not re-evaluate the trigonometry for every candidate.
    vector = F.struct(
        *(
            value.alias(axis)
            for axis, value in zip(_AXES, unit_vector("latitude", "longitude"))
        )
    )
    return df.select("*", F.inline(F.array(vector)))


def _nearest_candidates(
    k: int,
    tiebreak_columns: tuple[str, ...],
    predicate: Callable[[Column], Column] | None = None,
) -> Column:
    """Return a row's ``k`` nearest candidates that satisfy ``predicate``, as structs of distance_km and tie-break fields.

    Candidates are prefiltered by dot product, which needs no trigonometry. Exact distances are computed only for the
    top k and those within rounding tolerance of the k-th. Structs sort field by field, nulls first.
    """

    def dot_product(candidate: Column) -> Column:
        x, y, z = (F.col(axis) * candidate[axis] for axis in _AXES)
        return (
            x + y + z if predicate is None else F.when(predicate(candidate), x + y + z)
        )

    def filter_top_candidates(scores: Column) -> Column:
        kth_score = (
            F.array_max(scores)
            if k == 1
            else F.array_min(F.slice(F.sort_array(scores, asc=False), 1, k))
        )
        return bind(
            kth_score - _DOT_PRODUCT_EPSILON,
            lambda threshold: F.filter(
                "_spots", lambda _, index: F.get(scores, index) >= threshold
            ),
        )

    def to_distance_struct(candidate: Column) -> Column:
        distance_km = great_circle_km(
            "latitude", "longitude", candidate["latitude"], candidate["longitude"]
        )
        return F.struct(
            distance_km.alias("distance_km"),
            *(candidate[name].alias(name) for name in tiebreak_columns),
        )

    return F.slice(
        F.sort_array(
            F.transform(
                bind(F.transform("_spots", dot_product), filter_top_candidates),
                to_distance_struct,
            )
        ),
        1,
        k,
    )
