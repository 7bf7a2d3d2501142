"""Traffic by sea area: map tiles, ship counts, speeds and anchorages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import (
    is_valid_position,
    mercator_tile,
    is_within_mercator_bounds,
    plausible_speed,
)
from wakeline.functions.instants import SECONDS_PER_HOUR, period_index, utc_date
from wakeline.functions.status import AT_ANCHOR
from wakeline.operators.graphs import connected_components
from wakeline.operators.timeline import filter_timed_rows
from wakeline.session import materialize

SPEED_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

_CELL_KEYS = ["cell_y", "cell_x"]
# 2^14 registers give a standard error of 0.8%; low-cardinality sketches stay small and nearly exact.
_SKETCH_BITS = 14
_PERCENTILE_ACCURACY = 1000


def traffic_tiles(history: DataFrame, zooms: Sequence[int] = (2, 6, 10)) -> DataFrame:
    """Compute point count, ship count and mean speed per web map tile. Lower zooms are rolled up from the highest."""
    max_zoom = max(zooms)
    tile_keys = ("tile_x", "tile_y")
    speed = plausible_speed()
    per_ship = (
        history.filter(is_within_mercator_bounds())
        .groupBy(*mercator_tile(max_zoom), "imo")
        .agg(
            F.count("*").alias("n"),
            F.sum(speed).alias("speeds"),
            F.count(speed).alias("n_speeds"),
        )
    )
    tiles = (
        F.struct(
            F.lit(zoom).alias("zoom"),
            *(F.shiftright(axis, max_zoom - zoom).alias(axis) for axis in tile_keys),
        )
        for zoom in zooms
    )
    return (
        per_ship.select("imo", "n", "speeds", "n_speeds", F.inline(F.array(*tiles)))
        .groupBy("zoom", "tile_x", "tile_y")
        .agg(
            F.sum("n").alias("n_points"),
            F.count_distinct("imo").alias("n_vessels"),
            F.try_divide(F.sum("speeds"), F.sum("n_speeds")).alias("mean_speed"),
        )
    )


def build_daily_ship_sketches(history: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of the ships per one-degree cell and day."""
    points = filter_timed_rows(history.filter(is_valid_position()))
    # Pre-aggregate with a count, which is much cheaper than sketch aggregation and leaves few rows per ship.
    visits = points.groupBy(
        *_cell_columns(1), utc_date("event_time").alias("day"), "imo"
    ).count()
    return visits.groupBy(*_CELL_KEYS, "day").agg(
        F.sum("count").alias("n_points"),
        F.hll_sketch_agg("imo", _SKETCH_BITS).alias("ships"),
    )


def estimate_distinct_ships(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ships per cell and day, plus a rollup per cell over all days, marked by a null ``day``."""
    overall = sketches.groupBy(*_CELL_KEYS).agg(
        F.sum("n_points").alias("n_points"), F.hll_union_agg("ships").alias("ships")
    )
    return sketches.unionByName(overall, allowMissingColumns=True).select(
        *_CELL_KEYS,
        "day",
        "n_points",
        F.hll_sketch_estimate("ships").alias("approx_vessels"),
    )


def compute_speed_quantiles(history: DataFrame, cell_degrees: int = 5) -> DataFrame:
    """Summarize speed per cell and status, using approximate quantiles with a rank error of at most 0.1%."""
    points = history.filter(is_valid_position() & plausible_speed().isNotNull())
    quantiles = F.percentile_approx(
        "speed", list(SPEED_QUANTILES.values()), _PERCENTILE_ACCURACY
    )
    return points.groupBy(
        *_cell_columns(cell_degrees), F.col("navigational_status").alias("status")
    ).agg(
        F.count("*").alias("n_points"),
        F.min("speed").alias("min_speed"),
        F.max("speed").alias("max_speed"),
        *(quantiles[index].alias(name) for index, name in enumerate(SPEED_QUANTILES)),
    )


def detect_anchorages(
    history: DataFrame, cells_per_degree: int = 128, min_ship_hours: int = 3
) -> DataFrame:
    """Find cells with anchored ships and cluster adjacent cells into areas, including across the antimeridian."""
    width = 360 * cells_per_degree
    half_width = 180 * cells_per_degree

    def encode_cell(y: Column, x: Column) -> Column:
        """Return a cell ID that sorts by (y, x), wrapping x at the antimeridian."""
        return y * width + F.pmod(x + half_width, F.lit(width))

    def decode_cell(id_col: str) -> tuple[Column, Column]:
        return F.floor(F.col(id_col) / width), F.pmod(id_col, F.lit(width)) - half_width

    anchored = filter_timed_rows(
        history.filter(
            is_valid_position() & (F.col("navigational_status") == AT_ANCHOR)
        )
    )
    cell_id = encode_cell(
        F.floor(F.col("latitude") * cells_per_degree),
        F.floor(F.col("longitude") * cells_per_degree),
    )
    visits = materialize(
        anchored.groupBy(cell_id.alias("node"), "imo").agg(
            F.count_distinct(period_index("event_time", SECONDS_PER_HOUR)).alias(
                "hours"
            )
        )
    )
    dense_cells = (
        visits.groupBy("node")
        .agg(F.sum("hours").alias("ship_hours"))
        .filter(F.col("ship_hours") >= min_ship_hours)
    )

    y, x = decode_cell("node")
    # Each cell links to itself and to half of its neighbours; the other half link to it.
    neighbours = F.array(
        *(
            encode_cell(y + dy, x + dx)
            for dy, dx in ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))
        )
    )
    edges = dense_cells.select(
        F.col("node").alias("a"), F.explode(neighbours).alias("b")
    )
    areas = connected_components(
        edges.join(dense_cells.select(F.col("node").alias("b")), "b", "semi")
    )

    area_sizes = (
        areas.join(visits, "node")
        .groupBy("component")
        .agg(
            F.count_distinct("node").alias("area_cells"),
            F.count_distinct("imo").alias("area_vessels"),
        )
    )
    coordinates = zip(
        (*_CELL_KEYS, "area_y", "area_x"),
        (*decode_cell("node"), *decode_cell("component")),
    )
    return (
        dense_cells.join(areas, "node")
        .join(area_sizes, "component")
        .withColumns({name: value.cast("int") for name, value in coordinates})
        .select(
            *_CELL_KEYS, "ship_hours", "area_y", "area_x", "area_cells", "area_vessels"
        )
    )


def _cell_columns(degrees: int) -> list[Column]:
    return [
        F.floor(F.col(axis) / degrees).cast("int").alias(name)
        for name, axis in zip(_CELL_KEYS, ("latitude", "longitude"))
    ]
