"""Predict a moving vessel's position several hours ahead."""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from wakeline.functions.columns import evaluate_once
from wakeline.functions.geo import (
    EARTH_RADIUS_KM,
    KMH_PER_KNOT,
    to_track_offsets,
    is_valid_position,
    distance_km,
    plausible_speed,
    from_track_offsets,
    unit_vector,
    wrap_longitude,
)
from wakeline.functions.instants import (
    SECONDS_PER_HOUR,
    hours_between,
    parse_iso_timestamp,
    add_seconds,
)
from wakeline.operators.grid import CELL_KEYS, RadiusGrid
from wakeline.operators.lookup import LookupTable
from wakeline.operators.slicing import SLICE_COL
from wakeline.operators.timeline import POINT_COLUMNS, Timeline
from wakeline.session import MIN_SLICE_ROWS

MOVING_KNOTS, RESTING_KNOTS = 3, 1
# Prediction errors are capped at this distance, as anything beyond it is equally wrong.
MAX_ERROR_KM = 100

# The time to the reported ETA is binned in eighths of the forecast horizon and capped at twice the horizon.
_ETA_STEPS, _FAR_ETA = 8, 2
_NO_ETA = -99
# Stop locations are aggregated into grid cells of this size, which bounds their total number.
_PLACE_DEGREES = 0.05
# Stops are searched for around the midpoint of a vessel's projected path.
_SEARCH_GRID = RadiusGrid(radius_km=200, cell_km=100)
# Cross-track tolerance is this many km plus this share of the distance. Stops must be within twice the tolerance.
_LEEWAY_KM = 5
_LEEWAY_SHARE = 0.1
_MOST_LEEWAYS = 2
# A search node is not split further if it has at most this many stops, or this many (projection, stop) pairs.
_FEW_PLACES, _FEW_PAIRS = 8, 4096
# Pads each bounding sphere by a millimetre, so that rounding errors never exclude a stop.
_EPSILON_KM = 1e-6

_BEST_STOP_SCHEMA = "struct<leeways: double, km: double, at: struct<latitude: double, longitude: double>>"
_BLOCK_KEYS = [*CELL_KEYS, "_block"]
_FIT_COLUMNS = ["eta_fit", "course_fit"]
_AXES = ("x", "y", "z")


def build_position_examples(
    timeline: Timeline, min_hours: float = 6, max_hours: float = 12
) -> DataFrame:
    """Label moving vessels' points with the ``target_time`` and ``actual`` position of the first point in the horizon."""
    points = timeline.per_instant(
        is_valid_position(), "latitude", "longitude", "speed", "course", "eta"
    )
    course = F.col("course")
    moving = points.where(
        plausible_speed(at_least=MOVING_KNOTS).isNotNull()
        & (course >= 0)
        & (course < 360)
    )
    earliest_target = add_seconds("event_time", min_hours * SECONDS_PER_HOUR)
    probes = moving.withColumns(
        {"seen_at": F.col("event_time"), "event_time": earliest_target}
    )
    matched = timeline.slicing.as_of(
        probes,
        points.withColumn("actual", F.struct(*POINT_COLUMNS)),
        "actual",
        forward=True,
    )
    examples = matched.withColumns(
        {"event_time": F.col("seen_at"), "target_time": F.col("actual.event_time")}
    )
    return examples.where(hours_between("event_time", "target_time") <= max_hours).drop(
        "seen_at", SLICE_COL
    )


@dataclass(frozen=True)
class PositionModel:
    """Dead reckoning model that accounts for where and when vessels stop.

    Constant course and speed is accurate at sea, but not for a vessel that arrives within the horizon. The model has two
    candidates: a point on the current course at the typical distance for that ETA, and the reachable known stop that
    deviates least from the course. The stop is chosen under the conditions in which it had the lower training error.
    """

    # Locations where vessels have stopped, and when each was first observed.
    places: DataFrame
    # Median fraction of the projected distance that vessels actually covered, per ETA bin.
    progress: DataFrame
    # Combinations of ETA fit and course fit for which the stop is chosen.
    arrivals: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame, points: DataFrame) -> PositionModel:
        """Fit the model on labeled examples and the timestamped points of the same period."""
        stops = _find_stop_locations(points)
        projections = _with_projected_distance(examples)
        fraction = to_track_offsets(
            _start_position(), F.radians("course"), F.col("actual")
        )["along"] / F.col("run_km")
        # Rounding to two decimals bounds the histogram size, regardless of the number of examples.
        histogram = projections.groupBy(
            "eta_step",
            F.round(F.least(F.greatest(fraction, F.lit(0)), F.lit(2)), 2).alias(
                "share"
            ),
        )
        median = F.percentile("share", 0.5, F.col("count")).alias("share")
        progress = LookupTable(
            histogram.count().groupBy("eta_step").agg(median), ["eta_step"]
        )

        def capped_error_km(candidate_col: str) -> Column:
            return F.least(
                distance_km(candidate_col, "actual"), F.lit(MAX_ERROR_KM)
            ).cast("decimal(9, 3)")

        candidates = _with_candidate_positions(
            projections.drop("imo", "eta", "target_time"), stops, progress
        )
        candidates = candidates.where(F.col("place").isNotNull())
        gains = candidates.groupBy(*_FIT_COLUMNS).agg(
            F.sum(capped_error_km("on_course") - capped_error_km("place")).alias(
                "gain_km"
            )
        )
        return cls(stops, progress.table, gains.where("gain_km > 0"))

    def save(self, path: str) -> None:
        for table in fields(self):
            getattr(self, table.name).write.parquet(f"{path}/{table.name}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PositionModel:
        return cls(
            *(spark.read.parquet(f"{path}/{table.name}") for table in fields(cls))
        )

    def predict(self, points: DataFrame) -> DataFrame:
        """Add ``predicted_latitude`` and ``predicted_longitude`` to points of moving vessels with a ``target_time``."""
        candidates = _with_candidate_positions(
            _with_projected_distance(points),
            self.places,
            LookupTable(self.progress, ["eta_step"]),
        )
        prediction = F.when(F.col("gain_km").isNull(), F.col("on_course")).otherwise(
            F.col("place")
        )
        return (
            LookupTable(self.arrivals, _FIT_COLUMNS)
            .join(candidates)
            .select(
                *points.columns,
                prediction["latitude"].alias("predicted_latitude"),
                wrap_longitude(prediction["longitude"]).alias("predicted_longitude"),
            )
        )


def _start_position() -> Column:
    return F.struct("latitude", "longitude")


def _find_stop_locations(points: DataFrame) -> DataFrame:
    axes = ("latitude", "longitude")
    # Average decimals rather than doubles, so that the result does not depend on row order.
    centroid = (
        F.avg(F.col(axis).cast("decimal(9, 6)")).cast("double").alias(axis)
        for axis in axes
    )
    cells = points.where(
        is_valid_position() & (plausible_speed() < RESTING_KNOTS)
    ).groupBy(*(F.floor(F.col(axis) / _PLACE_DEGREES) for axis in axes))
    # Drop cells with a single point, which may be a bad reading.
    stops = cells.agg(
        *centroid, F.min("event_time").alias("since"), F.count("*").alias("n_points")
    ).where("n_points > 1")
    return stops.select(*axes, "since")


def _with_projected_distance(points: DataFrame) -> DataFrame:
    horizon_hours = hours_between("event_time", "target_time")
    eta_hours = F.col("eta_hours")
    eta_step = F.when(
        eta_hours >= -horizon_hours,
        F.floor(
            F.least(F.try_divide(eta_hours, horizon_hours), F.lit(_FAR_ETA))
            * _ETA_STEPS
        ),
    )
    return points.withColumn(
        "eta_hours",
        evaluate_once(hours_between("event_time", parse_iso_timestamp("eta"))),
    ).withColumns(
        {
            "run_km": F.col("speed") * KMH_PER_KNOT * horizon_hours,
            "eta_step": eta_step.otherwise(_NO_ETA),
        }
    )


def _project_position(along: Column, across: Column | float = 0) -> Column:
    return from_track_offsets(
        _start_position(), F.radians("course"), along, F.lit(across)
    )


def _with_candidate_positions(
    projections: DataFrame, stops: DataFrame, progress: LookupTable
) -> DataFrame:
    """Add the candidates ``on_course`` and ``place`` (the best stop, or null), and the stop's course and ETA fit."""
    candidates = progress.join(_with_best_stop(projections, stops))
    eta_error_hours = F.abs(
        F.col("eta_hours") - F.col("best.km") / (F.col("speed") * KMH_PER_KNOT)
    )
    return candidates.withColumn(
        "on_course",
        evaluate_once(
            _project_position(F.col("run_km") * F.coalesce("share", F.lit(1)))
        ),
    ).withColumns(
        {
            "place": F.col("best.at"),
            "course_fit": F.floor(2 * F.col("best.leeways")),
            "eta_fit": F.when(F.col("eta_step") == _NO_ETA, _NO_ETA).otherwise(
                F.least(F.floor(F.log2(1 + eta_error_hours)), F.lit(4))
            ),
        }
    )


def _with_best_stop(projections: DataFrame, stops: DataFrame) -> DataFrame:
    """Add each projection's ``best`` stop, or null, by cogrouping bounded blocks of each grid cell with nearby stops.

    The number of stops grows with history, so they are replicated once per block rather than joined to every row.
    """

    def to_unit_vector(point: Column) -> Column:
        components = zip(_AXES, unit_vector(point["latitude"], point["longitude"]))
        return F.struct(*(value.alias(axis) for axis, value in components))

    located = projections.withColumn(
        "middle", evaluate_once(_project_position(F.col("run_km") / 2))
    )
    # A projection with a null midpoint matches no stop, so it can go in any cell.
    located = (
        _SEARCH_GRID.locate(
            located, F.col("middle.latitude"), F.col("middle.longitude")
        )
        .drop("middle")
        .fillna(0, CELL_KEYS)
    )
    n_blocks = F.ceil(F.count("*") / MIN_SLICE_ROWS.get(projections.sparkSession))
    block_counts = LookupTable(
        located.groupBy(*CELL_KEYS).agg(n_blocks.alias("_blocks")), CELL_KEYS
    )

    # Dot products with the points 90 degrees ahead and abeam give a stop's track offsets without more trigonometry.
    quarter_circle_km = F.radians(F.lit(90)) * EARTH_RADIUS_KM
    salted = (
        block_counts.join(located)
        .withColumn("_block", F.pmod(F.xxhash64(*POINT_COLUMNS), "_blocks"))
        .drop("_blocks")
    )
    for name, point in {
        "forward": _project_position(quarter_circle_km),
        "abeam": _project_position(F.lit(0), quarter_circle_km),
    }.items():
        salted = salted.withColumn(name, evaluate_once(point)).withColumn(
            name, to_unit_vector(F.col(name))
        )

    stop_vectors = stops.dropna().select(
        _start_position().alias("at"),
        "since",
        to_unit_vector(_start_position()).alias("vector"),
    )
    stops_by_cell = block_counts.join(
        _SEARCH_GRID.cover(stop_vectors, F.col("at.latitude"), F.col("at.longitude")),
        "inner",
        skewed=False,
    )
    replicated_stops = stops_by_cell.withColumn(
        "_block", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    ).drop("_blocks")

    schema = projections.withColumn(
        "best", F.lit(None).cast(_BEST_STOP_SCHEMA)
    ).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def append_best_stop(block: pa.Table, nearby_stops: pa.Table) -> pa.Table:
        return (
            block.append_column("best", _find_best_stops(block, nearby_stops))
            .select(arrow_schema.names)
            .cast(arrow_schema)
        )

    return (
        salted.groupBy(*_BLOCK_KEYS)
        .cogroup(replicated_stops.groupBy(*_BLOCK_KEYS))
        .applyInArrow(append_best_stop, schema)
    )


def _find_best_stops(projections: pa.Table, stops: pa.Table) -> pa.Array:
    """Return the stop with the lowest deviation (cross-track distance divided by tolerance) for each projection.

    Ties go to the nearest stop, then the lowest ``at``. A branch-and-bound search bisects the stops and prunes nodes
    that cannot match a projection's current best, so the result is exact although few off-course stops are evaluated.
    """

    def struct_to_numpy(column: pa.ChunkedArray) -> np.ndarray:
        return np.array([axis.to_numpy() for axis in column.flatten()])

    stops = stops.take(np.lexsort(struct_to_numpy(stops["at"])[::-1]))
    stop_vectors = struct_to_numpy(stops["vector"])
    forward = struct_to_numpy(projections["forward"])
    abeam = struct_to_numpy(projections["abeam"])
    first_seen, event_time = (
        time.cast(pa.int64()).fill_null(0).to_numpy()
        for time in (stops["since"], projections["event_time"])
    )
    run_km = projections["run_km"].to_numpy()
    best_deviation = np.full(len(projections), float(_MOST_LEEWAYS))
    best_km = np.zeros(len(projections))
    best_stop = np.full(len(projections), -1)

    stack = [(np.arange(len(projections)), np.arange(len(stops)))] if len(stops) else []
    while stack:
        row_idx, stop_idx = stack.pop()
        node_vectors = stop_vectors[:, stop_idx]
        if len(stop_idx) > _FEW_PLACES and len(row_idx) * len(stop_idx) > _FEW_PAIRS:
            directions = forward[:, row_idx], abeam[:, row_idx]
            for child_idx in np.array_split(
                stop_idx[
                    np.argsort(node_vectors[np.ptp(node_vectors, axis=1).argmax()])
                ],
                2,
            ):
                may_improve = (
                    _deviation_lower_bound(
                        stop_vectors[:, child_idx], *directions, run_km[row_idx]
                    )
                    <= best_deviation[row_idx]
                )
                stack.append((row_idx[may_improve], np.sort(child_idx)))
        elif len(row_idx):
            along, across = (
                _km_towards(direction[:, row_idx], node_vectors)
                for direction in (forward, abeam)
            )
            deviation = np.abs(across) / (_LEEWAY_KM + _LEEWAY_SHARE * np.abs(along))
            # Avoid target leakage in training: ignore stops not yet observed at the time of the prediction.
            is_known = first_seen[stop_idx, None] < event_time[row_idx]
            deviation[
                ~(
                    (along >= 0)
                    & (along <= run_km[row_idx])
                    & (deviation < _MOST_LEEWAYS)
                    & is_known
                )
            ] = np.inf
            min_deviation = deviation.min(0)
            along[deviation > min_deviation] = np.inf
            nearest_km = along.min(0)
            nearest_stop = stop_idx[along.argmin(0)]
            wins_tie = (nearest_km < best_km[row_idx]) | (
                nearest_km == best_km[row_idx]
            ) & (nearest_stop < best_stop[row_idx])
            is_better = (min_deviation < best_deviation[row_idx]) | (
                min_deviation == best_deviation[row_idx]
            ) & wins_tie
            (
                best_deviation[row_idx[is_better]],
                best_km[row_idx[is_better]],
                best_stop[row_idx[is_better]],
            ) = (
                min_deviation[is_better],
                nearest_km[is_better],
                nearest_stop[is_better],
            )

    best_position = (
        stops["at"].take(pa.array(best_stop, mask=best_stop < 0)).combine_chunks()
    )
    return pa.StructArray.from_arrays(
        [best_deviation, best_km, best_position],
        ["leeways", "km", "at"],
        mask=pa.array(best_stop < 0),
    )


def _deviation_lower_bound(
    spots: np.ndarray, forward: np.ndarray, abeam: np.ndarray, run_km: np.ndarray
) -> np.ndarray:
    """Return a lower bound per projection on the deviation of any reachable stop, using the stops' bounding sphere."""
    centre = spots.mean(1, keepdims=True)
    radius = (
        EARTH_RADIUS_KM * np.linalg.norm(spots - centre, axis=0).max() + _EPSILON_KM
    )
    along = _km_towards(forward, centre)[0]
    across = _km_towards(abeam, centre)[0]
    lower_bound = (np.abs(across) - radius) / (
        _LEEWAY_KM + _LEEWAY_SHARE * (np.abs(along) + radius)
    )
    return np.where(
        (along >= -radius) & (along <= run_km + radius), lower_bound, np.inf
    )


def _km_towards(directions: np.ndarray, spots: np.ndarray) -> np.ndarray:
    """Return dot products in km, shaped (spots, directions). Avoids matmul, whose rounding depends on matrix size."""
    return EARTH_RADIUS_KM * sum(
        coords[:, None] * direction for coords, direction in zip(spots, directions)
    )
