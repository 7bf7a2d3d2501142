"""Track thinning: filter out position outliers and simplify tracks for display on a map.

Whether a point is kept depends on which earlier points were kept, which window functions cannot express. Spark
splits the tracks into slices of bounded size, and each slice is processed with NumPy.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.geo import EARTH_RADIUS_KM, KMH_PER_KNOT, MAX_KNOTS
from wakeline.functions.instants import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    utc_date,
)
from wakeline.operators.slicing import SLICE_COL, SlicePlan
from wakeline.operators.timeline import POINT_COLUMNS, Timeline
from wakeline.session import materialize
from wakeline.sources.scratch import materialize_to_scratch

# Displacements up to this distance are treated as measurement error rather than movement.
POSITION_ERROR_KM = 1.0

_SEGMENT_KEYS = ("imo", "_part")


def flag_reachable(timeline: Timeline) -> DataFrame:
    """Flag each track point as ``kept`` if it is reachable from the last kept point. The first is always kept."""
    points = timeline.track()
    slice_plan = timeline.slicing
    if not slice_plan.is_cut:
        return _scan(points, slice_plan, _reachable_mask)
    points = materialize(points)
    anchored = _with_anchors(
        points,
        _resolve_anchors(points.filter(slice_plan.is_heavy), slice_plan),
        slice_plan,
    )
    return (
        _scan(anchored, slice_plan, _reachable_mask)
        .filter(F.col("_is_point"))
        .select("imo", *POINT_COLUMNS, "kept")
    )


def simplify_tracks(timeline: Timeline, tolerance_degrees: float = 0.01) -> DataFrame:
    """Simplify tracks with Douglas-Peucker, splitting them at UTC day boundaries and antimeridian crossings.

    A high-volume ship's track is only split across tasks at points the algorithm would keep anyway, so the result
    does not depend on partitioning.
    """

    def simplify(points: DataFrame, plan: SlicePlan) -> DataFrame:
        flagged = _scan(
            points,
            plan,
            lambda *track: _douglas_peucker_mask(*track, tolerance_degrees),
        )
        return flagged.filter("kept").select("imo", *POINT_COLUMNS)

    slice_plan = timeline.slicing
    if not slice_plan.is_cut:
        return simplify(timeline.track(), slice_plan)
    hops = timeline.narrowed("latitude", "longitude").hops()
    is_same_segment = (utc_date("previous.event_time") == utc_date("event_time")) & (
        F.abs(F.col("longitude") - F.col("previous.longitude")) <= 180
    )
    segment_start = F.when(
        ~is_same_segment.eqNullSafe(True), F.unix_micros("event_time")
    )
    segments = slice_plan.with_last_known(hops, "_part", segment_start).withColumn(
        "_part", F.when(slice_plan.is_heavy, F.col("_part"))
    )
    split_segments = _split_oversized_segments(
        segments.select(*_SEGMENT_KEYS, *POINT_COLUMNS),
        slice_plan.slice_rows,
        tolerance_degrees,
    )
    # Deduplicate the split points shared by adjacent segments.
    return simplify(
        split_segments, SlicePlan(_SEGMENT_KEYS, slice_plan.order)
    ).distinct()


def haversine_km_np(lat1, lon1, lat2, lon2):
    """Compute the haversine distance in kilometers on NumPy arrays."""
    sin_half_dlat = np.sin(np.radians(lat2 - lat1) / 2)
    sin_half_dlon = np.sin(np.radians(lon2 - lon1) / 2)
    haversine = (
        sin_half_dlat**2
        + np.cos(np.radians(lat1)) * np.cos(np.radians(lat2)) * sin_half_dlon**2
    )
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def max_travel_km(elapsed_micros):
    """Return the maximum plausible distance for an elapsed time, including position error. Accepts NumPy arrays."""
    return POSITION_ERROR_KM + MAX_KNOTS * KMH_PER_KNOT * elapsed_micros / (
        SECONDS_PER_HOUR * MICROS_PER_SECOND
    )


def apply_per_slice(
    points: DataFrame,
    slice_plan: SlicePlan,
    name: str,
    data_type: str,
    func: Callable[[pa.Table], pa.Array],
) -> DataFrame:
    """Add a column by applying ``func`` to each slice's sorted points, with event times in epoch microseconds."""

    def process_slice(table: pa.Table) -> pa.Table:
        table = table.sort_by([(column, "ascending") for column in POINT_COLUMNS])
        return table.append_column(name, func(table))

    points_in_micros = points.withColumn("event_time", F.unix_micros("event_time"))
    result = points_in_micros.groupBy(*slice_plan.group).applyInArrow(
        process_slice, points_in_micros.schema.toNullable().add(name, data_type)
    )
    return result.withColumn("event_time", F.timestamp_micros("event_time"))


def to_track_arrays(points: pa.Table) -> list[np.ndarray]:
    """Return event time, latitude and longitude as NumPy arrays."""
    return [points[column].to_numpy() for column in POINT_COLUMNS]


def _scan(
    points: DataFrame, slice_plan: SlicePlan, mask_func: Callable[..., np.ndarray]
) -> DataFrame:
    return apply_per_slice(
        points,
        slice_plan,
        "kept",
        "boolean",
        lambda table: pa.array(mask_func(*to_track_arrays(table))),
    )


def _with_anchors(
    points: DataFrame, slices: DataFrame, slice_plan: SlicePlan
) -> DataFrame:
    """Add an anchor row to each slice: the last kept point before that slice."""
    anchors = slices.filter(F.col("anchor").isNotNull()).select(
        *slice_plan.group, "anchor.*", F.lit(False).alias("_is_point")
    )
    return points.withColumn("_is_point", F.lit(True)).unionByName(anchors)


def _resolve_anchors(points: DataFrame, slice_plan: SlicePlan) -> DataFrame:
    """Find each slice's anchor by fixed-point iteration instead of scanning the slices sequentially.

    All slices are scanned in parallel, assuming the last point of each is kept. Slices whose anchor changes are
    rescanned. Each iteration resolves at least one more slice per ship; the first usually resolves them all.
    """
    point = F.struct(*POINT_COLUMNS)
    group_columns = slice_plan.group
    preceding_window = (
        Window.partitionBy("imo")
        .orderBy(SLICE_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slices = points.groupBy(*group_columns).agg(F.max(point).alias("last_kept"))
    slices = slices.withColumns({"anchor": F.col("last_kept"), "stale": F.lit(True)})
    while True:
        anchor = F.last("last_kept", ignorenulls=True).over(preceding_window)
        is_stale = F.col("stale") | ~F.col("anchor").eqNullSafe(anchor)
        # Cheap to materialize: one row per slice is comparable in size to Spark's own task list.
        slices = materialize(slices.withColumns({"anchor": anchor, "stale": is_stale}))
        stale_slices = slices.filter("stale")
        if stale_slices.isEmpty():
            return slices
        flagged = _scan(
            _with_anchors(
                points.join(F.broadcast(stale_slices), group_columns, "semi"),
                stale_slices,
                slice_plan,
            ),
            slice_plan,
            _reachable_mask,
        )
        updated_slices = flagged.groupBy(*group_columns).agg(
            F.max(F.when(F.col("kept") & F.col("_is_point"), point)).alias("last_kept"),
            F.max(F.when(~F.col("_is_point"), point)).alias("anchor"),
            F.lit(False).alias("stale"),
        )
        slices = slices.filter(~F.col("stale")).unionByName(updated_slices)


def _split_oversized_segments(
    points: DataFrame, max_rows: int, tolerance: float
) -> DataFrame:
    """Run the first Douglas-Peucker iterations as Spark aggregations on segments too large for one task.

    A segment is identified by the timestamp of its first point. It is split at the point farthest from its chord,
    or reduced to its endpoints if all points are within the tolerance.
    """
    point = F.struct(*POINT_COLUMNS)
    time = F.unix_micros("event_time")
    bounded_segments = []
    while True:
        points = materialize_to_scratch(points)
        segment_stats = (
            points.filter(F.col("_part").isNotNull())
            .groupBy(*_SEGMENT_KEYS)
            .agg(
                F.min(point).alias("start"),
                F.max(point).alias("end"),
                F.count("*").alias("n_points"),
            )
        )
        oversized = materialize_to_scratch(
            segment_stats.filter(F.col("n_points") > max(max_rows, 2))
        )
        bounded_segments.append(points.join(oversized, list(_SEGMENT_KEYS), "anti"))
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, bounded_segments)

        x0, y0, x1, y1 = (
            F.col(f"{end}.{axis}")
            for end in ("start", "end")
            for axis in ("longitude", "latitude")
        )
        offsets = F.col("longitude") - x0, F.col("latitude") - y0, x1 - x0, y1 - y0
        error = _squared_error(
            *offsets,
            lambda a, b: F.least(a, F.lit(b)),
            lambda a, b: F.greatest(a, F.lit(b)),
        )
        candidates = points.join(oversized, list(_SEGMENT_KEYS))
        split_priority = F.struct(error.alias("error"), (-time).alias("earliness"))
        split_points = candidates.groupBy(*_SEGMENT_KEYS).agg(
            F.max(split_priority).alias("worst")
        )
        split_time = -F.col("worst.earliness")
        child_ids = F.array(
            F.when(time <= split_time, F.col("_part")),
            F.when(time >= split_time, split_time),
        )
        is_endpoint = (point == F.col("start")) | (point == F.col("end"))
        segment_ids = F.when(
            F.col("worst.error") > tolerance * tolerance, child_ids
        ).when(is_endpoint, F.array("_part"))
        points = candidates.join(
            materialize_to_scratch(split_points), list(_SEGMENT_KEYS)
        ).select(
            "imo",
            F.explode(F.array_compact(segment_ids)).alias("_part"),
            *POINT_COLUMNS,
        )


def _squared_error(x, y, chord_x, chord_y, minimum: Callable, maximum: Callable):
    """Return the squared distance of (x, y) to a chord from the origin. Bit-identical for arrays and columns."""
    projection = (x * chord_x + y * chord_y) / maximum(
        chord_x * chord_x + chord_y * chord_y, 1e-300
    )
    projection = minimum(maximum(projection, 0.0), 1.0)
    dx = x - projection * chord_x
    dy = y - projection * chord_y
    return dx * dx + dy * dy


def _reachable_mask(time: np.ndarray, lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    def is_reachable(start, end):
        return haversine_km_np(
            lat[start], lon[start], lat[end], lon[end]
        ) <= max_travel_km(time[end] - time[start])

    keep_mask = np.ones(len(time), bool)
    cursor = 0
    # Points are kept while each is reachable from its predecessor, so only search ahead after an implausible jump.
    for last_valid in np.flatnonzero(~is_reachable(np.s_[:-1], np.s_[1:])):
        if last_valid < cursor:
            continue
        cursor, lookahead = last_valid + 1, 8
        while cursor < len(time):
            reachable = is_reachable(last_valid, np.s_[cursor : cursor + lookahead])
            if reachable.any():
                cursor += reachable.argmax()
                break
            cursor = cursor + lookahead
            lookahead = 2 * lookahead
        keep_mask[last_valid + 1 : cursor] = False
    return keep_mask


def _douglas_peucker_mask(
    time: np.ndarray, lat: np.ndarray, lon: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return the Douglas-Peucker keep mask, vectorized over all segments with one recursion level per iteration."""
    breaks = (np.diff(time // (SECONDS_PER_DAY * MICROS_PER_SECOND)) != 0) | (
        np.abs(np.diff(lon)) > 180
    )
    keep_mask = np.r_[True, breaks] | np.r_[breaks, True]
    candidates = np.flatnonzero(~keep_mask)
    while len(candidates):
        vertices = np.flatnonzero(keep_mask)
        segment = np.searchsorted(vertices, candidates)
        start, end = vertices[segment - 1], vertices[segment]
        offsets = (
            axis[indices] - axis[start]
            for indices in (candidates, end)
            for axis in (lon, lat)
        )
        error = _squared_error(*offsets, np.minimum, np.maximum)
        max_error = np.zeros(len(vertices))
        np.maximum.at(max_error, segment, error)
        needs_split = max_error[segment] > tolerance * tolerance
        farthest = np.flatnonzero(needs_split & (error == max_error[segment]))
        keep_mask[
            candidates[farthest[np.unique(segment[farthest], return_index=True)[1]]]
        ] = True
        candidates = candidates[needs_split & ~keep_mask[candidates]]
    return keep_mask
