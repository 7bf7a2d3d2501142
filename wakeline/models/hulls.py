"""Separate the tracks of different vessels that report the same IMO number at the same time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.columns import null_if_empty
from wakeline.functions.geo import is_valid_position, distance_km
from wakeline.functions.instants import SECONDS_PER_HOUR, MICROS_PER_SECOND
from wakeline.operators.lookup import LookupTable
from wakeline.operators.slicing import SLICE_COL
from wakeline.operators.thinning import haversine_km_np, max_travel_km
from wakeline.operators.timeline import POINT_COLUMNS, Timeline
from wakeline.session import materialize

# A track stays open for this long. After a longer gap almost any position is reachable, so a match means little.
_MAX_GAP_MICROS = 24 * SECONDS_PER_HOUR * MICROS_PER_SECOND
# A track is noise unless it has this many points and this share of its IMO number's points over the same period.
_MIN_POINTS = 6
_MIN_SHARE = 0.05
# Distance penalty when choosing among reachable tracks, applied once for too few points and once for a name mismatch.
_DOUBT_KM = 500

# Column layout of the track assignment arrays. The vessel name is stored as its checksum, or -1 if unknown.
_ENDPOINT_FIELDS = ("time", "latitude", "longitude", "name")
_TIME, _LATITUDE, _LONGITUDE, _NAME, _LENGTH, _NUMBER = range(6)


def split_hulls(timeline: Timeline) -> DataFrame:
    """Return each distinct position with its ``hull_no`` (from 1, in order of appearance) and its IMO's ``n_hulls``.

    Consecutive, consistent points are grouped into segments, which keeps the number of assignments small at any
    reporting rate. Segments are then assigned to physically plausible tracks, and valid tracks to hulls. Outliers that
    fit no valid track, such as position jumps and (0, 0), get a null ``hull_no``. Only tracks that overlap in time
    indicate a second hull: an IMO number whose position jumps once and continues from there has a single hull.
    """
    points = materialize(_split_into_segments(timeline))
    point_segments = points.dropna(subset="piece").selectExpr(
        "imo", "piece", "end AS first", "end AS last", "1 AS n_points"
    )
    segments = materialize(
        _assign_segments_to_tracks(
            _merge_segments(point_segments, "piece"),
            "strand",
            _km_if_reachable,
            _MAX_GAP_MICROS,
        )
    )

    tracks = _merge_segments(segments, "strand")
    n_points = F.col("n_points")
    points_in_span = F.col("last.point_no") - F.col("first.point_no") + 1
    is_valid_track = (n_points >= _MIN_POINTS) & (
        n_points >= _MIN_SHARE * points_in_span
    )
    length_rank = F.row_number().over(
        Window.partitionBy("imo").orderBy(n_points.desc(), "strand")
    )
    longest = tracks.withColumn("place", length_rank).filter("place = 1").drop("place")
    valid_tracks = tracks.filter(is_valid_track).unionByName(
        longest.filter(~is_valid_track)
    )
    assigned_tracks = _assign_segments_to_tracks(
        valid_tracks, "hull_no", _km_if_later, np.inf
    )
    hull_by_track = LookupTable(
        assigned_tracks.select("imo", "strand", "hull_no"), ["imo", "strand"]
    )

    hull_by_segment = LookupTable(
        hull_by_track.join(segments, "inner").select("imo", "piece", "hull_no"),
        ["imo", "piece"],
    )
    hull_counts = LookupTable(
        hull_by_track.table.groupBy("imo").agg(F.max("hull_no").alias("n_hulls")),
        ["imo"],
    )
    labeled_points = hull_counts.join(hull_by_segment.join(points))
    return labeled_points.select(
        "imo",
        *POINT_COLUMNS,
        "vessel_name",
        "hull_no",
        F.coalesce("n_hulls", F.lit(0)).alias("n_hulls"),
    )


def _split_into_segments(timeline: Timeline) -> DataFrame:
    """Deduplicate points and add an endpoint struct (``end``) and a segment ID (``piece``), both null at (0, 0)."""
    timeline = timeline.narrowed("latitude", "longitude", "vessel_name")
    slicing = timeline.slicing
    tiebreakers = POINT_COLUMNS[1:]
    positions = timeline.rows.filter(is_valid_position()).select(
        "imo", *POINT_COLUMNS, null_if_empty("vessel_name").alias("vessel_name")
    )
    points = (
        slicing.gather(positions)
        .groupBy(*slicing.group, *POINT_COLUMNS)
        .agg(F.max("vessel_name").alias("vessel_name"))
    )

    name_checksum = F.coalesce(F.crc32(F.col("vessel_name").cast("binary")), F.lit(-1))
    endpoint = F.struct(
        "point_no",
        F.unix_micros("event_time").alias("time"),
        "latitude",
        "longitude",
        name_checksum.alias("name"),
    )
    is_nonzero = (F.col("latitude") != 0) | (F.col("longitude") != 0)
    points = slicing.with_row_number(points, "point_no", tiebreakers).withColumn(
        "end", F.when(is_nonzero, endpoint)
    )
    points = slicing.with_previous(points, "before", F.struct("end"), tiebreakers)

    previous = F.col("before.end")
    endpoint = F.col("end")
    gap_micros = endpoint["time"] - previous["time"]
    is_reachable = (gap_micros <= _MAX_GAP_MICROS) & (
        distance_km(previous, endpoint) <= max_travel_km(gap_micros)
    )
    segment_start = F.when(
        ~(is_reachable & (previous["name"] == endpoint["name"])).eqNullSafe(True),
        F.col("point_no"),
    )
    points = slicing.with_last_known(points, "piece", segment_start, tiebreakers)
    return points.withColumn("piece", F.when(is_nonzero, F.col("piece"))).drop(
        "before", "point_no", SLICE_COL
    )


def _merge_segments(segments: DataFrame, group_col: str) -> DataFrame:
    return segments.groupBy("imo", group_col).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("n_points").alias("n_points"),
    )


def _assign_segments_to_tracks(
    segments: DataFrame, output_col: str, distance_fn: Callable, max_gap_micros: float
) -> DataFrame:
    """Assign each IMO's segments, in time order, to the lowest-cost open track or to a new one, numbered from 1.

    Segments are streamed in batches. The open tracks carry over as the only state, so batching does not affect results.
    """

    def assign_tracks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_imo = open_tracks = None
        for batch in batches:
            track_ids = []
            endpoints = (
                np.column_stack([batch[end].field(field) for field in _ENDPOINT_FIELDS])
                for end in ("first", "last")
            )
            for imo, n_points, first, last in zip(
                batch["imo"].to_pylist(), batch["n_points"].to_pylist(), *endpoints
            ):
                if imo != current_imo:
                    current_imo = imo
                    open_tracks = _OpenTracks(distance_fn, max_gap_micros)
                track_ids.append(open_tracks.add(first, last, n_points))
            yield batch.append_column(output_col, pa.array(track_ids, pa.int32()))

    sorted_segments = segments.repartition("imo").sortWithinPartitions(
        "imo", "first.point_no"
    )
    return sorted_segments.mapInArrow(
        assign_tracks, segments.schema.toNullable().add(output_col, "integer")
    )


class _OpenTracks:
    """The open tracks of one IMO number, each stored as its last point, point count and track ID."""

    def __init__(self, distance_fn: Callable, max_gap_micros: float) -> None:
        self._distance = distance_fn
        self._max_silence = max_gap_micros
        self._tails = np.empty((0, _NUMBER + 1))
        self._n_threads = 0

    def add(self, first: np.ndarray, last: np.ndarray, n_points: int) -> int:
        tails = self._tails = self._tails[
            first[_TIME] - self._tails[:, _TIME] <= self._max_silence
        ]
        name_mismatch = (
            (tails[:, _NAME] != first[_NAME])
            & (tails[:, _NAME] >= 0)
            & (first[_NAME] >= 0)
        )
        n_penalties = name_mismatch.astype(int) + (tails[:, _LENGTH] < _MIN_POINTS)
        cost = self._distance(tails, first[None]) + _DOUBT_KM * n_penalties
        if not np.isfinite(cost).any():
            self._n_threads += 1
            self._tails = np.vstack([tails, [*last, n_points, self._n_threads]])
            return self._n_threads
        tail = tails[cost.argmin()]
        tail[:_NUMBER] = (
            *last[:_NAME],
            (last if last[_NAME] >= 0 else tail)[_NAME],
            tail[_LENGTH] + n_points,
        )
        return int(tail[_NUMBER])


def _km_if_later(tail: np.ndarray, head: np.ndarray) -> np.ndarray:
    """Return the distance in km from ``tail`` to ``head``, or infinity if ``head`` is earlier."""
    km = haversine_km_np(
        tail[:, _LATITUDE], tail[:, _LONGITUDE], head[:, _LATITUDE], head[:, _LONGITUDE]
    )
    return np.where(head[:, _TIME] >= tail[:, _TIME], km, np.inf)


def _km_if_reachable(tail: np.ndarray, head: np.ndarray) -> np.ndarray:
    """Like ``_km_if_later``, but also return infinity if the implied speed or the time gap is too large."""
    gap_micros = head[:, _TIME] - tail[:, _TIME]
    km = _km_if_later(tail, head)
    return np.where(
        (gap_micros <= _MAX_GAP_MICROS) & (km <= max_travel_km(gap_micros)), km, np.inf
    )
