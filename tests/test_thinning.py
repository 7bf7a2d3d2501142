"""Tests for track cleaning and simplification against sequential reference implementations."""

from __future__ import annotations

import math
from itertools import groupby

import pytest
from pyspark.sql import DataFrame

from tests.support import (
    assert_same_rows,
    configured,
    get_data_dir,
    haversine_km,
    history,
    make_position_row,
    run_sql,
    to_sorted_tuples,
)
from wakeline.operators.thinning import flag_reachable, simplify_tracks
from wakeline.operators.timeline import Timeline
from wakeline.plans import movement
from wakeline.plans.common_sql import TRACK
from wakeline.session import MIN_SLICE_ROWS


def load_tracks(data):
    return [
        list(points)
        for _, points in groupby(
            to_sorted_tuples(run_sql(data, f"FROM {TRACK}")), key=lambda point: point[0]
        )
    ]


def remove_position_jumps(track):
    anchor = None
    for point in track:
        is_reachable = (
            anchor is None
            or haversine_km(*anchor[2:], *point[2:])
            <= 1 + 111.12 * (point[1] - anchor[1]).total_seconds() / 3600
        )
        anchor = point if is_reachable else anchor
        yield (*point, is_reachable)


def distance_to_segment(point, start, end):
    (y, x), (y0, x0), (y1, x1) = point[2:], start[2:], end[2:]
    length_sq = (x1 - x0) ** 2 + (y1 - y0) ** 2
    fraction = (
        max(0, min(1, ((x - x0) * (x1 - x0) + (y - y0) * (y1 - y0)) / length_sq))
        if length_sq
        else 0
    )
    return math.hypot(x - x0 - fraction * (x1 - x0), y - y0 - fraction * (y1 - y0))


def douglas_peucker_count(piece):
    distances = [
        distance_to_segment(point, piece[0], piece[-1]) for point in piece[1:-1]
    ]
    if not distances or max(distances) <= 0.01:
        return min(len(piece), 2)
    split_index = distances.index(max(distances)) + 1
    return (
        douglas_peucker_count(piece[: split_index + 1])
        + douglas_peucker_count(piece[split_index:])
        - 1
    )


def split_track(track):
    split_indices = [
        i
        for i, (prev, curr) in enumerate(zip(track, track[1:]), 1)
        if prev[1].date() != curr[1].date() or abs(prev[3] - curr[3]) > 180
    ]
    return [
        track[start:end]
        for start, end in zip([0, *split_indices], [*split_indices, None])
    ]


@pytest.fixture(params=["realistic", "awkward"])
def data(request, awkward):
    return awkward if request.param == "awkward" else get_data_dir("sf0.01")


def test_clean_tracks_flags_points_reachable_from_last_valid_point(
    spark, data, any_size
):
    assert_same_rows(
        movement.clean_tracks(spark, data),
        [row for track in load_tracks(data) for row in remove_position_jumps(track)],
    )


def test_anchor_propagates_across_slices_with_only_outliers(spark, crowded):
    outlier_minutes = range(10, 90)
    rows = [
        make_position_row(
            1, minute / 60, 50.0 if minute in outlier_minutes else 0.0, 0.0
        )
        for minute in range(100)
    ]
    flags = [
        is_reachable
        for *_, is_reachable in to_sorted_tuples(
            flag_reachable(Timeline(history(spark, rows)))
        )
    ]
    assert flags == [minute not in outlier_minutes for minute in range(100)]


def test_simplified_trails_stay_within_tolerance_and_match_douglas_peucker_count(
    spark, data, any_size
):
    simplified_points = set(to_sorted_tuples(movement.simplify_trails(spark, data)))
    polylines = [
        polyline for track in load_tracks(data) for polyline in split_track(track)
    ]
    assert simplified_points <= {point for polyline in polylines for point in polyline}
    for polyline in polylines:
        vertex_indices = [
            index for index, point in enumerate(polyline) if point in simplified_points
        ]
        assert (vertex_indices[0], vertex_indices[-1]) == (0, len(polyline) - 1)
        for start, end in zip(vertex_indices, vertex_indices[1:]):
            assert all(
                distance_to_segment(point, polyline[start], polyline[end])
                <= 0.01 + 1e-12
                for point in polyline[start + 1 : end]
            )
    assert len(simplified_points) == sum(map(douglas_peucker_count, polylines))


def test_simplification_is_independent_of_partitioning(spark):
    def make_track(imo: int, n_points: int, latitude_expr: str) -> DataFrame:
        time_expr = (
            f"timestamp_micros(1740787200000000 + id * {86_400_000_000 // n_points})"
        )
        columns = (
            f"{imo}L AS imo",
            f"{time_expr} AS event_time",
            f"{latitude_expr} AS latitude",
            "id / 50000 AS longitude",
        )
        return spark.range(n_points).selectExpr(*columns)

    tracks_df = make_track(1, 200_000, "id / 100000").union(
        make_track(2, 60_000, "sin(id / 9000) / 3")
    )
    tracks_df = tracks_df.union(make_track(3, 100, "id % 2 / 9"))
    results = []
    for min_slice_rows, num_partitions in ((10**9, 8), (25_000, 8), (1000, 3)):
        with configured(
            spark,
            {
                MIN_SLICE_ROWS: min_slice_rows,
                "spark.sql.shuffle.partitions": num_partitions,
            },
        ):
            results.append(to_sorted_tuples(simplify_tracks(Timeline(tracks_df))))
    assert (
        results[0] == results[1] == results[2]
        and sum(imo == 1 for imo, *_ in results[0]) == 2
    )
