"""Test position predictions on a held-out period."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import (
    assert_same_rows,
    at,
    get_data_dir,
    history,
    make_position_row,
    to_records,
    run_sql,
)
from wakeline.models import positions
from wakeline.models.positions import PositionModel, build_position_examples
from wakeline.operators.thinning import haversine_km_np
from wakeline.operators.timeline import Timeline
from wakeline.plans import learning
from wakeline.plans.common_sql import (
    HAS_VALID_COORDINATES,
    TIMED_HISTORY,
    desc_nulls_last,
    hours,
    parse_timestamp,
)

CUTOFF = learning.HISTORY_CUTOFF.replace(tzinfo=None)
CASE_COLUMNS = [
    "imo",
    "event_time",
    "target_time",
    "actual_latitude",
    "actual_longitude",
]
POST_CUTOFF_CASES_SQL = f"""
WITH points AS (FROM {TIMED_HISTORY} WHERE {HAS_VALID_COORDINATES} QUALIFY row_number() OVER (
    PARTITION BY imo, event_time ORDER BY {desc_nulls_last("latitude, longitude, speed, course")}) = 1)
SELECT a.*, b.event_time AS target_time, b.latitude AS actual_latitude, b.longitude AS actual_longitude,
    {hours("a.event_time", "b.event_time")} AS ahead
FROM points a ASOF JOIN points b ON a.imo = b.imo AND a.event_time + INTERVAL 6 HOUR <= b.event_time
WHERE ahead <= 12 AND a.speed BETWEEN 3 AND 60 AND a.course >= 0 AND a.course < 360 AND a.event_time >= '{CUTOFF}'"""


def test_predictions_beat_dead_reckoning_without_leaking_future_data(spark, tmp_path):
    data = get_data_dir("sf0.01")
    result = learning.predict_positions(spark, data).toArrow()
    expected = run_sql(data, POST_CUTOFF_CASES_SQL)
    assert_same_rows(result.select(CASE_COLUMNS), expected.select(CASE_COLUMNS))

    def mean_capped_error_km(pdf, latitude, longitude) -> float:
        return np.minimum(
            haversine_km_np(
                latitude, longitude, pdf.actual_latitude, pdf.actual_longitude
            ),
            100,
        ).mean()

    result_pdf = result.to_pandas()
    cases_pdf = expected.to_pandas()
    start_lat = np.radians(cases_pdf.latitude)
    course = np.radians(cases_pdf.course)
    arc = cases_pdf.speed * 1.852 * cases_pdf.ahead / 6371
    end_lat = np.arcsin(
        np.sin(start_lat) * np.cos(arc)
        + np.cos(start_lat) * np.sin(arc) * np.cos(course)
    )
    delta_lon = np.arctan2(
        np.sin(course) * np.sin(arc) * np.cos(start_lat),
        np.cos(arc) - np.sin(start_lat) * np.sin(end_lat),
    )
    baseline_error = mean_capped_error_km(
        cases_pdf, np.degrees(end_lat), cases_pdf.longitude + np.degrees(delta_lon)
    )
    assert (
        result_pdf.predicted_latitude.between(-90, 90).all()
        and result_pdf.predicted_longitude.between(-180, 180).all()
    )
    assert (
        mean_capped_error_km(
            result_pdf, result_pdf.predicted_latitude, result_pdf.predicted_longitude
        )
        <= 0.8 * baseline_error
    )

    # Dropping the last days of history must not change the remaining predictions.
    truncated_history = run_sql(
        data,
        f"FROM position_history WHERE {parse_timestamp('time_stamp')} < '2025-03-18'",
    )
    pq.write_table(truncated_history, tmp_path / "position_history.parquet")
    remaining_predictions = [
        tuple(row.values())
        for row in to_records(result)
        if row["target_time"] < at(17 * 24)
    ]
    assert_same_rows(
        learning.predict_positions(spark, str(tmp_path)), remaining_predictions
    )


def test_predicts_ferry_at_berth_across_antimeridian(spark, any_size):
    def generate_crossing(imo: int, day: int) -> list[dict]:
        # Sail east along the equator at six knots for four hours, then stop.
        longitudes = [
            (179.9 + 0.1 * min(hour, 4) + 180) % 360 - 180 for hour in range(12)
        ]
        return [
            make_position_row(
                imo,
                24 * day + hour,
                0.0,
                longitude,
                speed=6.0 * (hour < 4),
                course=90.0,
            )
            for hour, longitude in enumerate(longitudes)
        ]

    train_timeline = Timeline(
        history(
            spark, [point for day in range(5) for point in generate_crossing(1, day)]
        )
    )
    unseen_route_rows = [
        make_position_row(
            3, hour, 40.0, 0.0, speed=6.0, course=0.0, eta=at(99).isoformat()
        )
        for hour in (0, 10)
    ]
    test_df = build_position_examples(
        Timeline(history(spark, generate_crossing(2, 9) + unseen_route_rows))
    )
    predictions_df = PositionModel.fit(
        build_position_examples(train_timeline), train_timeline.rows
    ).predict(test_df)
    rounded_df = predictions_df.selectExpr(
        "imo", "round(predicted_latitude, 2)", "round(predicted_longitude, 2)"
    )
    assert_same_rows(rounded_df, [(2, 0.0, -179.7)] * 4 + [(3, 41.0, 0.0)])


def generate_traffic_tables(side: int, n_runs: int) -> tuple[pa.Table, pa.Table]:
    """Generate ``n_runs`` random runs and ``side**2`` random stops in a four-degree square on the equator."""
    rng = np.random.default_rng(side)

    def sample_points(n: int) -> tuple[np.ndarray, np.ndarray]:
        lat, lon = angles = np.radians(rng.uniform(-2, 2, (2, n)))
        return np.degrees(angles), np.array(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        )

    def to_struct_array(values: np.ndarray, field_names: str = "x y z") -> pa.Array:
        return pa.StructArray.from_arrays(list(values), field_names.split())

    abeam = np.cross(
        start := sample_points(n_runs)[1], sample_points(n_runs)[1], axis=0
    )
    abeam /= np.linalg.norm(abeam, axis=0)
    runs = {
        "forward": to_struct_array(np.cross(abeam, start, axis=0)),
        "abeam": to_struct_array(abeam),
    }
    runs |= {
        "run_km": rng.uniform(0, 300, n_runs),
        "event_time": rng.integers(0, 100, n_runs),
    }
    coordinates, vectors = sample_points(side**2)
    # Give some stops identical vectors so that only their coordinates break the tie.
    vectors[:, 1::10] = vectors[:, ::10]
    stops = {
        "at": to_struct_array(coordinates, "latitude longitude"),
        "vector": to_struct_array(vectors),
    }
    return pa.table(runs), pa.table(stops | {"since": rng.integers(0, 50, side**2)})


def test_best_stop_matches_brute_force():
    runs, stops = generate_traffic_tables(side=30, n_runs=400)
    expected, stop_records = [], stops.to_pylist()
    for run in runs.to_pylist():
        candidates = []
        for stop in stop_records:
            along_track_km, cross_track_km = (
                6371
                * sum(stop["vector"][axis] * run[direction][axis] for axis in "xyz")
                for direction in ("forward", "abeam")
            )
            normalized_offset = abs(cross_track_km) / (5 + 0.1 * abs(along_track_km))
            if (
                0 <= along_track_km <= run["run_km"]
                and normalized_offset < 2
                and stop["since"] < run["event_time"]
            ):
                candidates.append(
                    (normalized_offset, along_track_km, tuple(stop["at"].values()))
                )
        expected.append(min(candidates)[2] if candidates else None)
    actual = [
        best and tuple(best["at"].values())
        for best in positions._find_best_stops(runs, stops).to_pylist()
    ]
    assert actual == expected and 0 < expected.count(None) < 100
    assert positions._find_best_stops(runs, stops[:0]).null_count == len(runs)


def test_stop_search_prunes_most_candidates_in_dense_areas(monkeypatch):
    dot_product_counts = []
    original_km_towards = positions._km_towards

    def counting_km_towards(directions: np.ndarray, points: np.ndarray) -> np.ndarray:
        dot_product_counts.append(directions.shape[1] * points.shape[1])
        return original_km_towards(directions, points)

    monkeypatch.setattr(positions, "_km_towards", counting_km_towards)
    positions._find_best_stops(*generate_traffic_tables(side=80, n_runs=20_000))
    # Each stop takes two dot products, so a brute-force search would need 12,800 per run.
    assert sum(dot_product_counts) / 20_000 < 800
