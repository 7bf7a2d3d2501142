"""Tests that the approximate jobs stay within their error bounds."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tests.support import get_data_dir, history, to_records, run_sql, to_sorted_tuples
from wakeline.operators import density, encounters
from wakeline.plans import movement
from wakeline.plans.common_sql import HAS_VALID_COORDINATES, TIMED_HISTORY


@pytest.fixture(params=["realistic", "awkward"])
def data(request, awkward):
    return awkward if request.param == "awkward" else get_data_dir("sf0.1")


def test_ships_per_cell(spark, data):
    exact_sql = f"""
        SELECT floor(latitude)::INT AS y, floor(longitude)::INT AS x, event_time::DATE AS day, count(*),
            count(DISTINCT imo)
        FROM {TIMED_HISTORY} WHERE {HAS_VALID_COORDINATES} GROUP BY GROUPING SETS ((y, x, day), (y, x))"""
    estimated = to_sorted_tuples(movement.approx_vessels_per_cell(spark, data))
    expected = to_sorted_tuples(run_sql(data, exact_sql))
    assert [row[:4] for row in estimated] == [row[:4] for row in expected]
    assert all(
        abs(approx[4] - exact[4]) <= max(1, 0.05 * exact[4])
        for approx, exact in zip(estimated, expected)
    )


def test_high_cardinality_cell_counts_each_ship_once_across_days(spark):
    positions_df = spark.range(150_000).selectExpr(
        "id % 80000 AS imo",
        "0.5 AS latitude",
        "0.5 AS longitude",
        "concat('2025-03-0', 1 + id div 50000, 'T00:00:00Z') AS time_stamp",
    )
    estimates = [
        row[4]
        for row in to_sorted_tuples(
            density.estimate_distinct_ships(
                density.build_daily_ship_sketches(positions_df)
            )
        )
    ]
    assert estimates == pytest.approx([80_000, 50_000, 50_000, 50_000], rel=0.03)


def test_speed_quantiles(spark, data):
    speeds_sql = f"""
        SELECT floor(latitude / 5)::INT, floor(longitude / 5)::INT, navigational_status, list(speed ORDER BY speed)
        FROM position_history WHERE {HAS_VALID_COORDINATES} AND speed BETWEEN 0 AND 60 GROUP BY ALL"""
    speeds = {row[:3]: row[3] for row in to_sorted_tuples(run_sql(data, speeds_sql))}
    estimated = {
        row[:3]: row[3:]
        for row in to_sorted_tuples(movement.approx_speed_quantiles(spark, data))
    }
    assert estimated.keys() == speeds.keys()
    for key, (count, min_speed, max_speed, *quantiles) in estimated.items():
        values = speeds[key]
        assert (count, min_speed, max_speed) == (
            len(values),
            values[0],
            values[-1],
        ) and quantiles == sorted(quantiles)
        for p, value in zip(density.SPEED_QUANTILES.values(), quantiles):
            rank_tolerance = 0.01 * count + 1
            assert (
                value in values
                and bisect_left(values, value) + 1 - rank_tolerance
                <= p * count
                <= bisect_right(values, value) + rank_tolerance
            )


def assert_partner_recall(result, cells_by_imo):
    def jaccard(a, b):
        return len(cells_by_imo[a] & cells_by_imo[b]) / len(
            cells_by_imo[a] | cells_by_imo[b]
        )

    matches = {row["imo"]: row for row in to_records(result)}
    for imo, row in matches.items():
        assert row["similar_imo"] != imo and row["n_cells"] == len(cells_by_imo[imo])
        assert (
            row["similarity"] == pytest.approx(jaccard(imo, row["similar_imo"]))
            and row["similarity"] >= 0.5
        )
    max_similarity = {
        a: max(jaccard(a, b) for b in cells_by_imo if b != a) for a in cells_by_imo
    }
    recalled = [
        imo in matches and matches[imo]["similarity"] >= 0.9 * value
        for imo, value in max_similarity.items()
        if value >= 0.6
    ]
    assert recalled and sum(recalled) >= 0.9 * len(recalled)


def test_similar_ships(spark, data):
    cells_sql = f"""
        SELECT DISTINCT imo, floor(latitude * 2), floor(longitude * 2)
        FROM position_history WHERE imo IS NOT NULL AND {HAS_VALID_COORDINATES}"""
    cells_by_imo = defaultdict(set)
    for imo, *cell in to_sorted_tuples(run_sql(data, cells_sql)):
        cells_by_imo[imo].add(tuple(cell))
    assert_partner_recall(movement.similar_vessels(spark, data), cells_by_imo)


def test_finds_similar_ships_despite_hot_cells(spark, any_size):
    rng = random.Random(0)
    cells_by_imo = {
        imo: set(range(12)) | set(rng.sample(range(12, 200), 12)) for imo in range(400)
    }
    cells_by_imo |= {
        imo + 400: set(rng.sample(sorted(cells), 21)) | {200 + imo % 50}
        for imo, cells in cells_by_imo.items()
    }
    cells_by_imo |= dict.fromkeys(range(800, 1200), set(range(12)))
    rows = [
        {"imo": imo, "latitude": 0.0, "longitude": cell / 2}
        for imo, cells in cells_by_imo.items()
        for cell in cells
    ]
    assert_partner_recall(
        encounters.find_similar_ships(history(spark, rows)), cells_by_imo
    )
