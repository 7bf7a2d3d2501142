"""Test the models on held-out data and on small synthetic fleets with known ground truth."""

from __future__ import annotations

import math
import random
import shutil
from collections import Counter, defaultdict
from datetime import UTC, date, timedelta
from operator import itemgetter
from statistics import fmean, median

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    at,
    configured,
    get_data_dir,
    history,
    make_position_row,
    to_records,
    run_sql,
    table,
    to_sorted_tuples,
)
from wakeline.functions.geo import (
    initial_bearing,
    is_valid_position,
    from_track_offsets,
)
from wakeline.functions.instants import hours_between
from wakeline.models import behaviour, traffic
from wakeline.models.hulls import split_hulls
from wakeline.models.lanes import find_lanes
from wakeline.models.routes import score_voyages
from wakeline.operators.timeline import POINT_COLUMNS, Timeline
from wakeline.operators.timeline import filter_timed_rows as timed_rows
from wakeline.plans import inputs, learning
from wakeline.plans.common_sql import (
    CALLS,
    HOPS,
    IN_PORT,
    HAS_VALID_COORDINATES,
    PASSAGES,
    REPORTS,
    TIMED_HISTORY,
    hours,
    parse_timestamp,
    timed,
)
from wakeline.session import MIN_SLICE_ROWS

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
CUTOFF = learning.HISTORY_CUTOFF.replace(tzinfo=None)
ARRIVAL_CASES_SQL = f"""
    SELECT u.imo, event_time, arrived_at, {hours("event_time", "arrived_at")} AS actual_hours
    FROM (SELECT DISTINCT imo, event_time FROM {TIMED_HISTORY} WHERE contains(navigational_status, 'Under way')) u
    ASOF JOIN {CALLS} c ON u.imo = c.imo AND event_time < arrived_at WHERE actual_hours <= 72"""


@pytest.fixture(scope="module")
def data():
    return get_data_dir("sf0.1")


def create_derived_data_dir(
    source_dir: str, target_dir, table_name: str, query: str
) -> str:
    """Create a data directory with the ports table of ``source_dir`` and one table derived by ``query``."""
    shutil.copy(f"{source_dir}/ports.parquet", target_dir)
    pq.write_table(run_sql(source_dir, query), target_dir / f"{table_name}.parquet")
    return str(target_dir)


def test_status_is_inferred_from_movement_only(spark, data, tmp_path):
    result = learning.infer_status(spark, data).toArrow()
    rows = to_records(result)
    holdout_sql = f"""
        SELECT imo, time_stamp, latitude, longitude FROM {timed(REPORTS)}
        WHERE {HAS_VALID_COORDINATES} AND event_time >= '2025-03-28'"""
    assert_same_rows(result.select(range(4)), run_sql(data, holdout_sql))
    recalls = [
        fmean(row["predicted"] == status for row in rows if row["reported"] == status)
        for status in ("under_way", "at_anchor", "moored")
    ]
    assert fmean(recalls) >= 0.9 and all(row["predicted"] for row in rows)

    masked_sql = f"""SELECT * REPLACE (struct_update(pos,
        navigational_status := CASE WHEN {parse_timestamp("pos.time_stamp")} < '2025-03-28'
        THEN pos.navigational_status END) AS pos) FROM position_reports ORDER BY hash(pos)"""
    masked_df = learning.infer_status(
        spark, create_derived_data_dir(data, tmp_path, "position_reports", masked_sql)
    )
    assert_same_rows(masked_df.drop("reported"), result.drop(["reported"]))


def test_arrival_prediction_beats_median_baseline(spark, data):
    cases = to_records(run_sql(data, ARRIVAL_CASES_SQL))
    result = learning.predict_arrival(spark, data).toArrow()
    assert_same_rows(
        result.select(range(3)),
        [
            (c["imo"], c["event_time"], c["actual_hours"])
            for c in cases
            if c["event_time"] >= CUTOFF
        ],
    )
    baseline = median(
        case["actual_hours"] for case in cases if case["arrived_at"] < CUTOFF
    )
    actual, predicted = (
        result[name].to_numpy() for name in ("actual_hours", "predicted_hours")
    )
    assert (
        predicted.min() >= 0
        and np.abs(actual - predicted).mean() <= 0.6 * np.abs(actual - baseline).mean()
    )


def test_arrival_prediction_beats_median_baseline_with_earlier_cutoff(spark, tmp_path):
    truncated_sql = f"SELECT * EXCLUDE (event_time) FROM {TIMED_HISTORY} WHERE event_time < '2025-03-16'"
    data = create_derived_data_dir(
        get_data_dir("sf0.01"), tmp_path, "position_history", truncated_sql
    )
    cutoff = at(24 * 10)
    baseline = median(
        c["actual_hours"]
        for c in to_records(run_sql(data, ARRIVAL_CASES_SQL))
        if c["arrived_at"] < cutoff
    )
    result = learning.predict_arrival(
        spark, data, cutoff=cutoff.replace(tzinfo=UTC)
    ).toArrow()
    actual, predicted = (
        result[name].to_numpy() for name in ("actual_hours", "predicted_hours")
    )
    assert (
        len(actual) > 1000
        and np.abs(actual - predicted).mean() <= 0.8 * np.abs(actual - baseline).mean()
    )


def test_next_port_prediction_beats_most_frequent_successor_baseline(spark, data):
    voyages = to_records(run_sql(data, f"FROM {PASSAGES} ORDER BY to_port"))
    successors = defaultdict(Counter)
    for voyage in voyages:
        successors[voyage["from_port"]][voyage["to_port"]] += (
            voyage["arrived_at"] < CUTOFF
        )
    rows = to_records(learning.predict_next_port(spark, data))
    assert len(rows) == sum(voyage["departed_at"] >= CUTOFF for voyage in voyages)
    assert all(row["predicted_port"] not in (None, row["from_port"]) for row in rows)
    baseline_hits = sum(
        [row["actual_port"]]
        == [port for port, _ in (+successors[row["from_port"]]).most_common(1)]
        for row in rows
    )
    assert (
        sum(row["predicted_port"] == row["actual_port"] for row in rows)
        >= 1.1 * baseline_hits
    )


@pytest.mark.parametrize("job", [learning.predict_arrival, learning.predict_next_port])
def test_predictions_do_not_leak_future_data(spark, tmp_path, job):
    data = get_data_dir("sf0.01")
    truncated_sql = f"SELECT * EXCLUDE (event_time) FROM {TIMED_HISTORY} WHERE event_time < '2025-03-19' ORDER BY hash(time_stamp)"
    early_rows = to_sorted_tuples(
        job(
            spark,
            create_derived_data_dir(data, tmp_path, "position_history", truncated_sql),
        )
    )
    assert early_rows and set(early_rows) <= set(to_sorted_tuples(job(spark, data)))


def test_traffic_forecast_beats_last_day_baseline(spark, data):
    counts_sql = f"SELECT current_port, event_time::DATE, count(DISTINCT imo) FROM {TIMED_HISTORY} WHERE {IN_PORT} GROUP BY ALL"
    counts = {
        (port, day): count
        for port, day, count in to_sorted_tuples(run_sql(data, counts_sql))
    }
    ports = {
        port
        for port, day in counts
        if learning.TRAFFIC_FIRST_DAY <= day <= learning.TRAFFIC_LAST_DAY
    }
    rows = to_sorted_tuples(learning.forecast_port_traffic(spark, data))
    assert [row[:2] for row in rows] == [
        (port, at(24 * day).date()) for port in sorted(ports) for day in (18, 19, 20)
    ]
    assert all(
        actual == counts.get((port, day), 0) and forecast >= 0
        for port, day, actual, forecast in rows
    )
    mse = fmean((actual - forecast) ** 2 for *_, actual, forecast in rows)
    baseline_mse = fmean(
        (actual - counts.get((port, learning.TRAFFIC_LAST_DAY), 0)) ** 2
        for port, _, actual, _ in rows
    )
    assert math.sqrt(mse / baseline_mse) <= 0.9


def test_traffic_forecast_logs_empty_period_and_rejects_reversed_dates(spark, caplog):
    data = get_data_dir("sf0.001")
    first_day = date(2019, 1, 1)
    last_day = date(2019, 1, 18)
    assert learning.forecast_port_traffic(spark, data, first_day, last_day).isEmpty()
    assert "No port had traffic from 2019-01-01 to 2019-01-18" in caplog.text
    with pytest.raises(ValueError, match="at least one day"):
        learning.forecast_port_traffic(spark, data, last_day, first_day)


def test_traffic_forecast_adapts_to_level_shift(spark):
    rng = random.Random(0)
    days = [at(24 * n).date() for n in range(18)]
    counts = [
        (f"P{port}", day, (1000 if n > 4 else 500) + rng.randint(-30, 30))
        for port in range(50)
        for n, day in enumerate(days)
    ]
    forecast_df = traffic.forecast_traffic(
        table(spark, "port string, day date, n_vessels bigint", counts),
        days[0],
        days[-1],
        3,
    )
    assert all(
        abs(row["forecast_vessels"] - 1000) < 30 for row in to_records(forecast_df)
    )


@pytest.mark.parametrize(
    "job", [learning.infer_status, learning.predict_arrival, learning.predict_next_port]
)
def test_predictions_are_not_null_without_training_data(spark, awkward, job):
    rows = to_sorted_tuples(
        job(
            spark,
            awkward,
            cutoff=at(-1e6).replace(tzinfo=learning.HISTORY_CUTOFF.tzinfo),
        )
    )
    assert rows and all(row[-1] is not None for row in rows)


def test_clusters_are_compact_and_reproducible(spark, data):
    profiles_sql = """
        SELECT imo, avg((navigational_status IS NOT DISTINCT FROM 'Moored')::INT) AS moored_share,
            avg((navigational_status IS NOT DISTINCT FROM 'At anchor')::INT) AS anchored_share,
            coalesce(avg(speed) FILTER (speed BETWEEN 3 AND 60), 0) AS cruise_speed,
            count(DISTINCT nullif(current_port, '')) FILTER (navigational_status = 'Moored') AS n_ports
        FROM (SELECT DISTINCT * FROM position_history WHERE imo IS NOT NULL) GROUP BY imo"""
    result = learning.cluster_vessels(spark, data).toArrow()
    assert_same_rows(result.drop(["cluster"]), run_sql(data, profiles_sql))
    assert_same_rows(learning.cluster_vessels(spark, data), result)
    features = result.select(behaviour.FEATURES).to_pandas().to_numpy(float)
    labels = result["cluster"].to_numpy()
    scaled = (features - features.mean(0)) / features.std(0)
    distances = np.stack(
        [
            ((scaled - scaled[labels == label].mean(0)) ** 2).sum(1)
            for label in range(6)
        ],
        axis=1,
    )
    assert (distances.argmin(1) == labels).mean() >= 0.98 and distances.min(
        1
    ).sum() <= 0.5 * (scaled**2).sum()


@pytest.mark.parametrize("n_kinds", [1, 4, 6, 7])
def test_all_clusters_are_used_given_enough_distinct_profiles(spark, n_kinds):
    rows = [
        {"imo": imo, "speed": 3.0 + min(imo, n_kinds - 1) ** 2} for imo in range(40)
    ]
    clustered_df = behaviour.cluster_profiles(
        behaviour.build_ship_profiles(history(spark, rows))
    )
    assert {row["cluster"] for row in to_records(clustered_df)} == set(
        range(min(n_kinds, 6))
    )


def generate_voyage(
    imo: int, offset_degrees: float, latitude: float = 0.0, eastward: bool = True
) -> list[dict]:
    """Generate a 445 km voyage across the antimeridian that deviates north by ``offset_degrees`` at its midpoint."""
    ports = [f"West {latitude}", f"East {latitude}"]
    rows = []
    for hour in range(21):
        step = hour if eastward else 20 - hour
        port_fields = (
            {"navigational_status": "Moored", "current_port": ports[step // 20]}
            if step % 20 == 0
            else {}
        )
        point_latitude = latitude + offset_degrees * math.sin(step / 20 * math.pi)
        rows.append(
            make_position_row(
                imo, hour, point_latitude, (358 + step / 5) % 360 - 180, **port_fields
            )
        )
    return rows


def test_detours_are_flagged_regardless_of_route_traffic(spark, any_size):
    rows, expected = [], {}
    for n_voyages in (3, 4, 10):
        for n in range(n_voyages):
            rows += generate_voyage(
                100 * n_voyages + n,
                -1.3 if n == 0 else 0.5 + 0.01 * n,
                float(n_voyages),
            )
            expected[100 * n_voyages + n] = ("route", n == 0)
    rows += generate_voyage(1, 0.5, 10.0, eastward=False) + generate_voyage(
        2, 2.3, 10.0, eastward=False
    )
    rows += [
        row
        for imo, offset in ((3, 0.02), (4, -0.03), (5, 1.8))
        for row in generate_voyage(imo, offset, 10.0 * imo)
    ]
    untracked_voyage = generate_voyage(6, 0.0, 60.0)
    rows += [untracked_voyage[0], {**untracked_voyage[-1], "latitude": None}]
    expected |= {
        1: ("both_directions", False),
        2: ("both_directions", True),
        6: (None, None),
    }
    expected |= {imo: ("great_circle", imo == 5) for imo in (3, 4, 5)}
    scored = to_records(score_voyages(Timeline(history(spark, rows))))
    assert {row["imo"]: (row["basis"], row["is_anomaly"]) for row in scored} == expected
    assert all(180 < row["max_offset_km"] < 220 for row in scored if row["is_anomaly"])


def test_injected_detours_are_detected_with_few_false_positives(spark):
    history_df = timed_rows(inputs.history(spark, get_data_dir("sf0.01")))
    voyages = to_records(score_voyages(Timeline(history_df)))
    scored = [row for row in voyages if row["score"] is not None]
    assert sum(row["is_anomaly"] for row in scored) <= 0.03 * len(scored)
    # The only voyages without a usable track are position jumps between two hulls that share an IMO number.
    shared_imos = {
        row["imo"]
        for row in to_records(
            split_hulls(Timeline(history_df))
            .where("n_hulls > 1")
            .select("imo")
            .distinct()
        )
    }
    assert {
        (row["imo"] in shared_imos, row["is_anomaly"])
        for row in voyages
        if row["score"] is None
    } == {(True, None)}

    # Select at most one voyage per ship and per route, with a route baseline and time to detour at a plausible speed.
    selected = [
        row
        for row in scored
        if row["arrived_at"] - row["departed_at"] > timedelta(hours=10)
    ]
    selected = sorted(
        (row for row in selected if row["basis"] == "route"),
        key=itemgetter("imo", "voyage_no"),
    )[::-1]
    for dedup_key in (itemgetter("imo"), itemgetter("from_port", "to_port")):
        selected = list({dedup_key(row): row for row in selected}.values())
    intervals_df = table(
        spark, "imo bigint, departed_at timestamp, arrived_at timestamp", selected
    )
    progress = hours_between("departed_at", "event_time") / hours_between(
        "departed_at", "arrived_at"
    )
    point = F.struct(*POINT_COLUMNS)
    under_way_df = history_df.join(intervals_df, "imo").where(
        progress.between(0, 1) & is_valid_position()
    )
    intervals_df = under_way_df.groupBy(*intervals_df.columns).agg(
        initial_bearing(F.min(point), F.max(point)).alias("heading")
    )
    # Offset each selected voyage to the right of its heading, peaking at 200 km at the midpoint.
    offset_point = from_track_offsets(
        point, F.col("heading"), F.lit(0.0), 200 * F.sin(math.pi * progress)
    )
    detour_cols = {
        name: F.when(
            progress.between(0, 1) & is_valid_position(), offset_point[name]
        ).otherwise(F.col(name))
        for name in POINT_COLUMNS[1:]
    }
    injected_df = (
        history_df.join(intervals_df, "imo", "left")
        .withColumns(detour_cols)
        .select(*history_df.columns)
    )
    flagged = {
        (row["imo"], row["voyage_no"])
        for row in to_records(score_voyages(Timeline(injected_df)))
        if row["is_anomaly"]
    }
    assert (
        len(selected) >= 5
        and {(row["imo"], row["voyage_no"]) for row in selected} <= flagged
    )
    assert len(flagged) - len(selected) <= 0.03 * len(scored)


def test_routes_through_same_strait_share_one_lane(spark, any_size):
    def generate_passage(imo: int, side: int) -> list[dict]:
        """Generate an eastward antimeridian crossing with no port calls, in the strait from 178.5 to 181.5 degrees."""
        lons = [175.03 + hour / 4 for hour in range(41)]
        lats = [
            10.1 + imo / 400 + side * max(abs(lon - 180) - 1.5, 0) * 0.6 for lon in lons
        ]
        return [
            make_position_row(imo, hour, lats[hour], (lon + 180) % 360 - 180)
            for hour, lon in enumerate(lons)
        ]

    rows = [
        row for imo in range(10) for row in generate_passage(imo, 1 if imo % 2 else -1)
    ]
    lanes = sorted(
        to_records(find_lanes(Timeline(history(spark, rows)))),
        key=lambda lane: lane["n_vessels"],
    )
    assert [(lane["n_vessels"], lane["n_passages"]) for lane in lanes] == [
        (5, 5)
    ] * 4 + [(10, 10)]
    strait = np.array(lanes[-1]["points"])
    assert (
        np.allclose(np.diff(strait[:, 0]), 0.25)
        and strait[0, 0] <= 178.5
        and strait[-1, 0] >= 181.5
    )
    assert np.allclose(strait[:, 1], 10.11, atol=0.01) and 1 < lanes[-1]["width_km"] < 5


def test_lanes_cover_most_of_the_distance_sailed(spark, data):
    lanes = to_records(learning.export_shipping_lanes(spark, data))
    distance_sql = f"SELECT sum(hop_km) FROM {HOPS} WHERE hop_hours <= 6 AND hop_km / hop_hours / 1.852 BETWEEN 3 AND 60"
    coverage = (
        sum(lane["length_km"] * lane["n_passages"] for lane in lanes)
        / to_sorted_tuples(run_sql(data, distance_sql))[0][0]
    )
    assert 0.5 <= coverage <= 1.1


def test_outliers_do_not_form_second_hull_regardless_of_partitioning(spark):
    rows = [
        make_position_row(
            1, n / 10, *((50.0, 50.0) if n % 50 == 25 else (10 + n / 1000, 20.0))
        )
        for n in range(2000)
    ]
    results = []
    for min_rows, partitions, batch_size in (
        (10**9, 8, 20_000),
        (20, 8, 20_000),
        (20, 3, 7),
    ):
        with configured(
            spark,
            {
                MIN_SLICE_ROWS: min_rows,
                "spark.sql.shuffle.partitions": partitions,
                ARROW_BATCH_SIZE_KEY: batch_size,
            },
        ):
            results.append(
                to_sorted_tuples(split_hulls(Timeline(history(spark, rows))))
            )
    assert results[0] == results[1] == results[2]
    assert Counter(row[-2:] for row in results[0]) == {(1, 1): 1960, (None, 1): 40}


def test_hull_assignment_is_independent_of_arrow_batch_size(spark, data):
    with configured(spark, {ARROW_BATCH_SIZE_KEY: 5}):
        small_batch_df = learning.split_shared_imo(spark, data)
    assert small_batch_df.exceptAll(learning.split_shared_imo(spark, data)).isEmpty()
    assert not small_batch_df.where("hull_no > 1").isEmpty()


def test_splits_two_hulls_sharing_one_imo(spark, any_size):
    rng = random.Random(0)
    first_hull = [
        make_position_row(1, n / 4, 10 + n / 100, 20.0, vessel_name="SAME")
        for n in range(300)
    ]
    second_hull = [
        make_position_row(1, 10 + n / 2, -30.0, 100 + n / 50, vessel_name="SAME")
        for n in range(100)
    ]
    outliers = [
        make_position_row(1, 5.1, 0.0, 0.0),
        make_position_row(1, 30.1, 60.0, -60.0),
        make_position_row(2, 7.5, -5.0, -90.0),
    ]
    # This ship has a name change, a multi-day reporting gap and one position jump, but is never in two places at once.
    single_hull = [
        make_position_row(
            2,
            n + 100 * (n > 20),
            5.0 + 9 * (n > 40),
            5.0,
            vessel_name=rng.choice(["OLD" if n < 30 else "NEW", ""]),
        )
        for n in range(60)
    ]
    result_df = split_hulls(
        Timeline(
            history(
                spark, first_hull + second_hull + outliers + single_hull + first_hull
            )
        )
    )
    groups = [
        (first_hull, 1, 2),
        (second_hull, 2, 2),
        (outliers[:2], None, 2),
        (outliers[2:], None, 1),
        (single_hull, 1, 1),
    ]
    expected = [
        (row["imo"], row["latitude"], row["longitude"], hull_no, n_hulls)
        for rows, hull_no, n_hulls in groups
        for row in rows
    ]
    assert_same_rows(
        result_df.select("imo", "latitude", "longitude", "hull_no", "n_hulls"), expected
    )
