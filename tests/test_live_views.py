"""Test the output and state store updates of the streaming views for each micro-batch."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from itertools import count, groupby
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    create_arrow_table,
    assert_same_rows,
    at,
    configured,
    run_sql,
    table,
)
from wakeline import schemas
from wakeline.functions.columns import descending_sort_key
from wakeline.operators.enrichment import Enricher, ReloadingEnricher, Rules
from wakeline.plans import feed_sql, inputs, live_sql, upkeep
from wakeline.sources.streams import stream_files
from wakeline.streaming import live, stages

REPORT_SCHEMA = (
    "imo bigint, time_stamp string, destination_from_ais string, speed double, status_code int, "
    "latitude double, longitude double"
)
PORTS = [("Alpha", None, "X", 1.0, 2.0)]


class StreamingJobHarness:
    """Run a streaming job continuously and let a test feed it one micro-batch at a time."""

    def __init__(self, spark, folder: Path, job, schema: str) -> None:
        self._folder = folder / "source"
        self._schema = schema
        self._numbers = count()
        self._folder.mkdir()
        with configured(spark, {"spark.sql.shuffle.partitions": 2}):
            queries = job.start(
                stream_files(spark, str(self._folder), schema),
                f"{folder}/checkpoint",
                0.02,
            )
        self.queries = queries if isinstance(queries, list) else [queries]

    def give(self, rows: list | pa.Table) -> None:
        staging_path = self._folder / "_landing"
        pq.write_table(
            (
                rows
                if isinstance(rows, pa.Table)
                else create_arrow_table(self._schema, rows)
            ),
            staging_path,
        )
        staging_path.rename(self._folder / f"{next(self._numbers)}.parquet")
        for query in self.queries:
            # Call twice: the first call may return after a directory listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()

    def state_rows_updated(self) -> int:
        """Return the number of state rows updated by the first query's last non-empty micro-batch."""
        last_progress = [
            progress
            for progress in self.queries[0].recentProgress
            if progress.numInputRows
        ][-1]
        assert all(
            "rocksdbPutCount" in operator.customMetrics
            for operator in last_progress.stateOperators
        )
        return sum(operator.numRowsUpdated for operator in last_progress.stateOperators)


@pytest.fixture
def run(spark, tmp_path):
    yield lambda job, schema: StreamingJobHarness(spark, tmp_path, job, schema)
    for query in spark.streams.active:
        query.stop()


def report(
    imo: int, event_time: datetime, destination: str = "A", **extra_fields
) -> dict:
    return {
        "imo": imo,
        "time_stamp": event_time.isoformat(),
        "destination_from_ais": destination,
        "speed": 5.0,
        **extra_fields,
    }


def make_moored_report(imo: int, hours: float, port: str) -> dict:
    return {
        "imo": imo,
        "time_stamp": at(hours).isoformat(),
        "current_port": port,
        "navigational_status": "Moored",
    }


def make_log_row(
    imo: int, hours: float, latitude: float, created_hours: float = 0, **extra_fields
) -> tuple:
    position = {
        "latitude": latitude,
        "longitude": 2,
        "navigationalStatus": 5,
        "timeStamp": at(hours).isoformat(),
    }
    return (
        str(imo),
        json.dumps({"imo": imo, "position": position, **extra_fields}),
        at(created_hours),
    )


def test_latest_positions_writes_only_updated_ships_and_ignores_stale_reports(
    spark, tmp_path, run
):
    view = live.LatestPositions(spark, f"{tmp_path}/view")
    harness = run(view, schemas.BRONZE_SCHEMA)
    harness.give([make_log_row(imo, 5, 1.0) for imo in range(50)])
    harness.give([make_log_row(7, 6, 2.0)])
    assert harness.state_rows_updated() == 1
    assert_same_rows(view.table.read(1), [(7, at(6), 2.0, 2.0, None)])
    harness.give([make_log_row(7, 6, 2.0), make_log_row(8, 4, 3.0)])
    assert view.table.read(2).isEmpty()
    assert_same_rows(
        view.read().select("imo", "latitude"),
        [(imo, 2.0 if imo == 7 else 1.0) for imo in range(50)],
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_split_bronze_batch_is_updated_only_by_closer_report(spark, tmp_path, run):
    lookup_dfs = table(spark, schemas.LOCATION_CODE_SCHEMA, []), table(
        spark, schemas.PORT_SCHEMA, PORTS
    )
    view = stages.build_closest_approach_view(
        spark, f"{tmp_path}/silver", Enricher(*lookup_dfs, Rules(on_globe=False))
    )
    harness = run(view, schemas.BRONZE_SCHEMA)
    harness.give(
        [make_log_row(1, 0, 1.5), make_log_row(2, 0, 1.5), make_log_row(3, 0, 1.5)]
    )
    harness.give(
        [
            make_log_row(1, 1, 1.2),
            make_log_row(2, 1, 1.9),
            make_log_row(3, 0, 1.5),
            make_log_row(3, 2, 1.8, created_hours=2),
        ]
    )
    written_rows = pq.read_table(f"{tmp_path}/silver", columns=["imo", "latitude"])
    assert_same_rows(written_rows, [(1, 1.5), (2, 1.5), (3, 1.5), (1, 1.2), (3, 1.8)])
    assert_same_rows(
        view.read().select("imo", "latitude"), [(1, 1.2), (2, 1.5), (3, 1.5), (3, 1.8)]
    )


def test_closest_approach_uses_updated_lookups_from_next_batch(spark, tmp_path, run):
    codes, ports = [], list(PORTS)
    enricher = ReloadingEnricher(
        lambda: table(spark, schemas.LOCATION_CODE_SCHEMA, codes),
        lambda: table(spark, schemas.PORT_SCHEMA, ports),
        Rules(on_globe=False),
    )
    job_chain = stages.build_reloading_approach_chain(
        spark, f"{tmp_path}/silver", f"{tmp_path}/candidates", enricher
    )
    harness = run(job_chain, schemas.BRONZE_SCHEMA)
    destination_field = {"destinationFromAIS": "XA TWO"}
    harness.give(
        [
            make_log_row(imo, 0, latitude, **destination_field)
            for imo, latitude in ((1, 1.5), (2, 1.1), (3, 9.0))
        ]
    )
    codes.append(("XA", "TWO", "Other"))
    ports[:] = [("Beta", None, "X", 9.0, 2.0)]
    harness.give(
        [
            make_log_row(imo, 1, latitude, **destination_field)
            for imo, latitude in ((1, 9.2), (2, 9.2), (3, 9.2), (4, 1.0))
        ]
    )
    expected = [
        (1, "Other", "Beta - X"),
        (2, None, "Alpha - X"),
        (3, "Other", "Beta - X"),
    ]
    assert_same_rows(
        job_chain.read().select("imo", "destination", "current_port"), expected
    )


def test_reloading_unchanged_lookups_does_not_affect_closest_approach(
    spark, awkward, tmp_path, run
):
    enricher = ReloadingEnricher(
        lambda: inputs.location_codes(spark, awkward),
        lambda: inputs.ports(spark, awkward),
        Rules(on_globe=False),
    )
    job_chain = stages.build_reloading_approach_chain(
        spark, f"{tmp_path}/silver", f"{tmp_path}/candidates", enricher
    )
    harness = run(job_chain, schemas.BRONZE_SCHEMA)
    bronze = inputs.bronze(spark, awkward).toArrow()
    row_batch_ids = random.Random(0).choices(range(3), k=len(bronze))
    for batch_id in range(3):
        harness.give(
            bronze.filter([row_batch_id == batch_id for row_batch_id in row_batch_ids])
        )
    assert_same_rows(
        job_chain.read(), run_sql(awkward, feed_sql.CLOSEST_APPROACH_PER_BATCH)
    )


def test_descending_sort_key_reverses_string_order(spark):
    texts = [None, *sorted(["", "\x00", "A", "AB", "A\x00", "B", "a", "é", "￿", "🙂"])]
    sorted_df = table(spark, "text string", zip(texts)).orderBy(
        descending_sort_key("text").desc()
    )
    assert [row.text for row in sorted_df.collect()] == texts


def test_late_row_retracts_only_adjacent_events(spark, tmp_path, run):
    def make_history_row(day: int, port: str | None) -> dict:
        status = "Moored" if port else "Under way sailing"
        return {
            "imo": 1,
            "time_stamp": at(24 * day).isoformat(),
            "current_port": port,
            "navigational_status": status,
        }

    view = live.PortEvents(spark, f"{tmp_path}/view")
    harness = run(view, schemas.HISTORY_SCHEMA)
    harness.give(
        [
            make_history_row(0, "A"),
            make_history_row(3, None),
            make_history_row(10, None),
            make_history_row(20, "B"),
            make_history_row(30, None),
        ]
    )
    harness.give([make_history_row(15, "B")])
    assert_same_rows(
        view.last.table.read(1),
        [(1, at(480), "arrival", "B", -1), (1, at(360), "arrival", "B", 1)],
    )


def test_points_are_shuffled_as_flat_rows_and_day_boundaries_only_once(
    spark, tmp_path, run, capsys
):
    harness = run(live.PortEvents(spark, f"{tmp_path}/view"), schemas.HISTORY_SCHEMA)
    harness.give([make_moored_report(1, 0, "A"), make_moored_report(1, 30, "B")])
    for query, n_shuffles in zip(harness.queries, (2, 1), strict=True):
        query.explain()
        _, *exchanges = capsys.readouterr().out.split("Exchange ")
        assert len(exchanges) == n_shuffles and "struct(" not in "".join(exchanges)


def test_invalid_rows_and_repeated_day_boundaries_emit_no_events(spark, tmp_path, run):
    view = live.PortEvents(spark, f"{tmp_path}/view")
    harness = run(view, schemas.HISTORY_SCHEMA)
    base_row = make_moored_report(1, 7, "Z")
    invalid_rows = [base_row | {name: None} for name in base_row] + [
        base_row | {"current_port": ""},
        base_row | {"time_stamp": ""},
    ]
    harness.give(invalid_rows)
    harness.give(
        [make_moored_report(1, 5, "A"), make_moored_report(1, 30, "A"), *invalid_rows]
        * 2
    )
    # Replace the first day's only point while keeping the day's final port, then move the day's start earlier.
    harness.give([make_moored_report(1, 5, "B"), make_moored_report(1, 9, "A")])
    harness.give([make_moored_report(1, 2, "B"), make_moored_report(1, 9, "A")])
    expected = [
        (1, at(2), "arrival", "B"),
        (1, at(9), "departure", "B"),
        (1, at(9), "arrival", "A"),
    ]
    assert_same_rows(view.read(), expected)
    assert_same_rows(
        view.changes().filter("change < 0").select("event_time", "port"),
        [(at(5), "A"), (at(5), "B")],
    )


@pytest.mark.parametrize(("seed", "period_seconds"), [(0, 86_400), (1, 3600)])
def test_late_micro_batches_match_single_batch_result(
    spark, awkward, tmp_path, run, seed, period_seconds
):
    reports = (
        inputs.read_reports(spark, awkward)
        .select(*create_arrow_table(REPORT_SCHEMA, []).column_names)
        .toArrow()
    )
    # Most rows arrive in the first batch; the rest arrive late and fall within days that were already processed.
    row_batch_ids = random.Random(seed).choices(
        range(5), (20, 1, 1, 1, 1), k=len(reports)
    )
    view = live.DestinationChanges(spark, f"{tmp_path}/view", period_seconds)
    harness = run(view, REPORT_SCHEMA)
    for batch_id in range(5):
        harness.give(
            reports.filter([row_batch_id == batch_id for row_batch_id in row_batch_ids])
        )
    assert_same_rows(view.read(), run_sql(awkward, live_sql.DESTINATION_CHANGES))


def test_destination_changes_are_correct_after_each_batch_with_duplicate_timestamps(
    spark, tmp_path, run
):
    rng = random.Random(3)
    view = live.DestinationChanges(spark, f"{tmp_path}/view")
    max_destination_by_key = {}
    harness = run(view, REPORT_SCHEMA)
    for _ in range(4):
        batch = [
            (imo, at(8 * rng.randrange(9)), rng.choice("ABC"))
            for imo in range(200)
            for _ in range(3)
        ]
        harness.give([report(*point) for point in batch])
        for imo, event_time, destination in batch:
            max_destination_by_key[imo, event_time] = max(
                destination, max_destination_by_key.get((imo, event_time), "")
            )
        run_starts = [
            next(group)
            for _, group in groupby(
                sorted(max_destination_by_key.items()),
                lambda entry: (entry[0][0], entry[1]),
            )
        ]
        expected = [
            (*key, old, new, False)
            for (prev_key, old), (key, new) in zip(run_starts, run_starts[1:])
            if prev_key[0] == key[0]
        ]
        assert_same_rows(view.read(), expected)


def test_batch_updates_state_only_for_affected_day_and_ignores_duplicates(
    spark, tmp_path, run
):
    view = live.DestinationChanges(spark, f"{tmp_path}/view")
    harness = run(view, REPORT_SCHEMA)
    harness.give([report(1, at(hour)) for hour in range(24 * 40)])
    harness.give([report(1, at(100.5), "B")])
    assert harness.state_rows_updated() == 2
    harness.give([report(1, at(100.5), "B"), report(1, at(7))])
    assert harness.state_rows_updated() == 0
    assert_same_rows(
        view.changes(),
        [(1, at(100.5), "A", "B", False, 1), (1, at(101), "B", "A", False, 1)],
    )


def test_late_reports_extend_and_merge_only_affected_sessions(spark, tmp_path, run):
    view = live.TrackingSessions(spark, f"{tmp_path}/view")
    epoch = datetime(1970, 1, 1)
    far_future = datetime(9999, 1, 1, microsecond=1)
    harness = run(view, REPORT_SCHEMA)
    harness.give(
        [
            report(1, event_time)
            for event_time in (
                epoch,
                far_future,
                at(204),
                *(at(hour) for hour in range(0, 200, 2)),
            )
        ]
    )
    harness.give(
        [report(1, epoch + timedelta(hours=1)), report(1, at(3)), report(1, at(201))]
    )
    assert_same_rows(
        view.read().select("first_seen", "n_reports"),
        [(epoch, 2), (at(0), 103), (far_future, 1)],
    )
    assert_same_rows(
        view.changes().filter("change < 0").select("first_seen"),
        [(epoch,), (at(0),), (at(204),)],
    )


def test_distress_alert_is_reemitted_only_for_earlier_report(spark, tmp_path, run):
    def make_aground_report(imo: int, hours: float) -> dict:
        return report(imo, at(hours), status_code=6, latitude=1.0, longitude=2.0)

    view = live.DistressAlerts(
        spark, f"{tmp_path}/view", table(spark, schemas.PORT_SCHEMA, PORTS)
    )
    harness = run(view, REPORT_SCHEMA)
    harness.give([make_aground_report(1, 5), make_aground_report(2, 5)])
    harness.give(
        [
            make_aground_report(1, 5),
            make_aground_report(1, 6),
            make_aground_report(2, 4),
        ]
    )
    assert_same_rows(
        view.table.read().select("imo", "event_time"),
        [(1, at(5)), (2, at(5)), (2, at(4))],
    )
    assert_same_rows(
        view.read().select("imo", "event_time", "city"),
        [(1, at(5), "Alpha"), (2, at(4), "Alpha")],
    )


def test_updated_lookup_files_take_effect_from_next_batch(spark, tmp_path, run):
    codes_path = tmp_path / "codes.csv"
    ports_path = tmp_path / "ports.json"
    codes_path.write_text("Country,Location,Name\nXA,ONE,First\n")
    ports_path.write_text(
        json.dumps([{"CITY": "Alpha", "LATITUDE": 1, "LONGITUDE": 2}])
    )
    enricher = ReloadingEnricher(
        lambda: upkeep.load_location_codes(spark, str(codes_path)),
        lambda: upkeep.load_ports(spark, str(ports_path)),
    )
    job = stages.build_silver_by_ship_job(spark, f"{tmp_path}/silver", enricher)
    harness = run(job, schemas.BRONZE_SCHEMA)
    harness.give([make_log_row(1, 0, 1.0, destinationFromAIS="XA TWO")])
    codes_path.write_text("Country,Location,Name\nXA,TWO,Other\n")
    harness.give([make_log_row(2, 0, 1.0, destinationFromAIS="XA TWO")])
    ports_path.write_text("[]")
    harness.give([make_log_row(3, 0, 1.0, destinationFromAIS="XA TWO")])
    expected = [(1, None, "Alpha"), (2, "Other", "Alpha"), (3, "Other", None)]
    assert_same_rows(job.read().select("imo", "destination", "current_port"), expected)
    assert enricher.current() is enricher.current()
