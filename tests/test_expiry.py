"""Tests that the TTL bounds streaming state and that late rows are still processed after their state expires."""

from __future__ import annotations

import random
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_same_rows,
    at,
    configured,
    with_task_retry,
    run_sql,
    table,
)
from tests.test_jobs_match_sql import SQL_BY_JOB
from tests.test_live_views import PORTS, StreamingJobHarness, make_log_row
from tests.test_streams import SOURCE_TABLES, IncrementalSource
from wakeline import schemas
from wakeline.operators.enrichment import Enricher, Rules
from wakeline.plans import feed_sql, inputs, live_sql
from wakeline.plans.catalog import JOBS
from wakeline.sources import stores
from wakeline.sources.folder import HadoopDirectory
from wakeline.sources.tables import TABLE_SCHEMAS, read_table
from wakeline.streaming import live, stages
from wakeline.streaming.expiry import StateTTL


@pytest.fixture
def run(spark, tmp_path):
    yield lambda job, schema: StreamingJobHarness(spark, tmp_path, job, schema)
    for query in spark.streams.active:
        query.stop()


def thin_silver(spark, base_dir, enricher: Enricher, memory_hours: float):
    def read_bronze():
        return spark.read.schema(schemas.BRONZE_SCHEMA).parquet(f"{base_dir}/source")

    return stages.build_closest_approach_view(
        spark,
        f"{base_dir}/silver",
        enricher,
        bronze=read_bronze,
        memory_hours=memory_hours,
    )


def get_state_metrics(harness: StreamingJobHarness, metric_name: str) -> list[int]:
    """Return a state metric for each non-empty micro-batch of the last query, summed over its state operators."""
    batches = [
        progress
        for progress in harness.queries[-1].recentProgress
        if progress.numInputRows
    ]
    return [
        sum(getattr(operator, metric_name) for operator in batch.stateOperators)
        for batch in batches
    ]


def make_message(value: bytes | None, broker_time: datetime) -> dict:
    return {"msg_key": b"1", "msg_value": value, "broker_time": broker_time}


def test_closest_approach_silver_evicts_old_state_and_applies_late_updates(
    spark, tmp_path, run
):
    lookup_dfs = table(spark, schemas.LOCATION_CODE_SCHEMA, []), table(
        spark, schemas.PORT_SCHEMA, PORTS
    )
    view = thin_silver(
        spark, tmp_path, Enricher(*lookup_dfs, Rules(on_globe=False)), memory_hours=1
    )
    harness = run(view, schemas.BRONZE_SCHEMA)
    imos = (None, 1, 2)
    for day in range(5):
        harness.give(
            [make_log_row(imo, 0, 1.5, created_hours=24 * day) for imo in imos]
        )
    assert get_state_metrics(harness, "numRowsTotal") == [3, 6, 6, 6, 6]

    harness.give(
        [
            make_log_row(None, 0, 1.5),
            make_log_row(1, 0, 1.9),
            make_log_row(2, 0, 1.2),
            make_log_row(3, 0, 1.8),
        ]
    )
    assert get_state_metrics(harness, "numRowsDroppedByWatermark")[-1] == 4
    assert_same_rows(view.table.read(5).select("imo", "latitude"), [(2, 1.2), (3, 1.8)])
    later_rows = [(at(24 * day), imo, 1.5) for day in range(1, 5) for imo in imos]
    updated_rows = [
        (at(0), None, 1.5),
        (at(0), 1, 1.5),
        (at(0), 2, 1.2),
        (at(0), 3, 1.8),
    ]
    assert_same_rows(
        view.read().select("created_at", "imo", "latitude"), updated_rows + later_rows
    )


def test_late_messages_are_deduplicated_after_state_expires(spark, tmp_path, run):
    view = live.DistinctMessages(spark, f"{tmp_path}/view", memory_hours=0)
    harness = run(view, schemas.MESSAGE_SCHEMA)
    epoch = datetime(1970, 1, 1)
    for day in range(4):
        harness.give(
            [
                make_message(value, time)
                for value in (b"a", None)
                for time in (at(24 * day), epoch)
            ]
        )
    assert get_state_metrics(harness, "numRowsTotal") == [2, 4, 4, 4]
    for _ in range(2):
        harness.give([make_message(value, at(5)) for value in (b"a", None, b"", b"")])
    expected = [
        (time.date(), "1", value)
        for value in ("a", None)
        for time in (epoch, *map(at, range(0, 96, 24)))
    ]
    assert_same_rows(view.read(), [*expected, (at(0).date(), "1", "")])


def test_future_timestamp_does_not_expire_current_state(spark, tmp_path, run):
    view = live.DistinctMessages(spark, f"{tmp_path}/view")
    harness = run(view, schemas.MESSAGE_SCHEMA)
    now = datetime.now()
    for _ in range(3):
        harness.give(
            [make_message(b"a", now), make_message(b"a", datetime(9999, 1, 1))]
        )
    assert get_state_metrics(harness, "numRowsDroppedByWatermark") == [0, 0, 0]
    assert view.read().count() == 2


@pytest.mark.parametrize("name", ["thin_silver", "messages", "status_counts"])
def test_out_of_order_rows_match_batch_result_with_zero_ttl(
    spark, awkward, tmp_path, run, name
):
    if name == "thin_silver":
        view = thin_silver(
            spark,
            tmp_path,
            inputs.enricher(spark, awkward, Rules(on_globe=False)),
            memory_hours=0,
        )
        source = "bronze_log"
        reference_sql = feed_sql.CLOSEST_APPROACH_PER_BATCH
    elif name == "messages":
        view = live.DistinctMessages(spark, f"{tmp_path}/view", memory_hours=0)
        source = "topic_messages"
        reference_sql = live_sql.DISTINCT_MESSAGES
    else:
        view = live.StatusCounts(spark, f"{tmp_path}/view", memory_hours=0)
        source = "bronze_log"
        reference_sql = live_sql.STATUS_COUNTS
    harness = run(view, TABLE_SCHEMAS[source])
    rows = read_table(spark, awkward, source).toArrow()
    batch_assignments = random.Random(0).choices(range(4), k=len(rows))
    for batch_id in range(4):
        harness.give(
            rows.filter(
                [assigned_batch == batch_id for assigned_batch in batch_assignments]
            )
        )
    assert sum(get_state_metrics(harness, "numRowsDroppedByWatermark")) > 0
    assert_same_rows(view.read(), run_sql(awkward, reference_sql))


@pytest.mark.parametrize(
    "name", ["enrich_silver_stream", "stream_dedupe_messages", "stream_status_counts"]
)
def test_exactly_once_across_restarts_task_retries_crash_and_ttl_increase(
    spark, awkward, tmp_path, monkeypatch, name
):
    def run_job(memory_hours: float):
        with configured(spark, {"spark.sql.shuffle.partitions": 2}):
            return JOBS[name](
                spark, source.path, f"{tmp_path}/out", memory_hours=memory_hours
            )

    def crash_after_last_append(directory: HadoopDirectory, *names: str) -> None:
        original_rename(directory, *names)
        if not directory.path.endswith(("/late", "/tallies")):
            raise OSError("made-up failure of the storage")

    source = IncrementalSource(
        awkward, tmp_path, SOURCE_TABLES[name], shares=(1, 1, 1, 1)
    )
    marker_dir = tmp_path / "losses"
    original_rename = HadoopDirectory.rename
    original_conform = stores._conform
    for _ in range(2):
        source.land_next()
        run_job(0)
    source.land_next()
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up failure"
    ):
        patch.setattr(HadoopDirectory, "rename", crash_after_last_append)
        patch.setattr(
            stores,
            "_conform",
            lambda df, schema: with_task_retry(
                original_conform(df, schema), marker_dir
            ),
        )
        run_job(0)
    source.land_next()
    assert_same_rows(run_job(10_000), run_sql(awkward, SQL_BY_JOB[name]))
    assert any(marker_dir.iterdir())


def test_rejects_negative_ttl():
    with pytest.raises(ValueError, match="memory"):
        StateTTL("created_at", -1)
