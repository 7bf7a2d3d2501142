"""Tests that streaming results are unaffected by batch boundaries, arrival order, restarts and crashes."""

from __future__ import annotations

import json
import os
import random
import shutil
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    at,
    configured,
    with_task_retry,
    to_records,
    run_sql,
    table,
)
from tests.test_jobs_match_sql import SQL_BY_JOB
from wakeline import schemas
from wakeline.plans import feed, feed_sql, inputs, live, live_sql
from wakeline.plans.catalog import JOBS
from wakeline.session import BATCH_BYTES
from wakeline.sources import files, stores, topics
from wakeline.sources.folder import HadoopDirectory
from wakeline.sources.tables import stream_table
from wakeline.streaming.job import CheckpointMismatch
from wakeline.streaming.live import PortEvents, StatusCounts, TrackingSessions
from wakeline.streaming.stages import (
    Publisher,
    build_bronze_ingest_job,
    build_closest_approach_view,
    build_poll_audit_job,
    build_silver_by_ship_job,
)
from wakeline.streaming.system import TrackingPipeline

SOURCE_TABLES = {
    "publish_snapshots": "fleet_snapshots",
    "feed_to_fleet_map": "fleet_snapshots",
    "enrich_all_reports": "bronze_log",
    "enrich_silver_stream": "bronze_log",
    "enrich_with_changing_lists": "bronze_log",
    "serve_from_silver": "bronze_log",
    "stream_latest_positions": "bronze_log",
    "stream_status_counts": "bronze_log",
    "stream_dedupe_messages": "topic_messages",
    "stream_port_events": "position_history",
    "stream_port_traffic": "position_history",
    "stream_tracking_sessions": "position_reports",
    "stream_distress_alerts": "position_reports",
    "stream_destination_changes": "position_reports",
}
# Factories for reading the output tables of selected jobs while those jobs are not running.
OUTPUT_READERS = {
    "enrich_silver_stream": lambda spark, output_dir: build_closest_approach_view(
        spark, f"{output_dir}/silver", enricher=None
    ),
    "stream_port_events": lambda spark, output_dir: PortEvents(
        spark, f"{output_dir}/table"
    ),
    "stream_tracking_sessions": lambda spark, output_dir: TrackingSessions(
        spark, f"{output_dir}/table"
    ),
}


class IncrementalSource:
    """A data directory in which one table lands in randomly split batches, so rows arrive out of event-time order."""

    def __init__(
        self, source: str, folder: Path, name: str, shares=(0.6, 0.38, 0.02)
    ) -> None:
        self.path = str(folder / "data")
        self._table = folder / "data" / f"{name}.parquet"
        self._table.mkdir(parents=True)
        for lookup in ("ports", "location_codes"):
            shutil.copy(f"{source}/{lookup}.parquet", self.path)
        rows = pq.read_table(f"{source}/{name}.parquet")
        batch_ids = random.Random(0).choices(
            range(len(shares)), shares, k=rows.num_rows
        )
        self._waiting = [
            rows.filter([batch_id == i for batch_id in batch_ids])
            for i in range(len(shares))
        ]

    def land_next(self) -> bool:
        if not self._waiting:
            return False
        staging_path = self._table / "_landing"
        pq.write_table(self._waiting.pop(0), staging_path)
        staging_path.rename(self._table / f"part-{len(self._waiting)}.parquet")
        return True


@pytest.mark.parametrize("name", SOURCE_TABLES)
def test_incremental_runs_with_restarts_match_batch_result(
    spark, awkward, tmp_path, name
):
    landing = IncrementalSource(awkward, tmp_path, SOURCE_TABLES[name])
    output_dir = str(tmp_path / "out")
    while landing.land_next():
        JOBS[name](spark, landing.path, output_dir)
    assert_same_rows(
        JOBS[name](spark, landing.path, output_dir), run_sql(awkward, SQL_BY_JOB[name])
    )


def test_bronze_ingests_exactly_once_with_one_timestamp_per_batch(
    spark, awkward, tmp_path
):
    landing = IncrementalSource(awkward, tmp_path, "topic_messages")
    output_dir = str(tmp_path / "out")
    while landing.land_next():
        pass
    with configured(spark, {BATCH_BYTES: 1}):
        feed.ingest_topic(spark, landing.path, output_dir)
    bronze_df = feed.ingest_topic(spark, landing.path, output_dir)
    assert_same_rows(
        bronze_df.drop("created_at"), run_sql(awkward, feed_sql.MESSAGE_TEXTS)
    )
    assert tuple(
        bronze_df.agg(
            F.count_distinct("created_at"), F.count_if(F.col("created_at").isNull())
        ).first()
    ) == (3, 0)


def test_old_responses_are_ingested_once_and_backlog_is_split_into_batches(
    spark, awkward, tmp_path
):
    def write_response(imo: int, days_old: int) -> None:
        response_path = tmp_path / "responses" / "fleet" / f"{imo}.json"
        response_path.parent.mkdir(parents=True, exist_ok=True)
        response_path.write_text(json.dumps([{"imo": imo}]))
        os.utime(response_path, (time.time() - days_old * 86_400,) * 2)

    def catch_up() -> None:
        pipeline.catch_up(
            files.read_responses(spark, f"{tmp_path}/responses", streaming=True)
        )

    pipeline = TrackingPipeline(
        spark, f"{tmp_path}/out", inputs.enricher(spark, awkward)
    )
    write_response(1, days_old=0)
    catch_up()
    for imo, days_old in ((2, 10), (3, 400), (4, 10_000)):
        write_response(imo, days_old)
    with configured(spark, {BATCH_BYTES: 1}):
        catch_up()
    catch_up()
    assert_same_rows(
        pipeline.bronze.read().select("msg_key"), [("1",), ("2",), ("3",), ("4",)]
    )
    assert pipeline.topic.read(spark).select("broker_time").distinct().count() == 4


@pytest.mark.parametrize("name", OUTPUT_READERS)
def test_recovers_from_crashes_before_and_after_commit(
    spark, awkward, tmp_path, monkeypatch, name
):
    landing = IncrementalSource(
        awkward, tmp_path, SOURCE_TABLES[name], shares=(0.5, 0.5)
    )
    output_dir = str(tmp_path / "out")
    landing.land_next()
    before_crash = JOBS[name](spark, landing.path, output_dir).toArrow()
    landing.land_next()

    def run_until_crash(pre_crash_hook) -> None:
        def crash(*args):
            pre_crash_hook(*args)
            raise OSError("made-up failure of the storage")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up"
        ):
            patch.setattr(HadoopDirectory, "rename", crash)
            JOBS[name](spark, landing.path, output_dir)

    run_until_crash(lambda *_: None)
    assert_same_rows(OUTPUT_READERS[name](spark, output_dir).read(), before_crash)
    run_until_crash(HadoopDirectory.rename)
    assert_same_rows(
        JOBS[name](spark, landing.path, output_dir), run_sql(awkward, SQL_BY_JOB[name])
    )


@pytest.mark.parametrize("name", [*OUTPUT_READERS, "enrich_all_reports"])
def test_task_retries_do_not_change_results(
    spark, awkward, tmp_path, monkeypatch, name
):
    landing = IncrementalSource(
        awkward, tmp_path, SOURCE_TABLES[name], shares=(0.5, 0.5)
    )
    failures_dir = tmp_path / "losses"
    original_conform = stores._conform
    # Every source and every append calls _conform, so tasks fail both while reading and after updating their state.
    monkeypatch.setattr(
        stores,
        "_conform",
        lambda df, schema: with_task_retry(original_conform(df, schema), failures_dir),
    )
    while landing.land_next():
        pass
    with configured(spark, {BATCH_BYTES: 1, "spark.sql.shuffle.partitions": 2}):
        assert_same_rows(
            JOBS[name](spark, landing.path, f"{tmp_path}/out"),
            run_sql(awkward, SQL_BY_JOB[name]),
        )
    assert len(list(failures_dir.iterdir())) >= 4


@pytest.mark.parametrize("source", ["fleet_snapshots", "topic_messages", "bronze_log"])
def test_rejects_mismatched_checkpoint(spark, awkward, tmp_path, source):
    job_factories = {
        "fleet_snapshots": lambda path: Publisher(spark, topics.FileTopic(path)),
        "topic_messages": lambda path: build_bronze_ingest_job(spark, path),
        "bronze_log": lambda path: build_silver_by_ship_job(
            spark, path, inputs.build_reloading_enricher(spark, awkward), buckets=1
        ),
    }

    def catch_up(name: str, checkpoint: str) -> int:
        job = job_factories[source](f"{tmp_path}/{name}")
        return job.catch_up(
            stream_table(spark, landing.path, source), f"{tmp_path}/{checkpoint}"
        ).count()

    landing = IncrementalSource(awkward, tmp_path, source)
    landing.land_next()
    catch_up("table", "own")
    shutil.copytree(tmp_path / "own", tmp_path / "backup")
    landing.land_next()
    catch_up("table", "own")
    landing.land_next()
    for name, checkpoint in (("table", "new"), ("table", "backup"), ("other", "own")):
        with pytest.raises(CheckpointMismatch):
            catch_up(name, checkpoint)
    assert catch_up("table", "own") == catch_up("other", "new")


def test_rejects_checkpoint_of_another_table_with_same_batch_id(
    spark, awkward, tmp_path
):
    def catch_up(name: str, checkpoint: str) -> int:
        messages_df = stream_table(spark, landing.path, "topic_messages")
        return (
            build_bronze_ingest_job(spark, f"{tmp_path}/{name}")
            .catch_up(messages_df, f"{tmp_path}/{checkpoint}")
            .count()
        )

    landing = IncrementalSource(awkward, tmp_path, "topic_messages")
    landing.land_next()
    catch_up("early", "of_early")
    landing.land_next()
    n_rows = catch_up("late", "of_late")
    # Both checkpoints have committed one batch, but the second has consumed rows missing from the first table.
    with pytest.raises(CheckpointMismatch, match="another checkpoint"):
        catch_up("early", "of_late")
    shutil.copytree(tmp_path / "of_early", tmp_path / "restored")
    assert catch_up("early", "restored") == n_rows


def test_stops_all_queries_if_one_stage_fails_to_start(spark, awkward, tmp_path):
    landing = IncrementalSource(awkward, tmp_path, "fleet_snapshots")
    (tmp_path / "out" / "silver" / "batch=0").mkdir(parents=True)
    pipeline = TrackingPipeline(
        spark, f"{tmp_path}/out", inputs.build_reloading_enricher(spark, awkward)
    )
    with pytest.raises(CheckpointMismatch, match="checkpoints/silver"):
        pipeline.start(stream_table(spark, landing.path, "fleet_snapshots"))
    assert not spark.streams.active


def test_serve_from_silver_filters_by_imo(spark, awkward, tmp_path):
    records = to_records(feed.serve_from_silver(spark, awkward, str(tmp_path)))
    imo = max(records, key=lambda row: row["seq"])["imo"]
    expected = [tuple(row.values()) for row in records if row["imo"] == imo]
    assert_same_rows(
        feed.serve_from_silver(spark, awkward, str(tmp_path), imo), expected
    )
    assert feed.serve_from_silver(spark, awkward, str(tmp_path), -77).isEmpty()


def test_late_rows_are_written_to_separate_table(spark, awkward, tmp_path):
    live.stream_status_counts(spark, awkward, str(tmp_path))
    assert_same_rows(
        StatusCounts(spark, f"{tmp_path}/table").late_rows.read(),
        run_sql(awkward, live_sql.LATE_ROWS),
    )


def test_failed_polls_are_recorded(spark, awkward, tmp_path):
    feed.publish_snapshots(spark, awkward, str(tmp_path))
    failure_counts_df = (
        build_poll_audit_job(spark, f"{tmp_path}/failed_polls")
        .read()
        .groupBy("feed_id")
        .count()
    )
    assert_same_rows(
        failure_counts_df,
        run_sql(
            awkward,
            f'SELECT feed_id, n_polls - n_ok AS "count" FROM ({feed_sql.POLL_HEALTH})',
        ),
    )


def test_concurrent_stages_produce_expected_fleet_map(spark, awkward, tmp_path):
    landing = IncrementalSource(awkward, tmp_path, "fleet_snapshots")
    pipeline = TrackingPipeline(
        spark, str(tmp_path / "out"), inputs.enricher(spark, awkward)
    )
    expected = run_sql(awkward, feed_sql.FLEET_MAP)
    queries = pipeline.start(
        stream_table(spark, landing.path, "fleet_snapshots"), every_seconds=0.5
    )
    try:
        while landing.land_next():
            time.sleep(1)
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert_same_rows(pipeline.map.read(), expected)
    exported = [
        json.loads(line)
        for file in Path(pipeline.map.fleet.current()).glob("part-*")
        for line in file.read_text().splitlines()
    ]
    assert len(exported) == expected.num_rows and all(
        list(record) == expected.column_names for record in exported
    )


def test_messages_convert_to_and_from_kafka_connector_schema(spark):
    assert topics.open_topic("kafka://a:1,b:2/ships") == topics.KafkaTopic(
        "a:1,b:2", "ships"
    )
    assert topics.open_topic("s3a://bucket/ships") == topics.FileTopic(
        "s3a://bucket/ships"
    )
    kafka_df = topics.to_kafka_columns(
        table(
            spark,
            "snapshot_id bigint, entry_no int, msg_key binary, msg_value binary",
            [(8, 2, b"7", b"{}")],
        )
    )
    headers = [
        {"key": "snapshot_id", "value": b"8"},
        {"key": "entry_no", "value": b"2"},
    ]
    assert to_records(kafka_df) == [{"key": b"7", "value": b"{}", "headers": headers}]
    kafka_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    assert (
        topics.from_kafka_columns(table(spark, kafka_schema, [])).dtypes
        == table(spark, schemas.MESSAGE_SCHEMA, []).dtypes
    )


def test_kafka_batches_are_bounded_and_replays_are_deduplicated(spark):
    topic = topics.KafkaTopic(
        "a:1", "ships", {"startingOffsets": "latest"}, batch_messages=1000
    )
    base_options = {
        "kafka.bootstrap.servers": "a:1",
        "subscribe": "ships",
        "startingOffsets": "latest",
    }
    assert topic.reader_options(streaming=True) == {
        **base_options,
        "maxOffsetsPerTrigger": "1000",
    }
    assert topic.reader_options(streaming=False) == {
        **base_options,
        "includeHeaders": "true",
    }

    def make_headers(snapshot_id: bytes) -> list[dict]:
        return [
            {"key": "snapshot_id", "value": snapshot_id},
            {"key": "entry_no", "value": b"2"},
        ]

    kafka_schema = (
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int, "
        "headers array<struct<key: string, value: binary>>"
    )
    message_headers = [
        make_headers(b"8"),
        make_headers(b"8"),
        make_headers(b"9"),
        None,
        None,
    ]
    kafka_df = table(
        spark,
        kafka_schema,
        [
            (b"7", b"{}", "ships", 0, offset, at(0), 0, headers)
            for offset, headers in enumerate(message_headers)
        ],
    )
    expected = [(0, 8, 2), (2, 9, 2), (3, None, None), (4, None, None)]
    assert_same_rows(
        topics.deduplicate_replays(kafka_df).select(
            "msg_offset", *topics.ORIGIN_COLUMNS
        ),
        expected,
    )
