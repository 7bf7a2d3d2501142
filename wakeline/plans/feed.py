"""Ingestion jobs from the feed to the silver table, with health checks for each stage."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline import schemas
from wakeline.functions.instants import parse_iso_timestamp
from wakeline.operators import fleet, reports, snapshots
from wakeline.operators.enrichment import Rules, summarize_dropped_reports
from wakeline.plans import inputs
from wakeline.session import resolve_output_dir
from wakeline.sources.stores import NUM_SHIP_BUCKETS, ShipBucketedTable, publish
from wakeline.sources.tables import stream_table
from wakeline.sources.topics import FileTopic
from wakeline.streaming import stages
from wakeline.streaming.expiry import STATE_TTL_HOURS
from wakeline.streaming.job import ForeachBatchJob
from wakeline.streaming.system import TrackingPipeline

log = logging.getLogger(__name__)


def publish_snapshots(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the landed snapshots as one message per ship, and record the polls that returned no data.

    Only polls with HTTP status 200 whose entire body is a JSON array are published. Each object with an imo (a
    non-empty string or a non-zero number) becomes a message keyed by that imo, including unchanged ships:
    deduplication is left to consumers. Returns the topic's messages, each with its source snapshot and its index
    in that snapshot.
    """
    out = resolve_output_dir(spark, out, "publish")
    source = stream_table(spark, data_dir, "fleet_snapshots", costly=True)
    audit_query = stages.build_poll_audit_job(spark, f"{out}/failed_polls").start(
        source, f"{out}/checkpoints/failed_polls"
    )
    try:
        messages = stages.Publisher(spark, FileTopic(f"{out}/topic")).catch_up(
            source, f"{out}/checkpoints/publish"
        )
    finally:
        audit_query.awaitTermination()
    return messages.select(
        "snapshot_id",
        "entry_no",
        *(F.col(name).cast("string") for name in ("msg_key", "msg_value")),
    )


def ingest_topic(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Append the topic's raw messages to the bronze table.

    Nothing is parsed or filtered, so payloads that the current parser cannot read are retained. Returns bronze.
    """
    out = resolve_output_dir(spark, out, "ingest")
    messages = stream_table(spark, data_dir, "topic_messages")
    return stages.build_bronze_ingest_job(spark, f"{out}/bronze").catch_up(
        messages, f"{out}/checkpoints/bronze"
    )


def enrich_all_reports(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream bronze into silver with one enriched row per report, including open-sea positions.

    Adds the status label, the place name for the crew-entered destination code and, unless the ship is under
    engine, the nearest port within one degree. Duplicates and malformed payloads are retained, so silver and bronze
    always have the same row count. Returns silver.
    """
    out = resolve_output_dir(spark, out, "enrich")
    job = stages.build_silver_enrichment_job(
        spark, f"{out}/silver", inputs.enricher(spark, data_dir)
    )
    return job.catch_up(
        stream_table(spark, data_dir, "bronze_log", costly=True),
        f"{out}/checkpoints/silver",
    )


def enrich_with_changing_lists(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Stream bronze into silver, using the location code and port tables as of the start of each micro-batch.

    Reference data can be corrected while the stream runs. Added codes and removed ports take effect from the next
    batch; rows already written are never updated. Returns silver, with each row's ingestion time.
    """
    out = resolve_output_dir(spark, out, "enrich")
    job = stages.build_silver_by_ship_job(
        spark,
        f"{out}/silver",
        inputs.build_reloading_enricher(spark, data_dir),
        table_format,
    )
    return job.catch_up(
        stream_table(spark, data_dir, "bronze_log", costly=True),
        f"{out}/checkpoints/silver",
    )


def store_by_ship(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    imo: int | None = None,
    table_format: str = "parquet",
    buckets: int = NUM_SHIP_BUCKETS,
) -> DataFrame:
    """Incrementally append the history to a table bucketed by ship, so single-ship lookups scan little data.

    Returns the stored rows, filtered to one ship if ``imo`` is given, each with its source file (``block``).
    Rerunning with the same ``out`` appends only new data. A backlog is processed in a few large batches, so this
    job can also compact a table that was built from many small ones.
    """
    out = resolve_output_dir(spark, out, "by_ship")
    table = ShipBucketedTable(
        spark, f"{out}/table", schemas.HISTORY_SCHEMA, table_format, buckets
    )
    ForeachBatchJob(table).start(
        stream_table(spark, data_dir, "position_history"), f"{out}/checkpoint"
    ).awaitTermination()
    return (table.read() if imo is None else table.ship(imo)).withColumn(
        "block", F.input_file_name()
    )


def serve_from_silver(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    imo: int | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Bring silver up to date with bronze, then serve each ship's marker and trail from the persisted table.

    A ship's marker is its latest row and has ``seq`` 0; its trail starts at 1. If ``imo`` is given, only that ship
    is returned and only its bucket is read. Rerunning with the same ``out`` ingests only new data and includes it
    in the result.
    """
    out = resolve_output_dir(spark, out, "serve")
    job = stages.build_silver_by_ship_job(
        spark, f"{out}/silver", inputs.enricher(spark, data_dir), table_format
    )
    job.start(
        stream_table(spark, data_dir, "bronze_log", costly=True),
        f"{out}/checkpoints/silver",
    ).awaitTermination()
    silver = ShipBucketedTable(
        spark, f"{out}/silver", schemas.SILVER_SCHEMA, table_format
    )
    return fleet.build_markers_and_trails(
        silver.read() if imo is None else silver.ship(imo), imo
    )


def enrich_silver_stream(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    table_format: str = "parquet",
    memory_hours: float = STATE_TTL_HOURS,
) -> DataFrame:
    """Stream bronze into a closest-approach silver table, keeping the report nearest a port per batch and ship.

    Intended for users who only need port approaches. A batch is the set of bronze rows sharing an ingestion time.
    Reports with no port within one degree are dropped, coordinates are not range-checked and the search does not
    wrap around the antimeridian. ``memory_hours`` is the state TTL; it bounds state size without affecting results.
    """
    out = resolve_output_dir(spark, out, "closest")
    enricher = inputs.enricher(spark, data_dir, Rules(on_globe=False))
    job = stages.build_closest_approach_view(
        spark,
        f"{out}/silver",
        enricher,
        table_format,
        lambda: inputs.bronze(spark, data_dir),
        memory_hours,
    )
    return job.catch_up(
        stream_table(spark, data_dir, "bronze_log", costly=True),
        f"{out}/checkpoints/silver",
    )


def silver_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports dropped from closest-approach silver by ship and reason, and measure map position lag.

    Each report either has no position, has no port within one degree, is outranked by a closer one in its batch,
    or is kept. ``hours_behind`` is the gap between the latest kept event time and the latest one in bronze; it
    keeps growing while a ship is on the open sea.
    """
    parsed = reports.parse_reports(inputs.bronze(spark, data_dir), keep=["created_at"])
    return summarize_dropped_reports(parsed, inputs.ports(spark, data_dir))


def feed_to_fleet_map(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run the pipeline end to end, from the landed snapshots to the map export of each ship's latest position.

    Returns one row per ship: its silver row with the greatest timestamp string, its marker colour and its report
    count. Each stage has its own checkpoint, so the job can be stopped at any point and resumed.
    """
    pipeline = TrackingPipeline(
        spark,
        resolve_output_dir(spark, out, "system"),
        inputs.enricher(spark, data_dir),
    )
    return pipeline.catch_up(
        stream_table(spark, data_dir, "fleet_snapshots", costly=True)
    )


def parse_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse bronze into flat, typed reports.

    Returns one row per bronze row. A payload that is not a JSON object yields all nulls; a type mismatch nulls only
    that field. Values are not range-checked, so the result shows what was actually sent.
    """
    parsed = reports.parse_reports(inputs.bronze(spark, data_dir))
    insert_at = parsed.columns.index("time_stamp") + 1
    return parsed.select(
        *parsed.columns[:insert_at],
        parse_iso_timestamp("time_stamp").alias("event_time"),
        *parsed.columns[insert_at:],
    )


def validate_bronze(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Split bronze into accepted and quarantined rows, count them by reason, and return the quarantined rows.

    The rejection reason is the first of these that applies: malformed, bad_imo, key_mismatch, no_position,
    position_range, bad_time, bad_status. Unknown fields are ignored.

    Both outputs are computed in one pass and published together, as the partitions ``verdict=accepted`` and
    ``verdict=quarantined``.
    """
    out = resolve_output_dir(spark, out, "validate")
    validated = reports.with_rejection_reason(inputs.bronze(spark, data_dir))
    verdict = F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined")
    published = publish(
        validated.withColumn("verdict", verdict),
        f"{out}/checked",
        partition_by=["verdict"],
    )
    summary = publish(published.groupBy("verdict", "reason").count(), f"{out}/summary")
    if log.isEnabledFor(logging.INFO):
        for row in summary.collect():
            log.info("%s: %d rows", row["reason"] or row["verdict"], row["count"])
    return published.filter(F.col("verdict") == "quarantined").drop("verdict")


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile bronze for schema drift: which fields occur, their JSON types, and whether the schema declares them.

    Returns one row per field (top-level or nested in the position) and type, with first-seen and last-seen times.
    A new row is the first sign that a feed has changed its format.
    """
    return reports.profile_payload_fields(inputs.bronze(spark, data_dir))


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly statistics on the lag between event time and ingestion into bronze.

    Returns exact lag quantiles in seconds, and counts of reports that are over an hour late or future-dated.
    Use it to decide how long a live view must wait for late data before an hourly window is complete.
    """
    return reports.ingest_lag(inputs.bronze(spark, data_dir))


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize poll outcomes and data freshness for each feed.

    A poll is ok, empty, unreadable, unauthorized (401), rate-limited (429) or failed. The longest gap is measured
    between consecutive ok polls and shows how stale the map could get.
    """
    return snapshots.poll_health(inputs.snapshots(spark, data_dir))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the added, removed, updated and unchanged ships in each snapshot.

    Each parseable, non-empty snapshot is compared with the previous one from the same feed. A ship is updated if its
    timestamp string changed. Many unchanged ships mean the feed is polled more often than necessary.
    """
    return snapshots.snapshot_changes(inputs.snapshots(spark, data_dir))
