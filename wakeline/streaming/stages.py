"""Pipeline stages from the feed to the silver table: snapshots -> topic -> bronze -> silver."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wakeline import schemas
from wakeline.operators.enrichment import (
    Enricher,
    ReloadingEnricher,
    closest_approach_order,
    get_closest_approaches,
)
from wakeline.operators.reports import parse_reports, to_bronze
from wakeline.operators.snapshots import classify_polls, to_messages
from wakeline.sources.folder import HadoopDirectory
from wakeline.sources.stores import NUM_SHIP_BUCKETS, BatchTable, ShipBucketedTable
from wakeline.sources.streams import get_last_sink_batch_id
from wakeline.sources.topics import FileTopic, Topic
from wakeline.streaming.expiry import STATE_TTL_HOURS, ExpiringView, StateTTL
from wakeline.streaming.job import (
    AppendJob,
    ForeachBatchJob,
    JobChain,
    StreamJob,
    Transform,
    unchanged,
)
from wakeline.streaming.views import IS_NEW_COLUMN, UpsertView, get_top_row_per_key

# Feeds are polled at this interval, so there is no point in looking for new snapshots more often.
POLL_INTERVAL_SECONDS = 300

# Silver rows with their bronze ingestion timestamp.
_INGEST_TIME_COLUMNS = ["created_at"]
_TIMESTAMPED_SILVER_SCHEMA = f"created_at timestamp, {schemas.SILVER_SCHEMA}"
# Candidate rows also include the nearby port and its distance, so they can be ranked against later rows.
_APPROACH_COLUMNS = ["distance_km", "city", "country"]
_CANDIDATE_SCHEMA = (
    f"{_TIMESTAMPED_SILVER_SCHEMA}, distance_km double, city string, country string"
)


class Publisher(StreamJob):
    """Publishes one keyed message per ship in each snapshot. Polls that returned no data are skipped."""

    def __init__(self, spark: SparkSession, topic: Topic) -> None:
        self._spark, self._topic = spark, topic

    def writer(self, source_df: DataFrame) -> DataStreamWriter:
        return self._topic.publisher(to_messages(source_df))

    def read(self) -> DataFrame:
        return self._topic.read(self._spark)

    def follow(self) -> DataFrame:
        return self._topic.subscribe(self._spark)

    def last_batch(self) -> int | None:
        return (
            get_last_sink_batch_id(self._spark, self._topic.path)
            if isinstance(self._topic, FileTopic)
            else None
        )

    def folder(self) -> HadoopDirectory | None:
        return (
            HadoopDirectory(self._spark, self._topic.path)
            if isinstance(self._topic, FileTopic)
            else None
        )


def build_poll_audit_job(spark: SparkSession, path: str) -> AppendJob:
    """Build a job that records the polls the publisher skips: failed, empty or unparseable."""
    schema = "snapshot_id bigint, feed_id bigint, polled_at timestamp, http_status int, outcome string"
    return AppendJob(
        spark,
        path,
        schema,
        lambda polls_df: classify_polls(polls_df)
        .filter(F.col("outcome") != "ok")
        .drop("n_entries"),
    )


def build_bronze_ingest_job(
    spark: SparkSession, path: str, table_format: str = "parquet"
) -> AppendJob:
    """Build a job that stores every raw message, so silver can be rebuilt when the transformation rules change."""
    return AppendJob(spark, path, schemas.BRONZE_SCHEMA, to_bronze, table_format)


def build_silver_enrichment_job(
    spark: SparkSession, path: str, enricher: Enricher, table_format: str = "parquet"
) -> AppendJob:
    """Build a job that writes one enriched row per bronze row, in arrival order and without a shuffle."""
    return AppendJob(
        spark,
        path,
        schemas.SILVER_SCHEMA,
        lambda bronze_df: enricher.enrich(parse_reports(bronze_df)),
        table_format,
    )


def build_silver_by_ship_job(
    spark: SparkSession,
    path: str,
    enricher: Enricher | ReloadingEnricher,
    table_format: str = "parquet",
    buckets: int = NUM_SHIP_BUCKETS,
) -> ForeachBatchJob:
    """Build a job that writes silver rows with their ingestion timestamp, bucketed for single-ship lookups.

    The enricher is called for each micro-batch, so reloaded reference data takes effect between batches.
    """

    def enrich_batch(bronze: DataFrame) -> DataFrame:
        return enricher.enrich(
            parse_reports(bronze, keep=_INGEST_TIME_COLUMNS), keep=_INGEST_TIME_COLUMNS
        )

    return ForeachBatchJob(
        ShipBucketedTable(
            spark, path, _TIMESTAMPED_SILVER_SCHEMA, table_format, buckets
        ),
        on_batch=enrich_batch,
    )


def build_closest_approach_view(
    spark: SparkSession,
    path: str,
    enricher: Enricher,
    table_format: str = "parquet",
    bronze: Callable[[], DataFrame] | None = None,
    memory_hours: float = STATE_TTL_HOURS,
) -> UpsertView:
    """Build a downsampled silver view that keeps the report closest to a port for each bronze batch and ship.

    A bronze batch is the set of rows sharing a ``created_at``, so the result is independent of micro-batch boundaries.
    If each bronze batch arrives in one micro-batch, the stored rows are the final result. If one is split, its closest
    report so far is kept in state, and an update is appended only when a closer report arrives.

    If ``bronze``, a callable that reads the bronze table, is given, state covers only the last ``memory_hours``, and an
    expired batch that receives more rows is reread in full. A checkpoint once used with ``bronze`` always requires it.
    """
    table = BatchTable(spark, path, _TIMESTAMPED_SILVER_SCHEMA, table_format)
    return _build_min_distance_view(
        table, lambda df: _compute_port_approaches(df, enricher), bronze, memory_hours
    )


def build_reloading_approach_chain(
    spark: SparkSession,
    path: str,
    candidates_path: str,
    enricher: ReloadingEnricher,
    table_format: str = "parquet",
    memory_hours: float = STATE_TTL_HOURS,
) -> JobChain:
    """Build closest-approach jobs that enrich each micro-batch with the reference data current at its start.

    Reference data joined upstream of a stateful operator is fixed at query start. The first job therefore enriches each
    micro-batch and writes its closest reports to ``candidates_path``, which the stateful job reads as a stream. If the
    reference data changes partway through a bronze batch, its rows are ranked by the distances computed on arrival.
    """

    def select_candidates(bronze: DataFrame) -> DataFrame:
        return get_closest_approaches(
            _compute_port_approaches(bronze, enricher.current()),
            _INGEST_TIME_COLUMNS,
            _APPROACH_COLUMNS,
        )

    enrich_job = ForeachBatchJob(
        BatchTable(spark, candidates_path, _CANDIDATE_SCHEMA),
        on_batch=select_candidates,
    )
    table = BatchTable(spark, path, _TIMESTAMPED_SILVER_SCHEMA, table_format)
    return JobChain(
        enrich=enrich_job,
        closest=_build_min_distance_view(
            table, unchanged, enrich_job.read, memory_hours
        ),
    )


def _compute_port_approaches(bronze: DataFrame, enricher: Enricher) -> DataFrame:
    return enricher.approaches(
        parse_reports(bronze, keep=_INGEST_TIME_COLUMNS), keep=_INGEST_TIME_COLUMNS
    )


def _build_min_distance_view(
    table: BatchTable,
    compute_approaches: Transform,
    read_source: Callable[[], DataFrame] | None,
    memory_hours: float,
) -> UpsertView:
    keys = [*_INGEST_TIME_COLUMNS, "imo"]

    def select_closest(df: DataFrame) -> DataFrame:
        return get_top_row_per_key(
            compute_approaches(df), keys, closest_approach_order()
        )

    if read_source is None:
        return UpsertView(
            table, keys, lambda df: select_closest(df).filter(IS_NEW_COLUMN)
        )
    return ExpiringView(
        table,
        keys,
        select_closest,
        read_source,
        StateTTL("created_at", memory_hours),
        changed=IS_NEW_COLUMN,
    )
