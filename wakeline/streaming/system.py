"""The end-to-end pipeline, from landed snapshots to the map export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wakeline import schemas
from wakeline.functions.display import marker_color
from wakeline.operators.enrichment import Enricher, ReloadingEnricher
from wakeline.operators.fleet import MAP_SORT_COLUMNS
from wakeline.sources.stores import NUM_SHIP_BUCKETS, BatchTable, VersionedTable
from wakeline.sources.topics import FileTopic, Topic
from wakeline.streaming.job import JobChain, all_or_none
from wakeline.streaming.stages import (
    POLL_INTERVAL_SECONDS,
    Publisher,
    build_bronze_ingest_job,
    build_poll_audit_job,
    build_silver_by_ship_job,
)
from wakeline.streaming.views import FleetView

_MAP_MARKER_SCHEMA = f"{schemas.SILVER_SCHEMA}, color string, n_reports bigint"


def map_markers(silver: DataFrame) -> DataFrame:
    """Return each ship's latest row with its marker color and report count. Supports batch and streaming input."""
    ships_df = silver.groupBy("imo").agg(
        F.max(F.struct(*MAP_SORT_COLUMNS)).alias("latest"),
        F.count("*").alias("n_reports"),
    )
    return ships_df.select("imo", "latest.*", "n_reports").select(
        *schemas.SILVER_COLUMNS, marker_color().alias("color"), "n_reports"
    )


class TrackingPipeline:
    """Runs the publisher, bronze, silver and JSON map export stages, each with its own checkpoint under ``folder``.

    Stages communicate only through the topic and tables, so each can be stopped and resumed independently.
    ``table_format`` applies to bronze and silver. Silver is bucketed by ship.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        enricher: Enricher | ReloadingEnricher,
        topic: Topic | None = None,
        table_format: str = "parquet",
        ship_buckets: int = NUM_SHIP_BUCKETS,
    ) -> None:
        self.topic = topic or FileTopic(f"{folder}/topic")
        self.failed_polls = build_poll_audit_job(spark, f"{folder}/failed_polls")
        self.bronze = build_bronze_ingest_job(spark, f"{folder}/bronze", table_format)
        self.silver = build_silver_by_ship_job(
            spark, f"{folder}/silver", enricher, table_format, ship_buckets
        )
        export_table = VersionedTable(
            spark, f"{folder}/map", _MAP_MARKER_SCHEMA, "json"
        )
        self.map = FleetView(
            BatchTable(spark, f"{folder}/map_changes", _MAP_MARKER_SCHEMA),
            export_table,
            map_markers,
        )
        self._stages = JobChain(
            publish=Publisher(spark, self.topic),
            bronze=self.bronze,
            silver=self.silver,
            map=self.map,
        )
        self._checkpoints = f"{folder}/checkpoints"

    def catch_up(self, snapshots_df: DataFrame) -> DataFrame:
        """Run the stages sequentially until all available snapshots are processed, and return the map export."""
        audit_query = self.failed_polls.start(
            snapshots_df, f"{self._checkpoints}/failed_polls"
        )
        try:
            return self._stages.catch_up(snapshots_df, self._checkpoints)
        finally:
            audit_query.awaitTermination()

    def start(
        self, snapshots_df: DataFrame, every_seconds: float = POLL_INTERVAL_SECONDS
    ) -> list[StreamingQuery]:
        """Start all stages as concurrent queries. If any fails to start, stop the others."""
        with all_or_none() as queries:
            queries.append(
                self.failed_polls.start(
                    snapshots_df, f"{self._checkpoints}/failed_polls", every_seconds
                )
            )
            queries.extend(
                self._stages.start(snapshots_df, self._checkpoints, every_seconds)
            )
        return queries
