"""Table maintenance jobs. They write their tables to ``out`` and never modify the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators.destinations import build_locode_table
from wakeline.operators.enrichment import with_refreshed_port
from wakeline.operators.ports import prepare_port_table
from wakeline.operators.upkeep import (
    CurrentPositions,
    SilverArchive,
    deduplicate_history,
)
from wakeline.plans import inputs
from wakeline.session import materialize, resolve_output_dir
from wakeline.sources import files
from wakeline.sources.stores import VersionStore, publish
from wakeline.sources.tables import read_table


def import_location_codes(
    spark: SparkSession, csv_path: str, table_path: str
) -> DataFrame:
    """Load the published location code list and write the lookup table with one name per code."""
    return publish(
        build_locode_table(files.read_location_codes(spark, csv_path)), table_path
    )


def import_ports(spark: SparkSession, json_path: str, table_path: str) -> DataFrame:
    """Load the published port list and write the port table."""
    return publish(prepare_port_table(files.read_ports(spark, json_path)), table_path)


def load_location_codes(spark: SparkSession, location: str) -> DataFrame:
    """Load the location codes from the published CSV file, an imported table, or plain Parquet."""
    if location.endswith(".csv"):
        return files.read_location_codes(spark, location)
    return _read_versioned_or_plain_parquet(spark, location).withColumnRenamed(
        "destination_name", "place_name"
    )


def load_ports(spark: SparkSession, location: str) -> DataFrame:
    """Load the ports from the published JSON file, an imported table, or plain Parquet."""
    if location.endswith(".json"):
        return files.read_ports(spark, location)
    column_mapping = {
        "port_latitude": "latitude",
        "port_longitude": "longitude",
        "current_country": "country",
    }
    return _read_versioned_or_plain_parquet(spark, location).withColumnsRenamed(
        column_mapping
    )


def upsert_latest_positions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert the archived reports into the current positions table, which is initialized from the history.

    An existing row is replaced in full, and only by a strictly newer valid position, so late or duplicate reports
    are harmless. Returns the table with the merge action for each ship: inserted, updated or kept.
    """
    positions = CurrentPositions(
        spark, f"{resolve_output_dir(spark, out, 'upsert')}/current_positions"
    )
    if positions.table.current() is None:
        positions.merge(inputs.history(spark, data_dir))
    positions.merge(inputs.read_reports(spark, data_dir))
    return positions.read()


def merge_reports_into_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Enrich and backfill the archived reports missing from silver, and return the inserted rows.

    Reports are keyed by IMO number and event time, regardless of timestamp format. Existing rows are never modified,
    reports missing either key are rejected, and the job is idempotent.
    """
    silver = SilverArchive(spark, resolve_output_dir(spark, out, "backfill"))
    silver.start_from(inputs.history(spark, data_dir))
    inserted_df = silver.backfill(
        read_table(spark, data_dir, "position_reports"),
        inputs.enricher(spark, data_dir),
    )
    return inserted_df.select(
        "imo",
        "event_time",
        "latitude",
        "longitude",
        "navigational_status",
        "destination",
        "current_port",
    )


def compact_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Deduplicate silver and rewrite it partitioned by day; rows without an event time get their own partition.

    Polling and restarts write the same row many times. Only exact duplicates are merged, and each row records its
    count in ``n_copies``, so no information is lost.
    """
    deduplicated_df = deduplicate_history(inputs.history(spark, data_dir))
    # Adaptive query execution splits large days across several tasks and coalesces small days into one.
    rebalanced_df = deduplicated_df.hint(
        "rebalance", "event_date"
    ).sortWithinPartitions("event_date", "imo")
    return publish(
        rebalanced_df,
        f"{resolve_output_dir(spark, out, 'compact')}/history",
        partition_by=["event_date"],
    )


def refresh_current_ports(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Rewrite silver with ``current_port`` recomputed from the latest port list, and return the changed rows.

    Ports are assigned at write time, so old rows go stale when the port list is corrected. This applies the same
    rule as enrichment and leaves all other columns unchanged.
    """
    history_df = inputs.history(spark, data_dir, costly=True)
    refreshed_df = materialize(
        with_refreshed_port(history_df, inputs.ports(spark, data_dir))
    )
    corrected_df = refreshed_df.withColumn("current_port", F.col("new_port")).select(
        *history_df.columns
    )
    publish(corrected_df, f"{resolve_output_dir(spark, out, 'refresh')}/history")
    return refreshed_df.filter(
        ~F.col("new_port").eqNullSafe(F.col("current_port"))
    ).select(
        "imo",
        "time_stamp",
        "latitude",
        "longitude",
        F.col("current_port").alias("old_port"),
        "new_port",
    )


def _read_versioned_or_plain_parquet(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(VersionStore(spark, location).current() or location)
