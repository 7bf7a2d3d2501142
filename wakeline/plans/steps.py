"""Individual pipeline steps, each run in isolation over a full table.

They show the effect of one transformation on real data: which snapshot entries are dropped, how a raw destination is
parsed, how far a report is from each port. The jobs in the other modules compose the same functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions import display
from wakeline.functions.destinations import (
    first_leg,
    parse_location_code,
    parse_spaced_code,
)
from wakeline.functions.instants import parse_iso_timestamp
from wakeline.functions.status import status_label
from wakeline.operators import fleet, reports, snapshots
from wakeline.operators.destinations import (
    RAW_DESTINATION_COL,
    PlaceNameLookup,
    build_locode_table,
)
from wakeline.operators.enrichment import Rules, get_closest_approaches
from wakeline.operators.ports import BoxIndex, prepare_port_table
from wakeline.plans import inputs
from wakeline.schemas import HISTORY_SCHEMA
from wakeline.session import resolve_output_dir
from wakeline.sources.stores import BatchTable, publish
from wakeline.sources.tables import read_table, stream_table
from wakeline.streaming.job import AppendJob

_REPORT_KEY_COLUMNS = ("imo", "time_stamp")


def explode_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the snapshots into one JSON string per object."""
    return snapshots.explode_snapshots(inputs.snapshots(spark, data_dir))


def filter_valid_imo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot entries that have an IMO number, along with that number."""
    return snapshots.filter_entries_with_imo(explode_snapshot(spark, data_dir)).drop(
        "report"
    )


def encode_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the snapshot entries as messages with a binary key and value."""
    return snapshots.to_messages(inputs.snapshots(spark, data_dir))


def decode_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the key and value of every topic message to strings."""
    return reports.to_bronze(read_table(spark, data_dir, "topic_messages")).drop(
        "created_at"
    )


def bronze_from_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bronze log from the snapshots in one batch, bypassing the topic."""
    return reports.to_bronze(encode_message(spark, data_dir))


def parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each bronze row's value into a report struct, or null if the value is not a JSON object."""
    return reports.with_payload(inputs.bronze(spark, data_dir)).drop("msg_value")


def flatten_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived reports with the position struct flattened."""
    return inputs.read_reports(spark, data_dir)


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ``time_stamp`` and ``eta`` strings of each history row into timestamps."""
    return inputs.history(spark, data_dir).select(
        *_REPORT_KEY_COLUMNS,
        parse_iso_timestamp("time_stamp").alias("event_time"),
        "eta",
        parse_iso_timestamp("eta").alias("eta_time"),
    )


def decode_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each report's status code to its label."""
    return inputs.read_reports(spark, data_dir).select(
        *_REPORT_KEY_COLUMNS, "status_code", status_label("status_code").alias("status")
    )


def split_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each raw destination into its first leg, that leg's tokens, and the code used as the lookup key."""
    leg = first_leg(RAW_DESTINATION_COL)
    parts = zip(
        ("leg", "first_piece", "second_piece", "country", "locode"),
        (leg, *parse_spaced_code(leg), *parse_location_code(leg)),
    )
    return inputs.read_reports(spark, data_dir).select(
        *_REPORT_KEY_COLUMNS,
        RAW_DESTINATION_COL,
        *(value.alias(name) for name, value in parts),
    )


def locode_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location code dimension table from the stored code list."""
    return build_locode_table(inputs.location_codes(spark, data_dir))


def port_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the port dimension table, including labels, from the stored port list."""
    return prepare_port_table(inputs.ports(spark, data_dir))


def mask_current_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's nearest port and its current port under the default and stationary-only rules."""
    labeled_df = inputs.read_reports(spark, data_dir, costly=True).withColumn(
        "navigational_status", status_label("status_code")
    )
    return (
        BoxIndex(inputs.ports(spark, data_dir))
        .nearest(labeled_df)
        .select(
            *_REPORT_KEY_COLUMNS,
            "navigational_status",
            F.when(
                F.col("port").isNotNull(),
                display.format_port_label("port.city", "port.country"),
            ).alias("nearest_port"),
            Rules().current_port().alias("current_port"),
            Rules(stationary_only=True).current_port().alias("stationary_port"),
        )
    )


def silver_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver rows from the full bronze log in one batch."""
    return inputs.enricher(spark, data_dir).enrich(
        reports.parse_reports(inputs.bronze(spark, data_dir))
    )


def closest_approach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ship's single report closest to a port across the full bronze log, with the distance."""
    enricher = inputs.enricher(spark, data_dir, Rules(on_globe=False))
    approaches_df = enricher.approaches(
        reports.parse_reports(inputs.bronze(spark, data_dir))
    )
    return get_closest_approaches(approaches_df)


def ships_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ship's latest position, destination and current port directly from the bronze log."""
    return fleet.get_latest_by_event_time(
        silver_from_bronze(spark, data_dir).filter(F.col("imo").isNotNull())
    )


def stream_static_lookup(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream the bronze log and append each report's destination, resolved against the static location code list."""
    out = resolve_output_dir(spark, out, "destinations")
    place_lookup = PlaceNameLookup(inputs.location_codes(spark, data_dir))

    def resolve_destinations(bronze_df: DataFrame) -> DataFrame:
        return place_lookup.resolve(reports.parse_reports(bronze_df)).select(
            *_REPORT_KEY_COLUMNS, RAW_DESTINATION_COL, "destination"
        )

    job = AppendJob(
        spark,
        f"{out}/table",
        f"imo int, time_stamp string, {RAW_DESTINATION_COL} string, destination string",
        resolve_destinations,
    )
    return job.catch_up(
        stream_table(spark, data_dir, "bronze_log", costly=True), f"{out}/checkpoint"
    )


def silver_sink(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Enrich all archived reports, append them to a silver table as one batch, and return that table."""
    silver = BatchTable(
        spark,
        f"{resolve_output_dir(spark, out, 'append')}/silver",
        HISTORY_SCHEMA,
        table_format,
    )
    silver.append(
        inputs.enricher(spark, data_dir).enrich(
            inputs.read_reports(spark, data_dir, costly=True)
        )
    )
    return silver.read()


def silver_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full position history."""
    return inputs.history(spark, data_dir)


def json_export(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export each ship's latest row and marker color as JSON records, then read them back."""
    markers_df = fleet.get_latest_by_timestamp_text(
        inputs.history(spark, data_dir)
    ).withColumn("color", display.marker_color())
    return publish(
        markers_df,
        f"{resolve_output_dir(spark, out, 'markers')}/latest",
        file_format="json",
    )


def sort_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all history rows by timestamp string, in descending order."""
    return fleet.sort_newest_first(inputs.history(spark, data_dir))


def sort_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each ship's history rows by event time, latest first."""
    return fleet.with_recency_rank(inputs.history(spark, data_dir))


def sort_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the ships alphabetically by current name."""
    return fleet.in_name_order(
        fleet.get_latest_by_timestamp_text(
            inputs.history(spark, data_dir), ["vessel_name"]
        )
    )


def exclude_current_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history rows, excluding those at each ship's current position."""
    return (
        fleet.with_trail_flag(inputs.history(spark, data_dir))
        .filter("on_trail")
        .drop("on_trail")
    )


def status_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the marker and badge styles for every history row."""
    return inputs.history(spark, data_dir).select(
        *_REPORT_KEY_COLUMNS,
        display.fill_missing_text("navigational_status").alias("status"),
        display.marker_color().alias("color"),
        display.marker_rotation().alias("rotation"),
        display.badge_name().alias("badge"),
        display.badge_background().alias("badge_bg"),
        display.badge_foreground().alias("badge_fg"),
    )
