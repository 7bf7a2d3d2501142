"""Decode, parse, validate and profile raw messages and their report payloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.columns import evaluate_once, decode_utf8
from wakeline.functions.geo import is_valid_position
from wakeline.functions.instants import (
    SECONDS_PER_HOUR,
    floor_timestamp,
    parse_iso_timestamp,
    seconds_between,
)
from wakeline.functions.json_text import (
    is_json_object,
    parse_object_entries,
    parse_object,
    shape,
    tag_strings,
    tagged_json_type,
    untag_string,
)
from wakeline.functions.status import STATUS_LABELS
from wakeline.operators.quantiles import exact_quantiles
from wakeline.schemas import POSITION_FIELDS, REPORT_FIELDS
from wakeline.session import materialize

# Flat report column -> (path in the JSON payload, path in an archived report).
_REPORT_FIELD_MAPPING = {
    "imo": ("imo", "imo"),
    "vessel_name": ("vesselName", "vessel_name"),
    "latitude": ("position.latitude", "pos.latitude"),
    "longitude": ("position.longitude", "pos.longitude"),
    "course": ("position.course", "pos.course"),
    "speed": ("position.speed", "pos.speed"),
    "status_code": ("position.navigationalStatus", "pos.navigational_status"),
    "time_stamp": ("position.timeStamp", "pos.time_stamp"),
    "destination_from_ais": ("destinationFromAIS", "destination_from_ais"),
    "eta": ("etaFromAIS", "eta_from_ais"),
    "destination": ("destination", "destination"),
}
REPORT_COLUMNS = list(_REPORT_FIELD_MAPPING)


def to_bronze(messages: DataFrame) -> DataFrame:
    """Convert messages to bronze rows by decoding the key and value and adding the processing timestamp."""
    return messages.select(
        decode_utf8("msg_key").alias("msg_key"),
        decode_utf8("msg_value").alias("msg_value"),
        F.current_timestamp().alias("created_at"),
    )


def with_payload(bronze: DataFrame) -> DataFrame:
    """Add the parsed report as a ``payload`` struct; null unless the value is a single well-formed JSON object."""
    return bronze.select(
        "*", evaluate_once(parse_object("msg_value", REPORT_FIELDS)).alias("payload")
    )


def parse_reports(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each bronze row into a flat report, preceded by the ``keep`` columns. Invalid input yields nulls."""
    fields = (
        F.col(f"payload.{path}").alias(name)
        for name, (path, _) in _REPORT_FIELD_MAPPING.items()
    )
    return with_payload(bronze).select(*keep, *fields)


def flatten_archive(archive: DataFrame) -> DataFrame:
    """Convert archived reports to the flat report schema."""
    return archive.select(
        *(F.col(path).alias(name) for name, (_, path) in _REPORT_FIELD_MAPPING.items())
    )


def with_rejection_reason(bronze: DataFrame) -> DataFrame:
    """Add ``reason``: the first validation check a bronze row fails, or null if the row is valid."""
    imo = F.col("payload.imo")
    position = F.col("payload.position")
    status = position["navigationalStatus"]
    # Missing and wrongly typed statuses both parse as null. Re-parse as a string to distinguish them.
    raw_status = F.from_json("msg_value", "position struct<navigationalStatus string>")[
        "position"
    ]["navigationalStatus"]
    reason = (
        F.when(F.col("payload").isNull(), "malformed")
        .when(imo.isNull() | (imo < 1), "bad_imo")
        .when(~F.col("msg_key").eqNullSafe(imo.cast("string")), "key_mismatch")
        .when(
            position["latitude"].isNull() | position["longitude"].isNull(),
            "no_position",
        )
        .when(
            ~is_valid_position(position["latitude"], position["longitude"]),
            "position_range",
        )
        .when(parse_iso_timestamp(position["timeStamp"]).isNull(), "bad_time")
        .when(
            F.when(status.isNull(), raw_status.isNotNull()).otherwise(
                ~status.isin(*STATUS_LABELS)
            ),
            "bad_status",
        )
    )
    return with_payload(bronze).select(*bronze.columns, reason.alias("reason"))


def profile_payload_fields(bronze: DataFrame) -> DataFrame:
    """Profile top-level and ``position`` fields: JSON types, row counts, and first and last seen times.

    Payloads have few distinct shapes, so rows are aggregated by shape before the fields are exploded.
    """
    aggregations = (
        F.sum("n_rows").alias("n_rows"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    stat_columns = {
        "n_rows": F.lit(1),
        "first_seen": F.col("created_at"),
        "last_seen": F.col("created_at"),
    }
    shape_stats = (
        bronze.filter(is_json_object("msg_value"))
        .withColumns(stat_columns)
        .groupBy(shape("msg_value").alias("shape"))
        .agg(*aggregations)
    )
    top_level_entries = shape_stats.select(
        *stat_columns, F.inline(parse_object_entries(tag_strings("shape")))
    )
    name = untag_string(F.col("key"))
    value = F.col("value")

    def describe_field(
        path: Column, tagged_value: Column, is_declared: Column
    ) -> Column:
        return F.struct(
            path.alias("field"),
            tagged_json_type(tagged_value).alias("json_type"),
            is_declared.alias("declared"),
        )

    def describe_position_field(entry: Column) -> Column:
        key = untag_string(entry["key"])
        return describe_field(
            F.concat(F.lit("position."), key),
            entry["value"],
            key.isin(*POSITION_FIELDS),
        )

    top_level_field = F.array(describe_field(name, value, name.isin(*REPORT_FIELDS)))
    is_position = (name == "position") & (tagged_json_type(value) == "object")
    field_structs = F.when(
        is_position,
        F.concat(
            top_level_field,
            F.transform(parse_object_entries(value), describe_position_field),
        ),
    ).otherwise(top_level_field)
    fields = top_level_entries.select(*stat_columns, F.inline(field_structs))
    return fields.groupBy("field", "json_type").agg(
        *aggregations, F.max("declared").alias("declared")
    )


def ingest_lag(bronze: DataFrame, late_seconds: float = SECONDS_PER_HOUR) -> DataFrame:
    """Summarize the lag from event time to ingestion time, in seconds, per ingest hour."""
    raw_timestamp = parse_object("msg_value", {"position": "struct<timeStamp string>"})[
        "position"
    ]["timeStamp"]
    lags = materialize(
        bronze.select(
            "created_at", evaluate_once(raw_timestamp).alias("time_stamp")
        ).select(
            floor_timestamp("created_at", SECONDS_PER_HOUR).alias("ingest_hour"),
            seconds_between(parse_iso_timestamp("time_stamp"), "created_at").alias(
                "lag"
            ),
        )
    )
    counts = lags.groupBy("ingest_hour").agg(
        F.count("*").alias("n_rows"),
        F.count("lag").alias("n_timed"),
        F.count_if(F.col("lag") > late_seconds).alias("n_late"),
        F.count_if(F.col("lag") < 0).alias("n_future"),
        F.max("lag").alias("max_lag"),
    )
    quantiles = exact_quantiles(
        lags, ["ingest_hour"], "lag", {"median_lag": 0.5, "p95_lag": 0.95}
    )
    return counts.join(quantiles, "ingest_hour", "left").select(
        *counts.columns[:-1], "median_lag", "p95_lag", "max_lag"
    )
