"""Process fleet snapshots: the responses from polling a feed for the state of all its ships."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.columns import bind, null_if_empty, evaluate_once
from wakeline.functions.instants import seconds_between
from wakeline.functions.json_text import (
    parse_array,
    parse_object_array,
    tag_strings,
    tag_key,
    tagged_json_type,
    untag_string,
)
from wakeline.operators.slicing import SlicePlan
from wakeline.session import materialize

HTTP_OK = 200
HTTP_UNAUTHORIZED = 401
HTTP_TOO_MANY_REQUESTS = 429
POLL_OUTCOMES = ("ok", "empty", "unreadable", "auth", "rate_limited", "failed")

_POLL_COLUMNS = ["snapshot_id", "feed_id", "polled_at", "http_status"]


def explode_snapshots(snapshots: DataFrame) -> DataFrame:
    """Explode each successful response into one row per object, with its 1-based array index and JSON text."""
    entries = snapshots.filter(F.col("http_status") == HTTP_OK).select(
        "snapshot_id", F.posexplode(parse_object_array("body"))
    )
    return entries.select(
        "snapshot_id",
        (F.col("pos") + 1).alias("entry_no"),
        F.col("col").alias("report"),
    ).filter(F.col("report").isNotNull())


def filter_entries_with_imo(entries: DataFrame) -> DataFrame:
    """Keep entries whose IMO is a non-empty string or a non-zero number, and add it as ``imo_text``."""
    imo = F.col("_imo")
    json_type = tagged_json_type(F.col("_imo"))
    # A number that overflows a double is parsed as a quoted "Infinity".
    unquoted = F.btrim(imo, F.lit('"'))
    is_nonzero_number = (json_type == "number") & (unquoted.try_cast("double") != 0)
    imo_text = F.when(json_type == "string", null_if_empty(untag_string(imo))).when(
        is_nonzero_number, unquoted
    )
    keyed_entries = entries.select(
        "*", evaluate_once(_extract_tagged_imo(F.col("report"))).alias("_imo")
    ).withColumn("imo_text", imo_text)
    return keyed_entries.filter(F.col("imo_text").isNotNull()).drop("_imo")


def to_messages(snapshots: DataFrame) -> DataFrame:
    """Build one message per entry with an IMO, keyed by IMO so the broker preserves per-ship ordering."""
    return filter_entries_with_imo(explode_snapshots(snapshots)).select(
        "snapshot_id",
        "entry_no",
        F.encode("imo_text", "UTF-8").alias("msg_key"),
        F.encode("report", "UTF-8").alias("msg_value"),
    )


def classify_polls(snapshots: DataFrame) -> DataFrame:
    """Return each poll with its ``outcome``, one of :data:`POLL_OUTCOMES`, and its response array length, if any."""
    status = F.col("http_status")
    n_entries = F.col("n_entries")
    is_json_null = F.col("body").rlike(r"\A[ \t\r\n]*+null[ \t\r\n]*+\z")
    outcome = (
        F.when(status == HTTP_UNAUTHORIZED, "auth")
        .when(status == HTTP_TOO_MANY_REQUESTS, "rate_limited")
        .when(status != HTTP_OK, "failed")
        .when(n_entries > 0, "ok")
        .when((n_entries == 0) | is_json_null, "empty")
        .otherwise("unreadable")
    )
    with_entry_counts = snapshots.select(
        "*",
        evaluate_once(
            F.when(status == HTTP_OK, F.array_size(parse_array("body")))
        ).alias("n_entries"),
    )
    return with_entry_counts.select(
        *_POLL_COLUMNS, outcome.alias("outcome"), "n_entries"
    )


def poll_health(snapshots: DataFrame) -> DataFrame:
    """Return each feed's poll counts by outcome and the longest gap between polls that returned data."""
    polls = materialize(classify_polls(snapshots))
    slice_plan = _plan_feed_slices(snapshots)
    is_ok = F.col("outcome") == "ok"
    gaps = (
        slice_plan.with_previous(polls.filter(is_ok), "_previous", F.col("polled_at"))
        .groupBy("feed_id")
        .agg(F.max(seconds_between("_previous", "polled_at")).alias("max_gap_seconds"))
    )
    counts = polls.groupBy("feed_id").agg(
        F.count("*").alias("n_polls"),
        *(
            F.count_if(F.col("outcome") == outcome).alias(f"n_{outcome}")
            for outcome in POLL_OUTCOMES
        ),
        F.coalesce(F.sum("n_entries"), F.lit(0)).alias("n_entries"),
    )
    return counts.join(gaps, "feed_id", "left")


def snapshot_changes(snapshots: DataFrame) -> DataFrame:
    """Compare each successful, non-empty snapshot with the previous one from the same feed.

    Each snapshot is already a single row, so it is reduced map-side to its IMOs and their timestamps, and only
    that summary is shuffled.
    """
    entries = snapshots.filter(F.col("http_status") == HTTP_OK).select(
        *_POLL_COLUMNS, evaluate_once(parse_object_array("body")).alias("_reports")
    )
    ships = entries.filter(F.array_size("_reports") > 0).select(
        *_POLL_COLUMNS,
        evaluate_once(_latest_timestamp_per_ship("_reports")).alias("_ships"),
    )
    summaries = ships.select(
        *_POLL_COLUMNS,
        F.col("_ships.imo").alias("imos"),
        F.transform("_ships", lambda ship: F.to_json(ship)).alias("states"),
    )
    pairs = _plan_feed_slices(snapshots).with_previous(
        summaries, "_previous", F.struct("snapshot_id", "imos", "states")
    )

    def size_or_zero(array: Column) -> Column:
        return F.coalesce(F.array_size(array), F.lit(0)).cast("long")

    n_common = size_or_zero(F.array_intersect("imos", "_previous.imos"))
    n_unchanged = size_or_zero(F.array_intersect("states", "_previous.states"))
    return pairs.select(
        "snapshot_id",
        "feed_id",
        F.col("_previous.snapshot_id").alias("previous_id"),
        (size_or_zero(F.col("imos")) - n_common).alias("n_appeared"),
        (size_or_zero(F.col("_previous.imos")) - n_common).alias("n_vanished"),
        (n_common - n_unchanged).alias("n_updated"),
        n_unchanged.alias("n_unchanged"),
    )


def _plan_feed_slices(snapshots: DataFrame) -> SlicePlan:
    return SlicePlan.plan(snapshots, ["feed_id"], ["polled_at", "snapshot_id"])


def _extract_tagged_imo(report: Column) -> Column:
    """Extract a report's IMO as a tagged JSON value. Nearly all are plain integers, which skip tagging."""
    key = tag_key("imo")
    integer_imo = F.from_json(report, "imo bigint")["imo"].cast("string")
    return F.coalesce(
        integer_imo, F.from_json(tag_strings(report), f"{key} string")[key]
    )


def _latest_timestamp_per_ship(reports_col: str) -> Column:
    """Return the maximum timestamp per IMO in a report array, keeping only positive integer IMOs of any size."""

    def parse_ship(report: Column) -> Column:
        timestamp = F.from_json(report, "position struct<timeStamp string>")[
            "position"
        ]["timeStamp"]
        return F.struct(
            _extract_tagged_imo(report).alias("imo"), timestamp.alias("stamp")
        )

    def keep_last_per_imo(ships: Column) -> Column:
        return F.filter(
            ships,
            lambda ship, index: ~ship["imo"].eqNullSafe(F.get(ships, index + 1)["imo"]),
        )

    valid_ships = F.filter(
        F.transform(reports_col, parse_ship),
        lambda ship: ship["imo"].rlike(r"\A[1-9]\d*\z"),
    )
    return bind(F.sort_array(valid_ships), keep_last_per_imo)
