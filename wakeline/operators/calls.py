"""Port calls, and the voyages between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.columns import evaluate_once
from wakeline.functions.geo import is_valid_position
from wakeline.functions.instants import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    hours_between,
    parse_iso_timestamp,
    start_of_day,
    add_seconds,
    utc_date,
)
from wakeline.functions.status import MOORED, is_port_stay
from wakeline.operators.lookup import LookupTable
from wakeline.operators.quantiles import exact_quantiles
from wakeline.operators.slicing import SlicePlan, with_global_row_number
from wakeline.operators.timeline import Timeline
from wakeline.operators.tracks import exceeds_max_speed
from wakeline.session import materialize

# A ship's consecutive reports from the same port belong to one call if they are at most this far apart.
MAX_CALL_GAP_HOURS = 12

ROUTE_KEYS = ["from_port", "to_port"]
VOYAGE_KEYS = ["imo", "voyage_no"]


def port_calls(
    timeline: Timeline, max_gap_hours: float = MAX_CALL_GAP_HOURS
) -> DataFrame:
    """Return one row per continuous stay of a ship at a port, moored or at anchor. Other reports are ignored."""
    is_moored = F.col("navigational_status") == MOORED
    stays = timeline.rows.filter(is_port_stay()).select(
        "imo",
        "event_time",
        F.col("current_port").alias("port"),
        is_moored.alias("moored"),
    )
    deduplicated = (
        timeline.slicing.gather(stays)
        .groupBy(*timeline.slicing.group, "event_time", "port")
        .agg(F.max("moored").alias("moored"))
    )
    moored_at = (F.min, F.when(F.col("moored"), F.col("event_time")))
    return timeline.runs(
        deduplicated, "port", max_gap_hours, moored_at=moored_at
    ).select(
        "imo",
        F.col("run_no").cast("int").alias("call_no"),
        "port",
        F.col("event_time").alias("arrived_at"),
        F.col("last_time").alias("departed_at"),
        "moored_at",
        hours_between("event_time", "last_time").alias("hours"),
        F.col("n_points").alias("n_reports"),
    )


def with_previous_call(timeline: Timeline, calls: DataFrame) -> DataFrame:
    """Add ``previous`` (port and departure time of the ship's previous call) and set ``event_time`` to the arrival."""
    calls = calls.withColumn("event_time", F.col("arrived_at"))
    return timeline.slicing.with_previous(
        calls, "previous", F.struct("port", "departed_at"), ties=["call_no"]
    )


def build_passages(timeline: Timeline, calls: DataFrame | None = None) -> DataFrame:
    """Return one row per pair of consecutive calls by a ship at different ports."""
    calls = with_previous_call(
        timeline, port_calls(timeline) if calls is None else calls
    )
    port_changes = calls.filter(F.col("previous.port") != F.col("port"))
    return timeline.slicing.with_row_number(
        port_changes, "voyage_no", ties=["call_no"]
    ).select(
        "imo",
        F.col("voyage_no").cast("int").alias("voyage_no"),
        F.col("previous.port").alias("from_port"),
        F.col("port").alias("to_port"),
        "previous.departed_at",
        "arrived_at",
        hours_between("previous.departed_at", "arrived_at").alias("hours"),
    )


def get_voyage_hops(timeline: Timeline, voyages: DataFrame) -> DataFrame:
    """Return track points from departure (exclusive) to arrival (inclusive), each with its hop and ``voyage``."""
    departures = voyages.select(
        "imo",
        F.col("departed_at").alias("event_time"),
        F.struct(*voyages.columns[1:]).alias("voyage"),
    )
    hops = timeline.slicing.as_of(timeline.hops(), departures, "voyage", strict=True)
    return hops.filter(F.col("event_time") <= F.col("voyage.arrived_at"))


def build_voyages(timeline: Timeline) -> DataFrame:
    """Return passages with their track point count and distance sailed. The distance excludes implausibly fast hops."""
    timeline = timeline.narrowed(
        "latitude", "longitude", "navigational_status", "current_port"
    )
    passages = materialize(build_passages(timeline))
    after_departure = F.col("previous.event_time") >= F.col("voyage.departed_at")
    is_valid_hop = after_departure & ~exceeds_max_speed(
        F.col("hop_km"), F.col("hop_hours")
    )
    en_route_points = get_voyage_hops(timeline, passages).select(
        "imo", "voyage.voyage_no", F.when(is_valid_hop, F.col("hop_km")).alias("km")
    )
    # A departure point may also be the last point of the previous voyage, so it is counted separately.
    valid_points = timeline.rows.filter(is_valid_position()).select(
        "imo", F.col("event_time").alias("departed_at")
    )
    join_keys = ["imo", "departed_at"]
    at_departures = LookupTable(passages.select(*join_keys), join_keys).join(
        valid_points, "semi", skewed=False
    )
    departure_points = passages.join(at_departures.distinct(), join_keys).select(
        *VOYAGE_KEYS
    )
    voyage_metrics = (
        en_route_points.unionByName(departure_points, allowMissingColumns=True)
        .groupBy(*VOYAGE_KEYS)
        .agg(F.count("*").alias("n_points"), F.sum("km").alias("sailed_km"))
    )
    return passages.join(voyage_metrics, VOYAGE_KEYS, "left").fillna(
        {"n_points": 0, "sailed_km": 0.0}
    )


def aggregate_port_flows(passages: DataFrame) -> DataFrame:
    """Compute voyage and ship counts, median duration and share of the origin's departures per directed route."""
    passages = materialize(passages.select("imo", *ROUTE_KEYS, "hours"))
    counts = passages.groupBy(*ROUTE_KEYS).agg(
        F.count("*").alias("n_voyages"), F.count_distinct("imo").alias("n_vessels")
    )
    medians = exact_quantiles(passages, ROUTE_KEYS, "hours", {"median_hours": 0.5})
    total_departures = F.sum("n_voyages").over(Window.partitionBy("from_port"))
    return counts.join(medians, ROUTE_KEYS).withColumn(
        "share", F.col("n_voyages") / total_departures
    )


def compute_stay_statistics(calls: DataFrame) -> DataFrame:
    """Compute call and ship counts, stay duration statistics and rank by call count for each port."""
    calls = materialize(calls.select("imo", "port", "hours"))
    counts = calls.groupBy("port").agg(
        F.count("*").alias("n_calls"),
        F.count_distinct("imo").alias("n_vessels"),
        F.avg("hours").alias("mean_hours"),
    )
    quantiles = exact_quantiles(
        calls, ["port"], "hours", {"median_hours": 0.5, "p90_hours": 0.9}
    )
    ports = with_global_row_number(
        counts.join(quantiles, "port"), "_place", [F.desc("n_calls"), F.col("port")]
    )
    ranks = ports.groupBy("n_calls").agg(F.min("_place").cast("int").alias("busy_rank"))
    return ports.join(ranks, "n_calls").select(
        *counts.columns, "median_hours", "p90_hours", "busy_rank"
    )


def anchorage_waits(calls: DataFrame) -> DataFrame:
    """Aggregate berth waiting times per port and arrival date, for calls in which the ship moored."""
    wait_hours = hours_between("arrived_at", "moored_at")
    return (
        calls.filter(F.col("moored_at").isNotNull())
        .groupBy("port", utc_date("arrived_at").alias("day"))
        .agg(
            F.count("*").alias("n_calls"),
            F.count_if(wait_hours > 0).alias("n_waited"),
            F.avg(wait_hours).alias("mean_wait_hours"),
            F.max(wait_hours).alias("max_wait_hours"),
        )
    )


def compute_peak_occupancy(calls: DataFrame) -> DataFrame:
    """Compute the distinct ship count, peak occupancy and earliest time of that peak per port and day.

    Uses a sweep line: calls are split at midnight into +1 and -1 events, whose running sum is the occupancy.
    """
    group_keys = ["port", "day"]
    days = F.sequence(
        F.unix_date(utc_date("arrived_at")), F.unix_date(utc_date("departed_at"))
    )
    daily_calls = materialize(
        calls.select(
            "imo", "port", "arrived_at", "departed_at", F.explode(days).alias("day")
        ).withColumn("day", F.date_from_unix_date("day"))
    )
    start_time = F.greatest("arrived_at", start_of_day("day"))
    # A ship still counts as present at its departure time, so the exclusive end is one microsecond later.
    end_time = F.least(
        add_seconds("departed_at", 1 / MICROS_PER_SECOND),
        add_seconds(start_of_day("day"), SECONDS_PER_DAY),
    )
    deltas = F.array(
        F.struct(start_time.alias("at"), F.lit(1).alias("step")),
        F.struct(end_time.alias("at"), F.lit(-1).alias("step")),
    )
    events = daily_calls.select(*group_keys, F.inline(deltas))
    slicing = SlicePlan.plan(events, group_keys, ["at"])
    net_changes = (
        slicing.gather(events)
        .groupBy(*slicing.group, "at")
        .agg(F.sum("step").alias("step"))
    )
    peaks = (
        slicing.with_running_sum(net_changes, "present", F.col("step"))
        .groupBy(*group_keys)
        .agg(
            F.max("present").alias("peak_vessels"),
            F.min_by("at", F.struct(-F.col("present"), "at")).alias("peak_at"),
        )
    )
    return (
        daily_calls.groupBy(*group_keys)
        .agg(F.count_distinct("imo").alias("n_vessels"))
        .join(peaks, group_keys)
    )


def compute_eta_errors(
    timeline: Timeline, min_hours: float = 6, max_hours: float = 48
) -> DataFrame:
    """Compare each arrival with the last ETA declared en route, ``min_hours`` to ``max_hours`` before arrival."""
    calls = with_previous_call(timeline, port_calls(timeline))
    calls = calls.withColumn(
        "event_time", add_seconds("arrived_at", -min_hours * SECONDS_PER_HOUR)
    )
    declarations = (
        timeline.rows.select(
            "imo",
            "event_time",
            evaluate_once(parse_iso_timestamp("eta")).alias("eta_time"),
        )
        .filter(F.col("eta_time").isNotNull())
        .withColumn(
            "declared", F.struct(F.col("event_time").alias("declared_at"), "eta_time")
        )
    )
    declared_at = F.col("declared.declared_at")
    is_en_route = F.col("previous").isNull() | (
        declared_at > F.col("previous.departed_at")
    )
    return (
        timeline.slicing.as_of(calls, declarations, "declared")
        .filter(is_en_route & (hours_between(declared_at, "arrived_at") <= max_hours))
        .select(
            "imo",
            "arrived_at",
            "port",
            "declared.*",
            hours_between("declared.eta_time", "arrived_at").alias("error_hours"),
        )
    )
