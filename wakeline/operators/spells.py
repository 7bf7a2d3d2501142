"""Build per-ship intervals of unchanged state: name history, status intervals, sea stops and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.geo import is_valid_position, plausible_speed
from wakeline.functions.instants import SECONDS_PER_HOUR, hours_between, period_index
from wakeline.operators.ports import RadiusIndex
from wakeline.operators.timeline import POINT_COLUMNS, Timeline

# A ship's state is not assumed to persist across a reporting gap longer than this.
MAX_GAP_HOURS = 6
SESSION_GAP_HOURS = 3


def build_name_history(timeline: Timeline) -> DataFrame:
    """Build an SCD Type 2 history of each ship's name, with contiguous, non-overlapping validity periods."""
    name_runs = timeline.runs(
        timeline.per_instant(F.col("vessel_name") != "", "vessel_name"),
        "vessel_name",
        None,
    )
    return timeline.slicing.with_next(
        name_runs, "valid_to", F.col("event_time")
    ).select(
        "imo",
        F.col("run_no").cast("int").alias("version"),
        "vessel_name",
        F.col("event_time").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        F.col("n_points").alias("n_reports"),
    )


def status_spells(
    timeline: Timeline, max_gap_hours: float = MAX_GAP_HOURS
) -> DataFrame:
    """Build status intervals. Each ends when the next starts, or at its last report if none follows within the gap."""
    status_col = "navigational_status"
    intervals = timeline.runs(
        timeline.per_instant(F.col(status_col).isNotNull(), status_col),
        status_col,
        max_gap_hours,
    )
    intervals = timeline.slicing.with_previous(
        intervals, "previous_status", F.col(status_col)
    )
    intervals = timeline.slicing.with_next(
        intervals, "_next_start", F.col("event_time")
    )
    next_within_gap = hours_between("last_time", "_next_start") <= max_gap_hours
    ended_at = F.when(next_within_gap, F.col("_next_start")).otherwise(
        F.col("last_time")
    )
    return intervals.select(
        "imo",
        F.col("event_time").alias("started_at"),
        ended_at.alias("ended_at"),
        F.col(status_col).alias("status"),
        "previous_status",
        hours_between("event_time", ended_at).alias("hours"),
        F.col("n_points").alias("n_reports"),
    )


def sea_stops(
    timeline: Timeline,
    ports: DataFrame,
    idle_knots: float = 1,
    port_radius_km: float = 25,
    min_hours: float = 2,
) -> DataFrame:
    """Find where ships were stopped or drifting for at least ``min_hours`` with no port within ``port_radius_km``."""
    points = timeline.per_instant(
        is_valid_position() & plausible_speed().isNotNull(),
        "latitude",
        "longitude",
        "speed",
    )
    is_slow = F.col("speed") < idle_knots
    points = (
        RadiusIndex(ports, port_radius_km)
        .nearest(points, wanted=is_slow)
        .withColumn("idle", is_slow & F.col("port").isNull())
    )
    runs = timeline.runs(
        points, "idle", MAX_GAP_HOURS, start=(F.min, F.struct(*POINT_COLUMNS))
    )
    return runs.filter(
        F.col("idle") & (hours_between("event_time", "last_time") >= min_hours)
    ).select(
        "imo",
        F.col("event_time").alias("started_at"),
        F.col("last_time").alias("ended_at"),
        "n_points",
        "start.latitude",
        "start.longitude",
    )


def build_partial_sessions(
    df: DataFrame, max_gap_hours: int = SESSION_GAP_HOURS
) -> DataFrame:
    """Pre-aggregate rows by ship and time bucket. A bucket is one session gap wide, so its rows share a session."""
    return (
        df.groupBy(
            "imo",
            period_index("event_time", max_gap_hours * SECONDS_PER_HOUR).alias(
                "_period"
            ),
        )
        .agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            F.count("*").alias("n_reports"),
            F.max(plausible_speed()).alias("max_speed"),
        )
        .drop("_period")
    )


def merge_sessions(
    sessions: DataFrame, max_gap_hours: int = SESSION_GAP_HOURS
) -> DataFrame:
    """Merge a ship's partial or complete sessions that overlap or are at most ``max_gap_hours`` apart.

    A ship has at most a few per day regardless of its report volume, so the window needs no skew handling.
    """
    ship_window = Window.partitionBy("imo").orderBy("first_seen")
    max_previous_end = F.max("last_seen").over(
        ship_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = hours_between(max_previous_end, "first_seen") <= max_gap_hours
    return (
        sessions.withColumn("_starts", F.when(is_same_session, 0).otherwise(1))
        .withColumn("_session", F.sum("_starts").over(ship_window))
        .groupBy("imo", "_session")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("n_reports").alias("n_reports"),
            F.max("max_speed").alias("max_speed"),
        )
        .drop("_session")
    )
