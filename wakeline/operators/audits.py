"""Data quality checks for topic partitions, ship clocks, IMO numbers, crew-entered fields and the port list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.columns import null_if_empty, evaluate_once
from wakeline.functions.geo import is_valid_position, plausible_speed
from wakeline.functions.instants import (
    SECONDS_PER_HOUR,
    hours_between,
    parse_iso_timestamp,
    period_index,
    seconds_between,
)
from wakeline.functions.ship_numbers import imo_validation_error
from wakeline.functions.status import MOORED, is_stationary, is_under_way
from wakeline.operators.calls import build_passages
from wakeline.operators.ports import RadiusIndex
from wakeline.operators.spells import MAX_GAP_HOURS
from wakeline.operators.timeline import Timeline, get_max_row_per_key, filter_timed_rows
from wakeline.session import materialize


def audit_partitions(messages: DataFrame) -> DataFrame:
    """Report the message count, missing offsets and the most frequent key's share for each topic partition.

    Missing offsets indicate expired or lost messages. A hot key can make a whole partition lag, since all
    messages with the same key go to the same partition.
    """
    partition_keys = ["topic", "msg_partition"]
    has_null_key = F.col("msg_key").isNull()
    per_key = messages.groupBy(*partition_keys, "msg_key").agg(
        F.count("*").alias("n"),
        F.min("msg_offset").alias("first"),
        F.max("msg_offset").alias("last"),
    )
    return per_key.groupBy(*partition_keys).agg(
        F.sum("n").alias("n_messages"),
        F.min("first").alias("first_offset"),
        F.max("last").alias("last_offset"),
        (F.max("last") - F.min("first") + 1 - F.sum("n")).alias("n_missing"),
        F.count("msg_key").alias("n_keys"),
        F.sum(F.when(has_null_key, F.col("n")).otherwise(0)).alias("n_keyless"),
        (F.max(F.when(~has_null_key, F.col("n"))) / F.sum("n")).alias(
            "busiest_key_share"
        ),
    )


def clock_faults(
    reports: DataFrame, tolerance_seconds: float = 60, stale_hours: float = 24 * 30
) -> DataFrame:
    """Count each ship's logged reports with a missing, invalid, stale or future timestamp. Requires ``created_at``.

    A future-dated report matters most: it remains the ship's latest report until its timestamp has passed.
    """
    ages = reports.filter(F.col("imo").isNotNull()).select(
        "imo",
        evaluate_once(
            seconds_between(parse_iso_timestamp("time_stamp"), "created_at")
        ).alias("age"),
    )
    is_future = F.col("age") < -tolerance_seconds
    return ages.groupBy("imo").agg(
        F.count("*").alias("n_reports"),
        F.count_if(F.col("age").isNull()).alias("n_untimed"),
        F.count_if(F.col("age") > stale_hours * SECONDS_PER_HOUR).alias("n_reset"),
        F.count_if(is_future).alias("n_ahead"),
        F.max(F.when(is_future, -F.col("age"))).alias("max_ahead_seconds"),
    )


def ship_number_checks(history: DataFrame) -> DataFrame:
    """Count rows and distinct vessel names per IMO number, and put any validation error in ``fault``."""
    return (
        history.filter(F.col("imo").isNotNull())
        .groupBy("imo")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(null_if_empty("vessel_name")).alias("n_names"),
        )
        .withColumn("fault", imo_validation_error())
    )


def status_contradictions(
    timeline: Timeline,
    moving_knots: float = 3,
    stationary_knots: float = 0.5,
    min_hours: float = 2,
) -> DataFrame:
    """Find periods of at least ``min_hours`` in which speed contradicts a status that the crew failed to update."""
    status_col = "navigational_status"
    speed = F.col("speed")
    points = timeline.per_instant(
        plausible_speed().isNotNull() & F.col(status_col).isNotNull(),
        status_col,
        "speed",
    )
    contradiction = (
        F.when(is_stationary() & (speed >= moving_knots), "moving_while_stationary")
        .when(is_under_way() & (speed < stationary_knots), "still_while_under_way")
        .otherwise("none")
    )
    runs = timeline.runs(
        points.withColumn("contradiction", contradiction),
        "contradiction",
        MAX_GAP_HOURS,
        max_speed=(F.max, speed),
    )
    meets_min_duration = hours_between("event_time", "last_time") >= min_hours
    return runs.filter((F.col("contradiction") != "none") & meets_min_duration).select(
        "imo",
        F.col("event_time").alias("started_at"),
        F.col("last_time").alias("ended_at"),
        "contradiction",
        F.col("n_points").alias("n_reports"),
        "max_speed",
    )


def destination_reliability(timeline: Timeline) -> DataFrame:
    """Count each ship's voyages with a known declared destination, and those where it matched the arrival port.

    Uses the last destination declared while under way between departure and arrival.
    """
    declarations = timeline.rows.filter(
        is_under_way() & (F.col("destination") != "")
    ).withColumn("declared", F.struct("event_time", "destination"))
    arrivals = build_passages(timeline).withColumn("event_time", F.col("arrived_at"))
    voyages = timeline.slicing.as_of(arrivals, declarations, "declared", strict=True)
    destination = F.when(
        F.col("declared.event_time") > F.col("departed_at"),
        F.col("declared.destination"),
    )
    # A port label is a city name with an optional country suffix.
    is_match = F.concat("to_port", F.lit(" - ")).startswith(
        F.concat(destination, F.lit(" - "))
    )
    return voyages.groupBy("imo").agg(
        F.count("*").alias("n_voyages"),
        F.count(destination).alias("n_declared"),
        F.count_if(is_match).alias("n_kept"),
        F.avg(is_match.cast("int")).alias("kept_share"),
    )


def mooring_places(
    history: DataFrame,
    ports: DataFrame,
    radius_km: float = 5,
    cells_per_degree: int = 10,
    min_ship_hours: int = 3,
) -> DataFrame:
    """Find grid cells with moored ships, and count the ship-hours with no listed port within ``radius_km``.

    These hours indicate a port that is missing from the list or has wrong coordinates. ``recorded_port`` is the
    most frequently recorded port in the cell, which suggests the entry to correct.
    """
    is_moored = (F.col("navigational_status") == MOORED) & F.col("speed").between(0, 1)
    cell_axes = {"cell_y": "latitude", "cell_x": "longitude"}
    moored = RadiusIndex(ports, radius_km).nearest(
        filter_timed_rows(history.filter(is_moored & is_valid_position()))
    )
    visits = materialize(
        moored.groupBy(
            *(
                F.floor(F.col(axis) * cells_per_degree).cast("int").alias(name)
                for name, axis in cell_axes.items()
            ),
            "imo",
            period_index("event_time", SECONDS_PER_HOUR).alias("hour"),
        ).agg(
            F.max(null_if_empty("current_port")).alias("recorded_port"),
            F.max(F.col("port").isNull()).alias("unlisted"),
        )
    )
    counts = visits.groupBy(*cell_axes).agg(
        F.count("*").alias("ship_hours"),
        F.count_if("unlisted").alias("unlisted_hours"),
        F.count_distinct("imo").alias("n_vessels"),
    )
    port_counts = (
        visits.dropna(subset="recorded_port")
        .groupBy(*cell_axes, "recorded_port")
        .count()
    )
    top_ports = get_max_row_per_key(
        port_counts, [*cell_axes], ["count", "recorded_port"]
    ).drop("count")
    return counts.filter(F.col("ship_hours") >= min_ship_hours).join(
        top_ports, [*cell_axes], "left"
    )
