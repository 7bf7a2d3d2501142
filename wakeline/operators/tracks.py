"""Vessel track analytics: distances, reporting gaps, position jumps and resampling to regular intervals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import (
    KMH_PER_KNOT,
    MAX_KNOTS,
    is_valid_position,
    distance_km,
    longitude_delta,
    wrap_longitude,
)
from wakeline.functions.instants import (
    SECONDS_PER_HOUR,
    ceil_period_index,
    hours_between,
    period_index,
    period_starts,
    utc_date,
)
from wakeline.operators.spells import MAX_GAP_HOURS
from wakeline.operators.timeline import (
    POINT_COLUMNS,
    Timeline,
    get_max_row_per_key,
    filter_timed_rows,
)


def exceeds_max_speed(km: Column, hours: Column) -> Column:
    return km / hours > MAX_KNOTS * KMH_PER_KNOT


def daily_distance(timeline: Timeline) -> DataFrame:
    """Sum the distance per ship and UTC date. Hops count toward their end date; implausibly fast ones add nothing."""
    is_jump = exceeds_max_speed(F.col("hop_km"), F.col("hop_hours"))
    return (
        timeline.hops()
        .groupBy("imo", utc_date("event_time").alias("day"))
        .agg(
            F.count("*").alias("n_points"),
            F.count_if(is_jump).alias("n_jumps"),
            F.sum(F.when(~is_jump, F.col("hop_km")).otherwise(0.0)).alias(
                "distance_km"
            ),
        )
    )


def reporting_gaps(timeline: Timeline, min_hours: float = MAX_GAP_HOURS) -> DataFrame:
    """Return reporting gaps longer than ``min_hours``, with the ship's position before and after each gap."""
    return (
        timeline.hops()
        .filter(F.col("hop_hours") > min_hours)
        .select(
            "imo",
            F.col("previous.event_time").alias("gap_start"),
            F.col("event_time").alias("gap_end"),
            F.col("hop_hours").alias("gap_hours"),
            F.col("previous.latitude").alias("from_latitude"),
            F.col("previous.longitude").alias("from_longitude"),
            F.col("latitude").alias("to_latitude"),
            F.col("longitude").alias("to_longitude"),
            F.col("hop_km").alias("distance_km"),
        )
    )


def position_jumps(timeline: Timeline, min_km: float = 10) -> DataFrame:
    """Detect implausibly fast hops. A spike is a single outlier whose two neighbours are consistent with each other."""

    def is_jump(start: Column, end: Column) -> Column:
        km = distance_km(start, end)
        return (km > min_km) & exceeds_max_speed(
            km, hours_between(start["event_time"], end["event_time"])
        )

    prev_point = F.col("previous")
    point = F.struct(*POINT_COLUMNS)
    next_point = F.col("_next")
    points = timeline.slicing.with_next(timeline.hops(), "_next", point)
    return points.filter(is_jump(prev_point, point)).select(
        "imo",
        F.col("event_time").alias("to_time"),
        prev_point["event_time"].alias("from_time"),
        "latitude",
        "longitude",
        F.col("hop_km").alias("distance_km"),
        (F.col("hop_km") / F.col("hop_hours") / KMH_PER_KNOT).alias("implied_knots"),
        F.coalesce(
            is_jump(point, next_point) & ~is_jump(prev_point, next_point), F.lit(False)
        ).alias("is_spike"),
    )


def interpolate_hourly_positions(
    timeline: Timeline, max_gap_hours: float = MAX_GAP_HOURS
) -> DataFrame:
    """Resample each ship's track to full hours by linear interpolation between adjacent points."""
    can_interpolate = F.col("hop_hours") <= max_gap_hours
    hour_after_prev = period_index("previous.event_time", SECONDS_PER_HOUR) + 1
    first_hour = F.when(can_interpolate, hour_after_prev).otherwise(
        ceil_period_index("event_time", SECONDS_PER_HOUR)
    )
    hours = period_starts(
        first_hour, period_index("event_time", SECONDS_PER_HOUR), SECONDS_PER_HOUR
    )
    samples = (
        timeline.hops()
        .withColumn("_second", F.explode(hours))
        .withColumn("hour_time", F.timestamp_seconds("_second"))
    )

    is_interpolated = F.col("hour_time") != F.col("event_time")
    fraction = hours_between("previous.event_time", "hour_time") / F.col("hop_hours")
    start_latitude = F.col("previous.latitude")
    start_longitude = F.col("previous.longitude")
    latitude = start_latitude + fraction * (F.col("latitude") - start_latitude)
    longitude = start_longitude + fraction * longitude_delta(
        start_longitude, F.col("longitude")
    )
    crosses_antimeridian = F.abs(F.col("longitude") - start_longitude) > 180
    longitude = F.when(crosses_antimeridian, wrap_longitude(longitude)).otherwise(
        longitude
    )
    return samples.select(
        "imo",
        "hour_time",
        F.when(is_interpolated, latitude)
        .otherwise(F.col("latitude"))
        .alias("latitude"),
        F.when(is_interpolated, longitude)
        .otherwise(F.col("longitude"))
        .alias("longitude"),
        is_interpolated.alias("interpolated"),
    )


def build_replay_frames(
    history: DataFrame, frame_hours: int = 6, lookback_frames: int = 4
) -> DataFrame:
    """Return each ship's last known position at every frame, if it is less than ``lookback_frames`` frames old.

    Only a ship's last point before each frame can appear in the output, so the rest are dropped before the shuffle.
    """
    period = frame_hours * SECONDS_PER_HOUR
    points = filter_timed_rows(history.filter(is_valid_position())).withColumn(
        "_frame", ceil_period_index("event_time", period)
    )
    latest = get_max_row_per_key(points, ["imo", "_frame"], list(POINT_COLUMNS))
    frames = period_starts(
        F.col("_frame"), F.col("_frame") + lookback_frames - 1, period
    )
    exploded = latest.withColumn("_second", F.explode(frames)).withColumn(
        "frame_time", F.timestamp_seconds("_second")
    )
    return get_max_row_per_key(exploded, ["frame_time", "imo"], list(POINT_COLUMNS))


def trail_lines(timeline: Timeline, max_gap_hours: float = MAX_GAP_HOURS) -> DataFrame:
    """Build [longitude, latitude] polylines from tracks, split at midnight UTC, reporting gaps and the antimeridian.

    Each line is a single array holding up to one day of one ship's points; see ``thinning`` for downsampling.
    Points are sorted within each slice, and only the sorted segments are merged in a single task.
    """
    is_continuous = (
        (utc_date("previous.event_time") == utc_date("event_time"))
        & (F.col("hop_hours") <= max_gap_hours)
        & (F.abs(F.col("longitude") - F.col("previous.longitude")) <= 180)
    )
    timeline = timeline.narrowed("latitude", "longitude")
    points = timeline.slicing.with_running_sum(
        timeline.hops(), "_line", F.when(is_continuous, 0).otherwise(1)
    )
    sorted_points = F.sort_array(F.collect_list(F.struct(*POINT_COLUMNS)))
    aggregations = {
        "started_at": (F.min, "event_time"),
        "ended_at": (F.max, "event_time"),
        "n_points": (F.sum, F.lit(1)),
        "west": (F.min, "longitude"),
        "south": (F.min, "latitude"),
        "east": (F.max, "longitude"),
        "north": (F.max, "latitude"),
    }
    segments = points.groupBy(*timeline.slicing.group, "_line").agg(
        *(
            agg_func(column).alias(name)
            for name, (agg_func, column) in aggregations.items()
        ),
        F.transform(
            sorted_points, lambda point: F.array(point["longitude"], point["latitude"])
        ).alias("points"),
    )
    lines = segments.groupBy("imo", "_line").agg(
        *(agg_func(name).alias(name) for name, (agg_func, _) in aggregations.items()),
        F.flatten(
            F.sort_array(F.collect_list(F.struct("started_at", "points")))["points"]
        ).alias("points"),
    )
    return (
        lines.filter(F.col("n_points") >= 2)
        .withColumn("n_points", F.col("n_points").cast("int"))
        .drop("_line")
    )


def to_line_features(lines: DataFrame, points_col: str = "points") -> DataFrame:
    """Convert rows to GeoJSON LineString features, with ``points_col`` as coordinates and the rest as properties."""
    return lines.select(
        F.lit("Feature").alias("type"),
        F.struct(
            F.lit("LineString").alias("type"), F.col(points_col).alias("coordinates")
        ).alias("geometry"),
        F.struct(*(name for name in lines.columns if name != points_col)).alias(
            "properties"
        ),
    )


def from_line_features(features: DataFrame, points_col: str = "points") -> DataFrame:
    return features.select(
        "properties.*", F.col("geometry.coordinates").alias(points_col)
    )
