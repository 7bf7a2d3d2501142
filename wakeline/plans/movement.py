"""Ship movement jobs: tracks, stops, encounters and traffic density."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import density, encounters, spells, thinning, tracks, zones
from wakeline.plans import inputs
from wakeline.session import resolve_output_dir
from wakeline.sources.stores import publish


def daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance sailed per ship and day, excluding implausible jumps.

    A track has one valid position per ship and event time. Each segment is attributed to the UTC date it ends on.
    Segments that imply more than 60 knots are counted as jumps instead.
    """
    return tracks.daily_distance(inputs.load_timeline(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find long reporting gaps, with the ship's position before and after each.

    A gap is more than six hours between consecutive track points. The distance distinguishes a ship that was
    stationary while out of range from one that moved during the gap.
    """
    return tracks.reporting_gaps(inputs.load_timeline(spark, data_dir))


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect implausible position jumps, which indicate faulty or spoofed positions or a shared IMO number.

    A jump covers more than 10 km at more than 60 knots. A spike is a jump to a single outlier, after which the
    original track resumes.
    """
    return tracks.position_jumps(inputs.load_timeline(spark, data_dir))


def status_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each ship's history into intervals of constant status, to measure time sailing, waiting or moored.

    A reporting gap of more than six hours ends an interval because the status during the gap is unknown. Otherwise
    an interval lasts until the next begins.
    """
    return spells.status_spells(inputs.load_timeline(spark, data_dir))


def sea_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect ships that were stationary or drifting for hours far from any port.

    A stop is at least two hours below one knot with no port within 25 km. Detection uses speed rather than status,
    since a ship that is drifting or meeting another often leaves its status unchanged.
    """
    return spells.sea_stops(
        inputs.load_timeline(spark, data_dir), inputs.ports(spark, data_dir)
    )


def fleet_replay_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build map replay frames with each ship's last known position at six-hour intervals.

    To match the live map, each frame is a point-in-time snapshot that uses no later data and drops ships after
    24 hours without a report.
    """
    return tracks.build_replay_frames(inputs.history(spark, data_dir))


def hourly_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each ship's irregular track to one position per hour, on the hour.

    This makes ships with different reporting rates comparable. Interpolation takes the shorter way around the globe.
    It does not fill gaps of more than six hours or extrapolate beyond the ends of a track.
    """
    return tracks.interpolate_hourly_positions(inputs.load_timeline(spark, data_dir))


def trail_lines(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export trails as newline-delimited GeoJSON line features, and return them as read back.

    Lines are split at midnight UTC, at gaps of more than six hours and at the antimeridian, where they would
    otherwise be drawn across the whole map. Each feature includes its timestamps and bounding box.
    """
    features_df = tracks.to_line_features(
        tracks.trail_lines(inputs.load_timeline(spark, data_dir))
    )
    exported_df = publish(
        features_df,
        f"{resolve_output_dir(spark, out, 'trails')}/lines",
        file_format="json",
    )
    return tracks.from_line_features(exported_df)


def clean_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each track point is reachable from the ship's last accepted point.

    A point is reachable if it is within one kilometre plus the distance covered at 60 knots in the elapsed time.
    Rejected points are never used as the reference, so an outlier does not cause its valid neighbours to be rejected.
    """
    return thinning.flag_reachable(inputs.load_timeline(spark, data_dir))


def simplify_trails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify trails to fewer points, preserving their shape within a tolerance of 0.01 degrees.

    The first and last point of each day are kept, so days can be rendered independently.
    """
    return thinning.simplify_tracks(inputs.load_timeline(spark, data_dir))


def zone_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when each ship entered and left named sea zones, such as straits and protected waters.

    A visit is a run of consecutive track points in a zone; the segments between points are not tested. A zone includes
    its boundary but not its holes. Overlapping zones each get a visit, and zones with invalid geometry are ignored.
    ``left_at`` is the time of the ship's next point, or null while it is still inside.
    """
    return zones.detect_zone_visits(
        inputs.load_timeline(spark, data_dir), inputs.read_sea_zones(spark, data_dir)
    )


def close_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find close encounters between pairs of moving ships, for near-miss and escort analysis.

    A contact is two reports at most 500 m and 60 seconds apart, from ships moving at 3 to 60 knots. Returns one row
    per pair and UTC date. A few contacts indicate passing ships, while many indicate an escort.
    """
    return encounters.close_passes(inputs.history(spark, data_dir))


def similar_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each ship to another with a similar operating area, as a possible sister ship or substitute.

    An operating area is the set of half-degree cells a ship was seen in. Matches need a Jaccard similarity of at
    least 0.5. The search is approximate, so it may return a match that is slightly worse than the best.
    """
    return encounters.find_similar_ships(inputs.history(spark, data_dir))


def traffic_tiles(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a traffic density layer for the web map, partitioned by zoom level.

    Returns one row per non-empty Web Mercator tile at zoom 2, 6 and 10, with point count, ship count and mean speed.
    """
    tiles_df = density.traffic_tiles(inputs.history(spark, data_dir))
    return publish(
        tiles_df,
        f"{resolve_output_dir(spark, out, 'tiles')}/tiles",
        partition_by=["zoom"],
    )


def approx_vessels_per_cell(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a mergeable sketch of the ships per one-degree cell and day, and return approximate distinct counts.

    Distinct counts are not additive across days, but sketches can be merged, so any period can be queried without
    rescanning the history. The row with a null day covers all days.
    """
    sketches_df = density.build_daily_ship_sketches(inputs.history(spark, data_dir))
    return density.estimate_distinct_ships(
        publish(sketches_df, f"{resolve_output_dir(spark, out, 'cells')}/sketches")
    )


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the speed distribution per five-degree cell and status.

    The minimum and maximum are exact and the quantiles are approximate. They provide a baseline for each area
    against which individual reports can be compared.
    """
    return density.compute_speed_quantiles(inputs.history(spark, data_dir))


def discover_anchorages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anchorage areas from the positions of ships at anchor.

    A 1/128-degree cell is dense if it has at least three ship-hours at anchor, which avoids overweighting ships that
    report often. Adjacent dense cells form one area, identified by its minimum cell. Returns one row per dense cell.
    """
    return density.detect_anchorages(inputs.history(spark, data_dir))
