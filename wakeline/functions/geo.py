"""Positions and distances on a spherical Earth. Angles are in degrees unless stated otherwise."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.functions.columns import ColumnOrName, column

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = EARTH_RADIUS_KM * math.pi / 180
KMH_PER_KNOT = 1.852
MAX_MERCATOR_LATITUDE = 85
# Maximum plausible ship speed. Higher values are faulty readings or the sentinel for "unknown".
MAX_KNOTS = 60


def is_valid_position(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Check that the coordinates are in range. NaN and the sentinels 91 and 181 are invalid; nulls propagate."""
    return column(latitude).between(-90, 90) & column(longitude).between(-180, 180)


def plausible_speed(speed: ColumnOrName = "speed", at_least: float = 0) -> Column:
    """Return the speed if it is between ``at_least`` and ``MAX_KNOTS``, otherwise null."""
    return F.when(column(speed).between(at_least, MAX_KNOTS), column(speed))


def great_circle_km(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Return the haversine distance in km, or null if any coordinate is null or NaN."""
    lat1, lon1, lat2, lon2 = map(column, (lat1, lon1, lat2, lon2))
    lat_term = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * lon_term
    # Rounding can push the value outside [0, 1]. least() and greatest() skip nulls, so the result needs a guard.
    clamped = F.least(F.greatest(haversine, F.lit(0.0)), F.lit(1.0))
    return F.when(
        lat1 + lon1 + lat2 + lon2 < math.inf,
        2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clamped)),
    )


def distance_km(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the great-circle distance between two structs with latitude and longitude fields."""
    start, end = column(start), column(end)
    return great_circle_km(
        start["latitude"], start["longitude"], end["latitude"], end["longitude"]
    )


def unit_vector(
    latitude: ColumnOrName, longitude: ColumnOrName
) -> tuple[Column, Column, Column]:
    """Convert a position to a 3D unit vector. Closer positions have a larger dot product."""
    latitude = F.radians(latitude)
    longitude = F.radians(longitude)
    return (
        F.cos(latitude) * F.cos(longitude),
        F.cos(latitude) * F.sin(longitude),
        F.sin(latitude),
    )


def initial_bearing(start: Column, end: Column) -> Column:
    """Return the initial great-circle bearing from ``start`` to ``end``, in radians clockwise from north."""
    lat1 = F.radians(start["latitude"])
    lat2 = F.radians(end["latitude"])
    dlon = F.radians(end["longitude"] - start["longitude"])
    return F.atan2(
        F.sin(dlon) * F.cos(lat2),
        F.cos(lat1) * F.sin(lat2) - F.sin(lat1) * F.cos(lat2) * F.cos(dlon),
    )


def to_track_offsets(start: Column, bearing: Column, point: Column) -> Column:
    """Return the along-track and cross-track distances of a point, in km.

    The track is the great circle from ``start`` on ``bearing`` (radians). Cross-track distance is positive to the right.
    """
    central_angle = distance_km(start, point) / EARTH_RADIUS_KM
    relative_bearing = initial_bearing(start, point) - bearing
    return F.struct(
        (
            EARTH_RADIUS_KM
            * F.atan2(
                F.sin(central_angle) * F.cos(relative_bearing), F.cos(central_angle)
            )
        ).alias("along"),
        (
            EARTH_RADIUS_KM * F.asin(F.sin(central_angle) * F.sin(relative_bearing))
        ).alias("across"),
    )


def from_track_offsets(
    start: Column, bearing: Column, along: Column, across: Column
) -> Column:
    """Invert :func:`to_track_offsets`. The resulting longitude is within 180 degrees of the start longitude."""
    along = along / EARTH_RADIUS_KM
    across = across / EARTH_RADIUS_KM
    latitude = F.radians(start["latitude"])
    forward = F.sin(along) * F.cos(across)
    right = F.sin(across)
    up = F.cos(along) * F.cos(across)
    north = forward * F.cos(bearing) - right * F.sin(bearing)
    east = forward * F.sin(bearing) + right * F.cos(bearing)
    radial = up * F.cos(latitude) - north * F.sin(latitude)
    polar = up * F.sin(latitude) + north * F.cos(latitude)
    return F.struct(
        F.degrees(F.atan2(polar, F.hypot(radial, east))).alias("latitude"),
        (start["longitude"] + F.degrees(F.atan2(east, radial))).alias("longitude"),
    )


def longitude_delta(start: Column, end: Column) -> Column:
    """Return the shortest signed longitude difference from ``start`` to ``end``, wrapping at ±180."""
    delta = end - start
    return (
        F.when(delta > 180, delta - 360)
        .when(delta < -180, delta + 360)
        .otherwise(delta)
    )


def wrap_longitude(longitude: Column) -> Column:
    """Wrap a longitude into [-180, 180). The input must be at most 360 degrees out of range."""
    return (
        F.when(longitude >= 180, longitude - 360)
        .when(longitude < -180, longitude + 360)
        .otherwise(longitude)
    )


def within_box(
    lat1: ColumnOrName,
    lon1: ColumnOrName,
    lat2: ColumnOrName,
    lon2: ColumnOrName,
    degrees: float,
    wrap: bool = False,
) -> Column:
    """Check whether two positions differ by strictly less than ``degrees`` on both axes."""
    dlon = F.abs(column(lon1) - column(lon2))
    if wrap:
        dlon = F.least(dlon, 360 - dlon)
    return (F.abs(column(lat1) - column(lat2)) < degrees) & (dlon < degrees)


def is_within_mercator_bounds() -> Column:
    """Check whether a row's position is within the Web Mercator bounds."""
    return F.col("latitude").between(
        -MAX_MERCATOR_LATITUDE, MAX_MERCATOR_LATITUDE
    ) & F.col("longitude").between(-180, 180)


def mercator_tile(zoom: int) -> tuple[Column, Column]:
    """Return ``tile_x`` and ``tile_y`` of the Web Mercator tile that contains a row's position."""
    tiles_per_axis = 2**zoom
    x = F.least(
        F.floor(tiles_per_axis * (F.col("longitude") + 180) / 360),
        F.lit(tiles_per_axis - 1),
    )
    y = F.floor(
        tiles_per_axis * (1 - F.asinh(F.tan(F.radians("latitude"))) / math.pi) / 2
    )
    return x.cast("int").alias("tile_x"), y.cast("int").alias("tile_y")


def parse_coordinates(text: ColumnOrName) -> tuple[Column, Column]:
    """Parse a string such as '5155N 00430E' (degrees and minutes) into latitude and longitude; null if malformed."""
    text = column(text)
    is_well_formed = text.rlike(r"\A\d\d[0-5]\d[NS] \d{3}[0-5]\d[EW]\z")

    def parse_angle(start: int, degree_digits: int) -> Column:
        degrees = F.substring(text, start, degree_digits).try_cast("int")
        minutes = F.substring(text, start + degree_digits, 2).try_cast("int")
        sign = F.when(
            F.substring(text, start + degree_digits + 2, 1).isin("S", "W"), -1
        ).otherwise(1)
        return F.when(is_well_formed, sign * (degrees + minutes / 60))

    return parse_angle(1, 2), parse_angle(7, 3)
