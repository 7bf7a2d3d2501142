"""SQL equivalents of the :mod:`wakeline.plans.places` jobs."""

from wakeline.plans.common_sql import (
    HAS_VALID_COORDINATES,
    PLACE_NAMES,
    REPORTS,
    STATUS_LABEL,
    ascii_upper,
    desc_nulls_last,
    haversine_km,
    timed,
    with_locode,
    with_nearest_port,
)

_PORT_DISTANCE_KM = haversine_km(
    "r.latitude", "r.longitude", "p.latitude", "p.longitude"
)


def _extract_route_code(leg: str) -> str:
    return f"nullif(replace(regexp_extract(trim({leg}, ' '), '^([A-Z]{{2}} *[A-Z0-9]{{3}})( |$)', 1), ' ', ''), '')"


def _normalize_name(text: str) -> str:
    return ascii_upper(
        f"regexp_replace(strip_accents({text}), '[^A-Za-z0-9]', '', 'g')"
    )


RESOLVED_DESTINATIONS = f"""
SELECT imo, time_stamp, destination_from_ais, country, locode, place AS destination FROM {with_locode(REPORTS)}
"""

ROUTE_ENDPOINTS = f"""
SELECT imo, time_stamp, destination_from_ais, origin_code, o.place AS origin_name, target_code, t.place AS target_name
FROM (SELECT *, string_split({ascii_upper("destination_from_ais")}, '>') AS legs,
        CASE WHEN len(legs) > 1 THEN {_extract_route_code("legs[1]")} END AS origin_code,
            {_extract_route_code("legs[-1]")} AS target_code
    FROM {REPORTS})
LEFT JOIN {PLACE_NAMES} o ON o.country = origin_code[:2] AND o.locode = origin_code[3:]
LEFT JOIN {PLACE_NAMES} t ON t.country = target_code[:2] AND t.locode = target_code[3:]
"""

MATCHED_NAMES = f"""
WITH texts AS (
    SELECT {_normalize_name("destination_from_ais")} AS typed, count(*) AS n_reports FROM position_reports
    WHERE length(typed) >= 6 GROUP BY 1),
seaports AS (
    SELECT country, locode, place_name, {_normalize_name("place_name")} AS name FROM location_codes
    WHERE starts_with(function_codes, '1') AND locode IS NOT NULL AND place_name IS NOT NULL)
SELECT typed, n_reports, country, locode, place_name, levenshtein(typed, name)::INT AS edits
FROM texts LEFT JOIN seaports ON levenshtein(typed, name) <= 2
QUALIFY row_number() OVER (PARTITION BY typed ORDER BY edits, country NULLS FIRST, locode, place_name) = 1
"""

DISTANCE_TO_GO = rf"""
WITH located AS (
    SELECT country, locode, coordinates,
        (coordinates[:2]::INT + coordinates[3:4]::INT / 60) * if(coordinates[5] = 'S', -1, 1) AS latitude,
        (coordinates[7:9]::INT + coordinates[10:11]::INT / 60) * if(coordinates[12] = 'W', -1, 1) AS longitude
    FROM location_codes WHERE regexp_full_match(coordinates, '\d\d[0-5]\d[NS] \d\d\d[0-5]\d[EW]')),
targets AS (
    FROM (SELECT *, unnest([country || locode, country || ' ' || locode]) AS target FROM located WHERE {HAS_VALID_COORDINATES})
    QUALIFY row_number() OVER (PARTITION BY target ORDER BY country, locode, coordinates) = 1)
SELECT imo, time_stamp, country, locode, {_PORT_DISTANCE_KM} AS remaining_km,
    CASE WHEN speed BETWEEN 1 AND 60 THEN remaining_km / (1.852 * speed) END AS hours_to_go
FROM (FROM {REPORTS} WHERE {HAS_VALID_COORDINATES}) r JOIN targets p ON p.target = string_split(destination_from_ais, ' > ')[-1]
"""

FREQUENT_DESTINATIONS = """
SELECT destination_from_ais AS destination_text, count(*) AS approx_reports, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM position_reports WHERE destination_from_ais <> '' GROUP BY 1 QUALIFY approx_reports * 500 >= n_total
"""

PORTS_IN_BOX = f"""
SELECT imo, time_stamp, r.latitude, r.longitude, city, country, p.latitude AS port_latitude,
    p.longitude AS port_longitude, {_PORT_DISTANCE_KM} AS distance_km
FROM {REPORTS} r JOIN ports p ON p.latitude BETWEEN r.latitude - 2 AND r.latitude + 2
WHERE abs(r.latitude - p.latitude) < 1 AND abs(r.longitude - p.longitude) < 1
"""

NEAREST_PORT = f"""
SELECT imo, time_stamp, latitude, longitude, city, port_country AS country, distance_km, n_candidates
FROM {with_nearest_port(REPORTS)}
"""

THREE_NEAREST_PORTS = f"""
WITH ranked AS (
    SELECT r.latitude, r.longitude, min({{
        'distance_km': {_PORT_DISTANCE_KM}, 'has_city': city IS NOT NULL, 'city': city, 'has_country': country IS NOT NULL,
        'country': country, 'latitude': p.latitude, 'longitude': p.longitude}}, 3) AS nearest
    FROM (SELECT DISTINCT latitude, longitude FROM {REPORTS} WHERE {HAS_VALID_COORDINATES}) r,
        (SELECT DISTINCT city, country, latitude, longitude FROM ports WHERE {HAS_VALID_COORDINATES}) p
    GROUP BY ALL)
SELECT latitude, longitude, port_rank, port.city, port.country, port.distance_km
FROM (SELECT latitude, longitude, generate_subscripts(nearest, 1)::INT AS port_rank, unnest(nearest) AS port
    FROM ranked)
"""

SHIPS_IN_PORT = f"""
WITH newest AS (
    FROM {timed(REPORTS)} WHERE {HAS_VALID_COORDINATES}
    QUALIFY row_number() OVER (
        PARTITION BY imo ORDER BY {desc_nulls_last("event_time, latitude, longitude, status_code")}) = 1)
SELECT imo, event_time, {STATUS_LABEL} AS status, city, port_country AS country, distance_km
FROM {with_nearest_port("newest")} WHERE status_code IN (1, 5) AND n_candidates > 0
"""
