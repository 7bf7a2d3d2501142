"""SQL equivalents of the views in :mod:`wakeline.plans.live` after all available input is processed."""

from wakeline.plans.common_sql import (
    IN_PORT,
    HAS_VALID_COORDINATES,
    REPORTS,
    TIMED_HISTORY,
    ascii_upper,
    desc_nulls_last,
    parse_timestamp,
    haversine_km,
    parse_bronze,
    timed,
    to_utc,
)

LATEST_POSITIONS = f"""
SELECT imo, event_time, latitude, longitude, speed FROM {timed(parse_bronze("bronze_log"))} WHERE {HAS_VALID_COORDINATES}
QUALIFY row_number() OVER (PARTITION BY imo ORDER BY {desc_nulls_last("event_time, latitude, longitude, speed")}) = 1
"""

DISTINCT_MESSAGES = f"""
SELECT DISTINCT {to_utc("broker_time")}::DATE AS broker_date, decode(msg_key) AS msg_key, decode(msg_value) AS msg_value
FROM topic_messages
"""

_LOGGED_REPORTS = f"""(SELECT *, {parse_timestamp("time_stamp")} AS event_time,
    {to_utc("created_at")} > event_time + INTERVAL 2 HOUR AS late
    FROM {parse_bronze("bronze_log")})"""

STATUS_COUNTS = f"""
SELECT date_trunc('hour', event_time) AS window_start, if(status_code BETWEEN 0 AND 15, status_code, -1) AS status_code,
    count(*) AS n_reports, count(DISTINCT imo) AS n_vessels
FROM {_LOGGED_REPORTS} WHERE NOT late GROUP BY 1, 2
"""

LATE_ROWS = f"SELECT msg_key, msg_value, {to_utc('created_at')} AS created_at FROM {_LOGGED_REPORTS} WHERE late"

PORT_EVENTS = f"""
WITH places AS (
    SELECT imo, event_time, max(CASE WHEN {IN_PORT} THEN current_port END) AS place FROM {TIMED_HISTORY}
    WHERE {IN_PORT} OR contains(navigational_status, 'Under way') GROUP BY ALL),
moves AS (
    SELECT *, lag(place) OVER (PARTITION BY imo ORDER BY event_time) AS before FROM places
    QUALIFY place IS DISTINCT FROM before)
SELECT imo, event_time, 'departure' AS event_type, before AS port FROM moves WHERE before IS NOT NULL
UNION ALL SELECT imo, event_time, 'arrival', place FROM moves WHERE place IS NOT NULL
"""

PORT_TRAFFIC = f"""
SELECT current_port AS port, window_start, count(DISTINCT imo) AS n_vessels,
    count(DISTINCT imo) FILTER (navigational_status = 'Moored') AS n_moored,
    count(DISTINCT imo) FILTER (navigational_status = 'At anchor') AS n_anchored
FROM (SELECT *, date_trunc('hour', event_time) - to_hours(unnest(range(6))) AS window_start FROM {TIMED_HISTORY}
    WHERE {IN_PORT})
GROUP BY 1, 2
"""

TRACKING_SESSIONS = f"""
SELECT imo, min(event_time) AS first_seen, max(event_time) AS last_seen, count(*) AS n_reports,
    max(speed) FILTER (speed BETWEEN 0 AND 60) AS max_speed
FROM (SELECT *, count(*) FILTER (event_time > before + INTERVAL 3 HOUR) OVER (PARTITION BY imo
    ORDER BY event_time) AS session
    FROM (SELECT *, lag(event_time) OVER (PARTITION BY imo ORDER BY event_time) AS before FROM {timed(REPORTS)}))
GROUP BY imo, session
"""

_PORT_DISTANCE_KM = haversine_km(
    "a.latitude", "a.longitude", "p.latitude", "p.longitude"
)

DISTRESS_ALERTS = f"""
WITH alerts AS (
    SELECT imo, status_code, event_time::DATE AS day, event_time, latitude, longitude FROM {timed(REPORTS)}
    WHERE {HAS_VALID_COORDINATES} AND status_code IN (2, 6, 14)
    QUALIFY row_number() OVER (PARTITION BY imo, status_code, day ORDER BY event_time, latitude, longitude) = 1)
SELECT a.*, city, country, {_PORT_DISTANCE_KM} AS distance_km
FROM alerts a LEFT JOIN (FROM ports WHERE {HAS_VALID_COORDINATES}) p ON {_PORT_DISTANCE_KM} <= 200
QUALIFY row_number() OVER (PARTITION BY imo, status_code, day ORDER BY distance_km, city NULLS FIRST,
    country NULLS FIRST) = 1
"""

DESTINATION_CHANGES = f"""
WITH declared AS (
    SELECT imo, event_time, {ascii_upper("replace(destination_from_ais, ' ', '')")} AS target, status_code
    FROM {timed(REPORTS)} WHERE target <> ''
    QUALIFY row_number() OVER (PARTITION BY imo, event_time ORDER BY {desc_nulls_last("target, status_code")}) = 1)
SELECT imo, event_time AS changed_at, lag(target) OVER (PARTITION BY imo ORDER BY event_time) AS old_target,
    target AS new_target, coalesce(status_code IN (0, 8), false) AS under_way
FROM declared QUALIFY old_target <> new_target
"""
