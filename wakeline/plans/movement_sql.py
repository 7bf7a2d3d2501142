"""SQL equivalents of the :mod:`wakeline.plans.movement` jobs that are deterministic and expressible in SQL."""

from wakeline.plans.common_sql import (
    HOPS,
    HAS_VALID_COORDINATES,
    IN_WEB_MERCATOR_BOUNDS,
    TILE_COORDINATES,
    TIMED_HISTORY,
    TRACK,
    hours,
    haversine_km,
    runs,
)

_MAX_SPEED_KMH = "(60 * 1.852::DOUBLE)"

DAILY_DISTANCE = f"""
SELECT imo, event_time::DATE AS day, count(*) AS n_points, count(*) FILTER (hop_km / hop_hours > {_MAX_SPEED_KMH}) AS n_jumps,
    coalesce(sum(hop_km) FILTER (hop_km / hop_hours <= {_MAX_SPEED_KMH}), 0) AS distance_km
FROM {HOPS} GROUP BY 1, 2
"""

REPORTING_GAPS = f"""
SELECT imo, from_time AS gap_start, event_time AS gap_end, hop_hours AS gap_hours, from_latitude, from_longitude,
    latitude AS to_latitude, longitude AS to_longitude, hop_km AS distance_km
FROM {HOPS} WHERE hop_hours > 6
"""

POSITION_JUMPS = f"""
WITH flagged AS (SELECT *, hop_km > 10 AND hop_km / hop_hours > {_MAX_SPEED_KMH} AS jump FROM {HOPS}),
ahead AS (
    SELECT *, lead(jump) OVER w AS jumps_on, {hours("from_time", "lead(event_time) OVER w")} AS bypass_hours,
        {haversine_km("from_latitude", "from_longitude", "lead(latitude) OVER w", "lead(longitude) OVER w")} AS bypass_km
    FROM flagged WINDOW w AS (PARTITION BY imo ORDER BY event_time))
SELECT imo, event_time AS to_time, from_time, latitude, longitude, hop_km AS distance_km,
    hop_km / hop_hours / 1.852 AS implied_knots,
    coalesce(jumps_on AND NOT (bypass_km > 10 AND bypass_km / bypass_hours > {_MAX_SPEED_KMH}), false) AS is_spike
FROM ahead WHERE jump
"""

_STATUSES = f"""(SELECT imo, event_time, max(navigational_status) AS status FROM {TIMED_HISTORY}
    WHERE navigational_status IS NOT NULL GROUP BY ALL)"""

STATUS_SPELLS = f"""
SELECT imo, started_at,
    CASE WHEN lead(started_at) OVER w <= last_at + INTERVAL 6 HOUR THEN lead(started_at) OVER w
        ELSE last_at END AS ended_at,
    status, lag(status) OVER w AS previous_status, {hours("started_at", "ended_at")} AS hours, n_reports
FROM (SELECT imo, run, status, min(event_time) AS started_at, max(event_time) AS last_at, count(*) AS n_reports
    FROM {runs(_STATUSES, "status", 6)} GROUP BY ALL)
WINDOW w AS (PARTITION BY imo ORDER BY run)
"""

SEA_STOPS = f"""
WITH points AS (
    SELECT imo, event_time, latitude, longitude, speed FROM {TIMED_HISTORY} WHERE {HAS_VALID_COORDINATES} AND speed BETWEEN 0 AND 60
    QUALIFY row_number() OVER (PARTITION BY imo, event_time ORDER BY latitude DESC, longitude DESC, speed DESC) = 1),
near_port AS (
    SELECT DISTINCT imo, event_time, true AS near FROM (FROM points WHERE speed < 1) r
    JOIN (FROM ports WHERE {HAS_VALID_COORDINATES}) p ON p.latitude BETWEEN r.latitude - 0.25 AND r.latitude + 0.25
    WHERE {haversine_km("r.latitude", "r.longitude", "p.latitude", "p.longitude")} <= 25),
flagged AS (SELECT *, speed < 1 AND near IS NULL AS idle FROM points LEFT JOIN near_port USING (imo, event_time))
SELECT imo, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS n_points,
    arg_min(latitude, event_time) AS latitude, arg_min(longitude, event_time) AS longitude
FROM {runs("flagged", "idle", 6)} WHERE idle GROUP BY imo, run HAVING ended_at >= started_at + INTERVAL 2 HOUR
"""

REPLAY_FRAMES = f"""
SELECT frame_time, imo, event_time, latitude, longitude
FROM (SELECT *, time_bucket(INTERVAL 6 HOUR, event_time) + to_hours(6 * unnest(range(5))) AS frame_time FROM {TRACK})
WHERE event_time <= frame_time AND frame_time < event_time + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY frame_time, imo ORDER BY event_time DESC) = 1
"""

HOURLY_TRACKS = f"""
WITH between_points AS (
    SELECT *, {hours("from_time", "hour_time")} / hop_hours AS done, longitude - from_longitude AS east,
        from_longitude + done * CASE WHEN abs(east) > 180 THEN east - 360 * sign(east) ELSE east END AS unwrapped
    FROM (SELECT *, date_trunc('hour', from_time) + to_hours(unnest(range(1, 7))) AS hour_time FROM {HOPS}
        WHERE hop_hours <= 6)
    WHERE hour_time < event_time)
SELECT imo, event_time AS hour_time, latitude, longitude, false AS interpolated FROM {TRACK}
WHERE event_time = date_trunc('hour', event_time)
UNION ALL
SELECT imo, hour_time, from_latitude + done * (latitude - from_latitude),
    CASE WHEN abs(east) > 180 THEN unwrapped - 360 * floor((unwrapped + 180) / 360) ELSE unwrapped END, true
FROM between_points
"""

TRAIL_LINES = f"""
SELECT imo, min(event_time) AS started_at, max(event_time) AS ended_at, count(*)::INT AS n_points,
    min(longitude) AS west, min(latitude) AS south, max(longitude) AS east, max(latitude) AS north,
    list([longitude, latitude] ORDER BY event_time) AS points
FROM (SELECT *, count(*) FILTER (from_time::DATE <> event_time::DATE OR hop_hours > 6
    OR abs(longitude - from_longitude) > 180)
    OVER (PARTITION BY imo ORDER BY event_time) AS piece FROM {HOPS})
GROUP BY imo, piece HAVING count(*) >= 2
"""

CLOSE_PASSES = f"""
WITH points AS (
    SELECT DISTINCT imo, event_time, latitude, longitude FROM {TIMED_HISTORY} WHERE {HAS_VALID_COORDINATES} AND speed BETWEEN 3
        AND 60),
contacts AS (
    SELECT a.imo AS imo_a, b.imo AS imo_b, a.event_time,
        {haversine_km("a.latitude", "a.longitude", "b.latitude", "b.longitude")} AS km
    FROM points a JOIN points b ON b.event_time BETWEEN a.event_time - INTERVAL 60 SECOND
        AND a.event_time + INTERVAL 60 SECOND)
SELECT imo_a, imo_b, event_time::DATE AS day, count(*) AS n_contacts, min(event_time) AS first_contact,
    max(event_time) AS last_contact, min(km) AS min_distance_km
FROM contacts WHERE imo_a < imo_b AND km <= 0.5 GROUP BY ALL
"""

TRAFFIC_TILES = f"""
SELECT zoom, {TILE_COORDINATES}, count(*) AS n_points, count(DISTINCT imo) AS n_vessels,
    avg(speed) FILTER (speed BETWEEN 0 AND 60) AS mean_speed
FROM (SELECT *, unnest([2, 6, 10]) AS zoom FROM position_history WHERE {IN_WEB_MERCATOR_BOUNDS})
GROUP BY 1, 2, 3
"""

ANCHORAGES = f"""
WITH RECURSIVE visits AS (
    SELECT DISTINCT floor(latitude * 128)::INT AS cell_y, floor(if(longitude = 180, -180,
        longitude) * 128)::INT AS cell_x,
        imo, date_trunc('hour', event_time) AS hour
    FROM {TIMED_HISTORY} WHERE {HAS_VALID_COORDINATES} AND navigational_status = 'At anchor'),
busy AS (SELECT cell_y, cell_x, count(*) AS ship_hours FROM visits GROUP BY ALL HAVING ship_hours >= 3),
reaches AS (
    SELECT cell_y, cell_x, cell_y AS y, cell_x AS x FROM busy
    UNION
    SELECT r.cell_y, r.cell_x, b.cell_y, b.cell_x FROM reaches r
    JOIN busy b ON b.cell_y BETWEEN y - 1 AND y + 1 AND abs(b.cell_x - x) IN (0, 1, 46079)),
areas AS (SELECT cell_y, cell_x, min([y, x])[1] AS area_y, min([y, x])[2] AS area_x FROM reaches GROUP BY 1, 2),
sizes AS (
    SELECT area_y, area_x, count(DISTINCT (cell_y, cell_x)) AS area_cells, count(DISTINCT imo) AS area_vessels
    FROM areas JOIN visits USING (cell_y, cell_x) GROUP BY 1, 2)
SELECT cell_y, cell_x, ship_hours, area_y, area_x, area_cells, area_vessels
FROM busy JOIN areas USING (cell_y, cell_x) JOIN sizes USING (area_y, area_x)
"""
