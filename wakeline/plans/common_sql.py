"""SQL fragments shared by the reference queries. Each input table is exposed as a view of the same name."""

from wakeline.functions.status import STATUS_LABELS

DETAIL_FIELDS = "vessel_name, latitude, longitude, course, speed, navigational_status, time_stamp, eta, destination, current_port"
SILVER_FIELDS = f"imo, {DETAIL_FIELDS}"
HAS_VALID_COORDINATES = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
IN_WEB_MERCATOR_BOUNDS = (
    "latitude BETWEEN -85 AND 85 AND longitude BETWEEN -180 AND 180"
)
TILE_COORDINATES = """least(floor(2 ** zoom * (longitude + 180) / 360), 2 ** zoom - 1)::INT AS tile_x,
    floor(2 ** zoom * (1 - asinh(tan(radians(latitude))) / pi()) / 2)::INT AS tile_y"""
IN_PORT = "navigational_status IN ('Moored', 'At anchor') AND current_port <> ''"


def desc_nulls_last(columns: str) -> str:
    return ", ".join(f"{name} DESC NULLS LAST" for name in columns.split(", "))


def parse_timestamp(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr},
            '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?') AND {expr}[:4] <> '0000'
        THEN TRY_CAST(regexp_extract({expr}, '^.{{19}}(\.\d{{1,6}})?') AS TIMESTAMP) - to_minutes(
            CASE {expr}[-6] WHEN '+' THEN 1 WHEN '-' THEN -1 ELSE 0 END
            * coalesce(TRY_CAST({expr}[-5:-4] AS INT) * 60 + TRY_CAST({expr}[-2:] AS INT), 0)) END"""


def to_utc(timestamp: str) -> str:
    """Convert a stored timestamp to UTC, regardless of the session time zone."""
    return f"make_timestamp(epoch_us({timestamp}))"


def hours(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 3600e6)"


def haversine_km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return f"""(2 * 6371 * asin(sqrt(least(1, greatest(0, pow(sin(radians({lat2} - {lat1}) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)))))
        + 0 * ({lat1} + {lon1} + {lat2} + {lon2}))"""


def ascii_upper(expr: str) -> str:
    return (
        f"translate({expr}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
    )


def or_placeholder(expr: str) -> str:
    return f"coalesce(nullif({expr}, ''), 'N/A')"


def case_by_status(
    under_way: str, at_anchor: str, moored: str, not_under_command: str, default: str
) -> str:
    return f"""CASE WHEN contains(navigational_status, 'Under way') THEN '{under_way}'
        WHEN navigational_status = 'At anchor' THEN '{at_anchor}' WHEN navigational_status = 'Moored' THEN '{moored}'
        WHEN navigational_status = 'Not under command' THEN '{not_under_command}' ELSE '{default}' END"""


def json_object_or_null(expr: str) -> str:
    return f"CASE WHEN json_valid({expr}) THEN CASE WHEN json_type({expr}) = 'OBJECT' THEN {expr} END END"


def _json_int(path: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{path}') LIKE '%BIGINT' THEN TRY_CAST(doc ->> '$.{path}' AS INT) END"


def _json_double(path: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (doc ->> '$.{path}')::DOUBLE END"


def parse_bronze(bronze: str) -> str:
    """Add the JSON payload (``doc``) and its parsed fields to each bronze row."""
    return f"""(SELECT *, {_json_int("imo")} AS imo, doc ->> '$.vesselName' AS vessel_name,
        {_json_double("position.latitude")} AS latitude, {_json_double("position.longitude")} AS longitude,
        {_json_double("position.course")} AS course, {_json_double("position.speed")} AS speed,
        {_json_int("position.navigationalStatus")} AS status_code, doc ->> '$.position.timeStamp' AS time_stamp,
        doc ->> '$.destinationFromAIS' AS destination_from_ais, doc ->> '$.etaFromAIS' AS eta,
        doc ->> '$.destination' AS destination
    FROM (SELECT *, {json_object_or_null("msg_value")} AS doc FROM {bronze}))"""


def timed(relation: str) -> str:
    return f"""(FROM (SELECT *, {parse_timestamp("time_stamp")} AS event_time FROM {relation})
    WHERE imo IS NOT NULL AND event_time IS NOT NULL)"""


def with_locode(reports: str) -> str:
    """Parse ``country`` and ``locode`` from the AIS destination and look up the matching ``place``."""
    return f"""(SELECT r.*, n.place FROM (
        SELECT *, CASE WHEN len(pieces) = 1 AND length(leg) = 5 THEN leg[:2] ELSE pieces[1] END AS country,
            CASE WHEN len(pieces) = 1 AND length(leg) = 5 THEN leg[3:] ELSE pieces[2] END AS locode
        FROM (SELECT *, string_split(destination_from_ais, ' > ')[1] AS leg, string_split(leg, ' ') AS pieces
            FROM {reports})
    ) r LEFT JOIN {PLACE_NAMES} n USING (country, locode))"""


def with_nearest_port(relation: str, on_globe: bool = True) -> str:
    """Add the ``city``, ``port_country`` and ``distance_km`` of the nearest port in a one-degree bounding box."""
    coordinate_filter = (
        HAS_VALID_COORDINATES
        if on_globe
        else "isfinite(latitude) AND isfinite(longitude)"
    )
    antimeridian_clause = (
        "OR 360 - abs(r.longitude - p.longitude) < 1" if on_globe else ""
    )
    return f"""(SELECT r.*, n.city, n.port_country, n.distance_km, coalesce(n.n_candidates, 0)::INT AS n_candidates
    FROM {relation} r LEFT JOIN (
        SELECT r.latitude, r.longitude, p.city, p.country AS port_country,
            {haversine_km("r.latitude", "r.longitude", "p.latitude", "p.longitude")} AS distance_km,
            count(*) OVER (PARTITION BY r.latitude, r.longitude) AS n_candidates
        FROM (SELECT DISTINCT latitude, longitude FROM {relation} WHERE {coordinate_filter}) r JOIN (FROM ports WHERE {coordinate_filter}) p
            ON p.latitude BETWEEN r.latitude - 2 AND r.latitude + 2
        WHERE abs(r.latitude - p.latitude) < 1 AND (abs(r.longitude - p.longitude) < 1 {antimeridian_clause})
        QUALIFY row_number() OVER (
            PARTITION BY r.latitude, r.longitude ORDER BY distance_km, p.city NULLS FIRST, p.country NULLS FIRST) = 1
    ) n USING (latitude, longitude))"""


def enrich_reports(reports: str, on_globe: bool = True) -> str:
    """Add the silver columns, plus the nearest-port columns used to rank reports."""
    return f"""(SELECT * REPLACE (place AS destination), {STATUS_LABEL} AS navigational_status,
        CASE WHEN n_candidates > 0 AND status_code IS DISTINCT FROM 0 THEN {PORT_LABEL} END AS current_port
    FROM {with_nearest_port(with_locode(reports), on_globe)})"""


def latest_by_timestamp_text(relation: str) -> str:
    return f"""(FROM {relation}
    QUALIFY row_number() OVER (PARTITION BY imo ORDER BY {desc_nulls_last("time_stamp, " + DETAIL_FIELDS)}) = 1)"""


def runs(points: str, label: str, max_gap_hours: float = 1e9) -> str:
    """Sessionize each ship's points, starting a new ``run`` on a label change or a gap over ``max_gap_hours``."""
    return f"""(SELECT *, (sum(starts) OVER (PARTITION BY imo ORDER BY event_time, {label}))::INT AS run FROM (
        SELECT *, CASE WHEN {label} = lag({label}) OVER w
            AND {hours("lag(event_time) OVER w", "event_time")} <= {max_gap_hours} THEN 0 ELSE 1 END AS starts
        FROM {points} WINDOW w AS (PARTITION BY imo ORDER BY event_time, {label})))"""


STATUS_LABEL = (
    "CASE status_code "
    + " ".join(f"WHEN {code} THEN '{label}'" for code, label in STATUS_LABELS.items())
    + " END"
)
PORT_LABEL = "concat_ws(' - ', city, port_country)"
STATUS_CLASS = case_by_status(
    "under_way", "at_anchor", "moored", "not_under_command", "other"
)
COLOR = case_by_status("#059669", "#eab308", "#ea580c", "#7c3aed", "#4b5563")
BADGE = case_by_status("green", "yellow", "orange", "gray", "gray")
BADGE_BACKGROUND = case_by_status("#d1fae5", "#fef3c7", "#fed7aa", "#e5e7eb", "#e5e7eb")
BADGE_FOREGROUND = case_by_status("#065f46", "#92400e", "#9a3412", "#374151", "#374151")
ROTATION = "CASE WHEN course IS NULL OR isnan(course) THEN 0 ELSE course END"

PLACE_NAMES = "(SELECT country, locode, min(nullif(place_name, '')) AS place FROM location_codes GROUP BY ALL)"

REPORTS = """(SELECT imo, vessel_name, pos.latitude, pos.longitude, pos.course, pos.speed,
    pos.navigational_status AS status_code, pos.time_stamp, destination_from_ais, eta_from_ais AS eta, destination
FROM position_reports)"""

TIMED_HISTORY = timed("position_history")

TRACK = f"""(SELECT imo, event_time, latitude, longitude FROM {TIMED_HISTORY} WHERE {HAS_VALID_COORDINATES}
    QUALIFY row_number() OVER (PARTITION BY imo, event_time ORDER BY latitude DESC, longitude DESC) = 1)"""

HOPS = f"""(SELECT *, {haversine_km("from_latitude", "from_longitude", "latitude", "longitude")} AS hop_km,
    {hours("from_time", "event_time")} AS hop_hours
FROM (SELECT *, lag(event_time) OVER w AS from_time, lag(latitude) OVER w AS from_latitude,
        lag(longitude) OVER w AS from_longitude
    FROM {TRACK} WINDOW w AS (PARTITION BY imo ORDER BY event_time)))"""

_STAYS = f"""(SELECT imo, event_time, current_port AS port, bool_or(navigational_status = 'Moored') AS moored
    FROM {TIMED_HISTORY} WHERE {IN_PORT} GROUP BY ALL)"""

CALLS = f"""(SELECT imo, run AS call_no, port, min(event_time) AS arrived_at, max(event_time) AS departed_at,
    min(event_time) FILTER (moored) AS moored_at, {hours("min(event_time)", "max(event_time)")} AS hours,
        count(*) AS n_reports
FROM {runs(_STAYS, "port", 12)} GROUP BY imo, run, port)"""

PASSAGES = f"""(SELECT a.imo, (row_number() OVER (PARTITION BY a.imo ORDER BY a.call_no))::INT AS voyage_no,
    a.port AS from_port, b.port AS to_port, a.departed_at, b.arrived_at,
        {hours("a.departed_at", "b.arrived_at")} AS hours
FROM {CALLS} a JOIN {CALLS} b ON a.imo = b.imo AND a.call_no + 1 = b.call_no AND a.port <> b.port)"""
