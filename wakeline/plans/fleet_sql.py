"""SQL equivalents of the jobs in :mod:`wakeline.plans.fleet`."""

from wakeline.plans.common_sql import (
    BADGE,
    BADGE_BACKGROUND,
    BADGE_FOREGROUND,
    COLOR,
    DETAIL_FIELDS,
    IN_WEB_MERCATOR_BOUNDS,
    REPORTS,
    ROTATION,
    SILVER_FIELDS,
    STATUS_CLASS,
    TILE_COORDINATES,
    TIMED_HISTORY,
    desc_nulls_last,
    hours,
    parse_timestamp,
    latest_by_timestamp_text,
    or_placeholder,
    runs,
)
from wakeline.plans.feed_sql import ALL_REPORTS_ENRICHED
from wakeline.plans.fleet import DEFAULT_IMO, DEFAULT_SEARCH_TEXTS

LATEST_POSITIONS = latest_by_timestamp_text("position_history")
TIMESTAMP_TEXT_DESC = desc_nulls_last(f"time_stamp, {SILVER_FIELDS}")
EVENT_TIME_DESC = (
    f"{parse_timestamp('time_stamp')} DESC NULLS LAST, {desc_nulls_last(DETAIL_FIELDS)}"
)
NAME_ORDER = "lower(coalesce(vessel_name, '')) COLLATE en, imo NULLS LAST"

HISTORY_WITH_TRAIL_FLAG = f"""(SELECT h.*, NOT coalesce(
        abs(h.latitude - now.latitude) < 0.00001 AND abs(h.longitude - now.longitude) < 0.00001, false) AS on_trail
    FROM position_history h JOIN {LATEST_POSITIONS} now USING (imo))"""


def _format_measurement(column: str, unit: str) -> str:
    return rf"""CASE WHEN NOT isnan({column})
        THEN regexp_replace(({column} + 0)::VARCHAR, '\.0$', '') || '{unit}' ELSE 'N/A' END"""


def _format_coordinate(column: str) -> str:
    return f"CASE WHEN NOT isnan({column}) THEN printf('%.6f', {column} + 0) ELSE 'N/A' END"


def latest_by_event_time(relation: str) -> str:
    return f"""
SELECT *, coalesce({hours("event_time", "max(event_time) OVER ()")} > 24, true) AS silent
FROM (SELECT {SILVER_FIELDS}, {parse_timestamp("time_stamp")} AS event_time FROM {relation}
    QUALIFY row_number() OVER (PARTITION BY imo ORDER BY {EVENT_TIME_DESC}) = 1)
"""


MAP_EXPORT = f"""
SELECT *, {COLOR} AS color, sort_no = min(sort_no) OVER (PARTITION BY imo) AS is_latest
FROM (SELECT row_number() OVER (ORDER BY {TIMESTAMP_TEXT_DESC}) AS sort_no, * FROM position_history)
"""

SHIP_LIST = f"""
SELECT row_number() OVER (ORDER BY {NAME_ORDER}) AS list_no, imo, vessel_name, latitude, longitude,
    {ROTATION} AS rotation, {or_placeholder("eta")} AS eta, {or_placeholder("destination")} AS destination,
    {or_placeholder("navigational_status")} AS status, {COLOR} AS color, {BADGE} AS badge
FROM {LATEST_POSITIONS}
"""

MARKER_CLUSTERS = f"""
SELECT zoom, {TILE_COORDINATES}, count(*) AS n_vessels, avg(latitude) AS latitude, avg(longitude) AS longitude,
    count(*) FILTER (class = 'under_way') AS n_under_way, count(*) FILTER (class = 'at_anchor') AS n_at_anchor,
    count(*) FILTER (class = 'moored') AS n_moored,
    count(*) FILTER (class = 'not_under_command') AS n_not_under_command,
    count(*) FILTER (class = 'other') AS n_other, CASE WHEN n_vessels = 1 THEN min(imo) END AS imo
FROM (SELECT *, unnest([2, 5, 8]) AS zoom, {STATUS_CLASS} AS class FROM {LATEST_POSITIONS} WHERE imo IS NOT NULL AND {IN_WEB_MERCATOR_BOUNDS})
GROUP BY 1, 2, 3
"""

TRAILS = f"""
SELECT imo, row_number() OVER (PARTITION BY imo ORDER BY {EVENT_TIME_DESC}) AS seq, {DETAIL_FIELDS}
FROM {HISTORY_WITH_TRAIL_FLAG} WHERE on_trail
"""

TRAIL_COUNTS = f"""
SELECT imo, count(*) AS n_points, count(*) FILTER (on_trail) AS n_trail_points,
    (SELECT count(*) FROM position_history) AS n_total
FROM {HISTORY_WITH_TRAIL_FLAG} GROUP BY imo
"""

DETAIL_CARDS = f"""
SELECT imo, vessel_name, {or_placeholder("time_stamp")} AS date_time, {or_placeholder("eta")} AS eta,
    {or_placeholder("current_port")} AS current_port, {or_placeholder("destination")} AS destination,
    {or_placeholder("navigational_status")} AS status, {_format_measurement("speed", " kts")} AS speed_text,
    {_format_measurement("course", "°")} AS course_text, {_format_coordinate("latitude")} AS lat_text,
        {_format_coordinate("longitude")} AS lon_text,
    {BADGE_BACKGROUND} AS badge_bg, {BADGE_FOREGROUND} AS badge_fg
FROM position_history
"""

LATEST_POSITIONS_BY_EVENT_TIME = latest_by_event_time("position_history")

SHIP_HISTORY = f"""
SELECT row_number() OVER (ORDER BY {EVENT_TIME_DESC}) AS seq, *, {parse_timestamp("time_stamp")} AS event_time
FROM position_history WHERE imo = {DEFAULT_IMO}
"""

NAME_SEARCH = f"""
SELECT search_text, imo, vessel_name, time_stamp, latitude, longitude
FROM (SELECT unnest({list(DEFAULT_SEARCH_TEXTS)}) AS search_text)
JOIN {LATEST_POSITIONS} ON contains(lower(coalesce(vessel_name, '')), lower(search_text))
"""

KNOWN_SHIPS = f"""
SELECT imo, count(*) FILTER (kept) AS n_history, count(*) FILTER (NOT kept) AS n_reports,
    min({parse_timestamp("time_stamp")}) AS first_seen, max({parse_timestamp("time_stamp")}) AS last_seen
FROM (SELECT imo, time_stamp, true AS kept FROM position_history UNION ALL SELECT imo, time_stamp, false FROM {REPORTS})
WHERE imo IS NOT NULL GROUP BY imo
"""

_VESSEL_NAMES = f"""(SELECT imo, event_time, max(vessel_name) AS vessel_name FROM {TIMED_HISTORY}
    WHERE vessel_name <> '' GROUP BY ALL)"""

NAME_HISTORY = f"""
SELECT imo, version, vessel_name, valid_from, lead(valid_from) OVER (PARTITION BY imo ORDER BY version) AS valid_to,
    valid_to IS NULL AS is_current, n_reports
FROM (SELECT imo, run AS version, vessel_name, min(event_time) AS valid_from, count(*) AS n_reports
    FROM {runs(_VESSEL_NAMES, "vessel_name")} GROUP BY ALL)
"""

DAILY_STATUS_SUMMARY = f"""
WITH closing AS (
    SELECT event_time::DATE AS day, {STATUS_CLASS} AS class
    FROM {TIMED_HISTORY}
    QUALIFY row_number() OVER (PARTITION BY imo, day ORDER BY {desc_nulls_last("event_time, navigational_status")}) = 1)
SELECT day, coalesce(class, 'all') AS status_class, count(*) AS n_vessels,
    count(*) / max(count(*)) OVER (PARTITION BY day) AS share
FROM closing GROUP BY GROUPING SETS ((day, class), (day))
"""

ARRIVALS_BOARD = f"""
WITH newest AS (
    SELECT *, max(event_time) OVER () AS now, {parse_timestamp("eta")} AS due FROM {TIMED_HISTORY}
    QUALIFY row_number() OVER (
        PARTITION BY imo ORDER BY {desc_nulls_last("event_time, navigational_status, destination, eta")}) = 1)
SELECT destination, count(*) AS n_vessels, count(*) FILTER (due IS NULL) AS n_no_eta,
    count(*) FILTER (due < now) AS n_overdue,
    count(*) FILTER (due BETWEEN now AND now + INTERVAL 24 HOUR) AS n_due_24h, min(due) FILTER (due >= now) AS next_eta
FROM newest WHERE event_time >= now - INTERVAL 24 HOUR AND contains(navigational_status, 'Under way')
    AND destination <> ''
GROUP BY destination
"""

MARKERS_AND_TRAILS = f"""
WITH position_history AS ({ALL_REPORTS_ENRICHED})
SELECT *, {COLOR} AS color
FROM (({TRAILS}) UNION ALL SELECT imo, 0 AS seq, {DETAIL_FIELDS} FROM {LATEST_POSITIONS} WHERE imo IS NOT NULL)
"""
