"""SQL equivalents of the :mod:`wakeline.plans.steps` jobs."""

from wakeline.plans.common_sql import (
    BADGE,
    BADGE_BACKGROUND,
    BADGE_FOREGROUND,
    COLOR,
    DETAIL_FIELDS,
    PORT_LABEL,
    REPORTS,
    ROTATION,
    SILVER_FIELDS,
    STATUS_LABEL,
    enrich_reports,
    parse_timestamp,
    or_placeholder,
    parse_bronze,
    with_locode,
)
from wakeline.plans.feed_sql import (
    ALL_REPORTS_ENRICHED,
    CLOSEST_FIRST,
    PUBLISHED_MESSAGES,
)
from wakeline.plans.fleet_sql import (
    LATEST_POSITIONS,
    NAME_ORDER,
    EVENT_TIME_DESC,
    TIMESTAMP_TEXT_DESC,
    HISTORY_WITH_TRAIL_FLAG,
    latest_by_event_time,
)

IDENTIFIED_ENTRIES = (
    f"SELECT snapshot_id, entry_no, msg_key AS imo_text FROM ({PUBLISHED_MESSAGES})"
)

FLAT_REPORTS = f"SELECT * FROM {REPORTS}"

EVENT_TIMES = f"""
SELECT imo, time_stamp, {parse_timestamp("time_stamp")} AS event_time, eta, {parse_timestamp("eta")} AS eta_time FROM position_history
"""

DECODED_STATUSES = (
    f"SELECT imo, time_stamp, status_code, {STATUS_LABEL} AS status FROM {REPORTS}"
)

DESTINATION_PARTS = f"""
SELECT imo, time_stamp, destination_from_ais, leg, pieces[1] AS first_piece, pieces[2] AS second_piece, country, locode
FROM {with_locode(REPORTS)}
"""

MASKED_PORTS = f"""
SELECT imo, time_stamp, navigational_status, CASE WHEN n_candidates > 0 THEN {PORT_LABEL} END AS nearest_port,
    current_port, CASE WHEN status_code IN (1, 5) THEN current_port END AS stationary_port
FROM {enrich_reports(REPORTS)}
"""

CLOSEST_APPROACH_PER_SHIP = f"""
SELECT {SILVER_FIELDS}, distance_km FROM {enrich_reports(parse_bronze("bronze_log"), on_globe=False)}
WHERE n_candidates > 0 QUALIFY row_number() OVER (PARTITION BY imo ORDER BY {CLOSEST_FIRST}) = 1
"""

CURRENT_SHIP_POSITIONS = latest_by_event_time(
    f"(FROM ({ALL_REPORTS_ENRICHED}) WHERE imo IS NOT NULL)"
)

LOGGED_DESTINATIONS = f"SELECT imo, time_stamp, destination_from_ais, place AS destination FROM {with_locode(parse_bronze('bronze_log'))}"

ARCHIVE_ENRICHED = f"SELECT {SILVER_FIELDS} FROM {enrich_reports(REPORTS)}"

FULL_HISTORY = "SELECT * FROM position_history"

LATEST_MARKERS = f"SELECT *, {COLOR} AS color FROM {LATEST_POSITIONS}"

HISTORY_BY_TIMESTAMP_STRING = f"SELECT row_number() OVER (ORDER BY {TIMESTAMP_TEXT_DESC}) AS sort_no, * FROM position_history"

HISTORY_BY_SHIP = f"""
SELECT imo, row_number() OVER (PARTITION BY imo ORDER BY {EVENT_TIME_DESC}) AS seq, {DETAIL_FIELDS} FROM position_history
"""

SHIPS_BY_NAME = f"SELECT row_number() OVER (ORDER BY {NAME_ORDER}) AS list_no, imo, vessel_name FROM {LATEST_POSITIONS}"

PAST_POSITIONS = f"SELECT {SILVER_FIELDS} FROM {HISTORY_WITH_TRAIL_FLAG} WHERE on_trail"

STATUS_STYLES = f"""
SELECT imo, time_stamp, {or_placeholder("navigational_status")} AS status, {COLOR} AS color, {ROTATION} AS rotation,
    {BADGE} AS badge, {BADGE_BACKGROUND} AS badge_bg, {BADGE_FOREGROUND} AS badge_fg
FROM position_history
"""
