"""SQL equivalents of the :mod:`wakeline.plans.upkeep` jobs."""

from wakeline.plans.common_sql import (
    HAS_VALID_COORDINATES,
    PORT_LABEL,
    REPORTS,
    SILVER_FIELDS,
    TIMED_HISTORY,
    desc_nulls_last,
    enrich_reports,
    parse_timestamp,
    timed,
    with_nearest_port,
)

CODE_TABLE = """
SELECT country, locode, min(nullif(place_name, '')) AS destination_name, count(*) AS n_rows
FROM location_codes WHERE country <> '' AND locode <> '' GROUP BY ALL
"""

PORT_TABLE = f"""
SELECT latitude AS port_latitude, longitude AS port_longitude, city, country AS current_country,
    concat_ws(' - ', city, country) AS port_label, coalesce({HAS_VALID_COORDINATES}, false) AS has_position
FROM ports
"""


def _newest(relation: str) -> str:
    return f"""(SELECT imo, event_time, vessel_name, latitude, longitude FROM {relation} WHERE {HAS_VALID_COORDINATES}
    QUALIFY row_number() OVER (
        PARTITION BY imo ORDER BY {desc_nulls_last("event_time, latitude, longitude, vessel_name")}) = 1)"""


MERGED_POSITIONS = f"""
WITH stored AS {_newest(TIMED_HISTORY)}, offered AS {_newest(timed(REPORTS))},
written AS (
    SELECT o.*, CASE WHEN s.imo IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM offered o LEFT JOIN stored s ON s.imo = o.imo WHERE s.imo IS NULL OR o.event_time > s.event_time)
FROM written UNION ALL SELECT *, 'kept' FROM stored ANTI JOIN written USING (imo)
"""

BACKFILLED_REPORTS = f"""
WITH missing AS MATERIALIZED (
    SELECT r.* FROM {timed(REPORTS)} r ANTI JOIN {TIMED_HISTORY} USING (imo, event_time)
    QUALIFY row_number() OVER (PARTITION BY imo, event_time
        ORDER BY {desc_nulls_last("latitude, longitude, status_code, destination_from_ais")}) = 1)
SELECT imo, event_time, latitude, longitude, navigational_status, destination, current_port FROM {enrich_reports("missing")}
"""

DISTINCT_HISTORY = f"""
SELECT {SILVER_FIELDS}, ({parse_timestamp("time_stamp")})::DATE AS event_date, count(*) AS n_copies FROM position_history GROUP BY ALL
"""

CORRECTED_PORTS = f"""
SELECT imo, time_stamp, latitude, longitude, current_port AS old_port,
    CASE WHEN n_candidates > 0 AND navigational_status IS DISTINCT FROM 'Under way using engine'
        THEN {PORT_LABEL} END AS new_port
FROM {with_nearest_port("position_history")} WHERE new_port IS DISTINCT FROM old_port
"""
