"""Reference SQL for the jobs in :mod:`wakeline.plans.audits`."""

from wakeline.plans.common_sql import (
    HAS_VALID_COORDINATES,
    PASSAGES,
    TIMED_HISTORY,
    parse_timestamp,
    haversine_km,
    parse_bronze,
    runs,
)

PARTITION_HEALTH = """
SELECT topic, msg_partition, count(*) AS n_messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    last_offset - first_offset + 1 - n_messages AS n_missing, count(DISTINCT msg_key) AS n_keys,
    count(*) FILTER (msg_key IS NULL) AS n_keyless, nullif(max(of_key), 0) / n_messages AS busiest_key_share
FROM (SELECT *, count(msg_key) OVER (PARTITION BY topic, msg_partition, msg_key) AS of_key FROM topic_messages)
GROUP BY 1, 2
"""

CLOCK_FAULTS = f"""
SELECT imo, count(*) AS n_reports, count(*) FILTER (age IS NULL) AS n_untimed,
    count(*) FILTER (age > 30 * 86400) AS n_reset, count(*) FILTER (age < -60) AS n_ahead,
    max(-age) FILTER (age < -60) AS max_ahead_seconds
FROM (SELECT imo, (epoch_us(created_at) - epoch_us({parse_timestamp("time_stamp")})) / 1e6 AS age FROM {parse_bronze("bronze_log")})
WHERE imo IS NOT NULL GROUP BY imo
"""

SHIP_NUMBER_CHECKS = """
SELECT imo, count(*) AS n_rows, count(DISTINCT nullif(vessel_name, '')) AS n_names,
    CASE WHEN NOT regexp_full_match(imo::VARCHAR, '[0-9]{7}') THEN 'not_seven_digits'
        WHEN list_sum([TRY_CAST((imo::VARCHAR)[n] AS INT) * (8 - n) FOR n IN range(1, 7)]) % 10 <> imo % 10
        THEN 'wrong_check_digit' END AS fault
FROM position_history WHERE imo IS NOT NULL GROUP BY imo
"""

_CONTRADICTION_LABELS = f"""(SELECT imo, event_time, speed,
    CASE WHEN navigational_status IN ('Moored', 'At anchor') AND speed >= 3 THEN 'moving_while_stationary'
        WHEN contains(navigational_status, 'Under way') AND speed < 0.5 THEN 'still_while_under_way'
        ELSE 'none' END AS contradiction
FROM {TIMED_HISTORY} WHERE speed BETWEEN 0 AND 60 AND navigational_status IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY imo, event_time ORDER BY navigational_status DESC, speed DESC) = 1)"""

STATUS_CONTRADICTIONS = f"""
SELECT imo, min(event_time) AS started_at, max(event_time) AS ended_at, contradiction, count(*) AS n_reports,
    max(speed) AS max_speed
FROM {runs(_CONTRADICTION_LABELS, "contradiction", 6)} WHERE contradiction <> 'none'
GROUP BY imo, run, contradiction HAVING ended_at >= started_at + INTERVAL 2 HOUR
"""

DESTINATION_RELIABILITY = f"""
WITH declared AS (
    SELECT v.imo, destination, to_port = destination OR starts_with(to_port, destination || ' - ') AS kept
    FROM {PASSAGES} v
    LEFT JOIN (FROM {TIMED_HISTORY} WHERE contains(navigational_status, 'Under way') AND destination <> '') h
        ON h.imo = v.imo AND event_time > departed_at AND event_time < arrived_at
    QUALIFY row_number() OVER (PARTITION BY v.imo, voyage_no ORDER BY event_time DESC, destination DESC) = 1)
SELECT imo, count(*) AS n_voyages, count(destination) AS n_declared, count(*) FILTER (kept) AS n_kept,
    n_kept / nullif(n_declared, 0) AS kept_share
FROM declared GROUP BY imo
"""

MOORING_PLACES = f"""
WITH visits AS (
    SELECT floor(latitude * 10)::INT AS cell_y, floor(longitude * 10)::INT AS cell_x, imo,
        date_trunc('hour', event_time) AS hour, max(nullif(current_port, '')) AS recorded_port,
        bool_or(NOT EXISTS (
            FROM (FROM ports WHERE {HAS_VALID_COORDINATES}) p WHERE p.latitude BETWEEN r.latitude - 0.1 AND r.latitude + 0.1
                AND {haversine_km("r.latitude", "r.longitude", "p.latitude", "p.longitude")} <= 5)) AS unlisted
    FROM (FROM {TIMED_HISTORY} WHERE {HAS_VALID_COORDINATES} AND navigational_status = 'Moored' AND speed BETWEEN 0 AND 1) r
    GROUP BY 1, 2, 3, 4)
SELECT cell_y, cell_x, count(*) AS ship_hours, count(*) FILTER (unlisted) AS unlisted_hours,
    count(DISTINCT imo) AS n_vessels, first(recorded_port ORDER BY mentions DESC, recorded_port DESC) AS recorded_port
FROM (SELECT *, count(recorded_port) OVER (PARTITION BY cell_y, cell_x, recorded_port) AS mentions FROM visits)
GROUP BY 1, 2 HAVING ship_hours >= 3
"""
