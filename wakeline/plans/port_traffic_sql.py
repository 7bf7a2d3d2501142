"""SQL equivalents of the :mod:`wakeline.plans.port_traffic` jobs that are expressible in SQL."""

from wakeline.plans.common_sql import (
    CALLS,
    HOPS,
    PASSAGES,
    TIMED_HISTORY,
    hours,
    parse_timestamp,
)

PORT_CALLS = f"SELECT * FROM {CALLS}"

STAY_STATISTICS = f"""
SELECT port, count(*) AS n_calls, count(DISTINCT imo) AS n_vessels, avg(hours) AS mean_hours,
    quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours,
    (rank() OVER (ORDER BY count(*) DESC))::INT AS busy_rank
FROM {CALLS} GROUP BY port
"""

ANCHORAGE_WAITS = f"""
SELECT port, arrived_at::DATE AS day, count(*) AS n_calls, count(*) FILTER (wait > 0) AS n_waited,
    avg(wait) AS mean_wait_hours, max(wait) AS max_wait_hours
FROM (SELECT *, {hours("arrived_at", "moored_at")} AS wait FROM {CALLS} WHERE moored_at IS NOT NULL) GROUP BY 1, 2
"""

PEAK_OCCUPANCY = f"""
WITH visits AS (
    SELECT *, unnest(generate_series(arrived_at::DATE, departed_at::DATE, INTERVAL 1 DAY))::DATE AS day FROM {CALLS}),
moments AS (SELECT DISTINCT port, day, greatest(arrived_at, day::TIMESTAMP) AS moment FROM visits),
present AS (
    SELECT port, day, moment, count(DISTINCT imo) AS n_vessels,
        count(DISTINCT imo) FILTER (moment BETWEEN arrived_at AND departed_at) AS peak_vessels
    FROM moments JOIN visits USING (port, day) GROUP BY ALL)
SELECT port, day, n_vessels, peak_vessels, moment AS peak_at FROM present
QUALIFY row_number() OVER (PARTITION BY port, day ORDER BY peak_vessels DESC, moment) = 1
"""

VOYAGES = f"""
SELECT v.*, count(h.imo) AS n_points,
    coalesce(sum(hop_km) FILTER (from_time >= departed_at AND hop_km / hop_hours <= 111.12), 0) AS sailed_km
FROM {PASSAGES} v LEFT JOIN {HOPS} h ON h.imo = v.imo AND event_time BETWEEN departed_at AND arrived_at GROUP BY ALL
"""

PORT_FLOWS = f"""
SELECT from_port, to_port, count(*) AS n_voyages, count(DISTINCT imo) AS n_vessels, median(hours) AS median_hours,
    count(*) / sum(count(*)) OVER (PARTITION BY from_port) AS share
FROM {PASSAGES} GROUP BY 1, 2
"""

ETA_ERRORS = f"""
SELECT c.imo, arrived_at, port, event_time AS declared_at, eta_time, {hours("eta_time", "arrived_at")} AS error_hours
FROM (SELECT *, lag(departed_at) OVER (PARTITION BY imo ORDER BY call_no) AS left_at FROM {CALLS}) c
JOIN (SELECT imo, event_time, {parse_timestamp("eta")} AS eta_time FROM {TIMED_HISTORY}) h
    ON h.imo = c.imo AND event_time BETWEEN arrived_at - INTERVAL 48 HOUR AND arrived_at - INTERVAL 6 HOUR
WHERE eta_time IS NOT NULL AND (left_at IS NULL OR event_time > left_at)
QUALIFY row_number() OVER (PARTITION BY c.imo, call_no ORDER BY event_time DESC, eta_time DESC) = 1
"""
