"""SQL equivalents of the jobs in :mod:`wakeline.plans.feed`."""

from wakeline.plans.common_sql import (
    COLOR,
    DETAIL_FIELDS,
    HAS_VALID_COORDINATES,
    SILVER_FIELDS,
    desc_nulls_last,
    enrich_reports,
    hours,
    parse_timestamp,
    json_object_or_null,
    latest_by_timestamp_text,
    parse_bronze,
    to_utc,
)

_POLLS = """(SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN json_type(body) END AS kind,
    CASE WHEN kind = 'ARRAY' THEN json_array_length(body)::BIGINT END AS n_entries FROM fleet_snapshots)"""

SNAPSHOT_ENTRIES = f"""(FROM (SELECT snapshot_id, unnest(range(1, n_entries + 1))::INT AS entry_no,
        unnest(json_extract(body, '$[*]')) AS report FROM (FROM {_POLLS} WHERE n_entries > 0))
    WHERE json_type(report) = 'OBJECT')"""

PUBLISHED_MESSAGES = f"""
SELECT snapshot_id, entry_no, report ->> '$.imo' AS msg_key, report::VARCHAR AS msg_value FROM {SNAPSHOT_ENTRIES}
WHERE CASE WHEN json_type(report, '$.imo') = 'VARCHAR' THEN msg_key <> ''
    WHEN json_type(report, '$.imo') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(msg_key AS DOUBLE) <> 0 END
"""

MESSAGE_TEXTS = "SELECT decode(msg_key) AS msg_key, decode(msg_value) AS msg_value FROM topic_messages"

ALL_REPORTS_ENRICHED = (
    f"SELECT {SILVER_FIELDS} FROM {enrich_reports(parse_bronze('bronze_log'))}"
)

LOGGED_REPORTS_ENRICHED = f"SELECT {to_utc('created_at')} AS created_at, {SILVER_FIELDS} FROM {enrich_reports(parse_bronze('bronze_log'))}"

CLOSEST_FIRST = f"distance_km, time_stamp DESC NULLS LAST, city NULLS FIRST, port_country NULLS FIRST, {desc_nulls_last(DETAIL_FIELDS)}"

CLOSEST_APPROACH_PER_BATCH = f"""
SELECT {to_utc("created_at")} AS created_at, {SILVER_FIELDS} FROM {enrich_reports(parse_bronze("bronze_log"), on_globe=False)}
WHERE n_candidates > 0 QUALIFY row_number() OVER (PARTITION BY created_at, imo ORDER BY {CLOSEST_FIRST}) = 1
"""

APPROACH_LOSSES = f"""
WITH judged AS (
    SELECT imo, {parse_timestamp("time_stamp")} AS event_time,
        CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'no position' WHEN n_candidates = 0 THEN 'no port'
            WHEN row_number() OVER (PARTITION BY created_at, imo, n_candidates > 0 ORDER BY {CLOSEST_FIRST}) = 1
            THEN 'kept' ELSE 'outranked' END AS fate
    FROM {enrich_reports(parse_bronze("bronze_log"), on_globe=False)})
SELECT imo, count(*) AS n_logged, count(*) FILTER (fate = 'no position') AS n_no_position,
    count(*) FILTER (fate = 'no port') AS n_no_port, count(*) FILTER (fate = 'outranked') AS n_outranked,
    count(*) FILTER (fate = 'kept') AS n_kept, max(event_time) AS newest_logged,
    max(event_time) FILTER (fate = 'kept') AS newest_kept, {hours("newest_kept", "newest_logged")} AS hours_behind
FROM judged GROUP BY imo
"""

FLEET_MAP = f"""
WITH messages AS MATERIALIZED ({PUBLISHED_MESSAGES}),
silver AS (SELECT {SILVER_FIELDS}, count(*) OVER (PARTITION BY imo) AS n_reports FROM {enrich_reports(parse_bronze("messages"))})
SELECT {SILVER_FIELDS}, {COLOR} AS color, n_reports FROM {latest_by_timestamp_text("silver")}
"""

PARSED_REPORTS = f"""
SELECT imo, vessel_name, latitude, longitude, course, speed, status_code, time_stamp,
    {parse_timestamp("time_stamp")} AS event_time, destination_from_ais, eta, destination
FROM {parse_bronze("bronze_log")}
"""

QUARANTINED_ROWS = f"""
SELECT msg_key, msg_value, {to_utc("created_at")} AS created_at,
    CASE WHEN doc IS NULL THEN 'malformed'
        WHEN imo IS NULL OR imo < 1 THEN 'bad_imo'
        WHEN msg_key IS DISTINCT FROM imo::VARCHAR THEN 'key_mismatch'
        WHEN latitude IS NULL OR longitude IS NULL THEN 'no_position'
        WHEN NOT ({HAS_VALID_COORDINATES}) THEN 'position_range'
        WHEN {parse_timestamp("time_stamp")} IS NULL THEN 'bad_time'
        WHEN json_type(doc, '$.position.navigationalStatus') <> 'NULL'
            AND coalesce(status_code, -1) NOT BETWEEN 0 AND 15 THEN 'bad_status' END AS reason
FROM {parse_bronze("bronze_log")} WHERE reason IS NOT NULL
"""

FIELD_PROFILE = f"""
WITH docs AS (SELECT created_at, {json_object_or_null("msg_value")} AS doc FROM bronze_log),
fields AS (
    SELECT created_at, e.key AS field, e.type FROM docs, json_each(doc) e
    UNION ALL
    SELECT created_at, 'position.' || e.key, e.type
    FROM (SELECT created_at, doc -> '$.position' AS inside FROM docs WHERE json_type(doc, '$.position') = 'OBJECT'),
        json_each(inside) e)
SELECT field, CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN type = 'VARCHAR' THEN 'string'
        ELSE lower(type) END AS json_type,
    count(*) AS n_rows, {to_utc("min(created_at)")} AS first_seen, {to_utc("max(created_at)")} AS last_seen,
    field IN ('imo', 'vesselName', 'position', 'destinationFromAIS', 'etaFromAIS', 'destination', 'position.latitude',
        'position.longitude', 'position.course', 'position.speed', 'position.navigationalStatus',
        'position.timeStamp') AS declared
FROM fields GROUP BY 1, 2
"""

INGEST_LAG = f"""
SELECT date_trunc('hour', {to_utc("created_at")}) AS ingest_hour, count(*) AS n_rows, count(lag) AS n_timed,
    count(*) FILTER (lag > 3600) AS n_late, count(*) FILTER (lag < 0) AS n_future,
    quantile_cont(lag, 0.5) AS median_lag, quantile_cont(lag, 0.95) AS p95_lag, max(lag) AS max_lag
FROM (SELECT created_at, (epoch_us(created_at) - epoch_us({parse_timestamp("time_stamp")})) / 1e6 AS lag
    FROM {parse_bronze("bronze_log")})
GROUP BY 1
"""

POLL_HEALTH = f"""
SELECT feed_id, count(*) AS n_polls, count(*) FILTER (n_entries > 0) AS n_ok,
    count(*) FILTER (n_entries = 0 OR kind = 'NULL') AS n_empty,
    count(*) FILTER (http_status = 200 AND coalesce(kind, '') NOT IN ('ARRAY', 'NULL')) AS n_unreadable,
    count(*) FILTER (http_status = 401) AS n_auth, count(*) FILTER (http_status = 429) AS n_rate_limited,
    count(*) FILTER (http_status NOT IN (200, 401, 429)) AS n_failed, coalesce(sum(n_entries), 0)::BIGINT AS n_entries,
    max(gap) FILTER (n_entries > 0) AS max_gap_seconds
FROM (SELECT *, (epoch_us(polled_at) - lag(epoch_us(polled_at))
    OVER (PARTITION BY feed_id, n_entries > 0 ORDER BY polled_at)) / 1e6 AS gap FROM {_POLLS})
GROUP BY feed_id
"""

SNAPSHOT_CHANGES = f"""
WITH usable AS (
    SELECT snapshot_id, feed_id, lag(snapshot_id) OVER (PARTITION BY feed_id
        ORDER BY polled_at, snapshot_id) AS previous_id
    FROM {_POLLS} WHERE n_entries > 0),
ships AS (
    SELECT snapshot_id, (report -> '$.imo')::VARCHAR AS imo, max(report ->> '$.position.timeStamp') AS stamp
    FROM {SNAPSHOT_ENTRIES} WHERE regexp_full_match(imo, '[1-9][0-9]*') GROUP BY 1, 2),
before AS (SELECT u.snapshot_id, imo, stamp FROM usable u JOIN ships s ON s.snapshot_id = u.previous_id),
compared AS (
    SELECT snapshot_id, CASE WHEN b.imo IS NULL THEN 'appeared' WHEN s.imo IS NULL THEN 'vanished'
        WHEN s.stamp IS DISTINCT FROM b.stamp THEN 'updated' ELSE 'unchanged' END AS change
    FROM ships s FULL JOIN before b USING (snapshot_id, imo))
SELECT snapshot_id, feed_id, previous_id, count(*) FILTER (change = 'appeared') AS n_appeared,
    count(*) FILTER (change = 'vanished') AS n_vanished, count(*) FILTER (change = 'updated') AS n_updated,
    count(*) FILTER (change = 'unchanged') AS n_unchanged
FROM usable LEFT JOIN compared USING (snapshot_id) GROUP BY ALL
"""
