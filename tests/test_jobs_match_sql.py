"""Test that every job with a SQL equivalent returns the same rows as its reference query."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.support import create_arrow_table, assert_same_rows, get_data_dir, run_sql
from wakeline.plans import (
    audits_sql,
    feed_sql,
    fleet_sql,
    live_sql,
    movement_sql,
    places_sql,
    port_traffic_sql,
    steps_sql,
    upkeep_sql,
)
from wakeline.plans.catalog import JOBS
from wakeline.sources.tables import TABLE_SCHEMAS

SQL_BY_JOB = {
    "publish_snapshots": feed_sql.PUBLISHED_MESSAGES,
    "enrich_silver_stream": feed_sql.CLOSEST_APPROACH_PER_BATCH,
    "enrich_all_reports": feed_sql.ALL_REPORTS_ENRICHED,
    "enrich_with_changing_lists": feed_sql.LOGGED_REPORTS_ENRICHED,
    "silver_loss_audit": feed_sql.APPROACH_LOSSES,
    "feed_to_fleet_map": feed_sql.FLEET_MAP,
    "serve_from_silver": fleet_sql.MARKERS_AND_TRAILS,
    "parse_reports": feed_sql.PARSED_REPORTS,
    "validate_bronze": feed_sql.QUARANTINED_ROWS,
    "payload_field_profile": feed_sql.FIELD_PROFILE,
    "ingest_lag": feed_sql.INGEST_LAG,
    "poll_health": feed_sql.POLL_HEALTH,
    "snapshot_changes": feed_sql.SNAPSHOT_CHANGES,
    "upsert_latest_positions": upkeep_sql.MERGED_POSITIONS,
    "merge_reports_into_history": upkeep_sql.BACKFILLED_REPORTS,
    "compact_history": upkeep_sql.DISTINCT_HISTORY,
    "refresh_current_ports": upkeep_sql.CORRECTED_PORTS,
    "resolve_destinations": places_sql.RESOLVED_DESTINATIONS,
    "resolve_route_ends": places_sql.ROUTE_ENDPOINTS,
    "match_destination_names": places_sql.MATCHED_NAMES,
    "distance_to_destination": places_sql.DISTANCE_TO_GO,
    "approx_top_destinations": places_sql.FREQUENT_DESTINATIONS,
    "port_candidates": places_sql.PORTS_IN_BOX,
    "nearest_port": places_sql.NEAREST_PORT,
    "three_nearest_ports": places_sql.THREE_NEAREST_PORTS,
    "vessels_in_port": places_sql.SHIPS_IN_PORT,
    "export_map_data": fleet_sql.MAP_EXPORT,
    "fleet_overview": fleet_sql.SHIP_LIST,
    "vessel_trails": fleet_sql.TRAILS,
    "trail_counts": fleet_sql.TRAIL_COUNTS,
    "position_details": fleet_sql.DETAIL_CARDS,
    "latest_per_vessel": fleet_sql.LATEST_POSITIONS_BY_EVENT_TIME,
    "vessel_history": fleet_sql.SHIP_HISTORY,
    "search_vessels": fleet_sql.NAME_SEARCH,
    "distinct_vessels": fleet_sql.KNOWN_SHIPS,
    "vessel_name_history": fleet_sql.NAME_HISTORY,
    "fleet_status_summary": fleet_sql.DAILY_STATUS_SUMMARY,
    "inbound_vessels": fleet_sql.ARRIVALS_BOARD,
    "daily_distance": movement_sql.DAILY_DISTANCE,
    "reporting_gaps": movement_sql.REPORTING_GAPS,
    "position_jumps": movement_sql.POSITION_JUMPS,
    "status_spells": movement_sql.STATUS_SPELLS,
    "sea_stops": movement_sql.SEA_STOPS,
    "fleet_replay_frames": movement_sql.REPLAY_FRAMES,
    "hourly_tracks": movement_sql.HOURLY_TRACKS,
    "trail_lines": movement_sql.TRAIL_LINES,
    "close_passes": movement_sql.CLOSE_PASSES,
    "traffic_tiles": movement_sql.TRAFFIC_TILES,
    "discover_anchorages": movement_sql.ANCHORAGES,
    "port_calls": port_traffic_sql.PORT_CALLS,
    "port_stay_stats": port_traffic_sql.STAY_STATISTICS,
    "anchorage_waits": port_traffic_sql.ANCHORAGE_WAITS,
    "port_peak_occupancy": port_traffic_sql.PEAK_OCCUPANCY,
    "voyages": port_traffic_sql.VOYAGES,
    "port_to_port_flows": port_traffic_sql.PORT_FLOWS,
    "eta_accuracy": port_traffic_sql.ETA_ERRORS,
    "stream_latest_positions": live_sql.LATEST_POSITIONS,
    "stream_dedupe_messages": live_sql.DISTINCT_MESSAGES,
    "stream_status_counts": live_sql.STATUS_COUNTS,
    "stream_port_events": live_sql.PORT_EVENTS,
    "stream_port_traffic": live_sql.PORT_TRAFFIC,
    "stream_tracking_sessions": live_sql.TRACKING_SESSIONS,
    "stream_distress_alerts": live_sql.DISTRESS_ALERTS,
    "stream_destination_changes": live_sql.DESTINATION_CHANGES,
    "marker_clusters": fleet_sql.MARKER_CLUSTERS,
    "topic_health": audits_sql.PARTITION_HEALTH,
    "clock_faults": audits_sql.CLOCK_FAULTS,
    "ship_number_checks": audits_sql.SHIP_NUMBER_CHECKS,
    "status_contradictions": audits_sql.STATUS_CONTRADICTIONS,
    "destination_reliability": audits_sql.DESTINATION_RELIABILITY,
    "mooring_places": audits_sql.MOORING_PLACES,
}
SQL_BY_STEP = {
    "filter_valid_imo": steps_sql.IDENTIFIED_ENTRIES,
    "decode_envelope": feed_sql.MESSAGE_TEXTS,
    "flatten_report": steps_sql.FLAT_REPORTS,
    "parse_event_time": steps_sql.EVENT_TIMES,
    "decode_status": steps_sql.DECODED_STATUSES,
    "split_destination": steps_sql.DESTINATION_PARTS,
    "locode_dim": upkeep_sql.CODE_TABLE,
    "port_dim": upkeep_sql.PORT_TABLE,
    "mask_current_port": steps_sql.MASKED_PORTS,
    "silver_from_bronze": feed_sql.ALL_REPORTS_ENRICHED,
    "closest_approach": steps_sql.CLOSEST_APPROACH_PER_SHIP,
    "ships_now": steps_sql.CURRENT_SHIP_POSITIONS,
    "stream_static_lookup": steps_sql.LOGGED_DESTINATIONS,
    "silver_sink": steps_sql.ARCHIVE_ENRICHED,
    "silver_scan": steps_sql.FULL_HISTORY,
    "json_export": steps_sql.LATEST_MARKERS,
    "sort_history": steps_sql.HISTORY_BY_TIMESTAMP_STRING,
    "sort_trail": steps_sql.HISTORY_BY_SHIP,
    "sort_by_name": steps_sql.SHIPS_BY_NAME,
    "exclude_current_position": steps_sql.PAST_POSITIONS,
    "status_styles": steps_sql.STATUS_STYLES,
}
# Jobs that switch to a different code path when a key is skewed or a lookup table is too large.
SIZE_SENSITIVE_JOBS = (
    "enrich_all_reports ingest_lag poll_health snapshot_changes match_destination_names port_candidates "
    "three_nearest_ports export_map_data vessel_trails vessel_name_history daily_distance position_jumps status_spells "
    "sea_stops hourly_tracks trail_lines port_calls port_stay_stats port_peak_occupancy voyages port_to_port_flows "
    "eta_accuracy stream_port_events destination_reliability trail_counts"
).split()


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_matches_sql_on_realistic_data(spark, name):
    data_dir = get_data_dir("sf0.01")
    expected = run_sql(data_dir, SQL_BY_JOB[name])
    assert expected.num_rows > 0
    assert_same_rows(JOBS[name](spark, data_dir), expected)


@pytest.mark.parametrize("name", {**SQL_BY_JOB, **SQL_BY_STEP})
def test_matches_sql_on_edge_cases(spark, awkward, name):
    assert_same_rows(
        JOBS[name](spark, awkward),
        run_sql(awkward, {**SQL_BY_JOB, **SQL_BY_STEP}[name]),
    )


@pytest.mark.parametrize("name", SIZE_SENSITIVE_JOBS)
def test_matches_sql_on_large_table_code_paths(spark, awkward, crowded, name):
    assert_same_rows(JOBS[name](spark, awkward), run_sql(awkward, SQL_BY_JOB[name]))


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("no_rows")
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(create_arrow_table(schema, []), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name", [name for name in JOBS if name not in SQL_BY_STEP])
def test_empty_input_returns_no_rows(spark, no_rows, name):
    assert JOBS[name](spark, no_rows).count() == 0
