"""Schemas for position reports at each pipeline stage, from feed to map, and for the two lookup tables."""

# One poll of a fleet feed. The body of a successful poll is a JSON array of reports.
SNAPSHOT_SCHEMA = "snapshot_id bigint, feed_id bigint, polled_at timestamp, http_status int, body string"

# A message on the broker or in its file-based substitute.
MESSAGE_SCHEMA = (
    "msg_key binary, msg_value binary, topic string, msg_partition int, msg_offset bigint, "
    "broker_time timestamp, timestamp_type int"
)

# The bronze log: every message as text, with its ingestion time.
BRONZE_SCHEMA = "msg_key string, msg_value string, created_at timestamp"

# Report field names as they appear in the feed's JSON, with their types.
POSITION_FIELDS = {
    "latitude": "double",
    "longitude": "double",
    "course": "double",
    "speed": "double",
    "navigationalStatus": "int",
    "timeStamp": "string",
}
REPORT_FIELDS = {
    "imo": "int",
    "vesselName": "string",
    "position": "struct<"
    + ", ".join(f"{name} {data_type}" for name, data_type in POSITION_FIELDS.items())
    + ">",
    "destinationFromAIS": "string",
    "etaFromAIS": "string",
    "destination": "string",
}

# An archived report: parsed into typed columns but not enriched.
ARCHIVED_REPORT_SCHEMA = (
    "imo bigint, vessel_name string, pos struct<latitude double, longitude double, course double, speed double, "
    "navigational_status int, time_stamp string>, destination_from_ais string, eta_from_ais string, destination string"
)

# An enriched position. The column order also defines the tie-breaking order between rows.
_SILVER_DETAIL_FIELDS = (
    "vessel_name string, latitude double, longitude double, course double, speed double, navigational_status string, "
    "time_stamp string, eta string, destination string, current_port string"
)
SILVER_SCHEMA = f"imo int, {_SILVER_DETAIL_FIELDS}"
HISTORY_SCHEMA = f"imo bigint, {_SILVER_DETAIL_FIELDS}"
SILVER_COLUMNS = [field.split()[0] for field in SILVER_SCHEMA.split(", ")]

LOCATION_CODE_SCHEMA = "country string, locode string, place_name string, subdivision string, function_codes string, coordinates string"
PORT_SCHEMA = (
    "city string, province string, country string, latitude double, longitude double"
)

# A named sea area. A nested ring is a hole, and disjoint rings are separate parts of a multipolygon.
SEA_ZONE_SCHEMA = "zone_id bigint, zone_name string, zone_type string, rings array<array<struct<latitude double, longitude double>>>"
