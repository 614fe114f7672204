"""Schema definitions for the input data."""

# The nine fields of a passage record, in the order the cameras send them.
RECORD_TYPES = {
    "car": "string",
    "city_code": "string",
    "county_code": "string",
    "card": "bigint",
    "camera_id": "string",
    "orientation": "string",
    "road_id": "bigint",
    "time": "bigint",
    "speed": "double",
}
RECORD_FIELDS = tuple(RECORD_TYPES)
RECORD = ", ".join(f"{name} {data_type}" for name, data_type in RECORD_TYPES.items())

FEED = "msg_id bigint, topic string, partition_no int, offset_no bigint, arrived_at timestamp, payload string"
MESSAGES = f"msg_id bigint, arrived_at timestamp, {RECORD}"
PASSAGES = (
    "passage_id bigint, car string, city_code string, county_code string, card bigint, camera_id string, "
    "orientation string, road_id bigint, time_s bigint, speed double, arrived_at timestamp"
)
CHECKPOINTS = "card string, lon string, lat string"
CHECKPOINT_LINES = "line_id bigint, delivered_at timestamp, line_text string"
WATCHLIST = "car string"
WATCHLIST_CHANGES = (
    "change_id bigint, car string, change_kind string, changed_at timestamp"
)

TABLES = {
    "passage_feed": FEED,
    "passages": PASSAGES,
    "checkpoints": CHECKPOINTS,
    "checkpoint_lines": CHECKPOINT_LINES,
    "watchlist": WATCHLIST,
    "watchlist_changes": WATCHLIST_CHANGES,
}
