"""DDL schemas for all input and output tables."""

from zonepulse.spec import CANDIDATE_SPEC, ONLINE_SPEC, SERVING_SPEC, TRAINING_SPEC


def _to_ddl(column_types: dict[str, str]) -> str:
    return ", ".join(f"{name} {sql_type}" for name, sql_type in column_types.items())


# Input tables. Only columns read by at least one job are declared.
TRIP_FILE = "tpep_pickup_datetime timestamp_ntz, PULocationID bigint"
PACKED_TRIPS = (
    "source_file string, tpep_pickup_datetime timestamp_ntz, pulocationid bigint"
)
FILE_LISTING = "file_name string"
MESSAGES = "seq bigint, received_at timestamp_ntz, payload string"
REQUESTS = (
    "request_id bigint, requested_at timestamp_ntz, endpoint string, zones string"
)
POLLS = (
    "session_id bigint, zone_id bigint, time_bucket timestamp_ntz, poll_id bigint, "
    "predicted_trip_count double"
)
ZONE_TABLE = "locationid bigint, borough string, zone_name string"
KEYED_EVENTS = "user_id bigint, ts timestamp_ntz"

# Batch job tables.
HOURLY_SERIES = "zone_id bigint, time_bucket timestamp_ntz, trip_count bigint"
FILE_COUNTS = f"{HOURLY_SERIES}, n_on_the_hour bigint, file_name string, file_id bigint"
FEATURES = f"{HOURLY_SERIES}, {_to_ddl(TRAINING_SPEC.feature_types)}"
CANDIDATE_FEATURES = f"{HOURLY_SERIES}, {_to_ddl(CANDIDATE_SPEC.feature_types)}"
MODEL_NODES = (
    "node_id bigint, tree_no int, is_root boolean, node_kind string, feature string, threshold double, "
    "left_zones array<bigint>, left_id bigint, right_id bigint, leaf_value double, gain double, "
    "train_rows bigint"
)
# For models trained by this library, root nodes also store the input features and weekday encoding.
FITTED_NODES = f"{MODEL_NODES}, inputs array<string>, weekday_base int"
PUBLISHED_MESSAGES = f"{MESSAGES}, zone_id bigint, event_time timestamp_ntz"

# Streaming job tables.
QUARANTINE = f"{MESSAGES}, status string"
ZONE_STATE = (
    "zone_id bigint, open_hour timestamp_ntz, open_count bigint, history array<bigint>, "
    "bucket timestamp_ntz, last_seq bigint, n_messages bigint, n_late bigint"
)
ONLINE_ROW = (
    f"zone_id bigint, bucket timestamp_ntz, {_to_ddl(ONLINE_SPEC.feature_types)}"
)
STORE_ENTRIES = "store_key string, store_value string, last_seq bigint, lag_24 bigint"
CLOSED_HOURS = f"{HOURLY_SERIES}, closed_by_seq bigint"
OPEN_HOURS = f"zone_id bigint, open_hour timestamp_ntz, trip_count bigint, {_to_ddl(TRAINING_SPEC.history_types)}"
FEATURE_LOG = (
    "zone_id bigint, open_hour timestamp_ntz, bucket timestamp_ntz, first_seq bigint, last_seq bigint, "
    f"{_to_ddl(ONLINE_SPEC.feature_types)}"
)
LATE_MESSAGES = "seq bigint, zone_id bigint, event_hour timestamp_ntz, open_hour timestamp_ntz, hours_late bigint"
PREDICTIONS = (
    "zone_id bigint, bucket timestamp_ntz, last_seq bigint, predicted_trip_count double"
)
HOURLY_PREDICTIONS = f"zone_id bigint, time_bucket timestamp_ntz, {_to_ddl(SERVING_SPEC.feature_types)}, predicted double"
ZONE_TOTALS = "zone_id bigint, n_messages bigint"
ACTIVITY = "report_no bigint, n_processed bigint, seq bigint, n_zones bigint, n_rejected bigint"
HISTORY = (
    "session_id bigint, zone_id bigint, time_bucket timestamp_ntz, rank int, poll_id bigint, "
    "predicted_trip_count double"
)
