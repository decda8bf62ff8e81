"""Explicit schemas for all inputs. Schema inference is never used."""


def _build_record_schema(value_type: str) -> str:
    return (
        "arrival_id BIGINT, topic STRING, partition_id BIGINT, msg_offset BIGINT, ts TIMESTAMP, "
        f"msg_key STRING, msg_value {value_type}"
    )


# A keyed record. ``arrival_id`` is unique and gives the order in which records were received;
# ``ts`` is the producer's timestamp and may be out of order. Only key and value are nullable.
RECORD_SCHEMA = _build_record_schema("STRING")
BINARY_VALUE_RECORD_SCHEMA = _build_record_schema("BINARY")
RECORD_COLUMNS = [
    "arrival_id",
    "topic",
    "partition_id",
    "msg_offset",
    "ts",
    "msg_key",
    "msg_value",
]

# A record as stored on the broker, before decoding.
RAW_RECORD_SCHEMA = (
    "topic STRING, partition_id BIGINT, msg_offset BIGINT, ts TIMESTAMP, ts_type INT, "
    "msg_key BINARY, msg_value BINARY"
)

TABLE_SCHEMAS = {
    "log_records": RECORD_SCHEMA,
    "text_lines": RECORD_SCHEMA,
    "second_lines": RECORD_SCHEMA,
    "window_archive": RECORD_SCHEMA,
    "count_changelog": BINARY_VALUE_RECORD_SCHEMA,
    "raw_records": RAW_RECORD_SCHEMA,
    "offset_commits": (
        "app_name STRING, topic STRING, partition_id BIGINT, next_offset BIGINT, "
        "committed_at TIMESTAMP"
    ),
    "window_lookups": "lookup_id BIGINT, msg_key STRING, time_from TIMESTAMP, time_to TIMESTAMP",
    "count_rules": "rule_id BIGINT, field_name STRING, wanted STRING, size_s INT, hop_s INT",
    # Timestamps stored without a time zone are read as UTC when declared as TIMESTAMP.
    "events": "event_id BIGINT, ts TIMESTAMP, user_id BIGINT, event_type STRING",
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING",
}
