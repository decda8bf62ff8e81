"""Parsing, filtering, routing and profiling JSON log payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_millis

from windrow.functions.times import record_ms
from windrow.operators.logs import FATAL, LEVEL_FIELD, filter_fatal_events, parse_events
from windrow.operators.profiles import aggregate_message_signatures, profile_fields
from windrow.sources.tables import read_table, stream_table
from windrow.storage import write_table
from windrow.streaming.job import Locations
from windrow.streaming.relays import FieldFilter, LevelRouter, RecordValidator

LOG_EVENT_FIELDS = (
    "log_event STRING, service STRING, message STRING, event_id STRING, trace_id STRING, "
    "duration_ms BIGINT, ctx STRUCT<zone: STRING>"
)


def filter_json_field(
    spark: SparkSession, data_dir: str, field: str = LEVEL_FIELD, value: str = FATAL
) -> DataFrame:
    """Return records whose payload ``field`` equals ``value`` (FATAL records by default)."""
    job = FieldFilter(spark, Locations.scratch(spark), field=field, wanted=value)
    matches = job.run(stream_table(spark, data_dir, "log_records")).result()
    return matches.select("arrival_id", "msg_key", "msg_value", record_ms())


def reject_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result used to forward or quarantine each log record."""
    job = RecordValidator(spark, Locations.scratch(spark))
    validated = job.run(stream_table(spark, data_dir, "log_records")).result()
    return validated.select("arrival_id", "verdict")


def parse_log_events(
    spark: SparkSession,
    data_dir: str,
    schema: str = LOG_EVENT_FIELDS,
    output: str | None = None,
) -> DataFrame:
    """Parse the payload fields declared in ``schema`` into a typed table."""
    events = parse_events(read_table(spark, data_dir, "log_records"), schema)
    return write_table(events, output)


def route_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route a log stream by level and date, and return the size of each output."""
    job = LevelRouter(spark, Locations.scratch(spark))
    return job.run(stream_table(spark, data_dir, "log_records")).result()


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload fields and their types, including when each appeared."""
    return profile_fields(read_table(spark, data_dir, "log_records"))


def fatal_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group FATAL messages by signature, ignoring numbers, and flag those new in the last day."""
    logs = read_table(spark, data_dir, "log_records")
    latest_event_ms = logs.agg(unix_millis(F.max("ts"))).scalar()
    return aggregate_message_signatures(
        filter_fatal_events(logs, "service STRING, message STRING"), latest_event_ms
    )
