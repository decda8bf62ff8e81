"""Windowed counts that do not depend on arrival order. Inputs must have ``ts_ms``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    posexplode,
    when,
)
from pyspark.sql.types import StringType

from windrow.functions.payloads import strict_cast
from windrow.functions.times import (
    SECOND_MS,
    floor_to,
    iso_instant,
    parse_instant,
    record_ms,
)
from windrow.functions.windows import Windows, window_starts
from windrow.operators.aggregates import count_by
from windrow.operators.logs import with_json_members
from windrow.sizing import look_up


def assign_windows(df: DataFrame, windows: Windows) -> DataFrame:
    """Add ``window_start``, emitting each row once per window that contains it."""
    if windows.hop_ms == windows.size_ms:
        return df.withColumn("window_start", floor_to(col("ts_ms"), windows.hop_ms))
    return df.withColumn("window_start", explode(windows.starts(col("ts_ms"))))


def count_per_window(df: DataFrame, windows: Windows, *keys: str) -> DataFrame:
    """Count ``records`` per key and non-empty window. Supports batch and streaming input."""
    return count_by(assign_windows(df, windows), *keys, "window_start")


def with_window_end(df: DataFrame, windows: Windows) -> DataFrame:
    """Add ``window_end``."""
    return df.withColumn("window_end", col("window_start") + windows.size_ms)


def with_formatted_bounds(df: DataFrame) -> DataFrame:
    """Add the window bounds as ISO 8601 strings in ``window_start_ins`` and ``window_end_ins``."""
    bounds = ("window_start", "window_end")
    return df.withColumns({f"{bound}_ins": iso_instant(col(bound)) for bound in bounds})


def count_closed_windows(df: DataFrame, windows: Windows, *keys: str) -> DataFrame:
    """Run ``count_per_window`` on batch input, keeping windows closed by its latest event time."""
    last_closed = df.agg(windows.last_closed(F.max("ts_ms"))).scalar()
    return count_per_window(df, windows, *keys).filter(
        col("window_start") <= last_closed
    )


def compare_record_and_payload_time(
    events: DataFrame, windows: Windows, time_col: str = "logged_at"
) -> DataFrame:
    """Count events per window by record timestamp and by the timestamp string in ``time_col``.

    Falls back to the record timestamp when ``time_col`` is null or cannot be parsed.
    """
    record_time = col("ts_ms")
    payload_time = col("logged_ms")
    timestamps = events.withColumn("logged_ms", parse_instant(col(time_col))).select(
        payload_time.isNull().alias("fell_back"),
        posexplode(array(record_time, coalesce(payload_time, record_time))).alias(
            "clock", "ts_ms"
        ),
    )
    is_payload_time = col("clock") == 1
    return (
        assign_windows(timestamps, windows)
        .groupBy("window_start")
        .agg(
            count_if(~is_payload_time).alias("by_record_time"),
            count_if(is_payload_time).alias("by_payload_time"),
            count_if(is_payload_time & col("fell_back")).alias("fallbacks"),
        )
    )


def with_rule_error(rules: DataFrame) -> DataFrame:
    """Add ``problem``, the validation error for each counting rule, or null if it is valid."""
    error = when(col("rule_id").isNull(), "rule_id is missing")
    for setting in ("field_name", "wanted", "size_s", "hop_s"):
        error = error.when(col(setting).isNull(), f"{setting} is missing")
    is_valid_hop = col("hop_s").between(1, col("size_s"))
    return rules.withColumn(
        "problem", error.when(~is_valid_hop, "hop_s is not from 1 to size_s")
    )


def count_rule_matches(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Return partial ``matches`` counts per rule and window; sum them to get each window's total.

    Payloads are parsed once regardless of the number of rules. Matches are pre-aggregated by pane
    before being exploded into windows, which keeps long windows with a short hop cheap.
    """
    fields = with_json_members(records).select(
        record_ms(), explode_outer("members").alias("field_name", "member")
    )
    matches = look_up(fields, rules, ["field_name"]).filter(
        # A range predicate keeps field_name the only join key, so other fields are never decoded.
        strict_cast(col("member"), StringType()).between(col("wanted"), col("wanted"))
    )
    ts_ms = col("ts_ms")
    size_ms, hop_ms = (
        col(name).cast("long") * SECOND_MS for name in ("size_s", "hop_s")
    )
    panes = matches.groupBy(
        "rule_id",
        "size_s",
        "hop_s",
        floor_to(ts_ms, hop_ms),
        floor_to(ts_ms - size_ms, hop_ms),
    ).agg(F.min(ts_ms).alias("ts_ms"), count("*").alias("matches"))
    windowed = panes.withColumn(
        "window_start", explode(window_starts(ts_ms, size_ms, hop_ms))
    )
    return windowed.select(
        "rule_id",
        "window_start",
        (col("window_start") + size_ms).alias("window_end"),
        "matches",
    )
