"""Parse the changelogs of counting jobs: binary count updates and JSON window results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    octet_length,
    try_sum,
    unix_micros,
    when,
)

from windrow.functions.codecs import COUNT_BYTES, decode_count
from windrow.functions.formats import repair_unquoted_timestamps
from windrow.functions.times import record_ms, utc_date
from windrow.operators.logs import with_fields
from windrow.operators.ordered import Lag, with_scans

WINDOW_KEY = ["window_start", "window_end", "out_key"]


def is_count_update() -> Column:
    """Check whether a record's value is an encoded count or a tombstone (null)."""
    return col("msg_value").isNull() | (octet_length("msg_value") == COUNT_BYTES)


def is_keyed_count_update() -> Column:
    """Check whether a record is a count update with a non-null key."""
    return col("msg_key").isNotNull() & is_count_update()


def decode_updates(changelog: DataFrame) -> DataFrame:
    """Filter to count updates and decode ``count_value``, which is null for tombstones."""
    updates = changelog.filter(is_count_update())
    return updates.withColumn("count_value", decode_count(col("msg_value")))


def compute_daily_increments(changelog: DataFrame) -> DataFrame:
    """Compute the increase in each key's running count per UTC date.

    A decrease is treated as a counter reset to zero. Tombstones and negative counts are ignored.
    ``increase`` is null on 64-bit overflow.
    """
    count = col("count_value")
    previous_count = col("count_before")
    order_by = ["ts_us", "arrival_id"]
    counts = (
        decode_updates(changelog)
        .filter(col("msg_key").isNotNull() & (count >= 0))
        .select(
            "msg_key",
            unix_micros("ts").alias("ts_us"),
            "arrival_id",
            record_ms(),
            count,
        )
    )
    lagged = with_scans(counts, ["msg_key"], order_by, count_before=Lag(count))
    is_reset = count < previous_count
    increment = when(is_reset, count).otherwise(count - coalesce(previous_count, count))
    return lagged.groupBy("msg_key", utc_date(col("ts_ms")).alias("ts_date")).agg(
        F.count("*").alias("updates"),
        count_if(is_reset).alias("restarts"),
        try_sum(increment).alias("increase"),
    )


def with_window_key(records: DataFrame) -> DataFrame:
    """Add the fields of a JSON window key, and set ``has_window_key`` if all three are non-null.

    Keys with unquoted timestamps are accepted.
    """
    schema = "window_start BIGINT, window_end BIGINT, key STRING"
    parsed = with_fields(records, schema, repair_unquoted_timestamps(col("msg_key")))
    has_start, has_end, has_key = (col(name).isNotNull() for name in WINDOW_KEY)
    renamed = parsed.withColumnRenamed("key", "out_key")
    return renamed.withColumn("has_window_key", has_start & has_end & has_key)


def with_window_result(records: DataFrame) -> DataFrame:
    """Add the window key, ``count_value``, and ``defect``, which is null for valid records."""
    parsed = with_fields(with_window_key(records), "count BIGINT")
    has_bad_value = col("msg_value").isNotNull() & col("count").isNull()
    defect = when(~col("has_window_key"), "bad_key").when(has_bad_value, "bad_value")
    return parsed.select(
        *records.columns,
        *WINDOW_KEY,
        col("count").alias("count_value"),
        defect.alias("defect")
    )
