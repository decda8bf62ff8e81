"""Shuffle-free, row-level operators for batch and streaming DataFrames."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, unix_micros, when

from windrow.functions.codecs import byte_length, decode_text, is_invalid_utf8
from windrow.functions.formats import TAP_LINE_TEMPLATE, render
from windrow.functions.times import record_ms


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, the filter is pushed down."""
    return reduce(lambda acc, column: acc.filter(isnotnull(column)), columns, df)


def drop_null_keys(records: DataFrame) -> DataFrame:
    """Drop records with a null key, which keyed aggregations skip."""
    return drop_nulls(records, "msg_key")


def with_epoch_ms(records: DataFrame) -> DataFrame:
    """Add ``ts_ms``, the record's timestamp in epoch milliseconds."""
    return records.withColumn("ts_ms", record_ms())


def rekey(records: DataFrame, key: Column) -> DataFrame:
    """Replace each record's key."""
    return records.withColumn("msg_key", key)


def map_values(records: DataFrame, value: Column) -> DataFrame:
    """Replace each record's value and keep its key."""
    return records.withColumn("msg_value", value)


def map_records(records: DataFrame, key: Column, value: Column) -> DataFrame:
    """Replace the key and value, evaluating both expressions against the original record."""
    return records.withColumns({"msg_key": key, "msg_value": value})


def union_all(*dfs: DataFrame | None, fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, skipping ``None`` inputs and keeping duplicates.

    Row order is not guaranteed. With ``fill_missing``, missing columns are filled with nulls.
    """
    inputs = [df for df in dfs if df is not None]
    return reduce(lambda left, right: left.unionByName(right, fill_missing), inputs)


def with_report_line(
    records: DataFrame, template: str = TAP_LINE_TEMPLATE
) -> DataFrame:
    """Add ``report_line``: the template rendered with the record's key and value."""
    return records.withColumn(
        "report_line", render(template, col("msg_key"), col("msg_value"))
    )


def peek(records: DataFrame, observation: Observation | str) -> DataFrame:
    """Observe the record count and total value bytes without modifying the records.

    For streaming queries, pass a name; the metrics appear under it in each batch's progress report.
    """
    return records.observe(
        observation,
        count("*").alias("records"),
        F.sum(byte_length(col("msg_value"))).alias("value_bytes"),
    )


def decode_records(raw: DataFrame) -> DataFrame:
    """Decode raw keys and values to text. ``lossy`` flags records with invalid UTF-8."""
    key, value = col("msg_key"), col("msg_value")
    return raw.select(
        "topic",
        "partition_id",
        "msg_offset",
        record_ms(),
        decode_text(key).alias("key_text"),
        decode_text(value).alias("value_text"),
        (is_invalid_utf8(key) | is_invalid_utf8(value)).alias("lossy"),
    )


def is_missing_timestamp() -> Column:
    """Check whether a raw timestamp is null or pre-1970, which brokers also use to mean missing."""
    return col("ts").isNull() | (unix_micros("ts") < 0)


def with_rejection_reason(raw: DataFrame) -> DataFrame:
    """Add ``defect``, the first validation failure for a raw record, or null if it is valid."""
    return raw.withColumn(
        "defect",
        when(is_missing_timestamp(), "bad_time")
        .when(is_invalid_utf8(col("msg_key")), "bad_key")
        .when(is_invalid_utf8(col("msg_value")), "bad_value"),
    )
