"""Deduplicate and reconcile records by null-safe equality of key, value and timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    least,
    lit,
    min_by,
    unix_micros,
    when,
)

from windrow.functions.codecs import content_digest
from windrow.functions.times import HOUR_MS, floor_to, record_ms

CONTENT_COLUMNS = ["msg_key", "msg_value", "ts"]
FINGERPRINT_COLUMNS = ["ts_us", "digest"]


def with_fingerprint(records: DataFrame) -> DataFrame:
    """Add ``FINGERPRINT_COLUMNS``, a 40-byte identifier to store in place of the full content."""
    digest = content_digest(col("msg_key"), col("msg_value"))
    return records.withColumns({"ts_us": unix_micros("ts"), "digest": digest})


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate by content, keeping the first record by ``arrival_id`` and counting ``copies``.

    Duplicates are aggregated before the shuffle, so heavily duplicated records stay cheap.
    """
    first_values = [
        min_by(c, "arrival_id").alias(c)
        for c in records.columns
        if c not in CONTENT_COLUMNS
    ]
    return records.groupBy(*CONTENT_COLUMNS).agg(
        *first_values, count("*").alias("copies")
    )


def compare_contents(first: DataFrame, second: DataFrame) -> DataFrame:
    """Count ``matched_pairs``, ``only_first`` and ``only_second`` by content across two topics."""
    tagged = first.select(*CONTENT_COLUMNS, lit(True).alias("is_first")).unionByName(
        second.select(*CONTENT_COLUMNS, lit(False).alias("is_first"))
    )
    first_count = count_if("is_first")
    second_count = count_if(~col("is_first"))
    matched_pairs = least(first_count, second_count)
    return tagged.groupBy(*CONTENT_COLUMNS).agg(
        matched_pairs.alias("matched_pairs"),
        (first_count - matched_pairs).alias("only_first"),
        (second_count - matched_pairs).alias("only_second"),
    )


def get_unmatched_contents(comparison: DataFrame) -> DataFrame:
    """Return records whose counts differ, with the ``side`` that has more and its ``surplus``."""
    side = when(col("only_first") > 0, "first").otherwise("second").alias("side")
    surplus = col("only_first") + col("only_second")
    return comparison.filter(surplus > 0).select(
        *CONTENT_COLUMNS, side, surplus.alias("surplus")
    )


def aggregate_hourly_overlap(comparison: DataFrame) -> DataFrame:
    """Sum the matched and unmatched record counts per hour."""
    return comparison.groupBy(floor_to(record_ms(), HOUR_MS).alias("hour_start")).agg(
        *[
            F.sum(name).alias(name)
            for name in ("matched_pairs", "only_first", "only_second")
        ]
    )
