"""Topic partition and offset operators: assignment, merging, auditing and resuming consumers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    pmod,
    row_number,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from windrow.functions.times import record_ms
from windrow.operators.ordered import MIN_ORDER_VALUE, Max, Lag, Sum, with_scans
from windrow.operators.records import is_missing_timestamp
from windrow.sizing import look_up
from windrow.storage import checkpoint

PARTITION_KEYS = ["topic", "partition_id"]
OFFSET_KEYS = [*PARTITION_KEYS, "msg_offset"]
CONSUMER_PARTITION_KEYS = ["app_name", *PARTITION_KEYS]
OUTPUT_PARTITIONS = 16


def partition_by_key(num_partitions: int = OUTPUT_PARTITIONS) -> Column:
    """Hash the record key to a partition ID. Records with a null key are distributed evenly."""
    is_null_key = col("msg_key").isNull()
    hash_value = when(is_null_key, xxhash64("arrival_id")).otherwise(
        xxhash64("msg_key")
    )
    return pmod(hash_value, num_partitions)


def merge_partitions_by_time(records: DataFrame) -> DataFrame:
    """Add ``merged_no``, each record's zero-based index after merging all partitions by time.

    Offsets are not comparable across partitions. Records are ordered by stream time (the maximum
    timestamp in their partition so far), topic, partition and offset, which preserves the order
    within each partition. Records must be unique on ``OFFSET_KEYS``.
    """
    timestamps = checkpoint(records.select(*OFFSET_KEYS, record_ms()))
    # This global window sees only one row per topic partition, not every record.
    rank = row_number().over(Window.orderBy(*PARTITION_KEYS))
    ranks = checkpoint(
        timestamps.select(*PARTITION_KEYS).distinct().withColumn("rank", rank)
    )
    stream_time = Max(coalesce("ts_ms", lit(MIN_ORDER_VALUE)))
    ranked = look_up(
        with_scans(timestamps, PARTITION_KEYS, ["msg_offset"], clock=stream_time),
        ranks,
        PARTITION_KEYS,
    )
    numbered = with_scans(
        checkpoint(ranked), [], ["clock", "rank", "msg_offset"], place=Sum(lit(1))
    )
    indices = numbered.select(*OFFSET_KEYS, (col("place") - 1).alias("merged_no"))
    return records.join(indices, OFFSET_KEYS).select(*records.columns, "merged_no")


def assign_offsets(
    records: DataFrame, num_partitions: int, next_offsets: DataFrame | None = None
) -> DataFrame:
    """Assign a new ``partition_id`` by key and consecutive ``msg_offset`` values in arrival order.

    Records with a null key are distributed evenly. Each partition continues from its
    ``next_offset`` in ``next_offsets`` (at most one row per partition), or starts at 0 if absent.
    """
    partitioned = records.withColumn("partition_id", partition_by_key(num_partitions))
    numbered = with_scans(partitioned, ["partition_id"], place=Sum(lit(1)))
    first_offset = lit(0)
    if next_offsets is not None:
        numbered = numbered.join(broadcast(next_offsets), "partition_id", "left")
        first_offset = coalesce("next_offset", first_offset)
    assigned = numbered.withColumn("msg_offset", first_offset + col("place") - 1)
    return assigned.select(*records.columns)


def audit_offsets(raw: DataFrame) -> DataFrame:
    """Report duplicates, offset gaps and out-of-order timestamps per partition of a raw dump."""
    offset = col("msg_offset")
    timestamp = col("ts_us")
    records = checkpoint(
        raw.groupBy(*PARTITION_KEYS, offset).agg(
            count("*").alias("deliveries"),
            F.max(when(~is_missing_timestamp(), unix_micros("ts"))).alias("ts_us"),
        )
    )
    scanned = with_scans(
        records,
        PARTITION_KEYS,
        ["msg_offset"],
        offset_before=Lag(offset),
        latest_us=Max(timestamp),
    )
    gap_size = coalesce(offset - col("offset_before") - 1, lit(0))
    return scanned.groupBy(*PARTITION_KEYS).agg(
        F.sum("deliveries").alias("dump_rows"),
        count("*").alias("records"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        count_if(gap_size > 0).alias("gaps"),
        F.sum(gap_size).alias("missing_offsets"),
        F.max(gap_size).alias("widest_gap"),
        count_if(timestamp.isNull()).alias("untimed"),
        count_if(timestamp < col("latest_us")).alias("out_of_order"),
    )


def get_resume_offsets(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Return each consumer's ``resume_offset`` per partition of ``records``; null means earliest.

    The latest commit is used, even if it rewinds the offset. Ties resolve to the highest offset.
    """
    latest_commits = commits.groupBy(*CONSUMER_PARTITION_KEYS).agg(
        F.max(struct("committed_at", "next_offset")).alias("latest")
    )
    consumers = commits.agg(collect_set("app_name")).scalar()
    partitions = (
        records.select(*PARTITION_KEYS).distinct().withColumn("readers", consumers)
    )
    assignments = partitions.select(
        explode("readers").alias("app_name"), *PARTITION_KEYS
    )
    return assignments.join(latest_commits, CONSUMER_PARTITION_KEYS, "left").select(
        *CONSUMER_PARTITION_KEYS,
        col("latest.next_offset").alias("resume_offset"),
        "latest.committed_at"
    )


def get_pending_records(records: DataFrame, resume_offsets: DataFrame) -> DataFrame:
    """Return unread records per consumer (``app_name``), based on the stored ``resume_offsets``."""
    is_unread = col("resume_offset").isNull() | (
        col("msg_offset") >= col("resume_offset")
    )
    return (
        look_up(records, resume_offsets, PARTITION_KEYS)
        .filter(is_unread)
        .select(*records.columns, "app_name")
    )
