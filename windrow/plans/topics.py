"""Plans that move records between topics: sources, sinks, merging, deduplication and offsets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from windrow.functions.codecs import decode_count, encode_count
from windrow.functions.times import record_ms
from windrow.maintenance import DumpMerge, Replay
from windrow.operators import copies, records
from windrow.operators.aggregates import count_by_record_key
from windrow.operators.offsets import audit_offsets
from windrow.sources.archive import stream_archive, write_archive
from windrow.sources.tables import read_table, stream_table
from windrow.storage import checkpoint, new_scratch_path, write_table
from windrow.streaming.dedupe import DeduplicateRecords, IngestRaw
from windrow.streaming.job import Locations
from windrow.streaming.relays import (
    Copy,
    TopicMerger,
    KeyPartitioner,
    ReportSink,
    MonitoringTap,
)

_TEXT_TOPICS = ("text_lines", "second_lines")


def source_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive a topic as date-partitioned JSON Lines, then replay the archive as a stream."""
    archive_path = new_scratch_path(spark)
    write_archive(read_table(spark, data_dir, "text_lines"), archive_path)
    replayed = (
        Copy(spark, Locations.scratch(spark))
        .run(stream_archive(spark, archive_path))
        .result()
    )
    position_columns = ["arrival_id", "topic", "partition_id", "msg_offset"]
    return replayed.select(
        *position_columns, record_ms(), "ts_date", "msg_key", "msg_value"
    )


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode a raw dump's keys and values as UTF-8, replacing invalid bytes."""
    return records.decode_records(read_table(spark, data_dir, "raw_records"))


def ingest_raw_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a raw dump and report each record as stored as text or quarantined with a reason."""
    job = IngestRaw(spark, Locations.scratch(spark))
    return job.run(stream_table(spark, data_dir, "raw_records")).result()


def interleave_partitions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge a raw dump's partitions by time and number the timestamped records in merged order."""
    merge = DumpMerge(spark, output or new_scratch_path(spark))
    return merge.load(read_table(spark, data_dir, "raw_records")).select(
        "source.*",
        col("arrival_id").alias("merged_no"),
        record_ms(),
        F.hex("msg_key").alias("key_hex"),
        F.hex("msg_value").alias("value_hex"),
    )


def sink_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a stream to 16 partitions by key, preserving per-key order."""
    job = KeyPartitioner(spark, Locations.scratch(spark))
    return (
        job.run(stream_table(spark, data_dir, "log_records"))
        .result()
        .select(
            "arrival_id",
            col("msg_key").cast("string"),
            col("msg_value").cast("string"),
            record_ms(),
            col("partition_id").cast("int").alias("out_partition"),
            col("msg_offset").alias("out_offset"),
        )
    )


def sink_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write line counts per channel as 8-byte values, then read them back and decode them."""
    counts = count_by_record_key(read_table(spark, data_dir, "text_lines"))
    encoded = counts.select("msg_key", encode_count(col("records")).alias("msg_value"))
    value = col("msg_value")
    return write_table(encoded, output).select(
        "msg_key", decode_count(value).alias("records"), F.hex(value).alias("count_hex")
    )


def sink_foreach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a stream to a report sink instead of a topic and return its ``key: value`` lines."""
    job = ReportSink(spark, Locations.scratch(spark))
    return job.run(stream_table(spark, data_dir, "second_lines")).result()


def peek_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass a stream through unchanged and return per-partition monitoring metrics."""
    job = MonitoringTap(spark, Locations.scratch(spark))
    return job.run(stream_table(spark, data_dir, "log_records")).result()


def union_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored records of two topics, keeping duplicates."""
    merged = records.union_all(
        *[read_table(spark, data_dir, name) for name in _TEXT_TOPICS]
    )
    return merged.select(
        "topic", "partition_id", "msg_offset", record_ms(), "msg_key", "msg_value"
    )


def merge_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge two streams into one output topic and return each record with its report line."""
    topics = [
        stream_table(spark, data_dir, name).withColumn("source_table", lit(name))
        for name in _TEXT_TOPICS
    ]
    merged = (
        TopicMerger(spark, Locations.scratch(spark))
        .run(records.union_all(*topics))
        .result()
    )
    return merged.select(
        "source_table", "arrival_id", "msg_key", "msg_value", record_ms(), "report_line"
    )


def topic_overlap(
    spark: SparkSession, data_dir: str, unmatched_path: str | None = None
) -> DataFrame:
    """Count, per hour, the records present in both topics and those present in only one.

    Contents that occur more often in one topic than the other are written to ``unmatched_path``.
    """
    first, second = (read_table(spark, data_dir, name) for name in _TEXT_TOPICS)
    comparison = checkpoint(copies.compare_contents(first, second))
    write_table(copies.get_unmatched_contents(comparison), unmatched_path)
    return copies.aggregate_hourly_overlap(comparison)


def dedupe_resent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream by dropping records that producers resent."""
    job = DeduplicateRecords(spark, Locations.scratch(spark))
    deduplicated = job.run(stream_table(spark, data_dir, "log_records")).result()
    return deduplicated.select("arrival_id", "msg_key", "msg_value", record_ms())


def offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit a dump's partitions for offset gaps, redeliveries and out-of-order timestamps."""
    return audit_offsets(read_table(spark, data_dir, "raw_records"))


def replay_from_offsets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay from committed offsets and return each restarted consumer's backlog per partition."""
    return Replay(spark, output or new_scratch_path(spark)).deliver(
        read_table(spark, data_dir, "log_records"),
        read_table(spark, data_dir, "offset_commits"),
    )
