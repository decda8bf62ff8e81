"""Idempotent batch jobs that bring stored tables up to date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    greatest,
    lit,
    max_by,
    struct,
    when,
)

from windrow.functions.times import record_ms
from windrow.functions.windows import FATAL_WINDOWS, Windows
from windrow.operators.changelog import WINDOW_KEY, with_window_result
from windrow.operators.lateness import compare_on_time_and_total_counts
from windrow.operators.logs import filter_fatal_events, filter_by_field
from windrow.operators.offsets import (
    OUTPUT_PARTITIONS,
    OFFSET_KEYS,
    CONSUMER_PARTITION_KEYS,
    assign_offsets,
    merge_partitions_by_time,
    get_pending_records,
    get_resume_offsets,
)
from windrow.operators.records import is_missing_timestamp, union_all
from windrow.sizing import look_up
from windrow.sources import schemas
from windrow.sources.batches import BATCH_COLUMN, BatchFolder
from windrow.sources.keyed_table import KeyedTable
from windrow.storage import checkpoint


class WindowImport:
    """Loads published window results into a table with one current count per key and window."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.windows = KeyedTable(
            spark, f"{base_path}/windows", WINDOW_KEY, remember_deletes=True
        )
        self.quarantine = KeyedTable(spark, f"{base_path}/quarantine", ["arrival_id"])

    def load(self, archive: DataFrame) -> DataFrame:
        """Merge the records that arrived after those already applied, and return the table.

        The latest record per window wins, and a null value is a tombstone. ``versions`` counts all
        records applied to the window.
        """
        version = self.windows.next_version()
        parsed = checkpoint(with_window_result(archive))
        invalid_records = parsed.filter("defect IS NOT NULL").select(
            *archive.columns, "defect"
        )
        self.quarantine.upsert(invalid_records, self.quarantine.next_version())

        updates = parsed.filter("defect IS NULL").withColumn("versions", lit(1))
        existing = self.windows.matching(updates, version)
        if existing is not None:
            applied_ids = existing.select(
                *WINDOW_KEY, col("arrival_id").alias("applied_id")
            )
            updates = look_up(updates, checkpoint(applied_ids), WINDOW_KEY, "left")
            updates = updates.filter("applied_id IS NULL OR arrival_id > applied_id")
        merge_aggs = [
            max_by("count_value", "arrival_id").alias("count_value"),
            F.sum("versions").alias("versions"),
            F.max("arrival_id").alias("arrival_id"),
        ]
        self.windows.merge(
            updates, version, merge_aggs, delete=col("count_value").isNull()
        )
        return self.windows.read()


class DumpMerge:
    """Merges a raw dump's partitions by time into one topic, preserving payloads and timestamps."""

    def __init__(
        self, spark: SparkSession, base_path: str, partitions: int = OUTPUT_PARTITIONS
    ):
        self.topic = BatchFolder(spark, f"{base_path}/topic")
        self.untimed = BatchFolder(spark, f"{base_path}/untimed")
        self._partitions = partitions

    def load(self, raw_records: DataFrame) -> DataFrame:
        """Write and return the merged topic, with each record's original position in ``source``.

        ``arrival_id`` is the zero-based index in merge order. Records with the same key go to one
        partition in that order. Rows are deduplicated, and records without a timestamp are written
        to ``untimed`` instead.
        """
        records = checkpoint(raw_records.dropDuplicates(OFFSET_KEYS))
        self.untimed.append(records.filter(is_missing_timestamp()), 0)
        merged = (
            merge_partitions_by_time(records.filter(~is_missing_timestamp()))
            .withColumnRenamed("merged_no", "arrival_id")
            .withColumns({"source": struct(*OFFSET_KEYS), "topic": lit("merged")})
        )
        renumbered = checkpoint(merged.select(*schemas.RECORD_COLUMNS, "source"))
        return self.topic.append(assign_offsets(renumbered, self._partitions), 0)


class LateCorrections:
    """Publishes final FATAL counts per window and corrects them for late-arriving records."""

    def __init__(
        self, records: DataFrame, table_path: str, windows: Windows = FATAL_WINDOWS
    ):
        self.table = KeyedTable(records.sparkSession, table_path, ["window_start"])
        events = checkpoint(filter_fatal_events(records).select("arrival_id", "ts_ms"))
        self._recount = checkpoint(compare_on_time_and_total_counts(events, windows))

    def publish(self) -> None:
        """Initialize the table with the counts as of each window's close."""
        on_time_counts = self._recount.select(
            "window_start", col("in_time").alias("fatal_count")
        )
        self.table.upsert(on_time_counts.filter("fatal_count > 0"), 0)

    def correct(self) -> DataFrame:
        """Merge the total counts into the table; return each window's count before and after."""
        version = self.table.next_version()
        before = self.table.read()
        total_counts = self._recount.select(
            "window_start", col("records").alias("fatal_count")
        )
        self.table.rewrite(before, total_counts, version)

        published = col("published_count")
        corrected = col("corrected_count")
        change_kind = when(published.isNull(), "inserted").when(
            published == corrected, "unchanged"
        )
        after = self.table.read().toDF("window_start", "corrected_count")
        return (
            before.toDF("window_start", "published_count")
            .join(after, "window_start", "right")
            .withColumn("change_kind", change_kind.otherwise("updated"))
        )


class Replay:
    """Replays records to stopped consumers from their committed offsets."""

    def __init__(self, spark: SparkSession, base_path: str):
        schema = f"{schemas.RECORD_SCHEMA}, app_name STRING"
        self.deliveries = BatchFolder(
            spark, f"{base_path}/deliveries", ["app_name"], schema
        )
        self.commits = BatchFolder(spark, f"{base_path}/commits")

    def deliver(self, records: DataFrame, commits: DataFrame) -> DataFrame:
        """Write each consumer's pending records to its own directory and commit the new offsets.

        Commits from earlier deliveries also apply. Returns the backlog per consumer and partition.
        """
        batch_id = len(self.commits.batch_ids())
        if batch_id:
            commits = commits.unionByName(self.commits.read().drop(BATCH_COLUMN))
        resume_offsets = checkpoint(get_resume_offsets(commits, records))
        pending = get_pending_records(records, resume_offsets)
        # Empty partition values are read back as null. Consumer names are never null, so restore "".
        delivered = self.deliveries.append(pending, batch_id).fillna("", ["app_name"])

        backlog_inputs = [
            resume_offsets,
            delivered.select(*CONSUMER_PARTITION_KEYS, "msg_offset", record_ms()),
            filter_by_field(delivered).select(
                *CONSUMER_PARTITION_KEYS, lit(True).alias("is_fatal")
            ),
        ]
        backlog = checkpoint(
            union_all(*backlog_inputs, fill_missing=True)
            .groupBy(*CONSUMER_PARTITION_KEYS)
            .agg(
                F.max("resume_offset").alias("resume_offset"),
                count("msg_offset").alias("pending"),
                count("is_fatal").alias("pending_fatal"),
                F.min("ts_ms").alias("oldest_ms"),
                coalesce(F.max("msg_offset") + 1, F.max("resume_offset")).alias(
                    "next_offset"
                ),
                greatest(F.max("committed_at"), current_timestamp()).alias(
                    "committed_at"
                ),
            )
        )
        new_commits = backlog.select(
            *CONSUMER_PARTITION_KEYS, "next_offset", "committed_at"
        )
        self.commits.append(new_commits, batch_id)
        return backlog.drop("next_offset", "committed_at")
