"""Counts, sums, concatenations and folds per key, over all time or per window."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, md5

from windrow.functions.windows import FATAL_WINDOWS, WORD_WINDOWS
from windrow.operators import aggregates
from windrow.operators.concat import concat_in_chunks, build_concat_index
from windrow.operators.records import with_epoch_ms
from windrow.operators.windows import (
    count_per_window,
    with_window_end,
    with_formatted_bounds,
)
from windrow.sources.tables import read_table, stream_table
from windrow.streaming.clocked import RetainedCounts
from windrow.streaming.counts import FieldCount, RecordKeyCount, RuleCounts
from windrow.streaming.dashboards import FatalDurations, HostFatalCounts, LevelRollup
from windrow.streaming.job import Locations
from windrow.streaming.reductions import Fold, RunningConcat, WindowedConcat


def count_by_key(
    spark: SparkSession, data_dir: str, fields: tuple[str, ...] = FieldCount.fields
) -> DataFrame:
    """Return the latest published counts by payload ``fields`` (default: service and level)."""
    job = FieldCount(spark, Locations.scratch(spark), fields=fields)
    return job.run(stream_table(spark, data_dir, "log_records")).result()


def group_by_record_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published count per record key."""
    job = RecordKeyCount(spark, Locations.scratch(spark))
    return job.run(stream_table(spark, data_dir, "log_records")).result()


def group_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all records in a topic under one constant key."""
    return aggregates.count_all(read_table(spark, data_dir, "log_records"))


def busiest_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 keys by record count, with their share, volume and peak minute."""
    return aggregates.busiest_keys(read_table(spark, data_dir, "log_records"))


def tumbling_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per channel in 65-second tumbling windows."""
    lines = with_epoch_ms(read_table(spark, data_dir, "text_lines"))
    counts = with_window_end(
        count_per_window(lines, WORD_WINDOWS, "msg_key"), WORD_WINDOWS
    )
    return counts.select("msg_key", "window_start", "window_end", "records")


def hopping_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per host and hopping window, with bounds in epoch milliseconds and ISO 8601."""
    logs = with_epoch_ms(read_table(spark, data_dir, "log_records"))
    counts = with_window_end(
        count_per_window(logs, FATAL_WINDOWS, "msg_key"), FATAL_WINDOWS
    )
    bounds = ["window_start", "window_end", "window_start_ins", "window_end_ins"]
    return with_formatted_bounds(counts).select("msg_key", *bounds, "records")


def rule_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute windowed counts for every stored rule, using its field, value, size and hop."""
    rules = read_table(spark, data_dir, "count_rules")
    job = RuleCounts(spark, Locations.scratch(spark), rules=rules)
    return job.run(stream_table(spark, data_dir, "log_records")).result()


def level_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up log counts per level by minute, hour and day."""
    job = LevelRollup(spark, Locations.scratch(spark))
    return job.run(stream_table(spark, data_dir, "log_records")).result()


def windowed_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the durations of FATAL records per three-minute window."""
    job = FatalDurations(spark, Locations.scratch(spark))
    return job.run(stream_table(spark, data_dir, "log_records")).result()


def window_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per key in two-minute windows, with one-day retention."""
    job = RetainedCounts(spark, Locations.scratch(spark))
    return job.run(stream_table(spark, data_dir, "text_lines")).result()


def materialized_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize FATAL counts per host and window, then look them up by key and time range."""
    job = HostFatalCounts(spark, Locations.scratch(spark))
    job.run(stream_table(spark, data_dir, "log_records"))
    return job.look_up(read_table(spark, data_dir, "window_lookups"))


def _piece_length() -> Column:
    return length("piece").cast("long").alias("piece_length")


def reduce_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate all lines per key and return the text in chunks."""
    chunks = concat_in_chunks(read_table(spark, data_dir, "text_lines"))
    return chunks.select("msg_key", "piece_no", _piece_length(), "piece")


def windowed_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate lines per key and two-minute window."""
    job = WindowedConcat(spark, Locations.scratch(spark))
    return job.run(stream_table(spark, data_dir, "text_lines")).result()


def running_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length and checksum of each chunk in the running concatenation of log payloads."""
    job = RunningConcat(spark, Locations.scratch(spark))
    return (
        job.run(stream_table(spark, data_dir, "log_records"))
        .result()
        .select(
            col("msg_key").alias("out_key"),
            "piece_no",
            _piece_length(),
            md5("piece").alias("piece_md5"),
        )
    )


def running_concat_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each payload's offset in the running concatenation, so any update can be rebuilt."""
    return build_concat_index(read_table(spark, data_dir, "log_records"))


def custom_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's smoothed duration and its peak by folding records in arrival order."""
    job = Fold(spark, Locations.scratch(spark))
    states = job.run(stream_table(spark, data_dir, "log_records")).result()
    return states.withColumnsRenamed({"state": "smoothed_ms", "peak": "peak_ms"})
