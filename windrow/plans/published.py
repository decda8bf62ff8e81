"""Plans that read and transform counting job outputs: count changelogs and window results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from windrow.functions import formats
from windrow.functions.windows import FATAL_WINDOWS
from windrow.maintenance import WindowImport
from windrow.operators import records
from windrow.operators.changelog import (
    compute_daily_increments,
    decode_updates,
    is_count_update,
    with_window_key,
)
from windrow.operators.logs import filter_fatal_events
from windrow.operators.windows import (
    count_per_window,
    with_window_end,
    with_formatted_bounds,
)
from windrow.operators.words import count_words
from windrow.sources import schemas
from windrow.sources.tables import read_table, stream_table
from windrow.storage import new_scratch_path, write_table
from windrow.streaming.counts import CompactChangelog
from windrow.streaming.job import Locations


def _read_archived_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_window_key(read_table(spark, data_dir, "window_archive")).filter(
        "has_window_key"
    )


def _window_key_columns(key_column: str) -> tuple[Column, Column, Column]:
    return col(key_column), col("window_start"), col("window_end")


def compact_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a changelog of updates and deletes into the current count per word."""
    job = CompactChangelog(spark, Locations.scratch(spark))
    return job.run(stream_table(spark, data_dir, "count_changelog")).result()


def count_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily increments per word from running counts that may have gaps and resets."""
    return compute_daily_increments(read_table(spark, data_dir, "count_changelog"))


def map_values(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert a topic's binary counts to JSON values and quarantine undecodable records."""
    output = output or new_scratch_path(spark)
    changelog = read_table(spark, data_dir, "count_changelog")
    write_table(changelog.filter(~is_count_update()), f"{output}/undecodable")
    updates = decode_updates(changelog)
    json_df = records.map_values(updates, formats.count_json(col("count_value")))
    return write_table(json_df, f"{output}/topic").select(
        "arrival_id", "msg_key", "count_value", col("msg_value").alias("out_value")
    )


def import_window_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Import an archive of published window results and return each window's current count."""
    archive = read_table(spark, data_dir, "window_archive")
    windows = WindowImport(spark, output or new_scratch_path(spark)).load(archive)
    return windows.select(
        "out_key", "window_start", "window_end", "count_value", "versions"
    )


def rekey_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rekey published window results by their non-windowed key and write them to a topic."""
    label = formats.window_label(*_window_key_columns("out_key")).alias("window_label")
    rekeyed = records.rekey(_read_archived_windows(spark, data_dir), col("out_key"))
    topic = rekeyed.select(*schemas.RECORD_COLUMNS, label)
    return write_table(topic, output).select(
        "arrival_id", col("msg_key").alias("out_key"), "window_label", "msg_value"
    )


def window_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived result's key and window bounds, both numeric and formatted."""
    bound_columns = ["window_start", "window_end", "window_start_ins", "window_end_ins"]
    archived = with_formatted_bounds(_read_archived_windows(spark, data_dir))
    return archived.select("arrival_id", "out_key", *bound_columns)


def window_key_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the keys of archived results to valid JSON in a canonical format."""
    key = formats.window_key_json(*_window_key_columns("out_key"))
    normalized = records.rekey(_read_archived_windows(spark, data_dir), key)
    return normalized.select("arrival_id", "msg_key", "msg_value")


def count_value_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export word counts with JSON values, for consumers that cannot read binary counts."""
    counts = count_words(read_table(spark, data_dir, "second_lines"), keep_empty=True)
    return counts.withColumn("out_value", formats.count_json(col("occurrences")))


def map_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export FATAL counts per host and window as records with a JSON key and value."""
    events = filter_fatal_events(read_table(spark, data_dir, "log_records"))
    counts = with_window_end(
        count_per_window(events, FATAL_WINDOWS, "msg_key"), FATAL_WINDOWS
    )
    key = formats.window_key_json(*_window_key_columns("msg_key"))
    value = formats.count_json(col("records"))
    return records.map_records(counts, key, value).select("msg_key", "msg_value")


def format_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format a topic of binary counts as readable ``Key = k Value = v`` lines."""
    updates = decode_updates(read_table(spark, data_dir, "count_changelog"))
    lines = records.with_report_line(records.map_values(updates, col("count_value")))
    return lines.select("arrival_id", "report_line")
