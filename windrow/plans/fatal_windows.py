"""FATAL record counts per hopping window, and the effect of late data on them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from windrow.functions.formats import count_json
from windrow.functions.times import DAY_MS, record_ms
from windrow.functions.windows import FATAL_WINDOWS
from windrow.maintenance import LateCorrections
from windrow.operators import lateness
from windrow.operators.logs import filter_fatal_events
from windrow.operators.ordered import split_in_arrival_order
from windrow.operators.windows import (
    compare_record_and_payload_time,
    count_closed_windows,
    with_window_end,
)
from windrow.sources.batches import BATCH_COLUMN, BatchFolder
from windrow.sources.tables import read_table, stream_table, stream_topic
from windrow.storage import checkpoint, new_scratch_path, write_table
from windrow.streaming.app import Application
from windrow.streaming.approximate import WatermarkedFatalCounts
from windrow.streaming.clocked import (
    FinalFatalCounts,
    FinalHostCounts,
    RunningFatalCounts,
)
from windrow.streaming.job import Locations

# Grace periods in seconds, from none to one that keeps a three-minute window open for a day.
_CANDIDATE_GRACES_S = (0, 10, 60, 300, 3_600, 86_220)


def _load_fatal_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    events = filter_fatal_events(read_table(spark, data_dir, "log_records"))
    return checkpoint(events.select("arrival_id", "ts_ms"))


def fatal_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final FATAL count per hopping window, published once as JSON."""
    job = FinalFatalCounts(spark, Locations.scratch(spark))
    return job.run(stream_table(spark, data_dir, "log_records")).result()


def fatal_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published FATAL count per window, accepting late records for a day."""
    job = RunningFatalCounts(spark, Locations.scratch(spark))
    return job.run(stream_table(spark, data_dir, "log_records")).result()


def final_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return final FATAL counts per host and window, tracking stream time per input partition."""
    job = FinalHostCounts(spark, Locations.scratch(spark))
    return job.run(stream_table(spark, data_dir, "log_records")).result()


def approx_fatal_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return FATAL counts finalized by Spark's watermark, which admits some late records."""
    job = WatermarkedFatalCounts(spark, Locations.scratch(spark))
    return job.run(stream_table(spark, data_dir, "log_records")).result()


def resume_aggregation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the final FATAL count job halfway and report which run published each window."""
    logs = read_table(spark, data_dir, "log_records")
    first_half, second_half = split_in_arrival_order(logs, logs.count() // 2)
    topic = BatchFolder(spark, new_scratch_path(spark))
    locations = Locations.scratch(spark)

    topic.append(first_half, 0)
    first_run = FinalFatalCounts(spark, locations).run(stream_topic(spark, topic.path))
    in_first_run = col(BATCH_COLUMN).isin(first_run.topic.batch_ids())
    topic.append(second_half, 1)
    second_run = FinalFatalCounts(spark, locations).run(stream_topic(spark, topic.path))

    status = when(in_first_run, "run_1").otherwise("run_2").alias("status")
    published = second_run.published().select("window_start", "fatal_count", status)
    open_windows = second_run.open_counts.read().select(
        "window_start", "records", lit("open")
    )
    return published.union(open_windows)


def run_chained_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain the deduplication and final FATAL count jobs, and return the reported counts."""
    job_names = ["drop_resends", "final_fatal"]
    app = Application(spark, "chain", job_names, Locations.scratch(spark), chained=True)
    app.run(stream_table(spark, data_dir, "log_records"), interval_s=None)
    count_job = app.jobs[job_names[-1]]
    reported = count_job.published().join(count_job.report.read(), "arrival_id")
    return reported.select("window_start", "fatal_count", record_ms(), "report_line")


def running_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full changelog of running FATAL counts, with one row per record and window."""
    return lateness.build_count_updates(
        _load_fatal_arrivals(spark, data_dir), FATAL_WINDOWS.kept_for(DAY_MS)
    )


def late_data_grace(
    spark: SparkSession,
    data_dir: str,
    grace_ms: int = 0,
    late_output: str | None = None,
) -> DataFrame:
    """Compute each FATAL record's lateness and the number of windows it misses.

    Records that miss a window are written in full to ``late_output`` for reprocessing.
    """
    records = read_table(spark, data_dir, "log_records")
    events = write_table(filter_fatal_events(records))
    windows = FATAL_WINDOWS.with_grace(grace_ms)
    event_lateness = checkpoint(
        lateness.compute_lateness(events.select("arrival_id", "ts_ms"), windows)
    )
    late_records = events.select(*records.columns).join(
        event_lateness.filter("windows_missed > 0"), "arrival_id"
    )
    write_table(late_records, late_output)
    return event_lateness


def grace_period_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the FATAL undercount for each candidate grace period."""
    events = _load_fatal_arrivals(spark, data_dir)
    return lateness.evaluate_grace_periods(events, FATAL_WINDOWS, _CANDIDATE_GRACES_S)


def window_close_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long each final count is delayed until a FATAL record closes its window."""
    events = filter_fatal_events(read_table(spark, data_dir, "log_records"))
    return lateness.compute_close_delays(events, FATAL_WINDOWS)


def late_correction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published final FATAL counts before and after upserting late-data corrections."""
    corrections = LateCorrections(
        read_table(spark, data_dir, "log_records"), new_scratch_path(spark)
    )
    corrections.publish()
    return corrections.correct()


def payload_time_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count FATAL records per window by record timestamp and by payload timestamp."""
    events = filter_fatal_events(
        read_table(spark, data_dir, "log_records"), "logged_at STRING"
    )
    return compare_record_and_payload_time(events, FATAL_WINDOWS)


def table_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill final error counts per hopping window from a typed event table."""
    events = read_table(spark, data_dir, "events")
    errors = events.filter("event_type = 'error' AND ts IS NOT NULL").select(
        record_ms()
    )
    return with_window_end(
        count_closed_windows(errors, FATAL_WINDOWS), FATAL_WINDOWS
    ).select(
        "window_start",
        "window_end",
        col("records").alias("error_count"),
        count_json(col("records")).alias("out_value"),
    )
