"""Streaming applications: groups of jobs that share an input, output topic and state location."""

import threading
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from windrow.sources.keyed_table import KeyedTable
from windrow.sources.tables import stream_topic
from windrow.storage import Folder
from windrow.streaming import (
    approximate,
    clocked,
    counts,
    dashboards,
    dedupe,
    monitors,
    reductions,
    relays,
)
from windrow.streaming.job import COMMIT_INTERVAL_S, Locations, StreamJob, stop_cleanly

# Registry of the jobs that require only an input stream, keyed by job name.
JOBS: dict[str, type[StreamJob]] = {
    job.name: job
    for job in (
        clocked.FinalFatalCounts,
        clocked.RunningFatalCounts,
        clocked.FinalHostCounts,
        clocked.WindowedWordCount,
        clocked.PerOccurrenceWordCount,
        clocked.RetainedCounts,
        counts.WordCount,
        counts.RecordKeyCount,
        counts.FieldCount,
        counts.CompactChangelog,
        reductions.RunningConcat,
        reductions.WindowedConcat,
        reductions.Fold,
        relays.Copy,
        relays.ReportSink,
        relays.TopicMerger,
        relays.FieldFilter,
        relays.MonitoringTap,
        relays.RecordValidator,
        relays.LevelRouter,
        relays.KeyPartitioner,
        dedupe.DeduplicateRecords,
        dedupe.DistinctLineWordCount,
        dedupe.IngestRaw,
        dashboards.FatalDurations,
        dashboards.HostFatalCounts,
        dashboards.ServiceFatalRates,
        dashboards.LevelRollup,
        dashboards.TopWords,
        monitors.FatalSessions,
        monitors.InactiveKeys,
        monitors.FatalAlerts,
        monitors.StatusHistory,
        monitors.ErrorsBeforeFatal,
        monitors.FailedRequests,
        approximate.WatermarkedFatalCounts,
        approximate.ApproxFatalDistinctCounts,
        approximate.DurationQuantiles,
        approximate.HeavyHitterWords,
        approximate.LevelSample,
    )
}


def list_obsolete_state_dirs(
    spark: SparkSession, name: str, state_dir: str
) -> list[str]:
    """Return the paths of superseded state store versions that the application no longer needs."""
    root = f"{state_dir}/{name}"
    jobs = [f"{root}/{job}" for job in Folder(spark, root).children()]
    stores = [
        f"{job}/{store}" for job in jobs for store in Folder(spark, job).children()
    ]
    return sorted(
        path for store in stores for path in KeyedTable(spark, store, ()).superseded()
    )


class Application:
    """Runs the named jobs concurrently on one input stream.

    Each job is a streaming query that tracks its own offsets under ``state/<name>/<job>``, so its
    results match a standalone run, and a job added later starts from the beginning of the input.
    ``grace_ms`` overrides the grace period of jobs that close windows by stream time, and
    ``settings`` holds additional settings keyed by job name.

    If ``chained``, only the first job reads the input, and each later job reads the output of the
    previous one. Only the last job writes to the output topic; the others write under ``steps/``.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        job_names: Sequence[str],
        locations: Locations,
        grace_ms: int | None = None,
        settings: Mapping[str, Mapping[str, object]] | None = None,
        chained: bool = False,
    ):
        unknown = [job_name for job_name in job_names if job_name not in JOBS]
        if unknown or not job_names:
            raise ValueError(f"unknown jobs {unknown}; choose from {', '.join(JOBS)}")
        settings = settings or {}
        if unused := settings.keys() - set(job_names):
            raise ValueError(
                f"settings were given for jobs that do not run: {sorted(unused)}"
            )
        if len({JOBS[job_name].input_schema for job_name in job_names}) > 1:
            raise ValueError("the chosen jobs read different record layouts")

        self.locations = replace(locations, state=f"{locations.state}/{name}")
        self.input_schema = JOBS[job_names[0]].input_schema
        self.chained = chained
        intermediate = Locations(f"{locations.output}/steps", self.locations.state)
        self.jobs = {}
        for job_name in job_names:
            job_locations = (
                intermediate
                if chained and job_name != job_names[-1]
                else self.locations
            )
            self.jobs[job_name] = JOBS[job_name](
                spark, job_locations, **settings.get(job_name, {})
            )
        for job in self.jobs.values():
            if grace_ms is not None and isinstance(job, clocked.StreamTimeWindowCounts):
                job.windows = job.windows.with_grace(grace_ms)

    def run(
        self,
        records: DataFrame,
        interval_s: float | None = COMMIT_INTERVAL_S,
        shutdown: threading.Event | None = None,
    ) -> None:
        """Run until ``shutdown`` is set or, with ``interval_s=None``, until all input is consumed.

        If a job fails, the others are stopped gracefully and its exception is raised.
        """
        shutdown = shutdown or threading.Event()
        steps = []
        for job in self.jobs.values():
            steps.append((job, records))
            if self.chained:
                records = stream_topic(job.spark, job.topic.path, self.input_schema)
        # A job that terminates when idle must wait for its upstream job to finish publishing.
        sequential = self.chained and interval_s is None
        for step_group in [[step] for step in steps] if sequential else [steps]:
            if not shutdown.is_set():
                _run_concurrently(step_group, interval_s, shutdown)


def _run_concurrently(
    steps: list[tuple[StreamJob, DataFrame]],
    interval_s: float | None,
    shutdown: threading.Event,
) -> None:
    queries = []
    with ExitStack() as stack:
        for job, records in steps:
            queries.append(job.start(records, interval_s))
            stack.callback(stop_cleanly, queries[-1])
        while any(query.isActive for query in queries):
            if shutdown.wait(0.1) or any(query.exception() for query in queries):
                break
    for query in queries:
        query.awaitTermination()
