import threading
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force, samples
from tests.support import (
    SimulatedCrash,
    collect_multiset,
    mapping_to_multiset,
    make_records_from_values,
)
from windrow.functions.windows import FATAL_WINDOWS, UNLIMITED_GRACE_MS
from windrow.storage import Folder
from windrow.streaming.app import Application
from windrow.streaming.job import get_latest_counts


@pytest.mark.parametrize("names", [[], ["words", "unheard of"], ["words", "ingest"]])
def test_rejects_invalid_job_selection_before_startup(spark, locations, names):
    with pytest.raises(ValueError):
        Application(spark, "app", names, locations)
    assert not Folder(spark, locations.state).exists()


def test_rejects_settings_for_unselected_job(spark, locations):
    with pytest.raises(ValueError, match="do not run"):
        Application(
            spark, "app", ["words"], locations, settings={"filter": {"wanted": "WARN"}}
        )


def test_jobs_share_one_output_topic_and_resume_together(spark, topic, locations):
    logs = samples.logs()
    for batch in (logs[:300], logs[300:]):
        topic.add(batch)
        app = Application(
            spark, "app", ["words", "fatal"], locations, UNLIMITED_GRACE_MS
        )
        app.run(topic.stream(), interval_s=None)

    expected = {
        ("words", word): n
        for word, n in brute_force.word_counts(logs, keep_empty=True).items()
    }
    for start, records in brute_force.group_by_window(
        brute_force.fatal(logs), FATAL_WINDOWS
    ).items():
        expected["fatal", f"[value@{start}/{start + 180_000}]"] = len(records)
    latest_df = get_latest_counts(spark.read.parquet(locations.topic), "job", "msg_key")
    assert collect_multiset(
        latest_df, "job", "msg_key", "count"
    ) == mapping_to_multiset(expected)


def test_chained_jobs_resume_and_only_last_job_writes_to_output_topic(
    spark, topic, locations
):
    logs = samples.logs()
    for batch in (logs[:300], logs[300:]):
        topic.add(batch)
        app = Application(
            spark, "app", ["drop_resends", "final_fatal"], locations, chained=True
        )
        app.run(topic.stream(), interval_s=None)

    fatal_records = brute_force.fatal(brute_force.deduplicate_records(logs))
    counts = Counter(
        start for _, start in brute_force.in_time(fatal_records, FATAL_WINDOWS)
    )
    closed_counts = {
        start: n
        for start, n in counts.items()
        if brute_force.is_closed(start, fatal_records, FATAL_WINDOWS)
    }
    assert collect_multiset(
        app.jobs["final_fatal"].result(), "window_start", "fatal_count"
    ) == mapping_to_multiset(closed_counts)
    assert collect_multiset(spark.read.parquet(locations.topic), "job") == {
        ("final_fatal",): len(closed_counts)
    }


def test_chained_jobs_forward_records_while_running_concurrently(
    spark, topic, locations
):
    app = Application(spark, "app", ["copy", "report"], locations, chained=True)
    record_received = threading.Event()
    app.jobs["report"].action = lambda _: record_received.set()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(app.run, topic.stream(), 0.2, record_received)
        topic.add(make_records_from_values(["a"]))
        try:
            future.result(timeout=120)
        finally:
            record_received.set()
    assert list(collect_multiset(app.jobs["report"].result(), "report_line")) == [
        ("key: a",)
    ]


def test_shutdown_waits_for_in_flight_batch(spark, topic, locations):
    app = Application(spark, "app", ["report"], locations)
    shutdown = threading.Event()
    deliveries = Counter()

    def deliver_with_delay(lines_df):
        shutdown.set()
        time.sleep(1)
        deliveries.update(collect_multiset(lines_df, "report_line"))

    app.jobs["report"].action = deliver_with_delay
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(app.run, topic.stream(), 0.2, shutdown)
        topic.add(make_records_from_values(["a"]))
        try:
            future.result(timeout=120)
        finally:
            shutdown.set()
    assert not spark.streams.active

    app.run(topic.stream(), interval_s=None)
    assert deliveries == {("key: a",): 1}


def test_job_failure_stops_other_jobs_and_raises(spark, topic, locations):
    def crash(_):
        raise SimulatedCrash

    topic.add(make_records_from_values(["a"]))
    app = Application(spark, "app", ["copy", "report"], locations)
    app.jobs["report"].action = crash
    with pytest.raises(StreamingQueryException, match="SimulatedCrash"):
        app.run(topic.stream())
    assert not spark.streams.active
