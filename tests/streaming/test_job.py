from dataclasses import replace
from itertools import count, pairwise

import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force, samples
from tests.support import (
    SimulatedCrash,
    at,
    collect_multiset,
    mapping_to_multiset,
    make_fatal_records,
    make_records_from_values,
)
from windrow.sources.kafka import KafkaTopic
from windrow.sources.tables import read_topic
from windrow.storage import Folder
from windrow.streaming.app import JOBS
from windrow.streaming.clocked import StreamTimeWindowCounts, FinalFatalCounts
from windrow.streaming.counts import WordCount
from windrow.streaming.relays import Copy, ReportSink


@pytest.mark.parametrize("writes_before_crash", [0, 1, 2])
def test_output_is_exactly_once_after_mid_batch_crash(
    spark, topic, locations, monkeypatch, writes_before_crash
):
    topic.add(make_fatal_records(10, 70))
    FinalFatalCounts(spark, locations).run(topic.stream())
    topic.add(make_fatal_records(130, 400, first_id=2))

    original_move_to = Folder.move_to
    write_counter = count()

    def move_or_crash(folder, target):
        if next(write_counter) == writes_before_crash:
            raise SimulatedCrash
        original_move_to(folder, target)

    monkeypatch.setattr(Folder, "move_to", move_or_crash)
    with pytest.raises(StreamingQueryException, match="SimulatedCrash"):
        FinalFatalCounts(spark, locations).run(topic.stream())

    job = FinalFatalCounts(spark, locations).run(topic.stream())
    expected = {at(-120): 1, at(-60): 2, at(0): 3, at(60): 2, at(120): 1}
    assert collect_multiset(
        job.result(), "window_start", "fatal_count"
    ) == mapping_to_multiset(expected)
    assert job.flagged.read().count() == 4


def test_empty_input_produces_empty_output_and_next_run_resumes(
    spark, topic, locations
):
    assert WordCount(spark, locations).run(topic.stream()).result().isEmpty()
    topic.add(make_records_from_values(["a a"]))
    for _ in range(2):
        counts_df = WordCount(spark, locations).run(topic.stream()).result()
        assert list(collect_multiset(counts_df, "word", "occurrences")) == [("a", 2)]


@pytest.mark.parametrize("job_type", [Copy, ReportSink])
def test_rejects_existing_output_with_different_state_location(
    spark, topic, locations, job_type
):
    topic.add(make_records_from_values(["a"]))
    job_type(spark, locations).run(topic.stream())
    with pytest.raises(ValueError, match="other state"):
        job_type(spark, replace(locations, state=f"{locations.state}-new")).run(
            topic.stream()
        )


@pytest.mark.parametrize(
    "name",
    ["words", "final_fatal", "windowed_words", "concat", "partition", "fatal_alerts"],
)
def test_output_topic_is_valid_input_topic(spark, topic, locations, name):
    topic.add_in_parts(samples.logs(200), 2)
    job = JOBS[name](spark, locations).run(topic.stream())
    metadata_schema = "arrival_id BIGINT, topic STRING, partition_id BIGINT, msg_offset BIGINT, ts TIMESTAMP"
    assert all(
        None not in row
        for row in read_topic(spark, job.topic.path, metadata_schema).collect()
    )

    rows = job.topic.read().orderBy("arrival_id").collect()
    assert len({row.arrival_id for row in rows}) == len(rows) > 1
    assert all(a.batch <= b.batch for a, b in pairwise(rows))
    for partition_rows in brute_force.group_by(
        rows, lambda row: row.partition_id
    ).values():
        assert all(a.msg_offset < b.msg_offset for a, b in pairwise(partition_rows))
    if isinstance(job, StreamTimeWindowCounts):
        assert all((a.batch, a.ts) <= (b.batch, b.ts) for a, b in pairwise(rows))


def test_published_records_are_forwarded(spark, topic, locations, monkeypatch):
    sent = []

    def fake_send(target, records):
        sent.append((target.topic, *collect_multiset(records, "msg_value")))

    monkeypatch.setattr(KafkaTopic, "send", fake_send)
    topic.add_in_parts(make_records_from_values(["a", "b"]), 2)
    Copy(spark, replace(locations, forward_to="kafka://broker.test:9092/out")).run(
        topic.stream()
    )
    assert sent == [("out", ("a",)), ("out", ("b",))]
