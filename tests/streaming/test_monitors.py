from itertools import groupby, pairwise

from tests import brute_force, samples
from tests.brute_force import group_by_key, level
from tests.support import (
    make_records,
    at,
    collect_multiset,
    mapping_to_multiset,
    make_fatal_records,
    run_with_crash_recovery,
)
from windrow.streaming import monitors

LOGS = samples.logs()
FATALS = brute_force.fatal(LOGS)
# The same records, reordered so that each of the three batches spans the full event-time range.
INTERLEAVED = [record for start in range(3) for record in LOGS[start::3]]


def test_sessions_do_not_depend_on_arrival_order(topic, locations):
    job = run_with_crash_recovery(monitors.FatalSessions, topic, locations, INTERLEAVED)
    expected = {}
    for key, records in group_by_key(FATALS).items():
        timestamps = sorted(record.ms for record in records)
        boundaries = [
            i
            for i in range(1, len(timestamps))
            if timestamps[i] - timestamps[i - 1] > 300_000
        ]
        for start, end in pairwise([0, *boundaries, len(timestamps)]):
            expected[key, timestamps[start]] = timestamps[end - 1], end - start
    assert collect_multiset(job.result()) == mapping_to_multiset(expected)


def test_late_record_merges_two_stored_sessions(spark, topic, locations):
    topic.add(make_fatal_records(0, 600))
    topic.add(make_fatal_records(300, first_id=2))
    job = monitors.FatalSessions(spark, locations).run(topic.stream())
    assert list(collect_multiset(job.result())) == [("host", at(0), at(600), 3)]


def test_batch_reads_only_sessions_within_session_gap(
    spark, topic, locations, monkeypatch
):
    job = monitors.FatalSessions(spark, locations)
    sessions_read = []
    original_rewrite = job.sessions.rewrite

    def spy_rewrite(old, new, version):
        sessions_read.extend([] if old is None else collect_multiset(old, "last_ms"))
        return original_rewrite(old, new, version)

    monkeypatch.setattr(job.sessions, "rewrite", spy_rewrite)
    topic.add(make_fatal_records(0, 1_000, 2_000))
    topic.add(make_fatal_records(2_300, first_id=3))
    topic.add(make_records((9_000, "host", None), first_id=4))
    sessions = collect_multiset(job.run(topic.stream()).result(), "first_ms", "last_ms")
    assert sorted(sessions) == [
        (at(0), at(0)),
        (at(1_000), at(1_000)),
        (at(2_000), at(2_300)),
    ]
    assert sessions_read == [(at(2_000),)]


def test_inactivity_gaps_do_not_depend_on_arrival_order(topic, locations):
    job = run_with_crash_recovery(monitors.InactiveKeys, topic, locations, INTERLEAVED)
    stream_time_ms = max(record.ms for record in brute_force.filter_keyed_records(LOGS))
    expected = {
        (key, last_seen_ms): (resumed_ms, (resumed_ms or stream_time_ms) - last_seen_ms)
        for key, records in group_by_key(LOGS).items()
        for last_seen_ms, resumed_ms in pairwise(
            [*sorted(record.ms for record in records), None]
        )
        if (resumed_ms or stream_time_ms) - last_seen_ms > 3_600_000
    }
    assert collect_multiset(job.result()) == mapping_to_multiset(expected)


def test_open_inactivity_gap_is_reported_then_retracted_by_late_record(
    spark, topic, locations
):
    job = monitors.InactiveKeys(spark, locations)
    topic.add(make_records((0, "quiet", None), (5_000, "busy", None)))
    assert list(collect_multiset(job.run(topic.stream()).result())) == [
        ("quiet", at(0), None, 5_000_000)
    ]
    topic.add(make_records((2_000, "quiet", None), first_id=2))
    assert job.run(topic.stream()).result().isEmpty()


def test_alert_cooldowns_and_suppressed_counts_survive_crash(topic, locations):
    job = run_with_crash_recovery(monitors.FatalAlerts, topic, locations, LOGS)
    expected = {}
    for key, records in group_by_key(FATALS).items():
        cooldown_end_ms = records[0].ms
        suppressed_count = 0
        for record in records:
            if record.ms >= cooldown_end_ms:
                expected[record.arrival_id] = key, record.ms, suppressed_count
                cooldown_end_ms = record.ms + 600_000
                suppressed_count = 0
            else:
                suppressed_count += 1
    assert collect_multiset(job.result()) == mapping_to_multiset(expected)


def test_status_periods_are_extended_and_closed_across_batches(topic, locations):
    job = run_with_crash_recovery(monitors.StatusHistory, topic, locations, LOGS)
    status_by_level = {"FATAL": "down", "INFO": "up"}
    expected = {}
    for key, records in group_by_key(
        record for record in LOGS if level(record) in status_by_level
    ).items():
        periods = [list(group) for _, group in groupby(records, level)]
        for (first, *rest), next_period in pairwise([*periods, None]):
            end_id = next_period and next_period[0].arrival_id
            expected[key, first.arrival_id] = (
                status_by_level[level(first)],
                first.ms,
                1 + len(rest),
                end_id,
            )
    assert collect_multiset(job.result()) == mapping_to_multiset(expected)


def test_errors_are_joined_to_fatals_regardless_of_arrival_order(topic, locations):
    job = run_with_crash_recovery(
        monitors.ErrorsBeforeFatal, topic, locations, INTERLEAVED
    )
    errors_by_key = group_by_key(record for record in LOGS if level(record) == "ERROR")
    expected = {}
    for fatal in FATALS:
        prior_errors = [
            e
            for e in errors_by_key.get(fatal.key, [])
            if 0 <= fatal.ms - e.ms <= 180_000
        ]
        latest = max(
            prior_errors, key=lambda error: (error.ms, error.arrival_id), default=None
        )
        details = (
            (latest.arrival_id, brute_force.field(latest, "message"))
            if latest
            else (None, None)
        )
        expected[fatal.arrival_id] = fatal.key, len(prior_errors), *details
    assert collect_multiset(job.result()) == mapping_to_multiset(expected)


def test_failed_request_records_are_published_exactly_once(topic, locations):
    job = run_with_crash_recovery(monitors.FailedRequests, topic, locations, LOGS)
    records_by_trace = brute_force.group_by(
        LOGS, lambda record: brute_force.field(record, "trace_id")
    )
    expected_published, expected_buffered = {}, set()
    for trace_id in records_by_trace.keys() - {None}:
        records = records_by_trace[trace_id]
        if fatals := brute_force.fatal(records):
            failure = trace_id, fatals[0].arrival_id
            expected_published |= {
                r.arrival_id: (r.key, r.value, r.ms, *failure) for r in records
            }
        else:
            expected_buffered |= {(record.arrival_id,) for record in records}
    assert collect_multiset(job.result()) == mapping_to_multiset(expected_published)
    assert set(collect_multiset(job.waiting.read(), "arrival_id")) == expected_buffered
