from tests import brute_force, samples
from tests.brute_force import deduplicate_records
from tests.support import collect_multiset, mapping_to_multiset, run_with_crash_recovery
from windrow.sources.tables import stream_topic
from windrow.streaming.clocked import FinalHostCounts
from windrow.streaming.dedupe import (
    DistinctLineWordCount,
    DeduplicateRecords,
    IngestRaw,
)


def is_utf8(data: bytes | None) -> bool:
    return data is None or data.decode("utf-8", "replace").encode() == data


def test_removes_duplicates_across_batches_and_restarts(topic, locations):
    logs = samples.logs()
    job = run_with_crash_recovery(DeduplicateRecords, topic, locations, logs)
    expected = {
        record.arrival_id: (record.key, record.value)
        for record in deduplicate_records(logs)
    }
    assert len(expected) < len(logs)
    assert collect_multiset(
        job.result(), "arrival_id", "msg_key", "msg_value"
    ) == mapping_to_multiset(expected)


def test_deduplicated_records_can_be_counted_by_partition(spark, topic, locations):
    topic.add_in_parts(samples.logs(), 2)
    deduplicated_topic = DeduplicateRecords(spark, locations).run(topic.stream()).topic
    job = FinalHostCounts(spark, locations).run(
        stream_topic(spark, deduplicated_topic.path)
    )
    expected = brute_force.final_host_counts(
        deduplicate_records(samples.logs()), job.windows
    )
    assert expected and collect_multiset(job.result()) == mapping_to_multiset(expected)


def test_counts_words_with_and_without_duplicates(topic, locations):
    lines = samples.lines()
    job = run_with_crash_recovery(DistinctLineWordCount, topic, locations, lines)
    deduplicated_counts = brute_force.word_counts(deduplicate_records(lines))
    raw_counts = brute_force.word_counts(lines)
    assert collect_multiset(job.result()) == mapping_to_multiset(
        {word: (deduplicated_counts[word], raw_counts[word]) for word in raw_counts}
    )


def test_each_raw_record_is_stored_or_quarantined_once(topic, locations):
    raw_rows = samples.raw_dump()
    job = run_with_crash_recovery(IngestRaw, topic, locations, raw_rows)

    outcomes, quarantined = {}, {}
    for *position, ts_us, _, key, value in raw_rows:
        checks = {
            "bad_time": ts_us is not None and ts_us >= 0,
            "bad_key": is_utf8(key),
            "bad_value": is_utf8(value),
        }
        if failed_checks := [name for name, passed in checks.items() if not passed]:
            outcomes[*position] = failed_checks[0], None, None, None, None
            quarantined[position[-1]] = key, value
        else:
            decoded_fields = [
                None if data is None else data.decode() for data in (key, value)
            ]
            ts_ms = ts_us // 1000
            outcomes[*position] = (
                "stored",
                ts_ms,
                brute_force.utc_date(ts_ms),
                *decoded_fields,
            )
    assert collect_multiset(job.result()) == mapping_to_multiset(outcomes)
    assert collect_multiset(
        job.quarantine.read(), "msg_offset", "msg_key", "msg_value"
    ) == mapping_to_multiset(quarantined)
