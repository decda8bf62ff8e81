from collections import Counter

from tests import brute_force, samples
from tests.brute_force import format_nullable
from tests.support import (
    collect_multiset,
    mapping_to_multiset,
    make_df,
    run_with_crash_recovery,
    make_records_from_values,
)
from windrow.operators.logs import LEVELS
from windrow.operators.records import union_all
from windrow.sources.schemas import RECORD_COLUMNS
from windrow.streaming import relays

LOGS = samples.logs()


def total_value_bytes(records) -> int:
    return sum(len((record.value or "").encode()) for record in records)


def test_merge_preserves_and_reports_duplicates(spark, topic, locations):
    lines = samples.lines()
    for batch in (lines[:100], lines[100:]):
        topic.add(batch)
        job = relays.TopicMerger(spark, locations).run(
            union_all(topic.stream(), topic.stream())
        )
    assert collect_multiset(job.result(), *RECORD_COLUMNS) == collect_multiset(
        make_df(spark, lines * 2)
    )
    expected = Counter(
        (f"{format_nullable(line.key)}: {format_nullable(line.value)}",)
        for line in lines * 2
    )
    assert collect_multiset(job.report.read(), "report_line") == expected


def test_custom_action_is_called_for_each_batch(spark, topic, locations):
    captured_lines = []

    def capture_lines(batch_df):
        captured_lines.extend(collect_multiset(batch_df, "report_line"))

    topic.add_in_parts(make_records_from_values(["a", None]), 2)
    relays.ReportSink(spark, locations, action=capture_lines).run(topic.stream())
    assert captured_lines == [("key: a",), ("key: null",)]


def test_filter_appends_each_match_once(spark, topic, locations):
    settings = {"field": "service", "wanted": "bücher"}
    job = run_with_crash_recovery(
        relays.FieldFilter, topic, locations, LOGS, **settings
    )
    matches = [
        record for record in LOGS if brute_force.field(record, "service") == "bücher"
    ]
    assert collect_multiset(job.result()) == collect_multiset(make_df(spark, matches))


def test_tap_forwards_all_records_and_aggregates_partition_metrics(
    spark, topic, locations
):
    job = run_with_crash_recovery(relays.MonitoringTap, topic, locations, LOGS)
    expected = {}
    for partition, group in brute_force.group_by(
        LOGS, lambda record: record[1:3]
    ).items():
        null_counts = [r.key for r in group].count(None), [
            r.value for r in group
        ].count(None)
        time_range = min(r.ms for r in group), max(r.ms for r in group)
        expected[partition] = (
            len(group),
            *null_counts,
            total_value_bytes(group),
            *time_range,
            group[-1].msg_offset,
        )
    assert collect_multiset(job.result()) == mapping_to_multiset(expected)
    assert collect_multiset(job.topic.read(), *RECORD_COLUMNS) == collect_multiset(
        make_df(spark, LOGS)
    )
    expected_lines = Counter(
        (f"Key = {format_nullable(r.key)} Value = {format_nullable(r.value)}",)
        for r in LOGS
    )
    assert collect_multiset(job.report.read(), "report_line") == expected_lines


def test_invalid_records_are_quarantined_unchanged(spark, topic, locations):
    job = run_with_crash_recovery(relays.RecordValidator, topic, locations, LOGS)
    invalid_records = [
        r for r in LOGS if (brute_force.members(r.value) or {}).get("log_event") is None
    ]
    assert collect_multiset(job.quarantine.read(), *RECORD_COLUMNS) == collect_multiset(
        make_df(spark, invalid_records)
    )
    valid_records = [record for record in LOGS if record not in invalid_records]
    assert collect_multiset(job.topic.read(), *RECORD_COLUMNS) == collect_multiset(
        make_df(spark, valid_records)
    )
    assert collect_multiset(job.verdicts.read()) == mapping_to_multiset(
        collect_multiset(job.result(), "verdict")
    )


def test_each_record_is_routed_to_exactly_one_output(spark, topic, locations):
    def get_output_key(record):
        level = brute_force.level(record)
        route = (
            "unusable"
            if level is None
            else level.lower() if level in LEVELS else "other"
        )
        return route, brute_force.utc_date(record.ms)

    job = run_with_crash_recovery(relays.LevelRouter, topic, locations, LOGS)
    outputs = brute_force.group_by(LOGS, get_output_key)
    assert collect_multiset(job.result()) == mapping_to_multiset(
        {key: (len(g), total_value_bytes(g)) for key, g in outputs.items()}
    )
    assert collect_multiset(job.routes.read(), *RECORD_COLUMNS) == collect_multiset(
        make_df(spark, LOGS)
    )


def test_partitioner_colocates_keys_and_assigns_contiguous_offsets(topic, locations):
    def encode_nullable(text):
        return None if text is None else text.encode()

    job = run_with_crash_recovery(
        relays.KeyPartitioner, topic, locations, LOGS, partitions=4
    )
    output_rows = job.result().orderBy("arrival_id").collect()
    assert [(row.msg_key, row.msg_value) for row in output_rows] == [
        (encode_nullable(record.key), encode_nullable(record.value)) for record in LOGS
    ]
    partitions = brute_force.group_by(output_rows, lambda row: row.partition_id)
    assert set(partitions) == {0, 1, 2, 3}
    for rows in partitions.values():
        assert [row.msg_offset for row in rows] == list(range(len(rows)))
    key_partition_pairs = {
        (row.msg_key, row.partition_id)
        for row in output_rows
        if row.msg_key is not None
    }
    assert len(key_partition_pairs) == len(brute_force.group_by_key(LOGS))
