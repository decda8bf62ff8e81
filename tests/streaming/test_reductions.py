from collections import Counter
from itertools import accumulate

from pyspark.sql.functions import col, lit

from tests import brute_force, samples
from tests.support import (
    collect_multiset,
    mapping_to_multiset,
    make_df,
    run_with_crash_recovery,
    make_records_from_values,
)
from windrow.functions.windows import FATAL_WINDOWS
from windrow.sources.schemas import RECORD_COLUMNS
from windrow.streaming.reductions import Fold, RunningConcat, WindowedConcat

LOGS, LINES = samples.logs(), samples.lines()


def test_concatenates_all_payloads_and_reports_fatal_records(spark, topic, locations):
    job = run_with_crash_recovery(
        RunningConcat, topic, locations, LOGS, piece_length=1_000
    )
    text = "".join(record.value or "" for record in LOGS)
    expected_chunks = {
        ("value", n // 1_000): text[n : n + 1_000] for n in range(0, len(text), 1_000)
    }
    assert collect_multiset(job.result()) == mapping_to_multiset(expected_chunks)
    fatal_df = make_df(spark, brute_force.fatal(LOGS))
    assert collect_multiset(
        job.fatal_records.read(), *RECORD_COLUMNS
    ) == collect_multiset(fatal_df)
    expected_lines = Counter(
        (f"Key = valueValue = {row.msg_value}",) for row in job.topic.read().collect()
    )
    assert collect_multiset(job.report.read(), "report_line") == expected_lines


def test_concat_handles_empty_text_and_batch_ending_on_chunk_boundary(
    spark, topic, locations
):
    records = make_records_from_values(["", "ab", None, "c"])
    job = RunningConcat(spark, locations, piece_length=2)
    topic.add(records[:1])
    assert job.run(topic.stream()).result().isEmpty()
    topic.add_in_parts(records[1:], 3)
    assert sorted(collect_multiset(job.run(topic.stream()).result())) == [
        ("value", 0, "ab"),
        ("value", 1, "c"),
    ]


def test_windowed_concat_preserves_arrival_order(topic, locations):
    job = run_with_crash_recovery(
        WindowedConcat, topic, locations, LINES, piece_length=16
    )
    expected = {
        (key, start): (len(lines), "".join(line.value for line in lines))
        for key, group in brute_force.group_by_key(
            r for r in LINES if r.value is not None
        ).items()
        for start, lines in brute_force.group_by_window(group, job.windows).items()
    }
    assert collect_multiset(job.result()) == mapping_to_multiset(expected)


def test_durations_are_exponentially_smoothed_per_key(topic, locations):
    job = run_with_crash_recovery(Fold, topic, locations, LOGS)
    expected = {}
    for key, group in brute_force.group_by_key(LOGS).items():
        durations = [d for d in map(brute_force.amount, group) if d is not None]
        states = list(
            accumulate(durations, lambda state, d: (7 * state + d) // 8, initial=0)
        )
        expected[key] = len(durations), states[-1], max(states)
    assert collect_multiset(job.result()) == mapping_to_multiset(expected)


def test_fold_accepts_custom_values_rule_initial_state_and_windows(topic, locations):
    def alternating_sum(state, value):
        return value - state

    job = run_with_crash_recovery(
        Fold,
        topic,
        locations,
        LINES,
        values=lambda df: df.withColumn("value", col("msg_offset")),
        rule=alternating_sum,
        initial=lit(100).cast("long"),
        windows=FATAL_WINDOWS,
    )
    expected = {
        (key, start): list(
            accumulate([r.msg_offset for r in lines], alternating_sum, initial=100)
        )[-1]
        for key, group in brute_force.group_by_key(LINES).items()
        for start, lines in brute_force.group_by_window(group, FATAL_WINDOWS).items()
    }
    assert collect_multiset(
        job.result(), "msg_key", "window_start", "state"
    ) == mapping_to_multiset(expected)
