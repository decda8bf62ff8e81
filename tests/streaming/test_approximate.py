import json
import math
import random
from collections import Counter

from tests import brute_force, samples
from tests.support import (
    make_records,
    at,
    collect_multiset,
    mapping_to_multiset,
    make_fatal_records,
    make_df,
    run_with_crash_recovery,
    make_records_from_values,
)
from windrow.operators.logs import with_string_fields
from windrow.operators.sketches import sample_per_key
from windrow.streaming import approximate


def test_watermarked_counts_are_bounded_by_on_time_and_total_counts(topic, locations):
    logs = samples.logs()
    job = run_with_crash_recovery(
        approximate.WatermarkedFatalCounts, topic, locations, logs
    )
    fatal_records = brute_force.fatal(logs)
    on_time_counts = Counter(
        start for _, start in brute_force.in_time(fatal_records, job.windows)
    )

    rows = job.result().collect()
    emitted_counts = Counter({row.window_start: row.fatal_count for row in rows})
    assert len(emitted_counts) == len(rows)
    for start, records in brute_force.group_by_window(
        fatal_records, job.windows
    ).items():
        if brute_force.is_closed(start, fatal_records, job.windows):
            assert on_time_counts[start] <= emitted_counts.pop(start, 0) <= len(records)
    assert not emitted_counts


def test_watermarked_counts_are_exact_for_ordered_input_and_evicted_on_close(
    spark, topic, locations
):
    for records in (
        make_fatal_records(10, 70),
        make_fatal_records(130, 360, first_id=2),
    ):
        topic.add(records)
        job = approximate.WatermarkedFatalCounts(spark, locations).run(topic.stream())
    closed_counts = {at(-120): 1, at(-60): 2, at(0): 3, at(60): 2, at(120): 1}
    assert collect_multiset(
        job.result(), "window_start", "fatal_count"
    ) == mapping_to_multiset(closed_counts)
    open_counts = {at(240): 1, at(300): 1, at(360): 1}
    assert collect_multiset(
        job.open_windows(), "window_start", "fatal_count"
    ) == mapping_to_multiset(open_counts)


def test_watermarked_counts_include_windows_before_1970(spark, topic, locations):
    topic.add_in_parts(
        make_fatal_records(-at(0) / 1000 - 3_600, -at(0) / 1000 + 3_600), 2
    )
    job = approximate.WatermarkedFatalCounts(spark, locations).run(topic.stream())
    expected = {minute * 60_000: 1 for minute in (-62, -61, -60)}
    assert collect_multiset(
        job.result(), "window_start", "fatal_count"
    ) == mapping_to_multiset(expected)


def test_distinct_trace_and_key_estimates_are_within_ten_percent(topic, locations):
    def make_payload(trace_id):
        return json.dumps({"log_event": "FATAL", "trace_id": trace_id})

    burst_events = [
        (0, f"host {n % 300}", make_payload(f"t{n % 20_000}")) for n in range(30_000)
    ]
    records = make_records(*burst_events, (600, None, make_payload("")))
    job = run_with_crash_recovery(
        approximate.ApproxFatalDistinctCounts, topic, locations, records
    )
    estimates = {start: metrics for start, *metrics in job.result().collect()}
    count, distinct_traces, distinct_keys = estimates[at(0)]
    assert (
        count == 30_000
        and 18_000 <= distinct_traces <= 22_000
        and 270 <= distinct_keys <= 330
    )
    assert estimates[at(600)] == [1, 1, 0]


def test_quantiles_are_observed_durations_within_rank_error(topic, locations):
    rng = random.Random(12)
    durations = [int(rng.lognormvariate(9, 2)) for _ in range(30_000)]
    raw_durations = [*durations, -1, 2.5, "3"]
    payloads = [
        json.dumps({"service": "pay", "duration_ms": duration})
        for duration in raw_durations
    ]
    job = run_with_crash_recovery(
        approximate.DurationQuantiles,
        topic,
        locations,
        make_records_from_values(payloads),
    )

    [row], size = job.result().collect(), len(durations)
    durations.sort()
    assert (row.records, row.max_ms) == (size, durations[-1])
    for quantile, estimate in (
        (0.5, row.p50_ms),
        (0.95, row.p95_ms),
        (0.99, row.p99_ms),
    ):
        min_rank = math.floor((quantile - 0.005) * size)
        max_rank = math.ceil((quantile + 0.005) * size)
        assert estimate in durations[min_rank - 1 : max_rank]


def test_finds_heavy_hitter_words_with_bounded_summary(topic, locations):
    rng = random.Random(13)
    texts = [
        " ".join(f"w{int(rng.paretovariate(0.1))}" for _ in range(50))
        for _ in range(3_000)
    ]
    lines = make_records_from_values(["early " * 160, *texts])
    job = run_with_crash_recovery(approximate.HeavyHitterWords, topic, locations, lines)

    exact_counts = brute_force.word_counts(lines)
    total = exact_counts.total()
    heavy_hitters = job.result().collect()
    assert job.summary.read().count() <= job.capacity < len(exact_counts)
    assert {word for word, n in exact_counts.items() if n >= total / 1_000} <= {
        row.word for row in heavy_hitters
    }
    for word, estimate, total_words in heavy_hitters:
        assert exact_counts[word] >= total / 2_000 >= abs(estimate - exact_counts[word])
        assert total_words == total


def test_sample_is_unbiased_and_independent_of_batching(spark, topic, locations):
    logs = samples.logs(1_500)
    job = run_with_crash_recovery(approximate.LevelSample, topic, locations, logs)
    sampled_ids = {row.arrival_id for row in job.result().collect()}

    for level, records in brute_force.group_by(logs, brute_force.level).items():
        sample_mask = [record.arrival_id in sampled_ids for record in records]
        assert sum(sample_mask) == (0 if level is None else min(100, len(records)))
        assert (
            len(records) < 200
            or level is None
            or 25 <= sum(sample_mask[: len(sample_mask) // 2]) <= 75
        )

    logs_df = with_string_fields(make_df(spark, logs), "log_event").filter(
        "log_event IS NOT NULL"
    )
    assert {
        row.arrival_id for row in sample_per_key(logs_df, "log_event", 100).collect()
    } == sampled_ids
