from collections import Counter

from tests import brute_force, samples
from tests.brute_force import group_by_window, field, level
from tests.support import (
    collect_multiset,
    mapping_to_multiset,
    make_df,
    run_with_crash_recovery,
)
from windrow.operators.logs import LEVELS
from windrow.sources import schemas
from windrow.streaming import dashboards

LOGS = samples.logs()
FATALS = brute_force.fatal(LOGS)


def test_only_integer_durations_are_summed(topic, locations):
    job = run_with_crash_recovery(dashboards.FatalDurations, topic, locations, LOGS)
    expected = {}
    for start, records in group_by_window(FATALS, job.windows).items():
        durations = [brute_force.amount(record, least=1 - 10**12) for record in records]
        durations = [duration for duration in durations if duration is not None]
        expected[start] = len(records), len(durations), sum(durations)
    assert collect_multiset(job.result()) == mapping_to_multiset(expected)


def test_lookups_use_only_persisted_state(spark, topic, locations):
    run_with_crash_recovery(dashboards.HostFatalCounts, topic, locations, LOGS)
    store = dashboards.HostFatalCounts(spark, locations)

    records_by_window = group_by_window(
        brute_force.group_by_key(FATALS)[samples.HOT_KEY], store.windows
    )
    counts = {
        start: len(records_by_window[start]) for start in sorted(records_by_window)
    }
    peak_start = max(counts, key=counts.get)
    lookups_df = make_df(
        spark,
        [(1, samples.HOT_KEY, None, None)],
        schemas.TABLE_SCHEMAS["window_lookups"],
    )
    expected = 1, len(counts), sum(counts.values()), counts[peak_start], peak_start
    assert list(collect_multiset(store.look_up(lookups_df))) == [expected]


def test_rates_count_each_failing_key_once_across_batches(topic, locations):
    job = run_with_crash_recovery(dashboards.ServiceFatalRates, topic, locations, LOGS)
    valid_records = [
        record
        for record in LOGS
        if None not in (level(record), field(record, "service"))
    ]
    expected = {}
    for service, group in brute_force.group_by(
        valid_records, lambda r: field(r, "service")
    ).items():
        for start, records in group_by_window(group, job.windows).items():
            level_counts = Counter(map(level, records))
            counts = len(records), level_counts["ERROR"], level_counts["FATAL"]
            failing_key_count = len(
                brute_force.group_by_key(brute_force.fatal(records))
            )
            expected[service, start] = (
                *counts,
                failing_key_count,
                level_counts["FATAL"] / len(records),
            )
    assert collect_multiset(job.result()) == mapping_to_multiset(expected)


def test_rollup_counts_every_record_at_each_time_grain(topic, locations):
    job = run_with_crash_recovery(dashboards.LevelRollup, topic, locations, LOGS)
    expected = Counter(
        (grain, record.ms - record.ms % grain_ms, level_group)
        for record in LOGS
        for grain, grain_ms in {
            "minute": 60_000,
            "hour": 3_600_000,
            "day": 86_400_000,
        }.items()
        for level_group in (
            "ALL",
            level(record) if level(record) in LEVELS else "OTHER",
        )
    )
    assert collect_multiset(job.result()) == mapping_to_multiset(expected)


def test_later_batches_update_top_words_per_window(topic, locations):
    # Interleave the lines so that every batch updates every window.
    lines = [
        line for batch_index in range(3) for line in samples.lines(600)[batch_index::3]
    ]
    job = run_with_crash_recovery(dashboards.TopWords, topic, locations, lines)
    expected = {}
    for start, group in group_by_window(lines, job.windows).items():
        counts = brute_force.word_counts(group)
        ranked = sorted(counts.items(), key=lambda item: (-item[1], item[0]))
        expected |= {(start, rank): entry for rank, entry in enumerate(ranked[:5], 1)}
    assert collect_multiset(job.result()) == mapping_to_multiset(expected)
