from collections import Counter

import pytest

from tests import brute_force, samples
from tests.support import at, collect_multiset, mapping_to_multiset, make_df
from windrow.functions.windows import FATAL_WINDOWS, WORD_WINDOWS, Windows
from windrow.operators.records import with_epoch_ms
from windrow.operators.windows import (
    compare_record_and_payload_time,
    count_closed_windows,
    count_per_window,
)


@pytest.mark.parametrize("windows", [FATAL_WINDOWS, WORD_WINDOWS])
def test_keyed_records_are_counted_in_all_containing_windows(spark, windows):
    records = samples.logs()
    expected = Counter(
        (record.key, start)
        for record in brute_force.filter_keyed_records(records)
        for start in brute_force.starts(record.ms, windows)
    )
    counts_df = count_per_window(
        with_epoch_ms(make_df(spark, records)), windows, "msg_key"
    )
    assert collect_multiset(counts_df) == mapping_to_multiset(expected)


def test_windows_ending_at_or_before_max_event_time_are_closed(spark):
    timestamps_df = make_df(spark, [(20,), (-1,), (10,), (10,)], "ts_ms BIGINT")
    assert collect_multiset(
        count_closed_windows(timestamps_df, Windows.tumbling(10))
    ) == mapping_to_multiset({-10: 1, 10: 2})


def test_payload_time_without_timezone_falls_back_to_record_time(spark):
    payload_times = ["2024-03-30T02:01:30.000+02:00", "2024-03-30T00:01:30.000", None]
    events_df = make_df(
        spark,
        [(at(5), text) for text in payload_times],
        "ts_ms BIGINT, logged_at STRING",
    )
    comparison_df = compare_record_and_payload_time(events_df, Windows.tumbling(60_000))
    assert collect_multiset(comparison_df) == mapping_to_multiset(
        {at(0): (3, 2, 2), at(60): (0, 1, 0)}
    )
