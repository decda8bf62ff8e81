import random
from collections import Counter

from tests.support import (
    collect_multiset,
    mapping_to_multiset,
    collect_shuffle_metrics,
    make_df,
)
from windrow.functions.windows import FATAL_WINDOWS, Windows
from windrow.operators.alerts import find_alert_episodes, detect_spikes, throttle_alerts
from windrow.operators.lookups import run_range_lookups
from windrow.operators.sessions import (
    merge_spans,
    aggregate_pane_spans,
    with_preceding_events,
)
from windrow.sources import schemas

COUNTS_SCHEMA = "msg_key STRING, window_start BIGINT, records BIGINT"
EVENTS_SCHEMA = "arrival_id BIGINT, msg_key STRING, ts_ms BIGINT, message STRING"


def make_events_df(spark, *timestamps):
    return make_df(
        spark,
        [(n, "host", ts_ms, f"at {ts_ms}") for n, ts_ms in enumerate(timestamps)],
        EVENTS_SCHEMA,
    )


def test_episode_ends_at_first_window_below_threshold(spark):
    counts = [("host", minute, n) for minute, n in enumerate([3, 5, 5, 2, 4])] + [
        ("other", 1, 3)
    ]
    episodes_df = find_alert_episodes(
        make_df(spark, counts, COUNTS_SCHEMA), Windows(size_ms=3, hop_ms=1)
    )
    expected = [
        ("host", 0, 5, 3, 5, 1),
        ("host", 4, 7, 1, 4, 4),
        ("other", 1, 4, 1, 3, 1),
    ]
    assert sorted(collect_multiset(episodes_df)) == expected


def test_spike_must_strictly_exceed_three_standard_deviations(spark):
    # Ten windows with a count of 2 and ten empty windows give a mean and standard deviation of 1.
    counts = [(key, start, 2) for key in ("at", "above") for start in range(0, 20, 2)]
    counts += [("at", 20, 4), ("above", 20, 5), ("first", 0, 3), ("small", 0, 2)]
    spikes_df = detect_spikes(
        make_df(spark, counts, COUNTS_SCHEMA), "msg_key", Windows.tumbling(1)
    )
    assert sorted(collect_multiset(spikes_df)) == [
        ("above", 20, 5, 1.0, 1.0),
        ("first", 0, 3, 0.0, 0.0),
    ]


def test_suppressed_records_do_not_extend_cooldown(spark):
    alerts_df = throttle_alerts(
        make_events_df(spark, 5, 14, 2, 15, 15, 24, 90), pause_ms=10
    )
    assert sorted(collect_multiset(alerts_df, "arrival_id", "muted_before")) == [
        (0, 0),
        (3, 2),
        (6, 2),
    ]


def test_throttling_long_alert_chains_matches_sequential_reference(spark):
    rng = random.Random(7)
    timestamps = [3 * n + rng.randrange(-4, 5) + 20 * (n // 700) for n in range(2_000)]
    expected, next_allowed_ms = [], timestamps[0]
    for arrival_id, ts_ms in enumerate(timestamps):
        if ts_ms >= next_allowed_ms:
            expected.append((arrival_id,))
            next_allowed_ms = ts_ms + 10
    assert (
        sorted(
            collect_multiset(
                throttle_alerts(make_events_df(spark, *timestamps), pause_ms=10),
                "arrival_id",
            )
        )
        == expected
    )


def test_throttling_hot_key_does_not_skew_shuffle_partitions(
    spark, set_conf, stored_steps
):
    set_conf("spark.sql.shuffle.partitions", "16")
    events_df = spark.range(60_000).selectExpr(
        "id AS arrival_id", "'hub' AS msg_key", "id AS ts_ms"
    )
    alerts = sorted(
        collect_multiset(
            throttle_alerts(events_df, pause_ms=12_000), "ts_ms", "muted_before"
        )
    )
    assert alerts == [
        (0, 0),
        *((ts_ms, 11_999) for ts_ms in range(12_000, 60_000, 12_000)),
    ]
    shuffles = [
        shuffle for step in stored_steps for shuffle in collect_shuffle_metrics(step)
    ]
    large_shuffles = [sizes for row_count, sizes in shuffles if row_count >= 1_000]
    assert large_shuffles and all(
        max(sizes) < 0.2 * sum(sizes) for sizes in large_shuffles
    )


def test_gap_equal_to_timeout_continues_session(spark):
    sessions_df = merge_spans(
        aggregate_pane_spans(make_events_df(spark, 19, -1, 9, 9, 30), 10), 10
    )
    assert sorted(collect_multiset(sessions_df)) == [
        ("host", -1, 19, 4),
        ("host", 30, 30, 1),
    ]


def test_preceding_event_lookback_bounds_are_inclusive(spark):
    candidates_df = make_events_df(spark, 14, 15, 25, 25, 26)
    result_df = with_preceding_events(
        make_events_df(spark, 25, 13, 37), candidates_df, span_ms=10
    )
    expected = [(25, 3, 3), (13, 0, None), (37, 0, None)]
    assert collect_multiset(
        result_df, "ts_ms", "precursors", "last_precursor.arrival_id"
    ) == Counter(expected)


def test_range_lookups_match_brute_force(spark):
    rng = random.Random(8)
    minutes_by_key = {"busy": range(-300, 400), "rare": [-7, 0, 255]}
    counts = [
        (key, m * 60_000, rng.randint(1, 6))
        for key in minutes_by_key
        for m in minutes_by_key[key]
    ]

    def sample_bound():
        return rng.choice(
            [None, *[rng.randrange(-320, 420) * 60_000_000 + rng.randint(-1, 1)] * 7]
        )

    lookups = [
        (
            n,
            rng.choice([*minutes_by_key, "unknown", None]),
            sample_bound(),
            sample_bound(),
        )
        for n in range(600)
    ]
    lookups.append((600, "rare", 0, 0))
    expected = {}
    for lookup_id, lookup_key, low_us, high_us in lookups:
        matched_counts = {
            start: count
            for key, start, count in counts
            if key == lookup_key
            and (low_us is None or low_us <= start * 1000)
            and (high_us is None or start * 1000 <= high_us)
        }
        peak_start = max(matched_counts, key=matched_counts.get, default=None)
        expected[lookup_id] = (
            len(matched_counts),
            sum(matched_counts.values()),
            matched_counts.get(peak_start),
            peak_start,
        )

    lookups_df = make_df(spark, lookups, schemas.TABLE_SCHEMAS["window_lookups"])
    result_df = run_range_lookups(
        make_df(spark, counts, COUNTS_SCHEMA), lookups_df, FATAL_WINDOWS
    )
    assert collect_multiset(result_df) == mapping_to_multiset(expected)
