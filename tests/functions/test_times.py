import pytest

from tests import brute_force
from tests.support import T0, at, collect_multiset, apply_column_function, make_df
from windrow.functions.times import (
    floor_div,
    iso_instant,
    parse_instant,
    record_ms,
    utc_date,
)
from windrow.functions.windows import FATAL_WINDOWS, WORD_WINDOWS, Windows


def test_record_ms_floors_timestamps_before_and_after_epoch(spark):
    timestamps_df = make_df(spark, [(1_999,), (-1,), (-1_001,)], "ts TIMESTAMP")
    assert sorted(collect_multiset(timestamps_df, record_ms())) == [(-2,), (-1,), (1,)]


def test_floor_div_is_exact_beyond_double_precision(spark):
    values = [2**62 + 7, -1, -8, 0]
    quotients = apply_column_function(
        spark, lambda value: floor_div(value, 8), values, "BIGINT"
    )
    assert quotients == [value // 8 for value in values]


def test_dates_and_instants_are_in_utc(spark):
    dates = apply_column_function(spark, utc_date, [T0, T0 - 1, -1], "BIGINT")
    assert dates == ["2024-03-30", "2024-03-29", "1969-12-31"]
    instants = apply_column_function(
        spark, iso_instant, [at(29_100), -60_000, 2**62], "BIGINT"
    )
    assert instants == ["2024-03-30T08:05:00Z", "1969-12-31T23:59:00Z", None]


def test_parse_instant_requires_valid_timestamp_with_time_zone(spark):
    cases = {
        "2024-03-30T00:00:00.123Z": T0 + 123,
        "2024-03-30T02:00:00.000+02:00": T0,
        "2024-03-29T06:00:00.000-18:00": T0,
        "2024-03-30T00:00:00.000+18:01": None,
        "2024-03-30T00:00:00.000+01:60": None,
        "2024-03-30T00:00:00.123": None,
        "2024-03-30T00:00:00Z": None,
        "2024-03-30T00:00:00.123Z\n": None,
        "2024-02-30T00:00:00.000Z": None,
        "2024-03-30T24:00:00.000Z": None,
        "2024-03-30T23:59:60.000Z": None,
        None: None,
    }
    assert apply_column_function(spark, parse_instant, list(cases), "STRING") == list(
        cases.values()
    )


@pytest.mark.parametrize(
    "windows", [FATAL_WINDOWS, WORD_WINDOWS, Windows(300_000, 120_000)]
)
def test_windows_are_half_open_and_epoch_aligned(spark, windows):
    timestamps = [
        base + delta
        for base in (0, T0, at(60), at(120), -65_000)
        for delta in (-1, 0, 1)
    ]
    expected = [sorted(brute_force.starts(ms, windows)) for ms in timestamps]
    assert (
        apply_column_function(spark, windows.starts, timestamps, "BIGINT") == expected
    )


@pytest.mark.parametrize("settings", [(60, 0), (60, 61), (60, 60, -1)])
def test_rejects_invalid_window_settings(settings):
    with pytest.raises(ValueError):
        Windows(*settings)
