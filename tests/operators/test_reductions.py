from functools import reduce
from itertools import accumulate
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit

from tests import brute_force, samples
from tests.support import (
    make_records,
    collect_multiset,
    mapping_to_multiset,
    collect_shuffle_metrics,
    make_df,
    make_records_from_values,
)
from windrow.operators import fold
from windrow.operators.concat import concat_in_chunks, build_concat_index
from windrow.operators.fold import fold_in_order
from windrow.streaming.reductions import smooth

VALUES_SCHEMA = "key STRING, arrival_id BIGINT, value BIGINT"


@pytest.mark.parametrize("length", [1, 7, 16_384])
def test_concat_chunks_text_per_key_by_code_points(spark, length):
    records = samples.lines()
    expected = {}
    for key, group in brute_force.group_by_key(records).items():
        text = "".join(record.value or "" for record in group)
        for chunk_index, start in enumerate(range(0, len(text), length)):
            expected[key, chunk_index] = text[start : start + length]
    chunks_df = concat_in_chunks(make_df(spark, records), piece_length=length)
    assert collect_multiset(
        chunks_df, "msg_key", "piece_no", "piece"
    ) == mapping_to_multiset(expected)


def test_concat_emits_empty_chunk_only_for_empty_text(spark):
    records = make_records(
        (0, "empty", ""), (0, "none", None), (0, "full", "ab"), (0, "full", "")
    )
    chunks_df = concat_in_chunks(make_df(spark, records), piece_length=2)
    assert sorted(collect_multiset(chunks_df)) == [
        ("empty", 0, "", 1),
        ("full", 0, "ab", 2),
    ]


def test_concat_reshuffles_only_block_boundary_fragments(spark):
    records_df = spark.range(50_000).selectExpr(
        "id arrival_id", "'k' msg_key", "hex(id) msg_value"
    )
    chunks_df = concat_in_chunks(records_df, piece_length=100)
    text = "".join(row.piece for row in sorted(chunks_df.collect()))
    assert text == "".join(f"{n:X}" for n in range(50_000))
    *other_row_counts, max_row_count = sorted(
        row_count for row_count, _ in collect_shuffle_metrics(chunks_df)
    )
    assert max_row_count == 50_000 and sum(other_row_counts) < 1_000


def test_concat_index_stores_offsets_of_each_value(spark):
    index_df = build_concat_index(
        make_df(spark, make_records_from_values(["a", None, "é🙂", "", "bc"]))
    )
    expected = [(0, 1, 0, 1, 1), (2, 2, 1, 3, 7), (3, 3, 3, 3, 7), (4, 4, 3, 5, 9)]
    assert sorted(collect_multiset(index_df)) == expected


def checksum(state, value):
    return (state * 31 + value) % 1_000_003


def add(state, value):
    return state + value - 400


@pytest.mark.parametrize(
    ("rule", "plain_rule", "settings"),
    [
        pytest.param(smooth, lambda acc, x: (7 * acc + x) // 8, {}, id="one run"),
        pytest.param(
            smooth, lambda acc, x: (7 * acc + x) // 8, {"run_length": 90}, id="forgets"
        ),
        pytest.param(checksum, checksum, {"run_length": 25}, id="never forgets"),
        pytest.param(add, add, {"run_length": 2, "additive": True}, id="additive"),
    ],
)
def test_parallel_fold_matches_sequential_fold(spark, rule, plain_rule, settings):
    rows = [
        ("hot" if n % 3 else f"key {n % 4}", n * n, n * 7919 % 900) for n in range(750)
    ]
    expected = {}
    for key, group in brute_force.group_by(rows, lambda row: row[0]).items():
        states = list(
            accumulate([value for *_, value in group], plain_rule, initial=11)
        )
        expected[key] = len(group), states[-1], max(states)

    initial = lit(11).cast("long")
    folded_df = fold_in_order(
        make_df(spark, rows, VALUES_SCHEMA), ["key"], rule, initial, **settings
    )
    assert collect_multiset(folded_df) == mapping_to_multiset(expected)


def test_correction_propagates_across_constant_runs_in_one_pass(spark):
    # The state converges to 100 from above, but to 93 from the initial estimate.
    df = make_df(
        spark, [("k", n, 100 if n else 9_000) for n in range(5_000)], VALUES_SCHEMA
    )
    step_spy = Mock(wraps=smooth)
    folded_df = fold_in_order(
        df, ["key"], step_spy, lit(0).cast("long"), run_length=100
    )
    assert list(collect_multiset(folded_df)) == [("k", 5_000, 100, 1_125)]
    assert step_spy.call_count == 3


def test_rolling_hash_recomputation_is_bounded(spark, monkeypatch):
    run_counts = []
    original_fold_runs = fold._fold_runs

    def count_and_fold_runs(runs_df, *args):
        run_counts.append(runs_df.count())
        return original_fold_runs(runs_df, *args)

    monkeypatch.setattr(fold, "_fold_runs", count_and_fold_runs)
    df = make_df(spark, [("k", n, n) for n in range(100)], VALUES_SCHEMA)
    folded_df = fold_in_order(df, ["key"], checksum, lit(0).cast("long"), run_length=5)
    assert list(collect_multiset(folded_df, "folded", "state")) == [
        (100, reduce(checksum, range(100), 0))
    ]
    assert sum(run_counts) <= 4 * 20


def test_fold_supports_string_state(spark):
    df = make_df(spark, [("k", n, n) for n in range(12)], VALUES_SCHEMA)

    def append_and_truncate(state, value):
        return F.right(concat(state, value.cast("string")), lit(6))

    folded_df = fold_in_order(df, ["key"], append_and_truncate, lit(""), run_length=5)
    assert list(collect_multiset(folded_df, "state")) == [("891011",)]


def test_fold_with_combiner_takes_two_passes_even_when_resuming(spark):
    def multiply(left, right):
        return left * right % 1_000_003

    df = make_df(spark, [("k", n, n) for n in range(1, 200)], VALUES_SCHEMA)
    previous_state_df = make_df(
        spark, [("k", 1, 7, 7)], "key STRING, folded BIGINT, state BIGINT, peak BIGINT"
    )
    step_spy = Mock(wraps=multiply)
    identity = lit(1).cast("long")
    folded_df = fold_in_order(
        df,
        ["key"],
        step_spy,
        identity,
        previous_state_df,
        run_length=5,
        combine=multiply,
    )
    states = list(accumulate(range(1, 200), multiply, initial=7))
    assert list(collect_multiset(folded_df)) == [("k", 200, states[-1], max(states))]
    assert step_spy.call_count == 2
