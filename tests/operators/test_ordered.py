from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id, unix_millis

from tests import brute_force, samples
from tests.support import collect_multiset, make_df, plan_of
from windrow.operators.ordered import Max, Lag, Sum, with_scans, split_in_arrival_order
from windrow.operators.records import drop_null_keys


@pytest.mark.parametrize(
    "keys", [[], ["msg_key"], ["arrival_id"]], ids=["all", "hot", "none hot"]
)
def test_scans_match_sequential_reference_per_key(spark, keys):
    records = brute_force.filter_keyed_records(samples.lines(1_500))
    key_getters = {
        "msg_key": lambda record: record.key,
        "arrival_id": lambda record: record.arrival_id,
    }
    expected = Counter()
    for group in brute_force.group_by(
        records, key_getters[keys[0]] if keys else lambda _: 0
    ).values():
        values = [record.ms for record in group]
        padded = [None, *values, None]
        for i, record in enumerate(group):
            sums = sum(values[: i + 1]), sum(values[i:])
            expected[
                record.arrival_id, *sums, max(values[: i + 1]), padded[i], padded[i + 2]
            ] += 1

    ts_ms = unix_millis("ts")
    scans = {
        "so_far": Sum(ts_ms),
        "remaining": Sum(ts_ms, backward=True),
        "greatest": Max(ts_ms),
        "previous": Lag(ts_ms),
        "following": Lag(ts_ms, backward=True),
    }
    assert (
        collect_multiset(
            with_scans(make_df(spark, records), keys, **scans), "arrival_id", *scans
        )
        == expected
    )


def test_unrepresentative_partitioning_guide_does_not_change_results(spark):
    records_df = drop_null_keys(make_df(spark, samples.lines()))
    expected = collect_multiset(with_scans(records_df, ["msg_key"], place=Sum(lit(1))))
    for guide_df in (
        records_df.limit(0),
        drop_null_keys(make_df(spark, samples.logs(50))),
    ):
        assert (
            collect_multiset(
                with_scans(records_df, ["msg_key"], guide=guide_df, place=Sum(lit(1)))
            )
            == expected
        )


def test_hot_key_is_distributed_across_partitions(spark, set_conf):
    set_conf("spark.sql.shuffle.partitions", "16")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = spark.range(100_000).withColumn("key", col("id") * (col("id") % 2))
    numbered_df = with_scans(
        skewed_df.repartition("key"), ["key"], ["id"], place=Sum(lit(1))
    )
    partition_stats = (
        numbered_df.groupBy(spark_partition_id())
        .agg(count("place"), F.max("place"))
        .collect()
    )
    assert max(row_count for _, row_count, _ in partition_stats) < 15_000
    assert max(max_row_number for _, _, max_row_number in partition_stats) == 50_000


@pytest.mark.parametrize("key", ["'constant'", "id % 2"])
def test_input_rows_are_shuffled_once(spark, key):
    df = spark.range(999).withColumn("key", expr(key))
    numbered_df = with_scans(df, ["key"], ["id"], place=Sum(lit(1)))
    probe_side_plan = plan_of(numbered_df).split("BroadcastExchange")[0]
    assert probe_side_plan.count("Exchange") == 1


@pytest.mark.parametrize("size", [0, 7, 20])
def test_split_follows_arrival_order(spark, size):
    records = samples.lines(20)
    arrival_ids = [(record.arrival_id,) for record in records]
    head_df, tail_df = split_in_arrival_order(make_df(spark, records), size)
    assert sorted(collect_multiset(head_df, "arrival_id")) == arrival_ids[:size]
    assert sorted(collect_multiset(tail_df, "arrival_id")) == arrival_ids[size:]
