import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tests.support import collect_multiset, plan_of
from windrow.sizing import BROADCAST_LIMIT_SETTING, look_up, compute_table_stats, spread


@pytest.fixture
def half_hot(spark):
    """Return a skewed DataFrame: 50% of rows have key 0, 10% a null key and the rest unique keys."""
    key = when(col("id") % 10 != 1, col("id") * (col("id") % 2))
    return spark.range(40_000, numPartitions=32).withColumn("key", key)


@pytest.mark.parametrize(("width", "sorts"), [(1, False), (500, True)])
def test_lookup_table_is_broadcast_only_within_size_limit(
    spark, set_conf, width, sorts
):
    set_conf(BROADCAST_LIMIT_SETTING, "1000")
    lookup_df = spark.range(10).withColumn("text", lit("x" * width))
    assert (
        "SortMergeJoin" in plan_of(look_up(spark.range(100), lookup_df, ["id"]))
    ) == sorts


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, set_conf, half_hot, how):
    set_conf(BROADCAST_LIMIT_SETTING, "0")
    lookup_df = spark.range(100).select(
        (col("id") % 60).alias("key"), col("id").alias("found")
    )
    assert collect_multiset(
        look_up(half_hot, lookup_df, ["key"], how)
    ) == collect_multiset(half_hot.join(lookup_df, "key", how))


@pytest.mark.parametrize("hot_key", [0, None])
def test_hot_key_is_distributed_across_partitions_without_aqe(
    spark, set_conf, half_hot, hot_key
):
    set_conf(BROADCAST_LIMIT_SETTING, "0")
    set_conf("spark.sql.adaptive.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", "16")
    skewed_df = half_hot.replace({0: hot_key}, subset=["key"])
    joined_df = look_up(skewed_df, spark.range(40_000).toDF("key"), ["key"], "left")
    assert max(collect_multiset(joined_df, spark_partition_id()).values()) < 6_000


def test_spans_cover_all_values_and_exclude_largest_gaps(spark):
    values_df = spark.range(-60, 60).select(
        (col("id") ** 3).cast("long").alias("value")
    )
    stats = compute_table_stats(values_df, "value", grain=200)
    assert len(stats.spans) == 16 and values_df.filter(~stats.covers()).isEmpty()
    assert stats.spans[0] == (-(60**3), -(60**3))
    assert compute_table_stats(values_df, "value").spans == [(-(60**3), 59**3)]
    assert compute_table_stats(values_df.limit(0), "value").spans == []


def test_repartitions_only_inputs_with_few_partitions(spark):
    assert "Exchange" in plan_of(spread(spark.range(100, numPartitions=1)))
    assert "Exchange" not in plan_of(spread(spark.range(100, numPartitions=50)))
