import random
import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, xxhash64

from tests.support import collect_multiset, mapping_to_multiset, make_df, plan_of
from windrow.sources.keyed_table import KeyedTable

ROW_SCHEMA = "key BIGINT, value BIGINT"


def test_upserts_and_deletes_are_idempotent_and_survive_compaction(spark, tmp_path):
    rng, expected = random.Random(14), {}
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_every=3)
    for version in range(10):
        changes = {
            rng.randrange(12): rng.choice([None, version, version]) for _ in range(6)
        }
        changes_df = make_df(spark, list(changes.items()), ROW_SCHEMA)
        previous_snapshot = mapping_to_multiset(expected)
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        for _ in range(2):
            table.upsert(changes_df, version, delete=isnull("value"))
        assert collect_multiset(table.read()) == mapping_to_multiset(expected)
        assert (
            version == 0 or collect_multiset(table.before(version)) == previous_snapshot
        )

    assert len(list(tmp_path.glob("*/batch=*"))) <= 6
    assert collect_multiset(
        KeyedTable(spark, str(tmp_path), ["key"]).read()
    ) == mapping_to_multiset(expected)


def test_large_base_is_rewritten_only_when_deltas_exceed_its_size(spark, tmp_path):
    def make_random_df(start, end):
        return spark.range(start, end).select("id", xxhash64("id")).toDF("key", "value")

    table = KeyedTable(spark, str(tmp_path), ["key"], compact_every=2)
    table.replace(make_random_df(0, 5_000), 0)
    for version in range(1, 8):
        table.upsert(make_random_df(version, version + 1), version, delete=lit(True))
        assert table.read().count() == 5_000 - version
    assert [path.name for path in tmp_path.glob("layer_0/batch=*")] == ["batch=0"]
    assert sorted(collect_multiset(table.matching(make_random_df(0, 9), 8), "key")) == [
        (0,),
        (8,),
    ]

    table.upsert(make_random_df(5_000, 15_000), 8)
    assert spark.read.parquet(str(tmp_path / "layer_0/batch=8")).count() == 15_000 - 7
    assert table.read().count() == 15_000 - 7


def test_compaction_deletes_only_versions_written_by_current_run(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), ["key"]).replace(
        make_df(spark, [(1, 0)], ROW_SCHEMA), 0
    )
    reopened_table = KeyedTable(spark, str(tmp_path), ["key"])
    for version in (1, 2, 3):
        reopened_table.replace(make_df(spark, [(1, version)], ROW_SCHEMA), version)
    retained_batches = sorted(path.name for path in tmp_path.glob("layer_0/batch=*"))
    assert retained_batches == ["batch=0", "batch=2", "batch=3"]


def test_deleting_superseded_directories_bounds_storage_across_runs(spark, tmp_path):
    directory_counts = []
    for version in range(40):
        table = KeyedTable(spark, str(tmp_path), ["key"], compact_every=4)
        table.upsert(make_df(spark, [(version % 3, version)], ROW_SCHEMA), version)
        for path in table.superseded():
            shutil.rmtree(path)
        directory_counts.append(len(list(tmp_path.glob("*/batch=*"))))
    assert max(directory_counts[20:]) <= max(directory_counts[:20]) <= 7
    assert sorted(collect_multiset(table.read())) == [(0, 39), (1, 37), (2, 38)]
    assert sorted(collect_multiset(table.before(39))) == [(0, 36), (1, 37), (2, 38)]


def test_lookup_with_late_key_skips_intermediate_time_ranges(spark, tmp_path, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", "1000")
    table = KeyedTable(spark, str(tmp_path), ["key"], time_grain=10)
    table.upsert(make_df(spark, [(key, 0) for key in range(1_000)], ROW_SCHEMA), 0)
    matched_df = table.matching(
        make_df(spark, [(3, 0), (985, 0), (992, 0)], ROW_SCHEMA), 1
    )
    assert "Or(And(GreaterThanOrEqual(key,3),LessThanOrEqual(key,3)),And(Gr" in plan_of(
        matched_df
    )
    assert sorted(collect_multiset(matched_df, "key")) == [(3,), (985,), (992,)]


def test_merge_aggregates_new_and_existing_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    agg_exprs = [F.sum("value").alias("value")]
    table.merge(make_df(spark, [(1, 1), (1, 2), (2, 5)], ROW_SCHEMA), 0, agg_exprs)
    changed_df = table.merge(
        make_df(spark, [(1, 10), (3, 7)], ROW_SCHEMA), 1, agg_exprs
    )
    assert sorted(collect_multiset(changed_df)) == [(1, 13), (3, 7)]
    assert sorted(collect_multiset(table.read())) == [(1, 13), (2, 5), (3, 7)]


def test_rewrite_writes_only_changed_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(make_df(spark, [(1, None), (2, 2), (3, 3)], ROW_SCHEMA), 0)
    new_df = make_df(spark, [(1, None), (2, None), (4, 4)], ROW_SCHEMA)
    assert sorted(collect_multiset(table.rewrite(table.read(), new_df, 1), "key")) == [
        (2,),
        (3,),
        (4,),
    ]
    assert collect_multiset(table.read()) == collect_multiset(new_df)


def test_reading_unwritten_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nothing has been written"):
        KeyedTable(spark, str(tmp_path), ["key"]).read()
