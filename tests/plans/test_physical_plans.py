"""Test the physical plan properties that keep common queries efficient on large inputs."""

import pytest

from tests.support import plan_of
from windrow.functions.windows import FATAL_WINDOWS
from windrow.operators.logs import filter_fatal_events, with_string_fields
from windrow.operators.sketches import sample_per_key
from windrow.operators.windows import count_per_window
from windrow.plans import aggregations, fatal_windows, topics, words
from windrow.sources.tables import read_table


@pytest.fixture
def tables(data_root, set_conf) -> str:
    set_conf("spark.sql.maxMetadataStringLength", "1000")
    return str(data_root / "sf0.001")


def test_window_counts_prune_columns_and_preaggregate_before_single_shuffle(
    spark, tables
):
    plan = plan_of(aggregations.hopping_count(spark, tables))
    assert "ReadSchema: struct<ts:timestamp,msg_key:string>" in plan
    assert "PushedFilters: [IsNotNull(msg_key)" in plan
    assert plan.count("Exchange") == 1 and "partial_count" in plan


def test_typed_filters_are_pushed_down_to_scan(spark, tables):
    assert "EqualTo(event_type,error)" in plan_of(
        fatal_windows.table_window_counts(spark, tables)
    )


def test_payloads_are_parsed_once_after_substring_prefilter(spark, tables):
    events_df = filter_fatal_events(
        read_table(spark, tables, "log_records"), "service STRING, n BIGINT"
    )
    plan = plan_of(
        count_per_window(events_df.filter("n > 0"), FATAL_WINDOWS, "service")
    )
    assert plan.count("from_json(") == 1 and plan.count("parseJson(") == 1
    assert 'StringContains(msg_value,"FATAL")' in plan


@pytest.mark.parametrize(
    "query", [words.flat_map_words, topics.decode_records, topics.union_topics]
)
def test_narrow_transformations_do_not_shuffle(spark, tables, query):
    assert "Exchange" not in plan_of(query(spark, tables))


def test_sampling_applies_group_limit_before_shuffle(spark, tables):
    logs_df = with_string_fields(read_table(spark, tables, "log_records"), "log_event")
    pre_shuffle_plan = plan_of(sample_per_key(logs_df, "log_event", 100)).split(
        "Exchange"
    )[1]
    assert "WindowGroupLimit" in pre_shuffle_plan
