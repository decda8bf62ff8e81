"""Test the Kafka adapter using files with the connector's schema. No broker is started."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id, unix_micros

from tests import brute_force, samples
from tests.support import Record, collect_multiset, mapping_to_multiset, make_df
from windrow.sources import kafka, schemas
from windrow.streaming.clocked import FinalFatalCounts
from windrow.streaming.counts import WordCount
from windrow.streaming.relays import Copy

KAFKA_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, "
    "timestampType INT, headers ARRAY<STRUCT<key: STRING, value: BINARY>>"
)
LOGS = samples.logs()


def message(record: Record, offset_shift: int = 0) -> tuple:
    key, value = (None if text is None else text.encode() for text in record[-2:])
    offset = record.msg_offset + offset_shift * (record.partition_id == 1)
    return key, value, record.topic, record.partition_id, offset, record.ts_us, 0, None


@pytest.mark.parametrize("offset_shift", [0, 10**12])
def test_partitions_merge_by_timestamp_regardless_of_offsets(
    spark, topic, locations, offset_shift
):
    topic.add_in_parts(
        [message(record, offset_shift) for record in LOGS], 2, KAFKA_SCHEMA
    )
    job = FinalFatalCounts(spark, locations).run(
        kafka.to_records(topic.stream(KAFKA_SCHEMA))
    )

    merged_records = brute_force.merge_by_time(LOGS[:300]) + brute_force.merge_by_time(
        LOGS[300:]
    )
    fatal_records = brute_force.fatal(merged_records)
    counts = Counter(
        start for _, start in brute_force.in_time(fatal_records, job.windows)
    )
    closed_counts = {
        start: n
        for start, n in counts.items()
        if brute_force.is_closed(start, fatal_records, job.windows)
    }
    assert collect_multiset(
        job.result(), "window_start", "fatal_count"
    ) == mapping_to_multiset(closed_counts)


def test_topics_with_identical_offsets_get_unique_ordered_ids(spark, topic, locations):
    records = [
        record._replace(topic=name) for name in ("b", "a") for record in LOGS[:100]
    ]
    topic.add(list(map(message, records)), KAFKA_SCHEMA)
    copied_df = (
        Copy(spark, locations)
        .run(kafka.to_records(topic.stream(KAFKA_SCHEMA)))
        .result()
    )
    assert copied_df.dtypes == make_df(spark, []).dtypes
    rows = sorted(copied_df.collect())
    assert len({row.arrival_id for row in rows}) == len(records)
    assert [row[1:4] for row in rows] == [
        r[1:4] for r in brute_force.merge_by_time(records)
    ]


def test_aggregations_require_no_ordering_and_invalid_utf8_is_replaced(
    spark, topic, locations
):
    topic.add([(None, b"a\xffa", "in", 0, 8, 0, 0, None)], KAFKA_SCHEMA)
    counts_df = (
        WordCount(spark, locations)
        .run(kafka.to_records(topic.stream(KAFKA_SCHEMA)))
        .result()
    )
    assert list(collect_multiset(counts_df, "word", "occurrences")) == [("a", 2)]


def test_to_messages_preserves_partition_order_bytes_and_timestamps(spark):
    records = samples.changelog()
    messages_df = kafka.to_messages(
        make_df(spark, records, schemas.BINARY_VALUE_RECORD_SCHEMA), partitions=2
    )
    rows = messages_df.withColumn("task", spark_partition_id()).collect()
    for partition_id, partition_rows in brute_force.group_by(
        rows, lambda row: row.partition
    ).items():
        expected = [
            record.value
            for record in records
            if record.partition_id % 2 == partition_id
        ]
        assert [row.value for row in partition_rows] == expected
        assert len({row.task for row in partition_rows}) == 1

    kafka_rows = [
        (*row[:2], "out", 0, 0, 0, 0, list(map(tuple, row.headers))) for row in rows
    ]
    received_df = kafka.to_records(
        make_df(spark, kafka_rows, KAFKA_SCHEMA), schemas.BINARY_VALUE_RECORD_SCHEMA
    )
    contents = collect_multiset(received_df, unix_micros("ts"), "msg_key", "msg_value")
    assert contents == Counter(record[-3:] for record in records)


def test_kafka_url_is_validated_and_parsed_into_servers_and_topic():
    assert kafka.KafkaTopic.at("kafka://a:1,b:2/logs") == kafka.KafkaTopic(
        "a:1,b:2", "logs"
    )
    assert kafka.KafkaTopic.at("kafka://a:1/logs?partitions=3").partitions == 3
    for invalid_url in (
        "kafka://a:1",
        "kafka:///logs",
        "a:1/logs",
        "kafka://a:1/logs?partitions=0",
    ):
        with pytest.raises(ValueError):
            kafka.KafkaTopic.at(invalid_url)
