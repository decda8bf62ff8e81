"""Kafka source and sink for topics addressed as ``kafka://host:port[,host:port]/topic``.

A sink address may end in ``?partitions=N`` if the topic has fewer partitions than the
records refer to. Reading and writing require Spark's ``spark-sql-kafka-0-10`` package.
"""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
)

from windrow.functions.codecs import decode_text
from windrow.sources import schemas

SCHEME = "kafka://"
# The connector cannot set a message's timestamp, so the event time is sent in this header.
TIME_HEADER = "ts_us"


def to_raw_records(messages: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the raw record schema. A time header overrides the timestamp."""
    header_value = get(
        F.filter("headers", lambda header: header["key"] == TIME_HEADER), 0
    )["value"]
    header_ts = timestamp_micros(header_value.cast("string").try_cast("long"))
    return messages.select(
        "topic",
        col("partition").cast("long").alias("partition_id"),
        col("offset").alias("msg_offset"),
        coalesce(header_ts, "timestamp").alias("ts"),
        col("timestampType").alias("ts_type"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )


def to_records(messages: DataFrame, schema: str = schemas.RECORD_SCHEMA) -> DataFrame:
    """Convert Kafka source rows to one of the three record schemas.

    Kafka orders records only within a partition, so they have no ``arrival_id`` yet. A job that
    needs one merges the partitions of each batch by timestamp.
    """
    raw = to_raw_records(messages)
    if schema == schemas.RAW_RECORD_SCHEMA:
        return raw
    text_columns = (
        ["msg_key"]
        if schema == schemas.BINARY_VALUE_RECORD_SCHEMA
        else ["msg_key", "msg_value"]
    )
    return raw.withColumns(
        {name: decode_text(col(name)) for name in text_columns}
    ).drop("ts_type")


def to_messages(records: DataFrame, partitions: int | None = None) -> DataFrame:
    """Convert records to Kafka sink rows. One task writes each partition, in arrival order."""
    partition = (
        pmod("partition_id", lit(partitions)) if partitions else col("partition_id")
    )
    encoded_ts = unix_micros("ts").cast("string").cast("binary")
    partitioned = records.withColumn("partition", partition.cast("int")).repartition(
        "partition"
    )
    return partitioned.sortWithinPartitions("arrival_id").select(
        col("msg_key").cast("binary").alias("key"),
        col("msg_value").cast("binary").alias("value"),
        "partition",
        array(struct(lit(TIME_HEADER).alias("key"), encoded_ts.alias("value"))).alias(
            "headers"
        ),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster."""

    servers: str
    topic: str
    partitions: int | None = None

    @classmethod
    def at(cls, address: str) -> "KafkaTopic":
        match = re.fullmatch(
            rf"{SCHEME}([^/]+)/([^?]+)(?:\?partitions=([1-9]\d*))?", address
        )
        if not match:
            raise ValueError(f"expected {SCHEME}host:port/topic, got {address!r}")
        return cls(match[1], match[2], match[3] and int(match[3]))

    def stream(
        self,
        spark: SparkSession,
        schema: str = schemas.RECORD_SCHEMA,
        records_per_batch: int | None = None,
    ) -> DataFrame:
        """Stream the topic from the earliest offsets."""
        reader = spark.readStream.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        )
        if records_per_batch:
            reader = reader.option("maxOffsetsPerTrigger", records_per_batch)
        reader = reader.options(startingOffsets="earliest", includeHeaders=True)
        return to_records(reader.load(subscribe=self.topic), schema)

    def send(self, records: DataFrame) -> None:
        """Send each record's key, value and timestamp to its partition (at-least-once delivery)."""
        writer = to_messages(records, self.partitions).write.format("kafka")
        writer.option("kafka.bootstrap.servers", self.servers).save(topic=self.topic)
