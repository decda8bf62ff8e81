"""Base classes for streaming jobs: locations, outputs, state stores and query lifecycle."""

import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, max_by
from pyspark.sql.streaming import StreamingQuery

from windrow.functions.arrivals import arrival_id, row_position
from windrow.functions.codecs import decode_count, encode_count
from windrow.functions.formats import RESULT_LINE_TEMPLATE, TAP_LINE_TEMPLATE
from windrow.operators.offsets import merge_partitions_by_time, partition_by_key
from windrow.operators.records import map_values, with_report_line
from windrow.sources import schemas
from windrow.sources.batches import BatchFolder
from windrow.sources.kafka import KafkaTopic
from windrow.sources.keyed_table import KeyedTable
from windrow.storage import Folder, checkpoint, new_scratch_path

COMMIT_INTERVAL_S = 10
# Batch ID for initialization writes made before the first micro-batch.
SETUP_BATCH = -1


@dataclass(frozen=True)
class Locations:
    """Output and state locations, which jobs with different names can share.

    ``output`` holds the output topic in ``topic/`` and each job's side outputs under its name.
    ``state`` holds each job's checkpoint and state stores. If ``forward_to`` is set to a
    ``kafka://`` address, records written to the output topic are also sent there.
    """

    output: str
    state: str
    forward_to: str | None = None

    @classmethod
    def under(cls, base_path: str) -> "Locations":
        return cls(f"{base_path}/output", f"{base_path}/state")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Locations":
        """Return new scratch locations in the cluster's shared directory."""
        return cls.under(new_scratch_path(spark))

    @property
    def topic(self) -> str:
        return f"{self.output}/topic"


@dataclass
class StreamJob:
    """Base class for a streaming query and the outputs and state stores it maintains.

    Subclasses declare their settings as fields, apply native streaming operations in ``transform``,
    and write each micro-batch in ``process``. Writes are idempotent by batch ID, so a job can be
    restarted with the same locations after stopping or failing at any point.
    """

    spark: SparkSession
    locations: Locations
    name: str = "job"

    input_schema: ClassVar[str] = schemas.RECORD_SCHEMA
    output_mode: ClassVar[str] = "append"

    @property
    def aggregates(self) -> bool:
        """Whether ``transform`` is a streaming aggregation, and therefore order-independent."""
        return self.output_mode != "append"

    def transform(self, records: DataFrame) -> DataFrame:
        """Transform the stream. Only filters and projections here are pushed down to the scan."""
        return records

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of ``transform``'s output."""
        raise NotImplementedError

    def result(self) -> DataFrame:
        """Read the job's current result from its outputs and state stores."""
        raise NotImplementedError

    def start(
        self, records: DataFrame, interval_s: float | None = COMMIT_INTERVAL_S
    ) -> StreamingQuery:
        """Start the query, committing a batch every ``interval_s``; ``None`` uses availableNow."""
        self._check_state_belongs_to_output()
        stream_df, process_batch = self._steps(records)
        writer = stream_df.writeStream.foreachBatch(process_batch)
        if interval_s is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{interval_s} seconds")
        return writer.start(
            outputMode=self.output_mode, checkpointLocation=self.checkpoint_path
        )

    def run(self, records: DataFrame) -> Self:
        """Process all unread records, then stop."""
        self.start(records, interval_s=None).awaitTermination()
        if not Folder(self.spark, f"{self.checkpoint_path}/commits").children():
            # A source with no files triggers no batch. Run an empty one to set the output schemas.
            stream_df, process_batch = self._steps(records)
            process_batch(self.spark.createDataFrame([], stream_df.schema), SETUP_BATCH)
        return self

    def _steps(
        self, records: DataFrame
    ) -> tuple[DataFrame, Callable[[DataFrame, int], None]]:
        """Return the streaming DataFrame and its ``foreachBatch`` function."""
        needs_ordering = (
            "arrival_id" in self.input_schema and "arrival_id" not in records.columns
        )
        if self.aggregates or not needs_ordering:
            return self.transform(records), self.process

        def order_and_process(batch: DataFrame, batch_id: int) -> None:
            id_col = arrival_id(batch_id, col("merged_no")).alias("arrival_id")
            ordered = checkpoint(
                merge_partitions_by_time(batch).select(id_col, *batch.columns)
            )
            self.process(self.transform(ordered), batch_id)

        return records, order_and_process

    @property
    def checkpoint_path(self) -> str:
        return f"{self.locations.state}/{self.name}/checkpoint"

    @cached_property
    def topic(self) -> BatchFolder:
        """This job's partition directory in the output topic."""
        return BatchFolder(self.spark, f"{self.locations.topic}/job={self.name}")

    def side_output(self, name: str, **options) -> BatchFolder:
        return BatchFolder(
            self.spark, f"{self.locations.output}/{self.name}/{name}", **options
        )

    def store(self, name: str, keys: Sequence[str], **options) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.locations.state}/{self.name}/{name}", keys, **options
        )

    def publish(
        self, records: DataFrame, batch_id: int, place: Column | None = None
    ) -> DataFrame:
        """Append records to the output topic and return them as stored.

        Missing metadata columns get defaults so that any job can read the topic. IDs and offsets
        increase by batch, then by ``place`` (row order if omitted). The topic defaults to the job
        name, the partition is derived from the key, and the timestamp is the current time.
        """
        defaults = {
            "arrival_id": arrival_id(batch_id, col("_place")),
            "topic": lit(self.name),
            "partition_id": partition_by_key(),
            "msg_offset": col("arrival_id"),
            "ts": current_timestamp(),
        }
        input_columns = records.columns
        records = records.withColumn(
            "_place", row_position() if place is None else place
        )
        for name in (name for name in defaults if name not in input_columns):
            records = records.withColumn(name, defaults[name])
        return self.forward(self.topic.append(records.drop("_place"), batch_id))

    def forward(self, published: DataFrame) -> DataFrame:
        """Forward published records to Kafka, if configured, and return them."""
        if self.locations.forward_to:
            KafkaTopic.at(self.locations.forward_to).send(published)
        return published

    def _check_state_belongs_to_output(self) -> None:
        # Without the checkpoint, batch IDs restart at 0 and new batches would look already written.
        if Folder(self.spark, self.checkpoint_path).exists():
            return
        side_outputs = Folder(
            self.spark, f"{self.locations.output}/{self.name}"
        ).children()
        for output in (self.topic, *map(self.side_output, side_outputs)):
            if any(batch_id > SETUP_BATCH for batch_id in output.batch_ids()):
                raise ValueError(
                    f"{output.path} was written with other state than {self.locations.state}"
                )


class Reporter(StreamJob):
    """A job that writes a human-readable report line for each published record."""

    @cached_property
    def report(self) -> BatchFolder:
        """Side output holding each record's ``arrival_id`` and ``report_line``."""
        return self.side_output("report")

    def report_on(
        self, published: DataFrame, batch_id: int, template: str = RESULT_LINE_TEMPLATE
    ) -> None:
        lines = with_report_line(published, template)
        self.report.append(lines.select("arrival_id", "report_line"), batch_id)


class CountPublisher(Reporter):
    """A job that publishes count updates with a string key and an 8-byte value."""

    def publish_counts(self, counts: DataFrame, batch_id: int) -> None:
        """Publish and report rows whose ``msg_value`` is the new count for their ``msg_key``."""
        value = col("msg_value")
        published = self.publish(map_values(counts, encode_count(value)), batch_id)
        self.report_on(
            map_values(published, decode_count(value)), batch_id, TAP_LINE_TEMPLATE
        )


def get_latest_counts(updates: DataFrame, *keys: str) -> DataFrame:
    """Return the latest published count per key, as ``count`` and ``count_hex``."""
    count = max_by(decode_count(col("msg_value")), "arrival_id").alias("count")
    latest = updates.groupBy(*keys).agg(count)
    return latest.withColumn("count_hex", F.hex(encode_count(col("count"))))


class StoredAggregate(StreamJob):
    """A streaming aggregation that upserts changed rows into a queryable state store."""

    output_mode = "update"
    store_name: ClassVar[str]
    store_keys: ClassVar[Sequence[str]]

    @cached_property
    def table(self) -> KeyedTable:
        return self.store(self.store_name, self.store_keys)

    def process(self, batch, batch_id):
        self.table.upsert(batch, batch_id)

    def result(self):
        return self.table.read()


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch for reuse across multiple outputs, and unpersist it on exit."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()


def stop_cleanly(query: StreamingQuery) -> None:
    """Wait for the in-flight batch to finish and commit, then stop the query."""
    initial_progress_time = _last_progress_time(query)
    while query.isActive and query.status["isTriggerActive"]:
        if _last_progress_time(query) != initial_progress_time:
            break
        time.sleep(0.1)
    query.stop()


def _last_progress_time(query: StreamingQuery) -> str | None:
    progress = query.lastProgress
    return None if progress is None else progress.timestamp
