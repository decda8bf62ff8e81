"""Jobs that forward records: copying, merging, filtering, routing and partitioning."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from windrow.functions.codecs import byte_length
from windrow.functions.formats import RECORD_LINE_TEMPLATE, TAP_LINE_TEMPLATE
from windrow.functions.times import record_ms, utc_date
from windrow.operators.aggregates import count_by
from windrow.operators.logs import (
    FATAL,
    LEVEL_FIELD,
    UNUSABLE_VERDICTS,
    filter_by_field,
    with_route,
    with_verdict,
)
from windrow.operators.offsets import OUTPUT_PARTITIONS, PARTITION_KEYS, assign_offsets
from windrow.operators.records import map_records, peek, with_report_line
from windrow.sources import schemas
from windrow.sources.batches import BATCH_COLUMN, BatchFolder
from windrow.sources.keyed_table import KeyedTable
from windrow.streaming.job import Reporter, StreamJob


@dataclass
class Copy(StreamJob):
    """Appends every record to the output topic."""

    name: str = "copy"

    def process(self, batch, batch_id):
        self.publish(batch, batch_id)

    def result(self):
        return self.topic.read().drop(BATCH_COLUMN)


@dataclass
class ReportSink(StreamJob):
    """Writes one ``key: value`` line per record and invokes an optional ``action`` callback.

    The callback receives each batch's lines as a DataFrame. A failure may cause a batch to replay.
    """

    name: str = "report"
    action: Callable[[DataFrame], None] | None = None

    @cached_property
    def report(self) -> BatchFolder:
        return self.side_output("report")

    def transform(self, records):
        return with_report_line(records, RECORD_LINE_TEMPLATE).select(
            "topic", "arrival_id", "report_line"
        )

    def process(self, batch, batch_id):
        lines = self.report.append(batch, batch_id)
        if self.action:
            self.action(lines)

    def result(self):
        return self.report.read().drop(BATCH_COLUMN)


@dataclass
class TopicMerger(Copy, Reporter):
    """Appends the records of all inputs to the output topic and reports each as ``key: value``."""

    name: str = "merge"

    def process(self, batch, batch_id):
        self.report_on(self.publish(batch, batch_id), batch_id, RECORD_LINE_TEMPLATE)

    def result(self):
        return with_report_line(super().result(), RECORD_LINE_TEMPLATE)


@dataclass
class FieldFilter(Copy):
    """Publishes records whose payload ``field`` equals the string ``wanted``."""

    name: str = "filter"
    field: str = LEVEL_FIELD
    wanted: str = FATAL

    def transform(self, records):
        return filter_by_field(records, self.field, self.wanted)


@dataclass
class MonitoringTap(Reporter):
    """Forwards records unchanged, reports each one, and aggregates metrics per input partition."""

    name: str = "tap"

    @cached_property
    def totals(self) -> KeyedTable:
        return self.store("totals", PARTITION_KEYS)

    def transform(self, records):
        return peek(records, self.name)

    def process(self, batch, batch_id):
        published = self.publish(batch, batch_id)
        self.report_on(published, batch_id, TAP_LINE_TEMPLATE)
        metrics = {
            "records": (F.sum, lit(1)),
            "null_keys": (F.sum, col("msg_key").isNull().cast("int")),
            "null_values": (F.sum, col("msg_value").isNull().cast("int")),
            "value_bytes": (F.sum, byte_length(col("msg_value"))),
            "first_ms": (F.min, record_ms()),
            "last_ms": (F.max, record_ms()),
            "last_offset": (F.max, col("msg_offset")),
        }
        metrics_df = published.withColumns(
            {name: expr for name, (_, expr) in metrics.items()}
        )
        agg_exprs = [
            agg_func(name).alias(name) for name, (agg_func, _) in metrics.items()
        ]
        self.totals.merge(metrics_df, batch_id, agg_exprs)

    def result(self):
        return self.totals.read()


@dataclass
class RecordValidator(StreamJob):
    """Validates records, quarantines those without a usable ``field``, and publishes the rest."""

    name: str = "screen"
    field: str = LEVEL_FIELD
    wanted: str = FATAL

    @cached_property
    def quarantine(self) -> BatchFolder:
        return self.side_output("quarantine")

    @cached_property
    def verdicts(self) -> KeyedTable:
        """Running count of ``records`` per ``verdict``."""
        return self.store("verdicts", ["verdict"])

    def transform(self, records):
        return with_verdict(records, self.field, self.wanted)

    def process(self, batch, batch_id):
        is_invalid = col("verdict").isin(*UNUSABLE_VERDICTS)
        accepted, rejected = self.topic.append_except(
            batch, batch_id, is_invalid, self.quarantine
        )
        counts = count_by(self.forward(accepted).unionByName(rejected), "verdict")
        self.verdicts.merge(counts, batch_id, [F.sum("records").alias("records")])

    def result(self):
        return self.topic.read().unionByName(self.quarantine.read()).drop(BATCH_COLUMN)


@dataclass
class LevelRouter(StreamJob):
    """Writes every record unchanged, partitioned by log-level route and UTC date."""

    name: str = "route"

    @cached_property
    def routes(self) -> BatchFolder:
        schema = f"{schemas.RECORD_SCHEMA}, route STRING, ts_date STRING"
        return self.side_output(
            "routes", partition_by=["route", "ts_date"], schema=schema
        )

    def transform(self, records):
        return with_route(records).withColumn("ts_date", utc_date(record_ms()))

    def process(self, batch, batch_id):
        self.routes.append(batch, batch_id)

    def result(self):
        grouped = self.routes.read().groupBy("route", "ts_date")
        value_bytes = F.sum(byte_length(col("msg_value"))).alias("value_bytes")
        return grouped.agg(count("*").alias("records"), value_bytes)


@dataclass
class KeyPartitioner(Copy):
    """Publishes records as bytes, partitioning by key and preserving per-key order."""

    name: str = "partition"
    partitions: int = OUTPUT_PARTITIONS

    @cached_property
    def next_offsets(self) -> KeyedTable:
        return self.store("next_offsets", ["partition_id"])

    def transform(self, records):
        binary_columns = [col(name).cast("binary") for name in ("msg_key", "msg_value")]
        return map_records(records, *binary_columns).withColumn("topic", lit(self.name))

    def process(self, batch, batch_id):
        partitioned = assign_offsets(
            batch, self.partitions, self.next_offsets.before(batch_id)
        )
        grouped = self.publish(partitioned, batch_id).groupBy("partition_id")
        self.next_offsets.upsert(
            grouped.agg((F.max("msg_offset") + 1).alias("next_offset")), batch_id
        )
