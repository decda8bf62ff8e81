"""Jobs that deduplicate records resent by producers or repeated in dumps.

Spark's streaming ``dropDuplicates`` keeps an arbitrary row and shuffles all duplicates to one task.
These jobs combine a batch's duplicates map-side and check the result against a persisted index.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_micros

from windrow.functions.times import HOUR_MS, record_ms, utc_date
from windrow.operators.copies import (
    CONTENT_COLUMNS,
    FINGERPRINT_COLUMNS,
    deduplicate_records,
    with_fingerprint,
)
from windrow.operators.offsets import PARTITION_KEYS
from windrow.operators.records import map_records, with_rejection_reason
from windrow.operators.words import explode_words
from windrow.sources import schemas
from windrow.sources.batches import BATCH_COLUMN, BatchFolder
from windrow.sources.keyed_table import KeyedTable
from windrow.streaming.job import CountPublisher, StreamJob, cached


class DeduplicationJob(StreamJob):
    """Base class for jobs that index every record seen by the deduplication key ``identity``.

    The key starts with a microsecond timestamp, so a batch reads only the index hours it covers.
    """

    identity: ClassVar[list[str]] = FINGERPRINT_COLUMNS

    @cached_property
    def seen(self) -> KeyedTable:
        return self.store("seen", self.identity, time_grain=HOUR_MS * 1_000)

    def remember(self, deduped: DataFrame, batch_id: int) -> DataFrame:
        """Index deduplicated records and flag those not seen in earlier batches with ``is_new``."""
        seen = self.seen.matching(deduped, batch_id)
        if seen is None:
            flagged = deduped.withColumn("is_new", lit(True))
        else:
            flagged = deduped.join(
                seen.withColumn("is_new", lit(False)), self.identity, "left"
            )
            flagged = flagged.fillna(True, ["is_new"])
        self.seen.upsert(flagged.filter("is_new").select(*self.identity), batch_id)
        return flagged


@dataclass
class DeduplicateRecords(DeduplicationJob):
    """Deduplicates records by key, value and timestamp, publishing only the first occurrence."""

    name: str = "drop_resends"

    def process(self, batch, batch_id):
        with cached(with_fingerprint(deduplicate_records(batch))) as deduped:
            new_records = self.remember(deduped, batch_id).filter("is_new")
            self.publish(new_records.select(*batch.columns), batch_id)

    def result(self):
        return self.topic.read().drop(BATCH_COLUMN)


@dataclass
class DistinctLineWordCount(DeduplicationJob, CountPublisher):
    """Counts words over the distinct lines of its inputs and, for comparison, over all lines."""

    name: str = "distinct_line_words"

    @cached_property
    def counts(self) -> KeyedTable:
        return self.store("count", ["word"])

    def transform(self, records):
        return records.filter(col("msg_value").isNotNull()).select(
            "arrival_id", *CONTENT_COLUMNS
        )

    def process(self, batch, batch_id):
        with cached(with_fingerprint(deduplicate_records(batch))) as deduped:
            increments = explode_words(self.remember(deduped, batch_id)).select(
                "word",
                col("is_new").cast("long").alias("occurrences"),
                col("copies").alias("raw_occurrences"),
            )
            agg_exprs = [
                F.sum(name).alias(name) for name in ("occurrences", "raw_occurrences")
            ]
            totals = self.counts.merge(increments, batch_id, agg_exprs)
        updates = totals.select("word", "occurrences").toDF("msg_key", "msg_value")
        self.publish_counts(updates, batch_id)

    def result(self):
        return self.counts.read()


@dataclass
class IngestRaw(DeduplicationJob):
    """Ingests a raw binary dump into a table of decoded records, partitioned by topic and date.

    A record is identified by topic, partition and offset. Records with a missing timestamp or
    invalid UTF-8 are quarantined unmodified, with the rejection reason in ``defect``.
    """

    name: str = "ingest"

    input_schema = schemas.RAW_RECORD_SCHEMA
    identity = ["ts_us", *PARTITION_KEYS, "msg_offset"]

    @cached_property
    def records(self) -> BatchFolder:
        schema = (
            "partition_id BIGINT, msg_offset BIGINT, ts TIMESTAMP, ts_type INT, msg_key STRING, "
            "msg_value STRING, topic STRING, ts_date STRING"
        )
        return self.side_output(
            "records", partition_by=["topic", "ts_date"], schema=schema
        )

    @cached_property
    def quarantine(self) -> BatchFolder:
        return self.side_output("quarantine")

    def process(self, batch, batch_id):
        keyed = batch.distinct().withColumn(
            "ts_us", coalesce(unix_micros("ts"), lit(-1))
        )
        with cached(keyed) as deduped:
            new_records = self.remember(deduped, batch_id).filter("is_new")
            validated = with_rejection_reason(new_records.select(*batch.columns))
            self.quarantine.append(validated.filter("defect IS NOT NULL"), batch_id)
            string_cols = [
                col(name).cast("string") for name in ("msg_key", "msg_value")
            ]
            decoded = map_records(
                validated.filter("defect IS NULL").drop("defect"), *string_cols
            )
            self.records.append(
                decoded.withColumn("ts_date", utc_date(record_ms())), batch_id
            )

    def result(self):
        # Empty partition values are read back as null. Topics are never null, so restore them.
        records = self.records.read().fillna("", ["topic"])
        stored = records.select(
            *PARTITION_KEYS,
            "msg_offset",
            lit("stored").alias("outcome"),
            record_ms(),
            "ts_date",
            col("msg_key").alias("key_text"),
            col("msg_value").alias("value_text"),
        )
        outcome = col("defect").alias("outcome")
        quarantined = self.quarantine.read().select(
            *PARTITION_KEYS, "msg_offset", outcome
        )
        return stored.unionByName(quarantined, allowMissingColumns=True)
