"""Windowed counts driven by per-record stream time, as defined in ``operators.lateness``."""

from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    from_json,
    isnotnull,
    lit,
    sequence,
    struct,
    timestamp_millis,
)

from windrow.functions.codecs import decode_count
from windrow.functions.formats import (
    WHOLE_STREAM_KEY,
    count_json,
    window_key_json,
    window_label,
    window_label_start,
)
from windrow.functions.text import has_words
from windrow.functions.times import DAY_MS, record_ms
from windrow.functions.windows import (
    BUNDLE_WINDOWS,
    FATAL_WINDOWS,
    WORD_WINDOWS,
    Windows,
)
from windrow.operators.lateness import (
    advance_stream_time,
    aggregate_changed_counts,
    get_on_time_counts,
)
from windrow.operators.logs import FATAL, LEVEL_FIELD, filter_fatal_events, with_verdict
from windrow.operators.offsets import PARTITION_KEYS
from windrow.operators.ordered import MIN_ORDER_VALUE, Max, Sum, with_scans
from windrow.operators.records import drop_null_keys, map_records
from windrow.operators.windows import with_window_end
from windrow.operators.words import explode_words
from windrow.sources import schemas
from windrow.sources.batches import BATCH_COLUMN, BatchFolder
from windrow.sources.keyed_table import KeyedTable
from windrow.storage import checkpoint
from windrow.streaming.job import (
    CountPublisher,
    Reporter,
    StreamJob,
    cached,
    get_latest_counts,
)


@dataclass
class StreamTimeWindowCounts(StreamJob):
    """Maintains open-window counts in the ``count`` state store and evicts them on window close.

    A second, small store indexes the open windows, so a batch reads only the counts it affects.
    """

    windows: Windows = FATAL_WINDOWS

    keys: ClassVar[tuple[str, ...]] = ()
    clock_keys: ClassVar[tuple[str, ...]] = ()

    @cached_property
    def open_counts(self) -> KeyedTable:
        return self.store("count", ["window_start", *self.clock_keys, *self.keys])

    @cached_property
    def open_windows(self) -> KeyedTable:
        return self.store("windows", ["window_start", *self.clock_keys])

    def counted(self, batch: DataFrame) -> DataFrame:
        """Map the records that advance stream time to rows to count; by default, one per record."""
        return batch

    def admit(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Advance stream time and return ``get_on_time_counts`` for the affected windows."""
        previous_windows = self.open_windows.before(batch_id)
        updates = advance_stream_time(
            previous_windows, batch, self.windows, self.clock_keys
        )
        affected = self.open_windows.upsert(
            updates, batch_id, isnotnull("closing_arrival_id")
        )
        previous_counts = self.open_counts.before(batch_id)
        return get_on_time_counts(
            previous_counts,
            self.counted(batch),
            affected,
            self.windows,
            self.keys,
            self.clock_keys,
        )

    def advance(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Aggregate a batch and return the changed counts, flagged as ``grown`` or ``closed``."""
        return self.add_up(self.admit(batch, batch_id), batch_id)

    def add_up(self, on_time_counts: DataFrame, batch_id: int) -> DataFrame:
        """Upsert and return the changed counts, each with the ``ts`` of its latest record.

        The result is sorted by ``ts`` so that downstream jobs do not treat any rows as late.
        """
        changes = aggregate_changed_counts(on_time_counts, self.keys, self.clock_keys)
        stored = self.open_counts.upsert(changes, batch_id, delete=col("closed"))
        updates = with_window_end(stored, self.windows).withColumn(
            "ts", timestamp_millis("last_ms")
        )
        if self.keys:
            return updates.orderBy("ts", "window_start", *self.keys)
        # There is only one row per window, so sort in a single partition to avoid a shuffle.
        return updates.coalesce(1).sortWithinPartitions("ts", "window_start")


@dataclass
class FatalCounts(StreamTimeWindowCounts, Reporter):
    """Counts records across all keys whose ``field`` equals ``wanted`` (FATAL level by default)."""

    field: str = LEVEL_FIELD
    wanted: str = FATAL

    @cached_property
    def flagged(self) -> BatchFolder:
        """Side output of matching and invalid records, unmodified, partitioned by ``verdict``."""
        schema = f"{schemas.RECORD_SCHEMA}, verdict STRING"
        return self.side_output("flagged", partition_by=["verdict"], schema=schema)

    def transform(self, records):
        return with_verdict(records, self.field, self.wanted).filter(
            "verdict != 'no_match'"
        )

    def report_and_count(self, batch: DataFrame, batch_id: int) -> DataFrame:
        matches = self.flagged.append(batch, batch_id).filter("verdict = 'match'")
        return self.advance(matches.select("arrival_id", record_ms()), batch_id)


@dataclass
class FinalFatalCounts(FatalCounts):
    """Publishes each window's count of FATAL records once, as JSON, when the window closes.

    Only a later FATAL record closes a window; other records, wall-clock time and the end of the
    input do not.
    """

    name: str = "final_fatal"

    def process(self, batch, batch_id):
        closed = self.report_and_count(batch, batch_id).filter("closed")
        start = col("window_start")
        end = col("window_end")
        count = col("records")
        key = window_key_json(lit(WHOLE_STREAM_KEY), start, end).alias("msg_key")
        results = closed.select(key, count_json(count).alias("msg_value"), "ts")
        self.report_on(self.publish(results, batch_id), batch_id)

    def published(self) -> DataFrame:
        """Return the decoded published windows with arrival ID, timestamp and closing ``batch``."""
        bounds = from_json("msg_key", "window_start BIGINT, window_end BIGINT")
        return self.topic.read().select(
            bounds["window_start"].alias("window_start"),
            bounds["window_end"].alias("window_end"),
            from_json("msg_value", "count BIGINT")["count"].alias("fatal_count"),
            col("msg_key").alias("out_key"),
            col("msg_value").alias("out_value"),
            "arrival_id",
            "ts",
            BATCH_COLUMN,
        )

    def result(self):
        return self.published().drop("arrival_id", "ts", BATCH_COLUMN)


@dataclass
class RunningFatalCounts(FatalCounts, CountPublisher):
    """Publishes FATAL counts per window as they change, keyed as ``[value@start/end]``."""

    name: str = "fatal"
    windows: Windows = FATAL_WINDOWS.kept_for(DAY_MS)

    def process(self, batch, batch_id):
        changed = self.report_and_count(batch, batch_id).filter("grown")
        label = window_label(
            lit(WHOLE_STREAM_KEY), col("window_start"), col("window_end")
        )
        updates = changed.select(
            label.alias("msg_key"), col("records").alias("msg_value"), "ts"
        )
        self.publish_counts(updates, batch_id)

    def result(self):
        return get_latest_counts(self.topic.read(), "msg_key").select(
            window_label_start(col("msg_key")).alias("window_start"),
            col("msg_key").alias("out_key"),
            col("count").alias("fatal_count"),
            "count_hex",
        )


@dataclass
class FinalHostCounts(StreamTimeWindowCounts):
    """Publishes each key's FATAL count per window once. Stream time is tracked per partition.

    Faster partitions therefore never cause a lagging partition's records to be dropped as late.
    """

    name: str = "final_host_fatal"

    keys = ("msg_key",)
    clock_keys = tuple(PARTITION_KEYS)

    def transform(self, records):
        return filter_fatal_events(drop_null_keys(records)).select(
            *PARTITION_KEYS, "msg_key", "arrival_id", "ts_ms"
        )

    def process(self, batch, batch_id):
        with cached(batch):
            closed = self.advance(batch, batch_id).filter("closed")
        host = col("msg_key")
        start = col("window_start")
        count = col("records")
        records = closed.select(
            window_key_json(host, start, col("window_end")).alias("msg_key"),
            count_json(count).alias("msg_value"),
            "ts",
            struct(*PARTITION_KEYS, host, start, count.alias("fatal_count")).alias(
                "window"
            ),
        )
        self.publish(records, batch_id)

    def result(self):
        return self.topic.read().select("window.*")


@dataclass
class WindowedWordCount(StreamTimeWindowCounts, CountPublisher):
    """Publishes word counts per window as they change, keyed by word only.

    Each update has the ``ts`` of the latest line it includes, which is enough to identify a
    tumbling window. The stored topic also includes ``window_start``.
    """

    name: str = "windowed_words"
    windows: Windows = WORD_WINDOWS.kept_for(DAY_MS)

    keys = ("word",)

    def transform(self, records):
        lines = records.filter(has_words(col("msg_value"), keep_empty=True))
        return lines.select("arrival_id", record_ms(), "msg_value")

    def counted(self, batch):
        return explode_words(batch, keep_empty=True)

    def process(self, batch, batch_id):
        changed = self.advance(batch, batch_id).filter("grown")
        updates = map_records(changed, col("word"), col("records"))
        self.publish_counts(
            updates.select("msg_key", "msg_value", "ts", "window_start"), batch_id
        )

    def result(self):
        latest = get_latest_counts(self.topic.read(), "msg_key", "window_start")
        return with_window_end(latest, self.windows).select(
            col("msg_key").alias("word"),
            "window_start",
            "window_end",
            col("count").alias("occurrences"),
            "count_hex",
        )


@dataclass
class PerOccurrenceWordCount(WindowedWordCount):
    """Publishes a windowed word count after every occurrence rather than once per batch."""

    name: str = "every_word_update"

    def process(self, batch, batch_id):
        # Pre-aggregate repeated words within a line; they are exploded again after the scan.
        by_line = self.admit(batch, batch_id).groupBy(
            "word", "window_start", "closing_arrival_id", "arrival_id", "ts_ms"
        )
        count = col("records")
        on_time_counts = checkpoint(by_line.agg(F.sum(count).alias("records")))
        running_totals = with_scans(
            on_time_counts,
            ["word", "window_start"],
            total=Sum(count),
            last_ms=Max(col("ts_ms")),
        )
        running_count = explode(sequence(col("total") - count + 1, "total"))
        updates = (
            running_totals.filter(col("arrival_id") > MIN_ORDER_VALUE)
            .withColumns({"msg_key": col("word"), "ts": timestamp_millis("last_ms")})
            .withColumn("msg_value", running_count)
            .orderBy("arrival_id", "word", "window_start", "msg_value")
        )
        self.publish_counts(
            updates.select("msg_key", "msg_value", "ts", "window_start"), batch_id
        )
        self.add_up(on_time_counts, batch_id)

    def result(self):
        count = decode_count(col("msg_value")).alias("running_count")
        updates = self.topic.read().select("arrival_id", "msg_key", count, record_ms())
        numbered = with_scans(updates, ["msg_key"], update_no=Sum(lit(1)))
        return numbered.join(self.report.read(), "arrival_id").select(
            col("msg_key").alias("out_key"),
            "update_no",
            "running_count",
            "ts_ms",
            "report_line",
        )


@dataclass
class RetainedCounts(StreamTimeWindowCounts):
    """Maintains a table of record counts per key and window with a one-day retention period."""

    name: str = "retained_counts"
    windows: Windows = BUNDLE_WINDOWS.kept_for(DAY_MS)

    keys = ("msg_key",)

    def transform(self, records):
        return drop_null_keys(records).select("msg_key", "arrival_id", record_ms())

    def process(self, batch, batch_id):
        self.advance(batch, batch_id)

    def result(self):
        return self.open_counts.read().select("msg_key", "window_start", "records")
