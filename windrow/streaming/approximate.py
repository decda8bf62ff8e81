"""Approximate jobs that trade accuracy, within documented limits, for bounded state size."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
    unix_millis,
    window,
)

from windrow.functions.formats import WHOLE_STREAM_KEY, count_json, window_key_json
from windrow.functions.payloads import as_amount
from windrow.functions.times import DAY_MS, HOUR_MS, floor_to, record_ms
from windrow.functions.windows import FATAL_WINDOWS, Windows
from windrow.operators.logs import (
    LEVEL_FIELD,
    filter_fatal_events,
    filter_by_field,
    with_fields,
    with_string_fields,
)
from windrow.operators.records import map_records, union_all
from windrow.operators.sketches import sample_per_key, heavy_words, merge_heavy_hitters
from windrow.operators.windows import assign_windows
from windrow.operators.words import count_words
from windrow.sources.keyed_table import KeyedTable
from windrow.streaming.job import StoredAggregate, StreamJob

_EPOCH_OFFSET_MS = 1_970 * 366 * DAY_MS


@dataclass
class WatermarkedFatalCounts(StreamJob):
    """Publishes final FATAL counts per window, using Spark's native watermark to close windows.

    This is the cheapest variant of ``FinalFatalCounts``: one aggregation and no side outputs. The
    watermark advances only between batches, so some late records are still counted, depending on
    batch sizes. The result is exact if records arrive in event-time order.
    """

    name: str = "watermarked_fatal"
    windows: Windows = FATAL_WINDOWS

    aggregates = True

    @property
    def _shift_ms(self) -> int:
        """Hop-aligned offset that shifts event times past Spark's initial watermark (the epoch)."""
        return (_EPOCH_OFFSET_MS // self.windows.hop_ms + 1) * self.windows.hop_ms

    def transform(self, records):
        size, hop, grace = (
            f"{ms} milliseconds"
            for ms in (self.windows.size_ms, self.windows.hop_ms, self.windows.grace_ms)
        )
        # Filter first so that only FATAL records advance the watermark.
        shifted_ts = timestamp_micros(unix_micros("ts") + self._shift_ms * 1_000).alias(
            "ts"
        )
        events = filter_by_field(records).select(shifted_ts).withWatermark("ts", grace)
        return self._flatten(
            events.groupBy(window("ts", size, hop)).count(), "window", "count"
        )

    def process(self, batch, batch_id):
        key = window_key_json(
            lit(WHOLE_STREAM_KEY), col("window_start"), col("window_end")
        )
        self.publish(map_records(batch, key, count_json(col("fatal_count"))), batch_id)

    def result(self):
        return self.topic.read().select("window_start", "window_end", "fatal_count")

    def open_windows(self) -> DataFrame:
        """Read the windows that have not been published yet from Spark's state store."""
        state = self.spark.read.format("statestore").load(self.checkpoint_path)
        return self._flatten(state, "key.window", "value.count")

    def _flatten(self, counts: DataFrame, window_col: str, count_col: str) -> DataFrame:
        return counts.select(
            (unix_millis(f"{window_col}.start") - self._shift_ms).alias("window_start"),
            (unix_millis(f"{window_col}.end") - self._shift_ms).alias("window_end"),
            col(count_col).alias("fatal_count"),
        )


@dataclass
class ApproxFatalDistinctCounts(StoredAggregate):
    """Estimates the number of distinct trace IDs and keys among each window's FATAL records.

    Each estimate comes from a HyperLogLog sketch of at most ``2 ** precision`` registers.
    """

    name: str = "fatal_reach"
    windows: Windows = FATAL_WINDOWS
    precision: int = 13

    store_name = "reach"
    store_keys = ("window_start",)

    def transform(self, records):
        def estimate_distinct(col_name: str) -> Column:
            # The sketch ignores empty strings, which are valid values here, so add a prefix.
            prefixed = concat(lit("="), col(col_name))
            return hll_sketch_estimate(hll_sketch_agg(prefixed, self.precision))

        events = assign_windows(
            filter_fatal_events(records, "trace_id STRING"), self.windows
        )
        return events.groupBy("window_start").agg(
            count("*").alias("fatal_count"),
            estimate_distinct("trace_id").alias("distinct_traces"),
            estimate_distinct("msg_key").alias("distinct_keys"),
        )


@dataclass
class DurationQuantiles(StoredAggregate):
    """Estimates percentiles of ``duration_ms`` per service and hour.

    Each estimate is an observed duration with a relative rank error of at most ``1 / accuracy``.
    """

    name: str = "duration_quantiles"
    percentiles: tuple[int, ...] = (50, 95, 99)
    accuracy: int = 2_000

    store_name = "quantiles"
    store_keys = ("service", "hour_start")

    def transform(self, records):
        durations = with_fields(records, "service STRING, duration_ms BIGINT").select(
            "service",
            floor_to(record_ms(), HOUR_MS).alias("hour_start"),
            as_amount(col("duration_ms")).alias("duration_ms"),
        )
        quantiles = [percentile / 100 for percentile in self.percentiles]
        estimates = percentile_approx("duration_ms", quantiles, self.accuracy)
        return (
            durations.dropna()
            .groupBy(*self.store_keys)
            .agg(
                count("*").alias("records"),
                F.max("duration_ms").alias("max_ms"),
                *[
                    estimates[i].alias(f"p{p}_ms")
                    for i, p in enumerate(self.percentiles)
                ],
            )
        )


@dataclass
class HeavyHitterWords(StreamJob):
    """Finds words whose relative frequency reaches ``min_share``, using ``capacity`` counters."""

    name: str = "heavy_words"
    min_share: float = 0.001
    capacity: int = 4_096

    @cached_property
    def summary(self) -> KeyedTable:
        return self.store("summary", ["word"])

    def transform(self, records):
        return records.select("msg_value")

    def process(self, batch, batch_id):
        merged = merge_heavy_hitters(
            self.summary.before(batch_id), count_words(batch), self.capacity
        )
        self.summary.replace(merged, batch_id)

    def result(self):
        return heavy_words(self.summary.read(), self.capacity, self.min_share)


@dataclass
class LevelSample(StreamJob):
    """Maintains a deterministic uniform sample of ``size`` records per log level."""

    name: str = "level_sample"
    size: int = 100
    seed: int = 0

    @cached_property
    def sample(self) -> KeyedTable:
        return self.store("sample", ["arrival_id"])

    def transform(self, records):
        parsed = with_string_fields(records, LEVEL_FIELD).filter(
            col(LEVEL_FIELD).isNotNull()
        )
        return parsed.select("arrival_id", LEVEL_FIELD, "msg_key", "msg_value")

    def process(self, batch, batch_id):
        candidates = union_all(batch, self.sample.before(batch_id))
        self.sample.replace(
            sample_per_key(candidates, LEVEL_FIELD, self.size, self.seed), batch_id
        )

    def result(self):
        return self.sample.read()
