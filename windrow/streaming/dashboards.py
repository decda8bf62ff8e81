"""Windowed aggregates materialized in queryable state stores.

All are native streaming aggregations in update mode. They have no watermark, so late records are
never dropped.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    struct,
    when,
)

from windrow.functions.payloads import as_amount
from windrow.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, floor_to, record_ms
from windrow.functions.windows import FATAL_WINDOWS, SUM_WINDOWS, WORD_WINDOWS, Windows
from windrow.operators.aggregates import count_by, top_per_group
from windrow.operators.logs import (
    FATAL,
    LEVEL_FIELD,
    LEVELS,
    filter_fatal_events,
    with_string_fields,
)
from windrow.operators.lookups import run_range_lookups
from windrow.operators.records import (
    drop_null_keys,
    union_all,
    with_epoch_ms,
    drop_nulls,
)
from windrow.operators.windows import assign_windows, count_per_window
from windrow.operators.words import count_words
from windrow.sources.keyed_table import KeyedTable
from windrow.streaming.job import StoredAggregate, StreamJob, cached

GRAINS = {"minute": MINUTE_MS, "hour": HOUR_MS, "day": DAY_MS}


@dataclass
class FatalDurations(StoredAggregate):
    """Sums the ``duration_ms`` of FATAL records per window into the ``sums`` store."""

    name: str = "fatal_durations"
    windows: Windows = SUM_WINDOWS

    store_name = "sums"
    store_keys = ("window_start",)

    def transform(self, records):
        events = assign_windows(
            filter_fatal_events(records, "duration_ms BIGINT"), self.windows
        )
        duration = as_amount(col("duration_ms"), allow_negative=True)
        return events.groupBy("window_start").agg(
            count("*").alias("fatal_count"),
            count(duration).alias("amounts"),
            coalesce(F.sum(duration), lit(0)).alias("total_ms"),
        )


@dataclass
class HostFatalCounts(StoredAggregate):
    """Maintains FATAL counts per key and window in the ``count`` store and serves lookups on it."""

    name: str = "host_fatal"
    windows: Windows = FATAL_WINDOWS

    store_name = "count"
    store_keys = ("msg_key", "window_start")

    def transform(self, records):
        return count_per_window(
            filter_fatal_events(drop_null_keys(records)), self.windows, "msg_key"
        )

    def look_up(self, lookups: DataFrame) -> DataFrame:
        """Query the stored counts. See ``operators.lookups.run_range_lookups``."""
        return run_range_lookups(self.table.read(), lookups, self.windows)


@dataclass
class ServiceFatalRates(StoredAggregate):
    """Tracks the FATAL rate and the number of distinct failing keys per service and window.

    Each failing key is stored as a separate row, which gives an exact distinct count without
    keeping an unbounded set per window.
    """

    name: str = "service_rates"
    windows: Windows = FATAL_WINDOWS

    store_name = "levels"
    store_keys = ("window_start", "service", "is_failing_key", "failing_key")

    def transform(self, records):
        fields = ("service", LEVEL_FIELD)
        parsed = with_epoch_ms(
            drop_nulls(with_string_fields(records, *fields), *fields)
        )
        level = col(LEVEL_FIELD)
        is_failing = (level == FATAL) & col("msg_key").isNotNull()
        failing_key = when(is_failing, col("msg_key")).otherwise("")
        flagged = parsed.withColumns(
            {"is_failing_key": is_failing, "failing_key": failing_key}
        )
        return (
            assign_windows(flagged, self.windows)
            .groupBy(*self.store_keys)
            .agg(
                count("*").alias("records"),
                count_if(level == "ERROR").alias("error_count"),
                count_if(level == FATAL).alias("fatal_count"),
            )
        )

    def result(self):
        return (
            self.table.read()
            .groupBy("service", "window_start")
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in ("records", "error_count", "fatal_count")
                ],
                count_if("is_failing_key").alias("failing_keys"),
            )
            .withColumn("fatal_rate", col("fatal_count") / col("records"))
        )


@dataclass
class LevelRollup(StreamJob):
    """Counts records per log level by minute, hour and day, with one store per time grain.

    Non-standard levels are grouped as ``OTHER``, and ``ALL`` holds each period's total. A single
    aggregation feeds all three stores, so they are consistent after every batch.
    """

    name: str = "level_rollup"

    output_mode = "update"

    @cached_property
    def tables(self) -> dict[str, KeyedTable]:
        return {
            grain: self.store(grain, ["period_start", "level_group"])
            for grain in GRAINS
        }

    def transform(self, records):
        level = col(LEVEL_FIELD)
        level_group = when(level.isin(*LEVELS), level).otherwise("OTHER")
        periods = [
            struct(
                lit(grain).alias("grain"),
                floor_to(record_ms(), ms).alias("period_start"),
            )
            for grain, ms in GRAINS.items()
        ]
        exploded = (
            with_string_fields(records, LEVEL_FIELD)
            .withColumn("level_group", explode(array(level_group, lit("ALL"))))
            .select(inline(array(*periods)), "level_group")
        )
        return count_by(exploded, *exploded.columns)

    def process(self, batch, batch_id):
        with cached(batch):
            for grain, table in self.tables.items():
                table.upsert(batch.filter(col("grain") == grain), batch_id)

    def result(self):
        counts = union_all(*[table.read() for table in self.tables.values()])
        return counts.select("grain", "period_start", "level_group", "records")


@dataclass
class TopWords(StoredAggregate):
    """Maintains the ``size`` most frequent words per window.

    Counts only increase, so the new top N can be computed from the previous top N and the updates.
    """

    name: str = "top_words"
    windows: Windows = WORD_WINDOWS
    size: int = 5

    store_name = "leaderboard"
    store_keys = ("window_start", "place")

    def transform(self, records):
        return count_words(
            assign_windows(with_epoch_ms(records), self.windows), "window_start"
        )

    def process(self, batch, batch_id):
        with cached(batch):
            candidates = batch
            prev_top = self.table.matching(batch, batch_id, ["window_start"])
            if prev_top is not None:
                grouped = (
                    prev_top.drop("place")
                    .unionByName(batch)
                    .groupBy("window_start", "word")
                )
                candidates = grouped.agg(F.max("occurrences").alias("occurrences"))
            order_by = [desc("occurrences"), asc("word")]
            top_words = top_per_group(candidates, ["window_start"], order_by, self.size)
            self.table.upsert(top_words, batch_id)

    def result(self):
        return self.table.read().select("window_start", "place", "word", "occurrences")
