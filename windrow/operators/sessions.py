"""Event-time sessions and inactivity gaps per key. Events must have ``msg_key`` and ``ts_ms``.

Events are pre-aggregated into panes whose length equals the session gap. A pane's events always
belong to one session, so each key's window partition has one row per pane regardless of event count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    nullif,
    struct,
)

from windrow.functions.times import floor_to
from windrow.operators.records import drop_null_keys, union_all
from windrow.sizing import look_up
from windrow.storage import checkpoint

# Sentinel greater than any timestamp, in milliseconds.
UNBOUNDED_MS = 2**61


def with_pane(events: DataFrame, length_ms: int) -> DataFrame:
    """Add ``pane``, the event time rounded down to a multiple of ``length_ms``."""
    return events.withColumn("pane", floor_to(col("ts_ms"), length_ms))


def aggregate_pane_spans(events: DataFrame, gap_ms: int) -> DataFrame:
    """Compute ``first_ms``, ``last_ms``, ``records`` and ``first_arrival_id`` per key and pane."""
    return (
        with_pane(drop_null_keys(events), gap_ms)
        .groupBy("msg_key", "pane")
        .agg(
            F.min("ts_ms").alias("first_ms"),
            F.max("ts_ms").alias("last_ms"),
            count("*").alias("records"),
            F.min("arrival_id").alias("first_arrival_id"),
        )
    )


def with_session_no(spans: DataFrame, gap_ms: int) -> DataFrame:
    """Add ``session_no``, which increments per key after each gap longer than ``gap_ms``."""
    key_window = Window.partitionBy("msg_key").orderBy("first_ms", "last_ms")
    prev_max_end = F.max("last_ms").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn("after_gap", col("first_ms") - prev_max_end > gap_ms)
    return flagged.withColumn(
        "session_no", count_if("after_gap").over(key_window)
    ).drop("after_gap")


def merge_spans(spans: DataFrame, gap_ms: int) -> DataFrame:
    """Merge possibly overlapping spans of panes or existing sessions into sessions."""
    return (
        with_session_no(spans, gap_ms)
        .groupBy("msg_key", "session_no")
        .agg(
            F.min("first_ms").alias("first_ms"),
            F.max("last_ms").alias("last_ms"),
            F.sum("records").alias("records"),
        )
        .drop("session_no")
    )


def update_gaps(gaps: DataFrame | None, spans: DataFrame, gap_ms: int) -> DataFrame:
    """Return the gaps longer than ``gap_ms`` that remain after merging in new ``spans``.

    A gap runs from ``last_seen_ms`` to ``back_ms``. Each key's first gap starts at
    ``-UNBOUNDED_MS`` and its last ends at ``UNBOUNDED_MS``. ``gaps`` only needs to include the
    existing gaps for keys in ``spans`` that end after the earliest span.
    """
    key_window = Window.partitionBy("msg_key")
    span_cols = ["msg_key", "first_ms", "last_ms"]
    sentinels = (
        spans.select("msg_key")
        .distinct()
        .withColumn("ms", explode(lit([-UNBOUNDED_MS, UNBOUNDED_MS])))
    )
    active_spans = sentinels.select("msg_key", "ms", "ms").toDF(*span_cols)
    if gaps is not None:
        prev_gap_end = lag("back_ms", 1, -UNBOUNDED_MS).over(
            key_window.orderBy("back_ms")
        )
        active_spans = active_spans.union(
            gaps.select("msg_key", prev_gap_end, "last_seen_ms")
        )
    sessions = merge_spans(union_all(spans, active_spans, fill_missing=True), gap_ms)
    next_start = lead("first_ms").over(key_window.orderBy("first_ms"))
    updated_gaps = sessions.select("msg_key", "last_ms", next_start).toDF(
        "msg_key", "last_seen_ms", "back_ms"
    )
    return updated_gaps.filter(isnotnull("back_ms"))


def find_inactive_periods(gaps: DataFrame, gap_ms: int) -> DataFrame:
    """Return the gaps longer than ``gap_ms`` that follow each key's first event.

    ``back_ms`` is null for a key that is still inactive; its gap is measured up to the latest
    event across all keys.
    """
    latest_event_ms = (
        gaps.filter(col("back_ms") == UNBOUNDED_MS).agg(F.max("last_seen_ms")).scalar()
    )
    return (
        gaps.filter(col("last_seen_ms") > -UNBOUNDED_MS)
        .select(
            "msg_key",
            "last_seen_ms",
            nullif("back_ms", lit(UNBOUNDED_MS)).alias("back_ms"),
        )
        .withColumn(
            "silent_ms", coalesce("back_ms", latest_event_ms) - col("last_seen_ms")
        )
        .filter(col("silent_ms") > gap_ms)
    )


def with_preceding_events(
    targets: DataFrame, causes: DataFrame, span_ms: int
) -> DataFrame:
    """Add to each target a summary of same-key causes in the preceding ``span_ms``, inclusive.

    ``precursors`` is their count, and ``last_precursor`` holds the ``arrival_id`` and ``message``
    of the latest. To avoid a range join, each cause increments a running count and decrements it
    after ``span_ms``. The count is partitioned by key and pane, with at most three rows per
    millisecond in each partition.
    """
    ts_ms = col("ts_ms")
    cause_count = col("causes")
    pane = col("pane")
    detail = struct("ts_ms", "arrival_id", "message").alias("detail")
    all_events = causes.select("msg_key", ts_ms, detail).unionByName(
        targets.select("msg_key", ts_ms), allowMissingColumns=True
    )
    per_timestamp = (
        drop_null_keys(all_events)
        .groupBy("msg_key", "ts_ms")
        .agg(
            count("detail").alias("causes"),
            F.max("detail").alias("detail"),
            bool_or(col("detail").isNull()).alias("asked"),
        )
    )

    def build_delta(pane_start, time_ms, delta, is_target=False):
        fields = {
            "pane": pane_start,
            "ts_ms": time_ms,
            "change": delta,
            "asked": lit(is_target),
        }
        return struct(*[value.alias(name) for name, value in fields.items()])

    pane_deltas = array(
        build_delta(pane, ts_ms, cause_count, col("asked")),
        build_delta(pane + span_ms, ts_ms, cause_count),
        build_delta(pane + span_ms, ts_ms + span_ms + 1, -cause_count),
    )
    deltas = with_pane(per_timestamp, span_ms).select(
        "msg_key", "detail", inline(pane_deltas)
    )
    running_window = Window.partitionBy("msg_key", "pane").orderBy("ts_ms")
    precursor_stats = (
        deltas.filter("asked OR change != 0")
        .withColumn("precursors", F.sum("change").over(running_window))
        .withColumn("last_precursor", F.max("detail").over(running_window))
        .filter("asked AND precursors > 0")
        .select("msg_key", "ts_ms", "precursors", "last_precursor")
    )
    enriched = look_up(
        targets, checkpoint(precursor_stats), ["msg_key", "ts_ms"], "left"
    )
    return enriched.fillna(0, ["precursors"])
