"""Window closing and late-event handling based on per-record stream time.

Stream time is the maximum event time seen so far. The first record that advances it to a window's
end plus grace period closes the window, and later arrivals are excluded from it. Spark's watermark
advances only between batches, so its results depend on batch sizes; these results do not.

Events must have ``arrival_id`` and ``ts_ms``. They are read more than once, so checkpoint them if
they are expensive to compute. With ``clock_keys``, stream time is tracked separately for each
value of those columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    min_by,
    posexplode,
    raise_error,
    size,
    struct,
    when,
)

from windrow.functions.times import SECOND_MS
from windrow.functions.windows import Windows
from windrow.operators.ordered import MIN_ORDER_VALUE, Max, Sum, with_scans
from windrow.operators.records import union_all
from windrow.operators.windows import assign_windows
from windrow.sizing import look_up, compute_table_stats
from windrow.storage import checkpoint


def find_window_closings(
    windowed: DataFrame, windows: Windows, clock_keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per window in ``windowed``, with the record that closes it, if any.

    Columns: ``first_arrival_id``, ``last_arrival_id`` and ``last_ms`` of the window's own events,
    plus ``closing_arrival_id`` and ``closing_ms``. Events are pre-aggregated to a few rows per
    window before the shuffle, so the remaining work scales with the time range, not the event count.
    """
    arrival = struct("arrival_id", "ts_ms")
    aggregated = windowed.groupBy(
        *clock_keys, "window_start", windows.last_closed(col("ts_ms")).alias("closes")
    ).agg(
        F.min("arrival_id").alias("arrival_id"),
        min_by("ts_ms", "arrival_id").alias("ts_ms"),
        F.max("arrival_id").alias("last_arrival_id"),
        F.max("ts_ms").alias("last_ms"),
    )
    # An event is a member of its own window (role 0) and closes all up to ``closes`` (role 1).
    roles = aggregated.select(
        *clock_keys,
        "arrival_id",
        "ts_ms",
        "last_arrival_id",
        "last_ms",
        posexplode(array("window_start", "closes")).alias("role", "window_start"),
    )
    is_member = col("role") == 0
    latest_first = Window.partitionBy(*clock_keys).orderBy(desc("window_start"))
    return (
        roles.withColumn("closer", F.min(when(~is_member, arrival)).over(latest_first))
        .filter(is_member)
        .groupBy(*clock_keys, "window_start")
        .agg(
            F.min("arrival_id").alias("first_arrival_id"),
            F.max("last_arrival_id").alias("last_arrival_id"),
            F.max("last_ms").alias("last_ms"),
            F.min("closer.arrival_id").alias("closing_arrival_id"),
            F.min("closer.ts_ms").alias("closing_ms"),
        )
    )


def _is_closed() -> Column:
    return col("closing_arrival_id").isNotNull()


def _is_on_time(arrival_col: str = "arrival_id") -> Column:
    return ~_is_closed() | (col(arrival_col) < col("closing_arrival_id"))


def _state_to_events(
    state: DataFrame | None, columns: Sequence[str]
) -> DataFrame | None:
    if state is None:
        return None
    events = state.withColumns(
        {"arrival_id": lit(MIN_ORDER_VALUE), "ts_ms": col("last_ms")}
    )
    return events.select(*columns)


def advance_stream_time(
    open_windows: DataFrame | None,
    events: DataFrame,
    windows: Windows,
    clock_keys: Sequence[str] = (),
) -> DataFrame:
    """Return the windows that a batch of ``events`` falls into or closes.

    Each row has ``window_start``, ``last_ms`` and, once closed, ``closing_arrival_id``. Windows
    that remain open belong in the next call's ``open_windows``. They also preserve stream time,
    because the latest event is always in an open window. A null in ``clock_keys`` raises an error,
    as stream time is undefined for that event.
    """
    window_keys = [*clock_keys, "window_start"]
    for key in clock_keys:
        events = events.withColumn(
            key, coalesce(key, raise_error(f"a record has no {key}"))
        )
    windowed = assign_windows(events, windows).select(
        *window_keys, "arrival_id", "ts_ms"
    )
    windowed = union_all(windowed, _state_to_events(open_windows, windowed.columns))
    return (
        find_window_closings(windowed, windows, clock_keys)
        .filter(_is_closed() | (col("last_arrival_id") > MIN_ORDER_VALUE))
        .select(*window_keys, "last_ms", "closing_arrival_id")
    )


def get_on_time_counts(
    open_counts: DataFrame | None,
    events: DataFrame,
    affected_windows: DataFrame,
    windows: Windows,
    keys: Sequence[str] = (),
    clock_keys: Sequence[str] = (),
) -> DataFrame:
    """Return partial counts for ``affected_windows``, the stored ``advance_stream_time`` output.

    Each on-time (event, window) pair yields a row with ``records`` set to 1. The windows' existing
    ``open_counts`` are included as events with an ``arrival_id`` of ``MIN_ORDER_VALUE``.
    """
    window_keys = [*clock_keys, "window_start"]
    counts = assign_windows(events, windows).select(
        *window_keys, *keys, "arrival_id", "ts_ms", lit(1).alias("records")
    )
    closings = affected_windows.select(*window_keys, "closing_arrival_id")
    stats = compute_table_stats(closings, "window_start", windows.hop_ms)
    if open_counts is not None:
        previous_counts = _state_to_events(
            open_counts.filter(stats.covers()), counts.columns
        )
        counts = counts.unionByName(previous_counts)
    return look_up(counts, closings, window_keys, extent=stats).filter(_is_on_time())


def aggregate_changed_counts(
    on_time_counts: DataFrame, keys: Sequence[str] = (), clock_keys: Sequence[str] = ()
) -> DataFrame:
    """Sum the output of ``get_on_time_counts`` and keep the counts that increased or closed.

    Rows have the keys, ``window_start``, ``records``, ``last_ms``, and the flags ``grown`` and
    ``closed``. Rows that remain open belong in the next batch's ``open_counts``.
    """
    return (
        on_time_counts.groupBy(*clock_keys, "window_start", *keys)
        .agg(
            F.sum("records").alias("records"),
            F.max("ts_ms").alias("last_ms"),
            (F.max("arrival_id") > MIN_ORDER_VALUE).alias("grown"),
            bool_or(_is_closed()).alias("closed"),
        )
        .filter("grown OR closed")
    )


def _with_closing_arrival_id(events: DataFrame, windows: Windows) -> DataFrame:
    """Return one row per (event, window) pair, with the window's ``closing_arrival_id``."""
    windowed = assign_windows(events, windows)
    closings = find_window_closings(windowed, windows).select(
        "window_start", "closing_arrival_id"
    )
    return look_up(windowed, checkpoint(closings), ["window_start"])


def compare_on_time_and_total_counts(events: DataFrame, windows: Windows) -> DataFrame:
    """Count on-time events (``in_time``) and all events (``records``) per closed window."""
    return (
        _with_closing_arrival_id(events, windows)
        .filter(_is_closed())
        .groupBy("window_start")
        .agg(count_if(_is_on_time()).alias("in_time"), count("*").alias("records"))
    )


def build_count_updates(events: DataFrame, windows: Windows) -> DataFrame:
    """Return each on-time (event, window) pair with the running count, including that event."""
    on_time = (
        _with_closing_arrival_id(events, windows)
        .filter(_is_on_time())
        .select("arrival_id", "window_start")
    )
    windowed = assign_windows(events, windows)
    return with_scans(
        on_time, ["window_start"], guide=windowed, running_count=Sum(lit(1))
    )


def compute_close_delays(events: DataFrame, windows: Windows) -> DataFrame:
    """Return the closing record and its delay past window end, per window with on-time events."""
    closings = find_window_closings(assign_windows(events, windows), windows)
    return closings.filter(_is_on_time("first_arrival_id")).select(
        "window_start",
        "closing_arrival_id",
        (col("closing_ms") - col("window_start") - windows.size_ms).alias("delay_ms"),
    )


def with_stream_time(events: DataFrame) -> DataFrame:
    """Add ``stream_time_ms``, the maximum event time up to and including each event."""
    return with_scans(events, stream_time_ms=Max(col("ts_ms")))


def _is_window_expired(window_start: Column, lifetime_ms: Column | int) -> Column:
    return window_start + lifetime_ms <= col("stream_time_ms")


def compute_lateness(events: DataFrame, windows: Windows) -> DataFrame:
    """Compute each event's lag behind stream time and how many of its windows had closed."""
    starts = windows.starts(col("ts_ms"))
    return with_stream_time(events).select(
        "arrival_id",
        "ts_ms",
        "stream_time_ms",
        (col("stream_time_ms") - col("ts_ms")).alias("lateness_ms"),
        size(
            F.filter(starts, lambda s: _is_window_expired(s, windows.lifetime_ms))
        ).alias("windows_missed"),
    )


def evaluate_grace_periods(
    events: DataFrame, windows: Windows, grace_periods_s: Sequence[int]
) -> DataFrame:
    """Count missed (event, window) pairs, lost events and incomplete windows per grace period."""
    grace_s = explode(lit(list(grace_periods_s))).alias("grace_s")
    windowed = assign_windows(with_stream_time(events), windows).select("*", grace_s)
    lifetime_ms = windows.size_ms + col("grace_s").cast("long") * SECOND_MS
    is_late = _is_window_expired(col("window_start"), lifetime_ms)
    # An event that is late for its last window is late for all of its windows.
    is_last_window = col("window_start") > col("ts_ms") - windows.hop_ms
    window_counts = windowed.groupBy("grace_s", "window_start").agg(
        count_if(~is_late).alias("counted"),
        count_if(is_late).alias("missed"),
        count_if(is_late & is_last_window).alias("records_lost"),
        bool_or(is_late).cast("long").alias("windows_short"),
    )
    all_grace_periods = events.sparkSession.range(1).select(grace_s)
    metric_columns = ("counted", "missed", "records_lost", "windows_short")
    return (
        window_counts.unionByName(all_grace_periods, allowMissingColumns=True)
        .groupBy("grace_s")
        .agg(*[coalesce(F.sum(name), lit(0)).alias(name) for name in metric_columns])
    )
