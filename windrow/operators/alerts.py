"""Alerts and status histories derived from FATAL records and their window counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    lit,
    min_by,
    posexplode,
    sqrt,
    struct,
    when,
)

from windrow.functions.windows import Windows
from windrow.operators.graphs import find_reachable_nodes
from windrow.operators.ordered import MIN_ORDER_VALUE, Max, Lag, Sum, with_scans
from windrow.storage import checkpoint


def find_alert_episodes(
    counts: DataFrame, windows: Windows, threshold: int = 3
) -> DataFrame:
    """Return one row per key and run of consecutive windows with at least ``threshold`` records."""
    row_number = F.row_number().over(
        Window.partitionBy("msg_key").orderBy("window_start")
    )
    # Gaps and islands: the start minus one hop per row is constant within an episode.
    episode_id = col("window_start") - row_number.cast("long") * windows.hop_ms
    peak_order = struct(-col("records"), "window_start")
    return (
        counts.filter(col("records") >= threshold)
        .withColumn("stretch", episode_id)
        .groupBy("msg_key", "stretch")
        .agg(
            F.min("window_start").alias("episode_start"),
            (F.max("window_start") + windows.size_ms).alias("episode_end"),
            F.count("*").alias("window_count"),
            F.max("records").alias("peak_count"),
            min_by("window_start", peak_order).alias("peak_start"),
        )
        .drop("stretch")
    )


def detect_spikes(
    counts: DataFrame,
    key: str,
    windows: Windows,
    lookback: int = 20,
    z_threshold: int = 3,
    min_count: int = 3,
) -> DataFrame:
    """Return window counts more than ``z_threshold`` standard deviations above the rolling mean.

    The baseline covers the previous ``lookback`` windows, with empty windows counted as 0. Both
    sides of the comparison are squared so that it uses exact integer arithmetic.
    """
    baseline_window = Window.partitionBy(key).orderBy("window_start")
    baseline_window = baseline_window.rangeBetween(
        -lookback * windows.hop_ms, -windows.hop_ms
    )
    count = col("records").cast("decimal(16, 0)")
    total = coalesce(F.sum(count).over(baseline_window), lit(0))
    sum_squares = coalesce(F.sum(count * count).over(baseline_window), lit(0))
    stats = counts.withColumns(
        {"total": total, "spread": sum_squares * lookback - total * total}
    )
    excess = count * lookback - col("total")
    is_spike = (excess > 0) & (excess * excess > col("spread") * z_threshold**2)
    return stats.filter((count >= min_count) & is_spike).select(
        *counts.columns,
        (col("total").cast("double") / lookback).alias("baseline_mean"),
        (sqrt("spread") / lookback).alias("baseline_sd"),
    )


def throttle_alerts(
    events: DataFrame, pause_ms: int, cooldowns: DataFrame | None = None
) -> DataFrame:
    """Return the keyed events that trigger an alert, with a per-key cooldown of ``pause_ms``.

    In arrival order, an event alerts if its timestamp is at least ``pause_ms`` after the key's last
    alert. Output columns are ``msg_key``, ``arrival_id``, ``ts_ms`` and ``muted_before``.
    ``cooldowns`` holds each key's previous ``alert_ms`` and the number of events ``muted`` since.

    Only events that advance their key's maximum timestamp can alert. Each such candidate is linked
    to the one that would alert next, and the alerts are those reachable from the key's first
    candidate. No step collects all candidates of a hot key in one partition.
    """
    df = events.select(
        "msg_key", "arrival_id", "ts_ms", lit(0).cast("long").alias("muted")
    )
    if cooldowns is not None:
        seed_columns = {"arrival_id": lit(MIN_ORDER_VALUE), "ts_ms": col("alert_ms")}
        df = df.unionByName(cooldowns.withColumns(seed_columns).select(*df.columns))
    scanned = with_scans(df, ["msg_key"], seen=Sum(lit(1)), newest_ms=Max(col("ts_ms")))
    candidates = checkpoint(
        scanned.filter("ts_ms = newest_ms")
        .groupBy("msg_key", "ts_ms")
        .agg(
            F.min("arrival_id").alias("arrival_id"),
            F.min(col("seen") - col("muted")).alias("place"),
        )
    )
    alerts = find_reachable_nodes(_link_next_alerts(candidates, pause_ms))
    lagged = with_scans(alerts, ["msg_key"], place_before=Lag(col("place")))
    muted = coalesce(col("place") - col("place_before") - 1, lit(0)).alias(
        "muted_before"
    )
    new_alerts = lagged.filter(col("arrival_id") > MIN_ORDER_VALUE)
    return new_alerts.select("msg_key", "arrival_id", "ts_ms", muted)


def _link_next_alerts(candidates: DataFrame, pause_ms: int) -> DataFrame:
    """Link each candidate ``node`` to the ``next`` candidate that would alert after it.

    A candidate at least one full cooldown after its predecessor always alerts. It starts out
    ``reached`` and needs no incoming link, so only continuously active keys form long chains.
    """
    ts_ms = col("ts_ms")
    is_candidate = col("role") == 1
    # Emit two timeline entries per candidate: the end of its cooldown and its own timestamp.
    timeline = candidates.select(
        "*", posexplode(array(ts_ms + pause_ms, ts_ms)).alias("role", "at")
    )
    scanned = with_scans(
        timeline,
        ["msg_key"],
        ["at", "role"],
        pausing=Sum(when(is_candidate, 1).otherwise(-1)),
        negated_next=Max(when(is_candidate, -ts_ms), backward=True),
    )
    next_ms = F.max(when(~is_candidate & (col("pausing") > 0), -col("negated_next")))
    return scanned.groupBy(*candidates.columns).agg(
        struct("msg_key", "ts_ms").alias("node"),
        when(next_ms.isNotNull(), struct("msg_key", next_ms.alias("ts_ms"))).alias(
            "next"
        ),
        bool_or(is_candidate & (col("pausing") == 1)).alias("reached"),
    )


def build_status_periods(
    events: DataFrame, open_periods: DataFrame | None = None
) -> DataFrame:
    """Collapse each key's consecutive events with equal ``status`` into periods, in arrival order.

    ``to_arrival_id`` is the start of the next period, or null for the key's open period. If
    ``open_periods`` from a previous call are provided, the events extend or close them.
    """
    df = events.select(
        "msg_key",
        "arrival_id",
        "status",
        col("arrival_id").alias("from_arrival_id"),
        col("ts_ms").alias("from_ms"),
        lit(1).alias("records"),
    )
    if open_periods is not None:
        seed_rows = open_periods.withColumn("arrival_id", lit(MIN_ORDER_VALUE))
        df = df.unionByName(seed_rows.select(*df.columns))
    period_starts = with_scans(
        df,
        ["msg_key"],
        status_before=Lag(col("status")),
        remaining=Sum(col("records"), backward=True),
    ).filter(~col("status").eqNullSafe(col("status_before")))
    next_period = Lag(struct("from_arrival_id", "remaining"), backward=True)
    return with_scans(
        checkpoint(period_starts), ["msg_key"], following=next_period
    ).select(
        "msg_key",
        "from_arrival_id",
        "status",
        "from_ms",
        (col("remaining") - coalesce("following.remaining", lit(0))).alias("records"),
        col("following.from_arrival_id").alias("to_arrival_id"),
    )
