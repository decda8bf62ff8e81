"""Per-key log monitoring jobs: sessions, inactivity, alerts, status and failure precursors."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    struct,
    timestamp_millis,
    to_json,
    when,
)

from windrow.functions.times import HOUR_MS, MINUTE_MS, record_ms
from windrow.operators.alerts import build_status_periods, throttle_alerts
from windrow.operators.logs import (
    FATAL,
    LEVEL_FIELD,
    filter_by_levels,
    filter_fatal_events,
    with_string_fields,
)
from windrow.operators.records import drop_null_keys, map_values, union_all
from windrow.operators.sessions import (
    merge_spans,
    update_gaps,
    aggregate_pane_spans,
    find_inactive_periods,
    with_pane,
    with_preceding_events,
)
from windrow.sizing import look_up
from windrow.sources.batches import BATCH_COLUMN, BatchFolder
from windrow.sources.keyed_table import KeyedTable
from windrow.storage import checkpoint
from windrow.streaming.job import StreamJob, cached


@dataclass
class Sessions(StreamJob):
    """Groups each key's records into sessions that close after ``gap_ms`` of inactivity.

    Stored sessions are merged with each batch, so a late record can extend one or merge two. They
    are keyed by end time, so a batch can skip sessions that ended too early to be affected.
    """

    name: str = "sessions"
    gap_ms: int = 5 * MINUTE_MS

    @cached_property
    def sessions(self) -> KeyedTable:
        return self.store("sessions", ["last_ms", "msg_key"])

    def transform(self, records):
        return drop_null_keys(records).select("msg_key", "arrival_id", record_ms())

    def process(self, batch, batch_id):
        spans = checkpoint(
            aggregate_pane_spans(batch, self.gap_ms).drop("pane", "first_arrival_id")
        )
        stored = self.sessions.matching(spans, batch_id, ["msg_key"])
        if stored is not None:
            cutoff_ms = spans.agg(F.min("first_ms") - self.gap_ms).first()[0]
            stored = stored.filter(col("last_ms") >= cutoff_ms)
        self.sessions.rewrite(
            stored, merge_spans(union_all(spans, stored), self.gap_ms), batch_id
        )

    def result(self):
        return self.sessions.read().select("msg_key", "first_ms", "last_ms", "records")


@dataclass
class FatalSessions(Sessions):
    """Groups each key's FATAL records into sessions with a five-minute inactivity gap."""

    name: str = "fatal_sessions"

    def transform(self, records):
        return super().transform(filter_fatal_events(records))


@dataclass
class InactiveKeys(StreamJob):
    """Tracks periods when a key was inactive for longer than ``gap_ms`` (one hour by default).

    Ongoing periods are included, and late records can shorten, split or remove a period. Gaps are
    keyed by end time, so a batch reads only those its events could fall into.
    """

    name: str = "silent_keys"
    gap_ms: int = HOUR_MS

    @cached_property
    def gaps(self) -> KeyedTable:
        return self.store("gaps", ["back_ms", "msg_key"])

    def transform(self, records):
        return drop_null_keys(records).select("msg_key", "arrival_id", record_ms())

    def process(self, batch, batch_id):
        spans = checkpoint(aggregate_pane_spans(batch, self.gap_ms))
        stored = self.gaps.matching(spans, batch_id, ["msg_key"])
        if stored is not None:
            stored = stored.filter(
                col("back_ms") > spans.agg(F.min("first_ms")).first()[0]
            )
        self.gaps.rewrite(stored, update_gaps(stored, spans, self.gap_ms), batch_id)

    def result(self):
        return find_inactive_periods(self.gaps.read(), self.gap_ms)


@dataclass
class FatalAlerts(StreamJob):
    """Publishes an alert for a FATAL record, then suppresses that key's alerts for ``pause_ms``."""

    name: str = "fatal_alerts"
    pause_ms: int = 10 * MINUTE_MS

    @cached_property
    def pauses(self) -> KeyedTable:
        """Per-key state: last alert time (``alert_ms``) and count suppressed since (``muted``)."""
        return self.store("pauses", ["msg_key"])

    def transform(self, records):
        return filter_fatal_events(drop_null_keys(records)).select(
            "msg_key", "arrival_id", "ts_ms"
        )

    def process(self, batch, batch_id):
        with cached(batch):
            throttle_state = self.pauses.matching(batch, batch_id)
            alerts = throttle_alerts(batch, self.pause_ms, throttle_state)
            payload = to_json(struct("ts_ms", "muted_before"))
            timestamped = alerts.withColumn("ts", timestamp_millis("ts_ms"))
            published = self.publish(map_values(timestamped, payload), batch_id)
            self.pauses.upsert(
                _update_throttle_state(batch, published, throttle_state), batch_id
            )

    def result(self):
        return self.topic.read().select(
            "arrival_id", "msg_key", "ts_ms", "muted_before"
        )


def _update_throttle_state(
    events: DataFrame, alerts: DataFrame, state: DataFrame | None
) -> DataFrame:
    agg_exprs = F.max("ts_ms").alias("alert_ms"), F.max("arrival_id").alias("alert_id")
    last_alerts = checkpoint(alerts.groupBy("msg_key").agg(*agg_exprs))
    is_after_alert = col("alert_id").isNull() | (col("arrival_id") > col("alert_id"))
    updates = look_up(events, last_alerts, ["msg_key"], "left").select(
        "msg_key", "alert_ms", is_after_alert.cast("long").alias("muted")
    )
    retained_state = (
        None if state is None else state.join(last_alerts, "msg_key", "left_anti")
    )
    return (
        union_all(updates, retained_state)
        .groupBy("msg_key")
        .agg(F.max("alert_ms").alias("alert_ms"), F.sum("muted").alias("muted"))
    )


@dataclass
class StatusHistory(StreamJob):
    """Tracks status periods per key: a FATAL record sets ``down``, an INFO record sets ``up``."""

    name: str = "status_history"

    @cached_property
    def changes(self) -> BatchFolder:
        """Changelog of the periods that each batch opened, extended or closed."""
        return self.side_output("periods")

    @cached_property
    def current(self) -> KeyedTable:
        """The open period for each key, which is the only history a batch needs."""
        return self.store("current", ["msg_key"])

    def transform(self, records):
        status = when(col(LEVEL_FIELD) == FATAL, "down").otherwise("up").alias("status")
        events = filter_by_levels(drop_null_keys(records), FATAL, "INFO")
        return events.select("msg_key", "arrival_id", "ts_ms", status)

    def process(self, batch, batch_id):
        with cached(batch):
            periods = build_status_periods(
                batch, self.current.matching(batch, batch_id)
            )
            changed_periods = self.changes.append(periods, batch_id)
        self.current.upsert(changed_periods.filter("to_arrival_id IS NULL"), batch_id)

    def result(self):
        # Pin both reads to the store's version so they stay consistent while a batch is written.
        version = self.current.next_version()
        committed = self.changes.read().filter(col(BATCH_COLUMN) < version)
        closed_periods = committed.filter("to_arrival_id IS NOT NULL").drop(
            BATCH_COLUMN
        )
        return union_all(closed_periods, self.current.before(version))


@dataclass
class ErrorsBeforeFatal(StreamJob):
    """Enriches each FATAL record with its key's errors from the preceding ``span_ms``.

    ERROR and FATAL records are stored by pane. Each batch enriches its own FATAL records and
    recomputes stored ones that its errors may precede, so arrival order does not matter.
    """

    name: str = "fatal_precursors"
    span_ms: int = 3 * MINUTE_MS

    @cached_property
    def errors(self) -> KeyedTable:
        return self.store("errors", ["pane", "arrival_id"], time_grain=self.span_ms)

    @cached_property
    def fatals(self) -> KeyedTable:
        return self.store("fatals", ["pane", "arrival_id"], time_grain=self.span_ms)

    def transform(self, records):
        failures = filter_by_levels(records, FATAL, "ERROR", fields="message STRING")
        events = with_pane(failures, self.span_ms)
        is_fatal = (col(LEVEL_FIELD) == FATAL).alias("is_fatal")
        return events.select(
            "pane", "arrival_id", "msg_key", "ts_ms", "message", is_fatal
        )

    def process(self, batch, batch_id):
        with cached(batch):
            errors = drop_null_keys(batch).filter("NOT is_fatal").drop("is_fatal")
            errors = self.errors.upsert(errors, batch_id)
            fatals = batch.filter("is_fatal").drop("is_fatal", "message")
            affected_fatals = self._stored_near(
                self.fatals, errors, self.span_ms, batch_id
            )
            if affected_fatals is not None:
                fatals = checkpoint(
                    fatals.unionByName(affected_fatals.select(*fatals.columns))
                )
            stored_errors = self._stored_near(
                self.errors, fatals, -self.span_ms, batch_id
            )
            enriched = with_preceding_events(
                fatals, union_all(errors, stored_errors), self.span_ms
            )
            self.fatals.upsert(enriched, batch_id)

    @staticmethod
    def _stored_near(
        table: KeyedTable, events: DataFrame, shift_ms: int, batch_id: int
    ) -> DataFrame | None:
        """Return stored rows for each event's key, in its pane or the pane ``shift_ms`` away."""
        pane = explode(array("pane", col("pane") + shift_ms)).alias("pane")
        return table.matching(
            events.select(pane, "msg_key"), batch_id, ["pane", "msg_key"]
        )

    def result(self):
        return self.fatals.read().select(
            "arrival_id",
            "msg_key",
            "precursors",
            col("last_precursor.arrival_id").alias("last_error_id"),
            col("last_precursor.message").alias("last_error_message"),
        )


@dataclass
class FailedRequests(StreamJob):
    """Publishes all records of each request (``trace_id``) that contains a FATAL record.

    A request can fail at any time, so its records are buffered in a state store until it does.
    Buffered records are published in the same batch as the failure and keep their ``arrival_id``.
    """

    name: str = "failed_requests"

    @cached_property
    def failures(self) -> KeyedTable:
        """The ``first_fatal_id`` of each failed request."""
        return self.store("failures", ["trace_id"])

    @cached_property
    def waiting(self) -> KeyedTable:
        return self.store("waiting", ["trace_id", "arrival_id"])

    def transform(self, records):
        parsed = with_string_fields(records, "trace_id", LEVEL_FIELD)
        return parsed.filter(isnotnull("trace_id"))

    def process(self, batch, batch_id):
        events = checkpoint(batch)
        fatals = events.filter(col(LEVEL_FIELD) == FATAL).select(
            "trace_id", "arrival_id"
        )
        min_id = F.min("first_fatal_id").alias("first_fatal_id")
        batch_failures = self.failures.merge(
            fatals.toDF("trace_id", "first_fatal_id"), batch_id, [min_id]
        )

        buffered = self.waiting.matching(batch_failures, batch_id, ["trace_id"])
        failed_traces = checkpoint(self.failures.matching(events, batch_id + 1))
        joined = look_up(events, failed_traces, ["trace_id"], "left")
        if buffered is not None:
            buffered = look_up(
                buffered.drop("first_fatal_id"), failed_traces, ["trace_id"]
            )
        has_failed = isnotnull("first_fatal_id")
        self.publish(
            union_all(joined.filter(has_failed), buffered).drop(LEVEL_FIELD), batch_id
        )
        self.waiting.upsert(
            union_all(joined.filter(~has_failed), buffered), batch_id, has_failed
        )

    def result(self):
        return self.topic.read().select(
            "arrival_id",
            "msg_key",
            "msg_value",
            record_ms(),
            "trace_id",
            "first_fatal_id",
        )
