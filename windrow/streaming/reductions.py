"""Jobs that reduce values in arrival order: concatenation and user-defined folds."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit

from windrow.functions.formats import WHOLE_STREAM_KEY
from windrow.functions.payloads import as_amount
from windrow.functions.times import floor_div
from windrow.functions.windows import BUNDLE_WINDOWS, Windows
from windrow.operators.aggregates import latest_per_key
from windrow.operators.concat import CHUNK_LENGTH, concat_in_chunks, concat_ordered
from windrow.operators.fold import FoldFunction, fold_in_order
from windrow.operators.logs import filter_by_field, with_fields
from windrow.operators.records import drop_null_keys, rekey, with_epoch_ms, drop_nulls
from windrow.operators.windows import assign_windows
from windrow.sizing import look_up
from windrow.sources.batches import BATCH_COLUMN, BatchFolder
from windrow.sources.keyed_table import KeyedTable
from windrow.storage import checkpoint
from windrow.streaming.job import Reporter, StreamJob, cached


@dataclass
class RunningConcat(Reporter):
    """Concatenates all payloads into one running string and writes FATAL records to a side output.

    Publishing the full string after each record would take quadratic space. Each batch publishes
    only new or extended chunks, indexed by ``piece_no``, and keeps only the last chunk as state.
    """

    name: str = "concat"
    piece_length: int = CHUNK_LENGTH

    @cached_property
    def fatal_records(self) -> BatchFolder:
        return self.side_output("fatal_records")

    @cached_property
    def last_piece(self) -> KeyedTable:
        return self.store("last_piece", ["msg_key"])

    def process(self, batch, batch_id):
        self.fatal_records.append(filter_by_field(batch), batch_id)
        chunks = concat_in_chunks(
            rekey(batch.filter("msg_value != ''"), lit(WHOLE_STREAM_KEY)),
            last_pieces=self.last_piece.before(batch_id),
            piece_length=self.piece_length,
        )
        updates = chunks.withColumnRenamed("piece", "msg_value")
        published = self.publish(updates, batch_id, place=col("piece_no"))
        self.report_on(published, batch_id)
        last_chunk = (
            published.select(*updates.columns).orderBy(desc("piece_no")).limit(1)
        )
        self.last_piece.replace(last_chunk.toDF(*chunks.columns), batch_id)

    def result(self):
        # Only a batch's last chunk is republished, so deduplication need not shuffle the text.
        updates = self.topic.read()
        versions = updates.groupBy("piece_no").agg(
            count("*").alias("versions"), F.max(BATCH_COLUMN).alias("newest")
        )
        joined = look_up(
            updates, checkpoint(versions.filter("versions > 1")), ["piece_no"], "left"
        )
        latest = joined.filter(col(BATCH_COLUMN) == coalesce("newest", BATCH_COLUMN))
        return latest.select("msg_key", "piece_no", col("msg_value").alias("piece"))


@dataclass
class WindowedConcat(StreamJob):
    """Concatenates values per key and window, storing each string as chunks in ``texts``."""

    name: str = "windowed_concat"
    windows: Windows = BUNDLE_WINDOWS
    piece_length: int = CHUNK_LENGTH

    text_key = ("window_start", "msg_key")

    @cached_property
    def texts(self) -> KeyedTable:
        return self.store(
            "texts", [*self.text_key, "piece_no"], time_grain=self.windows.hop_ms
        )

    def transform(self, records):
        valid_records = drop_nulls(records, "msg_key", "msg_value")
        windowed = assign_windows(with_epoch_ms(valid_records), self.windows)
        return windowed.select(*self.text_key, "arrival_id", "msg_value")

    def process(self, batch, batch_id):
        stored = self.texts.matching(batch, batch_id, self.text_key)
        last_chunks = (
            None
            if stored is None
            else latest_per_key(stored, self.text_key, "piece_no")
        )
        self.texts.upsert(
            concat_in_chunks(batch, self.text_key, last_chunks, self.piece_length),
            batch_id,
        )

    def result(self):
        """Return one row per key and window. Use ``texts`` for strings too long for one row."""
        grouped = self.texts.read().groupBy("msg_key", "window_start")
        text = concat_ordered(col("piece"), col("piece_no"))
        return grouped.agg(F.sum("records").alias("records"), text.alias("joined_text"))


def durations(records: DataFrame) -> DataFrame:
    """Add a ``value`` column with the payload's ``duration_ms``, or null if it is invalid."""
    parsed = with_fields(records, "duration_ms BIGINT")
    return parsed.withColumn("value", as_amount(col("duration_ms")))


def smooth(state: Column, value: Column) -> Column:
    """Apply integer exponential smoothing, giving the new value a weight of 1/8."""
    return floor_div(7 * state + value, 8)


@dataclass
class Fold(StreamJob):
    """Folds each key's values with ``rule``, per window if ``windows`` is set.

    ``values`` adds the ``value`` column; records with a null value are skipped. By default, the job
    computes a smoothed duration per key. See ``operators.fold`` for constraints on ``rule``.
    """

    name: str = "fold"
    values: Callable[[DataFrame], DataFrame] = durations
    rule: FoldFunction = smooth
    initial: Column | None = None
    additive: bool = False
    combine: FoldFunction | None = None
    windows: Windows | None = None

    @cached_property
    def states(self) -> KeyedTable:
        return self.store(
            "states", ["window_start", "msg_key"] if self.windows else ["msg_key"]
        )

    def transform(self, records):
        df = self.values(drop_null_keys(records)).filter(col("value").isNotNull())
        if self.windows:
            df = assign_windows(with_epoch_ms(df), self.windows)
        return df.select(*self.states.keys, "arrival_id", "value")

    def process(self, batch, batch_id):
        initial = lit(0).cast("long") if self.initial is None else self.initial
        with cached(batch):
            stored = self.states.matching(batch, batch_id)
            hints = {"additive": self.additive, "combine": self.combine}
            states = fold_in_order(
                batch, self.states.keys, self.rule, initial, stored, **hints
            )
            self.states.upsert(states, batch_id)

    def result(self):
        return self.states.read()
