"""Jobs that publish running counts as they change or apply updates to count tables."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    json_tuple,
    lit,
    max_by,
    struct,
    to_json,
    try_add,
    when,
)

from windrow.functions.formats import window_label
from windrow.functions.times import record_ms
from windrow.operators.aggregates import count_by, count_by_record_key, latest_per_key
from windrow.operators.changelog import decode_updates, is_keyed_count_update
from windrow.operators.logs import LEVEL_FIELD, build_string_schema, with_payload
from windrow.operators.records import drop_null_keys
from windrow.operators.windows import count_rule_matches, with_rule_error
from windrow.operators.words import count_words
from windrow.sources import schemas
from windrow.sources.batches import BatchFolder
from windrow.sources.keyed_table import KeyedTable
from windrow.storage import checkpoint
from windrow.streaming.job import (
    SETUP_BATCH,
    CountPublisher,
    StreamJob,
    get_latest_counts,
)


@dataclass
class WordCount(CountPublisher):
    """Maintains a running count per word, including the empty string, and publishes the changes."""

    name: str = "words"

    output_mode = "update"

    def transform(self, records):
        return count_words(records, keep_empty=True).toDF("msg_key", "msg_value")

    def process(self, batch, batch_id):
        self.publish_counts(batch, batch_id)

    def result(self):
        return get_latest_counts(self.topic.read(), "msg_key").toDF(
            "word", "occurrences", "count_hex"
        )


@dataclass
class RecordKeyCount(CountPublisher):
    """Counts records by message key and publishes the changes."""

    name: str = "keys"

    output_mode = "update"

    def transform(self, records):
        return count_by_record_key(records).toDF("msg_key", "msg_value")

    def process(self, batch, batch_id):
        self.publish_counts(batch, batch_id)

    def result(self):
        return get_latest_counts(self.topic.read(), "msg_key").withColumnRenamed(
            "count", "records"
        )


@dataclass
class FieldCount(CountPublisher):
    """Publishes record counts grouped by the payload's string ``fields``, encoded as a JSON key."""

    name: str = "fields"
    fields: tuple[str, ...] = ("service", LEVEL_FIELD)

    output_mode = "update"

    def transform(self, records):
        parsed = with_payload(
            records.select("msg_value"), build_string_schema(*self.fields)
        )
        # Field names are arbitrary, so use positional aliases until the output key is built.
        aliases = [f"field_{i}" for i in range(len(self.fields))]
        counts = count_by(parsed.select("payload.*").toDF(*aliases), *aliases)
        key = to_json(
            struct(*[col(c).alias(name) for c, name in zip(aliases, self.fields)])
        )
        return counts.select(key, "records").toDF("msg_key", "msg_value")

    def process(self, batch, batch_id):
        self.publish_counts(batch, batch_id)

    def result(self):
        fields = json_tuple("msg_key", *self.fields).alias(*self.fields)
        latest = get_latest_counts(self.topic.read(), "msg_key")
        return latest.select(fields, col("count").alias("records"))


@dataclass(kw_only=True)
class RuleCounts(CountPublisher):
    """Runs one windowed count per stored rule and publishes changes as ``[rule@start/end]``."""

    name: str = "rules"
    rules: DataFrame

    @cached_property
    def counts(self) -> KeyedTable:
        return self.store("count", ["window_start", "window_end", "rule_id"])

    @cached_property
    def unusable_rules(self) -> BatchFolder:
        """Side output of rejected rules and their ``problem``, with one batch per job run."""
        return self.side_output("unusable_rules")

    @cached_property
    def _usable_rules(self) -> DataFrame:
        validated = with_rule_error(self.rules)
        next_batch_id = len(self.unusable_rules.batch_ids())
        self.unusable_rules.append(
            validated.filter("problem IS NOT NULL"), next_batch_id
        )
        return checkpoint(validated.filter("problem IS NULL"))

    def transform(self, records):
        return records.select("ts", "msg_value")

    def process(self, batch, batch_id):
        matches = count_rule_matches(batch, self._usable_rules)
        totals = self.counts.merge(
            matches, batch_id, [F.sum("matches").alias("matches")]
        )
        label = window_label(col("rule_id"), col("window_start"), col("window_end"))
        self.publish_counts(
            totals.select(label, "matches").toDF("msg_key", "msg_value"), batch_id
        )

    def result(self):
        return self.counts.read().select(
            "rule_id", "window_start", "window_end", "matches"
        )


@dataclass
class CompactChangelog(StreamJob):
    """Applies changelog upserts and deletes to a table holding the current count per key.

    Updates are last-write-wins by arrival order, so replaying them is idempotent.
    """

    name: str = "compact"

    input_schema = schemas.BINARY_VALUE_RECORD_SCHEMA

    @cached_property
    def counts(self) -> KeyedTable:
        return self.store("count", ["msg_key"], remember_deletes=True)

    @cached_property
    def undecodable(self) -> BatchFolder:
        """Side output of records with a null key or a value that cannot be decoded as a count."""
        return self.side_output("undecodable")

    def process(self, batch, batch_id):
        self.undecodable.append(batch.filter(~is_keyed_count_update()), batch_id)
        updates = decode_updates(drop_null_keys(batch)).withColumn("ts_ms", record_ms())
        value_cols = ("count_value", "arrival_id", "ts_ms")
        agg_exprs = [max_by(name, "arrival_id").alias(name) for name in value_cols]
        self.counts.merge(
            updates, batch_id, agg_exprs, delete=col("count_value").isNull()
        )

    def result(self):
        return self.counts.read()


@dataclass
class RestoredWordCount(StreamJob):
    """Resumes a previous word count job by restoring its counts and adding those of a stream.

    Restored and added counts are stored separately, so both survive if their sum overflows 64 bits.
    """

    name: str = "restored_words"

    @cached_property
    def counts(self) -> KeyedTable:
        return self.store("count", ["word"])

    @cached_property
    def undecodable(self) -> BatchFolder:
        """Side output of changelog records with a null key or a value that is not a valid count."""
        return self.side_output("undecodable")

    def restore(self, changelog: DataFrame) -> Self:
        """Initialize the table from the previous job's changelog. Subsequent calls are no-ops."""
        if SETUP_BATCH not in self.undecodable.batch_ids():
            restored = decode_updates(drop_null_keys(changelog)).select(
                col("msg_key").alias("word"),
                col("count_value").alias("old_count"),
                "arrival_id",
            )
            latest = latest_per_key(restored, ["word"], "arrival_id").dropna()
            added = lit(0).cast("long").alias("added")
            self.counts.replace(latest.select("word", "old_count", added), SETUP_BATCH)
            self.undecodable.append(
                changelog.filter(~is_keyed_count_update()), SETUP_BATCH
            )
        return self

    def transform(self, records):
        return records.select("msg_value")

    def process(self, batch, batch_id):
        batch_counts = count_words(batch, keep_empty=True).select(
            "word",
            lit(None).cast("long").alias("old_count"),
            col("occurrences").alias("added"),
        )
        agg_exprs = [
            F.max("old_count").alias("old_count"),
            F.sum("added").alias("added"),
        ]
        self.counts.merge(batch_counts, batch_id, agg_exprs)

    def result(self):
        old, added = col("old_count"), col("added")
        kind = (
            when(old.isNull(), "inserted")
            .when(added == 0, "unchanged")
            .otherwise("updated")
        )
        new_count = try_add(coalesce(old, lit(0)), added)
        return self.counts.read().withColumns(
            {"new_count": new_count, "change_kind": kind}
        )
