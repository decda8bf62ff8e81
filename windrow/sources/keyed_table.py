"""A merge-on-read Parquet table that supports inserts, updates and deletes by primary key.

Plain Parquet has no ``MERGE``. Each version's changed rows are written to a separate directory,
and reads return the latest row per key.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, col, desc, lit, row_number, struct

from windrow.sizing import compute_table_stats
from windrow.sources.batches import BATCH_COLUMN, BatchFolder
from windrow.storage import checkpoint

_TOMBSTONE_COLUMN = "row_deleted"
# Each layer is larger than all newer layers combined, so no table approaches this limit.
_MAX_LAYERS = 48

# A batch folder and the IDs of its batches that belong to a table snapshot.
_Part = tuple[BatchFolder, list[int]]


class KeyedTable:
    """An LSM-style table: a base layer, smaller compacted layers, and recent uncompacted changes.

    Write cost is proportional to the changed rows. Every ``compact_every`` versions, changes are
    compacted with the layers no larger than them, so a large base is rarely rewritten. Writes are
    idempotent per version and ``before`` returns the snapshot preceding a version, so a stream that
    uses batch IDs as versions can safely retry a batch.

    Key columns must not be null. Files are sorted by key, so lookups skip most of a table whose
    first key column is a time; ``time_grain`` is the shortest time range worth skipping.
    With ``remember_deletes``, tombstones stay visible to ``before`` and ``matching``, which prevents
    a stale update from restoring a deleted row.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        remember_deletes: bool = False,
        compact_every: int = 16,
        time_grain: int | None = None,
    ):
        self.path = path
        self.keys = list(keys)
        self._remember_deletes = remember_deletes
        self._compact_every = compact_every
        self._time_grain = time_grain
        self._changes = BatchFolder(spark, f"{path}/changes")
        self._layers = [
            BatchFolder(spark, f"{path}/layer_{n}") for n in range(_MAX_LAYERS)
        ]

    def next_version(self) -> int:
        """Return the highest written version plus one, or 0 if nothing has been written."""
        return max([-1, *self._changes.batch_ids(), *self._layers[0].batch_ids()]) + 1

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        parts = self._parts(self.next_version())
        if not parts:
            raise FileNotFoundError(f"nothing has been written to {self.path} yet")
        return self._resolve(parts, with_deleted=False).drop(_TOMBSTONE_COLUMN)

    def before(self, version: int) -> DataFrame | None:
        """Return the snapshot before ``version``, or ``None`` if nothing had been written."""
        parts = self._parts(version)
        return (
            self._resolve(parts, self._remember_deletes).drop(_TOMBSTONE_COLUMN)
            if parts
            else None
        )

    def matching(
        self, df: DataFrame, version: int, on: Sequence[str] | None = None
    ) -> DataFrame | None:
        """Semi-join ``before(version)`` to ``df`` by the ``on`` columns (default: primary key)."""
        parts = self._parts(version)
        if not parts:
            return None
        on = list(on or self.keys)
        lookup_keys = checkpoint(df.select(*on).distinct())
        stats = compute_table_stats(
            lookup_keys, on[0], self._time_grain if on[0] == self.keys[0] else None
        )
        lookup_keys = broadcast(lookup_keys) if stats.small else lookup_keys

        def filter_by_keys(stored: DataFrame) -> DataFrame:
            return stored.filter(stats.covers()).join(lookup_keys, on, "left_semi")

        return self._resolve(parts, self._remember_deletes, filter_by_keys).drop(
            _TOMBSTONE_COLUMN
        )

    def upsert(
        self, df: DataFrame, version: int, delete: Column | None = None
    ) -> DataFrame:
        """Upsert ``df``, which must have unique keys. Rows matching ``delete`` become tombstones.

        Returns the rows as stored, including tombstones.
        """
        flagged = df.withColumn(
            _TOMBSTONE_COLUMN, lit(False) if delete is None else delete
        )
        stored = self._changes.append(flagged.sortWithinPartitions(*self.keys), version)
        parts = self._parts(version + 1)
        folder, batch_ids = parts[-1]
        if folder is self._changes and len(batch_ids) >= self._compact_every:
            self._compact(parts, version)
        return stored.drop(_TOMBSTONE_COLUMN)

    def merge(
        self,
        df: DataFrame,
        version: int,
        agg_exprs: Sequence[Column],
        delete: Column | None = None,
    ) -> DataFrame:
        """Aggregate the new and stored rows of each key in ``df`` with ``agg_exprs`` and upsert."""
        merged = df.groupBy(*self.keys).agg(*agg_exprs)
        if self._parts(version):
            incoming = checkpoint(merged)
            combined = incoming.unionByName(self.matching(incoming, version))
            merged = combined.groupBy(*self.keys).agg(*agg_exprs)
        return self.upsert(merged, version, delete)

    def rewrite(
        self, old_df: DataFrame | None, new_df: DataFrame, version: int
    ) -> DataFrame:
        """Replace stored rows ``old_df`` with ``new_df``, writing and returning only the diff."""
        if old_df is None:
            return self.upsert(new_df, version)
        values = struct(*[name for name in new_df.columns if name not in self.keys])
        joined = new_df.select(*self.keys, values.alias("new")).join(
            old_df.select(*self.keys, values.alias("old")), self.keys, "full"
        )
        changed = joined.filter(~col("new").eqNullSafe(col("old")))
        changes = changed.select(
            *self.keys, "new.*", col("new").isNull().alias(_TOMBSTONE_COLUMN)
        )
        return self.upsert(changes, version, delete=col(_TOMBSTONE_COLUMN))

    def replace(self, df: DataFrame, version: int) -> None:
        """Overwrite the whole table with ``df``. Intended for tables of bounded size."""
        self._write_layer(0, df.withColumn(_TOMBSTONE_COLUMN, lit(False)), version)

    def superseded(self) -> list[str]:
        """List batch directories no longer needed by readers or a retry of the latest version.

        Each run deletes only those it wrote. Those from earlier runs are left for their owner.
        """
        return [
            folder.batch_path(batch_id)
            for folder, oldest_id in self._oldest_needed(
                self.next_version() - 1
            ).items()
            for batch_id in folder.batch_ids()
            if batch_id < oldest_id
        ]

    def _oldest_needed(self, version: int) -> dict[BatchFolder, int]:
        """Return each folder's oldest batch ID needed by active readers or a ``version`` retry."""
        oldest_ids = {
            folder: batch_ids[0] for folder, batch_ids in self._parts(version)
        }
        return {
            folder: oldest_ids.get(folder, version)
            for folder in (*self._layers, self._changes)
        }

    def _compact(self, parts: list[_Part], version: int) -> None:
        sizes = [folder.size(batch_ids) for folder, batch_ids in parts]
        candidate_layers = [
            n for n, size in enumerate(sizes) if size <= sum(sizes[n + 1 :])
        ]
        layer = min(candidate_layers, default=len(parts) - 1)
        with_deleted = self._remember_deletes or layer > 0
        self._write_layer(layer, self._resolve(parts[layer:], with_deleted), version)

    def _write_layer(self, layer: int, flagged: DataFrame, version: int) -> None:
        """Write rows that supersede ``layer`` and all newer layers and changes."""
        self._layers[layer].append(flagged.sortWithinPartitions(*self.keys), version)
        for folder, oldest_id in self._oldest_needed(version).items():
            folder.discard_before(oldest_id)

    def _parts(self, version: int) -> list[_Part]:
        """List the layers and change batches in the snapshot before ``version``, oldest first."""
        parts: list[_Part] = []

        def get_newer_batch_ids(folder: BatchFolder) -> list[int]:
            visible_ids = [n for n in folder.batch_ids() if n < version]
            return [
                n
                for n in visible_ids
                if all(n > batch_ids[-1] for _, batch_ids in parts)
            ]

        for layer in self._layers:
            if not (batch_ids := get_newer_batch_ids(layer)):
                break
            parts.append((layer, batch_ids[-1:]))
        if batch_ids := get_newer_batch_ids(self._changes):
            parts.append((self._changes, batch_ids))
        return parts

    def _resolve(
        self,
        parts: list[_Part],
        with_deleted: bool,
        apply_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the latest row per key.

        If the oldest batch is at least twice the size of the later changes, it is anti-joined
        against them instead of being ranked.
        """

        def read_parts(selected_parts: list[_Part]) -> DataFrame:
            batches = [folder.read(batch_ids) for folder, batch_ids in selected_parts]
            return apply_filter(
                reduce(lambda left, right: left.unionByName(right), batches)
            )

        def get_latest_per_key(df: DataFrame) -> DataFrame:
            row_num = row_number().over(
                Window.partitionBy(*self.keys).orderBy(desc(BATCH_COLUMN))
            )
            return df.withColumn("age", row_num).filter("age = 1").drop("age")

        (base, (oldest_id, *remaining_ids)), *newer_parts = parts
        changes = [
            (folder, batch_ids)
            for folder, batch_ids in [(base, remaining_ids), *newer_parts]
            if batch_ids
        ]
        if not changes:
            latest = read_parts(parts)
        elif base.size([oldest_id]) < 2 * sum(
            folder.size(ids) for folder, ids in changes
        ):
            latest = get_latest_per_key(read_parts(parts))
        else:
            changed = read_parts(changes)
            unchanged = read_parts([(base, [oldest_id])]).join(
                changed, self.keys, "left_anti"
            )
            latest = get_latest_per_key(changed).unionByName(unchanged)
        return (
            latest if with_deleted else latest.filter(~col(_TOMBSTONE_COLUMN))
        ).drop(BATCH_COLUMN)
