"""An append-only Parquet sink with exactly-once writes per batch ID."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from windrow.storage import Folder

BATCH_COLUMN = "batch"


class BatchFolder:
    """A directory of ``batch=N`` partitions that any Parquet reader can read or stream.

    Each batch is written to a hidden staging directory and committed atomically by renaming it.
    Like Spark's own streaming checkpoints, this requires a file system with atomic renames.

    ``schema`` is only required to read a partitioned or empty output that this instance has
    not written to.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        schema: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self._partition_by = list(partition_by)
        self._schema = StructType.fromDDL(schema) if schema else None
        self._written_here: set[int] = set()

    def batch_ids(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        parts = (
            name.partition("=") for name in Folder(self.spark, self.path).children()
        )
        return sorted(
            int(value) for column, _, value in parts if column == BATCH_COLUMN
        )

    def size(self, batch_ids: Sequence[int]) -> int:
        """Return the total stored size of the given batches in bytes."""
        return sum(
            Folder(self.spark, self.batch_path(batch_id)).size()
            for batch_id in batch_ids
        )

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch unless it is already committed, and return the stored rows.

        Deriving downstream outputs from the returned rows avoids recomputation and keeps
        them identical when a batch is retried after a failure.
        """
        self._schema = df.schema
        target = Folder(self.spark, self.batch_path(batch_id))
        if target.exists():
            # Spark commits aggregation state only after the batch has been consumed.
            df.write.format("noop").mode("append").save()
        else:
            with self._staging() as staging:
                df.write.partitionBy(*self._partition_by).parquet(staging.path)
                staging.move_to(target)
            self._written_here.add(batch_id)
        return self.read([batch_id]).drop(BATCH_COLUMN)

    def append_except(
        self, df: DataFrame, batch_id: int, condition: Column, other: "BatchFolder"
    ) -> tuple[DataFrame, DataFrame]:
        """Append rows matching ``condition`` to ``other`` and the rest to this sink in one pass."""
        sinks = {"false": self, "true": other}
        with self._staging() as staging:
            flagged = df.withColumn("diverted", condition.eqNullSafe(True))
            flagged.write.partitionBy("diverted").parquet(staging.path)
            for flag, sink in sinks.items():
                partition_dir = Folder(self.spark, f"{staging.path}/diverted={flag}")
                target = Folder(self.spark, sink.batch_path(batch_id))
                if partition_dir.exists() and not target.exists():
                    partition_dir.move_to(target)
        # Write an empty batch to any sink that received no rows; otherwise just read the batch back.
        return tuple(sink.append(df.limit(0), batch_id) for sink in sinks.values())

    @contextmanager
    def _staging(self) -> Iterator[Folder]:
        staging = Folder(self.spark, f"{self.path}/_staging-{uuid.uuid4().hex}")
        try:
            yield staging
        finally:
            staging.remove()

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), with the batch ID in the ``batch`` column."""
        reader = self.spark.read.option("basePath", self.path)
        if self._schema is not None:
            schema = StructType([*self._schema, StructField(BATCH_COLUMN, LongType())])
            if batch_ids is None and not Folder(self.spark, self.path).exists():
                return self.spark.createDataFrame([], schema)
            reader = reader.schema(schema)
        if batch_ids is None:
            return reader.parquet(self.path)
        return reader.parquet(*map(self.batch_path, batch_ids))

    def discard_before(self, batch_id: int) -> None:
        """Delete batches this instance wrote before ``batch_id``. Other runs' batches are kept."""
        for expired_id in [
            written_id for written_id in self._written_here if written_id < batch_id
        ]:
            Folder(self.spark, self.batch_path(expired_id)).remove()
            self._written_here.remove(expired_id)

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH_COLUMN}={batch_id}"
