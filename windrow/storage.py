"""Shared file system utilities: scratch directories, reliable checkpoints and directory moves."""

import itertools
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It is optional in local mode only."""
    directory = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if directory:
        return directory
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="windrow-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/windrow-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint that survives executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    return rows.checkpoint()


def write_table(
    rows: DataFrame, path: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to a new Parquet table and read it back. Existing data is never overwritten.

    ``path`` defaults to a new scratch directory.
    """
    path = path or new_scratch_path(rows.sparkSession)
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Yield a function that materializes intermediate results as tables, deleted on exit.

    A checkpoint inherits the size estimate of the plan it truncates. Joins multiply estimates, so
    in a loop they grow until query planning stalls. A table reports its actual size instead.
    """
    scratch_dir = Folder(spark, new_scratch_path(spark))
    table_ids = itertools.count()
    try:
        yield lambda rows, **options: write_table(
            rows, f"{scratch_dir.path}/{next(table_ids)}", **options
        )
    finally:
        scratch_dir.remove()


class Folder:
    """A directory on any Hadoop-compatible file system that Spark is configured for."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def children(self) -> list[str]:
        """Return the names of the direct children, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def size(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def move_to(self, target: "Folder") -> None:
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def remove(self) -> None:
        self._files.delete(self._path, True)
