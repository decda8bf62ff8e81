"""Test helpers for building small inputs, running jobs and comparing results."""

import os
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from windrow.sources import schemas
from windrow.sources.tables import stream_topic
from windrow.streaming.job import Locations, StreamJob

# 2024-03-30T00:00:00Z in epoch milliseconds.
T0 = 1_711_756_800_000
FATAL_PAYLOAD = '{"log_event":"FATAL"}'


class Record(NamedTuple):
    arrival_id: int
    topic: str
    partition_id: int
    msg_offset: int
    ts_us: int
    key: str | None
    value: str | bytes | None

    @property
    def ms(self) -> int:
        return self.ts_us // 1000


def at(seconds: float) -> int:
    """Return the timestamp ``seconds`` after ``T0``, in epoch milliseconds."""
    return T0 + round(seconds * 1000)


def make_records(
    *items: tuple[float, str | None, str | bytes | None], first_id=0
) -> list[Record]:
    """Build records from (seconds after ``T0``, key, value) tuples given in arrival order."""
    return [
        Record(arrival_id, "input", 0, arrival_id, at(seconds) * 1000, key, value)
        for arrival_id, (seconds, key, value) in enumerate(items, first_id)
    ]


def make_fatal_records(*seconds: float, first_id=0) -> list[Record]:
    return make_records(
        *[(second, "host", FATAL_PAYLOAD) for second in seconds], first_id=first_id
    )


def make_records_from_values(values: Iterable[str | None]) -> list[Record]:
    return make_records(*[(0, "key", value) for value in values])


def to_arrow(rows: Sequence[tuple], schema: str = schemas.RECORD_SCHEMA) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str = schemas.RECORD_SCHEMA
) -> DataFrame:
    """Create a DataFrame with the rows reversed, so tests cannot rely on physical row order."""
    return spark.createDataFrame(to_arrow(rows[::-1], schema))


def collect_multiset(rows: DataFrame, *columns: Column | str) -> Counter:
    """Collect a DataFrame as a multiset of tuples, optionally selecting ``columns`` first."""
    return Counter(map(tuple, (rows.select(*columns) if columns else rows).collect()))


def mapping_to_multiset(mapping: dict) -> Counter:
    """Convert a mapping to a multiset of flat tuples for comparison with ``collect_multiset``."""

    def as_tuple(item) -> tuple:
        return item if isinstance(item, tuple) else (item,)

    return Counter((*as_tuple(key), *as_tuple(value)) for key, value in mapping.items())


def apply_column_function(
    spark: SparkSession, column_fn, values: Sequence, data_type: str
) -> list:
    """Apply a single-column function to each value and return the results in input order."""
    df = make_df(spark, list(enumerate(values)), f"place INT, value {data_type}")
    return [
        result
        for _, result in sorted(df.select("place", column_fn(df.value)).collect())
    ]


def plan_of(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def collect_shuffle_metrics(rows: DataFrame) -> list[tuple[int, list[int]]]:
    """Return the row count and bytes per partition of each shuffle run to compute ``rows``."""
    metrics = {}
    nodes = [rows._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "ShuffleQueryStage" and node.mapStats().isDefined():
            map_stats = node.mapStats().get()
            row_count = node.getRuntimeStatistics().rowCount().get()
            metrics[map_stats.shuffleId()] = int(str(row_count)), list(
                map_stats.bytesByPartitionId()
            )
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [node.children().apply(n) for n in range(node.children().size())]
    return list(metrics.values())


class FileTopic:
    """A directory-backed topic that appends records one Parquet file at a time."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark = spark
        self.folder = folder
        folder.mkdir()

    def add(self, rows: Sequence[tuple], schema: str = schemas.RECORD_SCHEMA) -> None:
        file_index = len(os.listdir(self.folder))
        staging_path = self.folder.parent / f"{self.folder.name}-{file_index}.parquet"
        pq.write_table(to_arrow(rows[::-1], schema), staging_path)
        # The file source reads files in modification-time order.
        os.utime(staging_path, (T0 // 1000 + file_index,) * 2)
        staging_path.rename(self.folder / staging_path.name)

    def add_in_parts(
        self, rows: Sequence[tuple], num_parts: int, schema: str = schemas.RECORD_SCHEMA
    ) -> None:
        for part in range(num_parts):
            self.add(
                rows[
                    part * len(rows) // num_parts : (part + 1) * len(rows) // num_parts
                ],
                schema,
            )

    def stream(self, schema: str = schemas.RECORD_SCHEMA) -> DataFrame:
        """Return a streaming DataFrame that reads one file per micro-batch."""
        return stream_topic(self.spark, str(self.folder), schema, files_per_batch=1)


class SimulatedCrash(Exception):
    pass


def run_with_crash_recovery(
    job_type: type[StreamJob],
    topic: FileTopic,
    locations: Locations,
    rows: Sequence[tuple],
    **settings,
) -> StreamJob:
    """Run a job over three micro-batches with a simulated crash and return the recovered job.

    The crash occurs after the second batch is written but before it is committed, so a new job
    instance must restore the saved state and reprocess that batch.
    """
    topic.add_in_parts(rows, 3, job_type.input_schema)

    class CrashingJob(job_type):
        def process(self, batch, batch_id):
            super().process(batch, batch_id)
            if batch_id == 1:
                raise SimulatedCrash

    with pytest.raises(StreamingQueryException, match="SimulatedCrash"):
        CrashingJob(topic.spark, locations, **settings).run(
            topic.stream(job_type.input_schema)
        )
    return job_type(topic.spark, locations, **settings).run(
        topic.stream(job_type.input_schema)
    )
