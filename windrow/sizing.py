"""Broadcast, salting and repartitioning strategies based on a DataFrame's size and skew.

These affect how evenly work is distributed across tasks, never the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    when,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from windrow.functions.codecs import byte_length
from windrow.functions.times import floor_div
from windrow.storage import checkpoint

BROADCAST_LIMIT_SETTING = "spark.windrow.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 2**20

# A block is a small fraction of the rows in one shuffle partition.
MAX_BLOCKS = 32_768
SAMPLES_PER_BLOCK = 16
_BLOCKS_PER_TASK = 8

_SPAN_BUCKETS = 4_096
_MAX_SPANS = 16


def sample_for_blocks(df: DataFrame) -> DataFrame:
    """Sample about ``SAMPLES_PER_BLOCK`` rows per block, regardless of input size."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    sample_size = min(num_tasks * _BLOCKS_PER_TASK, MAX_BLOCKS) * SAMPLES_PER_BLOCK
    return df.sample(min(1.0, sample_size / max(df.count(), 1)), seed=0)


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether a table or checkpoint's estimated byte size is within the broadcast limit."""
    return (
        df.agg(_estimate_total_bytes(df)).collect()[0][0] or 0
    ) <= _get_broadcast_limit(df)


@dataclass(frozen=True)
class TableStats:
    """Whether a table is broadcastable (``small``) and the ranges (``spans``) covering a column."""

    small: bool
    column: str
    spans: list[tuple]

    def covers(self) -> Column:
        """Build a range predicate that Parquet scans can use to skip files."""
        return reduce(
            or_, (col(self.column).between(*span) for span in self.spans), lit(False)
        )


def compute_table_stats(
    df: DataFrame, column: str, grain: int | None = None
) -> TableStats:
    """Compute size and value range statistics for a table or checkpoint in one aggregation.

    If ``grain`` is set, the ranges of an integer column exclude its widest gaps larger than
    ``grain``, so a single record that is a day late does not force a scan of the whole day.
    """
    bucket_exprs = [pmod(floor_div(col(column), grain), _SPAN_BUCKETS)] if grain else []
    agg_exprs = (
        F.min(column).alias("low"),
        F.max(column).alias("high"),
        _estimate_total_bytes(df).alias("size"),
    )
    bucket_stats = df.groupBy(*bucket_exprs).agg(*agg_exprs).collect()
    can_broadcast = sum(row.size or 0 for row in bucket_stats) <= _get_broadcast_limit(
        df
    )

    ranges = sorted((row.low, row.high) for row in bucket_stats if row.low is not None)
    lows = [low for low, _ in ranges]
    highs = list(accumulate((high for _, high in ranges), max))
    gaps = [(end, start) for end, start in zip(highs, lows[1:]) if start - end > grain]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_SPANS - 1]
    )
    bounds = [*lows[:1], *(bound for gap in widest_gaps for bound in gap), *highs[-1:]]
    return TableStats(can_broadcast, column, list(zip(bounds[::2], bounds[1::2])))


def _get_broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def _estimate_total_bytes(df: DataFrame) -> Column:
    return F.sum(sum(map(_estimate_field_bytes, df.schema)))


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType | BinaryType):
        return 8 + byte_length(col(field.name))
    if isinstance(field.dataType, AtomicType):
        return lit(8)
    return 8 + byte_length(to_json(field.name))


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    extent: TableStats | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a table or checkpoint with an inner, left or semi join.

    A small ``lookup_df`` is broadcast to avoid shuffling ``df``. Otherwise each hot key gets one
    salt per block it fills, and its lookup rows are replicated for each salt. Adaptive query
    execution cannot be relied on here: it does not split joins next to an aggregation on the key.
    Pass precomputed statistics as ``extent`` to avoid measuring ``lookup_df`` again.
    """
    on = list(on)
    if extent.small if extent else is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), on, how)

    num_blocks = floor(count("*") / SAMPLES_PER_BLOCK).alias("salts")
    hot_keys = checkpoint(
        sample_for_blocks(df.select(*on))
        .groupBy(*on)
        .agg(num_blocks)
        .filter("salts > 1")
    )
    num_salts = coalesce("salts", lit(1))

    def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        # Safe to broadcast: each hot key fills at least two blocks, so there are under MAX_BLOCKS.
        return (
            side_df.join(broadcast(hot_keys), on, "left")
            .withColumn("salt", salt)
            .drop("salts")
        )

    # Null join keys never match, so those rows can take any salt.
    partition_id = spark_partition_id()
    keys_not_null = ~reduce(or_, map(isnull, on))
    left = with_salt(
        df, when(keys_not_null, pmod(partition_id, num_salts)).otherwise(partition_id)
    )
    right = with_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return left.join(right.hint("merge"), [*on, "salt"], how).drop("salt")


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before work that costs far more than a shuffle.

    A Parquet row group is read by one task, so a small table may leave most cores idle. An input
    with more partitions than cores is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() <= parallelism else df
    )
