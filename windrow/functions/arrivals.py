"""Unique IDs, increasing across batches, for records that a job generates or sorts."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    lit,
    monotonically_increasing_id,
    raise_error,
    spark_partition_id,
    transform,
    when,
)

# An ID packs the batch ID into the high bits and a position into the low bits. The position may
# itself consist of a partition ID and a row index.
_TASK_BITS, _ROW_BITS = 15, 24


def arrival_id(batch_id: int, position: Column) -> Column:
    """Return the ID of the record at the zero-based ``position`` in a batch."""
    batch_capacity = 2 ** (_TASK_BITS + _ROW_BITS)
    overflow_error = raise_error(
        "a batch has too many records or tasks to number; use smaller batches"
    )
    return when(
        position < batch_capacity,
        lit(batch_id * batch_capacity).cast("long") + position,
    ).otherwise(overflow_error)


def row_position() -> Column:
    """Return non-consecutive positions ordered by partition, then by row within the partition."""
    row_index = monotonically_increasing_id() % 2**33
    overflow_error = raise_error(
        "a task has too many rows to number; use more shuffle partitions"
    )
    # The counter increments on every evaluation, so bind it to a lambda variable to use it twice.
    checked = transform(
        array(row_index), lambda n: when(n < 2**_ROW_BITS, n).otherwise(overflow_error)
    )
    return spark_partition_id().cast("long") * 2**_ROW_BITS + checked[0]
