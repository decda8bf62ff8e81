"""Bulk lookups by key and time range against a table of window counts.

A range join of lookups to windows would explode the row count. Instead, windows are pre-aggregated
into blocks of 1, 4, 16, ... hops, as in a segment tree. Each range is covered by the largest blocks
that fit inside it, so a lookup reads at most six aggregates per block size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
)

from windrow.functions.times import floor_div
from windrow.functions.windows import Windows
from windrow.sizing import look_up
from windrow.storage import checkpoint

_BITS_PER_LEVEL = 2


def run_range_lookups(
    counts: DataFrame, lookups: DataFrame, windows: Windows
) -> DataFrame:
    """For each lookup, aggregate its key's windows starting between ``time_from`` and ``time_to``.

    Both bounds are inclusive, and null means unbounded. ``peak_start`` is the start of the
    earliest window with the highest count.
    """
    first_ms, last_ms = counts.agg(
        F.min("window_start"), F.max("window_start")
    ).collect()[0]
    first_ms, last_ms = first_ms or 0, last_ms or 0
    num_slots = (last_ms - first_ms) // windows.hop_ms + 1
    levels = explode(lit(list(range(0, num_slots.bit_length(), _BITS_PER_LEVEL))))

    def to_slot(micros: Column) -> Column:
        return floor_div(micros - first_ms * 1000, windows.hop_ms * 1000)

    blocks = (
        counts.withColumn("level", levels)
        .withColumn(
            "block", _shift_right(to_slot(col("window_start") * 1000), col("level"))
        )
        .groupBy("msg_key", "level", "block")
        .agg(
            count("*").alias("windows"),
            F.sum("records").alias("records"),
            F.min(struct((-col("records")).alias("negated"), "window_start")).alias(
                "peak"
            ),
        )
    )
    probes = lookups.select(
        "lookup_id",
        "msg_key",
        greatest(to_slot(unix_micros("time_from") - 1) + 1, lit(0)).alias("low"),
        least(to_slot(unix_micros("time_to")) + 1, lit(num_slots)).alias("high"),
        levels.alias("level"),
    ).withColumn(
        "block", explode(_covering_blocks(col("low"), col("high"), col("level")))
    )
    matches = look_up(probes, checkpoint(blocks), ["msg_key", "level", "block"])
    return (
        matches.unionByName(lookups.select("lookup_id"), allowMissingColumns=True)
        .groupBy("lookup_id")
        .agg(
            coalesce(F.sum("windows"), lit(0)).alias("windows_found"),
            coalesce(F.sum("records"), lit(0)).alias("count_sum"),
            (-F.min("peak").negated).alias("peak_count"),
            F.min("peak").window_start.alias("peak_start"),
        )
    )


def _shift_right(value: Column, bits: Column) -> Column:
    return call_function("shiftright", value, bits)


def _covering_blocks(low: Column, high: Column, level: Column) -> Column:
    """Return blocks of ``2 ** level`` slots that fit in ``[low, high)`` but whose parents do not."""

    def get_block_range(bits: Column) -> tuple[Column, Column]:
        return -_shift_right(-low, bits), _shift_right(high, bits)

    def range_array(start: Column, end: Column) -> Column:
        return when(start < end, sequence(start, end - 1)).otherwise(array())

    start, end = get_block_range(level)
    inner_start, inner_end = (
        n * 2**_BITS_PER_LEVEL for n in get_block_range(level + _BITS_PER_LEVEL)
    )
    edge_blocks = concat(range_array(start, inner_start), range_array(inner_end, end))
    return when(inner_start < inner_end, edge_blocks).otherwise(range_array(start, end))
