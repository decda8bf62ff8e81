"""Concatenate values in arrival order.

A key's text can be as large as the topic, so it is never materialized in a single task. A running
sum gives each value its offset, and the text is stored as consecutive fixed-length chunks. The text
is shuffled once; only the boundary chunks of a hot key's blocks are shuffled again to be merged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    col,
    collect_list,
    explode,
    greatest,
    least,
    length,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
    substring,
    when,
)

from windrow.functions.times import floor_div
from windrow.operators.ordered import MIN_ORDER_VALUE, Sum, with_scans, with_block_scans
from windrow.operators.records import drop_nulls
from windrow.storage import checkpoint

CHUNK_LENGTH = 16_384


def concat_ordered(text: Column, position: Column) -> Column:
    """Return an aggregate that concatenates ``text`` in ``position`` order, with no separator."""
    parts = collect_list(when(text != "", struct(position, text.alias("text"))))
    return array_join(sort_array(parts).getField("text"), "")


def concat_in_chunks(
    records: DataFrame,
    keys: Sequence[str] = ("msg_key",),
    last_pieces: DataFrame | None = None,
    piece_length: int = CHUNK_LENGTH,
) -> DataFrame:
    """Concatenate each key's values into chunks of ``piece_length`` code points.

    Output columns are the keys, a zero-based ``piece_no``, ``piece`` and the number of ``records``
    that end in the chunk. Null keys and values are skipped; an empty text yields one empty chunk.
    If ``last_pieces`` from a previous call is provided, each key resumes from its last chunk.
    """
    parts = drop_nulls(records, *keys, "msg_value").select(
        *keys,
        "arrival_id",
        col("msg_value").alias("text"),
        length("msg_value").alias("length"),
        lit(1).alias("records"),
    )
    parts = parts.withColumn("advance", col("length"))
    if last_pieces is not None:
        parts = parts.unionByName(
            last_pieces.select(
                *keys,
                lit(MIN_ORDER_VALUE).alias("arrival_id"),
                col("piece").alias("text"),
                length("piece").alias("length"),
                (col("piece_no") * piece_length + length("piece")).alias("advance"),
                "records",
            )
        )

    start = col("start")
    end = col("end")
    chunk_no = col("piece_no")
    last_chunk = floor_div(greatest(end - 1, lit(0)), piece_length)
    first_chunk = least(floor_div(start, piece_length), last_chunk)
    sizes = checkpoint(parts.drop("text"))
    scans = {"end": Sum(col("advance"))}
    block_window = Window.partitionBy(*keys, "block")
    exploded = (
        with_block_scans(parts, keys, ["arrival_id"], scans, guide=sizes, outline=sizes)
        .withColumn("start", end - col("length"))
        .withColumn(
            "ends",
            array(
                F.min(first_chunk).over(block_window),
                F.max(last_chunk).over(block_window),
            ),
        )
        .withColumn("piece_no", explode(sequence(first_chunk, last_chunk)))
    )
    slice_start = greatest(start, chunk_no * piece_length)
    slice_end = least(end, (chunk_no + 1) * piece_length)
    text_slice = substring(
        "text",
        (slice_start - start + 1).cast("int"),
        (slice_end - slice_start).cast("int"),
    )
    fragment = when(first_chunk == last_chunk, col("text")).otherwise(text_slice)
    chunk_aggs = [
        concat_ordered(fragment, start).alias("piece"),
        F.sum(when(chunk_no == last_chunk, col("records")).otherwise(0)).alias(
            "records"
        ),
    ]
    is_boundary = col("is_hot") & array_contains("ends", chunk_no)
    local_chunks = (
        exploded.filter(~is_boundary)
        .groupBy(*keys, "block", "piece_no")
        .agg(*chunk_aggs)
        .drop("block")
    )
    return local_chunks.unionByName(
        exploded.filter(is_boundary).groupBy(*keys, "piece_no").agg(*chunk_aggs)
    )


def build_concat_index(records: DataFrame) -> DataFrame:
    """Compute the offsets of each non-null value in the concatenation of all values.

    The text after any update is the first ``total_length`` code points of the final text, so this
    index represents the whole update history in linear space.
    """
    sizes = drop_nulls(records, "msg_value").select(
        "arrival_id",
        length("msg_value").alias("length"),
        octet_length("msg_value").alias("bytes"),
    )
    totals = with_scans(
        sizes,
        guide=records,
        update_no=Sum(lit(1)),
        total_length=Sum(col("length")),
        total_bytes=Sum(col("bytes")),
    )
    start_pos = (col("total_length") - col("length")).alias("start_pos")
    return totals.select(
        "arrival_id", "update_no", start_pos, "total_length", "total_bytes"
    )
