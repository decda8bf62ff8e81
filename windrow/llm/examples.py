"""Training example selection: sampling, the holdout split and label joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, crc32, xxhash64

from windrow.sizing import look_up
from windrow.storage import checkpoint


def deterministic_uniform(*columns: str) -> Column:
    """Hash ``columns`` to a pseudorandom number from 0 to 1, stable across runs and retries."""
    return xxhash64(*columns) / 2.0**64 + 0.5


def is_held_out() -> Column:
    """Check whether ``doc_id`` is in the third of IDs held out for evaluation; false for null."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def with_label(
    df: DataFrame, labels: DataFrame, label_column: str, max_examples: int
) -> DataFrame:
    """Inner join ``df`` to ``labels`` on ``doc_id``, adding ``label_column`` as boolean ``label``.

    Null IDs and null labels are ignored. If an ID has conflicting labels, the positive one takes
    precedence. IDs are sampled by hash to at most about ``max_examples``, which avoids shuffling
    ``df``.
    """
    non_null_df = labels.select(
        "doc_id", col(label_column).cast("boolean").alias("label")
    ).dropna()
    sampled_df = non_null_df.filter(
        deterministic_uniform("doc_id") <= max_examples / max(non_null_df.count(), 1)
    )
    deduplicated_df = sampled_df.groupBy("doc_id").agg(bool_or("label").alias("label"))
    return look_up(df, checkpoint(deduplicated_df), ["doc_id"])
