"""Deduplicate a corpus by selecting one canonical row per duplicate group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnull,
    lit,
    struct,
    xxhash64,
)

from windrow.sizing import look_up
from windrow.storage import checkpoint

_MAX_ID = 2**63 - 1
ROW_KEY = ["id_key", "text_key"]


def row_key() -> list[Column]:
    """Return the key columns that identify and order rows: ID (nulls last), then text hash."""
    id_key = coalesce(col("doc_id").cast("long"), lit(_MAX_ID))
    return [id_key.alias("id_key"), xxhash64("text").alias("text_key")]


def mark_canonical_rows(df: DataFrame, group_col: str) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to materialized rows that have a ``row_key``."""
    key = struct(*ROW_KEY)
    groups_df = df.groupBy(group_col).agg(
        F.min("doc_id").alias("keep_id"),
        count("*").alias("group_size"),
        F.min(key).alias("first_key"),
    )
    joined_df = look_up(
        df, checkpoint(groups_df.filter("group_size > 1")), [group_col], "left"
    )
    output_cols = {
        "keep_id": coalesce("keep_id", "doc_id"),
        "group_size": coalesce("group_size", lit(1)),
        "kept": coalesce(key == col("first_key"), lit(True)),
    }
    return joined_df.withColumns(output_cols).drop("first_key")


def keep_canonical_rows(docs: DataFrame, marked_df: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per ``row_key`` marked ``kept``, preserving all columns."""
    key_counts_df = marked_df.groupBy(*ROW_KEY).agg(
        bool_or("kept").alias("kept"), count("*").alias("n")
    )
    duplicate_keys_df = checkpoint(key_counts_df.filter("NOT kept OR n > 1").drop("n"))
    keyed_df = docs.select(*row_key(), struct("*").alias("row"))
    joined_df = look_up(keyed_df, duplicate_keys_df, ROW_KEY, "left")
    canonical_df = joined_df.filter(isnull("kept")).select("row")
    if not duplicate_keys_df.filter("kept").isEmpty():
        canonical_df = canonical_df.union(
            joined_df.filter("kept").dropDuplicates(ROW_KEY).select("row")
        )
    return canonical_df.select("row.*")
