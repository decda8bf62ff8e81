"""Per-key counts and rankings. Inputs are reduced before the shuffle, so hot keys are cheap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, lit, max_by, row_number, struct

from windrow.functions.codecs import byte_length
from windrow.functions.formats import WHOLE_STREAM_KEY
from windrow.functions.times import MINUTE_MS, floor_to, record_ms
from windrow.operators.records import drop_null_keys, rekey, drop_nulls


def count_by(df: DataFrame, *keys: str) -> DataFrame:
    """Count ``records`` per key in a batch or streaming DataFrame, skipping null keys."""
    return drop_nulls(df, *keys).groupBy(*keys).agg(count("*").alias("records"))


def count_by_record_key(records: DataFrame) -> DataFrame:
    """Count records with a non-null value per ``msg_key``."""
    return count_by(drop_nulls(records, "msg_value"), "msg_key")


def count_all(records: DataFrame) -> DataFrame:
    """Count records with a non-null value under one constant key. Empty input yields no rows."""
    return count_by_record_key(rekey(records, lit(WHOLE_STREAM_KEY)))


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the greatest ``order_by`` value for each key."""
    payload = struct(*[name for name in df.columns if name not in keys])
    latest = df.groupBy(*keys).agg(max_by(payload, order_by).alias("latest"))
    return latest.select(*keys, "latest.*")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group by ``order_by``, ranked from 1 in ``place``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the group
    limit in each task before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= limit)


def busiest_keys(records: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top ``limit`` keys by record count, with share, bytes and per-minute peak."""
    per_minute = (
        drop_null_keys(records)
        .groupBy("msg_key", floor_to(record_ms(), MINUTE_MS))
        .agg(
            count("*").alias("records"),
            F.sum(byte_length(col("msg_value"))).alias("value_bytes"),
        )
    )
    per_key = per_minute.groupBy("msg_key").agg(
        F.sum("records").alias("records"),
        F.sum("value_bytes").alias("value_bytes"),
        F.max("records").alias("peak_per_minute"),
    )
    order_by = [desc("records"), asc("msg_key")]
    top_keys = per_key.orderBy(*order_by).limit(limit)
    return top_keys.select(
        row_number().over(Window.orderBy(*order_by)).alias("place"),
        "msg_key",
        "records",
        (col("records") / records.agg(count("*")).scalar()).alias("record_share"),
        "value_bytes",
        "peak_per_minute",
    )
