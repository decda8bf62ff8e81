"""Log payload profiling: field statistics and message signatures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    count_distinct,
    inline,
    lit,
    map_entries,
    min_by,
    when,
)

from windrow.functions.payloads import json_type, extract_member_text
from windrow.functions.text import mask_numbers
from windrow.functions.times import DAY_MS, record_ms
from windrow.operators.logs import with_json_members
from windrow.storage import checkpoint


def profile_fields(records: DataFrame) -> DataFrame:
    """Compute the payload count, share and first/last seen times per top-level field and type."""
    field_name = col("field_name")
    # Append a null entry to each object, so rows with a null field name give the object count.
    entries = array_append(map_entries("members"), lit(None))
    fields = with_json_members(records).select(
        record_ms(), "msg_value", inline(entries).alias("field_name", "member")
    )
    field_type = json_type(
        col("member"), extract_member_text(col("msg_value"), field_name)
    )
    counts = checkpoint(
        fields.groupBy(
            field_name, when(field_name.isNotNull(), field_type).alias("json_type")
        ).agg(
            count("*").alias("records"),
            F.min("ts_ms").alias("first_ms"),
            F.max("ts_ms").alias("last_ms"),
        )
    )
    object_count = counts.filter(field_name.isNull()).select("records").scalar()
    share = (col("records") / object_count).alias("record_share")
    field_counts = counts.filter(field_name.isNotNull())
    return field_counts.select(
        field_name, "json_type", "records", share, "first_ms", "last_ms"
    )


def aggregate_message_signatures(
    events: DataFrame, now_ms: Column, new_for_ms: int = DAY_MS
) -> DataFrame:
    """Group events by ``service`` and by their ``message`` with the numbers masked.

    ``is_new`` is true if the signature first appeared less than ``new_for_ms`` before ``now_ms``.
    """
    signature = mask_numbers(col("message")).alias("signature")
    return (
        events.dropna(subset=["service", "message"])
        .groupBy("service", signature)
        .agg(
            count("*").alias("records"),
            count_distinct("msg_key").alias("key_count"),
            F.min("ts_ms").alias("first_ms"),
            F.max("ts_ms").alias("last_ms"),
            min_by("message", "arrival_id").alias("example"),
        )
        .withColumn("is_new", now_ms - col("first_ms") < new_for_ms)
    )
