"""Lossless topic archives stored as JSON Lines, partitioned by UTC date."""

from pyspark.sql import DataFrame, SparkSession

from windrow.functions.times import record_ms, utc_date
from windrow.sources import schemas

ARCHIVED_RECORD_SCHEMA = f"{schemas.RECORD_SCHEMA}, ts_date STRING"

_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "lineSep": "\n",
}


def write_archive(records: DataFrame, path: str) -> None:
    """Append ``records`` to the archive, one per line, with microsecond timestamp precision."""
    records_with_date = records.select(
        *schemas.RECORD_COLUMNS, utc_date(record_ms()).alias("ts_date")
    )
    records_with_date.write.mode("append").options(**_JSON_OPTIONS).partitionBy(
        "ts_date"
    ).json(path)


def stream_archive(spark: SparkSession, path: str) -> DataFrame:
    """Replay the archive from the start. Malformed lines fail the stream and are never skipped."""
    return (
        spark.readStream.schema(ARCHIVED_RECORD_SCHEMA)
        .options(mode="FAILFAST", **_JSON_OPTIONS)
        .json(path)
    )
