"""Batch and streaming readers for Parquet tables and topics."""

import re

from pyspark.sql import DataFrame, SparkSession

from windrow.sources import schemas


def read_topic(
    spark: SparkSession, path: str, schema: str = schemas.RECORD_SCHEMA
) -> DataFrame:
    """Read a Parquet file, or recursively read a directory of Parquet files."""
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)


def stream_topic(
    spark: SparkSession,
    path: str,
    schema: str = schemas.RECORD_SCHEMA,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a Parquet file, or a directory's existing and new files, from the start.

    Each micro-batch reads all unprocessed files, or the oldest ``files_per_batch`` of them. Jobs
    treat earlier batches as having arrived first, so set that limit only if files were written in
    arrival order. Within a batch the order of files and rows does not matter.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source accepts a single file only as a glob pattern, so wrap the name in braces.
    return reader.parquet(re.sub(r"([^/]+)/*$", r"{\1}", path))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return read_topic(spark, f"{data_dir}/{name}.parquet", schemas.TABLE_SCHEMAS[name])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream table ``name`` from ``data_dir`` with its declared schema."""
    return stream_topic(
        spark, f"{data_dir}/{name}.parquet", schemas.TABLE_SCHEMAS[name]
    )
