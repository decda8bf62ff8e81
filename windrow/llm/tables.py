"""Schemas and readers for the tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from windrow.llm.examples import is_held_out

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "pages": "page_id BIGINT, url STRING, html STRING",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table, excluding the holdout set."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
