"""Pipeline that turns raw documents into packed training sequences.

Filters toxic documents, removes exact and near duplicates, redacts secrets, and packs the result.
Each stage's output is written to Parquet before the next stage reads it, so losing an executor
only requires recomputing part of one stage. All stages except the last preserve their input
columns, regardless of name. An empty corpus yields an empty result. Null text is treated as empty.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, length

from windrow.llm.exact_dedup import drop_exact_duplicates
from windrow.llm.packing import pack_documents
from windrow.llm.queries import PACKING_TOKENIZER
from windrow.llm.secret_scan import redact_secrets
from windrow.llm.simhash import drop_near_duplicates
from windrow.llm.tables import read_corpus_table, training_labels
from windrow.llm.toxicity import drop_toxic, train_toxicity
from windrow.llm.vocabularies import tokenizer_path
from windrow.storage import write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on ``docs`` with the labels in ``sf_dir`` and drop flagged rows."""
    return drop_toxic(docs, train_toxicity(docs, training_labels(spark, sf_dir)))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping exactly one row with the smallest ID (nulls last)."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash cluster, using the same ordering as exact deduplication."""
    return drop_near_duplicates(docs)


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. Rows with null text keep their original count."""
    return redact_secrets(docs).withColumn(
        "n_chars", coalesce(length("text"), "n_chars")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences and return the pieces with their token IDs."""
    pieces_df = pack_documents(docs, tokenizer_path(PACKING_TOKENIZER))
    return pieces_df.withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("secret_scan", blank_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the materialized final output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir))
    return docs
