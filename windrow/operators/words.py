"""Word counts over lines of text, and the reports built on them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    lit,
    posexplode,
    posexplode_outer,
    size,
)

from windrow.functions.text import is_number, words
from windrow.functions.times import HOUR_MS, floor_to, record_ms
from windrow.operators.ordered import Sum, with_scans

# Sampling this fraction of lines is enough to identify the most frequent words.
_SAMPLE_FRACTION = 0.01


def explode_words(lines: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``msg_value`` into words with a zero-based ``word_no``, keeping the other columns."""
    exploded_words = posexplode(words(col("msg_value"), keep_empty)).alias(
        "word_no", "word"
    )
    return lines.select("*", exploded_words).drop("msg_value")


def count_words(
    lines: DataFrame, *keys: Column | str, keep_empty: bool = False
) -> DataFrame:
    """Count word ``occurrences``, grouped by ``keys``. Supports batch and streaming input."""
    grouped = explode_words(lines, keep_empty).groupBy(*keys, "word")
    return grouped.agg(count("*").alias("occurrences"))


def build_word_count_updates(lines: DataFrame) -> DataFrame:
    """Return one row per word occurrence, with the word's running count in arrival order."""
    lines = lines.select("arrival_id", "msg_value")
    return with_scans(
        explode_words(lines, keep_empty=True),
        ["word"],
        ["arrival_id", "word_no"],
        guide=explode_words(lines.sample(_SAMPLE_FRACTION, seed=0), keep_empty=True),
        running_count=Sum(lit(1)),
    )


def count_corpus_words(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Compute each word's ``occurrences`` and document frequency in a single shuffle."""
    # Prepend each document's distinct words to its tokens, then count the two parts separately.
    tokens = (
        documents.select(words(col(text_col), keep_empty=True).alias("words"))
        .withColumn("distinct_words", array_distinct("words"))
        .select(
            size("distinct_words").alias("distinct_count"),
            posexplode(concat("distinct_words", "words")).alias("place", "word"),
        )
    )
    in_distinct_prefix = col("place") < col("distinct_count")
    return tokens.groupBy("word").agg(
        count_if(~in_distinct_prefix).alias("occurrences"),
        count_if(in_distinct_prefix).alias("doc_count"),
    )


def _count_words_per_hour(lines: DataFrame) -> DataFrame:
    return count_words(lines, floor_to(record_ms(), HOUR_MS).alias("hour_start"))


def find_trending_words(
    lines: DataFrame, min_occurrences: int = 5, min_growth: float = 3
) -> DataFrame:
    """Find words whose hourly count is at least ``min_growth * (previous_occurrences + 1)``."""
    prev_hour_window = (
        Window.partitionBy("word")
        .orderBy("hour_start")
        .rangeBetween(-HOUR_MS, -HOUR_MS)
    )
    prev_count = coalesce(F.sum("occurrences").over(prev_hour_window), lit(0))
    return (
        _count_words_per_hour(lines)
        .withColumn("previous_occurrences", prev_count)
        .withColumn("growth", col("occurrences") / (col("previous_occurrences") + 1))
        .filter((col("occurrences") >= min_occurrences) & (col("growth") >= min_growth))
    )


def compute_vocabulary_growth(lines: DataFrame) -> DataFrame:
    """Compute hourly total, distinct and new word counts, and the cumulative vocabulary size."""
    is_new = col("hour_start") == F.min("hour_start").over(Window.partitionBy("word"))
    hourly_stats = (
        _count_words_per_hour(lines)
        .withColumn("is_new", is_new)
        .groupBy("hour_start")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            count("*").alias("distinct_words"),
            count_if("is_new").alias("new_words"),
        )
    )
    # An unpartitioned window is safe here because only one row per hour remains.
    return hourly_stats.withColumn(
        "vocabulary", F.sum("new_words").over(Window.orderBy("hour_start"))
    )


def count_words_by_label(df: DataFrame, text: Column, label: Column) -> DataFrame:
    """Count the positive (``marked_rows``) and negative (``other_rows``) rows containing each word.

    Excludes numbers and words that never appear in a row where ``label`` is true.
    """
    exploded_words = explode(array_distinct(words(text))).alias("word")
    return (
        df.select(label.alias("marked"), exploded_words)
        .filter(~is_number(col("word")))
        .groupBy("word")
        .agg(
            count_if("marked").alias("marked_rows"),
            count_if(~col("marked")).alias("other_rows"),
        )
        .filter("marked_rows > 0")
    )


def build_bigram_edges(lines: DataFrame) -> DataFrame:
    """Return one (``src``, ``dst``) edge for each pair of consecutive words."""
    tokenized = lines.select(words(col("msg_value")).alias("words"))
    exploded = tokenized.select(
        "words", posexplode_outer("words").alias("place", "src")
    )
    return exploded.select("src", get("words", col("place") + 1).alias("dst")).dropna()
