"""Word counts of text topics and documents, and reports built on them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, size

from windrow.functions import text
from windrow.functions.windows import UNLIMITED_GRACE_MS
from windrow.operators import words
from windrow.operators.graphs import compute_pagerank
from windrow.operators.logs import FATAL, LEVEL_FIELD, with_string_fields
from windrow.operators.records import union_all, with_epoch_ms
from windrow.sizing import spread
from windrow.sources.tables import read_table, stream_table
from windrow.storage import write_table
from windrow.streaming.app import Application
from windrow.streaming.clocked import PerOccurrenceWordCount, WindowedWordCount
from windrow.streaming.counts import RestoredWordCount, WordCount
from windrow.streaming.dashboards import TopWords
from windrow.streaming.dedupe import DistinctLineWordCount
from windrow.streaming.job import Locations, get_latest_counts


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published count for each word in a text stream."""
    job = WordCount(spark, Locations.scratch(spark))
    return job.run(stream_table(spark, data_dir, "text_lines")).result()


def windowed_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published count for each word and 65-second window."""
    job = WindowedWordCount(spark, Locations.scratch(spark))
    return job.run(stream_table(spark, data_dir, "text_lines")).result()


def publish_every_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and report every individual windowed word count update with its timestamp."""
    job = PerOccurrenceWordCount(spark, Locations.scratch(spark))
    return job.run(stream_table(spark, data_dir, "text_lines")).result()


def word_count_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore word counts from an earlier job's changelog, then add a text stream's counts."""
    job = RestoredWordCount(spark, Locations.scratch(spark))
    job.restore(read_table(spark, data_dir, "count_changelog"))
    return job.run(stream_table(spark, data_dir, "text_lines")).result()


def merged_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words across two topics, with and without deduplicating mirrored and resent lines."""
    topics = [
        stream_table(spark, data_dir, name) for name in ("text_lines", "second_lines")
    ]
    return (
        DistinctLineWordCount(spark, Locations.scratch(spark))
        .run(union_all(*topics))
        .result()
    )


def run_selected_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the word and FATAL count jobs and return the latest counts in their shared topic."""
    locations = Locations.scratch(spark)
    app = Application(
        spark, "counts", ["words", "fatal"], locations, UNLIMITED_GRACE_MS
    )
    app.run(stream_table(spark, data_dir, "second_lines"), interval_s=None)
    latest = get_latest_counts(spark.read.parquet(locations.topic), "job", "msg_key")
    return latest.drop("count_hex").toDF("job", "out_key", "final_count")


def top_words_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent words in each 65-second window."""
    job = TopWords(spark, Locations.scratch(spark))
    return job.run(stream_table(spark, data_dir, "text_lines")).result()


def flat_map_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each line into one record per word, keeping the line's key and timestamp."""
    lines = with_epoch_ms(read_table(spark, data_dir, "text_lines"))
    exploded = words.explode_words(lines, keep_empty=True)
    return exploded.select("arrival_id", "word_no", "msg_key", "ts_ms", "word")


def word_count_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full word count changelog, with one update per occurrence."""
    return words.build_word_count_updates(read_table(spark, data_dir, "text_lines"))


def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document as the word count jobs do, and join the tokens with spaces."""
    tokens = text.words(col("text"), keep_empty=True)
    documents = spread(read_table(spark, data_dir, "documents")).filter(
        "text IS NOT NULL"
    )
    return documents.select(
        "doc_id",
        size(tokens).alias("word_count"),
        array_join(tokens, " ").alias("words"),
    )


def corpus_word_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a table of each word's total count and document frequency in a stored corpus."""
    counts = words.count_corpus_words(spread(read_table(spark, data_dir, "documents")))
    return write_table(counts, output)


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the words with the sharpest hour-over-hour increase in frequency."""
    return words.find_trending_words(read_table(spark, data_dir, "text_lines"))


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new words per hour, which is the growth rate of the word count's state."""
    return words.compute_vocabulary_growth(read_table(spark, data_dir, "text_lines"))


def fatal_message_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each word in FATAL messages, count the FATAL and non-FATAL records containing it."""
    logs = with_string_fields(
        read_table(spark, data_dir, "log_records"), LEVEL_FIELD, "message"
    )
    logs_with_level = logs.filter(col(LEVEL_FIELD).isNotNull())
    counts = words.count_words_by_label(
        logs_with_level, col("message"), col(LEVEL_FIELD) == FATAL
    )
    fatal_share = col("fatal_records") / (col("fatal_records") + col("other_records"))
    return counts.toDF("word", "fatal_records", "other_records").withColumn(
        "fatal_share", fatal_share
    )


def keyword_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank words by PageRank over the graph of adjacent words (bigrams)."""
    edges = words.build_bigram_edges(spread(read_table(spark, data_dir, "text_lines")))
    return compute_pagerank(edges).withColumnRenamed("node", "word")
