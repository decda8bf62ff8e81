"""Approximate aggregations and samples backed by bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from windrow.operators import sketches
from windrow.operators.words import count_words, explode_words
from windrow.sources.tables import read_table, stream_table
from windrow.storage import write_table
from windrow.streaming import approximate
from windrow.streaming.job import Locations


def approx_distinct_words(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct word counts per hour, per day and overall from stored hourly sketches."""
    hourly_sketches = sketches.build_hourly_word_sketches(
        read_table(spark, data_dir, "text_lines")
    )
    return sketches.distinct_words(write_table(hourly_sketches, output))


def approx_word_frequencies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate how often one topic's words occur in another, using a stored count-min sketch."""
    sketch = sketches.build_count_min_sketch(
        count_words(read_table(spark, data_dir, "text_lines"))
    )
    query_words = (
        explode_words(read_table(spark, data_dir, "second_lines"))
        .select("word")
        .distinct()
    )
    return sketches.estimate_frequencies(write_table(sketch, output), query_words)


def approx_heavy_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a stream's heavy-hitter words (0.1% threshold) using a fixed number of counters."""
    job = approximate.HeavyHitterWords(spark, Locations.scratch(spark))
    return job.run(stream_table(spark, data_dir, "text_lines")).result()


def approx_distinct_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct requests and hosts with FATAL records per window."""
    job = approximate.ApproxFatalDistinctCounts(spark, Locations.scratch(spark))
    return job.run(stream_table(spark, data_dir, "log_records")).result()


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of logged durations per service and hour."""
    job = approximate.DurationQuantiles(spark, Locations.scratch(spark))
    return job.run(stream_table(spark, data_dir, "log_records")).result()


def sample_records_per_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a uniform sample of 100 records per log level."""
    job = approximate.LevelSample(spark, Locations.scratch(spark))
    return job.run(stream_table(spark, data_dir, "log_records")).result()
