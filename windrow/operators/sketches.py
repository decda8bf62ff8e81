"""Fixed-size sketches for approximate word statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from windrow.functions.times import DAY_MS, HOUR_MS, floor_to, record_ms
from windrow.operators.aggregates import top_per_group
from windrow.operators.words import explode_words
from windrow.storage import checkpoint

# Count-min sketch (Cormode and Muthukrishnan, 2005). With N total occurrences, the probability
# of overestimating a count by more than N / 10,000 is below 0.0001.
_SKETCH_DEPTH = 5
_SKETCH_WIDTH = 2**16


def build_hourly_word_sketches(lines: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of words per hour, with up to ``2 ** precision`` registers."""
    hour = floor_to(record_ms(), HOUR_MS).alias("hour_start")
    sketch = hll_sketch_agg("word", precision).alias("sketch")
    return explode_words(lines).groupBy(hour).agg(sketch)


def distinct_words(sketches: DataFrame) -> DataFrame:
    """Estimate distinct word counts per hour, per day and overall by merging hourly sketches."""
    hour = col("hour_start")
    period_starts = {"hour": hour, "day": floor_to(hour, DAY_MS), "all": lit(0)}
    periods = create_map(
        *[x for grain, start in period_starts.items() for x in (lit(grain), start)]
    )
    return (
        sketches.select(explode(periods).alias("grain", "period_start"), "sketch")
        .groupBy("grain", "period_start")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_words"))
    )


def _hash_to_cells(word: Column) -> list[Column]:
    return [
        row * _SKETCH_WIDTH + pmod(xxhash64(lit(row), word), _SKETCH_WIDTH)
        for row in range(_SKETCH_DEPTH)
    ]


def build_count_min_sketch(counts: DataFrame) -> DataFrame:
    """Build a count-min sketch of word ``occurrences``, with one row per non-empty cell.

    Sketches can be merged by summing per cell.
    """
    cell = explode(array(*_hash_to_cells(col("word")))).alias("cell")
    cell_counts = counts.select(cell, "occurrences")
    return cell_counts.groupBy("cell").agg(F.sum("occurrences").alias("occurrences"))


def estimate_frequencies(sketch: DataFrame, words: DataFrame) -> DataFrame:
    """Return an upper-bound count ``estimate`` for each ``word``, and the exact ``total_words``."""
    counter_cols = [f"reading_{row}" for row in range(_SKETCH_DEPTH)]
    for counter_col, cell in zip(counter_cols, _hash_to_cells(col("word"))):
        # Safe to broadcast: at most _SKETCH_DEPTH * _SKETCH_WIDTH rows, regardless of input size.
        counters = broadcast(sketch.withColumnRenamed("occurrences", counter_col))
        words = words.withColumn("cell", cell).join(counters, "cell", "left")
    first_row = sketch.filter(col("cell") < _SKETCH_WIDTH)
    total = first_row.agg(coalesce(F.sum("occurrences"), lit(0))).scalar()
    estimate = least(*[coalesce(counter_col, lit(0)) for counter_col in counter_cols])
    return words.select("word", estimate.alias("estimate"), total.alias("total_words"))


def merge_heavy_hitters(
    summary: DataFrame | None, counts: DataFrame, capacity: int
) -> DataFrame:
    """Merge word ``occurrences`` into a Misra-Gries summary of at most ``capacity`` rows.

    Each ``estimate`` undercounts by at most ``total_words / capacity``, regardless of input order
    or batching (Agarwal et al., "Mergeable Summaries", 2012).
    """
    counters = counts.select(
        "word", col("occurrences").alias("estimate"), "occurrences"
    )
    total = 0
    if summary is not None:
        counters = counters.unionByName(
            summary.select("word", "estimate"), allowMissingColumns=True
        )
        total = summary.agg(F.max("total_words")).collect()[0][0] or 0
    merged = checkpoint(
        counters.groupBy("word").agg(
            *[F.sum(n).alias(n) for n in ("estimate", "occurrences")]
        )
    )
    total += merged.agg(F.sum("occurrences")).collect()[0][0] or 0
    top_words = merged.orderBy(desc("estimate"), "word").limit(capacity)
    decrement = top_words.agg(
        when(count("*") == capacity, F.min("estimate")).otherwise(0)
    ).scalar()
    return top_words.select(
        "word",
        (col("estimate") - decrement).alias("estimate"),
        lit(total).cast("long").alias("total_words"),
    )


def heavy_words(summary: DataFrame, capacity: int, min_share: float) -> DataFrame:
    """Return the words in ``summary`` that may make up at least ``min_share`` of all words."""
    return summary.filter(
        col("estimate") >= col("total_words") * (min_share - 1 / capacity)
    )


def sample_per_key(df: DataFrame, key: str, size: int, seed: int = 0) -> DataFrame:
    """Sample ``size`` rows per key uniformly by keeping the smallest ``arrival_id`` hashes.

    Samples are mergeable: resampling a sample with new rows equals sampling the combined input.
    """
    sample_hash = xxhash64(lit(seed), "arrival_id")
    return top_per_group(df, [key], [sample_hash], size).drop("place")
