"""Staged exact deduplication: compare by length, then prefix hash, then full hash.

A document with a unique key at any stage needs no further checks. Only the remaining candidates are
re-read and hashed in full. Grouping shuffles keys and counts, never the text.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    isnull,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from windrow.llm.survivors import mark_canonical_rows, row_key, keep_canonical_rows
from windrow.llm.texts import ASCII_WHITESPACE, sanitized_text
from windrow.sizing import look_up
from windrow.storage import checkpoint

PREFIX_CHARS = 256
_BLOOM_FILTER_WORDS = 2**21
_BLOCKING_KEY = ["length", "prefix_hash"]


def normalised_text() -> Column:
    """Collapse each run of ASCII whitespace in the text to a single space."""
    # Skip single spaces, which are by far the most common runs and need no replacement.
    return regexp_replace(
        sanitized_text(), f"[{ASCII_WHITESPACE}](?:[{ASCII_WHITESPACE}]+|(?<! ))", " "
    )


def find_exact_duplicates(
    docs: DataFrame,
    prefix_chars: int = PREFIX_CHARS,
    extras: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``extras`` for each input row.

    Documents are duplicates if their ``normalised_text`` matches, so null and empty texts form one
    group. Each group keeps its smallest ``doc_id``, with nulls last and ties broken by a hash of
    the text. Identical rows all count toward ``group_size`` and get the same result. Texts are
    compared in full regardless of length, and empty input returns no rows. ``extras`` are
    expressions over ``docs`` to include in the output; other columns are ignored.
    """
    unique_df, candidates_df = _split_and_verify_candidates(
        docs, prefix_chars, extras or {}
    )
    unique_defaults = {
        "keep_id": col("doc_id"),
        "group_size": lit(1),
        "kept": lit(True),
    }
    columns = ["doc_id", *unique_defaults, *(["extras.*"] if extras else [])]
    return candidates_df.select(*columns).union(
        unique_df.withColumns(unique_defaults).select(*columns)
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return the rows ``find_exact_duplicates`` keeps, unchanged. Identical rows appear once."""
    _, candidates_df = _split_and_verify_candidates(docs, prefix_chars, {})
    return keep_canonical_rows(docs, candidates_df)


def _split_and_verify_candidates(
    docs: DataFrame, prefix_chars: int, extras: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows that are unique by length and prefix, and dedup results for the rest."""
    extra_columns = [value.alias(name) for name, value in extras.items()]
    extras_struct = [struct(*extra_columns).alias("extras")] if extra_columns else []

    def compute_blocking_keys(df: DataFrame, *columns: Column) -> DataFrame:
        texts_df = df.select(
            "doc_id", normalised_text().alias("text"), *extras_struct, *columns
        )
        prefix_hash = xxhash64(substring("text", 1, prefix_chars))
        return texts_df.withColumns(
            {"length": octet_length("text"), "prefix_hash": prefix_hash}
        )

    keys_df = checkpoint(compute_blocking_keys(docs).drop("text"))
    same_length_df = look_up(
        keys_df, _shared(keys_df, ["length"]), ["length"], "left_semi"
    )
    duplicate_keys_df = _shared(same_length_df, _BLOCKING_KEY)
    with_counts_df = look_up(keys_df, duplicate_keys_df, _BLOCKING_KEY, "left")

    prefiltered_df = compute_blocking_keys(
        _bloom_filter_by_id(docs, with_counts_df.filter("count > 1")), *row_key()
    )
    hashed_df = checkpoint(
        prefiltered_df.withColumn("full_hash", unhex(sha2("text", 256))).drop("text")
    )
    candidates_df = look_up(hashed_df, duplicate_keys_df, _BLOCKING_KEY, "left_semi")
    return with_counts_df.filter(isnull("count")), mark_canonical_rows(
        candidates_df, "full_hash"
    )


def _shared(df: DataFrame, keys: list[str]) -> DataFrame:
    return checkpoint(df.groupBy(*keys).count().filter("count > 1"))


def _bloom_filter_by_id(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Filter ``docs`` to the IDs in ``wanted``, plus false positives, using a bounded Bloom filter.

    Joining on the IDs directly would shuffle the text once they are too large to broadcast. A
    saturated filter only causes more documents to be hashed.
    """
    word_index = pmod(xxhash64("doc_id"), lit(_BLOOM_FILTER_WORDS))
    bitmask = expr(
        " | ".join(f"shiftleft(1L, hash(doc_id, {seed}) & 63)" for seed in range(2))
    )
    bloom_df = checkpoint(
        wanted.groupBy(word_index.alias("word")).agg(bit_or(bitmask).alias("bits"))
    )
    might_contain = (word_index == bloom_df["word"]) & (
        bloom_df["bits"].bitwiseAND(bitmask) == bitmask
    )
    return docs.join(broadcast(bloom_df), might_contain, "left_semi")
