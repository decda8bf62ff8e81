"""Log template mining without predefined masking rules.

Messages are tokenized on whitespace and generalized in three steps, each of which runs on the
deduplicated output of the previous step:

1. Rare tokens, such as ids, become wildcards.
2. Tokens that often occur in variable contexts, such as small numbers, become wildcards.
3. A short n-gram becomes a wildcard if many templates differ only in that n-gram.

Each step uses counts per token or context, so no pairwise message comparison is needed.
"""

import re
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    explode,
    get,
    lead,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sort_array,
    struct,
    when,
    xxhash64,
)

from windrow.functions.windows import Windows
from windrow.operators.windows import count_per_window, with_window_end
from windrow.sizing import look_up
from windrow.storage import checkpoint

WILDCARD = "<*>"

_CONTEXT_OFFSETS = (-2, -1, 1, 2)
_MIN_WILDCARD_RATIO = 0.1
_PHRASE_LENGTHS = [1, 2, 3]


def learn_templates(
    messages: DataFrame, min_records: int = 3, min_fillers: int = 5
) -> DataFrame:
    """Return the ``template`` for each distinct ``message``, given its count in ``records``.

    A token is rare if it occurs fewer than ``min_records`` times. A context is variable if at
    least ``min_fillers`` distinct values occur in it.
    """
    steps = [
        partial(_mask_rare_tokens, min_records=min_records),
        partial(_mask_variable_tokens, min_fillers=min_fillers),
        partial(_mask_variable_ngram, min_fillers=min_fillers),
    ]
    texts = messages.select(col("message").alias("text"), "records")
    return _apply_masking_steps(texts, steps).toDF("message", "template")


def count_templates(events: DataFrame, windows: Windows) -> DataFrame:
    """Mine templates from ``message`` and count the ``records`` per template and window."""
    message_counts = checkpoint(count_per_window(events, windows, "message"))
    template_counts = (
        message_counts.join(learn_templates(message_counts), "message")
        .groupBy("template", "window_start")
        .agg(F.sum("records").alias("records"), F.min("message").alias("example"))
    )
    wildcard_count = regexp_count("template", lit(re.escape(WILDCARD))).alias("slots")
    return with_window_end(template_counts, windows).select(
        "template", wildcard_count, "window_start", "window_end", "records", "example"
    )


def _apply_masking_steps(
    texts: DataFrame, steps: list[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the masking steps in order, mapping each distinct ``text`` to its ``template``."""
    distinct_texts = checkpoint(
        texts.groupBy("text")
        .agg(F.sum("records").alias("records"))
        .withColumn("text_no", monotonically_increasing_id())
    ).withColumn("tokens", regexp_extract_all("text", lit(r"(?U)\S+"), 0))
    step, *remaining_steps = steps
    masked = distinct_texts.join(step(distinct_texts), "text_no", "left").select(
        "text",
        "records",
        array_join(coalesce("masked", "tokens"), " ").alias("template"),
    )
    if not remaining_steps:
        return masked.drop("records")
    masked = checkpoint(masked).toDF("source", "records", "text")
    final_templates = look_up(
        masked, checkpoint(_apply_masking_steps(masked, remaining_steps)), ["text"]
    )
    return final_templates.select(col("source").alias("text"), "template")


def _explode_tokens() -> Column:
    return posexplode("tokens").alias("place", "token")


def _assemble_masked_text(tokens: DataFrame, should_mask: Column) -> DataFrame:
    masked_token = when(should_mask, WILDCARD).otherwise(col("token")).alias("part")
    ordered_tokens = sort_array(collect_list(struct("place", masked_token))).getField(
        "part"
    )
    return tokens.groupBy("text_no").agg(ordered_tokens.alias("masked"))


def _find_variable_contexts(context_values: DataFrame, min_fillers: int) -> DataFrame:
    """Return the contexts with at least ``min_fillers`` distinct values, and their ``count``."""
    return checkpoint(
        context_values.groupBy("context").count().filter(col("count") >= min_fillers)
    )


def _mask_rare_tokens(texts: DataFrame, min_records: int) -> DataFrame:
    tokens = texts.select("text_no", "records", _explode_tokens())
    support = tokens.groupBy("token").agg(F.sum("records").alias("support"))
    frequent_tokens = checkpoint(support.filter(col("support") >= min_records))
    return _assemble_masked_text(
        look_up(tokens, frequent_tokens, ["token"], "left"), col("support").isNull()
    )


def _mask_variable_tokens(texts: DataFrame, min_fillers: int) -> DataFrame:
    # Pad the start and end of a message with the empty string, which is never a token.
    context_tokens = [
        coalesce(get("tokens", col("place") + offset), lit(""))
        for offset in _CONTEXT_OFFSETS
    ]
    tokens = texts.select("*", _explode_tokens()).select(
        "text_no", "place", "token", xxhash64(*context_tokens).alias("context")
    )
    text_count = count_distinct("text_no").alias("uses")
    context_values = checkpoint(tokens.groupBy("context", "token").agg(text_count))
    variable_contexts = _find_variable_contexts(context_values, min_fillers)
    wildcard_ratio = F.sum(when(col("count").isNotNull(), col("uses"))) / F.sum("uses")
    variable_tokens = checkpoint(
        look_up(context_values, variable_contexts, ["context"], "left")
        .groupBy("token")
        .agg(wildcard_ratio.alias("share"))
        .filter(col("share") >= _MIN_WILDCARD_RATIO)
    )
    return _assemble_masked_text(
        look_up(tokens, variable_tokens, ["token"], "left"), col("share").isNotNull()
    )


def _extract_ngrams(texts: DataFrame) -> DataFrame:
    """Extract short wildcard-free n-grams, with a hash of all surrounding tokens as ``context``.

    Prefix and suffix hashes are computed incrementally, so runtime is linear in the text length.
    """
    position, size = col("place"), col("size")
    text_window = Window.partitionBy("text_no").orderBy("place")
    running_window = text_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    forward_hash = xxhash64(position, "token")
    backward_hash = xxhash64(size - position, "token")
    tokens = texts.select(
        "text_no", F.size("tokens").alias("size"), _explode_tokens()
    ).withColumns(
        {
            "before": bit_xor(forward_hash)
            .over(running_window)
            .bitwiseXOR(forward_hash),
            "after": bit_xor(backward_hash)
            .over(full_window)
            .bitwiseXOR(bit_xor(backward_hash).over(running_window)),
        }
    )

    def hash_context(length: int) -> Column:
        has_wildcard = bool_or(col("token") == WILDCARD).over(
            text_window.rowsBetween(0, length - 1)
        )
        is_candidate = (
            (position + length <= size) & (2 * length <= size) & ~has_wildcard
        )
        return when(
            is_candidate,
            xxhash64("before", lead("after", length - 1).over(text_window)),
        )

    contexts = map_from_arrays(
        lit(_PHRASE_LENGTHS), array(*map(hash_context, _PHRASE_LENGTHS))
    )
    return (
        tokens.withColumn("contexts", contexts)
        .select("text_no", "place", explode("contexts").alias("length", "context"))
        .filter("context IS NOT NULL")
    )


def _mask_variable_ngram(texts: DataFrame, min_fillers: int) -> DataFrame:
    ngrams = checkpoint(_extract_ngrams(texts))
    variable_contexts = _find_variable_contexts(ngrams, min_fillers)
    best_ngram = F.min(struct(-col("count"), "length", "place")).alias("best")
    selected_ngrams = (
        look_up(ngrams, variable_contexts, ["context"])
        .groupBy("text_no")
        .agg(best_ngram)
    )

    position = col("best.place")
    length = col("best.length")
    suffix = F.slice("tokens", position + length + 1, F.size("tokens"))
    masked = concat(F.slice("tokens", 1, position), lit([WILDCARD]), suffix)
    return texts.join(selected_ngrams, "text_no").select(
        "text_no", masked.alias("masked")
    )
