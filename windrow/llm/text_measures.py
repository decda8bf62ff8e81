"""Measures of a text for quality rules, as built-in expressions that need no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    concat_ws,
    flatten,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from windrow.llm.texts import ASCII_WHITESPACE

_NGRAM_SIZE = 3
_POSITION_BITS = 32


def base_text_metrics(text: Column) -> dict[str, Column]:
    """Counts of a non-null text, whose words are parted by ASCII white space.

    ``word_chars`` counts code points in words, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` the lines with a word that equal an earlier line, and ``n_repeat_words`` the
    words inside any run of three words that occurs more than once.
    """
    measures = {
        "n_words": size(_words(text)),
        "word_chars": length(array_join(_words(text), "")),
        "n_symbols": count_matches(text, "[#*$%&|<>]"),
        "n_dup_lines": _evaluate_once(
            non_blank_lines(text), lambda own: size(own) - size(array_distinct(own))
        ),
        "n_repeat_words": _evaluate_once(_words(text), _repeated_words),
    }
    return {name: value.cast("long") for name, value in measures.items()}


def count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def non_blank_lines(text: Column) -> Column:
    """The lines that have a word."""
    return F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{ASCII_WHITESPACE}]")
    )


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(f"[^{ASCII_WHITESPACE}]+"), 0)


def _evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once. Written inside a lambda, it would be computed for every element."""
    return transform(array(value), lambda bound: body(bound))[0]


def _indices(count: Column) -> Column:
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def _repeated_words(words: Column) -> Column:
    """Windows are sorted by a hash, which is cheap, and those that collide by their words."""

    def window(place: Column) -> list[Column]:
        return [
            words[place],
            *(words[place + shift] for shift in range(1, _NGRAM_SIZE)),
        ]

    def hashed(place: Column) -> Column:
        return shiftleft(xxhash64(*window(place)), _POSITION_BITS).bitwiseOR(place)

    def spelled(place: Column) -> Column:
        return struct(concat_ws(" ", *window(place)).alias("key"), place.alias("place"))

    suspects = _duplicate_key_positions(
        transform(_indices(size(words) - _NGRAM_SIZE + 1), hashed),
        key=lambda entry: shiftright(entry, _POSITION_BITS),
        place=lambda entry: entry.bitwiseAND(2**_POSITION_BITS - 1).cast("int"),
    )
    starts = _duplicate_key_positions(
        transform(suspects, spelled),
        key=lambda entry: entry["key"],
        place=lambda entry: entry["place"],
    )
    covered = transform(starts, lambda start: sequence(start, start + _NGRAM_SIZE - 1))
    return size(array_distinct(flatten(covered)))


def _duplicate_key_positions(entries: Column, key: Callable, place: Callable) -> Column:
    def of_sorted(ranked: Column) -> Column:
        firsts = _indices(size(ranked) - 1)
        tied = F.filter(firsts, lambda at: key(ranked[at]) == key(ranked[at + 1]))
        pairs = transform(
            tied, lambda at: array(place(ranked[at]), place(ranked[at + 1]))
        )
        return array_distinct(flatten(pairs))

    return _evaluate_once(sort_array(entries), of_sorted)
