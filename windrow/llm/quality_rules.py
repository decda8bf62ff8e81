"""Quality rules as a short-circuit cascade, in built-in expressions only.

A document is rejected by the first rule that it breaks, and later rules are not computed for it.
So the rules are timed on a sample, and those that reject most for their cost go first. The order
decides the cost and which rule is named, never whether a document is kept.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    isnull,
    lit,
    reflect,
    size,
    try_divide,
    when,
)

from windrow.llm.examples import deterministic_uniform
from windrow.llm.text_measures import base_text_metrics, count_matches, non_blank_lines
from windrow.llm.texts import ASCII_WHITESPACE, sanitized_text


class Rule(NamedTuple):
    name: str
    rejects: Column


class RuleEstimate(NamedTuple):
    """A rule's time per document, and the share that it rejects of the documents that reach it."""

    rule: Rule
    nanoseconds: float
    selectivity: float


def base_rules(measures: Mapping[str, Column]) -> list[Rule]:
    """Fewer than 50 words, or more than half of them in repeated runs of three."""
    return [
        Rule("few_words", measures["n_words"] < 50),
        Rule("repeated_words", 2 * measures["n_repeat_words"] > measures["n_words"]),
    ]


def standard_rules(measures: Mapping[str, Column] | None = None) -> list[Rule]:
    """The ``base_rules`` and common signs of text that is not prose.

    Each rule computes what it needs from ``text``. Where the ``base_measures`` are columns already,
    pass those, and the rules that read them cost next to nothing.
    """
    text = sanitized_text()
    measures = measures or base_text_metrics(text)
    n_words = measures["n_words"]
    n_lines = size(non_blank_lines(text))
    letterless = rf"(?<![^{ASCII_WHITESPACE}])[^\p{{L}}{ASCII_WHITESPACE}]++(?![^{ASCII_WHITESPACE}])"
    return [
        *base_rules(measures),
        Rule(
            "word_length", ~try_divide(measures["word_chars"], n_words).between(2, 12)
        ),
        Rule("symbols", measures["n_symbols"] > 0.1 * n_words),
        Rule("duplicate_lines", measures["n_dup_lines"] > 0.5 * n_lines),
        Rule("letterless_words", count_matches(text, letterless) > 0.3 * n_words),
        Rule("capitals", count_matches(text, r"\p{Lu}{2,}") > 0.5 * n_words),
        Rule("bullet_lines", count_matches(text, r"(?md)^ *[-*•] ") > 0.9 * n_lines),
        Rule(
            "cut_off_lines",
            count_matches(text, r"(?md)(?:\.\.\.|…)[ \r]*$") > 0.3 * n_lines,
        ),
        Rule("placeholder", text.rlike("(?i)lorem ipsum")),
    ]


def estimate_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_size: int = 2_000
) -> list[RuleEstimate]:
    """The rules in the order of rejections per cost, measured on about ``sample_size`` documents.

    Each next rule is chosen on the documents that pass those before it, so a rule that only
    repeats another's verdicts goes to the end. Rules that reject nothing go by cost, and without
    any sample the given order stays.
    """
    sample = docs.filter(
        deterministic_uniform("doc_id", "text") <= sample_size / max(docs.count(), 1)
    )
    # The elements of an array are computed in order, so each rule runs between two clock readings.
    clock = reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")
    steps = [
        step for rule in rules for step in (when(rule.rejects, 1).otherwise(0), clock)
    ]
    trace = col("trace")
    numbers = range(len(rules))
    outcomes = (
        sample.select(array(clock, *steps).alias("trace"))
        .groupBy(array(*(trace[2 * n + 1] for n in numbers)).alias("broken"))
        .agg(
            count("*").alias("documents"),
            array(*(F.sum(trace[2 * n + 2] - trace[2 * n]) for n in numbers)).alias(
                "times"
            ),
        )
        .collect()
    )
    sampled = max(1, sum(outcome.documents for outcome in outcomes))
    costs = {
        n: max(1, sum(outcome.times[n] for outcome in outcomes) / sampled)
        for n in numbers
    }

    estimates = []
    while costs:
        reaching = max(1, sum(outcome.documents for outcome in outcomes))
        shares = {
            n: sum(o.documents * o.broken[n] for o in outcomes) / reaching
            for n in costs
        }
        best = max(costs, key=lambda n: (shares[n] / costs[n], -costs[n]))
        estimates.append(RuleEstimate(rules[best], costs.pop(best), shares[best]))
        outcomes = [outcome for outcome in outcomes if not outcome.broken[best]]
    return estimates


def first_failed_rule(rules: Sequence[Rule]) -> Column:
    """The name of the first rule that rejects, or null. No rule after that one is computed."""
    names = [when(rule.rejects, rule.name) for rule in rules]
    return coalesce(*names, lit(None).cast("string"))


def apply_rules(
    docs: DataFrame, rules: Sequence[Rule] | None = None, sample_size: int = 2_000
) -> DataFrame:
    """Add ``rejected_by``, a rule that the document breaks, and ``kept``, true if there is none.

    A rule that gives null does not reject. Under the ``standard_rules``, a null or empty text has
    too few words. Every row is judged on its own and whole, also a repeated or very long one, and
    an empty table gives no rows. Columns named like the results are replaced.
    """
    estimates = estimate_rules(
        docs, standard_rules() if rules is None else rules, sample_size
    )
    cascade = first_failed_rule([estimate.rule for estimate in estimates])
    return docs.withColumn("rejected_by", cascade).withColumn(
        "kept", isnull("rejected_by")
    )
