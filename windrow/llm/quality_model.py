"""Score document quality from text and site statistics using hierarchical empirical Bayes.

A logistic classifier scores each text. Scores are aggregated by path, by host and globally, and the
between-group variance determines how much weight a group's mean receives. The posterior for a
document's path, shrunk toward its host and in turn toward the corpus, then replaces the
classifier's prior. The site therefore decides borderline cases, while confident predictions hold.
"""

from dataclasses import dataclass
from math import log, log1p
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, lit, xxhash64

from windrow.llm.examples import with_label
from windrow.llm.texts import make_sliced_udf, sanitized_text
from windrow.llm.urls import url_host, url_section
from windrow.sizing import look_up
from windrow.storage import checkpoint

_PROSE_PUNCTUATION = ".,;:'\"()-?"
_CHARACTER_CLASSES = [
    list(characters.encode())
    for characters in (
        ascii_uppercase,
        digits,
        _PROSE_PUNCTUATION,
        "".join(char for char in punctuation if char not in _PROSE_PUNCTUATION),
    )
]
_NEWTON_STEPS = 25
_MAX_PRIOR_STRENGTH = 1e6
_EPSILON = 1e-6


def text_features(text: bytes) -> list[float]:
    """Extract language-agnostic features: word count, word length, repetition and character mix."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)

    def duplicate_ratio(distinct: set, count: int) -> float:
        return 1 - len(distinct) / count if count > 0 else 0.0

    return [
        log1p(len(words)),
        log1p(len(text) / max(len(words), 1)),
        duplicate_ratio(set(words), len(words)),
        duplicate_ratio(set(zip(words, words[1:], words[2:])), len(words) - 2),
        duplicate_ratio(set(lines), len(lines)),
        *(
            (byte_counts[codes].sum() / max(len(text), 1)) ** 0.5
            for codes in _CHARACTER_CLASSES
        ),
    ]


@dataclass(frozen=True)
class Classifier:
    """Logistic regression on ``text_features``, with its training data's positive class prior."""

    weights: list[float]
    intercept: float
    prior: float

    def log_odds(self, features: Column) -> Column:
        terms = (features[i] * weight for i, weight in enumerate(self.weights))
        return sum(terms, lit(self.intercept))


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column | None = None,
    path: Column | None = None,
    threshold: float = 0.5,
    max_examples: int = 50_000,
) -> DataFrame:
    """Score every row of ``docs``, training on ``labels`` (``doc_id``, ``quality``) for a subset.

    ``host`` and ``path`` are column expressions over ``docs``. They default to the host and the
    first directory of the ``url`` column.

    Returns ``doc_id``, ``host``, ``path``, the classifier's ``text_score``, the leave-one-out
    ``host_quality`` and ``path_quality``, the combined ``score``, and ``kept``, true if the score
    is at least ``threshold``. Other columns are ignored. The classifier is fitted on a hash-based
    sample of at most ``max_examples`` labelled documents; site statistics use all documents.

    A null host becomes an empty string and uses the corpus mean as its prior. If an id has
    conflicting labels, the positive one takes precedence. Null text is scored as empty, long text
    is not truncated, and duplicate rows each count. With no labels every score is 0.5, and empty
    input returns no rows.
    """

    def featurize(texts: pa.Array) -> list[list[float]]:
        return list(map(text_features, texts.to_pylist()))

    site_cols = [
        coalesce(url_host(col("url")) if host is None else host, lit("")).alias("host"),
        coalesce(url_section(col("url")) if path is None else path, lit("")).alias(
            "path"
        ),
    ]
    features = make_sliced_udf(featurize, "ARRAY<DOUBLE>")(
        sanitized_text().cast("binary")
    )
    features_df = checkpoint(
        docs.select("doc_id", *site_cols, features.alias("features"))
    )
    train_df = with_label(
        features_df.select("doc_id", "features"), labels, "quality", max_examples
    )
    classifier = fit_classifier(train_df, max_examples)

    log_odds = classifier.log_odds(col("features"))
    scored_df = features_df.withColumns(
        {"log_odds": log_odds, "text_score": _sigmoid(log_odds)}
    )
    posteriors_df = with_site_posteriors(scored_df.drop("features"))

    log_likelihood_ratio = col("log_odds") - log(
        classifier.prior / (1 - classifier.prior)
    )
    score = _sigmoid(log_likelihood_ratio + _logit(col("path_quality")))
    return posteriors_df.withColumns({"score": score, "kept": score >= threshold}).drop(
        "log_odds"
    )


def fit_classifier(train_df: DataFrame, max_examples: int) -> Classifier:
    """Fit ridge logistic regression of ``label`` on standardised ``features`` (Newton's method)."""
    sample = (
        train_df.orderBy(xxhash64("doc_id"), "features").limit(max_examples).toArrow()
    )
    if not sample.num_rows:
        return Classifier([], 0.0, 0.5)
    targets = sample["label"].to_numpy().astype(float)
    features = pc.list_flatten(sample["features"]).to_numpy().reshape(len(targets), -1)
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.01)
    design = np.column_stack([(features - mean) / scale, np.ones(len(targets))])

    params = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(design @ params / 2)) / 2
        hessian = (design.T * probs * (1 - probs)) @ design + np.eye(len(params))
        params -= np.linalg.solve(hessian, design.T @ (probs - targets) + params)
    weights = params[:-1] / scale
    prior = float(targets.sum() + 1) / (len(targets) + 2)
    return Classifier(weights.tolist(), float(params[-1] - weights @ mean), prior)


def with_site_posteriors(scored_df: DataFrame) -> DataFrame:
    """Add ``host_quality`` and ``path_quality`` columns.

    The input should be materialized and contain ``host``, ``path`` and ``text_score``. Both new
    columns are leave-one-out beta posterior means, so a row's own score is not counted twice when
    combined with them. Rows with an empty host belong to no site and get the global mean.
    """
    n, path_sum = col("n"), col("good")
    aggregations = [F.count("*").alias("n"), F.sum("text_score").alias("good")]
    all_paths_df = checkpoint(scored_df.groupBy("host", "path").agg(*aggregations))
    global_mean = lit(
        all_paths_df.agg((F.sum(path_sum) + 1) / (F.sum(n) + 2)).first()[0] or 0.5
    )

    host_n = col("host_n")
    host_sum = col("host_good")
    with_host_df = all_paths_df.filter("host != ''")
    hosts_df = checkpoint(
        with_host_df.groupBy("host").agg(
            F.sum(n).alias("host_n"), F.sum(path_sum).alias("host_good")
        )
    )
    paths_df = checkpoint(look_up(with_host_df, hosts_df, ["host"]))
    total_host_n = lit(hosts_df.agg(F.sum(host_n)).first()[0] or 1)
    host_strength = _estimate_prior_strength(
        hosts_df, host_n, host_sum, global_mean, total_host_n
    )
    path_strength = _estimate_prior_strength(
        paths_df, n, path_sum, host_sum / host_n, host_n
    )

    def shrink_mean(
        prior: Column, strength: Column | float, total: Column, count: Column
    ) -> Column:
        return coalesce((strength * prior + total) / (strength + count), global_mean)

    score = col("text_score")
    path_prior = shrink_mean(
        global_mean, host_strength, host_sum - path_sum, host_n - n
    )
    # A path may differ from its host, and the host estimate is uncertain, so the two variances add.
    path_prior_strength = 1 / (1 / path_strength + 1 / (host_strength + host_n - n))
    return look_up(scored_df, paths_df, ["host", "path"], "left").select(
        *scored_df.columns,
        shrink_mean(global_mean, host_strength, host_sum - score, host_n - 1).alias(
            "host_quality"
        ),
        shrink_mean(path_prior, path_prior_strength, path_sum - score, n - 1).alias(
            "path_quality"
        ),
    )


def _estimate_prior_strength(
    groups_df: DataFrame,
    n: Column,
    score_sum: Column,
    parent_mean: Column,
    parent_n: Column,
) -> float:
    """Estimate the parent mean's weight as a document pseudo-count, by the method of moments.

    The prior is strong when sampling noise explains the between-group variance, and weak otherwise.
    """
    variance = parent_mean * (1 - parent_mean) * (1 - n / parent_n)
    excess_variance, scale = groups_df.agg(
        F.sum(n * (score_sum / n - parent_mean) ** 2 - variance),
        F.sum((n - 1) * variance),
    ).first()
    if not scale or excess_variance <= 0:
        return _MAX_PRIOR_STRENGTH
    return min(max(scale / excess_variance - 1, 1.0), _MAX_PRIOR_STRENGTH)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _logit(probability: Column) -> Column:
    return F.log((probability + _EPSILON) / (1 - probability + _EPSILON))
