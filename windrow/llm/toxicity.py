"""Sentence-level toxicity scoring, trained on document labels with multiple-instance learning.

A document is toxic if any of its sentences is, so sentence scores are combined with noisy-OR.
Sentence features (cues) are whole words and character n-grams, which generalize to other forms of a
word. A feature is counted once per distinct word in the sentence that contains it. Scores depend
only on the text, and length alone never increases a score.
"""

import re
import sys
import unicodedata
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    desc,
    explode,
    lit,
    log,
    regexp_extract_all,
    size,
    when,
)

from windrow.llm import noisy_or
from windrow.llm.examples import deterministic_uniform, with_label
from windrow.llm.texts import (
    make_sliced_udf,
    prepare_workers,
    resident,
    iter_slices,
    sanitized_text,
)
from windrow.storage import checkpoint

THRESHOLD = 0.7
_GRAM_LENGTHS = (4, 6)
# Feature selection thresholds: toxic-to-clean frequency ratio (lift) and log-likelihood ratio.
_MIN_LIFT = 8
_MIN_SIGNIFICANCE = 8.0
# The ridge penalty on a feature's weight is this value divided by the feature's significance.
_PENALTY = 20.0

_SENTENCE_END = re.compile(r"[.!?\n。！？](?:(?<=[.!?])\s+|(?<![.!?])\s*)")
_PREDICTION_SCHEMA = (
    "score DOUBLE, sentences ARRAY<STRUCT<start: BIGINT, end: BIGINT, score: DOUBLE>>"
)
_WORD_COUNTS_SCHEMA = pa.schema(
    {"word": pa.string(), "toxic": pa.int64(), "total": pa.int64()}
)


@dataclass(frozen=True)
class ToxicityModel:
    """Feature weights and the noisy-OR leak hazard. A space in a feature marks a word boundary."""

    weights: dict[str, float]
    leak: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 1_000_000,
    max_features: int = 50_000,
    sample_size: int = 1_000_000,
    toxic_weight: float = 5,
) -> ToxicityModel:
    """Train a model on the documents with a ``toxic`` value in ``labels``, joined on ``doc_id``.

    Features are counted over at most roughly ``max_examples`` labeled documents, and the
    ``max_features`` most significant are selected. Weights are fitted on a sample of whole
    documents from that set, sized so that documents plus feature occurrences total at most roughly
    ``sample_size``. Toxic documents are rare, so each is weighted by ``toxic_weight``.

    Null labels are ignored, and conflicting labels resolve to toxic. Unless both classes are
    present, the model has no features and scores every text 0.
    """
    prepare_workers(docs.sparkSession)
    examples_df = with_label(
        docs.select("doc_id", "text"), labels, "toxic", max_examples
    )
    examples_df = examples_df.withColumn("text", sanitized_text())
    significance = _select_features(examples_df, max_features)
    if not significance:
        return ToxicityModel({}, leak=0.0)
    bags = _sample_bags(examples_df, list(significance), sample_size)
    penalties = _PENALTY / np.array(list(significance.values()))
    weights, leak = noisy_or.fit(bags, penalties, toxic_weight)
    return ToxicityModel(
        {f: w for f, w in zip(significance, weights.tolist()) if w > 0}, leak
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, min_sentence: float = 0.1
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the ``sentences`` scoring at least ``min_sentence``.

    Each sentence has ``start`` and exclusive ``end`` offsets in code points, and its own ``score``.
    Null or empty text has no sentences and is scored with the leak probability. Each row is scored
    independently and in full, including duplicate and very long rows. Empty input returns no rows.
    Existing ``score`` and ``sentences`` columns are overwritten.
    """
    prediction = _prediction_column(model, min_sentence)
    return docs.withColumns({name: prediction[name] for name in ("score", "sentences")})


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that ``score_toxicity`` scores below ``threshold``, unchanged."""
    return docs.filter(
        _prediction_column(model, min_sentence=np.inf)["score"] < threshold
    )


@cache
def _normalisation_table() -> np.ndarray:
    """Map each code point to its lowercase if it is a letter, mark or number, else to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    normalised = (
        c.lower()[0] if unicodedata.category(c)[0] in "LMN" else " " for c in characters
    )
    return np.fromiter(map(ord, normalised), "<u4")


def _normalise_text(text: str) -> str:
    return str(
        _normalisation_table().take(np.frombuffer(text.encode("utf-32-le"), "<u4")),
        "utf-32-le",
    )


class _FeatureMatcher:
    def __init__(self, features: Sequence[str]):
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for feature_id, feature in enumerate(features):
            self._automaton.add_word(feature, feature_id)
        self._automaton.make_automaton()

    def find(self, text: str) -> tuple[list[int], np.ndarray, np.ndarray]:
        """Return the sentence boundaries and parallel arrays of sentence IDs and feature IDs.

        Each (sentence, feature) pair appears once per distinct word that contains the feature.
        """
        normalised = _normalise_text(f" {text} ")
        matches = list(self._automaton.iter(normalised)) if len(self._automaton) else []
        if not matches:
            return [], np.empty(0, np.int64), np.empty(0, np.int64)
        sentence_starts = [0, *(match.end() for match in _SENTENCE_END.finditer(text))]
        occurrences, word_end = set(), 0
        for end_index, feature_id in matches:
            if end_index > word_end:
                word_start = normalised.rindex(" ", 0, end_index)
                word_end = normalised.index(" ", end_index)
                # Padding shifts offsets by one, so the preceding space has the word's text offset.
                word = normalised[word_start:word_end]
                sentence_id = bisect_right(sentence_starts, word_start) - 1
            occurrences.add((sentence_id, feature_id, word))
        return [*sentence_starts, len(text)], *np.array(
            sorted(occurrence[:2] for occurrence in occurrences)
        ).T


def _prediction_column(model: ToxicityModel, min_sentence: float) -> Column:
    weights = np.array(list(model.weights.values()))

    def predict(matcher: _FeatureMatcher, text: str) -> tuple:
        boundaries, sentence_ids, feature_ids = matcher.find(text)
        hazards = noisy_or.hazard(np.bincount(sentence_ids, weights[feature_ids]))
        scores = noisy_or.probability(hazards)
        flagged_sentences = []
        for sentence_id in np.flatnonzero(scores >= min_sentence):
            start, end = boundaries[sentence_id : sentence_id + 2]
            flagged_sentences.append(
                (start, start + len(text[start:end].rstrip()), scores[sentence_id])
            )
        return noisy_or.probability(model.leak + hazards.sum()), flagged_sentences

    def predict_batch(texts: pa.Array) -> list[tuple]:
        matcher = resident(_FeatureMatcher, tuple(model.weights))
        return [predict(matcher, text) for text in texts.to_pylist()]

    return make_sliced_udf(predict_batch, _PREDICTION_SCHEMA)(sanitized_text())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's toxic and total document frequency for every slice of examples."""
    for batch in batches:
        for batch_slice in iter_slices(batch["text"]):
            toxic_counts, total_counts = Counter(), Counter()
            for example in batch[batch_slice].to_pylist():
                words = set(_normalise_text(example["text"]).split())
                total_counts.update(words)
                toxic_counts.update(words if example["label"] else ())
            columns = [
                list(total_counts),
                [toxic_counts.get(word, 0) for word in total_counts],
                list(total_counts.values()),
            ]
            yield pa.record_batch(columns, schema=_WORD_COUNTS_SCHEMA)


def _select_features(examples_df: DataFrame, max_features: int) -> dict[str, float]:
    """Return the features strongly overrepresented in toxic documents, with their significance."""
    sum_exprs = [F.sum(name).alias(name) for name in ("toxic", "total")]
    partial_counts_df = examples_df.mapInArrow(
        _count_words, "word STRING, toxic BIGINT, total BIGINT"
    )
    word_counts_df = checkpoint(partial_counts_df.groupBy("word").agg(*sum_exprs))
    n_toxic_words, n_words = word_counts_df.agg(*sum_exprs).first()
    if not n_toxic_words or n_toxic_words == n_words:
        return {}

    padded_word = concat(lit(" "), "word", lit(" "))
    ngrams = [
        regexp_extract_all(padded_word, lit(f"(?=(.{{{n}}}))")) for n in _GRAM_LENGTHS
    ]
    features_df = word_counts_df.withColumn(
        "cue", explode(array_distinct(concat(array(padded_word), *ngrams)))
    )

    toxic_rate = n_toxic_words / n_words
    toxic_count = col("toxic")
    clean_count = col("total") - col("toxic")

    def log_likelihood_term(observed: Column, expected_rate: float) -> Column:
        expected = col("total") * expected_rate
        return when(observed > 0, observed * log(observed / expected)).otherwise(0)

    significance = F.round(
        log_likelihood_term(toxic_count, toxic_rate)
        + log_likelihood_term(clean_count, 1 - toxic_rate),
        6,
    )
    selected_df = (
        features_df.groupBy("cue")
        .agg(*sum_exprs)
        .filter(toxic_count / toxic_rate >= _MIN_LIFT * clean_count / (1 - toxic_rate))
        .select("cue", significance.alias("significance"))
        .filter(col("significance") >= _MIN_SIGNIFICANCE)
    )
    return dict(
        selected_df.orderBy(desc("significance"), "cue").limit(max_features).collect()
    )


def _sample_bags(
    examples_df: DataFrame, features: list[str], sample_size: int
) -> noisy_or.Bags:
    def extract_features(texts: pa.Array) -> list[tuple]:
        matcher = resident(_FeatureMatcher, tuple(features))
        return [matcher.find(text)[1:] for text in texts.to_pylist()]

    matches_col = make_sliced_udf(
        extract_features, "sentences ARRAY<BIGINT>, cues ARRAY<BIGINT>"
    )("text").alias("found")
    sampling_key = deterministic_uniform("doc_id", "text").alias("draw")
    bags_df = checkpoint(
        examples_df.select(sampling_key, "label", matches_col).select(
            "draw", "label", "found.*"
        )
    )
    total_size = bags_df.agg(F.sum(1 + size("cues"))).first()[0] or 1
    is_sampled = (col("draw") <= sample_size / total_size) & (
        size("cues") < sample_size
    )
    # Duplicate rows share a sampling key, so deduplicate them to keep the sample size bounded.
    sample = bags_df.filter(is_sampled).distinct().toArrow().sort_by("draw")

    bag_ids = pc.list_parent_indices(sample["sentences"]).to_numpy()
    instance_keys = bag_ids << 32 | pc.list_flatten(sample["sentences"]).to_numpy()
    unique_keys, instance_ids = np.unique(instance_keys, return_inverse=True)
    feature_ids = pc.list_flatten(sample["cues"]).to_numpy()
    return noisy_or.Bags(
        sample["label"].to_numpy(), unique_keys >> 32, instance_ids, feature_ids
    )
