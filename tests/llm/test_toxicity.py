"""Test toxicity scoring, using made-up nonsense words in place of real insults."""

from collections import Counter
from math import exp, prod

import pytest

from tests.llm.support import (
    DOCS_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_ROWS,
    assert_other_columns_unchanged,
    collect_ordered_by_id,
    make_corpus,
    make_edge_case_corpus,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_multiset, make_df
from windrow.llm import noisy_or
from windrow.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)

INSULTS = ["grumblix", "Zwoddle", "quaxfüp"]


def make_toxic_text(seed: int, insult: str) -> str:
    return f"{prose(seed, 1 + seed % 7)} Ri ba {insult} anne! {prose(-seed, 3)}"


TEXTS = [
    make_toxic_text(n, INSULTS[n % 3]) if n % 5 == 0 else prose(n) for n in range(300)
]
TRAINING_LABELS = [(n, None, int(n % 5 == 0)) for n in range(200)]


@pytest.fixture(scope="module")
def model(spark):
    return train_toxicity(
        make_corpus(spark, TEXTS), make_df(spark, TRAINING_LABELS, LABELS_SCHEMA)
    )


def test_classifies_holdout_documents_correctly(spark, model):
    retained_ids = collect_multiset(
        drop_toxic(make_corpus(spark, TEXTS[200:]), model), "doc_id"
    )
    assert retained_ids == Counter((n,) for n in range(100) if n % 5)


def test_locates_toxic_sentences_and_combines_scores_with_noisy_or(spark, model):
    text = f"GRUMBLIX. İ🙂 {prose(1)}\nMo zwoddle, ba? {prose(2)} Quaxfüp"
    (row,) = score_toxicity(make_corpus(spark, [text]), model).collect()
    toxic_sentences = [
        text[sentence.start : sentence.end] for sentence in row.sentences
    ]
    assert toxic_sentences == ["GRUMBLIX.", "Mo zwoddle, ba?", "Quaxfüp"]
    clean_probability = exp(-model.leak) * prod(
        1 - sentence.score for sentence in row.sentences
    )
    assert 1 - row.score == pytest.approx(clean_probability, rel=1e-3)


def test_document_length_does_not_inflate_or_dilute_score(spark, model):
    long_text = prose(3, sentences=20_000)
    clean_score, toxic_score = collect_ordered_by_id(
        score_toxicity(make_corpus(spark, [long_text, f"{long_text} Zwoddle."]), model),
        "score",
    )
    assert clean_score < 0.1 and toxic_score >= THRESHOLD


def test_detects_unseen_insult_variant(spark, model):
    assert drop_toxic(
        make_corpus(spark, [make_toxic_text(1, "grumblixes")]), model
    ).isEmpty()


def test_feature_counts_once_per_distinct_word_in_sentence(spark):
    texts = ["Zwoddle.", "Zwoddle, zwoddle.", "zwod" * 200_000, "Zwoddle, zwodder."]
    scored_df = score_toxicity(
        make_corpus(spark, texts), ToxicityModel({"zwod": 1.5}, leak=0.0)
    )
    expected = [
        noisy_or.probability(noisy_or.hazard(1.5 * word_count))
        for word_count in (1, 1, 1, 2)
    ]
    assert collect_ordered_by_id(scored_df, "score") == pytest.approx(expected)


def test_scores_and_retains_edge_case_rows(spark, model):
    scored_df = score_toxicity(make_edge_case_corpus(spark), model)
    filtered_df = drop_toxic(make_edge_case_corpus(spark), model)
    assert all(
        0 <= row.score < 0.1 and row.sentences == [] for row in scored_df.collect()
    )
    assert collect_multiset(filtered_df, "doc_id", "text") == Counter(EDGE_CASE_ROWS)
    assert_other_columns_unchanged(scored_df, "score", "sentences")
    assert_other_columns_unchanged(filtered_df)


def test_training_is_unaffected_by_edge_case_inputs_and_partitioning(spark, model):
    docs_df = make_df(
        spark, [*enumerate(TEXTS), (None, TEXTS[0]), (999, None)], DOCS_SCHEMA
    ).repartition(3)
    labels_df = make_df(
        spark,
        [*TRAINING_LABELS, *TRAINING_LABELS, (0, 1, 0), (None, 1, 1), (201, 1, None)],
        LABELS_SCHEMA,
    )
    retrained_model = train_toxicity(
        with_conflicting_columns(docs_df), with_conflicting_columns(labels_df)
    )
    assert retrained_model == model


@pytest.mark.parametrize("label", [None, 0, 1])
def test_scores_are_zero_when_a_label_class_is_missing(spark, label):
    docs_df = make_corpus(spark, [TEXTS[0], None])
    model = train_toxicity(
        docs_df, make_df(spark, [(0, 1, label), (1, 1, label)], LABELS_SCHEMA)
    )
    assert collect_ordered_by_id(score_toxicity(docs_df, model), "score") == [0, 0]


def test_training_sample_size_is_bounded(spark, monkeypatch):
    sample_sizes, original_fit = [], noisy_or.fit

    def fit_spy(bags, *args):
        sample_sizes.append(len(bags.positive) + len(bags.feature))
        return original_fit(bags, *args)

    monkeypatch.setattr(noisy_or, "fit", fit_spy)
    train_toxicity(
        make_corpus(spark, TEXTS),
        make_df(spark, TRAINING_LABELS, LABELS_SCHEMA),
        sample_size=200,
    )
    assert 100 < sample_sizes[0] < 300
