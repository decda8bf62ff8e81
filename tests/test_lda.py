"""Test the LDA topic model on synthetic documents with random terms and weights."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors

from tests.support import make_records, make_df, plan_of
from windrow.models import lda
from windrow.models.themes import compute_topic_distributions
from windrow.storage import checkpoint

VOCAB_SIZE = 400


def make_sparse_vectors(sizes) -> list[dict]:
    rng = np.random.default_rng(3)
    return [
        {
            "indices": np.sort(rng.choice(VOCAB_SIZE, size, False)),
            "values": rng.uniform(0.01, 5, size),
        }
        for size in sizes
    ]


@pytest.mark.parametrize(
    "sizes", [[1, 2, 7, 30, 300] * 12, [5]], ids=["many", "at times undrawn"]
)
def test_topics_and_distributions_match_mllib(spark, sizes):
    rows = [
        (n, Vectors.sparse(VOCAB_SIZE, *row.values()))
        for n, row in enumerate(make_sparse_vectors(sizes))
    ]
    documents_df = checkpoint(
        spark.createDataFrame(rows, ["id", "features"]).repartition(3)
    )
    mllib_model = LDA(
        k=3, maxIter=5, seed=0, learningOffset=1.0, subsamplingRate=1.0
    ).fit(documents_df)

    model = lda.fit_lda(documents_df, themes=3, iterations=5)
    assert model.terms == pytest.approx(
        mllib_model.topicsMatrix().toArray().T, rel=1e-8
    )
    assert model.prior == pytest.approx(
        mllib_model.estimatedDocConcentration().toArray(), rel=1e-8
    )
    assert model.leading_terms(4) == [
        r.termIndices for r in mllib_model.describeTopics(4).collect()
    ]
    distributions = dict(model.with_mixes(documents_df).collect())
    for row in mllib_model.transform(documents_df).collect():
        assert distributions[row.id] == pytest.approx(
            list(row.topicDistribution), rel=1e-8
        )


def test_batched_inference_matches_per_document_inference_in_fewer_steps(monkeypatch):
    features = pa.array(make_sparse_vectors([3, 5, 8, 20] * 40 + [VOCAB_SIZE]))
    likelihoods = np.random.default_rng(4).dirichlet(np.ones(VOCAB_SIZE), 4)
    calls = []
    original_expected_logs = lda._expected_logs
    monkeypatch.setattr(
        lda,
        "_expected_logs",
        lambda gamma: calls.append(1) or original_expected_logs(gamma),
    )
    monkeypatch.setattr(lda, "_BLOCK_TERMS", VOCAB_SIZE - 1)

    def infer(documents: pa.StructArray) -> np.ndarray:
        return lda._infer_gamma(
            *lda._flatten_features(documents),
            likelihoods,
            np.full(4, 0.2),
            np.ones((len(documents), 4))
        )

    batched_gamma = infer(features)
    batched_call_count = len(calls)
    calls.clear()
    per_document_gamma = np.vstack(
        [infer(features[n : n + 1]) for n in range(len(features))]
    )
    assert batched_gamma == pytest.approx(per_document_gamma, rel=1e-9)
    assert 5 * batched_call_count < len(calls)


def test_batches_of_long_documents_are_split_into_bounded_chunks(monkeypatch):
    monkeypatch.setattr(lda, "_PIECE_TERMS", 250)
    batch = pa.record_batch([pa.array(make_sparse_vectors([100] * 5))], ["features"])
    chunks = list(lda._split_batches([batch]))
    assert [len(chunk) for chunk in chunks] == [2, 2, 1]
    assert [row for chunk in chunks for row in chunk.to_pylist()] == batch.to_pylist()


def test_topic_distributions_are_inferred_in_arrow_batches(spark):
    lines_df = make_df(
        spark, make_records((0, "a", "sail wind"), (0, "b", "bake bread"))
    )
    assert "MapInArrow" in plan_of(
        compute_topic_distributions(lines_df, themes=2, iterations=1)
    )
