"""Latent Dirichlet allocation using online variational Bayes (Hoffman, Blei and Bach, 2010).

Runtime is dominated by inferring each document's topic mixture, which takes many small iterations.
MLlib processes one document at a time. Here each task vectorizes inference over a block of
documents, and processes a repeatedly sampled document only once. The updates, convergence criterion
and random draws match ``LDA(seed=0, learningOffset=1, subsamplingRate=1)``, so the results are the
same up to rounding error.
"""

import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    collect_list,
    lit,
    monotonically_increasing_id,
    size,
    spark_partition_id,
    unwrap_udt,
)
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from windrow.storage import checkpoint

_SEED = 0
# The seed MLlib's fitted models use to infer topic mixtures, regardless of the training seed.
_TOPIC_MIXTURE_SEED = 1_421_925_485
_LEARNING_OFFSET = 1.0
_LEARNING_DECAY = 0.51
# A document has converged once an iteration's mean absolute change in gamma is at most this.
_TOLERANCE = 1e-3
_EPSILON = 1e-100
# Terms per block, including padding. Small enough to fit in the CPU cache.
_BLOCK_TERMS = 2**15
# Building a block costs about as much as this many inference iterations.
_BLOCK_COST = 6
_PIECE_TERMS = 2**22
_BERNOULLI = (7 / 6, -691 / 2730, 5 / 66, -1 / 30, 1 / 42, -1 / 30, 1 / 6)
_DIGAMMA_SERIES = [
    number / power for number, power in zip(_BERNOULLI, range(14, 0, -2))
]


@dataclass(frozen=True)
class TopicModel:
    """Dirichlet parameters: ``terms`` has one row per topic; ``prior`` is the document-topic prior."""

    terms: np.ndarray
    prior: np.ndarray

    def leading_terms(self, num_terms: int) -> list[list[int]]:
        """Return the indices of each topic's top terms, in descending order of probability."""
        return np.argsort(-self.terms, kind="stable")[:, :num_terms].tolist()

    def with_mixes(self, documents: DataFrame) -> DataFrame:
        """Replace each document's sparse ``features`` with ``mix``, its topic distribution."""
        exp_elog_beta = _exp_dirichlet_expectation(self.terms)
        prior = self.prior
        (initial_gamma,) = _init_gamma(
            documents.sparkSession, [_TOPIC_MIXTURE_SEED], len(prior)
        )
        passthrough_schema = documents.drop("features").schema

        def infer_mixtures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _split_batches(batches):
                initial_gammas = np.tile(initial_gamma, (len(batch), 1))
                gammas = _infer_gamma(
                    *_flatten_features(batch["features"]),
                    exp_elog_beta,
                    prior,
                    initial_gammas,
                )
                proportions = list(gammas / gammas.sum(axis=1, keepdims=True))
                mixtures = pa.array(proportions, pa.list_(pa.float64()))
                yield pa.record_batch(
                    [*batch.select(passthrough_schema.names), mixtures],
                    [*passthrough_schema.names, "mix"],
                )

        schema = StructType(
            [*passthrough_schema, StructField("mix", ArrayType(DoubleType()))]
        )
        return documents.withColumn("features", unwrap_udt("features")).mapInArrow(
            infer_mixtures, schema
        )


def fit_lda(documents: DataFrame, themes: int, iterations: int) -> TopicModel:
    """Fit an LDA model with ``themes`` topics on sparse, non-empty ``features`` vectors.

    ``documents`` must be materialized and have at least one row. Each iteration samples about as
    many documents as the corpus holds, with replacement.
    """
    spark = documents.sparkSession
    untrained = LDA(k=themes, maxIter=0, seed=_SEED).fit(
        documents.select("features").limit(1)
    )
    model = TopicModel(
        untrained.topicsMatrix().toArray().T, np.full(themes, 1 / themes)
    )
    doc_id = monotonically_increasing_id()
    partition_id = spark_partition_id()
    indexed_docs = documents.select(
        doc_id.alias("number"),
        partition_id.alias("source"),
        unwrap_udt("features").alias("features"),
    )
    doc_ids = checkpoint(indexed_docs.select("number"))
    num_source_partitions = doc_ids.rdd.getNumPartitions()
    parallelism = spark.sparkContext.defaultParallelism

    seed_rng = spark._jvm.java.util.Random(_SEED)
    samples = []
    gammas_by_iteration = []
    # Skip the first seed, which was used to initialize the topics.
    seed_rng.nextLong()
    for _ in range(iterations):
        sample = doc_ids.sample(True, 1.0, seed_rng.nextLong())
        if not sample.isEmpty():
            seed = seed_rng.nextLong()
            samples.append(sample.withColumn("turn", lit(len(samples) + 1)))
            gammas_by_iteration.append(
                _init_gamma(spark, range(seed, seed + num_source_partitions), themes)
            )
    if not samples:
        return model

    # With all samples fixed, the documents can be repartitioned evenly without changing the model.
    num_partitions = parallelism * max(num_source_partitions // parallelism, 1)
    sampled_ids = reduce(DataFrame.union, samples).repartition(num_partitions, "number")
    iterations_by_doc = sampled_ids.groupBy("number").agg(
        collect_list("turn").alias("turns")
    )
    sampled_docs = indexed_docs.repartition(num_partitions, "number").join(
        iterations_by_doc.hint("merge"), "number"
    )
    training = checkpoint(
        sampled_docs.sortWithinPartitions(size("features.indices"), "number")
    )
    for iteration, initial_gammas in enumerate(gammas_by_iteration, 1):
        model = _update_model(model, training, iteration, initial_gammas)
    return model


def _update_model(
    model: TopicModel, documents: DataFrame, iteration: int, initial_gammas: np.ndarray
) -> TopicModel:
    """Apply one online variational update using the documents sampled for ``iteration``."""
    exp_elog_beta = _exp_dirichlet_expectation(model.terms)
    prior = model.prior
    num_topics, vocab_size = exp_elog_beta.shape
    topic_cols = [f"theme_{n}" for n in range(num_topics)]
    sample_count = (size("turns") - size(array_remove("turns", iteration))).alias(
        "draws"
    )
    sampled_docs = documents.select("source", "features", sample_count).filter(
        "draws > 0"
    )

    def compute_sufficient_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # One column per term, then one for the sum of E[log theta] and one for the sample size.
        stats = np.zeros((num_topics, vocab_size + 2))
        for batch in _split_batches(batches):
            sizes, term_ids, weights = _flatten_features(batch["features"])
            batch_gammas = initial_gammas[batch["source"].to_numpy()]
            sample_counts = batch["draws"].to_numpy()
            elog_theta = _expected_logs(
                _infer_gamma(
                    sizes, term_ids, weights, exp_elog_beta, prior, batch_gammas
                )
            )
            exp_elog_theta = np.exp(elog_theta.T)
            phi_norm = sum(
                theta_row.repeat(sizes) * beta_row.take(term_ids)
                for theta_row, beta_row in zip(exp_elog_theta, exp_elog_beta)
            )
            scaled_weights = weights / (phi_norm + _EPSILON)
            for topic_stats, doc_weights in zip(stats, exp_elog_theta * sample_counts):
                topic_stats[:vocab_size] += np.bincount(
                    term_ids, doc_weights.repeat(sizes) * scaled_weights, vocab_size
                )
            stats[:, vocab_size] += sample_counts @ elog_theta
            stats[:, vocab_size + 1] += sample_counts.sum()
        slots = np.flatnonzero(stats.any(axis=0))
        yield pa.record_batch([slots, *stats[:, slots]], ["slot", *topic_cols])

    schema = ", ".join(["slot BIGINT", *(f"{name} DOUBLE" for name in topic_cols)])
    slots, *sums = (
        sampled_docs.mapInArrow(compute_sufficient_stats, schema)
        .groupBy("slot")
        .sum(*topic_cols)
        .toArrow()
        .columns
    )
    total_stats = np.zeros((num_topics, vocab_size + 2))
    total_stats[:, slots.to_numpy()] = [column.to_numpy() for column in sums]

    learning_rate = (_LEARNING_OFFSET + iteration) ** -_LEARNING_DECAY
    updated_terms = (1 - learning_rate) * model.terms + learning_rate * (
        total_stats[:, :vocab_size] * exp_elog_beta + 1 / num_topics
    )
    # Take a Newton step for the prior, whose Hessian is a diagonal matrix plus a constant.
    gradient = total_stats[:, vocab_size] / total_stats[
        :, vocab_size + 1
    ] - _expected_logs(prior)
    curvature = _trigamma(prior)
    correction = (gradient / curvature).sum() / (
        (1 / curvature).sum() - 1 / _trigamma(prior.sum())
    )
    updated_prior = prior + learning_rate * (gradient - correction) / curvature
    return TopicModel(
        updated_terms, updated_prior if (updated_prior > 0).all() else prior
    )


def _init_gamma(spark: SparkSession, seeds: Iterable[int], themes: int) -> np.ndarray:
    """Sample a near-uniform initial gamma vector for each seed."""
    jvm = spark._jvm
    rng = jvm.org.apache.commons.math3.random.MersenneTwister()
    breeze_stats = jvm.breeze.stats
    gamma_dist = breeze_stats.distributions.Gamma(
        100.0, 0.01, breeze_stats.distributions.RandBasis(rng)
    )
    # Pass each 64-bit seed as two halves, since a small one would reach the JVM as a 32-bit integer.
    seed_halves = spark.sparkContext._gateway.new_array(jvm.int, 2)
    initial_gammas = []
    for seed in seeds:
        seed_halves[0], seed_halves[1] = struct.unpack(">ii", struct.pack(">q", seed))
        rng.setSeed(seed_halves)
        initial_gammas.append([gamma_dist.sample() for _ in range(themes)])
    return np.array(initial_gammas)


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches to a bounded number of terms, to limit memory use for long documents."""
    for batch in batches:
        max_doc_size = (
            batch["features"].field("indices").value_lengths().to_numpy().max(initial=1)
        )
        rows_per_slice = max(_PIECE_TERMS // int(max_doc_size), 1)
        yield from (
            batch.slice(offset, rows_per_slice)
            for offset in range(0, len(batch), rows_per_slice)
        )


def _flatten_features(
    features: pa.StructArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the number of terms per document, and the flattened term ids and weights."""
    term_ids = features.field("indices")
    weights = features.field("values").flatten().to_numpy()
    return (
        np.asarray(term_ids.value_lengths(), int),
        np.asarray(term_ids.flatten(), int),
        weights,
    )


def _infer_gamma(
    sizes: np.ndarray,
    term_ids: np.ndarray,
    weights: np.ndarray,
    exp_elog_beta: np.ndarray,
    prior: np.ndarray,
    initial_gammas: np.ndarray,
) -> np.ndarray:
    """Infer gamma, the variational Dirichlet parameters of each document's topic mixture.

    Documents are grouped into blocks by size to minimize padding. Some need far more iterations
    than others, so converged documents are replaced once the work wasted on them equals the cost
    of building a new block.
    """
    gammas = initial_gammas.copy()
    offsets = np.cumsum(sizes) - sizes
    pending = np.argsort(sizes)
    block = np.empty(0, int)
    while len(pending) or len(block):
        padded_sizes = (len(block) + 1 + np.arange(len(pending))) * sizes[pending]
        num_to_add = max(np.count_nonzero(padded_sizes <= _BLOCK_TERMS), 1 - len(block))
        block = np.append(block, pending[:num_to_add])
        pending = pending[num_to_add:]

        positions = np.arange(sizes[block].max())
        valid_mask = positions < sizes[block, None]
        flat_indices = (offsets[block, None] + positions) * valid_mask
        block_weights = (weights[flat_indices] * valid_mask)[:, None]
        block_beta = (
            exp_elog_beta.take(term_ids[flat_indices], axis=1).swapaxes(0, 1).copy()
        )

        block_gammas = gammas[block]
        active = np.ones(len(block), bool)
        wasted_updates = 0
        while active.any() and wasted_updates < _BLOCK_COST * len(block):
            exp_elog_theta = np.exp(_expected_logs(block_gammas))
            scaled_weights = block_weights / (
                exp_elog_theta[:, None] @ block_beta + _EPSILON
            )
            updated_gammas = (
                exp_elog_theta * (block_beta @ scaled_weights.swapaxes(1, 2))[..., 0]
                + prior
            )
            change = np.abs(updated_gammas - block_gammas).sum(axis=1)
            np.copyto(block_gammas, updated_gammas, where=active[:, None])
            active &= change > _TOLERANCE * len(prior)
            wasted_updates += len(block) - np.count_nonzero(active)
        gammas[block], block = block_gammas, block[active]
    return gammas


def _exp_dirichlet_expectation(topic_terms: np.ndarray) -> np.ndarray:
    """Compute exp(E[log beta]), the geometric mean of each term's probability in each topic."""
    return np.exp(_expected_logs(topic_terms))


def _expected_logs(parameters: np.ndarray) -> np.ndarray:
    """Compute E[log X] for Dirichlet distributions parameterized along the last axis."""
    digammas = _digamma(
        np.concatenate([parameters, parameters.sum(axis=-1, keepdims=True)], axis=-1)
    )
    return digammas[..., :-1] - digammas[..., -1:]


def _digamma(x: np.ndarray) -> np.ndarray:
    """Compute digamma as the asymptotic series at ``x + 8`` minus eight reciprocals, in pairs."""
    shifted, product = x + 8, x * (x + 7)
    inv_square, series = 1 / (shifted * shifted), 0.0
    for coefficient in _DIGAMMA_SERIES:
        series = (series + coefficient) * inv_square
    reciprocals = (2 * x + 7) * (
        1 / product + 1 / (product + 6) + 1 / (product + 10) + 1 / (product + 12)
    )
    # Match MLlib's digamma, which is low by up to 3e-9. Slowly converging mixtures amplify the bias.
    inv_square = 1 / np.maximum(x, x - np.floor(x) + 49) ** 2
    bias = inv_square * inv_square * (1 / 60 - inv_square / 126)
    return np.log(shifted) - 0.5 / shifted - series - reciprocals - bias


def _trigamma(x: np.ndarray) -> np.ndarray:
    shifted = x + 8
    series = (
        1 / shifted
        + 0.5 / shifted**2
        + np.polyval(_BERNOULLI, 1 / shifted**2) / shifted**3
    )
    return series + sum(1 / (x + shift) ** 2 for shift in range(8))
