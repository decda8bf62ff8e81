"""Noisy-OR model for multiple-instance learning: a bag is positive if any of its instances is.

An instance's evidence is the sum of its feature weights. Its probability is a logistic function of
the evidence, shifted so that zero evidence gives probability 0. A bag is negative only if all its
instances are negative and a small leak term does not fire. Calculations use hazards,
-log(1 - probability), because they are additive.
"""

from typing import NamedTuple

import numpy as np

# The evidence at which the logistic curve is steepest.
MIDPOINT = 2.0
_STEPS = 300
_STEP_SIZE = 0.15


class Bags(NamedTuple):
    """Labelled bags stored as flat arrays.

    ``positive`` has one entry per bag and ``bag_of_instance`` one per instance. ``instance`` and
    ``feature`` each have one entry per feature occurrence.
    """

    positive: np.ndarray
    bag_of_instance: np.ndarray
    instance: np.ndarray
    feature: np.ndarray


def hazard(evidence: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, evidence - MIDPOINT) - np.logaddexp(0, -MIDPOINT)


def probability(hazards: np.ndarray | float) -> np.ndarray | float:
    return -np.expm1(-hazards)


def fit(
    bags: Bags, penalties: np.ndarray, positive_weight: float = 1
) -> tuple[np.ndarray, float]:
    """Fit non-negative feature weights and the leak hazard by penalised maximum likelihood.

    Each feature has its own ridge penalty, and positive bags are weighted by ``positive_weight``.
    Uses projected gradient descent with Adam step sizes.
    """
    num_features = len(penalties)
    num_instances = len(bags.bag_of_instance)
    params = np.append(np.zeros(num_features), -3.0)
    avg_grad = np.zeros(num_features + 1)
    avg_sq_grad = np.zeros(num_features + 1)
    for step in range(1, _STEPS + 1):
        weights, leak = params[:-1], np.exp(params[-1])
        evidence = np.bincount(bags.instance, weights[bags.feature], num_instances)
        bag_hazard = leak + np.bincount(
            bags.bag_of_instance, hazard(evidence), len(bags.positive)
        )

        bag_grad = np.where(
            bags.positive, positive_weight * (1 - 1 / probability(bag_hazard)), 1.0
        )
        instance_grad = bag_grad[bags.bag_of_instance] / (
            1 + np.exp(MIDPOINT - evidence)
        )
        weight_grad = np.bincount(
            bags.feature, instance_grad[bags.instance], num_features
        )
        # A pseudo-count of one negative bag keeps the leak small if labels are few or all positive.
        gradient = np.append(
            weight_grad + penalties * weights, (bag_grad.sum() + 1) * leak
        )

        avg_grad += 0.1 * (gradient - avg_grad)
        avg_sq_grad += 0.1 * (gradient**2 - avg_sq_grad)
        params -= (
            _STEP_SIZE
            * min(1, 2 - 2 * step / _STEPS)
            * avg_grad
            / (np.sqrt(avg_sq_grad) + 1e-3)
        )
        np.maximum(weights, 0, out=weights)
    return params[:-1], float(np.exp(params[-1]))
