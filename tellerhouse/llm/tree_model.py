"""A tree-structured conditional random field (CRF) with binary (on/off) node states.

Each node has one log potential per (parent state, node state) pair, equal to the sum of its
feature weights. Roots have a virtual parent that is always on. Sum-product message passing runs
over all trees in a batch at once, level by level.
"""

from __future__ import annotations

import numpy as np

from tellerhouse.llm.arrays import groups

_TRAINING_STEPS = 120
_LEARNING_RATE = 0.15
_MOMENTUM, _MEMORY = 0.9, 0.99


class Trees:
    """A forest defined by each node's parent index (-1 for a root) and depth."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray):
        self.parents = parents
        self._levels = groups(depths)

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        sums = np.append(values, 0).astype(np.int64)
        for level in reversed(self._levels):
            np.add.at(sums, self.parents[level], sums[level])
        return sums[:-1]

    def path_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the values of each node and its ancestors."""
        sums = np.append(values, 0).astype(np.int64)
        for level in self._levels:
            sums[level] += sums[self.parents[level]]
        return sums[:-1]

    def marginals(self, potentials: np.ndarray) -> np.ndarray:
        """Compute pairwise marginals from log potentials indexed by (parent state, state, node)."""
        # Upward pass: accumulate the evidence from each node's subtree as log odds.
        evidence = np.zeros(len(self.parents) + 1)
        p_on_given_parent = np.empty((2, len(self.parents)))
        for level in reversed(self._levels):
            log_off = potentials[:, 0, level]
            log_on = potentials[:, 1, level] + evidence[level]
            message = np.logaddexp(log_off, log_on)
            p_on_given_parent[:, level] = np.exp(log_on - message)
            np.add.at(evidence, self.parents[level], message[1] - message[0])
        # Downward pass: the parent's marginal accounts for the rest of the tree.
        p_on = np.ones(len(self.parents) + 1)
        for level in self._levels:
            p_given_off, p_given_on = p_on_given_parent[:, level]
            p_on[level] = p_given_off + p_on[self.parents[level]] * (
                p_given_on - p_given_off
            )
        p_parent = np.stack([1 - p_on[self.parents], p_on[self.parents]])
        return p_parent[:, None] * np.stack(
            [1 - p_on_given_parent, p_on_given_parent], axis=1
        )


def compute_potentials(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Compute log potentials from ``features``, which has one row of feature indices per node."""
    return sum(weights.take(column, axis=2) for column in features.T)


def fit_weights(
    trees: Trees,
    features: np.ndarray,
    states: np.ndarray,
    n_features: int,
    penalty: float = 1.0,
) -> np.ndarray:
    """Maximise the L2-regularised log-likelihood of the node states using Adam."""
    patterns, pattern_ids = np.unique(features, axis=0, return_inverse=True)
    observed = np.zeros((2, 2, len(states)))
    observed[np.append(states, 1)[trees.parents], states, np.arange(len(states))] = 1
    weights, first_moment, second_moment = np.zeros((3, 2, 2, n_features))
    for step in range(1, _TRAINING_STEPS + 1):
        expected = trees.marginals(
            compute_potentials(weights, patterns).take(pattern_ids, axis=2)
        )
        gradient = -penalty * weights
        for state_pair in np.ndindex(2, 2):
            residuals = np.bincount(
                pattern_ids, observed[state_pair] - expected[state_pair]
            )
            gradient[state_pair] += np.bincount(
                patterns.ravel(), residuals.repeat(patterns.shape[1]), n_features
            )
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _MEMORY) * (gradient**2 - second_moment)
        denominator = np.sqrt(second_moment / (1 - _MEMORY**step)) + 1e-8
        weights += _LEARNING_RATE * first_moment / (1 - _MOMENTUM**step) / denominator
    return weights
