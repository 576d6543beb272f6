"""A linear-chain conditional random field (CRF) for binary sequence labelling.

Based on Lafferty, McCallum and Pereira, "Conditional random fields" (ICML 2001). A label sequence's score is
the sum of the feature weights of its positive items, plus a transition weight for each pair of adjacent labels.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

Features = Sequence[Sequence[str]]

_EPOCHS, _LEARNING_RATE, _PENALTY = 4, 0.4, 1e-4
# Added to each incorrect label's score during training, so the model learns to separate the labels by a margin.
_MARGIN = 3


@dataclass(frozen=True)
class ChainModel:
    """CRF feature weights and `transitions[previous][next]`, where label 0 is negative and 1 is positive."""

    weights: dict[str, float]
    transitions: list[list[float]]

    def scores(self, items: Features) -> list[float]:
        """Return each item's emission score for the positive label."""
        return [
            sum([self.weights.get(feature, 0.0) for feature in item]) for item in items
        ]

    def best_labels(self, items: Features) -> list[bool]:
        """Return the highest-scoring label sequence using Viterbi decoding. Ties resolve to the negative label."""
        (neg_to_neg, neg_to_pos), (pos_to_neg, pos_to_pos) = self.transitions
        if not (scores := self.scores(items)):
            return []
        neg, pos, backpointers = 0.0, scores[0], []
        for score in scores[1:]:
            backpointers.append(
                (
                    pos + pos_to_neg > neg + neg_to_neg,
                    pos + pos_to_pos > neg + neg_to_pos,
                )
            )
            neg, pos = max(neg + neg_to_neg, pos + pos_to_neg), score + max(
                neg + neg_to_pos, pos + pos_to_pos
            )
        labels = [pos > neg]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]


def fit_chain(examples: Sequence[tuple[Features, Sequence[bool]]]) -> ChainModel:
    """Fit a CRF to non-empty labelled sequences, maximising the L2-regularised conditional likelihood with AdaGrad.

    Parameters are averaged over the steps of the last epoch to reduce sensitivity to example order.
    """
    feature_names = sorted(
        {name for items, _ in examples for item in items for name in item}
    )
    feature_index = {name: i for i, name in enumerate(feature_names)}
    sequences = []
    for items, labels in examples:
        item_idx, feature_idx = np.array(
            [(i, feature_index[name]) for i, item in enumerate(items) for name in item]
        ).T
        sequences.append((item_idx, feature_idx, np.array(labels, np.int64)))

    parameters = np.zeros(len(feature_names) + 4)
    squared_grad_sum = np.full(len(feature_names) + 4, 1e-2)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        avg_parameters = np.zeros(len(parameters))
        for sequence_idx in rng.permutation(len(sequences)):
            item_idx, feature_idx, labels = sequences[sequence_idx]
            scores = np.bincount(
                item_idx, parameters[feature_idx], len(labels)
            ) + _MARGIN * (1 - 2 * labels)
            marginals, expected_transitions = compute_marginals(
                scores, parameters[-4:].reshape(2, 2)
            )
            feature_grad = np.bincount(
                feature_idx, (marginals - labels)[item_idx], len(feature_names)
            )
            transition_grad = expected_transitions.ravel() - np.bincount(
                2 * labels[:-1] + labels[1:], minlength=4
            )
            gradient = np.append(feature_grad, transition_grad) + _PENALTY * parameters
            squared_grad_sum += gradient**2
            parameters -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
            avg_parameters += parameters / len(sequences)
    return ChainModel(
        dict(zip(feature_names, avg_parameters.tolist())),
        avg_parameters[-4:].reshape(2, 2).tolist(),
    )


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each item's positive-label probability and the expected transition counts using forward-backward.

    With binary labels, each message is a scalar: the odds of the positive label.
    """
    odds = np.exp(scores.clip(-50, 50))
    potentials = np.exp(transitions)
    forward = odds * _compute_messages(odds, potentials)
    backward = odds * _compute_messages(odds[::-1], potentials.T)[::-1]
    left, right = (
        np.column_stack([np.ones(len(side)), side])
        for side in (forward[:-1], backward[1:])
    )
    joint = left[:, :, None] * potentials * right[:, None, :]
    marginal_odds = forward * backward / odds
    return marginal_odds / (1 + marginal_odds), (
        joint / joint.sum(axis=(1, 2), keepdims=True)
    ).sum(axis=0)


def _compute_messages(odds: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Compute each item's incoming message from its predecessors, as odds. `steps` holds the transition potentials."""
    (neg_to_neg, neg_to_pos), (pos_to_neg, pos_to_pos) = steps.tolist()
    messages = [1.0]
    for item_odds in odds[:-1].tolist():
        forward_odds = messages[-1] * item_odds
        messages.append(
            (neg_to_pos + forward_odds * pos_to_pos)
            / (neg_to_neg + forward_odds * pos_to_neg)
        )
    return np.array(messages)
