"""A sparse factorization machine and the routine that trains it within a single task.

Based on Rendle, "Factorization machines" (ICDM 2010). Each term has a linear weight and a short vector
of latent factors, and every pair of terms in a text adds the dot product of their vectors to its score.

Factors are randomly initialized, so an interaction can be learned even if neither term is predictive
alone. Training uses follow-the-regularised-leader (FTRL; McMahan et al., "Ad click prediction", KDD 2013)
and updates only the terms in each mini-batch. Regularisation drives uninformative weights and factors
to exactly zero, which keeps the model small without pruning the vocabulary up front.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import factorize_values, find_rows

EXAMPLES_PER_STEP = 64

_LEAST_STEPS, _LEAST_EPOCHS = 800, 5
_BIAS_RATE = 3.0
_WEIGHT_RATE = 0.5
_FACTOR_RATE = 0.03
_FIRST_FACTORS = 0.01
# Penalties in units of per-example loss: L1 and L2 on the weights, and group lasso on each term's factors.
# An uninformative term's chance gain grows with the square root of the example count, so the L1 penalty does too.
_LEAST_LASSO = 0.8
_LASSO_PER_ROOT = 0.022
_RIDGE = 0.02
_FACTOR_LASSO = 1.0
# An example's factor gradient is halved when its squared feature values sum to this. Without this damping,
# the many term pairs in one long text would outweigh the patterns that recur across examples.
_HALVING_MASS = 32


def sublinear_tf(counts: np.ndarray) -> np.ndarray:
    """Convert term counts to feature values using unbounded sublinear scaling."""
    return np.sqrt(1 + np.log2(counts))


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with a weight and a factor vector for each of `terms`. Both are zero for out-of-vocabulary terms."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def log_odds(
        self, text_idx: np.ndarray, term_ids: np.ndarray, num_texts: int
    ) -> np.ndarray:
        """Score texts from their term occurrences. Pairwise interactions are (square of sum - sum of squares) / 2."""
        vocab_idx = find_rows(term_ids[:, None], self.terms[:, None])
        flat_idx, counts = np.unique(
            vocab_idx[vocab_idx >= 0] * np.int64(num_texts) + text_idx[vocab_idx >= 0],
            return_counts=True,
        )
        (vocab_idx, text_idx), values = np.divmod(flat_idx, num_texts), sublinear_tf(
            counts
        )
        log_odds = self.bias + np.bincount(
            text_idx, values * self.weights[vocab_idx], num_texts
        )
        for factor in self.factors.T:
            contributions = values * factor[vocab_idx]
            log_odds += (
                np.bincount(text_idx, contributions, num_texts) ** 2
                - np.bincount(text_idx, contributions**2, num_texts)
            ) / 2
        return log_odds


def average_machines(models: Sequence[FactorizationMachine]) -> FactorizationMachine:
    """Merge the models into one of the same rank that approximates their mean log odds."""
    terms = np.unique(np.concatenate([model.terms for model in models]))
    rank = models[0].factors.shape[1]
    weights = np.zeros(len(terms))
    factors = np.zeros((len(terms), len(models) * rank))
    for i, model in enumerate(models):
        rows = np.searchsorted(terms, model.terms)
        weights[rows] += model.weights / len(models)
        factors[rows, i * rank : (i + 1) * rank] = model.factors / np.sqrt(len(models))
    principal_axes = np.linalg.eigh(factors.T @ factors)[1][:, -rank:]
    return FactorizationMachine(
        terms,
        float(np.mean([model.bias for model in models])),
        weights,
        factors @ principal_axes,
    )


class Step(NamedTuple):
    """A mini-batch stored as a sparse matrix of examples by distinct `terms`, with `values` at flat indices `cells`."""

    terms: np.ndarray
    cells: np.ndarray
    values: np.ndarray
    labels: np.ndarray
    importance: np.ndarray

    @classmethod
    def of(
        cls,
        example_idx: np.ndarray,
        term_ids: np.ndarray,
        counts: np.ndarray,
        *per_example_arrays: np.ndarray
    ) -> "Step":
        terms, column_idx = factorize_values(term_ids)
        flat_idx = (example_idx * len(terms) + column_idx).astype(np.int32)
        return cls(
            terms,
            flat_idx,
            *(
                values.astype(np.float32)
                for values in (sublinear_tf(counts), *per_example_arrays)
            )
        )


def fit_machine(steps: Sequence[Step], rank: int) -> FactorizationMachine:
    """Fit a model by minimising the regularised log loss over several epochs of the mini-batches in `steps`."""
    terms = np.sort(pa.chunked_array([step.terms for step in steps]).unique())
    steps = [
        step._replace(terms=np.searchsorted(terms, step.terms).astype(np.int32))
        for step in steps
    ]
    total_steps = max(_LEAST_STEPS, _LEAST_EPOCHS * len(steps))
    optimizer = _FtrlState(
        len(terms),
        rank,
        sum(len(step.labels) for step in steps),
        total_steps / len(steps),
    )
    for step_idx in range(total_steps):
        optimizer.learn(steps[step_idx % len(steps)], step_idx / total_steps)
    weights, factors = optimizer.parameters(np.arange(len(terms)), 1.0)
    nonzero = (weights != 0) | factors.any(axis=1)
    return FactorizationMachine(
        terms[nonzero],
        optimizer.bias,
        weights[nonzero].astype(np.float64),
        factors[nonzero].astype(np.float64),
    )


class _FtrlState:
    """Per-term FTRL state: gradient accumulators, and the root sum of squared gradients that decays the learning rate."""

    def __init__(self, terms: int, rank: int, num_examples: int, epochs: float):
        self.bias, self._bias_root = 0.0, 1.0
        self._epochs = epochs
        self._lasso = max(_LEAST_LASSO, _LASSO_PER_ROOT * num_examples**0.5)
        self._weight_pull = np.zeros(terms, np.float32)
        self._factor_pull = np.random.default_rng(0).standard_normal(
            (terms, rank), np.float32
        )
        self._factor_pull *= _FIRST_FACTORS / _FACTOR_RATE
        self._weight_root, self._factor_root = np.ones((2, terms), np.float32)

    def parameters(
        self, terms: np.ndarray, progress: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the terms' weights and factors. The factor penalty ramps up so that interactions can be learned."""
        epochs = progress * self._epochs
        weight_acc = self._weight_pull[terms]
        factor_acc = self._factor_pull[terms]
        soft_thresholded = np.sign(weight_acc) * np.maximum(
            np.abs(weight_acc) - self._lasso * (epochs + 2), 0
        )
        factor_norms = np.sqrt(_squared_norms(factor_acc)) + 1e-9
        shrinkage = np.maximum(1 - _FACTOR_LASSO * epochs * progress / factor_norms, 0)
        weights = soft_thresholded / (
            self._weight_root[terms] / _WEIGHT_RATE + _RIDGE * epochs
        )
        return (
            weights,
            factor_acc * (shrinkage * _FACTOR_RATE / self._factor_root[terms])[:, None],
        )

    def learn(self, step: Step, progress: float) -> None:
        terms, (weights, factors) = step.terms, self.parameters(step.terms, progress)
        features = np.zeros((len(step.labels), len(terms)), np.float32)
        features.ravel()[step.cells] = step.values
        factor_sums = features @ factors
        squared_features = features**2
        interactions = (
            _squared_norms(factor_sums) - squared_features @ _squared_norms(factors)
        ) / 2
        error = (
            logistic(self.bias + features @ weights + interactions) - step.labels
        ) * step.importance

        self._bias_root = float(np.hypot(self._bias_root, error.sum()))
        self.bias -= _BIAS_RATE * float(error.sum()) / self._bias_root

        gradient = error @ features
        old_root = self._weight_root[terms]
        self._weight_root[terms] = new_root = np.hypot(old_root, gradient)
        self._weight_pull[terms] += (
            new_root - old_root
        ) / _WEIGHT_RATE * weights - gradient

        error *= _HALVING_MASS / (_HALVING_MASS + squared_features.sum(axis=1))
        gradient = (
            features.T @ (error[:, None] * factor_sums)
            - (error @ squared_features)[:, None] * factors
        )
        old_root = self._factor_root[terms]
        self._factor_root[terms] = new_root = np.sqrt(
            old_root**2 + _squared_norms(gradient)
        )
        self._factor_pull[terms] += ((new_root - old_root) / _FACTOR_RATE)[
            :, None
        ] * factors - gradient


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)
