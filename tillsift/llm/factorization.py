"""A second-order factorization machine for binary classification of sparse rows (Rendle, 2010).

    margin(x) = bias + sum_i w_i x_i + sum_{i<j} <v_i, v_j> x_i x_j

Each pairwise interaction is weighted by the dot product of the two features' latent factors.
Scoring a row still takes only linear time in its number of nonzero features.
"""

from dataclasses import dataclass

import numpy as np

from tillsift.llm.arrays import Ragged


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for AdaGrad training on the logistic loss with L1 regularization.

    Each of the `rounds` makes `epochs` passes over the rows, or more if needed to reach
    `least_steps` batches. The penalties are divided by the number of examples, so regularization
    weakens as the training set grows.
    """

    factors: int = 4
    rounds: int = 3
    epochs: int = 2
    least_steps: int = 200
    batch_rows: int = 64
    step_size: float = 1.0
    factor_step_size: float = 0.1
    penalty: float = 0.3
    factor_penalty: float = 1.0
    seed: int = 0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class FactorizationMachine:
    """A factorization machine stored as a single parameter matrix.

    `parameters` has one column per feature: its linear weight followed by its latent factors. The
    weight in an extra, final column is the bias.
    """

    parameters: np.ndarray

    @classmethod
    def untrained(
        cls, n_features: int, bias: float, config: TrainingConfig
    ) -> "FactorizationMachine":
        """Initialize with zero weights and small random factors (zero factors have no gradient)."""
        rng = np.random.default_rng(config.seed)
        parameters = rng.normal(0, 0.02, (1 + config.factors, n_features + 1))
        parameters[0], parameters[:, -1], parameters[0, -1] = 0, 0, bias
        return cls(parameters)

    def probabilities(self, features: Ragged, values: np.ndarray) -> np.ndarray:
        """Predict each row's probability of class 1. Features must be distinct within a row."""
        return self._forward(features, values)[0]

    def improved(
        self,
        features: Ragged,
        values: Ragged,
        labels: np.ndarray,
        n_examples: int,
        config: TrainingConfig,
        round_number: int,
    ) -> "FactorizationMachine":
        """Return a copy trained for one round on these rows, a subset of `n_examples` in total."""
        model = FactorizationMachine(self.parameters.copy())
        parameters = model.parameters
        learning_rates = np.full(
            (len(parameters), 1), config.factor_step_size / (1 + round_number)
        )
        penalties = np.full(parameters.shape, config.factor_penalty / n_examples)
        learning_rates[0] = config.step_size / (1 + round_number)
        penalties[0], penalties[0, -1] = config.penalty / n_examples, 0

        rng = np.random.default_rng([config.seed, round_number])
        n_batches = -(-len(labels) // config.batch_rows)
        sum_squared_gradients = np.full(parameters.shape, 1 / config.batch_rows**2)
        for _ in range(max(config.epochs, -(-config.least_steps // n_batches))):
            for rows in np.array_split(rng.permutation(len(labels)), n_batches):
                gradient = model._gradient(
                    features.take(rows), values.take(rows).values, labels[rows]
                )
                sum_squared_gradients += gradient**2
                step_sizes = learning_rates / np.sqrt(sum_squared_gradients)
                parameters -= step_sizes * gradient
                shrinkage = step_sizes * penalties
                parameters -= np.clip(parameters, -shrinkage, shrinkage)
        return model

    def _forward(self, features: Ragged, values: np.ndarray) -> tuple[np.ndarray, ...]:
        terms = self.parameters.take(features.values, axis=1) * values
        sums = features.sums(terms)
        interactions = (sums[1:] ** 2).sum(axis=0) - features.sums(
            (terms[1:] ** 2).sum(axis=0)
        )
        return sigmoid(self.parameters[0, -1] + sums[0] + interactions / 2), terms, sums

    def _gradient(
        self, features: Ragged, values: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        predictions, terms, sums = self._forward(features, values)
        errors = (predictions - labels) / len(labels)
        coefficients = np.repeat(sums, features.sizes, axis=1) - terms
        coefficients[0] = 1
        contributions = coefficients * (np.repeat(errors, features.sizes) * values)
        gradient = np.empty_like(self.parameters)
        for row, contribution in zip(gradient, contributions):
            row[:] = np.bincount(features.values, contribution, len(row))
        gradient[0, -1] = errors.sum()
        return gradient
