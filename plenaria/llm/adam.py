"""Adam optimizer (Kingma and Ba, 2015) for weights stored as a dict of NumPy arrays."""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]

_BETA1 = 0.9
_BETA2 = 0.99


class Adam:
    """Optimizer that updates ``weights`` in place. Gradients consistently far below ``epsilon`` have little effect."""

    def __init__(self, weights: Weights, epsilon: float = 1e-6):
        self._weights = weights
        self._epsilon = epsilon
        self._steps = 0
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, gradients: Weights, learning_rate: float, examples: int = 1) -> None:
        """Apply one update from ``gradients`` summed over a batch of size ``examples``.

        The first moment is not bias-corrected, which acts as a learning rate warm-up.
        """
        self._steps += 1
        # Store the moments as exponentially decayed sums to avoid an extra pass over the arrays for scaling.
        scale = ((1 - _BETA2**self._steps) / (1 - _BETA2)) ** 0.5
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            update = gradient * (1 / examples)
            first_moment *= _BETA1
            first_moment += update
            second_moment *= _BETA2
            second_moment += np.square(update, out=update)
            np.sqrt(second_moment, out=update)
            update += self._epsilon * scale
            np.divide(first_moment, update, out=update)
            update *= learning_rate * (1 - _BETA1) * scale
            self._weights[name] -= update


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    result = np.tanh(0.5 * values)
    result *= 0.5
    result += 0.5
    return result
