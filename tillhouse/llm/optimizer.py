"""The Adam optimizer (Kingma and Ba, 2015) for named numpy arrays."""

from collections.abc import Mapping

import numpy as np

_MOMENTUM = 0.9


class Adam:
    """Updates ``weights`` in place. ``memory`` is the decay rate of the second-moment estimate (beta2)."""

    def __init__(
        self,
        weights: Mapping[str, np.ndarray],
        learning_rates: Mapping[str, float | np.ndarray],
        memory: float,
    ):
        self._weights = weights
        self._rates = learning_rates
        self._memory = memory
        self._steps = 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Mapping[str, np.ndarray], scale: float = 1.0) -> None:
        """Apply one update from ``gradients``, multiplying the learning rates by ``scale``."""
        self._steps += 1
        bias_correction = (1 - self._memory**self._steps) ** 0.5 / (
            1 - _MOMENTUM**self._steps
        )
        for name, gradient in gradients.items():
            values = self._weights[name]
            first_moment = self._means[name]
            second_moment = self._squares[name]
            # The epsilons keep zero-gradient entries from decaying into subnormal floats, which are slow.
            first_moment += (1 - _MOMENTUM) * (gradient + 1e-30 - first_moment)
            second_moment += (1 - self._memory) * (
                gradient * gradient + 1e-24 - second_moment
            )
            values -= (
                scale
                * bias_correction
                * self._rates[name]
                * first_moment
                / np.sqrt(second_moment)
            )
