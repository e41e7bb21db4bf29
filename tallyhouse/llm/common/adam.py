"""The Adam optimiser (Kingma and Ba 2015)."""

from collections.abc import Sequence

import numpy as np

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


class Adam:
    """Adam optimiser that updates weight arrays in place."""

    def __init__(self, weights: Sequence[np.ndarray]):
        self._moments = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in weights
        ]
        self._steps = 0

    def descend(self, gradients: Sequence[np.ndarray], rate: float) -> None:
        """Apply one update. ``rate`` is the learning rate, roughly the step size per weight."""
        self._steps += 1
        rate *= (1 - _SQUARE_DECAY**self._steps) ** 0.5 / (1 - _MEAN_DECAY**self._steps)
        for (param, first_moment, second_moment), gradient in zip(
            self._moments, gradients, strict=True
        ):
            first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
            param -= rate * first_moment / (np.sqrt(second_moment) + 1e-9)
