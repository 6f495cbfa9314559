"""Gradient-based optimisers for the small NumPy models."""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999
_LBFGS_HISTORY_SIZE = 30


class Adam:
    """Updates parameters in place from stochastic gradients (Kingma and Ba, 2015)."""

    def __init__(self, parameters: Sequence[np.ndarray], learning_rate: float) -> None:
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate, self._steps = learning_rate, 0

    def descend(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one update step, given a gradient for each parameter array."""
        self._steps += 1
        step_size = (
            self._rate
            * (1 - _SQUARE_DECAY**self._steps) ** 0.5
            / (1 - _MEAN_DECAY**self._steps)
        )
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search, given a strictly convex loss and its gradient."""
    loss, gradient = objective(point)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    scale = 1 / max(np.linalg.norm(gradient), 1)
    for _ in range(max_iter):
        direction, alphas = gradient.copy(), []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        direction *= scale
        for step, grad_diff in history:
            direction += (
                alphas.pop() - grad_diff @ direction / (step @ grad_diff)
            ) * step

        while (expected_decrease := direction @ gradient) > 1e-6:
            next_loss, next_gradient = objective(point - direction)
            if next_loss <= loss - 1e-4 * expected_decrease:
                break
            direction /= 2
        else:
            break
        step = -direction
        grad_diff = next_gradient - gradient
        history.append((step, grad_diff))
        point = point + step
        loss = next_loss
        gradient = next_gradient
        scale = step @ grad_diff / (grad_diff @ grad_diff)
    return point
