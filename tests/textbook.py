"""Single-series reference implementation of the damped-trend model, used to verify results in tests."""

from collections.abc import Sequence

import numpy as np


def smooth(
    values: Sequence[float], alpha=0.6, beta=0.5, phi=0.8
) -> tuple[float, float, list[float]]:
    """Apply damped-trend smoothing and return the final level, final trend and one-step-ahead errors."""
    if len(values) < 10:
        level, trend = values[0], values[1] - values[0]
    else:
        trend, level = np.polyfit(range(1, 11), values[:10], 1)
    errors = []
    for value in values:
        errors.append(value - (level + phi * trend))
        previous_level = level
        level = alpha * value + (1 - alpha) * (level + phi * trend)
        trend = beta * (level - previous_level) + (1 - beta) * phi * trend
    return level, trend, errors


def damped_forecast(
    values: Sequence[float], horizon=12, alpha=0.6, beta=0.5, phi=0.8
) -> list[float]:
    level, trend, _ = smooth(values, alpha, beta, phi)
    return [
        level + sum(phi**step for step in range(1, h + 1)) * trend
        for h in range(1, horizon + 1)
    ]


def squared_error(values: Sequence[float], alpha=0.6, beta=0.5, phi=0.8) -> float:
    return sum(error**2 for error in smooth(values, alpha, beta, phi)[2])
