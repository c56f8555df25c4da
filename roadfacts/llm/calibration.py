"""Turn a raw measure into a score between 0 and 1 with a fixed decision value."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

#: Scores from here on mean label 1.
DECISION = 0.3


@dataclass(frozen=True)
class Scale:
    """A logistic curve that passes ``DECISION`` at ``cut``."""

    cut: float
    steepness: float

    def __call__(self, raw: np.ndarray) -> np.ndarray:
        x = np.clip(self.steepness * (raw - self.cut), -40, 40) + math.log(DECISION / (1 - DECISION))
        return 1 / (1 + np.exp(-x))


def fitted_scale(raw: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> Scale:
    """The scale whose cut tells the rarer label apart best, by F1; between two measures it takes the middle.

    With one label only, or no rows, the cut leaves every row with the label seen (0 without rows).
    """
    raw, labels, weights = (np.asarray(v, float) for v in (raw, labels, weights))
    ones, zeros = weights[labels == 1].sum(), weights[labels == 0].sum()
    if not ones or not zeros:
        edge = 1.0 + (np.abs(raw).max() if len(raw) else 0.0)
        return Scale(-edge if ones else edge, 1.0)
    order = np.argsort(raw, kind="stable")
    raw, labels, weights = raw[order], labels[order], weights[order]
    steps = np.flatnonzero(np.diff(raw)) + 1
    if not len(steps):
        return Scale(raw[0] + (1 if zeros >= ones else -1), 1.0)
    below_ones = np.cumsum(weights * (labels == 1))[steps - 1]
    below_zeros = np.cumsum(weights * (labels == 0))[steps - 1]
    if ones <= zeros:
        hit, named, rare = ones - below_ones, ones - below_ones + zeros - below_zeros, ones
    else:
        hit, named, rare = below_zeros, below_ones + below_zeros, zeros
    at = steps[int(np.argmax(2 * hit / (named + rare)))]
    spread = math.sqrt(np.average((raw - np.average(raw, weights=weights)) ** 2, weights=weights))
    return Scale((raw[at - 1] + raw[at]) / 2, 3 / spread)
