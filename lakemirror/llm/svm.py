"""Linear support vector machines for sparse features."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from lakemirror.llm.arrays import row_sums


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix. Row ``i`` spans ``bounds[i]:bounds[i + 1]`` of ``columns`` and ``values``."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return row_sums(weights[self.columns] * self.values, self.bounds)


def fit_svm(
    rows: SparseRows,
    is_positive: np.ndarray,
    num_features: int,
    cost: float = 1.0,
    max_epochs: int = 30,
) -> np.ndarray:
    """Fit weights that minimise the hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    examples = [
        (rows.columns[start:end], rows.values[start:end])
        for start, end in pairwise(rows.bounds)
    ]
    squared_norms = row_sums(rows.values**2, rows.bounds).tolist()
    signs = np.where(is_positive, 1.0, -1.0).tolist()
    weights = np.zeros(num_features, np.float32)
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_delta = 0.0
        for index in rng.permutation(len(examples)).tolist():
            columns, values = examples[index]
            slack = 1 - signs[index] * float(weights[columns] @ values)
            delta = (
                min(max(duals[index] + slack / squared_norms[index], 0.0), cost)
                - duals[index]
            )
            if delta:
                duals[index] += delta
                weights[columns] += delta * signs[index] * values
                max_delta = max(max_delta, abs(delta))
        if max_delta < 0.02:
            break
    return weights
