"""Linear support vector machines on sparse vectors."""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from roadledger.llm.arrays import sizes_to_offsets, concat_ranges, segment_sums

TOLERANCE = 0.1
MAX_EPOCHS = 30


class SparseRows(NamedTuple):
    """A CSR matrix. Row i's `values` and distinct `columns` are stored at `bounds[i]:bounds[i + 1]`."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def only(self, row_indices: np.ndarray) -> "SparseRows":
        sizes = np.diff(self.bounds)[row_indices]
        entries = concat_ranges(self.bounds[row_indices], sizes)
        return SparseRows(
            self.columns[entries], self.values[entries], sizes_to_offsets(sizes)
        )

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with the SVM weights."""
        return segment_sums(weights.take(self.columns) * self.values, self.bounds)


def fit_svm(
    chunks: Sequence[SparseRows], labels: np.ndarray, n_features: int, cost: float = 1.0
) -> np.ndarray:
    """Fit weights that minimise |w|^2 / 2 + cost * hinge loss, using dual coordinate descent (Hsieh et al., 2008).

    Rows are passed in chunks to keep temporary arrays small. Each row is labelled 1 or -1, or 0 to exclude
    it. Each epoch visits the rows that violate the optimality conditions by more than `TOLERANCE`.
    """
    rows = [
        (chunk, slice(*bounds))
        for chunk in chunks
        for bounds in pairwise(chunk.bounds.tolist())
    ]
    sq_norms = np.concatenate(
        [segment_sums(chunk.values**2, chunk.bounds) for chunk in chunks]
    ) * (labels != 0)
    weights = np.zeros(n_features, np.float32)
    duals = np.zeros(len(labels))
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        slack = 1 - labels * np.concatenate(
            [chunk.margins(weights) for chunk in chunks]
        )
        violates_kkt = (sq_norms > 0) & (
            (slack > TOLERANCE) & (duals < cost) | (slack < -TOLERANCE) & (duals > 0)
        )
        if not violates_kkt.any():
            break
        for row in rng.permutation(np.flatnonzero(violates_kkt)).tolist():
            chunk, entries = rows[row]
            columns = chunk.columns[entries]
            values = chunk.values[entries]
            old_weights = weights.take(columns)
            new_dual = min(
                max(
                    duals[row]
                    + (1 - labels[row] * old_weights.dot(values)) / sq_norms[row],
                    0,
                ),
                cost,
            )
            if new_dual != duals[row]:
                weights[columns] = (
                    old_weights + float((new_dual - duals[row]) * labels[row]) * values
                )
                duals[row] = new_dual
    return weights
