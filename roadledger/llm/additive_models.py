"""Generalised additive models with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of lookup tables, one per feature and one per selected feature pair. The tables are
fitted by cyclic gradient boosting with shallow trees, each restricted to the features of its table.
"""

from collections.abc import Mapping
from itertools import combinations
from typing import NamedTuple

import numpy as np

MAIN_BINS = 64
PAIR_BINS = 16
LEARNING_RATE = 0.08
LEAF_PENALTY = 2.0
MAX_CYCLES = 150
EARLY_STOPPING_PATIENCE = 10
VALIDATION_STRIDE = 6


class Term(NamedTuple):
    """A lookup table over the bins of one or two features. `edges` holds each feature's bin edges."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: tuple[int, ...], edges: list[np.ndarray]) -> "Term":
        term_edges = tuple(edges[feature] for feature in features)
        return cls(
            features,
            term_edges,
            np.zeros([len(bin_edges) + 1 for bin_edges in term_edges]),
        )

    def cells(self, x: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened table."""
        bins = list(map(np.searchsorted, self.edges, x[:, self.features].T))
        return np.ravel_multi_index(bins, self.table.shape)


class AdditiveModel(NamedTuple):
    """A binary classifier whose log-odds are the intercept plus one table lookup per term."""

    intercept: float
    terms: list[Term]

    @classmethod
    def from_arrays(cls, arrays: Mapping[str, np.ndarray]) -> "AdditiveModel":
        """Deserialize a model from the output of `to_arrays`."""

        def load_term(i: int) -> Term:
            features = tuple(arrays[f"features_{i}"].tolist())
            return Term(
                features,
                tuple(arrays[f"edges_{i}_{feature}"] for feature in features),
                arrays[f"table_{i}"],
            )

        return cls(
            arrays["intercept"].item(),
            list(map(load_term, range(arrays["terms"].item()))),
        )

    def to_arrays(self) -> dict[str, np.ndarray]:
        """Serialize the model to the named arrays that `model_files` stores."""
        arrays = {
            "intercept": np.array(self.intercept),
            "terms": np.array(len(self.terms)),
        }
        for i, term in enumerate(self.terms):
            arrays |= {
                f"features_{i}": np.array(term.features),
                f"table_{i}": term.table,
            }
            arrays |= {
                f"edges_{i}_{feature}": edges
                for feature, edges in zip(term.features, term.edges, strict=True)
            }
        return arrays

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return sum(
            (term.table.take(term.cells(x)) for term in self.terms),
            np.full(len(x), self.intercept),
        )

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return _logistic(self.log_odds(x))


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return bin edges midway between values, at quantiles and in the widest gaps, which often separate classes."""
    distinct = np.unique(values)
    quantile_idx = np.searchsorted(
        distinct, np.quantile(values, np.arange(1, bins) / bins, method="lower")
    )
    lower = np.union1d(
        quantile_idx[quantile_idx < len(distinct) - 1],
        np.argsort(np.diff(distinct))[-(bins // 8) :],
    )
    return (distinct[lower] + distinct[lower + 1]) / 2


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    """Return a leaf's loss reduction, given its gradient and Hessian sums stacked along the first axis."""
    return sums[0] ** 2 / (sums[1] + LEAF_PENALTY)


def _grow_tree(histogram: np.ndarray, axes: tuple[int, ...]) -> np.ndarray:
    """Grow a tree by taking the best split along each of `axes` in turn, and return the Newton step per cell."""
    if not axes:
        gradient, hessian = histogram.reshape(2, -1).sum(axis=1)
        return np.full(histogram.shape[1:], gradient / (hessian + LEAF_PENALTY))
    transposed = np.moveaxis(histogram, axes[0] + 1, 1)
    if transposed.shape[1] == 1:
        return _grow_tree(histogram, axes[1:])
    prefix_sums = (
        transposed.reshape(2, transposed.shape[1], -1).cumsum(axis=1).cumsum(axis=2)
    )
    # Neither feature reveals an interaction alone, so score each split with the best splits on the other axis.
    sides = prefix_sums[:, :-1], prefix_sums[:, -1:] - prefix_sums[:, :-1]
    gains = sum(
        (_leaf_gain(side) + _leaf_gain(side[:, :, -1:] - side)).max(axis=1)
        for side in sides
    )
    children = np.split(histogram, [np.argmax(gains) + 1], axes[0] + 1)
    return np.concatenate([_grow_tree(child, axes[1:]) for child in children], axes[0])


def _best_tree(
    shape: tuple[int, ...], cells: np.ndarray, labels: np.ndarray, probs: np.ndarray
) -> tuple:
    """Return the gain and Newton steps of the best depth-two tree over a table, given the current predictions."""
    derivatives = labels - probs, probs * (1 - probs)
    histogram = np.stack(
        [
            np.bincount(cells, derivative, np.prod(shape)).reshape(shape)
            for derivative in derivatives
        ]
    )
    trees = [
        _grow_tree(histogram, axes)
        for axes in ([(0, 0)] if len(shape) == 1 else [(0, 1), (1, 0)])
    ]
    return max(
        ((np.sum(steps * histogram[0]), steps) for steps in trees),
        key=lambda tree: tree[0],
    )


def _boost(
    terms: list[Term],
    x: np.ndarray,
    labels: np.ndarray,
    logits: np.ndarray,
    train: slice,
) -> list[Term]:
    """Boost the terms round-robin, one shallow tree at a time, with early stopping on the validation loss."""

    def val_loss() -> float:
        validation = slice(train.stop, None) if train.stop < len(labels) else train
        return np.logaddexp(
            0, np.where(labels[validation], -1, 1) * logits[validation]
        ).mean()

    cells_by_term = [term.cells(x) for term in terms]
    terms, best, min_loss, stalled = list(terms), list(terms), val_loss(), 0
    for _ in range(MAX_CYCLES):
        for i, (term, cells) in enumerate(zip(terms, cells_by_term, strict=True)):
            _, steps = _best_tree(
                term.table.shape, cells[train], labels[train], _logistic(logits[train])
            )
            terms[i] = term._replace(table=term.table + LEARNING_RATE * steps)
            logits = logits + LEARNING_RATE * steps.take(cells)
        best, min_loss, stalled = (
            (list(terms), val_loss(), 0)
            if val_loss() < min_loss
            else (best, min_loss, stalled + 1)
        )
        if stalled == EARLY_STOPPING_PATIENCE:
            break
    return best


def fit_additive_model(
    x: np.ndarray, labels: np.ndarray, max_pairs: int = 8
) -> AdditiveModel:
    """Fit a binary classifier. Samples must be shuffled, as the last sixth is held out for early stopping.

    Main effects are fitted first, then the `max_pairs` interactions whose first tree has the highest gain on
    the residuals. With no samples, the model always predicts 0.5.
    """
    model = AdditiveModel(
        float(np.log((np.sum(labels) + 1) / (np.sum(1 - labels) + 1))), []
    )
    if not len(x):
        return model
    train = slice(len(x) - len(x) // VALIDATION_STRIDE)
    features = range(x.shape[1])
    main_edges, pair_edges = (
        [_bin_edges(values, bins) for values in x.T] for bins in (MAIN_BINS, PAIR_BINS)
    )
    main_effects = [Term.blank((feature,), main_edges) for feature in features]
    model = model._replace(
        terms=_boost(main_effects, x, labels, model.log_odds(x), train)
    )

    probs = model.probabilities(x[train])

    def score_pair(term: Term) -> float:
        return _best_tree(term.table.shape, term.cells(x[train]), labels[train], probs)[
            0
        ]

    pairs = sorted(
        (Term.blank(pair, pair_edges) for pair in combinations(features, 2)),
        key=score_pair,
        reverse=True,
    )
    return model._replace(
        terms=model.terms
        + _boost(pairs[:max_pairs], x, labels, model.log_odds(x), train)
    )
