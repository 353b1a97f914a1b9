"""A binary classification tree (CART) trained on a small labelled sample, with vectorized batch prediction."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class DecisionTree:
    """A leaf that predicts ``verdict``, or a split node that routes rows to ``low`` or ``high``.

    Rows whose value in column ``feature`` is at most ``threshold`` go to ``low``.
    """

    verdict: bool
    feature: int = 0
    threshold: float = 0.0
    low: DecisionTree | None = None
    high: DecisionTree | None = None

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, depth: int, leaf_rows: int
    ) -> DecisionTree:
        """Fit a tree greedily by Gini impurity, with maximum depth ``depth`` and at least ``leaf_rows`` rows per leaf.

        Leaves predict the majority class, or true on a tie.
        """
        leaf = cls(bool(2 * labels.sum() >= len(labels)))
        if not depth or labels.all() or not labels.any():
            return leaf
        splits = [_find_best_split(column, labels, leaf_rows) for column in features.T]
        feature = int(np.argmin([impurity for impurity, _ in splits]))
        impurity, threshold = splits[feature]
        if np.isinf(impurity):
            return leaf
        is_low = features[:, feature] <= threshold
        low, high = (
            cls.fit(features[mask], labels[mask], depth - 1, leaf_rows)
            for mask in (is_low, ~is_low)
        )
        return low if low == high else cls(leaf.verdict, feature, threshold, low, high)

    def predict(self, features: np.ndarray) -> np.ndarray:
        predictions = np.full(len(features), self.verdict)
        if self.low:
            is_low = features[:, self.feature] <= self.threshold
            predictions[is_low] = self.low.predict(features[is_low])
            predictions[~is_low] = self.high.predict(features[~is_low])
        return predictions

    def describe(self, feature_names: Sequence[str], indent: str = "") -> str:
        """Format the decision rules as indented text."""
        if not self.low:
            return f"{indent}{self.verdict}"
        low, high = (
            child.describe(feature_names, indent + "  ")
            for child in (self.low, self.high)
        )
        return f"{indent}if {feature_names[self.feature]} <= {self.threshold:g}:\n{low}\n{indent}else:\n{high}"


def _find_best_split(
    column: np.ndarray, labels: np.ndarray, leaf_rows: int
) -> tuple[float, float]:
    """Return the impurity and threshold of the best split on a column. Impurity is infinite if no split is valid."""
    order = np.argsort(column)
    values = column[order]
    cum_positives = np.cumsum(labels[order])
    low_counts = np.arange(1, len(values))
    low_positives = cum_positives[:-1]
    high_counts = len(values) - low_counts
    high_positives = cum_positives[-1] - low_positives
    impurity = low_positives * (1 - low_positives / low_counts) + high_positives * (
        1 - high_positives / high_counts
    )
    impurity[
        (values[1:] == values[:-1]) | (np.minimum(low_counts, high_counts) < leaf_rows)
    ] = np.inf
    best_index = impurity.argmin()
    return float(impurity[best_index]), float(
        values[best_index : best_index + 2].mean()
    )
