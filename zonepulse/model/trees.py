"""Vectorized NumPy routines for tree inference and Shapley values, run by executors on each batch of rows.

``columns`` holds one array per model feature. A tree is either a ``Split`` or a leaf value.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np


class Split(NamedTuple):
    """A split on one feature, using ``left_zones`` if set and ``threshold`` otherwise. Matching rows go left."""

    column: int
    threshold: float
    left_zones: np.ndarray | None
    left_share: float
    left: Split | float
    right: Split | float


def _goes_left(split: Split, values: np.ndarray) -> np.ndarray:
    return (
        values <= split.threshold
        if split.left_zones is None
        else np.isin(values, split.left_zones)
    )


def predict_leaf_values(
    tree: Split | float, columns: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the leaf value for each row."""
    values = np.empty(len(columns[0]))
    stack = [(tree, np.arange(len(values)))]
    while stack:
        node, row_indices = stack.pop()
        if isinstance(node, float):
            values[row_indices] = node
        elif row_indices.size:
            left_mask = _goes_left(node, columns[node.column].take(row_indices))
            stack += [
                (node.left, row_indices.compress(left_mask)),
                (node.right, row_indices.compress(~left_mask)),
            ]
    return values


def expected_value(tree: Split | float) -> float:
    """Return the mean leaf value over the tree's training rows."""
    if isinstance(tree, float):
        return tree
    return tree.left_share * expected_value(tree.left) + (
        1 - tree.left_share
    ) * expected_value(tree.right)


def _iter_leaf_paths(
    tree: Split | float, columns: Sequence[np.ndarray]
) -> Iterator[tuple[float, dict]]:
    """Yield each leaf's value and its path conditions as ``{feature index: (cover fraction, matching row mask)}``."""
    stack = [(tree, {})]
    while stack:
        node, conditions = stack.pop()
        if isinstance(node, float):
            yield node, conditions
            continue
        cover, mask = conditions.get(node.column, (1.0, True))
        left_mask = _goes_left(node, columns[node.column])
        stack += [
            (
                node.left,
                {
                    **conditions,
                    node.column: (cover * node.left_share, mask & left_mask),
                },
            ),
            (
                node.right,
                {
                    **conditions,
                    node.column: (cover * (1 - node.left_share), mask & ~left_mask),
                },
            ),
        ]


def compute_shapley_values(
    trees: Sequence[Split | float], columns: Sequence[np.ndarray]
) -> np.ndarray:
    """Return exact path-dependent Shapley values (Lundberg et al., arXiv:1802.03888) as a rows x features array.

    A leaf's weight is a product with one factor per feature j on its path: whether the row satisfies j's
    conditions (p_j) if j is in the coalition, otherwise the fraction of training rows that do (s_j). By Owen's
    multilinear extension, the attribution of feature i is ``value * (p_i - s_i)`` times the integral over t from
    0 to 1 of the product of ``s_j + t * (p_j - s_j)`` over the other features. The integrand is a polynomial, so
    Gauss-Legendre quadrature is exact. It is evaluated once per distinct bit pattern of satisfied conditions.
    """
    points, weights = np.polynomial.legendre.leggauss((len(columns) + 1) // 2)
    points = (points[:, None, None] + 1) / 2
    weights = weights[:, None, None] / 2
    shap_values = np.zeros((len(columns), len(columns[0])))
    for tree in trees:
        for value, conditions in _iter_leaf_paths(tree, columns):
            if not conditions:
                continue
            covers = np.array([[cover] for cover, _ in conditions.values()])
            patterns = sum(
                mask * np.uint32(1 << bit)
                for bit, (_, mask) in enumerate(conditions.values())
            )
            patterns = patterns.astype(np.intp)
            unique_patterns = np.flatnonzero(np.bincount(patterns))
            deltas = (
                unique_patterns >> np.arange(len(conditions))[:, None] & 1
            ) - covers
            factors = covers + points * deltas
            integrals = (weights * factors.prod(axis=1, keepdims=True) / factors).sum(
                axis=0
            )
            contribution_by_pattern = np.empty(unique_patterns[-1] + 1)
            for column, contribution in zip(conditions, value * deltas * integrals):
                contribution_by_pattern[unique_patterns] = contribution
                shap_values[column] += contribution_by_pattern.take(patterns)
    return shap_values.T
