"""Gradient-boosted trees (Friedman, 2001), fitted to a bounded sample and applied as a column."""

import json
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array_repeat, from_json, lit

from snapledger.llm.lists import let
from snapledger.llm.training import sigmoid

_L2_PENALTY = 1.0
_NEWTON_STEPS = 50


class Tree(NamedTuple):
    """A full binary tree. Node n splits on `feature > cut` and has children 2n + 1 and 2n + 2."""

    features: list[int]
    cuts: list[int]
    leaves: list[float]


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of equal-depth trees over small integer features. Leaf values sum to a margin."""

    trees: tuple[Tree, ...]
    depth: int

    def margins(self, samples: np.ndarray) -> np.ndarray:
        total = np.zeros(len(samples))
        for tree in self.trees:
            features, thresholds, leaves = map(np.array, tree)
            node = np.zeros(len(samples), np.int64)
            for _ in range(self.depth):
                node = (
                    2 * node
                    + 1
                    + (
                        samples[np.arange(len(samples)), features[node]]
                        > thresholds[node]
                    )
                )
            total += leaves[node - len(thresholds)]
        return total

    def margin(self, features: Column) -> Column:
        """Compute an array column's margin. The trees are one literal to keep the plan small."""
        trees = from_json(
            lit(json.dumps([tree._asdict() for tree in self.trees])),
            "array<struct<features: array<int>, cuts: array<int>, leaves: array<double>>>",
        )

        def predict_tree(row: Column, tree: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                go_right = row[tree["features"][node]] > tree["cuts"][node]
                return 2 * node + 1 + go_right.cast("int")

            leaf_node = aggregate(array_repeat(lit(0), self.depth), lit(0), descend)
            return tree["leaves"][leaf_node - (2**self.depth - 1)]

        return let(
            features,
            lambda row: aggregate(
                trees, lit(0.0), lambda acc, tree: acc + predict_tree(row, tree)
            ),
        )


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int,
    depth: int,
    learning_rate: float,
) -> BoostedTrees:
    """Fit trees sequentially, each taking a Newton step on the ensemble's logistic loss."""
    trees, margins = [], np.zeros(len(samples))
    n_bins = samples.max(initial=0) + 1
    feature_bins = samples + n_bins * np.arange(samples.shape[1])
    for _ in range(n_trees):
        probs = sigmoid(margins)
        residual, hessian = labels - probs, probs * (1 - probs)
        features, thresholds, node = [], [], np.zeros(len(samples), np.int64)
        for level in range(depth):
            shape = (2**level, samples.shape[1], n_bins)
            histogram_idx = (feature_bins + node[:, None] * shape[1] * n_bins).ravel()
            left_sum, left_weight = (
                np.bincount(histogram_idx, values.repeat(shape[1]), np.prod(shape))
                .reshape(shape)
                .cumsum(2)
                for values in (residual, hessian)
            )
            right_sum, right_weight = (
                left[..., -1:] - left for left in (left_sum, left_weight)
            )
            gain = left_sum**2 / (left_weight + _L2_PENALTY) + right_sum**2 / (
                right_weight + _L2_PENALTY
            )
            feature, threshold = np.divmod(
                gain.reshape(shape[0], -1).argmax(axis=1), n_bins
            )
            node = 2 * node + (
                samples[np.arange(len(samples)), feature[node]] > threshold[node]
            )
            features += feature.tolist()
            thresholds += threshold.tolist()
        sums, weights = (
            np.bincount(node, values, 2**depth) for values in (residual, hessian)
        )
        leaves = learning_rate * sums / (weights + _L2_PENALTY)
        margins += leaves[node]
        trees.append(Tree(features, thresholds, leaves.tolist()))
    return BoostedTrees(tuple(trees), depth)


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the (slope, intercept) that maps held-out margins to calibrated log-odds."""
    positives = labels.sum()
    negatives = (~labels).sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(inputs @ coefficients)
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs + 1e-3 * np.eye(2)
        coefficients += np.linalg.solve(hessian, inputs.T @ (targets - probs))
    return tuple(coefficients.tolist())


def find_precision_threshold(
    probs: np.ndarray, labels: np.ndarray, precision: float, min_threshold: float
) -> float:
    """Return the lowest threshold at or above `min_threshold` that achieves `precision`."""
    thresholds = np.linspace(min_threshold, 1, 200)
    selected = probs >= thresholds[:, None]
    meets_precision = (selected & labels).sum(axis=1) >= precision * selected.sum(
        axis=1
    )
    return float(thresholds[meets_precision].min(initial=1.0))
