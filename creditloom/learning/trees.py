"""Additive tree models and vectorised tree traversal."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from creditloom.functions.batches import as_matrix, as_vectors
from creditloom.learning.cuts import Cuts

# The top levels have so few nodes that comparing whole columns is faster than a per-row gather.
_NARROW_LEVELS = 3


class Tree(NamedTuple):
    """A full binary tree. In a level of n nodes, node i has children i (left) and n + i (right)."""

    # The cut index of each node, level by level from the root.
    levels: list[list[int]]
    # Each leaf's contribution to a row's margin, the log-odds of default.
    leaves: list[float]


class Router(NamedTuple):
    """Routes a matrix of raw or binned rows through trees by each cut's column and threshold."""

    # Column-major layout is fastest: a level then reads only the few columns that it compares.
    matrix: np.ndarray
    columns: np.ndarray
    limits: np.ndarray

    def nodes(self, levels: Sequence[Sequence[int]]) -> np.ndarray:
        """Return the node each row reaches after traversing `levels`. Missing values go left."""
        n_rows = len(self.matrix)
        flat_values = self.matrix.ravel("F")
        nodes = np.zeros(n_rows, np.uint8)
        for cuts in levels[:_NARROW_LEVELS]:
            goes_right = np.zeros(n_rows, bool)
            for node, cut in enumerate(cuts):
                above_threshold = self.matrix[:, self.columns[cut]] > self.limits[cut]
                goes_right |= above_threshold & (nodes == node)
            nodes += goes_right.view(np.uint8) * len(cuts)
        row_indices = np.arange(n_rows)
        nodes = nodes.astype(np.intp)
        for cuts in levels[_NARROW_LEVELS:]:
            feature_values = flat_values.take(
                (self.columns[cuts] * n_rows).take(nodes) + row_indices
            )
            nodes += len(cuts) * (feature_values > self.limits[cuts].take(nodes))
        return nodes

    def add_trees(self, margins: np.ndarray, trees: Iterable[Tree]) -> np.ndarray:
        """Return `margins` plus each row's leaf values from `trees`."""
        for levels, leaves in trees:
            margins = margins + np.take(leaves, self.nodes(levels))
        return margins


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins.clip(-700, 700)))


@dataclass(frozen=True)
class TreeModel:
    """A fitted ensemble. The probability of default is sigmoid(base margin + all tree outputs)."""

    cuts: Cuts
    base_margin: float
    trees: list[Tree]
    # The total split gain for each cut.
    gains: list[float]

    def probability(self) -> Column:
        """Predict the probability of default from the `features` column."""
        return predict_probabilities([self])[0]

    def importances(self, n_features: int) -> list[float]:
        """Return each feature's fraction of the total gain, or all zeros if there are no splits."""
        feature_gains = np.bincount(self.cuts.features, self.gains, n_features)
        return (feature_gains / (feature_gains.sum() or 1)).tolist()


def predict_probabilities(
    models: Sequence[TreeModel], stages: Sequence[int | None] = (None,)
) -> Column:
    """Return an array column of probabilities predicted from `features`.

    Entries are ordered by model, then by stage. A stage of k uses the model's first k trees, and
    None uses all trees. Stages must be in ascending order.
    """
    ensembles = [
        (m.cuts.features, m.cuts.values, m.base_margin, m.trees) for m in models
    ]

    @F.arrow_udf("array<double>")
    def score(vectors: pa.Array) -> pa.Array:
        matrix = np.asfortranarray(as_matrix(vectors))
        staged_margins = []
        for features, thresholds, base_margin, trees in ensembles:
            router = Router(matrix, np.array(features), np.array(thresholds))
            margins = np.full(len(vectors), base_margin)
            for start, stop in pairwise([0, *stages]):
                margins = router.add_trees(margins, trees[start:stop])
                staged_margins.append(margins)
        return as_vectors(sigmoid(np.column_stack(staged_margins)))

    return score("features")
