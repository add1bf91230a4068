"""Cluster vectors into cones narrow enough that any two members are near duplicates.

By the triangle inequality, vectors within half the threshold angle of an axis all meet the
similarity threshold with each other. Their matches can be counted without pairwise comparisons.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from snapledger.llm.hamming import NO_DENSE_CLUSTER
from snapledger.llm.quantisation import normalize_vectors

# Minimum number of sample vectors per cone, which also bounds the number of cones.
_MIN_SAMPLES = 16
# Prevents rounding errors from admitting a vector just outside the cone.
_MARGIN = 1e-9
_ROWS_PER_CHUNK = 256


@dataclass(frozen=True)
class Cones:
    """Cone axes as unit row vectors, and the minimum cosine similarity of a member to its axis."""

    axes: np.ndarray
    min_cosine: float

    def crowds(self, vectors: pa.Array) -> np.ndarray:
        """Return the index of the first cone containing each vector, or `NO_DENSE_CLUSTER`."""
        unit_vectors = normalize_vectors(vectors, self.axes.shape[1])
        cluster_ids = np.full(len(unit_vectors), NO_DENSE_CLUSTER)
        for cone_idx, axis in reversed(list(enumerate(self.axes))):
            cluster_ids[unit_vectors @ axis >= self.min_cosine] = cone_idx
        return cluster_ids


def fit_cones(sample: np.ndarray, threshold: float) -> Cones:
    """Fit a cone around the centroid of each dense cluster of unit vectors in `sample`."""
    min_cosine = np.sqrt((1 + threshold) / 2) + _MARGIN
    axes, unvisited = [], np.ones(len(sample), bool)
    for start in range(0, len(sample), _ROWS_PER_CHUNK):
        adjacency = sample[start : start + _ROWS_PER_CHUNK] @ sample.T >= threshold
        for row_idx, neighbors in enumerate(adjacency, start):
            if (
                not unvisited[row_idx]
                or np.count_nonzero(neighbors & unvisited) < _MIN_SAMPLES
            ):
                continue
            axis = sample[neighbors & unvisited].sum(axis=0)
            axis /= max(np.linalg.norm(axis), _MARGIN)
            if (
                np.count_nonzero(unvisited & (sample @ axis >= min_cosine))
                >= _MIN_SAMPLES
            ):
                axes.append(axis)
            unvisited &= ~neighbors
    return Cones(np.reshape(axes, (-1, sample.shape[1])), min_cosine)
