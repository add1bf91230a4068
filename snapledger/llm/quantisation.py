"""Encode vectors as binary codes using iterative quantisation (Gong and Lazebnik, 2011)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from snapledger.llm.arrays import to_list_array, list_sizes
from snapledger.llm.hamming import Segment

_MAX_DIRECTIONS = 128
_MAX_TABLES = 64
_ROTATION_ITERATIONS = 30
_CALIBRATION_PAIRS = 4000


def normalize_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """L2-normalise finite, non-zero vectors, then truncate or zero-pad each row to `dim`."""
    sizes = list_sizes(vectors)
    matrix = np.zeros((len(sizes), sizes.max(initial=dim)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[:, :dim]


@dataclass(frozen=True)
class Quantiser:
    """Encodes a vector as the signs of its centred, rotated coordinates.

    `max_distance` (the Hamming distance cutoff) and `recall` (the fraction of pairs that the hash
    tables retrieve) are calibrated on pairs exactly at the cosine similarity threshold.
    """

    mean: np.ndarray
    projection: np.ndarray
    segments: tuple[Segment, ...]
    max_distance: int
    recall: float

    def encode(self, vectors: pa.Array) -> pa.Array:
        """Encode each vector as one integer key per segment."""
        signs = (
            normalize_vectors(vectors, len(self.mean)) - self.mean
        ) @ self.projection > 0
        bits = self.segments[0].bits
        keys = signs.reshape(-1, bits) @ (1 << np.arange(bits))
        return to_list_array(np.arange(len(vectors) + 1) * len(self.segments), keys)


def fit_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit a rotation that moves centred `points` close to the vertices of the binary hypercube.

    Starts from a random rotation and alternates between taking signs and refitting to those signs.
    """
    rotation, _ = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2))
    for _ in range(_ROTATION_ITERATIONS):
        u, _, vt = np.linalg.svd(points.T @ np.sign(points @ rotation))
        rotation = u @ vt
    return rotation


def fit_quantiser(
    sample: np.ndarray,
    segment: Segment,
    threshold: float,
    target_recall: float,
    seed: int,
) -> Quantiser:
    """Fit rotations to the unit vectors in `sample`, adding tables until `target_recall` is met.

    If `_MAX_TABLES` is not enough, e.g. for tightly clustered vectors, retry with shorter segments.
    """
    rng = np.random.default_rng(seed)
    dim = sample.shape[1]
    # Add the basis vectors and their negatives so that even a tiny sample spans the whole space.
    sample = np.vstack([sample, np.eye(dim), -np.eye(dim)])
    mean = sample.mean(axis=0)
    centred = sample - mean
    components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -_MAX_DIRECTIONS:]
    left, right = (
        side - mean for side in _generate_pairs_at_cosine(sample, threshold, rng)
    )
    projection = np.empty((dim, 0))
    mismatches = np.empty((_CALIBRATION_PAIRS, 0), bool)
    num_tables = 1
    while True:
        num_bits = num_tables * segment.bits
        while projection.shape[1] < num_bits:
            new_directions = components @ fit_rotation(centred @ components, rng)
            projection = np.hstack([projection, new_directions])
            mismatches = np.hstack(
                [
                    mismatches,
                    (left @ new_directions > 0) != (right @ new_directions > 0),
                ]
            )
        segment_distances = (
            mismatches[:, :num_bits].reshape(-1, num_tables, segment.bits).sum(axis=2)
        )
        distances = segment_distances.sum(axis=1)
        # Allocate 10% of the allowed false negatives to the cutoff on total Hamming distance.
        max_distance = int(
            np.quantile(distances, 1 - (1 - target_recall) / 10, method="higher")
        )
        recall = (
            (segment_distances <= segment.radius).any(axis=1)
            & (distances <= max_distance)
        ).mean()
        if recall >= target_recall:
            return Quantiser(
                mean,
                projection[:, :num_bits],
                (segment,) * num_tables,
                max_distance,
                recall,
            )
        if (num_tables := num_tables + 1) > _MAX_TABLES:
            num_tables = 1
            segment = segment._replace(bits=segment.bits * 2 // 3)


def _generate_pairs_at_cosine(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple:
    """Pair sampled vectors with copies rotated towards another sample, at similarity `cosine`."""
    anchors, targets = (
        sample[rng.integers(len(sample), size=_CALIBRATION_PAIRS)] for _ in range(2)
    )
    orthogonal = targets + 1e-3 * rng.standard_normal(targets.shape)
    orthogonal -= anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return anchors, cosine * anchors + np.sqrt(1 - cosine**2) * orthogonal
