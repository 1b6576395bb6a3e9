"""One-bit quantization of randomly rotated vectors, and distance estimation with error bounds.

Based on Gao and Long, "RaBitQ" (SIGMOD 2024). Each vector's residual from its centroid is randomly
rotated and reduced to its sign bits. Together with a few scalars, these bits give an unbiased
estimate of the inner product with any query, with a bounded error.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_LLOYD_STEPS = 8


class QuantizedVectors(NamedTuple):
    """Binary codes and per-vector metadata for a batch of vectors."""

    bits: np.ndarray  # sign bits, packed eight per byte
    cell: np.ndarray  # index of the nearest centroid
    radius: np.ndarray  # distance to that centroid
    alignment: np.ndarray  # cosine similarity between the residual and its code


@dataclass(frozen=True)
class Quantizer:
    """A random orthogonal `rotation` and the `centroids` used to compute residuals."""

    rotation: np.ndarray
    centroids: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, cells: int, seed: int) -> "Quantizer":
        """Generate a random rotation and fit at most `cells` k-means centroids to `sample`."""
        rng = np.random.default_rng(seed)
        rotation, upper_triangular = np.linalg.qr(
            rng.standard_normal((sample.shape[1],) * 2)
        )
        sample = np.unique(sample, axis=0)
        centroids = rng.permutation(sample)[:cells]
        for _ in range(_LLOYD_STEPS):
            nearest = _squared_distances(sample, centroids).argmin(axis=1)
            centroids = np.stack(
                [sample[nearest == cell].mean(axis=0) for cell in np.unique(nearest)]
            )
        return cls(rotation * np.sign(np.diag(upper_triangular)), centroids)

    @property
    def dimension(self) -> int:
        """The vector dimension, which is also the number of bits per code."""
        return len(self.rotation)

    def encode(self, vectors: np.ndarray) -> QuantizedVectors:
        """Quantize each row of `vectors`."""
        cell = _squared_distances(vectors, self.centroids).argmin(axis=1)
        residuals = (vectors - self.centroids[cell]) @ self.rotation
        radius = np.linalg.norm(residuals, axis=1)
        projected = np.abs(residuals).sum(axis=1) / np.sqrt(self.dimension)
        alignment = np.divide(
            projected, radius, out=np.ones_like(radius), where=radius > 0
        )
        return QuantizedVectors(
            np.packbits(residuals > 0, axis=1), cell, radius, np.minimum(alignment, 1)
        )


class DistanceEstimator:
    """Estimates squared distances from queries to quantized vectors without the originals."""

    def __init__(self, quantizer: Quantizer, codes: QuantizedVectors):
        dimension = quantizer.dimension
        signs = np.unpackbits(codes.bits, axis=1, count=dimension) * 2.0 - 1
        scale = codes.radius / codes.alignment
        self._quantizer = quantizer
        self._cell = codes.cell
        self._origin = quantizer.centroids.mean(axis=0)
        self._offsets = signs * (scale / np.sqrt(dimension))[:, None]
        centroids = (quantizer.centroids - self._origin) @ quantizer.rotation
        self._constant = codes.radius**2 + 2 * (
            self._offsets * centroids[codes.cell]
        ).sum(axis=1)
        self._spread = (
            2 * scale * np.sqrt((1 - codes.alignment**2) / max(dimension - 1, 1))
        )

    def estimate(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return squared distance estimates and standard error bounds, shaped (queries, vectors)."""
        centroid_sq_dists = _squared_distances(queries, self._quantizer.centroids)
        inner_products = (
            (queries - self._origin) @ self._quantizer.rotation @ self._offsets.T
        )
        estimates = (
            centroid_sq_dists[:, self._cell] + self._constant - 2 * inner_products
        )
        return estimates, np.sqrt(centroid_sq_dists)[:, self._cell] * self._spread


def _squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    origin = y.mean(axis=0)
    x, y = x - origin, y - origin
    sq_norm_sums = (x**2).sum(axis=1)[:, None] + (y**2).sum(axis=1)
    return np.maximum(sq_norm_sums - 2 * x @ y.T, 0)
