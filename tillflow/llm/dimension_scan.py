"""Scan one list of vectors for a batch of queries, pruning candidates early based on partial distances.

Directions are unit vectors under a shared random rotation, stored in dimension-major order. After the rotation, the
fraction of a squared distance in the first d of D dimensions follows Beta(d/2, (D-d)/2), regardless of the data.
This gives an exact hypothesis test, after each block of dimensions, of whether a candidate can still qualify. The
method follows Gao and Long (2023), and the columnar layout follows Kuffo, Krippner and Boncz (2025).
"""

from typing import NamedTuple

import numpy as np

# Tolerance for float32 rounding error in distances between unit vectors.
_ROUNDING_TOLERANCE = 1e-4
# While more than this fraction of pairs remains, a dense matrix product is faster than gathering those pairs.
_DENSITY_THRESHOLD = 0.1


class Vectors(NamedTuple):
    """Column vectors, with one row per dimension in ``values`` and in the rotated, unit-length ``directions``."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray
    directions: np.ndarray


class Matches(NamedTuple):
    """Scored pairs of query and candidate indices."""

    queries: np.ndarray
    candidates: np.ndarray
    scores: np.ndarray


def rotate(ids: np.ndarray, values: np.ndarray, rotation: np.ndarray) -> Vectors:
    """Normalise and rotate ``values``, which must hold one non-zero column vector per id."""
    max_abs = np.abs(values).max(axis=0).astype(np.float64)
    scaled = values / max_abs
    scaled_norms = np.linalg.norm(scaled, axis=0)
    return Vectors(
        ids,
        values,
        max_abs * scaled_norms,
        (rotation @ (scaled / scaled_norms)).astype(np.float32),
    )


def compute_pruning_thresholds(
    dimensions: int, block_size: int, significance: float
) -> dict[int, float]:
    """Map the number of dimensions read to the ``1 - significance`` quantile of their squared-distance fraction."""
    grid = (np.arange(20_000) + 0.5) / 20_000
    thresholds = {}
    for dims_read in range(block_size, dimensions - 1, block_size):
        log_density = (dims_read / 2 - 1) * np.log(grid) + (
            (dimensions - dims_read) / 2 - 1
        ) * np.log1p(-grid)
        cdf = np.exp(log_density - log_density.max()).cumsum()
        thresholds[dims_read] = (
            np.count_nonzero(cdf <= (1 - significance) * cdf[-1]) + 1
        ) / len(grid)
    return thresholds | {dimensions: 1.0}


def prune_candidates(
    queries: Vectors,
    candidates: Vectors,
    min_scores: np.ndarray,
    thresholds: dict[int, float],
) -> Matches:
    """Prune pairs unlikely to reach their query's minimum score, and score the rest by cosine similarity."""
    min_cosines = np.clip(
        min_scores[:, None] / queries.norms[:, None] / candidates.norms, -1e6, 1e6
    )
    max_distances = (2 - 2 * min_cosines).astype(np.float32)
    active = queries.ids[:, None] != candidates.ids
    distances = np.zeros(active.shape, np.float32)
    start = 0
    blocks = iter(thresholds.items())
    for end, threshold in blocks:
        left = queries.directions[start:end]
        right = candidates.directions[start:end]
        distances += (
            (left**2).sum(axis=0)[:, None] + (right**2).sum(axis=0) - 2 * left.T @ right
        )
        active &= (
            distances <= np.float32(threshold) * max_distances + _ROUNDING_TOLERANCE
        )
        start = end
        if np.count_nonzero(active) < _DENSITY_THRESHOLD * active.size:
            break
    rows, cols = np.nonzero(active)
    distances = distances[rows, cols]
    for end, threshold in blocks:
        distances += (
            (
                queries.directions[start:end, rows]
                - candidates.directions[start:end, cols]
            )
            ** 2
        ).sum(axis=0)
        passed = (
            distances <= threshold * max_distances[rows, cols] + _ROUNDING_TOLERANCE
        )
        rows = rows[passed]
        cols = cols[passed]
        distances = distances[passed]
        start = end
    return Matches(rows, cols, 1 - distances / 2)


def scan(
    queries: Vectors,
    candidates: Vectors,
    min_scores: np.ndarray,
    thresholds: dict[int, float],
    k: int,
) -> Matches:
    """Return each query's top ``k`` unpruned candidates by exact inner product, filtered by ``min_scores``."""
    rows, cols, cosines = prune_candidates(queries, candidates, min_scores, thresholds)
    if len(candidates.ids) > k:
        lower_bounds = np.full((len(queries.ids), len(candidates.ids)), -np.inf)
        lower_bounds[rows, cols] = (cosines - _ROUNDING_TOLERANCE) * candidates.norms[
            cols
        ]
        eligible = (cosines + _ROUNDING_TOLERANCE) * candidates.norms[
            cols
        ] >= np.partition(lower_bounds, -k)[rows, -k]
        rows, cols = rows[eligible], cols[eligible]
    # Accumulate one dimension at a time so that identical vectors get identical scores wherever they are stored.
    scores = np.zeros(len(rows))
    for left, right in zip(queries.values.astype(np.float64), candidates.values):
        scores += left[rows] * right[cols]
    top_k = top_k_per_query(rows, candidates.ids[cols], scores, k)
    top_k = top_k[scores[top_k] >= min_scores[rows[top_k]]]
    return Matches(rows[top_k], cols[top_k], scores[top_k])


def top_k_per_query(
    queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top ``k`` scores, breaking ties by the smaller id."""
    order = np.lexsort((ids, -scores, queries))
    return order[
        np.arange(len(order)) - np.searchsorted(queries[order], queries[order]) < k
    ]
