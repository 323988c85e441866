"""Prune nearest-neighbour candidates by computing distances one block of dimensions at a time.

After a random rotation, the fraction of a squared distance in the first ``d`` of ``D`` dimensions
follows Beta(d / 2, (D - d) / 2), regardless of the data. After each column block, a hypothesis
test uses this to prune candidates that are unlikely to be among the nearest neighbours
(Gao and Long, "High-Dimensional Approximate Nearest Neighbor Search: with Reliable and Efficient
Distance Comparison Operations", 2023).
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from airtally.llm.arrays import run_starts

# Above this fraction of active pairs, a dense matrix product is faster than indexing each pair.
_DENSITY_THRESHOLD = 0.08
_PAIR_BATCH_SIZE = 4096
_ROUNDING_TOLERANCE = 1e-9


class Pairs(NamedTuple):
    """Parallel arrays of query and vector row indices."""

    query: np.ndarray
    vector: np.ndarray

    def where(self, selector: np.ndarray) -> "Pairs":
        """Return the pairs selected by a boolean mask or index array."""
        return Pairs(self.query[selector], self.vector[selector])


def inner_products(
    queries: np.ndarray, vectors: np.ndarray, pairs: Pairs
) -> np.ndarray:
    """Compute each pair's inner product independently, so duplicate vectors tie exactly."""
    products = np.empty(len(pairs.query))
    for start in range(0, len(products), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        products[batch] = (
            queries[pairs.query[batch]] * vectors[pairs.vector[batch]]
        ).sum(axis=1)
    return products


def top_k_per_query(
    query_ids: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top ``k`` scores, breaking ties by the smaller id."""
    order = np.lexsort((ids, -scores, query_ids))
    positions = np.arange(len(order))
    return order[
        positions - np.maximum.accumulate(positions * run_starts(query_ids[order])) < k
    ]


def _beta_quantile(a: float, b: float, probability: float) -> float:
    """Approximate a Beta(a, b) quantile, integrating over angles to avoid singularities."""
    edges = np.linspace(0, np.pi / 2, 20_001)
    angles = (edges[1:] + edges[:-1]) / 2
    log_density = (2 * a - 1) * np.log(np.sin(angles)) + (2 * b - 1) * np.log(
        np.cos(angles)
    )
    cumulative = np.cumsum(np.exp(log_density - log_density.max()))
    return (
        np.sin(edges[1 + np.searchsorted(cumulative, probability * cumulative[-1])])
        ** 2
    )


@dataclass(frozen=True)
class DimensionScan:
    """A rotation matrix, its column block boundaries, and the critical distance ratio at each."""

    rotation: np.ndarray
    ends: tuple[int, ...]
    critical_shares: tuple[float, ...]

    @classmethod
    def draw(
        cls,
        dimensions: int,
        block_size: int,
        significance: float,
        rng: np.random.Generator,
    ) -> "DimensionScan":
        """Create a random scan in which each test has a false-negative rate of ``significance``."""
        rotation, _ = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))
        test_dims = range(block_size, dimensions, block_size)
        ratios = (
            _beta_quantile(d / 2, (dimensions - d) / 2, 1 - significance)
            for d in test_dims
        )
        return cls(rotation, (*test_dims, dimensions), (*ratios, 1.0))

    def column_blocks(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Rotate the vectors and split them into one contiguous matrix per block of dimensions."""
        blocks = np.split(vectors @ self.rotation, self.ends[:-1], axis=1)
        return [np.ascontiguousarray(block) for block in blocks]

    def survivors(
        self,
        queries: np.ndarray,
        min_scores: np.ndarray,
        blocks: list[np.ndarray],
        sq_norms: np.ndarray,
    ) -> Pairs:
        """Return the pairs that pass every test; ``sq_norms`` holds the vectors' squared norms.

        An inner product reaches a query's minimum score if and only if the squared distance is at
        most ``|q|^2 + |x|^2 - 2 * min_score``.
        """
        sq_norm_sums = np.square(queries).sum(axis=1)[:, None] + sq_norms
        radius = sq_norm_sums * (1 + _ROUNDING_TOLERANCE) - 2 * min_scores[:, None]
        steps = zip(self.column_blocks(queries), blocks, self.critical_shares)
        distance = np.zeros_like(radius)
        active = np.ones(radius.shape, bool)
        for query_block, vector_block, ratio in steps:
            distance += np.square(query_block).sum(axis=1)[:, None] + np.square(
                vector_block
            ).sum(axis=1)
            distance -= (2 * query_block) @ vector_block.T
            active &= distance <= ratio * radius
            if np.count_nonzero(active) < _DENSITY_THRESHOLD * active.size:
                break
        pairs = Pairs(*np.nonzero(active))
        distance = distance[active]
        radius = radius[active]
        for query_block, vector_block, ratio in steps:
            distance += np.square(
                query_block[pairs.query] - vector_block[pairs.vector]
            ).sum(axis=1)
            active = distance <= ratio * radius
            pairs = pairs.where(active)
            distance = distance[active]
            radius = radius[active]
        return pairs
