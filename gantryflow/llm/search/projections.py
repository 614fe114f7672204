"""Approximate nearest neighbours using low-dimensional stable projections (Sun, Wang, Qin, Zhang and Lin, 2014).

Under m Gaussian projections, the ratio of two points' squared projected distance to their true squared distance follows
a chi-square distribution with m degrees of freedom. Each query retrieves its projected neighbours from a kd-tree,
nearest first, and verifies them against the original vectors. The search stops early once any point as close as the
k-th best would already have been retrieved with the requested confidence.

Inner product search is reduced to distance search by adding a coordinate that gives all candidates in a block the same
norm.
"""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import exists

from gantryflow.llm.arrays import lengths_to_offsets, ranges
from gantryflow.llm.search.tiles import (
    QUERY_BLOCK_ROWS,
    TileMatches,
    VectorBlock,
    top_k_per_query,
    filter_finite_vectors,
    search_in_tiles,
)

_LEAF_SIZE = 64

# Initial and maximum batch sizes for verifying neighbours. The size doubles after each batch.
_FIRST_HANDFUL, _LARGEST_HANDFUL = 64, 1024

# Well above the rounding error of an inner product of vectors with norm at most 1.
_ROUNDING_TOLERANCE = 1e-11


def approximate_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    projections: int = 16,
    confidence: float = 0.92,
    seed: int = 0,
    block_rows: int = 16_384,
    query_block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's approximate top ``k`` inner products.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Every candidate is indexed, and each
    true neighbour is found with a probability of at least ``confidence``. Scores are exact, in double precision. Ties
    are broken by the smaller ``vec_id``, and candidates with the query's id are excluded.

    Rows with a null id, a null, empty or zero vector, or a null or non-finite component are dropped. Shorter vectors
    are zero-padded. Each copy of a duplicate candidate gets its own rank. Identical queries are deduplicated, while
    different queries with the same id are searched separately. The result is empty if either input is empty.
    """
    stop_ratio = chi_square_quantile(confidence, projections)

    def search(query_block: VectorBlock, candidate_block: VectorBlock) -> TileMatches:
        return ProjectedIndex(candidate_block, projections, seed).nearest(
            query_block, k, stop_ratio
        )[0]

    valid_dfs = (
        filter_finite_vectors(df).filter(exists("embedding", lambda x: x != 0))
        for df in (queries, candidates)
    )
    return search_in_tiles(
        *valid_dfs, k, search, "double", block_rows, query_block_rows
    )


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Return the chi-square quantile (inverse CDF) at ``probability``, computed by bisection."""
    if not 0 < probability < 1 or degrees_of_freedom < 1:
        raise ValueError(
            "the probability must lie between 0 and 1, with at least one degree of freedom"
        )

    def cdf(x: float) -> float:
        powers = degrees_of_freedom / 2 + np.arange(int(x) + 100)
        return sum(
            math.exp(power * math.log(x / 2) - x / 2 - math.lgamma(power + 1))
            for power in powers
        )

    low, high = 0.0, 4.0 * degrees_of_freedom + 100
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


class KdTree:
    """A kd-tree that splits at the median of the widest dimension until each leaf has at most ``_LEAF_SIZE`` points."""

    def __init__(self, points: np.ndarray):
        leaves = list(self._split(points, np.arange(len(points))))
        self._rows = np.concatenate(leaves)
        self._sizes = np.array([len(leaf) for leaf in leaves])
        self._starts = lengths_to_offsets(self._sizes)[:-1]
        self._points = points[self._rows]
        self._squares = np.square(self._points).sum(axis=1)
        self._low, self._high = (
            ufunc.reduceat(self._points, self._starts)
            for ufunc in (np.minimum, np.maximum)
        )

    @classmethod
    def _split(cls, points: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
        if len(rows) <= _LEAF_SIZE:
            yield rows
            return
        half = len(rows) // 2
        rows = rows[
            np.argpartition(points[rows, np.ptp(points[rows], axis=0).argmax()], half)
        ]
        yield from cls._split(points, rows[:half])
        yield from cls._split(points, rows[half:])

    def neighbours(self, query: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        """Yield all row indices in batches, nearest first, along with the squared distance of each batch's first row.

        Leaves are visited lazily in order of bounding box distance. A point is buffered until no unvisited leaf can
        contain a closer one.
        """
        box_distances = np.square(np.clip(query, self._low, self._high) - query).sum(
            axis=1
        )
        unvisited = np.argsort(box_distances)
        rows = np.empty(0, np.int64)
        distances = np.empty(0)
        num_leaves, batch_size = 4, _FIRST_HANDFUL
        while len(unvisited):
            indices = ranges(
                self._starts[unvisited[:num_leaves]],
                self._sizes[unvisited[:num_leaves]],
            )
            unvisited = unvisited[num_leaves:]
            num_leaves = 4 * num_leaves
            new_distances = (
                self._squares[indices]
                - 2 * (self._points.take(indices, axis=0) @ query)
                + query @ query
            )
            rows = np.concatenate([rows, self._rows[indices]])
            distances = np.concatenate([distances, new_distances])
            is_ready = distances <= (
                box_distances[unvisited[0]] if len(unvisited) else np.inf
            )
            ready = np.flatnonzero(is_ready)
            ready = ready[np.argsort(distances[ready])]
            while len(ready):
                yield distances[ready[0]], rows[ready[:batch_size]]
                ready = ready[batch_size:]
                batch_size = min(2 * batch_size, _LARGEST_HANDFUL)
            rows = rows[~is_ready]
            distances = distances[~is_ready]


class ProjectedIndex:
    """Index over a block of non-zero vectors, backed by a kd-tree of their random projections."""

    def __init__(self, candidates: VectorBlock, projections: int, seed: int):
        self._candidates = candidates
        self._scaled = _scale_to_unit_ball(candidates.values)
        extra_coordinate = np.sqrt(
            np.maximum(0, 1 - np.square(self._scaled).sum(axis=1))
        )
        directions = np.random.default_rng(seed).standard_normal(
            (1 + self._scaled.shape[1], projections)
        )
        self._directions = directions[1:]
        self._tree = KdTree(
            np.column_stack([extra_coordinate, self._scaled]) @ directions
        )

    def nearest(
        self, queries: VectorBlock, k: int, stop_ratio: float
    ) -> tuple[TileMatches, np.ndarray]:
        """Return the approximate top ``k`` matches and the number of candidates verified for each query."""
        matches = []
        num_verified = np.zeros(len(queries.ids), np.int64)
        for i, (query_id, query) in enumerate(zip(*queries)):
            rows, num_verified[i] = self._shortlist(
                query_id, _scale_to_unit_ball(query[None])[0], k, stop_ratio
            )
            # Sum left to right so that identical vectors get identical scores regardless of their position.
            scores = np.cumsum(self._candidates.values[rows] * query, axis=1)[:, -1]
            matches.append(
                top_k_per_query(TileMatches(np.full(len(rows), i), rows, scores), k)
            )
        return TileMatches(*map(np.concatenate, zip(*matches))), num_verified

    def _shortlist(
        self, query_id: int, query: np.ndarray, k: int, stop_ratio: float
    ) -> tuple[np.ndarray, int]:
        """Return the top ``k`` verified rows, including ties, and the number of rows verified."""
        top_rows = np.empty(0, np.int64)
        products = np.empty(0)
        kth_product, num_verified = -np.inf, 0
        for projected_distance, rows in self._tree.neighbours(query @ self._directions):
            if projected_distance > stop_ratio * (
                2 - 2 * kth_product + _ROUNDING_TOLERANCE
            ):
                break
            rows = rows[self._candidates.ids[rows] != query_id]
            num_verified += len(rows)
            top_rows = np.concatenate([top_rows, rows])
            products = np.concatenate(
                [products, self._scaled.take(rows, axis=0) @ query]
            )
            if len(top_rows) >= k:
                kth_product = np.partition(products, -k)[-k]
                in_top_k = products >= kth_product - _ROUNDING_TOLERANCE
                top_rows = top_rows[in_top_k]
                products = products[in_top_k]
        return top_rows, num_verified


def _scale_to_unit_ball(vectors: np.ndarray) -> np.ndarray:
    """Divide all vectors by the largest L2 norm, avoiding overflow."""
    vectors = vectors / np.abs(vectors).max()
    return vectors / np.sqrt(np.square(vectors).sum(axis=1).max())
