"""Exact top-k inner product search with the no-random-access (NRA) algorithm (Fagin, Lotem and Naor, 2003).

Each candidate block stores one sorted list per dimension. A query scans a list in descending order if its weight for
that dimension is positive, and in ascending order otherwise. A candidate's unseen values lie between the last value
read and the end of the list, which gives lower and upper bounds on its score. A query stops once no other candidate
can enter its top ``k``, and exact scores are computed only for those ``k``. Queries scan in lockstep, so their bounds
are updated together by matrix multiplication.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from gantryflow.llm.search.tiles import (
    QUERY_BLOCK_ROWS,
    TileMatches,
    VectorBlock,
    filter_finite_vectors,
    search_in_tiles,
)

# Maximum number of score bounds (queries x candidates) that a task holds in memory at once.
_BOUNDS_BATCH_SIZE = 2**19

_INT64_INFO = np.iinfo(np.int64)


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    scale: float = 256,
    block_rows: int = 8192,
    query_block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` integer inner products.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each component x is quantized to
    ``floor(scale * x)``. Ties are broken by the smaller ``vec_id``, and candidates with the query's id are excluded.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors, including
    empty ones, are zero-padded. Each copy of a duplicate candidate gets its own rank. Identical queries are
    deduplicated, while different queries with the same id are searched separately. Components and scores are clipped
    to the int64 range. The result is empty if either input is empty.
    """

    def search(query_block: VectorBlock, candidate_block: VectorBlock) -> TileMatches:
        weights, values = _to_exact_integers(
            query_block.values, candidate_block.values, scale
        )
        return SortedLists(VectorBlock(candidate_block.ids, values)).top_k(
            VectorBlock(query_block.ids, weights), k
        )[0]

    valid_dfs = filter_finite_vectors(queries), filter_finite_vectors(candidates)
    return search_in_tiles(*valid_dfs, k, search, "long", block_rows, query_block_rows)


class SortedLists:
    """Per-dimension lists of a block's candidates, sorted by descending value."""

    def __init__(self, candidates: VectorBlock):
        self._candidates = candidates
        columns = candidates.values.T
        desc_order = np.argsort(-columns, axis=1, kind="stable")
        values = np.take_along_axis(columns, desc_order, axis=1)
        # Store each list twice: descending for positive weights, then ascending for negative weights.
        self._rows = np.vstack([desc_order, desc_order[:, ::-1]])
        self._values = np.vstack([values, values[:, ::-1]])

    def top_k(self, queries: VectorBlock, k: int) -> tuple[TileMatches, np.ndarray]:
        """Return the top ``k`` matches and the scan depth for each query."""
        num_candidates = len(self._candidates.ids)
        k = min(k, num_candidates)
        weights = np.hstack(
            [np.maximum(queries.values, 0), np.minimum(queries.values, 0)]
        )
        top_rows = np.zeros((len(weights), k), np.int64)
        depths = np.zeros(len(weights), np.int64)
        batch_size = max(1, _BOUNDS_BATCH_SIZE // num_candidates)
        for depth, worst, best in self._read():
            active_queries = np.flatnonzero(depths == 0)
            for start in range(0, len(active_queries), batch_size):
                batch = active_queries[start : start + batch_size]
                self_mask = queries.ids[batch, None] == self._candidates.ids
                top_rows[batch], is_final = _select_top_k(
                    weights[batch] @ worst, weights[batch] @ best, self_mask, k
                )
                depths[batch[is_final]] = depth
            if depths.all():
                break
        return self._resolve(queries, top_rows), depths

    def _read(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Scan the lists in chunks, yielding the depth and each candidate's worst-case and best-case values."""
        size = self._rows.shape[1]
        seen = np.zeros(self._rows.shape, bool)
        worst = np.repeat(self._values[:, -1:], size, axis=1)
        depth = 0
        while depth < size:
            chunk = slice(
                depth, min(size, depth + max(1, size // 16, min(3 * depth, size // 4)))
            )
            np.put_along_axis(seen, self._rows[:, chunk], True, axis=1)
            np.put_along_axis(
                worst, self._rows[:, chunk], self._values[:, chunk], axis=1
            )
            depth = chunk.stop
            yield depth, worst, np.where(
                seen, worst, self._values[:, depth - 1 : depth]
            )

    def _resolve(self, queries: VectorBlock, top_rows: np.ndarray) -> TileMatches:
        query_rows, positions = np.nonzero(
            self._candidates.ids[top_rows] != queries.ids[:, None]
        )
        candidate_rows = top_rows[query_rows, positions]
        scores = np.zeros(len(candidate_rows), queries.values.dtype)
        for weights, values in zip(queries.values.T, self._candidates.values.T):
            scores += weights[query_rows] * values[candidate_rows]
        return TileMatches(
            query_rows, candidate_rows, _clip_to_int64(scores).astype(np.int64)
        )


def _select_top_k(
    lower: np.ndarray, upper: np.ndarray, self_mask: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` candidates by lower bound, and whether that set is final."""
    size = lower.shape[1]
    # Encode the row index in the bounds to break ties in favour of the smaller id.
    lower, upper = (
        _clip_to_int64(bounds) * size - np.arange(size) for bounds in (lower, upper)
    )
    lower[self_mask] = upper[self_mask] = -np.inf
    top_rows = np.argpartition(lower, size - k, axis=1)[:, size - k :]
    np.put_along_axis(upper, top_rows, -np.inf, axis=1)
    return top_rows, upper.max(axis=1) <= np.take_along_axis(
        lower, top_rows, axis=1
    ).min(axis=1)


def _to_exact_integers(
    queries: np.ndarray, candidates: np.ndarray, scale: float
) -> list[np.ndarray]:
    """Quantize both inputs to integers, stored as doubles if every bound fits exactly and as Python ints otherwise."""
    limit = 2.0**63 / scale
    quantized = [
        np.floor(np.clip(vectors, -limit, limit) * scale)
        for vectors in (queries, candidates)
    ]
    max_score = np.abs(quantized[0]).sum(axis=1).max() * np.abs(quantized[1]).max()
    if (max_score + 1) * len(candidates) < 2**53:
        return quantized
    return [_clip_to_int64(np.frompyfunc(int, 1, 1)(vectors)) for vectors in quantized]


def _clip_to_int64(values: np.ndarray) -> np.ndarray:
    return (
        np.clip(values, _INT64_INFO.min, _INT64_INFO.max)
        if values.dtype == object
        else values
    )
