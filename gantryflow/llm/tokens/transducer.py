"""Byte-pair encoding as a streaming transducer with bounded lookahead (Berglund and van der Merwe, 2023).

Future input can only change tokens within a bounded distance, which is derived from the merge list. A word of any
length can therefore be read through a fixed-size buffer, and every token that ends before that window is final.
Many words are processed at once, each in its own *lane* of the same arrays.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

from gantryflow.llm.arrays import (
    is_run_start,
    lengths_to_offsets,
    ranges,
    stable_argsort,
)

# The ids of the left token, the right token and the merged token.
Merge = tuple[int, int, int]

_LANE_BATCH_SIZE = 8192
# A vectorized pass applies one merge per lane, so its fixed overhead does not pay off below this many lanes.
_MIN_VECTORIZED_LANES = 24


def token_lengths(merges: Sequence[Merge]) -> dict[int, int]:
    """Return each token's length in input symbols. A token must be produced by only one merge, before it is used."""
    lengths = {}
    for left, right, merged in merges:
        length = lengths.setdefault(left, 1) + lengths.setdefault(right, 1)
        if merged in lengths:
            raise ValueError(f"token {merged} is made twice, or used before it is made")
        lengths[merged] = length
    return lengths


def compute_lookahead_bound(merges: Sequence[Merge]) -> int:
    """Return an upper bound on the number of trailing symbols whose tokenization can change with more input.

    The merges on an input and on an extension of it agree to the left of some boundary. The boundary moves only when
    a merge crosses it, and then by the length of that merge's left token. It moves again only for a later merge whose
    right token is now just past the boundary: that left token, or a token it has been merged into. The longest such
    chain gives the bound.
    """
    lengths = token_lengths(merges)
    bounds = defaultdict(int)
    for left, right, merged in merges:
        bounds[merged] = bounds[left] = max(bounds[left], bounds[right] + lengths[left])
    return max(bounds.values(), default=0)


class Transducer:
    """Applies BPE merges in rank order, breaking ties from left to right."""

    def __init__(self, merges: Sequence[Merge], vocabulary_size: int):
        self.lookahead = compute_lookahead_bound(merges)
        self._size = vocabulary_size
        self._lengths = np.ones(vocabulary_size, np.int64)
        for token, length in token_lengths(merges).items():
            self._lengths[token] = length
        # Reverse the merges so that a pair's index is its priority and -1 means no merge.
        left, right, self._merged = np.array(merges[::-1], np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(left * vocabulary_size + right)
        self._ranked = {
            (first, second): (rank, merged)
            for rank, (first, second, merged) in enumerate(merges)
        }

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words delimited by ``offsets`` and return the tokens and per-word token offsets."""
        emitted = [np.empty((2, 0), np.int64)]
        for first_lane in range(0, len(offsets) - 1, _LANE_BATCH_SIZE):
            steps = self.stream(
                symbols, offsets[first_lane : first_lane + _LANE_BATCH_SIZE + 1]
            )
            emitted += [(tokens, first_lane + lanes) for tokens, lanes in steps]
        tokens, lanes = map(np.concatenate, zip(*emitted))
        return tokens[stable_argsort(lanes)], lengths_to_offsets(
            np.bincount(lanes, minlength=len(offsets) - 1)
        )

    def stream(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the newly stable tokens and their lanes after each buffer. A lane's only state is its read position."""
        positions, ends = offsets[:-1].copy(), offsets[1:]
        active_lanes = np.flatnonzero(positions < ends)
        capacity = 3 * self.lookahead + self._lengths.max()
        while len(active_lanes):
            buffer_sizes = np.minimum(
                ends[active_lanes] - positions[active_lanes], capacity
            )
            buffers = symbols[ranges(positions[active_lanes], buffer_sizes)].astype(
                np.int64
            )
            merge = (
                self._merge_in_turn
                if len(active_lanes) < _MIN_VECTORIZED_LANES
                else self._merge_side_by_side
            )
            tokens, lanes = merge(buffers, buffer_sizes)

            lookahead_sizes = np.where(
                positions[active_lanes] + buffer_sizes < ends[active_lanes],
                self.lookahead,
                0,
            )
            is_stable = (
                np.cumsum(self._lengths[tokens])
                <= (np.cumsum(buffer_sizes) - lookahead_sizes)[lanes]
            )
            tokens = tokens[is_stable]
            lanes = active_lanes[lanes[is_stable]]
            yield tokens, lanes
            np.add.at(positions, lanes, self._lengths[tokens])
            active_lanes = active_lanes[positions[active_lanes] < ends[active_lanes]]

    def _merge_in_turn(
        self, tokens: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to each buffer sequentially and return the tokens and their lanes."""
        merged = [
            self._merge_one(buffer.tolist())
            for buffer in np.split(tokens, np.cumsum(sizes)[:-1])
        ]
        return np.concatenate(merged), np.repeat(
            np.arange(len(merged)), [len(buffer) for buffer in merged]
        )

    def _merge_one(self, symbols: list[int]) -> list[int]:
        """Merge symbols using a linked list with two sentinels and a heap of pairs ordered by rank and position."""
        tokens, heap = [None, *symbols, None], []
        prev_pos = list(range(-1, len(tokens) - 1))
        next_pos = list(range(1, len(tokens) + 1))

        def push_pair(pos: int) -> None:
            pair = tokens[pos], tokens[next_pos[pos]]
            if merge_rule := self._ranked.get(pair):
                heapq.heappush(heap, (merge_rule[0], pos, pair, merge_rule[1]))

        for pos in range(1, len(symbols)):
            push_pair(pos)
        while heap:
            _, pos, pair, merged = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if (tokens[pos], tokens[right_pos]) == pair:
                tokens[pos], tokens[right_pos] = merged, None
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                push_pair(prev_pos[pos])
                push_pair(pos)
        return [token for token in tokens if token is not None]

    def _merge_side_by_side(
        self, tokens: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Vectorized version of :meth:`_merge_in_turn`. Each pass applies the highest-priority merge in every lane."""
        finished = []
        lanes = np.repeat(np.arange(len(sizes)), sizes)
        priority = np.empty(len(tokens), np.int32)
        changed = np.ones(len(tokens), bool)
        while len(tokens):
            is_lane_start = is_run_start(lanes)
            stale = np.flatnonzero((changed[:-1] | changed[1:]) & ~is_lane_start[1:])
            priority[changed] = -1
            priority[stale] = self._pairs.get_indexer(
                tokens[stale] * self._size + tokens[stale + 1]
            )

            starts = np.flatnonzero(is_lane_start)
            max_priority = np.repeat(
                np.maximum.reduceat(priority, starts),
                np.diff(starts, append=len(tokens)),
            )
            is_active = max_priority >= 0
            finished.append((tokens[~is_active], lanes[~is_active]))
            merge_positions = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (priority == max_priority))
            )
            tokens[merge_positions] = self._merged[priority[merge_positions]]
            changed = np.zeros(len(tokens), bool)
            changed[merge_positions], is_active[merge_positions + 1] = True, False
            active = np.flatnonzero(is_active)
            tokens = tokens[active]
            lanes = lanes[active]
            priority = priority[active]
            changed = changed[active]
        tokens, lanes = map(np.concatenate, zip(*finished))
        order = stable_argsort(lanes)
        return tokens[order], lanes[order]


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of consecutive positions, starting with the first."""
    run_starts = np.maximum.accumulate(
        positions * is_run_start(positions - np.arange(len(positions)))
    )
    return positions[(positions - run_starts) % 2 == 0]
