"""Assign a source block to each slot in the mixture. Any task can compute any shard independently."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from gantryflow.llm.arrays import ranges, mix64

SLOTS_SCHEMA = "shard long, slot long, source_no long, epoch long, block long"

_FEISTEL_ROUNDS = 6


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], share: float, max_epochs: int
) -> list[Fraction]:
    """Allocate a budget of ``share`` times the total size across sources by weight.

    Each target is capped at ``max_epochs`` times the source's size, and the excess is redistributed to the others.
    """
    if any(weight < 0 for weight in weights) or share < 0:
        raise ValueError("weights and the share must not be negative")
    weights = [Fraction(weight) for weight in weights]
    budget = Fraction(share) * sum(sizes)
    remaining_weight = sum(weights)
    targets = [Fraction(0)] * len(sizes)
    # Sources reach their caps in ascending order of size-to-weight ratio.
    for _, source in sorted(
        (sizes[source] / weight, source)
        for source, weight in enumerate(weights)
        if weight
    ):
        targets[source] = min(
            budget * weights[source] / remaining_weight,
            Fraction(max_epochs * sizes[source]),
        )
        budget = budget - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


def compute_slot_quota(target: Fraction, size: int, block_words: int) -> int:
    """Return the block count that best approximates a source's target. Any partial block comes last in each epoch."""
    if not size:
        return 0
    epochs, remainder = divmod(target, size)
    full_blocks = remainder // block_words
    nearest = min(
        full_blocks,
        full_blocks + 1,
        key=lambda blocks: abs(min(blocks * block_words, size) - remainder),
    )
    return epochs * -(-size // block_words) + nearest


def permute(indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of ``[0, size)``, without a lookup table.

    Uses a Feistel network over the next power of four, cycle-walking until the result is in range.
    """
    results = indexes.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(indexes))
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = results[pending] >> bits
        right = results[pending] & mask
        for round_no in range(_FEISTEL_ROUNDS):
            left, right = (
                right,
                left ^ mix64(keys[pending] + right * _FEISTEL_ROUNDS + round_no) & mask,
            )
        results[pending] = left << bits | right
        pending = pending[results[pending] >= sizes[pending]]
    return results.view(np.int64)


@dataclass(frozen=True)
class Schedule:
    """A sampling schedule defined by per-source word counts (``sizes``), slot ``quotas``, and block and shard sizes."""

    sizes: np.ndarray
    quotas: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    @property
    def shards(self) -> int:
        """The number of shards. All but the last are full."""
        return -(-int(self.quotas.sum()) // self.shard_blocks)

    def source_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of slots each source fills before ``shard`` and within it.

        Repeatedly bisects the shard range, sampling the first half's counts from a multinomial with the range's source
        proportions. All shards in a range use the same seeded draw, so the counts sum to the quotas.
        """
        offsets = np.zeros_like(self.quotas)
        counts = self.quotas
        low, high = 0, self.shards
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            first_half = np.zeros_like(counts)
            # Resample draws that exceed a source's capacity from the other sources.
            while shortfall := (middle - low) * self.shard_blocks - first_half.sum():
                capacity = counts - first_half
                first_half += np.minimum(
                    rng.multinomial(shortfall, capacity / capacity.sum()), capacity
                )
            if shard < middle:
                counts, high = first_half, middle
            else:
                offsets = offsets + first_half
                counts = counts - first_half
                low = middle
        return offsets, counts

    def slots(self, shard: int) -> pa.RecordBatch:
        """Return a shard's slot assignments as ``SLOTS_SCHEMA`` rows. Each block is used at most once per epoch."""
        offsets, counts = self.source_counts(shard)
        sources = np.repeat(np.arange(len(counts)), counts)
        sizes = self.sizes[sources]
        epochs, blocks = np.divmod(
            ranges(offsets, counts), -(-sizes // self.block_words)
        )
        keys = mix64(
            mix64(mix64(sources).view(np.int64) + self.seed).view(np.int64) + epochs
        )
        full_idx = np.flatnonzero(blocks < sizes // self.block_words)
        blocks[full_idx] = permute(
            blocks[full_idx], sizes[full_idx] // self.block_words, keys[full_idx]
        )
        slot_order = np.random.default_rng([self.seed, shard]).permutation(len(sources))
        columns = [np.full(len(sources), shard), slot_order, sources, epochs, blocks]
        return pa.record_batch(
            columns, ["shard", "slot", "source_no", "epoch", "block"]
        )
