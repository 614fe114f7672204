"""Elias-Fano encoding of a non-decreasing sequence, using about ``2 + log2(last value / length)`` bits per value."""

from functools import cached_property

import numpy as np

# Searches per batch, sized so that the working arrays fit in the CPU cache.
_SEARCH_BATCH_SIZE = 2**14


class EliasFano:
    """An encoded sequence that is read in place, so it can be backed by a memory-mapped file.

    The low bits of all values are packed contiguously. The high bits are unary-encoded: the value at index i sets
    bit ``i + high`` of the upper array. All lookups are vectorised over arrays of queries.
    """

    def __init__(self, encoded: np.ndarray):
        self._length, self._width, upper_size = encoded[:24].view("<i8").tolist()
        self._upper = encoded[24 : 24 + upper_size]
        lower = encoded[24 + upper_size :]
        self._lower_words = np.ndarray(len(lower) - 7, "<i8", lower, strides=1)

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        """Encode a non-empty, non-decreasing sequence of non-negative integers as a byte array."""
        values = values.astype("<i8")
        width = min(56, max(0, (int(values[-1]) // len(values)).bit_length() - 1))
        bit_positions = (values >> width) + np.arange(len(values))
        upper = np.zeros(bit_positions[-1] + 2, bool)
        upper[bit_positions] = True
        upper = np.packbits(upper, bitorder="little")
        low_bits = np.unpackbits(
            values.view(np.uint8).reshape(-1, 8), axis=1, count=width, bitorder="little"
        )
        header = np.array([len(values), width, len(upper)], "<i8").view(np.uint8)
        return np.concatenate(
            [
                header,
                upper,
                np.packbits(low_bits, bitorder="little"),
                np.zeros(8, np.uint8),
            ]
        )

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, indexes: np.ndarray) -> np.ndarray:
        return (self._select_one[indexes] - indexes) << self._width | self._low(indexes)

    def successor(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of the first value >= each target, or the sequence length if there is none."""
        batches = np.array_split(targets, 1 + len(targets) // _SEARCH_BATCH_SIZE)
        return np.concatenate([self._search_buckets(batch) for batch in batches])

    def _search_buckets(self, targets: np.ndarray) -> np.ndarray:
        """Locate each target's bucket by its high bits, then binary search the low bits within that bucket."""
        high = np.minimum(targets >> self._width, len(self._bucket_starts) - 2)
        starts = self._bucket_starts[high]
        stops = self._bucket_starts[high + 1]
        target_low_bits = targets & ((1 << self._width) - 1)
        active = np.flatnonzero(starts < stops)
        while len(active):
            low, high = starts[active], stops[active]
            middle = (low + high) >> 1
            is_below = self._low(middle) < target_low_bits[active]
            starts[active] = low = np.where(is_below, middle + 1, low)
            stops[active] = high = np.where(is_below, high, middle)
            active = active[low < high]
        return starts

    def _low(self, indexes: np.ndarray) -> np.ndarray:
        bit_offsets = indexes * self._width
        return self._lower_words[bit_offsets >> 3] >> (bit_offsets & 7) & (
            (1 << self._width) - 1
        )

    @cached_property
    def _select_one(self) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(self._upper, bitorder="little").view(bool))

    @cached_property
    def _bucket_starts(self) -> np.ndarray:
        """The start index of each bucket of values sharing the same high bits. The last bucket is empty."""
        zero_positions = np.flatnonzero(
            np.unpackbits(~self._upper, bitorder="little").view(bool)
        )
        return np.concatenate(
            [[0], zero_positions - np.arange(len(zero_positions)), [self._length]]
        )
