"""Small NumPy and Arrow helpers for the work inside tasks."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive pieces starts, and where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """``argsort`` of non-negative integers. Sorting key and index as one word is ten times faster, where they fit."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 64:
        return np.argsort(keys, kind="stable")
    words = keys.astype(np.uint64)
    words <<= index_bits
    words |= np.arange(len(keys), dtype=np.uint64)
    words.sort()
    words &= (1 << index_bits) - 1
    return words.view(np.int64)


def dense_ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rank of each key among the distinct ones, and for each rank the first index that has it."""
    order = stable_argsort(keys)
    starts = is_run_start(keys[order])
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(starts) - 1
    return ranks, order[starts]


def sum_by_group(groups: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """The integer sum of the values in each of ``size`` groups."""
    sums = np.zeros(size, np.int64)
    np.add.at(sums, groups, values.astype(np.int64, copy=False))
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a permutation of 64-bit words in which every bit affects every other."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> 31)


def get_binary_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an Arrow string or binary array without copying them, and the offsets of its values."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    if not len(strings) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(strings) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of :func:`bytes_of`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """An Arrow list array of the values between the offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
