"""Assign identical text windows the same key, using few keys per text (Schleimer, Wilkerson and Aiken, 2003).

A window's *minimizer* is the smallest hash among its k-grams, where k is half the window length. Adjacent windows
usually share a minimizer. A window whose minimizer occurs only once in the corpus cannot have a duplicate.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from gantryflow.llm.arrays import is_run_start, mix64

# Process windows in chunks small enough for their arrays to fit in the CPU cache.
_CHUNK_SIZE = 2**15

_HASH_MULTIPLIERS = mix64(np.arange(64)) | np.uint64(1)


class MinimizerRuns(NamedTuple):
    """Runs of consecutive windows that share a minimizer, with each run's start offset and window count."""

    starts: np.ndarray
    windows: np.ndarray
    minimizers: np.ndarray


def find_minimizer_runs(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, MinimizerRuns]:
    """Return the minimizers of all ``length``-byte windows, once per position where they occur, and their runs.

    ``data`` holds concatenated texts delimited by ``offsets``. Windows never cross text boundaries.
    """
    gram_size = (length + 1) // 2
    grams_per_window = length - gram_size + 1
    occurrences = [np.empty(0, np.uint64)]
    runs = [MinimizerRuns(*np.empty((2, 0), np.int64), np.empty(0, np.uint64))]
    for start in range(0, len(data) - length + 1, _CHUNK_SIZE):
        chunk = data[start : start + _CHUNK_SIZE + length - 1].astype(np.uint64)
        hashes = _sliding_reduce(
            chunk,
            gram_size,
            lambda left, right, level: left * _HASH_MULTIPLIERS[level] + right,
        )
        hashes = hashes * _HASH_MULTIPLIERS[-1] | np.uint64(1)
        minimizers = _sliding_reduce(
            hashes, grams_per_window, lambda left, right, _: np.minimum(left, right)
        )
        for end in offsets[
            slice(*np.searchsorted(offsets, [start + 1, start + len(chunk)]))
        ].tolist():
            minimizers[max(0, end - start - length + 1) : end - start] = 0

        # A hash is a minimizer if it equals the largest minimizer of the windows that contain it.
        max_minimizers = _sliding_reduce(
            np.pad(minimizers, grams_per_window - 1),
            grams_per_window,
            lambda left, right, _: np.maximum(left, right),
        )
        occurrences.append(hashes[hashes == max_minimizers])
        run_starts = np.flatnonzero(is_run_start(minimizers))
        is_valid = minimizers[run_starts] != 0
        run_lengths = np.diff(run_starts, append=len(minimizers))
        runs.append(
            MinimizerRuns(
                start + run_starts[is_valid],
                run_lengths[is_valid],
                minimizers[run_starts[is_valid]],
            )
        )
    return np.concatenate(occurrences), MinimizerRuns(*map(np.concatenate, zip(*runs)))


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly doubling the range that each entry covers."""
    for level in range((width - 1).bit_length()):
        step = min(2**level, width - 2**level)
        values = combine(values[:-step], values[step:], level)
    return values
