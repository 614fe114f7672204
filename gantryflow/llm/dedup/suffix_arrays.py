"""Fixed-depth suffix arrays and longest-previous-factor (LPF) arrays (Crochemore and Ilie, 2008)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def build_suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes.

    Return the sort order as indexes into ``starts``, and the LCP array: the length of each suffix's longest common
    prefix with its predecessor, capped at ``depth``.
    """
    prefixes = sliding_window_view(data, depth)[starts]
    order = np.argsort(prefixes.view(f"V{depth}").ravel(), kind="stable")
    prefixes = prefixes.take(order, axis=0)
    mismatches = np.ones((len(order), depth + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[1:, :depth])
    return order, mismatches.argmax(axis=1)


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return, for each suffix in a suffix array, the length of its longest match starting earlier in the text.

    The best match is with the nearest preceding or following suffix in sorted order that has a smaller position.
    Matches shorter than ``min_length`` are reported as 0, so the search skips suffixes that share fewer bytes than
    that with both neighbours.
    """
    prev_lcp = np.where(lcp >= min_length, lcp, 0)
    next_lcp = np.append(prev_lcp[1:], 0)
    candidates = np.flatnonzero(prev_lcp | next_lcp)
    prev_match_lengths = _lcp_with_previous_smaller(
        positions[candidates], prev_lcp[candidates]
    )
    next_match_lengths = _lcp_with_previous_smaller(
        positions[candidates[::-1]], next_lcp[candidates[::-1]]
    )[::-1]
    factors = np.zeros(len(positions), np.int64)
    factors[candidates] = np.maximum(prev_match_lengths, next_match_lengths)
    return factors


def _lcp_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return the range minimum of ``lcp`` back to each entry's previous smaller position. ``lcp[0]`` must be 0."""
    # Sparse table: level j holds the minima of the 2**j entries ending at each index.
    # No match extends past an LCP of 0, so stop once all LCP minima are 0.
    levels = [(positions, lcp)]
    while levels[-1][1].any():
        step = 2 ** (len(levels) - 1)
        levels.append(
            tuple(
                np.append(mins[:step], np.minimum(mins[step:], mins[:-step]))
                for mins in levels[-1]
            )
        )

    cursors = np.arange(len(positions)) - 1
    match_lengths = lcp
    for level, (min_positions, min_lcp) in reversed(list(enumerate(levels))):
        indexes = np.maximum(cursors, 0)
        can_skip = min_positions[indexes] > positions
        match_lengths = np.where(
            can_skip, np.minimum(match_lengths, min_lcp[indexes]), match_lengths
        )
        cursors = cursors - can_skip * 2**level
    return match_lengths
