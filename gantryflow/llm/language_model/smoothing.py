"""Converts counts to smoothed probabilities and quantises them to one byte each.

The model is interpolated: ``P(w | h) = discounted(h w) + backoff(h) * P(w | h without its first word)``. It uses
Witten-Bell weights, with the number of distinct words following a context estimated from its count by Heaps' law. The
weights therefore depend only on that count, so a very frequent context's continuations can be split across shards.
"""

import numpy as np

# Additive smoothing constant, added to the count of every word, including the unknown word.
PSEUDO_COUNT = 0.1

_HEAPS_FACTOR, _HEAPS_POWER = 4.0, 0.75

CERTAIN, IMPOSSIBLE = 0, 255

# Orders of magnitude covered by the quantisation codes. Resolution is finest near 1; the log10 error is at most 0.06.
_DECADES = 14
PROBABILITIES = np.append(10 ** (-_DECADES * np.linspace(0, 1, IMPOSSIBLE) ** 2), 0)


def unigram_probability(
    counts: np.ndarray, num_tokens: int, vocabulary_size: int
) -> np.ndarray:
    """Return unigram probabilities with additive smoothing."""
    return (counts + PSEUDO_COUNT) / (num_tokens + PSEUDO_COUNT * (vocabulary_size + 1))


def backoff_weight(context_counts: np.ndarray) -> np.ndarray:
    """Return the probability mass each context reserves for the lower-order model (1 for an unseen context)."""
    return _HEAPS_FACTOR / (_HEAPS_FACTOR + context_counts ** (1 - _HEAPS_POWER))


def discounted_probability(
    counts: np.ndarray, context_counts: np.ndarray
) -> np.ndarray:
    """Return each word's relative frequency after its context, discounted by the context's backoff weight."""
    return (1 - backoff_weight(context_counts)) * counts / context_counts


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Map each positive probability to the index of the nearest entry in ``PROBABILITIES``."""
    scaled = np.sqrt(np.clip(-np.log10(probabilities) / _DECADES, 0, 1))
    return np.rint(scaled * (IMPOSSIBLE - 1)).astype(np.uint8)
