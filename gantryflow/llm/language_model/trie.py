"""Stores one shard of n-grams as an Elias-Fano trie (Pibiri and Venturini, 2017).

Level n holds the last word of each n-gram, in sorted order. Its *pointers* give the start offset of each parent node's
children. Each word id is offset by the last value before its sibling group, so the whole level is monotone and a child
can be found with one successor search relative to its context. Discounted probabilities (the ``shares`` arrays) and
backoff weights are quantised to one byte each.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from gantryflow.llm.arrays import (
    dense_ranks,
    list_array,
    lengths_to_offsets,
    sum_by_group,
)
from gantryflow.llm.language_model import smoothing
from gantryflow.llm.language_model.elias_fano import EliasFano


def build_trie(
    ngrams: Sequence[np.ndarray],
    counts: np.ndarray,
    first_word_counts: np.ndarray,
    bigram_counts: np.ndarray,
) -> pa.RecordBatch:
    """Build the trie levels from n-grams and their counts.

    ``ngrams`` holds one array of word ids per position. The n-grams may be unsorted and contain duplicates.

    A shard sees only some of the continuations of a word or skewed bigram. Each n-gram therefore carries the corpus
    count of its first word, and that of its leading bigram if it is salted across shards (otherwise 0).
    """
    arrays = {}
    nodes = np.zeros(len(counts), np.int64)
    node_counts = np.zeros(1, np.int64)
    for level, word_ids in enumerate(ngrams, 1):
        parents, context_counts = nodes, node_counts
        nodes, unique_indexes = dense_ranks(
            parents * (int(word_ids.max()) + 1) + word_ids
        )
        parents = parents[unique_indexes]
        deltas = word_ids[unique_indexes] + 1
        pointers = lengths_to_offsets(np.bincount(parents))
        arrays[f"pointers{level}"] = EliasFano.encode(pointers)
        arrays[f"words{level}"] = EliasFano.encode(
            np.append(0, lengths_to_offsets(deltas[pointers[1:] - 1])[parents] + deltas)
        )
        if level == 1:
            node_counts = first_word_counts[unique_indexes]
            continue
        node_counts = sum_by_group(nodes, counts, len(unique_indexes))
        if level == 2:
            node_counts = np.maximum(node_counts, bigram_counts[unique_indexes])
        arrays[f"shares{level}"] = smoothing.quantise(
            smoothing.discounted_probability(node_counts, context_counts[parents])
        )
        if level < len(ngrams):
            arrays[f"backoffs{level}"] = smoothing.quantise(
                smoothing.backoff_weight(node_counts)
            )
    return pa.record_batch(
        {name: list_array(values, [0, len(values)]) for name, values in arrays.items()}
    )


def unseen_ngram_codes(order: int, size: int) -> np.ndarray:
    """Return the default :func:`look_up_ngrams` codes for n-grams whose leading bigram is unseen."""
    codes = [smoothing.IMPOSSIBLE, smoothing.CERTAIN] * (order - 1)
    return np.repeat(np.array(codes[:-1], np.uint8)[:, None], size, axis=1)


def look_up_ngrams(trie: pa.RecordBatch, ngrams: Sequence[np.ndarray]) -> np.ndarray:
    """Return the quantised codes along each n-gram's trie path, with one column per n-gram.

    Rows alternate between discounted probability and backoff weight, for the leading bigram, then trigram, and so on.
    """
    arrays = {name: trie[name].values.to_numpy() for name in trie.column_names}
    codes = unseen_ngram_codes(len(ngrams), len(ngrams[0]))
    active = np.arange(len(ngrams[0]))
    nodes = np.zeros(len(ngrams[0]), np.int64)
    for level, word_ids in enumerate(ngrams, 1):
        pointers = EliasFano(arrays[f"pointers{level}"])
        values = EliasFano(arrays[f"words{level}"])
        # Many n-grams share a trie edge. Deduplicate the lookups and run them in memory order.
        edge_ranks, unique_indexes = dense_ranks(
            nodes * (int(word_ids.max()) + 1) + word_ids[active]
        )
        contexts = nodes[unique_indexes]
        # Node i is stored at index i + 1 of its level, so a context's pointer gives the value just before its children.
        targets = values[pointers[contexts]] + word_ids[active[unique_indexes]] + 1
        candidates = np.minimum(values.successor(targets), pointers[contexts + 1])
        nodes = np.where(values[candidates] == targets, candidates - 1, -1)[edge_ranks]
        active = active[nodes >= 0]
        nodes = nodes[nodes >= 0]
        if level > 1:
            codes[2 * level - 4, active] = arrays[f"shares{level}"][nodes]
        if 1 < level < len(ngrams):
            codes[2 * level - 3, active] = arrays[f"backoffs{level}"][nodes]
    return codes
