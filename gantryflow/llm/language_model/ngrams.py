"""Extracts n-grams from blocks and assigns them to trie shards."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gantryflow.llm.arrays import dense_ranks, mix64
from gantryflow.llm.language_model.vocabulary import END, Numbered
from gantryflow.llm.tasks import Batches, map_batches

# A bigram is salted only if its count exceeds the token count divided by this value, which caps how many can qualify.
MAX_SKEWED_BIGRAMS = 100_000


@dataclass(frozen=True)
class ShardLayout:
    """Hash partitioning of n-grams by their leading bigram. Skewed bigrams are salted with the third word."""

    order: int
    shards: int
    pair_limit: int
    spread_pairs: list[int]
    spread_counts: list[int]

    def pair_counts(self, ngrams: Sequence[np.ndarray]) -> np.ndarray:
        """Return the corpus count of each n-gram's leading bigram if it is skewed, otherwise 0."""
        if not self.spread_pairs:
            return np.zeros(len(ngrams[0]), np.int64)
        bigram_hashes = _hash_bigrams(ngrams)
        skewed_hashes = np.array(self.spread_pairs)
        indexes = np.searchsorted(skewed_hashes[:-1], bigram_hashes)
        return np.where(
            skewed_hashes[indexes] == bigram_hashes,
            np.array(self.spread_counts)[indexes],
            0,
        )

    def shards_of(self, ngrams: Sequence[np.ndarray]) -> np.ndarray:
        """Return the shard id of each n-gram."""
        shard_ids = _hash_bigrams(ngrams) % self.shards
        if self.spread_pairs:
            num_salts = 1 + self.pair_counts(ngrams) // self.pair_limit
            skewed = np.flatnonzero(num_salts > 1)
            shard_ids[skewed] = (
                shard_ids[skewed]
                + mix64(ngrams[2][skewed]).view(np.int64) % num_salts[skewed]
            ) % self.shards
        return shard_ids


def plan_shard_layout(
    encoded_blocks: DataFrame, order: int, num_shards: int, num_tokens: int
) -> ShardLayout:
    """Build a shard layout that salts bigrams frequent enough to fill more than a quarter of a shard.

    A bigram can exceed the threshold only if both of its words do, so only those bigrams are counted.
    """
    skew_threshold = max(1, num_tokens // min(4 * num_shards, MAX_SKEWED_BIGRAMS))
    if order == 2:
        return ShardLayout(order, num_shards, skew_threshold, [], [])

    def count_bigrams(batches: Batches) -> Batches:
        for block in (
            Numbered.of(row) for batch in batches for row in batch.to_pylist()
        ):
            is_frequent = (block.counts > skew_threshold)[block.codes]
            starts = find_ngram_starts(block, training_only=True)
            starts = starts[is_frequent[starts] & is_frequent[starts + 1]]
            bigram_hashes = _hash_bigrams(
                [block.ids[block.codes[starts + offset]] for offset in (0, 1)]
            )
            yield pa.record_batch(
                list(np.unique(bigram_hashes, return_counts=True)), ["pair", "count"]
            )

    bigram_counts = (
        map_batches(encoded_blocks, count_bigrams, "pair long, count long")
        .groupBy("pair")
        .agg(F.sum("count").alias("n"))
    )
    skewed_rows = sorted(bigram_counts.filter(col("n") > skew_threshold).collect())
    return ShardLayout(
        order,
        num_shards,
        skew_threshold,
        [row.pair for row in skewed_rows],
        [row.n for row in skewed_rows],
    )


def find_ngram_starts(block: Numbered, training_only: bool = False) -> np.ndarray:
    """Return the n-gram start positions in a block: every position except each document's ``END`` token."""
    is_start = block.codes != END
    if training_only:
        is_start &= np.repeat(
            block.documents["training"].to_numpy(zero_copy_only=False), block.lengths()
        )
    return np.flatnonzero(is_start)


class NGrams(NamedTuple):
    """Distinct n-grams in sorted order.

    ``words`` holds one array of word ids per n-gram position, ``first_word_counts`` holds the corpus count of each
    n-gram's first word, and ``gram_of_start`` maps each occurrence to its index among the distinct n-grams.
    """

    words: list[np.ndarray]
    first_word_counts: np.ndarray
    gram_of_start: np.ndarray


def extract_distinct_ngrams(block: Numbered, starts: np.ndarray, order: int) -> NGrams:
    """Return the distinct n-grams at ``starts``, padding those that run past the end of a document with ``END``."""
    positions, columns = starts, [block.codes[starts]]
    ranks = columns[0]
    for _ in range(1, order):
        positions = positions + (columns[-1] != END)
        columns.append(block.codes[positions])
        ranks, unique_indexes = dense_ranks(ranks * len(block.ids) + columns[-1])
    return NGrams(
        [block.ids[column[unique_indexes]] for column in columns],
        block.counts[columns[0][unique_indexes]],
        ranks,
    )


def _hash_bigrams(ngrams: Sequence[np.ndarray]) -> np.ndarray:
    return mix64(mix64(ngrams[0]).view(np.int64) + ngrams[1]).view(np.int64)
