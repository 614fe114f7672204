"""Trains an n-gram model on a full corpus and uses it to score documents.

No words or n-grams are pruned, so the model grows with the corpus and is never collected or broadcast. It is stored as
a folder of shards. The distinct n-grams of each document block are shuffled to their shards, where a task memory-maps
a single shard file and returns a few bytes per n-gram.
"""

import json
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from gantryflow.llm import blocks
from gantryflow.llm.arrays import lengths_to_offsets
from gantryflow.llm.language_model import smoothing, trie
from gantryflow.llm.language_model.ngrams import (
    ShardLayout,
    extract_distinct_ngrams,
    find_ngram_starts,
    plan_shard_layout,
)
from gantryflow.llm.language_model.shard_files import load_shard, write_shard
from gantryflow.llm.language_model.vocabulary import (
    Numbered,
    Vocabulary,
    build_vocabulary,
    encode_word_blocks,
    build_word_blocks,
)
from gantryflow.llm.packing import Columns
from gantryflow.llm.tasks import StepWriter, freeing_shuffles, kept, passing_steps
from gantryflow.storage.files import Location
from gantryflow.storage.workspace import new_folder

_METADATA_FILE = "model.json"
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class LanguageModel:
    """Metadata for a model whose shards are stored in a folder shared by all executors."""

    vocabulary: Vocabulary
    layout: ShardLayout
    trie_folder: str
    empty_shards: list[int]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load the model that :func:`train` wrote to ``folder``."""
        metadata = json.loads((Location(spark, folder) / _METADATA_FILE).read_text())
        return cls(
            **metadata
            | {
                "vocabulary": Vocabulary(**metadata["vocabulary"]),
                "layout": ShardLayout(**metadata["layout"]),
            }
        )


def train(
    documents: DataFrame,
    folder: str,
    order: int = 3,
    block_bytes: int = blocks.BLOCK_BYTES,
) -> LanguageModel:
    """Train a model on all documents and write it to ``folder``, which must not already exist.

    See :func:`score` for the tokenisation rules.
    """
    with passing_steps(documents.sparkSession) as step_writer:
        return _train(documents, lit(True), folder, order, step_writer, block_bytes)[0]


def score(
    documents: DataFrame, model: LanguageModel, block_bytes: int = blocks.BLOCK_BYTES
) -> DataFrame:
    """Score each document, returning ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    Text is tokenised by lowercasing A-Z, splitting on ASCII whitespace and appending an end token. ``score`` is the
    log10 probability of the tokens, ``base_score`` is their unigram log10 probability, and ``n_known`` is the number
    of tokens that were seen in training.

    Null, empty and blank texts contain only the end token. Texts are never truncated. Every row is counted and scored,
    including rows with null or duplicate ids. Columns other than ``doc_id`` and ``text`` are ignored. Empty input
    produces an empty result, and a model trained on no documents scores everything as 0.
    """
    with passing_steps(documents.sparkSession) as step_writer:
        with passing_steps(documents.sparkSession) as word_block_writer:
            word_blocks, _ = build_word_blocks(
                documents, lit(False), word_block_writer, block_bytes
            )
            encoded_blocks = encode_word_blocks(
                word_blocks, model.vocabulary, step_writer
            )
        return _score(encoded_blocks, model, step_writer)


def train_and_score(
    documents: DataFrame,
    is_training: Column,
    order: int = 3,
    folder: str | None = None,
    block_bytes: int = blocks.BLOCK_BYTES,
) -> tuple[LanguageModel, DataFrame]:
    """:func:`train` on rows where ``is_training`` is true and :func:`score` all rows, reading the input only once."""
    folder = folder or new_folder(documents.sparkSession, "language-model")
    with passing_steps(documents.sparkSession) as step_writer:
        model, encoded_blocks = _train(
            documents, is_training, folder, order, step_writer, block_bytes
        )
        return model, _score(encoded_blocks, model, step_writer)


def _train(
    documents: DataFrame,
    is_training: Column,
    folder: str,
    order: int,
    step_writer: StepWriter,
    block_bytes: int,
) -> tuple[LanguageModel, DataFrame]:
    spark = documents.sparkSession
    model_dir = Location(spark, folder)
    if order < 2:
        raise ValueError(
            "the order must be at least 2; base_score is the model of order 1"
        )
    if model_dir.exists():
        raise FileExistsError(f"{folder} exists already")

    with passing_steps(spark) as word_block_writer, freeing_shuffles(spark):
        word_blocks, num_shards = build_word_blocks(
            documents, is_training, word_block_writer, block_bytes
        )
        vocabulary = build_vocabulary(
            word_blocks, (model_dir / "words").uri(), num_shards
        )
        encoded_blocks = encode_word_blocks(word_blocks, vocabulary, step_writer)
    layout = plan_shard_layout(encoded_blocks, order, num_shards, vocabulary.tokens)
    trie_folder = (model_dir / "trie").uri()
    with freeing_shuffles(spark):
        count_ngrams = partial(_count_ngrams, layout)
        write_trie = partial(_write_trie, layout, trie_folder)
        written_shards = blocks.deliver(
            encoded_blocks, count_ngrams, num_shards, write_trie, "shard long"
        )
        empty_shards = set(range(num_shards)).difference(
            row.shard for row in written_shards.collect()
        )

    model = LanguageModel(vocabulary, layout, trie_folder, sorted(empty_shards))
    (model_dir / _METADATA_FILE).create_text(json.dumps(asdict(model)))
    return model, encoded_blocks


def _count_ngrams(layout: ShardLayout, row: blocks.BlockRow) -> Columns:
    block = Numbered.of(row)
    ngrams = extract_distinct_ngrams(
        block, find_ngram_starts(block, training_only=True), layout.order
    )
    return (
        layout.shards_of(ngrams.words),
        *ngrams.words,
        np.bincount(ngrams.gram_of_start),
        ngrams.first_word_counts,
    )


def _write_trie(
    layout: ShardLayout, folder: str, shard: int, items: Columns
) -> pa.Table:
    *ngrams, counts, first_word_counts = items
    write_shard(
        folder,
        shard,
        trie.build_trie(ngrams, counts, first_word_counts, layout.pair_counts(ngrams)),
    )
    return pa.table({"shard": [shard]})


def _score(
    encoded_blocks: DataFrame, model: LanguageModel, step_writer: StepWriter
) -> DataFrame:
    def build_requests(row: blocks.BlockRow) -> Columns:
        block = Numbered.of(row)
        ngrams = extract_distinct_ngrams(
            block, find_ngram_starts(block), model.layout.order
        ).words
        return model.layout.shards_of(ngrams), *ngrams

    def look_up_in_shard(shard: int, ngrams: Columns) -> Columns:
        if shard in model.empty_shards:
            return trie.unseen_ngram_codes(len(ngrams), len(ngrams[0]))
        return trie.look_up_ngrams(load_shard(model.trie_folder, shard), ngrams)

    answers = step_writer.keep_blocks(
        blocks.query_shards(
            encoded_blocks, build_requests, model.layout.shards, look_up_in_shard
        )
    )
    return kept(
        blocks.map_with_responses(
            encoded_blocks, answers, partial(_score_block, model), _SCORES_SCHEMA
        )
    )


def _score_block(
    model: LanguageModel, row: blocks.BlockRow, answers: Columns
) -> pa.Table:
    """Score the documents in a block from its trie lookup results.

    Token i is the second word of the n-gram starting at position i, the third word of the previous n-gram, and so on.
    """
    block = Numbered.of(row)
    starts = find_ngram_starts(block)
    ngrams = extract_distinct_ngrams(block, starts, model.layout.order)
    codes = blocks.restore_item_order(
        model.layout.shards_of(ngrams.words), np.array(answers, np.uint8)
    )
    codes = np.take(codes, ngrams.gram_of_start, axis=1)

    lengths = block.lengths() - 1
    doc_offsets = lengths_to_offsets(lengths)[:-1]
    positions_in_doc = np.arange(len(starts)) - np.repeat(doc_offsets, lengths)
    counts = block.counts[block.codes[starts + 1]]
    unigram_probs = probs = smoothing.unigram_probability(
        counts, model.vocabulary.tokens, model.vocabulary.distinct_tokens
    )
    backoffs = [
        smoothing.backoff_weight(block.counts)[block.codes[starts]],
        *smoothing.PROBABILITIES[codes[1::2]],
    ]
    for shift, (discounted_probs, backoff) in enumerate(
        zip(smoothing.PROBABILITIES[codes[::2]], backoffs)
    ):
        interpolated_probs = (
            np.roll(discounted_probs, shift) + np.roll(backoff, shift) * probs
        )
        probs = np.where(
            positions_in_doc >= shift, np.minimum(interpolated_probs, 1), probs
        )
    return pa.table(
        {
            "doc_id": block.documents["doc_id"],
            "n_tokens": lengths,
            "n_known": np.add.reduceat(counts > 0, doc_offsets, dtype=np.int64),
            "base_score": np.add.reduceat(np.log10(unigram_probs), doc_offsets),
            "score": np.add.reduceat(np.log10(probs), doc_offsets),
        }
    )
