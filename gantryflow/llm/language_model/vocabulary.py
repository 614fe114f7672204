"""Builds a sharded vocabulary of word counts and ids, and encodes document blocks as word ids."""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_list, lit

from gantryflow.llm import blocks
from gantryflow.llm.arrays import dense_ranks, lengths_to_offsets, ranges, sum_by_group
from gantryflow.llm.corpus import doc_id, text_or_empty
from gantryflow.llm.language_model.shard_files import load_shard, write_shard
from gantryflow.llm.packing import (
    Columns,
    serialize_batch,
    pack,
    deserialize_batch,
    unpack,
)
from gantryflow.llm.tasks import StepWriter

START, END, UNKNOWN, FIRST_WORD = range(4)


@dataclass(frozen=True)
class Vocabulary:
    """Vocabulary shard metadata and training corpus statistics. Token counts include each document's end token."""

    folder: str
    shards: int
    empty_shards: list[int]
    documents: int
    tokens: int
    distinct_tokens: int


class Numbered(NamedTuple):
    """A dictionary-encoded block of documents, each delimited by ``START`` and ``END``.

    ``codes`` indexes into the block's ascending word ``ids`` and their corpus ``counts``.
    """

    documents: pa.RecordBatch
    codes: np.ndarray
    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, block: blocks.BlockRow) -> "Numbered":
        """Deserialize a row produced by :func:`encode_word_blocks`."""
        codes, ids, counts = unpack(block["tokens"])
        return cls(deserialize_batch(block["documents"]), codes, ids, counts)

    def lengths(self) -> np.ndarray:
        """Return the number of codes in each document, including ``START`` and ``END``."""
        return self.documents["n_words"].to_numpy() + 2


def build_word_blocks(
    documents: DataFrame, is_training: Column, step_writer: StepWriter, block_bytes: int
) -> tuple[DataFrame, int]:
    """Tokenise documents into dictionary-encoded blocks, and return the blocks with a suitable shard count."""
    input_df = documents.select(
        doc_id(), coalesce(is_training, lit(False)).alias("training"), text_or_empty()
    )
    return blocks.make_blocks(
        input_df,
        _split_words,
        ["documents", "words", "codes"],
        step_writer,
        block_bytes,
    )


def build_vocabulary(
    word_blocks: DataFrame, folder: str, num_shards: int
) -> Vocabulary:
    """Count the words in the training documents and write the vocabulary shards.

    Each shard is sorted by descending count so that frequent words get small ids.
    """

    def emit_word_counts(block: blocks.BlockRow) -> Columns:
        words = deserialize_batch(block["words"])
        words = words.filter(pc.greater(words["count"], 0))
        return (
            _assign_shards(words, num_shards),
            words["word"],
            words["count"].to_numpy(),
        )

    def write_vocabulary_shard(shard: int, items: Columns) -> pa.Table:
        words, counts = items
        encoded = words.dictionary_encode()
        totals = sum_by_group(
            encoded.indices.to_numpy(), counts, len(encoded.dictionary)
        )
        word_counts = pa.record_batch({"word": encoded.dictionary, "count": totals})
        write_shard(
            folder,
            shard,
            word_counts.sort_by([("count", "descending"), ("word", "ascending")]),
        )
        num_end_tokens = totals[
            pc.binary_length(encoded.dictionary).to_numpy() == 0
        ].sum()
        return pa.table(
            {
                "shard": [shard],
                "ends": [num_end_tokens],
                "tokens": [totals.sum()],
                "distinct": [len(totals)],
            }
        )

    schema = "shard long, ends long, tokens long, distinct long"
    shard_stats = blocks.deliver(
        word_blocks.select("block", "words"),
        emit_word_counts,
        num_shards,
        write_vocabulary_shard,
        schema,
    )
    written_shards, *totals = shard_stats.agg(
        collect_list("shard"), *map(F.sum, ("ends", "tokens", "distinct"))
    ).first()
    return Vocabulary(
        folder,
        num_shards,
        sorted(set(range(num_shards)) - set(written_shards)),
        *(total or 0 for total in totals)
    )


def encode_word_blocks(
    word_blocks: DataFrame, vocabulary: Vocabulary, step_writer: StepWriter
) -> DataFrame:
    """Encode word blocks with vocabulary ids and materialise the result. Read its rows with :meth:`Numbered.of`."""

    def build_requests(block: blocks.BlockRow) -> Columns:
        words = deserialize_batch(block["words"])
        return _assign_shards(words, vocabulary.shards), words["word"]

    answers = blocks.query_shards(
        word_blocks.select("block", "words"),
        build_requests,
        vocabulary.shards,
        partial(_look_up_words, vocabulary),
    )
    schema = "block long, documents binary, tokens binary"
    return step_writer.keep_blocks(
        blocks.map_with_responses(
            word_blocks, answers, partial(_remap_word_ids, vocabulary), schema
        )
    )


def _split_words(batch: pa.RecordBatch) -> list[bytes]:
    """Tokenise a batch into the serialized ``documents``, ``words`` and ``codes`` columns of a word block.

    The empty string never occurs as a word, so it is used to count end tokens.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(batch["text"]))
    encoded = pa.concat_arrays(
        [pa.array([""], batch["text"].type), word_lists.flatten()]
    ).dictionary_encode()
    words = encoded.dictionary.cast(pa.binary())
    codes = encoded.indices.to_numpy()[1:]
    lengths = np.diff(
        lengths_to_offsets(codes != 0)[
            lengths_to_offsets(word_lists.value_lengths().to_numpy())
        ]
    )
    codes = codes[codes != 0]

    is_training = batch["training"].to_numpy(zero_copy_only=False)
    counts = np.bincount(codes[np.repeat(is_training, lengths)], minlength=len(words))
    counts[0] = is_training.sum()
    hashes = np.fromiter(map(xxhash.xxh32_intdigest, words.to_pylist()), np.uint32)
    return [
        serialize_batch(
            batch.select(["doc_id", "training"]).append_column("n_words", lengths)
        ),
        serialize_batch(
            pa.record_batch({"word": words, "count": counts, "hash": hashes})
        ),
        pack(codes),
    ]


def _assign_shards(words: pa.RecordBatch, num_shards: int) -> np.ndarray:
    return words["hash"].to_numpy() % num_shards


def _look_up_words(vocabulary: Vocabulary, shard: int, items: Columns) -> Columns:
    """Return the id and corpus count of each word, or ``UNKNOWN`` and 0 for out-of-vocabulary words."""
    (words,) = items
    if shard in vocabulary.empty_shards:
        return np.full(len(words), UNKNOWN), np.zeros(len(words), np.int64)
    word_counts = load_shard(vocabulary.folder, shard)
    ranks = (
        pc.index_in(words, value_set=word_counts["word"])
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    ids = np.where(ranks < 0, UNKNOWN, FIRST_WORD + ranks * vocabulary.shards + shard)
    return ids, np.where(ranks < 0, 0, word_counts["count"].to_numpy()[ranks])


def _remap_word_ids(
    vocabulary: Vocabulary, block: blocks.BlockRow, answers: Columns
) -> pa.Table:
    special_tokens = [
        [START, END, UNKNOWN],
        [vocabulary.documents, vocabulary.documents, 0],
    ]
    answers = blocks.restore_item_order(
        _assign_shards(deserialize_batch(block["words"]), vocabulary.shards), answers
    )
    ids, counts = map(np.concatenate, zip(special_tokens, answers))
    new_codes, unique_indexes = dense_ranks(ids)

    lengths = deserialize_batch(block["documents"])["n_words"].to_numpy()
    offsets = lengths_to_offsets(lengths + 2)
    codes = np.full(offsets[-1], END)
    codes[offsets[:-1]] = START
    codes[ranges(offsets[:-1] + 1, lengths)] = new_codes[
        FIRST_WORD + unpack(block["codes"])[0]
    ]
    tokens = pack(codes, ids[unique_indexes], counts[unique_indexes])
    return pa.table(
        {
            "block": [block["block"]],
            "documents": [block["documents"]],
            "tokens": [tokens],
        }
    )
