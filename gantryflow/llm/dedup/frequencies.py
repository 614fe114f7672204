"""Compute corpus-wide frequencies for the fingerprints in each block of documents."""

from collections.abc import Callable
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gantryflow.llm import blocks
from gantryflow.llm.arrays import dense_ranks, mix64, sum_by_group
from gantryflow.llm.corpus import doc_id, document_key, text_bytes
from gantryflow.llm.packing import Columns, serialize_batch, deserialize_batch
from gantryflow.llm.tasks import StepWriter, passing_steps

Findings = TypeVar("Findings")

# A fingerprint's counter key is its shard id followed by this many hash bits.
_COUNTER_BITS = 32


def with_frequencies(
    documents: DataFrame,
    analyse: Callable[[pa.Array], tuple[np.ndarray, Findings]],
    finalize: Callable[[pa.RecordBatch, np.ndarray, Findings, np.ndarray], pa.Table],
    schema: str,
    writer: StepWriter,
    block_bytes: int,
) -> DataFrame:
    """Count fingerprints across all documents, apply ``finalize`` to each block and materialize the result.

    ``analyse`` maps a block's texts to 64-bit fingerprints and any additional analysis results. ``finalize`` receives
    the block's rows (``doc_id``, the document key and ``text``), both outputs of ``analyse``, and a frequency level per
    fingerprint: 0 if it occurs once in the corpus, 1 if twice, 2 if up to four times, and so on. Equal fingerprints get
    the same level in every block. A few in ten thousand collide on a counter, so levels may be overestimated but are
    never underestimated.
    """

    def count_fingerprints(block: blocks.BlockRow) -> Columns:
        fingerprints, _ = analyse(deserialize_batch(block["rows"])["text"])
        counter_keys, counts = np.unique(
            _counters(fingerprints, num_shards), return_counts=True
        )
        return (
            counter_keys >> _COUNTER_BITS,
            counter_keys & (2**_COUNTER_BITS - 1),
            counts,
        )

    def finalize_block(block: blocks.BlockRow, responses: Columns) -> pa.Table:
        rows = deserialize_batch(block["rows"])
        fingerprints, analysis = analyse(rows["text"])
        levels = np.array(responses, np.uint8).ravel()
        return finalize(
            rows,
            fingerprints,
            analysis,
            levels[dense_ranks(_counters(fingerprints, num_shards))[0]],
        )

    with passing_steps(documents.sparkSession) as temp_writer:
        rows = documents.select(doc_id(), *document_key(), text_bytes())
        text_blocks, num_shards = blocks.make_blocks(
            rows,
            lambda batch: [serialize_batch(batch)],
            ["rows"],
            temp_writer,
            block_bytes,
        )
        responses = blocks.query_shards(
            text_blocks, count_fingerprints, num_shards, _compute_frequency_levels
        )
        return writer.keep(
            blocks.map_with_responses(text_blocks, responses, finalize_block, schema)
        )


def _counters(fingerprints: np.ndarray, num_shards: int) -> np.ndarray:
    return (mix64(fingerprints) % np.uint64(num_shards << _COUNTER_BITS)).view(np.int64)


def _compute_frequency_levels(_: int, items: Columns) -> Columns:
    counter_keys, counts = items
    ranks, first_indices = dense_ranks(counter_keys)
    return [
        np.ceil(np.log2(sum_by_group(ranks, counts, len(first_indices)))).astype(
            np.uint8
        )[ranks]
    ]
