"""Incremental token counts that are updated after edits without re-encoding whole documents.

Each document has a segment tree over its pre-tokens, held in a column that can be stored with it. The leaves affected
by an edit are found in logarithmic time. Only their text is re-encoded, and only their ancestors' sums are updated.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8

from gantryflow.llm.arrays import get_binary_buffers, list_array, lengths_to_offsets
from gantryflow.llm.corpus import doc_id, text_or_empty
from gantryflow.llm.tasks import map_texts
from gantryflow.llm.tokens.pretokens import chunk_offsets
from gantryflow.llm.tokens.segment_tree import SegmentTree
from gantryflow.llm.tokens.tokenizer import Tokenizer, read_definition, tokenizer_of

EDITS_TYPE = "array<struct<start: long, stop: long, text: string>>"

_TOKEN_COUNTS_SCHEMA = "doc_id long, text string, n_tokens long, tree array<int>"


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``text``, ``n_tokens`` and the ``tree`` required by :func:`apply_edits` for each row.

    A null text becomes an empty string with no tokens. Texts are never truncated. Every row is counted, including rows
    with a null or duplicate id. Other columns are ignored. Empty input returns an empty result.
    """
    definition = read_definition(documents.sparkSession, tokenizer_path)

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        prefix_sums = _compute_prefix_sums(tokenizer_of(definition), batch["text"])
        return _with_trees(
            batch, [SegmentTree.over(doc_sums) for doc_sums in prefix_sums]
        )

    return map_texts(
        documents.select(doc_id(), make_valid_utf8(text_or_empty()).alias("text")),
        count_batch,
        _TOKEN_COUNTS_SCHEMA,
    )


def apply_edits(counts_df: DataFrame, edits: Column, tokenizer_path: str) -> DataFrame:
    """Apply ``edits`` to the output of :func:`count_tokens`, adding ``n_tokens_before`` and ``n_chars_encoded``.

    ``edits`` has the type ``EDITS_TYPE``. Each edit replaces the zero-based character range ``[start, stop)`` with
    ``text``. All offsets refer to the original text. The result can be edited again with the same tokenizer.

    Edits are applied in ``start`` order, with ties in list order. Each range is clipped to the text bounds and to
    exclude overlap with earlier edits. A null list or start is a no-op, a null stop deletes nothing, and a null text
    inserts nothing.
    """
    definition = read_definition(counts_df.sparkSession, tokenizer_path)

    def edit_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch["text"].to_pylist()
        trees = [
            SegmentTree(np.array(sums.values).reshape(2, -1)) for sums in batch["tree"]
        ]
        tokens_before = [tree.tokens for tree in trees]
        affected_regions = [
            _find_affected_regions(*row)
            for row in zip(texts, trees, batch["edits"].to_pylist())
        ]

        new_texts = pa.array(
            [region.text for regions in affected_regions for region in regions],
            pa.string(),
        )
        prefix_sums = iter(_compute_prefix_sums(tokenizer_of(definition), new_texts))
        for tree, regions in zip(trees, affected_regions):
            for region, region_sums in reversed(list(zip(regions, prefix_sums))):
                tree.replace(region.first_leaf, region.last_leaf, region_sums)

        edited_texts = pa.array(
            map(_splice_regions, texts, affected_regions), pa.string()
        )
        chars_encoded = [
            sum(len(region.text) for region in regions) for regions in affected_regions
        ]
        result = _with_trees(
            batch.select(["doc_id"]).append_column("text", edited_texts), trees
        )
        return result.append_column("n_tokens_before", tokens_before).append_column(
            "n_chars_encoded", chars_encoded
        )

    input_df = counts_df.select(
        "doc_id", "text", "tree", edits.cast(EDITS_TYPE).alias("edits")
    )
    return map_texts(
        input_df,
        edit_batch,
        f"{_TOKEN_COUNTS_SCHEMA}, n_tokens_before long, n_chars_encoded long",
    )


@dataclass
class _Region:
    """A contiguous range of leaves, with its original character range and its replacement text."""

    first_leaf: int
    last_leaf: int
    start: int
    stop: int
    text: str = ""


def _find_affected_regions(
    text: str, tree: SegmentTree, edits: list[dict | None] | None
) -> list[_Region]:
    """Return the leaf regions covering each edit plus one character on each side, which affect pre-token boundaries."""
    regions, cursor = [], 0
    for edit in sorted(
        (edit for edit in edits or () if edit and edit["start"] is not None),
        key=lambda e: e["start"],
    ):
        start = min(max(edit["start"], cursor), len(text))
        stop = min(max(edit["stop"] or 0, start), len(text))
        (first_leaf, region_start, _), (last_leaf, _, region_stop) = tree.leaf_at(
            start - 1
        ), tree.leaf_at(stop)
        if not regions or first_leaf > regions[-1].last_leaf:
            if regions:
                regions[-1].text += text[cursor : regions[-1].stop]
            regions.append(_Region(first_leaf, last_leaf, region_start, region_stop))
            cursor = region_start
        regions[-1].text += text[cursor:start] + (edit["text"] or "")
        regions[-1].last_leaf, regions[-1].stop, cursor = last_leaf, region_stop, stop
    if regions:
        regions[-1].text += text[cursor : regions[-1].stop]
    return regions


def _splice_regions(text: str, regions: list[_Region]) -> str:
    stops = [0, *(region.stop for region in regions)]
    return (
        "".join(
            text[stop : region.start] + region.text
            for stop, region in zip(stops, regions)
        )
        + text[stops[-1] :]
    )


def _compute_prefix_sums(tokenizer: Tokenizer, texts: pa.Array) -> list[np.ndarray]:
    """Return each text's cumulative character and token counts at its chunk boundaries, for :class:`SegmentTree`."""
    data, text_offsets = get_binary_buffers(texts)
    byte_offsets = chunk_offsets(data, text_offsets)
    continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)
    char_offsets = byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
    prefix_sums = np.stack(
        [char_offsets, tokenizer.encode_chunks(data, byte_offsets).offsets.to_numpy()]
    )
    text_boundaries = np.searchsorted(byte_offsets, text_offsets).tolist()
    return [
        prefix_sums[:, start : stop + 1]
        for start, stop in zip(text_boundaries, text_boundaries[1:])
    ]


def _with_trees(batch: pa.RecordBatch, trees: list[SegmentTree]) -> pa.RecordBatch:
    sums = [tree.sums.ravel() for tree in trees]
    tree_column = list_array(
        np.concatenate(sums), lengths_to_offsets([len(tree_sums) for tree_sums in sums])
    )
    return batch.append_column(
        "n_tokens", [tree.tokens for tree in trees]
    ).append_column("tree", tree_column)
