"""Corpus-wide counts and lookups without shuffling one row per word.

One row per word, shingle or n-gram would shuffle ten times the corpus size. Instead, documents are stored in *blocks*
of a few megabytes, and a corpus-wide table is hash-partitioned into *shards*. Each block pre-aggregates its items and
sends one packed *message* per shard. Spark groups the messages by shard, then the responses by block. An item appears
at most once per block regardless of its frequency, and a task holds one block or one shard in memory.

With a very large number of shards, messages would become tiny. Blocks then send one message per shard range, and a
*relay* in each range repacks the messages from many blocks. Responses follow the same route in reverse.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, monotonically_increasing_id

from gantryflow.llm.arrays import (
    is_run_start,
    lengths_to_offsets,
    mix64,
    stable_argsort,
)
from gantryflow.llm.packing import Columns, pack, unpack_all
from gantryflow.llm.tasks import Batches, StepWriter, map_batches, map_texts

# A task needs about 40 times the block size in memory.
BLOCK_BYTES = 10 * 2**20

# Maximum number of messages sent per block or relay. At this fan-out, one relay level handles 160 TB of text.
FAN_OUT = 4096

BlockRow = dict[str, bytes]
# Returns a block's items as columns. The first column holds each item's shard id.
ItemExtractor = Callable[[BlockRow], Columns]

_MESSAGE_DDL = "sender long, receiver long, items long, parcel binary"
_MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "sender": pa.int64(),
        "receiver": pa.int64(),
        "items": pa.int64(),
        "parcel": pa.binary(),
    }
)


def make_blocks(
    df: DataFrame,
    build_block: Callable[[pa.RecordBatch], list[bytes]],
    columns: list[str],
    writer: StepWriter,
    block_bytes: int,
) -> tuple[DataFrame, int]:
    """Materialize blocks (a ``block`` id plus ``columns`` from ``build_block``) and return them with a shard count."""

    def to_block_row(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            [[batch.nbytes], *([value] for value in build_block(batch))],
            ["size", *columns],
        )

    schema = ", ".join(["size long", *(f"{name} binary" for name in columns)])
    blocks_with_ids = map_texts(df, to_block_row, schema, block_bytes).withColumn(
        "block", monotonically_increasing_id()
    )
    blocks = writer.keep_blocks(blocks_with_ids)
    num_blocks, total_bytes = blocks.agg(count("*"), F.sum("size")).first()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return blocks.drop("size"), max(
        1, min(num_blocks, num_cores), math.ceil((total_bytes or 0) / block_bytes)
    )


def deliver(
    blocks: DataFrame,
    extract_items: ItemExtractor,
    num_shards: int,
    handler: Callable[[int, Columns], pa.Table],
    schema: str,
) -> DataFrame:
    """Shuffle items to their shards and apply ``handler(shard_id, items)`` to each non-empty shard."""

    def process_shard(messages: pa.Table) -> pa.Table:
        return handler(
            messages["receiver"][0].as_py(), _unpack_messages(messages, "sender")[1:]
        )

    return (
        _route_messages(blocks, extract_items, num_shards)[-1]
        .groupBy("receiver")
        .applyInArrow(process_shard, schema)
    )


def query_shards(
    blocks: DataFrame,
    extract_items: ItemExtractor,
    num_shards: int,
    handler: Callable[[int, Columns], Columns],
) -> DataFrame:
    """Return responses for :func:`map_with_responses`. ``handler(shard_id, items)`` returns one per item, in order."""

    def process_shard(messages: pa.Table) -> pa.Table:
        return _build_responses(
            messages,
            handler(
                messages["receiver"][0].as_py(),
                _unpack_messages(messages, "sender")[1:],
            ),
        )

    def relay_responses(messages: pa.Table, responses: pa.Table) -> pa.Table:
        return _build_responses(
            messages,
            restore_item_order(
                _unpack_messages(messages, "sender")[0],
                _unpack_messages(responses, "receiver"),
            ),
        )

    *relay_hops, shard_messages = _route_messages(blocks, extract_items, num_shards)
    responses = shard_messages.groupBy("receiver").applyInArrow(
        process_shard, _MESSAGE_DDL
    )
    for messages in reversed(relay_hops):
        responses = (
            messages.groupBy("receiver")
            .cogroup(responses.groupBy("sender"))
            .applyInArrow(relay_responses, _MESSAGE_DDL)
        )
    return responses


def map_with_responses(
    blocks: DataFrame,
    responses: DataFrame,
    finalize: Callable[[BlockRow, Columns], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``finalize`` to each block and its responses, ordered by shard. Blocks with no items get no responses."""

    def process_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        return finalize(
            block.to_pylist()[0], _unpack_messages(block_responses, "receiver")
        )

    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("sender"))
        .applyInArrow(process_block, schema)
    )


def restore_item_order(item_shards: np.ndarray, responses: Columns) -> Columns:
    """Reorder responses from shard order to the original item order."""
    positions = np.empty(len(item_shards), np.int64)
    positions[stable_argsort(item_shards)] = np.arange(len(positions))
    return [column.take(positions) for column in responses]


def _route_messages(
    blocks: DataFrame, extract_items: ItemExtractor, num_shards: int
) -> list[DataFrame]:
    """Return one DataFrame of messages per hop. The last hop is addressed to the shards."""
    num_hops = max(1, math.ceil(math.log(num_shards, FAN_OUT)))
    widths = [
        math.ceil(num_shards ** (1 / num_hops)) ** hop
        for hop in reversed(range(num_hops))
    ]

    def emit_block_messages(batches: Batches) -> Batches:
        for batch in batches:
            for row_idx in range(len(batch)):
                (block,) = batch[row_idx : row_idx + 1].to_pylist()
                yield from _build_messages(
                    block["block"],
                    extract_items(block),
                    range(0, num_shards, widths[0]),
                ).to_batches()

    def make_relay(width: int, next_width: int) -> Callable[[pa.Table], pa.Table]:
        def forward_messages(messages: pa.Table) -> pa.Table:
            relay_id = messages["receiver"][0].as_py()
            return _build_messages(
                relay_id,
                _unpack_messages(messages, "sender"),
                range(relay_id - relay_id % width, num_shards, next_width),
            )

        return forward_messages

    hops = [map_batches(blocks, emit_block_messages, _MESSAGE_DDL)]
    for width_pair in zip(widths, widths[1:]):
        hops.append(
            hops[-1]
            .groupBy("receiver")
            .applyInArrow(make_relay(*width_pair), _MESSAGE_DDL)
        )
    return hops


def _build_messages(sender: int, items: Columns, shard_ranges: range) -> pa.Table:
    """Build one message per range, using one of its shards as relay. Item shard ids are relative to ``shard_ranges.start``."""
    order = stable_argsort(items[0])
    range_idx, local_shard_ids = np.divmod(items[0][order], shard_ranges.step)
    starts = np.flatnonzero(is_run_start(range_idx)).tolist()
    sender_hash = int(mix64(np.array([sender]))[0])
    rows = []
    for start, stop in zip(starts, [*starts[1:], len(order)]):
        first_shard = shard_ranges[range_idx[start]]
        payload = pack(
            local_shard_ids[start:stop],
            *(column.take(order[start:stop]) for column in items[1:]),
        )
        receiver = first_shard + sender_hash % min(
            shard_ranges.step, shard_ranges.stop - first_shard
        )
        rows.append(
            {
                "sender": sender,
                "receiver": receiver,
                "items": stop - start,
                "parcel": payload,
            }
        )
    return pa.Table.from_pylist(rows, _MESSAGE_ARROW_SCHEMA)


def _unpack_messages(messages: pa.Table, order: str) -> Columns:
    return unpack_all(messages.sort_by(order)["parcel"].to_pylist())


def _build_responses(messages: pa.Table, responses: Columns) -> pa.Table:
    """Replace each message's payload with the responses to its items."""
    headers = messages.drop_columns("parcel").sort_by("sender")
    offsets = lengths_to_offsets(headers["items"].to_numpy()).tolist()
    payloads = [
        pack(*(column[start:stop] for column in responses))
        for start, stop in zip(offsets, offsets[1:])
    ]
    return headers.append_column("parcel", pa.array(payloads, pa.binary()))
