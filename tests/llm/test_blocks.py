"""Tests for column packing and for routing items between blocks and shards."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gantryflow.llm import blocks
from gantryflow.llm.packing import pack, unpack
from gantryflow.llm.tasks import rebatch_by_text_size


def test_pack_unpack_round_trip():
    numeric_columns = [
        np.array([0, 2**63 - 1, 300]),
        np.zeros(5, np.int32),
        np.empty(0, int),
        np.arange(9, dtype=np.uint8),
    ]
    columns = [
        *numeric_columns,
        pa.array([b"skipped", b"", b"\0\xff", b"word"])[1:],
        pa.array([], pa.binary()),
    ]
    assert [column.tolist() for column in unpack(pack(*columns))] == [
        column.tolist() for column in columns
    ]


def test_rebatch_splits_and_merges_by_text_size():
    batches = [
        pa.record_batch({"text": ["x" * size for size in sizes]})
        for sizes in ([400, 400], [400, 5000, 0], [0])
    ]
    assert [len(batch) for batch in rebatch_by_text_size(iter(batches), 1000)] == [
        3,
        1,
        2,
    ]


@pytest.mark.parametrize("fan_out", [100, 5, 3])
def test_routes_items_to_shards_and_returns_responses_for_any_fan_out(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(blocks, "FAN_OUT", fan_out)
    blocks_df = spark.range(12).toDF("block")
    num_shards = 23

    def make_items(block):
        values = np.random.default_rng(block["block"]).integers(
            0, 1000, 40 * block["block"]
        )
        return values % num_shards, values

    def count_items(shard, items):
        return pa.table({"shard": [shard], "items": [len(items[0])]})

    def check_responses(block, responses):
        item_shards, values = make_items(block)
        ordered_responses = np.ravel(blocks.restore_item_order(item_shards, responses))
        return pa.table(
            {"is_right": [list(ordered_responses) == list(100 * values + item_shards)]}
        )

    expected = Counter(
        shard
        for block in range(12)
        for shard in make_items({"block": block})[0].tolist()
    )
    assert (
        dict(
            blocks.deliver(
                blocks_df, make_items, num_shards, count_items, "shard long, items long"
            ).collect()
        )
        == expected
    )
    responses = blocks.query_shards(
        blocks_df, make_items, num_shards, lambda shard, items: [100 * items[0] + shard]
    )
    assert (
        blocks.map_with_responses(
            blocks_df, responses, check_responses, "is_right boolean"
        ).collect()
        == [(True,)] * 12
    )
