"""Tests that source mixing meets its targets and that its usage, block and document outputs agree."""

from collections import Counter

import numpy as np
import pytest

from gantryflow.llm import queries
from gantryflow.llm.mixing.mixture import mix_sources, cyclic_weights
from gantryflow.llm.mixing.schedule import Schedule, compute_capped_targets, permute
from tests.compare import assert_same_rows, assert_same_table
from tests.llm.corpora import documents, run_corpus_reference_sql


def make_numbered_text(doc_id, size):
    """Build a text in which each word encodes its document ID and position."""
    return "".join(
        f"{doc_id}:{position}" + " \n\t"[position % 3] for position in range(size)
    )


ROWS = [
    *(
        (
            doc_id,
            make_numbered_text(doc_id, doc_id % 40),
            "en",
            ["big", "big", "big", "Zed", "émile", None][doc_id % 6],
        )
        for doc_id in range(200)
    ),
    (200, make_numbered_text(200, 3000), None, "big"),
    (201, None, "en", "hollow"),
    (202, make_numbered_text(202, 3), "en", "tiny"),
    *[(203, make_numbered_text(203, 25), "en", "émile")] * 2,
    (None, make_numbered_text(None, 30), "en", None),
]


def build_small_mix(df, seed=0):
    return mix_sources(
        df, cyclic_weights(5, 2, 1), block_words=16, shard_blocks=50, seed=seed
    )


@pytest.fixture(scope="module")
def mixture(spark):
    return build_small_mix(documents(spark, ROWS, "size", "row", "block"))


def test_redistributes_excess_until_no_source_exceeds_cap():
    assert compute_capped_targets([10, 100, 1000, 0], [5, 2, 1, 5], 1.5, 2) == [
        20,
        200,
        1445,
        0,
    ]
    assert compute_capped_targets([100, 100, 100], [3, 1, 0], 0.5, 2) == [
        112.5,
        37.5,
        0,
    ]
    assert compute_capped_targets([10, 20], [1, 1], 5, 2) == [20, 40]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permute_returns_key_dependent_permutation(size):
    first, second = (
        permute(np.arange(size), np.full(size, size), np.full(size, key, np.uint64))
        for key in (1, 10**18)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 16 or list(first) != list(second)


def test_shard_counts_vary_and_sum_to_quotas():
    quotas = np.array([70_000, 29_990, 7, 0])
    schedule = Schedule(
        np.array([400_000, 999_999, 30, 0]),
        quotas,
        block_words=8,
        shard_blocks=1000,
        seed=3,
    )
    offsets, counts = map(
        np.array, zip(*map(schedule.source_counts, range(schedule.shards)))
    )
    assert list(counts.sum(axis=1)) == [1000] * 99 + [997]
    assert list(counts.sum(axis=0)) == list(quotas)
    assert (offsets == np.cumsum(counts, axis=0) - counts).all()
    assert 10 < counts[:, 0].std() < 30


def test_source_usage_is_within_half_a_block_of_target(mixture):
    usage = mixture.usage().collect()
    assert_same_rows(
        [(row.doc_id, row.size) for row in usage],
        [(row[0], len((row[1] or "").split())) for row in ROWS],
    )
    assert all(0 <= row.taken <= 2 * row.size for row in usage)
    for source_size, target in {(row.source_size, row.target) for row in usage}:
        assert (
            abs(
                sum(row.taken for row in usage if row.source_size == source_size)
                - target
            )
            <= 8
        )


def test_blocks_and_documents_match_usage_word_counts(mixture):
    blocks = mixture.blocks().collect()
    mixed_df = mixture.documents()
    word_counts = Counter(word for block in blocks for word in block.words)
    sampled_counts = Counter()
    for row in mixture.usage().collect():
        sampled_counts[str(row.doc_id)] += row.taken
    assert (
        Counter(word.split(":")[0] for word in word_counts.elements()) == sampled_counts
    )
    assert sorted(block.shard * 50 + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert (
        max(
            Counter(block.source for block in blocks if len(block.words) != 16).values()
        )
        <= 2
    )

    rows = mixed_df.collect()
    assert mixed_df.columns == mixture.input.columns
    assert Counter(word for row in rows for word in row.text.split()) == word_counts
    assert all(row.n_chars == len(row.text) and row.size == "extra" for row in rows)


def test_mix_depends_on_seed_but_not_row_order(spark, mixture):
    def collect_usage(seed):
        df = documents(spark, ROWS[::-1], "size", "row", "block").repartition(7)
        return Counter(build_small_mix(df, seed).usage().collect())

    assert collect_usage(0) == Counter(mixture.usage().collect()) != collect_usage(1)


def test_empty_input_returns_empty_mix(spark):
    empty_mix = mix_sources(documents(spark, []), cyclic_weights(1))
    assert (
        empty_mix.usage().collect()
        == empty_mix.blocks().collect()
        == empty_mix.documents().collect()
        == []
    )


def test_targets_match_reference_sql_on_sample_data(spark, sample_dir):
    assert_same_table(
        queries.source_mix(spark, sample_dir).drop("taken"),
        run_corpus_reference_sql(sample_dir, "mixing_targets"),
    )
