"""Tests for the grouped prefix join against a brute-force all-pairs comparison."""

import itertools
import random
from fractions import Fraction

import pytest

from gantryflow.llm import queries
from gantryflow.llm.dedup.jaccard_join import (
    drop_near_duplicates,
    cluster_by_jaccard,
    find_jaccard_pairs,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, apply_random_edits, generate_text, stored


def shingles(text, shingle_size):
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[start : start + shingle_size])
        for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    )


def find_similar_pairs(shingle_sets, threshold):
    for (a, left), (b, right) in itertools.combinations(enumerate(shingle_sets), 2):
        if left and min(len(left), len(right)) >= (threshold - 1e-9) * max(
            len(left), len(right)
        ):
            overlap = len(left & right)
            if overlap and Fraction(
                overlap, len(left) + len(right) - overlap
            ) >= Fraction(str(threshold)):
                yield a, b


def brute_force_clusters(rows, shingle_size, threshold):
    shingle_sets = [shingles(text, shingle_size) for _, text in rows]
    clusters = [{index} for index in range(len(rows))]
    for a, b in find_similar_pairs(shingle_sets, threshold):
        if clusters[a] is not clusters[b]:
            clusters[a] |= clusters[b]
            for index in clusters[a]:
                clusters[index] = clusters[a]
    component_ids = [
        min(
            (rows[index][0] for index in members if rows[index][0] is not None),
            default=None,
        )
        for members in clusters
    ]
    return [
        (doc_id, len(shingle_set), component_id)
        for (doc_id, _), shingle_set, component_id in zip(
            rows, shingle_sets, component_ids
        )
    ]


def make_near_duplicate_rows():
    """Build near-duplicate groups around the threshold, a long chain of edits, and short texts with a tiny vocabulary."""
    rng = random.Random(1)
    texts = [
        apply_random_edits(generate_text(group, 40 + 30 * group), seed, seed % 5)
        for group in range(4)
        for seed in range(60)
    ]
    texts += itertools.accumulate(
        range(60),
        lambda text, seed: apply_random_edits(text, seed, 1),
        initial=generate_text(9, 120),
    )
    texts += [" ".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(200)]
    rng.shuffle(texts)
    return list(enumerate(texts))


EDGE_CASE_ROWS = [
    (1000, None),
    (1001, None),
    (1002, ""),
    (1003, " \t\n\x0b\x0c\r"),
    (1004, "Two Words"),
    (1005, " two\x0bWORDS\n"),
    (1006, "two\u00a0words"),
    (1007, "Ärger"),
    (1008, "ärger"),
    (1009, generate_text(20, 30)),
    (1009, generate_text(20, 30)),
    (1009, generate_text(21, 30)),
    (None, generate_text(21, 30)),
    (None, generate_text(22, 30)),
    (-5, generate_text(23, 60_000)),
    (1010, apply_random_edits(generate_text(23, 60_000), 1, 300)),
    (1011, generate_text(23, 30_000) + " " + generate_text(24, 30_000)),
]


@pytest.mark.parametrize("words, threshold", [(3, 0.9), (5, 0.8)])
def test_clusters_match_brute_force(spark, words, threshold):
    rows = make_near_duplicate_rows() + EDGE_CASE_ROWS
    clusters_df = cluster_by_jaccard(
        documents(spark, rows, "size", "class", "text_hash"), words, threshold, 50_000
    )
    actual = clusters_df.select("doc_id", "n_shingles", "component_id").collect()
    assert_same_rows(actual, brute_force_clusters(rows, words, threshold))


def test_finds_each_pair_once_including_at_threshold(spark):
    letters = "a b c d e f g h i j k"
    rows = make_near_duplicate_rows() + [
        (2000, letters),
        (2001, letters[:-4]),
        (2002, letters[:-6]),
    ]
    pairs_df, members_df = find_jaccard_pairs(
        documents(spark, rows), words=2, threshold=0.8
    )
    sets_by_id = {
        row.set_id: shingles(dict(rows)[row.doc_id], 2) for row in members_df.collect()
    }
    actual = [
        frozenset([sets_by_id[pair.left_set], sets_by_id[pair.right_set]])
        for pair in pairs_df.collect()
    ]
    distinct_sets = list({shingles(text, 2) for _, text in rows})
    assert set(actual) == {
        frozenset([distinct_sets[a], distinct_sets[b]])
        for a, b in find_similar_pairs(distinct_sets, 0.8)
    }
    assert len(actual) == len(set(actual))
    assert frozenset([shingles(letters, 2), shingles(letters[:-4], 2)]) in actual


def test_keeps_first_document_per_cluster_and_preserves_columns(spark):
    text = generate_text(1, 300)
    rows = [
        (7, text),
        (3, apply_random_edits(text, 1, 2)),
        (3, apply_random_edits(text, 1, 2)),
        (None, text),
        (5, None),
        (6, ""),
        (8, "other"),
    ]
    df = documents(spark, rows, "row", "doc_order", "_rank")
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [3, 5, 6, 8]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_jaccard(documents(spark, [])).collect() == []


def test_clusters_match_brute_force_on_sample_data(spark, sample_dir):
    expected = brute_force_clusters(
        stored(sample_dir, "documents", "doc_id", "text"), 3, 0.9
    )
    assert_same_rows(queries.near_copy_classes(spark, sample_dir).collect(), expected)
