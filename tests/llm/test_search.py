"""Tests for exact and approximate vector search against a brute-force baseline."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from gantryflow.llm import queries
from gantryflow.llm.search.no_random_access import SortedLists, exact_top_k
from gantryflow.llm.search.projections import (
    KdTree,
    ProjectedIndex,
    approximate_neighbours,
    chi_square_quantile,
)
from gantryflow.llm.search.tiles import VectorBlock
from tests.compare import assert_same_rows, assert_same_table
from tests.llm.corpora import run_corpus_reference_sql, stored

SCHEMA = "vec_id long, embedding array<double>"

EDGE_CASE_ROWS = [
    *((vec_id, [math.sin(vec_id), math.cos(3 * vec_id), -0.5]) for vec_id in range(30)),
    *((vec_id, [0.5, 0.5, 0.5]) for vec_id in range(30, 45)),
    (31, [0.5, 0.5, 0.5]),
    (-50, [1.0]),
    (50, None),
    (51, [1.0, None, 1.0]),
    (52, [1.0, math.nan, 1.0]),
    (53, [-math.inf, 1.0, 1.0]),
    (54, [0.0, -0.0, 0.0]),
    (55, []),
    (None, [9.0, 9.0, 9.0]),
]


def filter_valid_vectors(rows):
    non_null_rows = [
        (key, vector)
        for key, vector in rows
        if key is not None and vector is not None and None not in vector
    ]
    return [
        (key, tuple(vector))
        for key, vector in non_null_rows
        if all(map(math.isfinite, vector))
    ]


def brute_force_top_k(query_rows, candidate_rows, k, limit=math.inf):
    for query_id, query in set(query_rows):
        products = (
            (sum(a * b for a, b in zip(query, vector)), key)
            for key, vector in candidate_rows
            if key != query_id
        )
        ranked = sorted(
            (-max(-limit, min(limit - 1, product)), key) for product, key in products
        )
        yield from (
            (query_id, rank, key, -score)
            for rank, (score, key) in enumerate(ranked[:k], 1)
        )


def quantize_vectors(rows):
    return [
        (key, tuple(math.floor(256 * x) for x in vector))
        for key, vector in filter_valid_vectors(rows)
    ]


@pytest.mark.parametrize("k", [4, 100])
def test_exact_search_handles_edge_cases_across_tiles(spark, k):
    df = spark.createDataFrame(EDGE_CASE_ROWS, SCHEMA).withColumns(
        dict.fromkeys(["score", "tile", "count"], lit("x"))
    )
    result_df = exact_top_k(df, df, k, block_rows=9, query_block_rows=20)
    assert_same_rows(
        result_df.collect(),
        brute_force_top_k(
            quantize_vectors(EDGE_CASE_ROWS), quantize_vectors(EDGE_CASE_ROWS), k
        ),
    )


def test_exact_search_is_exact_beyond_double_precision(spark):
    rows = [
        (0, [2.0**22, 1 / 256]),
        (1, [2.0**22, 1 / 256]),
        (2, [2.0**22, 2 / 256]),
        (3, [-1e15, 0.0]),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    assert_same_rows(
        exact_top_k(df, df, 2).collect(),
        brute_force_top_k(quantize_vectors(rows), quantize_vectors(rows), 2, 2**63),
    )


def test_sorted_lists_stop_early_when_remaining_candidates_cannot_reach_top_k():
    values = np.random.default_rng(1).integers(0, 10, (2000, 4)).astype(float)
    values[[5, 900, 1500]] = [100, 100, -100, 100]
    query = VectorBlock(np.array([-1]), np.array([[1.0, 2.0, -1.0, 0.0]]))
    matches, depths = SortedLists(VectorBlock(np.arange(2000), values)).top_k(query, 3)
    assert sorted(matches.candidates) == [5, 900, 1500]
    assert list(matches.scores) == [400] * 3
    assert depths[0] <= 125


@pytest.mark.parametrize("seed", range(10))
def test_sorted_lists_break_ties_by_id_at_every_depth(seed):
    values = (
        np.random.default_rng(seed).integers(-3, 4, (200, 1 + seed % 3)).astype(float)
    )
    block = VectorBlock(np.arange(200), values)
    matches, _ = SortedLists(block).top_k(block, 5)
    rows = list(enumerate(map(tuple, values)))
    assert set(zip(*matches)) == {
        (query_id, key, score)
        for query_id, _, key, score in brute_force_top_k(rows, rows, 5)
    }


def test_top_inner_products_match_reference_sql(spark, sample_dir):
    expected = run_corpus_reference_sql(sample_dir, "top_inner_products", "embeddings")
    assert_same_table(queries.top_inner_products(spark, sample_dir), expected)


@pytest.mark.parametrize("k", [4, 100])
def test_approximate_search_handles_edge_cases_across_tiles(spark, k):
    df = spark.createDataFrame(EDGE_CASE_ROWS, SCHEMA).withColumn("rank", lit("x"))
    rows = [
        (key, vector)
        for key, vector in filter_valid_vectors(EDGE_CASE_ROWS)
        if any(vector)
    ]
    result_df = approximate_neighbours(df, df, k, block_rows=9, query_block_rows=20)
    assert_same_rows(result_df.collect(), brute_force_top_k(rows, rows, k))


def test_nearest_neighbours_meet_recall_target(spark, sample_dir):
    rows = filter_valid_vectors(stored(sample_dir, "embeddings", "vec_id", "embedding"))
    expected = {
        (query_id, key): score
        for query_id, _, key, score in brute_force_top_k(
            [r for r in rows if r[0] % 20 == 0], rows, 20
        )
    }
    actual = queries.nearest_neighbours(spark, sample_dir).collect()
    hits = [row for row in actual if (row.query_id, row.vec_id) in expected]
    assert len(actual) == len(expected)
    assert len(hits) >= 0.9 * len(expected)
    assert [row.score for row in hits] == pytest.approx(
        [expected[row.query_id, row.vec_id] for row in hits], abs=1e-14
    )


@pytest.mark.parametrize("spread, most_verified", [(0.15, 0.1), (10.0, 0.8)])
def test_early_termination_prunes_candidates_and_preserves_recall(
    spread, most_verified
):
    rng = np.random.default_rng(2)
    values = rng.standard_normal((40, 48))[
        rng.integers(0, 40, 8000)
    ] + spread * rng.standard_normal((8000, 48))
    values *= rng.uniform(0.9, 1, (8000, 1)) / np.linalg.norm(
        values, axis=1, keepdims=True
    )
    index = ProjectedIndex(VectorBlock(np.arange(8000), values), projections=16, seed=0)
    matches, verified_counts = index.nearest(
        VectorBlock(np.full(100, -1), values[:100]), 20, chi_square_quantile(0.92, 16)
    )
    ground_truth = np.argsort(-values[:100] @ values.T, axis=1)[:, :20]
    assert (
        np.mean(
            [
                candidate in ground_truth[query]
                for query, candidate in zip(matches.queries, matches.candidates)
            ]
        )
        >= 0.92
    )
    assert verified_counts.mean() < most_verified * 8000


def test_kd_tree_yields_all_points_in_distance_order():
    points = np.random.default_rng(3).standard_normal((3000, 3))
    indices = np.concatenate(
        [batch for _, batch in KdTree(points).neighbours(points[7])]
    )
    assert list(indices) == list(np.argsort(np.square(points - points[7]).sum(axis=1)))


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(0.9, 16) == pytest.approx(23.542, abs=1e-3)


@pytest.mark.parametrize("search", [exact_top_k, approximate_neighbours])
def test_search_returns_no_rows_for_empty_or_single_row_input(spark, search):
    empty_df = spark.createDataFrame([], SCHEMA)
    single_row_df = spark.createDataFrame([(0, [1.0])], SCHEMA)
    assert (
        search(empty_df, empty_df, 3).collect()
        == search(single_row_df, single_row_df, 3).collect()
        == []
    )
