"""Tiled vector search: pairs every query block with every candidate block and merges the per-tile results.

Neither side is broadcast or collected. A task holds one block of each, regardless of table size.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    explode,
    forall,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gantryflow.llm.tasks import kept, ship_library
from gantryflow.operators.ordering import top_per_key

QUERY_BLOCK_ROWS = 16_384

_MAX_PARTITIONS = 100_000


class TileMatches(NamedTuple):
    """Matches within one tile: query row indices, candidate row indices and scores."""

    queries: np.ndarray
    candidates: np.ndarray
    scores: np.ndarray


class VectorBlock(NamedTuple):
    """A block of vectors sorted by id."""

    ids: np.ndarray
    values: np.ndarray


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` (cast to doubles) for rows with a non-null id and only finite components."""
    typed_df = df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    return typed_df.where(col("vec_id").isNotNull() & is_finite)


def search_in_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    search: Callable[[VectorBlock, VectorBlock], TileMatches],
    score_type: str,
    block_rows: int,
    query_block_rows: int,
) -> DataFrame:
    """Run ``search`` per tile and return ``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's top ``k``."""
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_library(queries.sparkSession)
    queries = kept(queries.distinct())
    candidates = kept(candidates.groupBy("vec_id", "embedding").count())
    query_blocks = max(1, math.ceil(queries.count() / query_block_rows))
    candidate_blocks = max(1, math.ceil(candidates.count() / block_rows))
    # Split the queries further if there are too few tiles to keep all cores busy.
    query_blocks = max(
        query_blocks,
        math.ceil(
            queries.sparkSession.sparkContext.defaultParallelism / candidate_blocks
        ),
    )

    vec_hash = xxhash64("vec_id", "embedding")
    row = pmod(vec_hash, lit(query_blocks)) * candidate_blocks
    column = pmod(vec_hash, lit(candidate_blocks))
    num_tiles = query_blocks * candidate_blocks
    tiled_queries = queries.select(
        "*",
        vec_hash.alias("query"),
        explode(sequence(row, row + (candidate_blocks - 1))).alias("tile"),
    )
    tiled_candidates = candidates.select(
        "*",
        explode(sequence(column, lit(num_tiles - 1), lit(candidate_blocks))).alias(
            "tile"
        ),
    )
    schema = StructType.fromDDL(
        f"query long, query_id long, vec_id long, count long, score {score_type}"
    )
    arrow_schema = to_arrow_schema(schema)

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        if not len(query_table) or not len(candidate_table):
            return arrow_schema.empty_table()
        query_table, candidate_table = query_table.sort_by(
            "vec_id"
        ), candidate_table.sort_by("vec_id")
        dim = max(
            1,
            *(
                pc.max(pc.list_value_length(t["embedding"])).as_py()
                for t in (query_table, candidate_table)
            ),
        )
        tile_matches = search(
            _to_vector_block(query_table, dim), _to_vector_block(candidate_table, dim)
        )
        left = query_table.select(["query", "vec_id"]).take(tile_matches.queries)
        right = candidate_table.select(["vec_id", "count"]).take(
            tile_matches.candidates
        )
        return pa.table(
            [*left.columns, *right.columns, tile_matches.scores], schema=arrow_schema
        )

    # Tiles are compute-heavy for their size, so assign them round-robin to partitions that Spark cannot coalesce.
    num_partitions = min(num_tiles, _MAX_PARTITIONS)
    partition_id = (col("tile") % num_partitions).cast("int")
    tiled_queries, tiled_candidates = (
        df.withColumn("turn", partition_id)
        .repartitionById(num_partitions, "turn")
        .groupBy("turn", "tile")
        for df in (tiled_queries, tiled_candidates)
    )
    matches = tiled_queries.cogroup(tiled_candidates).applyInArrow(search_tile, schema)
    exploded_df = matches.select("*", explode(sequence(lit(1), least("count", lit(k)))))
    top_k_df = top_per_key(
        exploded_df, ["query_id", "query"], [desc("score"), asc("vec_id")], k
    )
    return top_k_df.select("query_id", col("rank_no").alias("rank"), "vec_id", "score")


def top_k_per_query(matches: TileMatches, k: int) -> TileMatches:
    """Return the ``k`` highest-scoring matches for each query, breaking ties by the lower candidate index."""
    order = np.lexsort((-matches.candidates, matches.scores, -matches.queries))[::-1]
    queries = matches.queries[order]
    top_indices = order[np.arange(len(order)) - np.searchsorted(queries, queries) < k]
    return TileMatches(*(column[top_indices] for column in matches))


def _to_vector_block(table: pa.Table, dim: int) -> VectorBlock:
    embeddings = table["embedding"].combine_chunks()
    values = np.zeros((len(table), dim))
    values[np.arange(dim) < pc.list_value_length(embeddings).to_numpy()[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return VectorBlock(table["vec_id"].to_numpy(), values)
