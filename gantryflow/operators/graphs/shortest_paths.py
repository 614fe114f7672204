"""Weighted shortest paths between all reachable pairs of nodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_append, col, inline, lit, struct, when

from gantryflow.storage.workspace import stage_as_parquet

# Number of iterations that run as one query plan between convergence checks.
_STEPS_PER_PASS = 4


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths for directed edges with a positive integer ``cost``.

    Returns ``source``, ``target``, ``cost``, ``links`` (the hop count) and ``path`` (the nodes after the source).
    Ties on cost are broken by fewest hops, then by the lexicographically smallest path. Iteration n extends the best
    n-hop paths by one edge, until no extension improves the result.
    """
    edges = stage_as_parquet(
        edges.select("source", "target", "cost").filter(col("source") != col("target"))
    )
    next_edges = edges.toDF("end", "beyond", "step")
    best_paths = _select_shortest_paths(
        edges.withColumns({"links": lit(1), "path": array("target")})
    )
    hops = 1
    while True:
        for hops in range(hops, hops + _STEPS_PER_PASS):
            best_paths = _select_shortest_paths(
                _extend_paths(best_paths, next_edges, hops)
            )
        best_paths = stage_as_parquet(best_paths)
        hops = hops + 1
        if best_paths.filter(col("links") == hops).isEmpty():
            return best_paths


def _extend_paths(paths: DataFrame, next_edges: DataFrame, hops: int) -> DataFrame:
    """Return the existing paths plus the one-edge extensions of those with exactly ``hops`` edges.

    ``paths`` is read only once, so the query plan does not double in size with each iteration.
    """
    current_path = struct("target", "cost", "links", "path")
    extended_path = struct(
        col("beyond").alias("target"),
        (col("cost") + col("step")).alias("cost"),
        lit(hops + 1).alias("links"),
        array_append("path", col("beyond")).alias("path"),
    )
    can_extend = (
        (col("target") == col("end"))
        & (col("links") == hops)
        & (col("beyond") != col("source"))
    )
    candidates = when(col("beyond").isNull(), array(current_path)).otherwise(
        array(current_path, extended_path)
    )
    return paths.join(next_edges, can_extend, "left").select(
        "source", inline(candidates)
    )


def _select_shortest_paths(paths: DataFrame) -> DataFrame:
    best_paths = paths.groupBy("source", "target").agg(
        F.min(struct("cost", "links", "path")).alias("best")
    )
    return best_paths.select("source", "target", "best.*")
