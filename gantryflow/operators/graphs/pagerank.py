"""Weighted PageRank, iterated to convergence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

from gantryflow.storage.workspace import stage_as_parquet

# Number of iterations that run as one query plan between convergence checks.
_STEPS_PER_PASS = 8


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Return each ``node`` and its PageRank ``score``, given directed edges with a ``weight``. The scores sum to 1.

    A random walk starts at every node and continues with probability ``damping``. A node's score is its share
    of all visits. Walks that end, at a dangling node or by chance, would restart at a random node, which the
    final normalization accounts for. The L1 error is at most twice the ``tolerance``.
    ``edges`` is read several times.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("leaving"))
    edge_probs = edges.join(out_weights, "source").select(
        "source", "target", damping * col("weight") / col("leaving")
    )
    nodes = edges.select(explode(array("source", "target")).alias("node")).distinct()
    # Zero-probability self-loops keep every node in the result of each iteration.
    transitions = stage_as_parquet(
        edge_probs.union(nodes.select("node", "node", lit(0.0))).toDF(
            "node", "target", "chance"
        )
    )

    # The error shrinks by at least this factor per pass, so the last residual bounds the remaining error.
    contraction_factor = damping**_STEPS_PER_PASS
    visits = stage_as_parquet(nodes.withColumn("visits", lit(1 / (1 - damping))))
    while True:
        previous_visits = visits.withColumnRenamed("visits", "before")
        for _ in range(_STEPS_PER_PASS):
            incoming = transitions.join(visits, "node").groupBy(
                col("target").alias("node")
            )
            visits = incoming.agg(
                (1 + F.sum(col("visits") * col("chance"))).alias("visits")
            )
        visits = stage_as_parquet(visits)
        difference = F.abs(col("visits") - col("before"))
        residual, total_visits = (
            visits.join(previous_visits, "node")
            .agg(F.sum(difference), F.sum("visits"))
            .first()
        )
        if (
            total_visits is None
            or residual * contraction_factor
            <= tolerance * total_visits * (1 - contraction_factor)
        ):
            return visits.select(
                "node", (col("visits") / lit(total_visits)).alias("score")
            )
