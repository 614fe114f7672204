"""Community detection using a parallel Louvain method (Blondel et al., 2008) with refinement.

Each node moves to the neighbouring community with the highest modularity gain. Communities are then contracted into the
nodes of a coarser graph, and the process repeats. A final refinement lets the original nodes move again. Gains are
exact integers and sampling is hash-based, so the result is deterministic and independent of partitioning.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, struct, when, xxhash64

from gantryflow.operators.graphs.components import propagate_labels
from gantryflow.storage.workspace import stage_as_parquet

# Stop moving nodes once the combined modularity gain of all candidate moves falls below this threshold.
MIN_MODULARITY_GAIN = 0.004


def detect_communities(
    edges: DataFrame, min_gain: float = MIN_MODULARITY_GAIN
) -> DataFrame:
    """Return each ``node`` and its ``community``, given undirected edges with an integer ``weight``."""
    symmetric_edges = edges.select("source", "target", "weight").union(
        edges.select("target", "source", "weight")
    )
    original_adjacency = adjacency = _sum_edge_weights(
        symmetric_edges.toDF("node", "other", "weight")
    )
    (total_weight,) = adjacency.agg(coalesce(F.sum("weight"), lit(0))).first()

    def init_communities(adjacency: DataFrame) -> DataFrame:
        return adjacency.groupBy("node").agg(
            F.sum("weight").alias("degree"), col("node").alias("community")
        )

    levels = []
    while (
        assignments := _move_nodes(
            adjacency, init_communities(adjacency), total_weight, min_gain
        )
    ) is not None:
        levels.append(assignments.select("node", col("community").alias("leader")))
        for endpoint in ("node", "other"):
            adjacency = (
                adjacency.join(levels[-1].toDF(endpoint, "leader"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("leader", endpoint)
            )
        adjacency = _sum_edge_weights(adjacency)

    labels = propagate_labels(
        init_communities(adjacency).drop("degree"), levels, "community"
    )
    refined = _move_nodes(
        original_adjacency,
        init_communities(original_adjacency).drop("community").join(labels, "node"),
        total_weight,
        min_gain,
    )
    return labels if refined is None else refined.drop("degree")


def _sum_edge_weights(adjacency: DataFrame) -> DataFrame:
    return stage_as_parquet(
        adjacency.groupBy("node", "other").agg(F.sum("weight").alias("weight"))
    )


def _move_nodes(
    adjacency: DataFrame, nodes: DataFrame, total_weight: int, min_gain: float
) -> DataFrame | None:
    """Return ``node``, ``degree`` and an improved ``community`` assignment, or None if no move raises modularity.

    Simultaneous moves can conflict, so only a sample of the nodes moves in each pass. A pass that does not raise
    modularity is retried with half the sample fraction. The best single move is always included.
    """
    scored_nodes, (quality, total_gain, best_node) = _evaluate_moves(
        adjacency, nodes, total_weight
    )
    if not total_gain:
        return None
    sample_fraction = 0.6
    for attempt in count():
        is_sampled = (
            pmod(xxhash64("node", lit(attempt)), lit(2**30)) < sample_fraction * 2**30
        )
        new_community = when(
            is_sampled | (col("node") == best_node), col("best")
        ).otherwise(col("community"))
        nodes = scored_nodes.select("node", "degree", new_community.alias("community"))
        trial_nodes, trial_metrics = _evaluate_moves(adjacency, nodes, total_weight)
        if trial_metrics[0] <= quality:
            sample_fraction /= 2
            continue
        scored_nodes, (quality, total_gain, best_node) = trial_nodes, trial_metrics
        if 2 * total_gain <= min_gain * total_weight**2:
            return scored_nodes.select("node", "degree", "community")


def _evaluate_moves(
    adjacency: DataFrame, nodes: DataFrame, total_weight: int
) -> tuple[DataFrame, tuple]:
    """Return each node's ``best`` community and a tuple of summary metrics.

    The metrics are a quality score that increases with modularity, the total gain, and the node with the highest gain.
    """

    def to_decimal(col_name: str) -> Column:
        return col(col_name).cast("decimal(18,0)")

    # A self-loop moves with its node, so its weight does not count towards any community.
    community_edges = adjacency.join(
        nodes.select(col("node").alias("other"), col("community").alias("option")),
        "other",
    )
    community_weights = community_edges.select(
        "node", "option", when(col("node") != col("other"), col("weight")).otherwise(0)
    )
    candidates = (
        nodes.select("node", col("community").alias("option"), lit(0).alias("pull"))
        .union(community_weights)
        .groupBy("node", "option")
        .agg(F.sum("pull").alias("pull"))
        .join(
            nodes.groupBy(col("community").alias("option")).agg(
                F.sum("degree").alias("size")
            ),
            "option",
        )
        .join(nodes, "node")
    )
    is_current = col("option") == col("community")
    candidates = candidates.withColumn(
        "others", col("size") - when(is_current, col("degree")).otherwise(0)
    )
    score = (
        to_decimal("pull") * lit(total_weight).cast("decimal(18,0)")
        - to_decimal("degree") * to_decimal("others")
    ).alias("worth")
    best = F.max(struct(score, is_current, "option"))
    current_score = F.max(when(is_current, score))
    scored_nodes = stage_as_parquet(
        candidates.groupBy("node", "degree", "community").agg(
            best["option"].alias("best"),
            current_score.alias("worth"),
            (best["worth"] - current_score).alias("gain"),
        )
    )
    return (
        scored_nodes,
        scored_nodes.agg(
            F.sum("worth"), F.sum("gain"), F.max(struct("gain", "node"))["node"]
        ).first(),
    )
