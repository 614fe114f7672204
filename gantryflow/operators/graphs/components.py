"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from gantryflow.session import pickle_module_by_value
from gantryflow.storage.workspace import materialize, stage_as_parquet

pickle_module_by_value(__name__)

# Maximum number of edges a task processes in one batch.
BATCH_EDGES = 10_000


def connected_components(edges: DataFrame, batch_size: int = BATCH_EDGES) -> DataFrame:
    """Return ``node`` and ``component`` for every endpoint of the undirected edges. A component's id is a node id.

    In each pass, tasks compute local components within their edge batches, and every node takes as its leader the
    node with the smallest hash that it was connected to in any batch. This shrinks even a long chain by a constant
    factor. Only the per-batch proposals are joined, and even a high-degree node appears in them just once per batch.
    """
    contractions = []
    while True:
        proposals = stage_as_parquet(
            _propose_leaders(
                edges.select("source", "target"), batch_size, seed=len(contractions)
            )
        )
        leaders = stage_as_parquet(
            proposals.groupBy("node").agg(
                F.min(struct("hash", "proposed"))["proposed"].alias("leader")
            )
        )
        edges = stage_as_parquet(_contract_edges(leaders, proposals))
        if edges.isEmpty():
            return propagate_labels(
                leaders.withColumnRenamed("leader", "component"),
                contractions,
                "component",
            )
        contractions.append(leaders)


def propagate_labels(
    labels: DataFrame, contractions: list[DataFrame], label_col: str
) -> DataFrame:
    """Propagate labels from a contracted graph back to the original nodes. An unlabelled leader uses its own id."""
    for leaders in reversed(contractions):
        joined = leaders.join(
            labels.withColumnRenamed("node", "leader"), "leader", "left"
        )
        labels = materialize(
            joined.select("node", coalesce(label_col, "leader").alias(label_col))
        )
    return labels


def _contract_edges(leaders: DataFrame, proposals: DataFrame) -> DataFrame:
    """Build the contracted graph by connecting each node's leader to the leaders of all nodes proposed for it."""
    proposal_edges = (
        proposals.join(leaders, "node").select("proposed", "leader").distinct()
    )
    leader_edges = proposal_edges.join(
        leaders.toDF("proposed", "other"), "proposed"
    ).where(col("leader") != col("other"))
    return (
        leader_edges.select(least("leader", "other"), greatest("leader", "other"))
        .toDF("source", "target")
        .distinct()
    )


def _propose_leaders(edges: DataFrame, batch_size: int, seed: int) -> DataFrame:
    def propose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                yield _find_local_leaders(batch[start : start + batch_size])

    node_type = edges.schema["source"].dataType.simpleString()
    hashed_edges = edges.withColumns(
        {
            f"{endpoint}_hash": xxhash64(endpoint, lit(seed))
            for endpoint in ("source", "target")
        }
    )
    return hashed_edges.mapInPandas(
        propose, f"node {node_type}, hash bigint, proposed {node_type}"
    )


def _find_local_leaders(edges: pd.DataFrame) -> pd.DataFrame:
    """Map each node to the node with the smallest hash in its connected component within the batch."""
    endpoints = (
        edges[[endpoint, f"{endpoint}_hash"]].set_axis(["node", "hash"], axis=1)
        for endpoint in ("source", "target")
    )
    sorted_nodes = (
        pd.concat(endpoints).drop_duplicates("node").sort_values(["hash", "node"])
    )
    nodes = pd.Index(sorted_nodes["node"])
    hashes = sorted_nodes["hash"].to_numpy()
    source = nodes.get_indexer(edges["source"])
    target = nodes.get_indexer(edges["target"])
    parent = np.arange(len(nodes))
    while (parent[source] != parent[target]).any():
        roots = parent[source], parent[target]
        np.minimum.at(parent, np.maximum(*roots), np.minimum(*roots))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return pd.DataFrame(
        {"node": nodes, "hash": hashes[parent], "proposed": nodes[parent]}
    )
