"""The road network inferred from vehicle movements: links, checkpoint centrality, travel times and zones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least

from gantryflow.operators.graphs.communities import detect_communities
from gantryflow.operators.graphs.pagerank import pagerank
from gantryflow.operators.graphs.shortest_paths import shortest_paths
from gantryflow.operators.percentiles import exact_percentiles, histogram
from gantryflow.plans.movement.sightings import step_duration, hops
from gantryflow.sources.dataset import read_passages
from gantryflow.storage.workspace import materialize

LINK = ["from_card", "to_card"]
# Links below these thresholds are caused by missed reads and cloned plates.
MIN_LINK_HOPS = 2
MIN_LINK_PERCENT = 1


def aggregate_links(hops_df: DataFrame) -> DataFrame:
    """Compute ``hops``, total hops ``leaving`` the source and exact travel time percentiles per directed link."""
    durations = histogram(hops_df, LINK, step_duration())
    stats = exact_percentiles(
        durations, LINK, {"median_s": 50, "p95_s": 95}
    ).withColumnRenamed("total", "hops")
    stats = materialize(stats)
    outbound_totals = stats.groupBy("from_card").agg(F.sum("hops").alias("leaving"))
    return stats.join(outbound_totals, "from_card").withColumn(
        "turn_share", col("hops") / col("leaving")
    )


def frequent_links(hops_df: DataFrame) -> DataFrame:
    """Filter :func:`aggregate_links` to frequently used links, renaming the endpoints to ``source`` and ``target``."""
    is_frequent = (col("hops") >= MIN_LINK_HOPS) & (
        col("hops") * 100 >= col("leaving") * MIN_LINK_PERCENT
    )
    return (
        aggregate_links(hops_df)
        .filter(is_frequent)
        .withColumnsRenamed({"from_card": "source", "to_card": "target"})
    )


def neighbour_links(hops_df: DataFrame) -> DataFrame:
    """Return :func:`frequent_links`, excluding transitive links that skip a checkpoint.

    A link is transitive if a two-link path has the same endpoints and each of its legs is faster and used at least
    as often. A checkpoint has at most 100 outgoing frequent links, which bounds the self-join.
    """
    links = materialize(frequent_links(hops_df))
    first_leg = links.selectExpr(
        "source", "target AS via", "hops AS first_hops", "median_s AS first_s"
    )
    second_leg = links.selectExpr(
        "source AS via", "target", "hops AS second_hops", "median_s AS second_s"
    )
    transitive_links = (
        first_leg.join(second_leg, "via")
        .join(links, ["source", "target"])
        .filter(least("first_hops", "second_hops") >= col("hops"))
        .filter(greatest("first_s", "second_s") < col("median_s"))
    )
    return materialize(
        links.join(
            transitive_links.select("source", "target"),
            ["source", "target"],
            "left_anti",
        )
    )


def shortest_travel_times(passages: DataFrame) -> DataFrame:
    """Compute the minimum sum of median link times from each checkpoint to every reachable checkpoint."""
    paths = shortest_paths(
        frequent_links(hops(passages)).withColumnRenamed("median_s", "cost")
    )
    return paths.selectExpr(
        "source AS from_card", "target AS to_card", "cost AS travel_s", "links"
    )


def compute_importance(passages: DataFrame) -> DataFrame:
    """Compute each checkpoint's inbound and outbound traffic and its PageRank in the hop graph."""
    edges = _weighted_edges(passages)
    return (
        _node_traffic(edges)
        .join(pagerank(edges), "node")
        .withColumnRenamed("node", "card")
    )


def detect_zones(passages: DataFrame) -> DataFrame:
    """Group checkpoints into zones so that most hops stay within a zone. Each is identified by its smallest card."""
    edges = _weighted_edges(passages)
    labels = detect_communities(edges)
    zone_ids = labels.groupBy("community").agg(F.min("node").alias("zone_card"))
    node_zones = _node_traffic(edges).join(labels, "node").join(zone_ids, "community")
    return node_zones.selectExpr(
        "node AS card", "hops_in + hops_out AS hops", "zone_card"
    )


def _weighted_edges(passages: DataFrame) -> DataFrame:
    return materialize(
        hops(passages).groupBy(*LINK).count().toDF("source", "target", "weight")
    )


def _node_traffic(edges: DataFrame) -> DataFrame:
    endpoints = edges.selectExpr(
        "target AS node", "weight AS hops_in", "0 AS hops_out"
    ).union(edges.selectExpr("source", "0", "weight"))
    return endpoints.groupBy("node").agg(
        F.sum("hops_in").alias("hops_in"), F.sum("hops_out").alias("hops_out")
    )


def link_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive road network links from vehicle movements, with their traffic and travel times.

    Returns one row per ``from_card`` and ``to_card`` connected by a hop. ``turn_share`` is the link's fraction of all
    hops leaving ``from_card``. ``median_s`` and ``p95_s`` are exact percentiles.
    """
    return aggregate_links(hops(read_passages(spark, data_dir))).select(
        *LINK, "hops", "turn_share", "median_s", "p95_s"
    )


def fastest_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fastest typical travel time between all checkpoints, to estimate a vehicle's reachable range.

    Returns one row per ordered pair connected by frequent links. ``travel_s`` is the minimum sum of their median
    times, and ``links`` is the fewest links that achieve it.
    """
    return shortest_travel_times(read_passages(spark, data_dir))


def checkpoint_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank checkpoints by how much of the network's traffic flows towards them, to prioritize maintenance.

    Returns one row per ``card`` that is an endpoint of a hop. ``score`` is its PageRank with a damping factor of
    0.85; the scores sum to 1.
    """
    return compute_importance(read_passages(spark, data_dir))


def traffic_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group checkpoints into zones with mostly internal traffic, for planning and patrol areas.

    Returns one row per ``card`` with its total inbound and outbound ``hops``. Zones are deterministic,
    high-modularity communities, each identified by its smallest card, ``zone_card``.
    """
    return detect_zones(read_passages(spark, data_dir))
