"""Test graph algorithms against brute-force reference implementations."""

import itertools
import math
import random
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.sql.functions import col

from gantryflow.functions import geo
from gantryflow.operators.graphs.communities import detect_communities
from gantryflow.operators.graphs.components import connected_components
from gantryflow.operators.graphs.pagerank import pagerank
from gantryflow.operators.graphs.shortest_paths import shortest_paths
from gantryflow.operators.proximity import proximity_clusters
from gantryflow.plans.movement.network import checkpoint_importance, traffic_zones
from tests.compare import assert_same_rows, run_reference_sql


def _group_by_label(assignments):
    groups = defaultdict(set)
    for member, label in assignments:
        groups[label].add(member)
    return {frozenset(group) for group in groups.values()}


def _reference_components(edges):
    components = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return set(components.values())


def _compute_stationary_distribution(edges, damping):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        adjacency[nodes.index(source), nodes.index(target)] += weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_matrix = damping * adjacency / adjacency.sum(axis=1, keepdims=True) + (
        1 - damping
    ) / len(nodes)
    return dict(zip(nodes, np.linalg.matrix_power(transition_matrix, 512)[0].tolist()))


def _compute_modularity(edges, labels):
    total_weight = sum(edge[2] for edge in edges)
    volumes = Counter()
    for source, target, weight in edges:
        volumes[labels[source]] += weight
        volumes[labels[target]] += weight
    internal_weight = sum(
        weight for source, target, weight in edges if labels[source] == labels[target]
    )
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


def _count_hops(data_dir):
    hops = run_reference_sql(data_dir, "hops").to_pylist()
    return [
        (*edge, count)
        for edge, count in Counter(
            (hop["from_card"], hop["to_card"]) for hop in hops
        ).items()
    ]


@pytest.mark.parametrize("limit", [10**6, 5])
def test_connected_components_of_chain_star_and_pairs(spark, limit):
    edges = [(f"c{n:03}", f"c{n + 1:03}") for n in range(80)] + [
        ("hub", f"s{n}") for n in range(40)
    ]
    edges += [("x", "y"), ("y", "x"), ("alone", "alone")]
    labels_df = connected_components(
        spark.createDataFrame(edges, "source string, target string"), limit
    )
    assert _group_by_label(labels_df.collect()) == _reference_components(edges)


def test_pagerank_with_dangling_node(spark):
    edges = [(1, 2, 3), (1, 3, 1), (2, 1, 1), (2, 4, 5), (3, 2, 2), (5, 1, 1)]
    edges_df = spark.createDataFrame(
        edges, "source bigint, target bigint, weight bigint"
    )
    scores = dict(pagerank(edges_df, damping=0.85, tolerance=1e-6).collect())
    assert scores == pytest.approx(
        _compute_stationary_distribution(edges, 0.85), abs=2e-6
    )


def test_shortest_paths_break_ties_by_hop_count(spark):
    rng = random.Random(8)
    edge_costs = {
        edge: rng.randint(1, 3)
        for edge in rng.sample(list(itertools.permutations(range(7), 2)), 13)
    }
    best_paths = {}
    for nodes in (
        nodes
        for size in range(2, 8)
        for nodes in itertools.permutations(range(7), size)
    ):
        if all(edge in edge_costs for edge in itertools.pairwise(nodes)):
            path = (
                sum(edge_costs[edge] for edge in itertools.pairwise(nodes)),
                len(nodes) - 1,
                list(nodes[1:]),
            )
            best_paths[nodes[0], nodes[-1]] = min(
                path, best_paths.get((nodes[0], nodes[-1]), path)
            )
    edges = [(*edge, cost) for edge, cost in edge_costs.items()]
    edges_df = spark.createDataFrame(edges, "source bigint, target bigint, cost bigint")
    assert_same_rows(
        shortest_paths(edges_df).collect(),
        [(*endpoints, *path) for endpoints, path in best_paths.items()],
    )


def test_detects_communities_in_ring_of_cliques(spark):
    cliques = [range(start, start + 6) for start in range(0, 24, 6)]
    edges = [
        (a, b, 5) for clique in cliques for a, b in itertools.combinations(clique, 2)
    ]
    edges += [(clique[-1], (clique[-1] + 1) % 24, 1) for clique in cliques]
    labels_df = detect_communities(
        spark.createDataFrame(edges, "source bigint, target bigint, weight bigint")
    )
    assert _group_by_label(labels_df.collect()) == {
        frozenset(clique) for clique in cliques
    }


def _haversine_km(a, b):
    (lon_a, lat_a), (lon_b, lat_b) = map(math.radians, a), map(math.radians, b)
    lat_term = math.sin((lat_b - lat_a) / 2) ** 2
    lon_term = math.sin((lon_b - lon_a) / 2) ** 2
    haversine = lat_term + math.cos(lat_a) * math.cos(lat_b) * lon_term
    return 2 * 6371 * math.asin(math.sqrt(min(1.0, haversine)))


def test_proximity_clusters_in_dense_areas_and_at_pole_and_antimeridian(spark):
    rng = random.Random(6)
    points = [(rng.uniform(-180, 180), rng.uniform(89.994, 90)) for _ in range(60)]
    points += [
        (rng.choice([-1, 1]) * rng.uniform(179.998, 180), rng.uniform(0, 0.01))
        for _ in range(60)
    ]
    for ring_index in range(30):
        angles = [rng.uniform(0, math.tau) for _ in range(25)]
        points += [
            (
                40 + ring_index * 0.001285 + 0.0002 * math.cos(angle),
                0.0002 * math.sin(angle),
            )
            for angle in angles
        ]
    points += [(7.0, 7.0)] * 50
    points_df = spark.createDataFrame(
        [(point_id, *point) for point_id, point in enumerate(points)],
        "no int, lon double, lat double",
    )
    clustered_df = proximity_clusters(
        points_df.select(
            "no", geo.make_point(col("lon"), col("lat")).alias("position")
        ),
        0.1,
    )
    neighbor_pairs = [
        (a, b)
        for b in range(len(points))
        for a in range(b + 1)
        if _haversine_km(points[a], points[b]) <= 0.1
    ]
    assert _group_by_label(
        clustered_df.select("no", "cluster").collect()
    ) == _reference_components(neighbor_pairs)


@pytest.mark.parametrize("folder", ["awkward", "sample"])
def test_checkpoint_importance_matches_stationary_distribution(
    spark, awkward_dir, sample_dir, side_by_side, request, folder
):
    def run_case(folder):
        data_dir = {"awkward": awkward_dir, "sample": sample_dir}[folder]
        edges = _count_hops(data_dir)
        expected = [
            (
                card,
                *(
                    sum(edge[2] for edge in edges if edge[endpoint] == card)
                    for endpoint in (1, 0)
                ),
                score,
            )
            for card, score in _compute_stationary_distribution(edges, 0.85).items()
        ]
        assert_same_rows(checkpoint_importance(spark, data_dir).collect(), expected)

    side_by_side(request, run_case)


def test_traffic_zones_meet_modularity_threshold_and_are_deterministic(
    spark, awkward_dir, sample_dir
):
    thresholds_by_dir = {awkward_dir: 0.0, sample_dir: 0.58}
    with ThreadPoolExecutor() as pool:
        runs = list(
            pool.map(
                lambda data_dir: traffic_zones(spark, data_dir).collect(),
                [*thresholds_by_dir, *thresholds_by_dir],
            )
        )
    for data_dir, zones, rerun_zones in zip(
        thresholds_by_dir, runs, runs[len(thresholds_by_dir) :]
    ):
        edges, labels = _count_hops(data_dir), {
            row.card: row.zone_card for row in zones
        }
        assert _compute_modularity(edges, labels) >= thresholds_by_dir[data_dir]
        assert all(
            labels[card] == min(zone)
            for zone in _group_by_label(labels.items())
            for card in zone
        )
        assert all(
            row.hops == sum(edge[2] for edge in edges if row.card in edge[:2])
            for row in zones
        )
        assert_same_rows(rerun_zones, zones)
