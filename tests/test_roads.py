import math
import random
from pathlib import Path

import pytest

from kerbline.operators import (
    components,
    intersections,
    nearest,
    road_networks,
    shortest_paths,
    skew,
)
from kerbline.sources.scratch import scratch_path
from kerbline.sources.tables import RoadMap
from tests.support import (
    collect_by_key,
    reference_shortest_distances,
    make_df,
    reference_connected_components,
    metres_between,
)

POINTS_SCHEMA = "point int, y double, x double"
ZONES_SCHEMA = (
    "cluster_id string, priority_rank long, centroid_lat double, centroid_lon double"
)


def random_points(
    chance: random.Random, n: int, lat: float, lon: float, spread: float
) -> list[tuple[float, float]]:
    return [
        (lat + chance.uniform(-spread, spread), lon + chance.uniform(-spread, spread))
        for _ in range(n)
    ]


def uneven_map(chance):
    """Return node coordinates with a dense cluster and duplicates, and query points on, near and far from nodes."""
    node_coords = random_points(chance, 500, 13, 77.6, 0.2) + random_points(
        chance, 500, 13.01, 77.61, 1e-4
    )
    points = random_points(chance, 40, 13, 77.6, 0.5) + random_points(
        chance, 40, 13.01, 77.61, 3e-4
    )
    return node_coords + node_coords[:20], points + node_coords[:10] + [(-13.0, -102.4)]


def distant_map(chance):
    return random_points(chance, 300, 28.6, 77.2, 0.1), random_points(
        chance, nearest.MAX_PROBES + 1, 13, 77.6, 0.3
    )


def world_map(chance):
    """Return node coordinates and query points with nearest neighbours across the antimeridian and the pole."""
    node_coords = [
        (0.0, 179.999),
        (0.0, -179.9),
        (89.999, 10.0),
        (89.9, -170.0),
        *random_points(chance, 300, 0, 0, 80),
    ]
    return node_coords, [
        (0.0, -179.999),
        (89.999, -170.0),
        *random_points(chance, 40, 0, 0, 89),
    ]


@pytest.mark.parametrize("build", [uneven_map, distant_map, world_map])
def test_nearest_node_matches_brute_force(spark, build):
    rng = random.Random(11)
    node_coords, points = build(rng)
    ids = rng.sample(range(-(10**12), 10**12), len(node_coords))
    expected = [
        min(
            (metres_between(point, coords), node)
            for node, coords in zip(ids, node_coords)
        )
        for point in points
    ]
    nodes_df = make_df(
        spark,
        [(node, *coords) for node, coords in zip(ids, node_coords)]
        + [(0, math.nan, 77.6)],
        "road_nodes",
    )

    points_df = make_df(
        spark, [(i, *point) for i, point in enumerate(points)], POINTS_SCHEMA
    )
    actual = collect_by_key(
        nearest.with_nearest_node(points_df, "y", "x", nodes_df),
        "point",
        "distance_m",
        "node_id",
    )
    assert actual == {
        i: (pytest.approx(distance_m), node)
        for i, (distance_m, node) in enumerate(expected)
    }
    assert nearest.find_nearest_node_ids(points, nodes_df) == [
        node for _, node in expected
    ]


def test_empty_road_map_preserves_zone_rows(spark):
    zones_df = make_df(spark, [("a", 1, 13.0, 77.6)], ZONES_SCHEMA)
    empty_map = RoadMap(
        make_df(spark, [], "road_nodes"), make_df(spark, [], "road_edges")
    )
    assert intersections.find_zone_nearest_nodes(zones_df, empty_map).collect() == [
        ("a", None, None, None, 0)
    ]
    tags_df = intersections.tag_by_map(zones_df, empty_map).select(
        "node_id", "degree", "is_intersection"
    )
    assert tags_df.collect() == [(None, None, 0)]
    assert road_networks.depot_drive_distances(zones_df, empty_map).collect() == [
        ("a", None, 0, None)
    ]


def test_hub_node_edges_span_multiple_partitions(spark, many_partitions, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 50)
    hub_edges = [
        edge for node in range(1, 200) for edge in ((0, node, 1.0), (node, 0, 2.0))
    ]
    nodes_df = make_df(
        spark, [(node, 13 + node / 1000, 77.6) for node in range(200)], "road_nodes"
    )
    edges_df = make_df(
        spark, [*hub_edges, (0, 0, 1.0), (0, 999, 1.0), (999, 0, 1.0)], "road_edges"
    ).repartition(4)
    drivable_df = road_networks.drivable_edges(RoadMap(nodes_df, edges_df))
    edge_rows = drivable_df.selectExpr(
        "src", "dst", "length_m", "spark_partition_id() AS task"
    ).collect()
    assert sorted(edge[:3] for edge in edge_rows) == sorted(hub_edges)
    assert all(
        len({edge.task for edge in edge_rows if edge[endpoint] == 0}) > 1
        for endpoint in ("src", "dst")
    )


def test_degrees_count_unfiltered_edge_rows(spark):
    edges_df = make_df(
        spark, [(1, 2, 5.0), (2, 1, None), (3, 3, 1.0), (3, 99, 1.0)], "road_edges"
    )
    degrees_df = intersections.with_degrees(
        make_df(spark, zip([1, 2, 3, 4]), "node_id long"), edges_df
    )
    actual = collect_by_key(
        degrees_df, "node_id", "out_degree", "in_degree", "is_intersection"
    )
    assert actual == {1: (1, 1, 0), 2: (1, 1, 0), 3: (2, 1, 1), 4: (0, 0, 0)}


def test_connected_components_match_reference_across_chunks(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(components, "CHUNK_EDGES", 300)
    rng = random.Random(13)
    ids = rng.sample(range(-(10**15), 10**15), 2500)
    chain_edges = list(zip(ids[:999], ids[1:1000]))
    hub_edges = [(ids[1000], neighbour) for neighbour in ids[1000:1800]]
    random_edges = [
        (rng.choice(ids[1800:]), rng.choice(ids[1800:])) for _ in range(400)
    ]
    edges = chain_edges + hub_edges + random_edges + random_edges[:50]

    nodes_df = make_df(spark, zip(ids), "id long")
    labels = collect_by_key(
        components.with_component(
            nodes_df, "id", make_df(spark, edges, "a long, b long")
        ),
        "id",
        "component",
    )
    assert {
        frozenset(node for node in ids if labels[node] == label)
        for label in set(labels.values())
    } == (reference_connected_components(ids, edges))


def test_shortest_distances_match_reference_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(shortest_paths, "MAX_BLOCK_EDGES", 250)
    rng = random.Random(17)
    grid_edges = [
        (node, node + step)
        for node in range(400)
        for step in (1, -1, 20, -20)
        if rng.random() < 0.7
    ]
    edges = [
        (*edge, rng.choice([0.0, rng.uniform(1, 99), 50.0]))
        for edge in grid_edges + grid_edges[:60]
    ]
    edges += [
        (210, 1000, 1.0),
        (210, 1300, 9999.0),
        *((node, node + 1, 1.0) for node in range(1000, 1300)),
    ]
    expected = {
        1: reference_shortest_distances(210, edges),
        -1: reference_shortest_distances(
            1300, [(dst, src, length_m) for src, dst, length_m in edges]
        ),
    }

    targets = [*range(0, 400, 3), 1300, 1300, 5555]
    sources_df = make_df(
        spark, [(1, 210, 0.0), (-1, 1300, 0.0)], "search int, node long, metres double"
    )
    distances_df = shortest_paths.shortest_distances(
        make_df(spark, edges, "road_edges"),
        sources_df,
        make_df(spark, zip(targets), "node long"),
    )
    for search_id, expected_distances in expected.items():
        actual = collect_by_key(
            distances_df.filter(f"search = {search_id}"), "node", "metres"
        )
        assert actual == {
            node: expected_distances[node]
            for node in targets
            if node in expected_distances
        }
    assert not list(
        Path(scratch_path(spark).removeprefix("file:")).parent.glob("*/pass-*")
    )


def test_drivable_components_are_strongly_connected_components(spark):
    rng = random.Random(19)
    cycle_edges = [(node, node // 5 * 5 + (node + 1) % 5, 1.0) for node in range(40)]
    random_edges = [
        (rng.randrange(70), rng.randrange(72), rng.choice([1.0, 1.0, None]))
        for _ in range(60)
    ]
    edges = cycle_edges + random_edges
    edges += [(dst, src, length_m) for src, dst, length_m in edges[-12:]]
    valid_edges = [edge for edge in edges if edge[2] is not None and max(edge[:2]) < 70]
    reachable = [reference_shortest_distances(node, valid_edges) for node in range(70)]
    nodes = [(node, 13.0, 77.6) for node in range(70)]
    road_map = RoadMap(
        make_df(spark, nodes, "road_nodes"), make_df(spark, edges, "road_edges")
    )
    assert collect_by_key(
        road_networks.drivable_components(road_map), "node_id", "component_id"
    ) == {
        node: min(other for other in reachable[node] if node in reachable[other])
        for node in range(70)
    }


def test_zones_snap_to_main_component_not_isolated_node(spark):
    nodes = [(1, 13.0, 77.6), (2, 13.01, 77.6), (3, 13.02, 77.6), (4, 13.011, 77.6)]
    edges = [
        (1, 2, 1500.0),
        (1, 2, 1200.0),
        (1, 2, -5.0),
        (3, 2, 900.0),
        (2, 3, None),
        (1, 9, 1.0),
        (9, 3, 1.0),
    ]
    road_map = RoadMap(
        make_df(spark, nodes, "road_nodes"), make_df(spark, edges, "road_edges")
    )
    zones_df = make_df(
        spark,
        [
            ("depot", 1, 13.0, 77.6),
            ("near", 2, 13.011, 77.6),
            ("one-way", 3, 13.02, 77.6),
        ],
        ZONES_SCHEMA,
    )
    actual = collect_by_key(
        road_networks.depot_drive_distances(zones_df, road_map),
        "cluster_id",
        "node_id",
        "drive_m",
    )
    assert actual == {"depot": (1, 0.0), "near": (2, 1200.0), "one-way": (3, None)}
