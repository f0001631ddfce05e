"""Connected components of the road graph and driving distances from the depot to the hotspots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.geo import truncated_haversine_m, z_order
from kerbline.operators.components import with_component
from kerbline.operators.intersections import filter_nodes_near_top_zones, with_degrees
from kerbline.operators.nearest import with_nearest_node
from kerbline.operators.shortest_paths import shortest_distances, strong_components
from kerbline.operators.skew import join_lookup
from kerbline.session import run_concurrently
from kerbline.sources.scratch import materialize
from kerbline.sources.tables import RoadMap


def road_components(road_map: RoadMap) -> DataFrame:
    """Label each node with its weakly connected component's `component_id` (minimum node id) and `component_size`."""
    edges = _edges_with_known_nodes(road_map).selectExpr("src AS a", "dst AS b", "z")
    return _with_component_id_and_size(
        with_component(road_map.nodes, "node_id", edges, near=["z"])
    )


def drivable_components(road_map: RoadMap) -> DataFrame:
    """Label each node with its strongly connected component, using the same columns as `road_components`.

    Contracting two-way streets first merges most nodes, leaving only a small graph of one-way streets to search.
    """
    edges = materialize(drivable_edges(road_map).select("src", "dst", "z").distinct())
    streets = edges.groupBy(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")
    )
    two_way = streets.agg(F.expr("min(z) AS z"), F.expr("count(*) AS ways")).filter(
        "ways = 2"
    )
    node_mapping = materialize(
        with_component(road_map.nodes, "node_id", two_way, near=["z"])
    )
    node_mapping = node_mapping.withColumnRenamed("component", "node")
    for endpoint in ("src", "dst"):
        endpoint_mapping = node_mapping.selectExpr(f"node_id AS {endpoint}", "node")
        edges = (
            edges.join(endpoint_mapping, endpoint)
            .drop(endpoint)
            .withColumnRenamed("node", endpoint)
        )
    components = strong_components(
        materialize(edges.filter("src != dst").select("src", "dst").distinct())
    )
    labelled = node_mapping.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    return _with_component_id_and_size(labelled.drop("node"))


def drivable_edges(road_map: RoadMap) -> DataFrame:
    """Return edges that connect two distinct known nodes and have a valid length, with their Z-order key `z`."""
    return _edges_with_known_nodes(road_map).filter(
        "length_m >= 0 AND NOT isnan(length_m)"
    )


def select_city_component(components: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the nodes of the component with the most nodes near the top zones."""
    sizes = (
        filter_nodes_near_top_zones(components, zones).groupBy("component_id").count()
    )
    largest = sizes.orderBy(F.desc("count"), "component_id").first()
    return (
        components.filter(F.col("component_id") == largest.component_id)
        if largest
        else components.limit(0)
    )


def depot_drive_distances(zones: DataFrame, road_map: RoadMap) -> DataFrame:
    """Snap each zone to the city component and return its straight-line and road distances from the depot (top zone)."""
    zones, components = run_concurrently(
        zones.sparkSession,
        [
            lambda: materialize(
                zones.select(
                    "cluster_id", "priority_rank", "centroid_lat", "centroid_lon"
                )
            ),
            lambda: road_components(road_map),
        ],
    )
    network = RoadMap(
        materialize(
            select_city_component(components, zones).select("node_id", "lat", "lon")
        ),
        road_map.edges,
    )
    snapped = materialize(
        with_nearest_node(zones, "centroid_lat", "centroid_lon", network.nodes)
    )
    depot = snapped.filter("priority_rank = 1").first()
    if depot is None:
        return snapped.selectExpr(
            "cluster_id", "node_id", "0L AS straight_m", "0D AS drive_m"
        )

    straight_m = truncated_haversine_m(
        f"{depot.centroid_lat}D",
        f"{depot.centroid_lon}D",
        "centroid_lat",
        "centroid_lon",
    )
    straight_distances = snapped.select(
        "cluster_id", "node_id", straight_m.alias("straight_m")
    )
    if depot.node_id is None:
        return straight_distances.withColumn("drive_m", F.expr("double(NULL)"))

    source = snapped.filter("priority_rank = 1").selectExpr(
        "0 AS search", "node_id AS node", "0D AS metres"
    )
    distances = shortest_distances(
        drivable_edges(network),
        source,
        snapped.selectExpr("node_id AS node"),
        near=["z"],
    )
    road_distances = distances.selectExpr("node AS node_id", "metres AS drive_m")
    return straight_distances.join(road_distances, "node_id", "left").select(
        *straight_distances.columns, "drive_m"
    )


def _with_component_id_and_size(labelled: DataFrame) -> DataFrame:
    """Replace `component` with `component_id` (the component's minimum node id) and `component_size`."""
    labelled = materialize(labelled)
    component_stats = materialize(
        labelled.groupBy("component").agg(
            F.expr("min(node_id) AS component_id"), F.expr("count(*) AS component_size")
        )
    )
    return join_lookup(labelled, component_stats, ["component"], "component_size").drop(
        "component"
    )


def _edges_with_known_nodes(road_map: RoadMap) -> DataFrame:
    """Return edges that connect two distinct known nodes, with the source node's Z-order key `z`.

    Skew-aware joins keep the edges of a high-degree node from being shuffled to a single task.
    """
    edges = road_map.edges.filter("src != dst")
    indexed_nodes = road_map.nodes.select("node_id", z_order("lat", "lon").alias("z"))
    nodes = materialize(
        with_degrees(indexed_nodes, edges).select("node_id", "z", "degree")
    )
    known_dst_edges = join_lookup(
        edges, nodes.selectExpr("node_id AS dst", "degree"), ["dst"], "degree"
    ).drop("degree")
    return join_lookup(
        known_dst_edges, nodes.withColumnRenamed("node_id", "src"), ["src"], "degree"
    ).drop("degree")
