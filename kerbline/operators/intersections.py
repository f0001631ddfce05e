"""Match zones and records to the road network to identify those at intersections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.geo import in_bounding_box
from kerbline.functions.impact import milli_to_cis
from kerbline.functions.literals import create_literal_df
from kerbline.operators.nearest import find_nearest_node_ids, with_nearest_node
from kerbline.operators.zone_views import top_zones
from kerbline.settings import Box
from kerbline.sources.scratch import materialize
from kerbline.sources.tables import RoadMap

TOP_ZONES_TO_VERIFY = 50
FALLBACK_TOP_ZONES = 10
SCOPE_MARGIN_DEGREES = 0.005

# Published labels for the two intersection tagging methods.
MAP_METHOD = "Real OSM Verification (Scoped BBox)"
RANK_METHOD = "Heuristic Proxy (Top {k} EPI Zones)"


def with_degrees(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the in-, out- and total degree of each row's `node_id`, and set `is_intersection` if the total exceeds two.

    Edges are not deduplicated, so a two-way street counts twice. `degree` is null when `node_id` is null.
    """
    endpoints = edges.selectExpr(
        "inline(array(struct(src AS node_id, 1 AS leaves), struct(dst AS node_id, 0 AS leaves)))"
    )
    degrees = endpoints.groupBy("node_id").agg(
        F.expr("sum(leaves) AS out_degree"), F.expr("sum(1 - leaves) AS in_degree")
    )
    joined = df.join(degrees, "node_id", "left").fillna(0, ["out_degree", "in_degree"])
    return joined.selectExpr(
        "*",
        "if(node_id IS NULL, NULL, out_degree + in_degree) AS degree",
        "int(out_degree + in_degree > 2) AS is_intersection",
    )


def filter_nodes_near_top_zones(
    nodes: DataFrame, zones: DataFrame, k: int = TOP_ZONES_TO_VERIFY
) -> DataFrame:
    """Filter nodes to the bounding box of the top `k` zones. Bounds are collected first for predicate pushdown."""
    return _filter_nodes_near_points(
        nodes, list(_collect_top_centroids(zones, k).values())
    )


def tag_by_map(
    zones: DataFrame, road_map: RoadMap, k: int = TOP_ZONES_TO_VERIFY
) -> DataFrame:
    """Flag each of the top `k` zones whose nearest node in the bounding box is an intersection; all others get 0.

    Only those `k` zones are collected and broadcast. The road map is read with filtered scans and never shuffled.
    To match all zones, use `find_zone_nearest_nodes`.
    """
    zones = materialize(zones)
    centroids = _collect_top_centroids(zones, k)
    query_points = list(centroids.values())
    node_ids = find_nearest_node_ids(
        query_points, _filter_nodes_near_points(road_map.nodes, query_points)
    )
    matches = [
        {"cluster_id": zone, "node_id": node}
        for zone, node in zip(centroids, node_ids)
        if node is not None
    ]
    node_ids_sql = ", ".join(str(match["node_id"]) for match in matches) or "NULL"
    tags = with_degrees(
        create_literal_df(
            zones.sparkSession, matches, "cluster_id string, node_id bigint"
        ),
        road_map.edges.filter(f"src IN ({node_ids_sql}) OR dst IN ({node_ids_sql})"),
    )
    tagged = zones.join(F.broadcast(tags), "cluster_id", "left").fillna(
        0, ["is_intersection"]
    )
    return tagged.drop("in_degree", "out_degree").withColumn(
        "intersection_method", F.lit(MAP_METHOD)
    )


def tag_by_rank(zones: DataFrame, k: int = FALLBACK_TOP_ZONES) -> DataFrame:
    """Flag the top `k` zones as intersections and label the method as a heuristic. Used when there is no road map."""
    return zones.withColumns(
        {
            "is_intersection": F.expr(f"int(priority_rank <= {k})"),
            "intersection_method": F.lit(RANK_METHOD.format(k=k)),
        }
    )


def tag_intersections(zones: DataFrame, road_map: RoadMap | None) -> DataFrame:
    """Flag intersections using the road map if available, falling back to priority rank."""
    return tag_by_rank(zones) if road_map is None else tag_by_map(zones, road_map)


def get_tagging_method(road_map: RoadMap | None) -> str:
    """Return the published label of the method that `tag_intersections` uses for `road_map`."""
    return RANK_METHOD.format(k=FALLBACK_TOP_ZONES) if road_map is None else MAP_METHOD


def find_zone_nearest_nodes(zones: DataFrame, road_map: RoadMap) -> DataFrame:
    """Return each zone's nearest node on the full road map, with its distance in whole metres and its degree."""
    centroids = zones.select("cluster_id", "centroid_lat", "centroid_lon")
    matched = with_nearest_node(
        centroids, "centroid_lat", "centroid_lon", road_map.nodes
    )
    return with_degrees(matched, road_map.edges).selectExpr(
        "cluster_id",
        "node_id",
        "floor(distance_m) AS distance_m",
        "degree",
        "is_intersection",
    )


def aggregate_node_impact(scored: DataFrame, road_map: RoadMap) -> DataFrame:
    """Aggregate record counts and impact by nearest road node."""
    # Fixed cameras produce many records with the same coordinates, so pre-aggregate by point before matching.
    points = scored.groupBy("latitude", "longitude").agg(
        F.expr("count(*) AS n"), F.expr("sum(cis_milli) AS cis_milli")
    )
    totals = (
        with_nearest_node(points, "latitude", "longitude", road_map.nodes)
        .filter("node_id IS NOT NULL")
        .groupBy("node_id")
        .agg(
            F.expr("sum(n) AS violation_count"),
            milli_to_cis(F.sum("cis_milli")).alias("total_cis"),
            F.expr("floor(max(distance_m)) AS max_distance_m"),
        )
    )
    return with_degrees(totals, road_map.edges).select(
        "node_id",
        "degree",
        "is_intersection",
        "violation_count",
        "total_cis",
        "max_distance_m",
    )


def _collect_top_centroids(zones: DataFrame, k: int) -> dict[str, tuple[float, float]]:
    rows = (
        top_zones(zones, k)
        .select("cluster_id", "centroid_lat", "centroid_lon")
        .collect()
    )
    return {cluster_id: (lat, lon) for cluster_id, lat, lon in rows}


def _filter_nodes_near_points(
    nodes: DataFrame, points: list[tuple[float, float]]
) -> DataFrame:
    if not points:
        return nodes.limit(0)
    (lats, lons), margin = zip(*points), SCOPE_MARGIN_DEGREES
    bbox = Box(
        min(lats) - margin, max(lats) + margin, min(lons) - margin, max(lons) + margin
    )
    return nodes.filter(in_bounding_box("lat", "lon", bbox))
